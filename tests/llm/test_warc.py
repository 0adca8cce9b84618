import gzip
import hashlib
import random

import pytest

from hiremap.llm import warc

LONG = "é<p>" * 60
PAGES = [
    (3, "http://b.example/x", LONG), (1, "http://www.a.example/y?q=1", LONG), (2, "http://a.example:8080/", "short"), (4, None, "short"),
    (5, "http://[broken", None), (6, "http://a.example/a\nb", ""), (7, "http://c.example/", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5),
    (10, "http://b.example/x", LONG), (11, "http://b.example/x", "漢" * 200_000),
]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_pages_survive_archives_and_come_back_in_order(spark, tmp_path, compression):
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES], "page_id long, url string, html string, digest string, payload string")
    folder = str(tmp_path / "archives")
    warc.write_archives(pages.repartition(3), folder, compression=compression)
    got = warc.capture_index(spark, folder).collect()
    want = {}
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, h in PAGES if h == html)
        refers = first if len(data) >= 100 and first != page_id else None
        want[str(page_id)] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", str(refers) if refers else None)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    order = [(r.url_key, r.captured_at, int(r.page_id)) for r in got]
    assert order == sorted(order) and len(order) == len(PAGES)


def test_files_hold_readable_records(spark, tmp_path):
    folder = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), str(folder), compression="gzip")
    records = [r for f in folder.glob("part-*") for r in warc.read_records(f.read_bytes())]
    assert {f["warc-record-id"]: b.partition(b"\r\n\r\n")[2].decode() for f, b in records if f["warc-type"] == "response"}["<urn:page:1>"] == LONG
    joined = b"".join(gzip.compress(b"WARC/1.1\r\nContent-Length: 2\r\n\r\nok\r\n\r\n") for _ in range(3))
    assert [b for _, b in warc.read_records(joined)] == [b"ok"] * 3


def test_merging_equals_sorting():
    rng = random.Random(3)
    for _ in range(300):
        runs = [sorted((rng.choice("abc"), str(rng.randrange(3)), str(rng.randrange(30))) for _ in range(rng.randrange(8))) for _ in range(rng.randrange(9))]
        assert list(warc.merge_runs(runs, key=lambda r: r)) == sorted(r for run in runs for r in run)


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.capture_index(spark, folder).collect() == []
