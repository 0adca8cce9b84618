"""Round trips of the sinks, the fetch wave with an in-memory transport, and
the page stream restarted from its checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from hiremap.sources import sinks, tables
from hiremap.sources.fetch import fetch_in_waves, fetch_wave, pending_requests
from hiremap.streaming.pages import read_current_pages, run_page_stream


def test_snapshot_rewrites_only_its_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "report")
    a = spark.createDataFrame([(1, "2025-11-15 00:00:00"), (2, "2025-12-15 00:00:00")], "v int, run_ts string")
    sinks.write_snapshot(a.withColumn("run_ts", F.col("run_ts").cast("timestamp")), path)
    b = spark.createDataFrame([(3, "2025-12-15 00:00:00")], "v int, run_ts string")
    sinks.write_snapshot(b.withColumn("run_ts", F.col("run_ts").cast("timestamp")), path)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 3]


def test_write_sheets_round_trip(spark):
    out = tempfile.mkdtemp(prefix="sheets-")
    df = spark.createDataFrame([(1, "a"), (2, None)], "row_id long, v string")
    paths = sinks.write_sheets({"Job_List": df, "Methodology": df.select("v")}, out, fmt="csv")
    back = spark.read.option("header", True).csv(paths["Job_List"]).orderBy("row_id").collect()
    assert [(r.row_id, r.v) for r in back] == [("1", "a"), ("2", None)]


def test_fetch_wave_fetches_each_missing_key_once(spark):
    # made-up responses for the test; no network is used
    responses = {
        "https://A.example/#top": (200, "<a href='/careers'>Careers</a>", 5),
        "https://b.example/jobs": (404, "not found", 3),
    }

    def transport(url):
        return responses.get(url, (None, None, None))

    requests = spark.createDataFrame(
        [("https://a.example",), ("https://A.example/#top",), (" https://b.example/jobs",),
         ("https://c.example/",), ("mailto:x@y",), ("https://stored.example/",)],
        "url string",
    )
    stored = spark.createDataFrame([("https://stored.example",)], "url string")
    assert pending_requests(requests, stored).count() == 3
    rows = {r.url: r for r in fetch_wave(requests, stored, transport, per_host_delay_s=0.0).collect()}
    # one request per url_key: the smallest spelling of a.example is fetched
    assert set(rows) == {"https://A.example/#top", "https://b.example/jobs", "https://c.example/"}
    assert rows["https://A.example/#top"].status == 200 and rows["https://A.example/#top"].elapsed_ms == 5
    assert rows["https://b.example/jobs"].status == 404
    assert rows["https://c.example/"].status is None and rows["https://c.example/"].html is None


def test_page_stream_restart_does_not_double_count(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "source")
    pages = tables.web_pages(spark, sf0001)
    parts = pages.repartitionByRange(3, "page_id")
    parts.write.parquet(src)
    stream = spark.readStream.schema(tables.WEB_PAGES).option("maxFilesPerTrigger", 1).parquet(src)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    run_page_stream(stream, table, ckpt)
    first = read_current_pages(spark, table).count()
    # a second run from the same checkpoint finds nothing new and changes nothing
    run_page_stream(spark.readStream.schema(tables.WEB_PAGES).option("maxFilesPerTrigger", 1).parquet(src),
                    table, ckpt)
    again = read_current_pages(spark, table)
    assert again.count() == first
    from hiremap.operators.pages import page_snapshot_latest
    expected = sorted(tuple(r) for r in page_snapshot_latest(pages).collect())
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_fetch_wave_pauses_between_requests_to_one_host(spark):
    def transport(url):
        # made-up instant responses; only the fetch times matter here
        return 200, "<p>ok</p>", 1

    urls = [(f"https://same.example/p{i}",) for i in range(3)] + [("https://other.example/",)]
    requests = spark.createDataFrame(urls, "url string")
    stored = spark.createDataFrame([], "url string")
    rows = fetch_wave(requests, stored, transport, per_host_delay_s=0.3, partitions=1).collect()
    assert len(rows) == 4
    same = sorted(r.fetched_at for r in rows if "same.example" in r.url)
    gaps = [(b - a).total_seconds() for a, b in zip(same, same[1:])]
    assert len(gaps) == 2 and min(gaps) >= 0.29


def test_cli_lists_jobs():
    from hiremap.__main__ import job_names
    names = job_names()
    assert "ranked_report" in names and "fetch_resume" in names
    assert "load_index" not in names and "long_run" not in names


def test_waves_share_time_between_hosts_and_go_on_after_a_stop(spark, tmp_path):
    """Made-up instant responses; one host has seven pages and a wave takes three of each host."""
    store = str(tmp_path / "pages")
    requests = spark.createDataFrame([(f"https://big.example/{i}",) for i in range(7)] + [("https://small.example/",)], "url string")
    assert fetch_in_waves(spark, requests.limit(0), store, None) == 0

    def broken(url):
        if url.endswith("/4"):
            raise RuntimeError("stopped")
        return 200, "ok", 1

    try:
        fetch_in_waves(spark, requests, store, broken, per_host_delay_s=0.01, wave_s=0.03)
    except Exception:
        pass
    first = [r.url for r in spark.read.parquet(store).collect()]
    assert sorted(first) == [*(f"https://big.example/{i}" for i in range(3)), "https://small.example/"]
    assert fetch_in_waves(spark, requests, store, lambda url: (200, "ok", 1), per_host_delay_s=0.01, wave_s=0.03) == 2
    assert spark.read.parquet(store).count() == 8
