"""Web archives in WARC format: writing pages, reading them back, and one ordered index of all captures.

A page whose payload an earlier one already has is written as a revisit, which
refers to that record instead of repeating the payload.  Every archive file
gives one run of captures sorted by URL key and time.  Runs are merged by a
tree of losers inside ranges of URL keys, so the index is ordered as a whole
and a URL with very many captures is spread over several ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm.frames import broadcast_if_small, settle

LINE_END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"
FILE_BYTES = 32 << 20


def _octets(text: Column) -> Column:
    return F.octet_length(text).cast("string")


def _header(*fields: tuple[str, Column]) -> Column:
    """Named header fields, one a line; a null one is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE_END)), F.lit("")) for name, value in fields])


def with_first_copies(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``pages`` (page_id, payload, ...) with ``digest`` and ``refers_to``.

    ``refers_to`` is the smallest page_id with the same payload, for the other
    pages that have it; payloads under ``min_bytes`` are never referred to.
    Payloads that occur once never leave their row, and digests are counted
    before they are shuffled, so copies of one page are no burden.
    """
    pages = pages.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    large = pages.where(F.octet_length("payload") >= min_bytes)
    copied = large.groupBy(F.col("digest").alias("copied")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    # counted first, so that page bodies are only shuffled when very many payloads repeat
    joined = pages.join(broadcast_if_small(settle(copied.drop("copies"))), F.col("digest") == F.col("copied"), "left")
    return joined.withColumn("refers_to", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))).drop("copied", "first_id")


def warc_record(page_id: Column, url: Column, payload: Column, digest: Column, refers_to: Column, at: Column) -> Column:
    """One record as text, without the two line ends that close it."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}Content-Length: "), _octets(payload), F.lit(LINE_END * 2),
        F.when(refers_to.isNull(), payload).otherwise(""),
    )
    safe_url = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    urn = lambda i: F.concat(F.lit(f"<{RECORD_URN}"), i.cast("string"), F.lit(">"))
    header = _header(
        ("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")), ("WARC-Record-ID", urn(page_id)),
        ("WARC-Date", F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", safe_url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)), ("WARC-Refers-To", urn(refers_to)),
        ("WARC-Profile", F.when(refers_to.isNotNull(), SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", _octets(http)),
    )
    return F.concat(F.lit(f"WARC/1.1{LINE_END}"), header, F.lit(LINE_END), http)


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", compression: str = "none") -> None:
    """Write one record per row of ``pages`` to WARC files of about ``FILE_BYTES`` in a new ``folder``.

    Null pages have an empty payload and null URLs no target.  ``captured_at``
    is the time of capture in UTC, by default that of writing.  Files may be
    compressed with ``gzip``.
    """
    at = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()) if captured_at is None else captured_at
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("payload"), at.alias("at"))
    mean = rows.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    record = warc_record(*(F.col(c) for c in ("page_id", "url", "payload", "digest", "refers_to", "at")))
    # a text file whose lines end like WARC records is a WARC file
    writer = with_first_copies(rows).select(record.alias("value")).write
    writer.options(lineSep=LINE_END * 2, maxRecordsPerFile=max(1, int(FILE_BYTES / (mean + 600))), compression=compression).text(folder)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record in a WARC file, compressed or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(LINE_END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start, length = end + 4, int(fields["content-length"])
        yield fields, data[start : start + length]
        at = start + length + 4


def url_order_key(url: str | None) -> str:
    """Host labels from the last to the first, then path and query: pages of one site sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    labels = re.sub(r"^www\d*\.", "", host).split(".")
    port = f":{port}" if port and port not in (80, 443) else ""
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


CAPTURE = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.string()), ("run", pa.string()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
])
CAPTURE_DDL = ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in CAPTURE)


def capture(fields: dict[str, str], block: bytes, run: str) -> tuple:
    """The index entry of one record.  A response's payload is measured and digested, a revisit's is taken from its headers."""
    record_id = lambda name: fields[name].strip("<>").removeprefix(RECORD_URN) if name in fields else None
    head, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        size, digest = int(size[1]) if size else None, fields.get("warc-payload-digest", "").removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    url = fields.get("warc-target-uri")
    return url_order_key(url), fields["warc-date"], record_id("warc-record-id"), run, url, fields["warc-type"], size, digest, record_id("warc-refers-to")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), CAPTURE)], schema=CAPTURE)


def _sorted_runs(batches):
    """The captures of each archive file, sorted."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            rows = sorted((capture(fields, block, path.as_py()) for fields, block in read_records(content.as_py()) if fields["warc-type"] in ("response", "revisit")), key=order_of)
            for k in range(0, len(rows), 10_000):
                yield _batch(rows[k : k + 10_000])


def order_of(row: tuple) -> tuple:
    """URL key, time, then record id; shorter ids first, so that numbers sort as numbers."""
    return row[0], row[1], len(row[2]), row[2]


def merge_runs(runs: list[list[tuple]], key=order_of) -> Iterator[tuple]:
    """Merge sorted runs by a tree of losers: each step replays one path from a leaf to the root.

    Inner nodes 1 to k - 1 hold the run that lost there; runs are leaves k to
    2k - 1.  Equal rows come in the order of their runs.
    """
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    keys = [(row is None, key(row) if row is not None else (), i) for i, row in enumerate(rows)]
    losers = [0] * max(k, 1)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        one, other = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (one, other) if keys[one] < keys[other] else (other, one)
        return winner

    winner = play(1) if k else 0
    while k and rows[winner] is not None:
        yield rows[winner]
        row = rows[winner] = next(heads[winner], None)
        keys[winner] = (row is None, key(row) if row is not None else (), winner)
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merged(batches):
    """All captures of one range in order.  Runs arrive whole or in sorted pieces; each piece is a run of the merge."""
    runs: list[list[tuple]] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if not runs or runs[-1][-1][3] != row[3] or order_of(row) < order_of(runs[-1][-1]):
                runs.append([])
            runs[-1].append(row)
    rows = []
    for row in merge_runs(runs):
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the WARC files of ``folder``, ordered by URL key, time and record id.

    Columns: url_key, captured_at, page_id, run (the file), url, record_type,
    payload_bytes, payload_digest and refers_to.  Page bodies are read once and
    not shuffled; only index entries are.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = settle(files.mapInArrow(_sorted_runs, CAPTURE_DDL))
    ranges = runs.repartitionByRange("url_key", "captured_at", F.length("page_id"), "page_id")
    return ranges.mapInArrow(_merged, CAPTURE_DDL)
