"""Fetching pages: turn a table of requested URLs into rows of the page store.

Each distinct url_key not already stored is fetched once.  Requests are
hash-partitioned by host and every task fetches its hosts one request at a
time with a pause between requests to the same host, so politeness holds
per host while different hosts proceed in parallel.  The transport is a
plain callable ``url -> (status, html, elapsed_ms)`` chosen by the caller
(for hosts the caller may crawl); errors become rows with a null status.
Results are appended to the page store by the caller before anything reads
them, so retried tasks never feed a half-finished fetch into a report.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremap.functions.urls import trim_ws, url_host, url_key, with_url_key
from hiremap.operators.ranking import place_in_group
from hiremap.session import materialize
from hiremap.sources.sinks import path_exists
from hiremap.sources.tables import WEB_PAGES

USER_AGENT = "hiremap"


def http_transport(timeout: float = 15.0, user_agent: str = USER_AGENT):
    """A transport doing one GET under the given name; any error gives (None, None, None)."""
    def get(url):
        start = time.monotonic()
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, body, int((time.monotonic() - start) * 1000)
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else ""
            return err.code, body, int((time.monotonic() - start) * 1000)
        except Exception:
            return None, None, None
    return get


def pending_requests(requests: DataFrame, stored: DataFrame | None, stale_before: datetime | None = None) -> DataFrame:
    """Distinct requested URLs (one per url_key) with no stored fetch, or none since ``stale_before``."""
    r = with_url_key(requests.select(trim_ws("url").alias("url")))
    if stored is not None:
        if stale_before is not None:
            stored = stored.where(F.col("fetched_at") >= F.lit(stale_before))
        done = with_url_key(stored).select("url_key")
        r = r.join(done, "url_key", "left_anti")
    return r.groupBy("url_key").agg(F.min("url").alias("url"))


def small_batches(pdf: pd.DataFrame, rows: int = 20):
    """A batch in slices, so that slow responses are handed on soon after they arrive."""
    return (pdf.iloc[k : k + rows] for k in range(0, len(pdf), rows))


def as_stored(fetched: DataFrame, first_page_id: int = 0) -> DataFrame:
    """Fetched pages in the page-store schema, with ids made from the URL and the time of the fetch."""
    ids = F.xxhash64(url_key("url"), "fetched_at")
    return fetched.withColumn("page_id", F.lit(first_page_id) + F.abs(ids)).select(*[f.name for f in WEB_PAGES.fields])


def recorded_answers(requests: DataFrame, stored: DataFrame | None, web: DataFrame, fetched_at: Column,
                     newest: bool = False) -> DataFrame:
    """One wave of pending requests answered from a record of the web instead of the network.

    ``web`` holds (answer_id, url, status, html, elapsed_ms); the first answer
    to a URL counts, or with ``newest`` the last.  A URL it lacks is a failed request: a row without a
    status.  No host is contacted, so there is no pause between requests.
    """
    todo = pending_requests(requests, stored)
    asked = with_url_key(web).drop("url").join(todo.select("url_key"), "url_key", "left_semi")
    order = F.desc("answer_id") if newest else F.asc("answer_id")
    first = asked.withColumn("_rn", F.row_number().over(Window.partitionBy("url_key").orderBy(order))).filter("_rn = 1")
    return as_stored(todo.join(first, "url_key", "left").withColumn("fetched_at", fetched_at))


def fetch_wave(requests: DataFrame, stored: DataFrame | None, transport, per_host_delay_s: float = 1.5,
               partitions: int | None = None, first_page_id: int = 0, stale_before: datetime | None = None) -> DataFrame:
    """Fetch one wave of pending requests; returns rows in the page-store schema.

    Pages last fetched before ``stale_before`` are fetched again.  Ids are made
    from the URL and the time of the fetch, from ``first_page_id`` on, so a
    refetch gets its own.
    """
    todo = pending_requests(requests, stored, stale_before).withColumn("host", url_host("url"))
    n = partitions or todo.sparkSession.sparkContext.defaultParallelism
    todo = todo.repartition(n, "host").sortWithinPartitions("host", "url_key")
    delay = float(per_host_delay_s)

    def run(batches):
        last_at = {}
        for pdf in (some for whole in batches for some in small_batches(whole)):
            out = []
            for url, host in zip(pdf["url"], pdf["host"]):
                wait = last_at.get(host, 0.0) + delay - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                status, html, elapsed = transport(url)
                last_at[host] = time.monotonic()
                out.append((url, status, html, datetime.now(timezone.utc), elapsed))
            yield pd.DataFrame(out, columns=["url", "status", "html", "fetched_at", "elapsed_ms"]).astype(
                {"status": "Int32", "elapsed_ms": "Int32"}
            )

    schema = "url string, status int, html string, fetched_at timestamp, elapsed_ms int"
    fetched = todo.select("url", "host").mapInPandas(run, schema)
    return as_stored(fetched, first_page_id)


def fetch_in_waves(spark: SparkSession, requests: DataFrame, store: str, transport, per_host_delay_s: float = 1.5, wave_s: float = 600.0) -> int:
    """Fetch all of ``requests`` that ``store`` lacks, in waves that take about ``wave_s``; returns how many there were.

    A wave takes no more requests of a host than fit into its time, and the
    rest wait for the next, so a host with very many pages never holds up the
    others.  Every wave is stored before the next begins: one that stops is
    the most that has to be fetched again.
    """
    per_host, waves = max(1, int(wave_s / per_host_delay_s)) if per_host_delay_s else 1 << 40, 0
    while True:
        stored = spark.read.schema(WEB_PAGES).parquet(store) if path_exists(spark, store) else None
        pending = pending_requests(requests, stored).withColumn("host", url_host("url"))
        due = materialize(place_in_group(pending, "host", "url_key").where(F.col("position") <= per_host).select("url"))
        if due.isEmpty():
            return waves
        fetch_wave(due, None, transport, per_host_delay_s).write.parquet(f"{store}/wave={uuid.uuid4().hex}")
        waves += 1
