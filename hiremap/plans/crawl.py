"""Crawling: what is still to fetch, how big the backlog is, and fetching until a report lacks nothing."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions.urls import url_host, url_host_sql, url_key_sql, with_url_key
from hiremap.operators.pages import page_index, parse_fetches
from hiremap.operators.ranking import place_in_group
from hiremap.plans.ranked import RankedRun
from hiremap.plans.views import page_requests
from hiremap.profiles import GONE
from hiremap.session import materialize
from hiremap.sources.sinks import path_exists
from hiremap.sources.tables import WEB_PAGES


def fetch_resume(crawl_queue: DataFrame, web_pages: DataFrame) -> DataFrame:
    """Queued requests with no stored fetch of the same url_key, one row per key.

    Idempotent: rerun after more pages are stored, it lists only what is
    still missing, and each key appears once however often it was queued.
    Request rows are first reduced per (url_key, row_id) so the per-key
    aggregate sees each company once even when one key is queued by many.
    """
    q = with_url_key(crawl_queue).select("url_key", "row_id", "hop", "queued_at")
    done = with_url_key(web_pages).select("url_key")
    todo = q.join(done, "url_key", "left_anti")
    per_row = todo.groupBy("url_key", "row_id").agg(
        F.min(F.struct("queued_at", "hop")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    per_key = per_row.groupBy("url_key").agg(
        F.min("first").alias("first"),
        F.sum("n").cast("long").alias("n_requests"),
        F.array_sort(F.collect_list("row_id")).alias("row_ids"),
    )
    return per_key.select(
        "url_key", F.col("first")["hop"].alias("hop"), F.col("first")["queued_at"].alias("queued_at"),
        "n_requests", "row_ids",
    )


def crawl_schedule(resume: DataFrame, start: Column, delay_s: float = 1.5, wave_s: int = 600) -> DataFrame:
    """A start time for every outstanding request: hosts run side by side, each gets one request every ``delay_s``.

    A host's requests go in the order they were queued.  ``wave`` counts slots
    of ``wave_s`` from 1, so each wave takes as long however large a host is.
    """
    placed = place_in_group(resume.select("url_key", url_host("url_key").alias("host"), "queued_at"), "host", "queued_at", "url_key")
    after = (F.col("position") - 1) * delay_s
    starts_at = F.timestamp_micros(F.unix_micros(start) + (after * 1_000_000).cast("long"))
    return placed.select("url_key", "host", "position", starts_at.alias("starts_at"), (F.floor(after / wave_s) + 1).cast("long").alias("wave"))


def next_requests(run: RankedRun) -> DataFrame:
    """(row_id, url) of the first hop of each company that no stored page answers.

    Later hops wait: what they ask for depends on the pages of this one.
    """
    asked = with_url_key(page_requests(run))
    missing = asked.join(run.index.select("url_key"), "url_key", "left_anti")
    first = F.min("hop_no").over(Window.partitionBy("row_id"))
    return missing.withColumn("first", first).filter("hop_no = first").select("row_id", "url")


def crawl_to_report(startups: DataFrame, web_pages: DataFrame, pins: DataFrame, fetch, store: str, **options) -> RankedRun:
    """Fetch in waves every page the ranked report lacks, then return its run over all companies.

    ``fetch`` turns a table of requested URLs into rows of the page store, each
    URL once and failures included.  Every wave is written to its own folder
    under ``store`` before it is used, so a crawl that stopped goes on from
    there.  A wave looks only at companies that the one before fetched for;
    there are at most as many waves as hops.
    """
    spark = startups.sparkSession
    names = [f.name for f in WEB_PAGES.fields]
    if path_exists(spark, store):
        web_pages = web_pages.unionByName(spark.read.schema(WEB_PAGES).parquet(store).select(*names))
    index = materialize(page_index(web_pages))
    waiting = startups
    while True:
        missing = materialize(next_requests(RankedRun(waiting, index, None, **options)))
        if missing.isEmpty():
            return RankedRun(startups, index, pins, **options)
        wave = f"{store}/wave={uuid.uuid4().hex}"
        fetch(missing.select("url")).write.parquet(wave)
        # none of these URLs was stored, so their pages need no comparison with earlier fetches
        index = index.unionByName(materialize(page_index(spark.read.schema(WEB_PAGES).parquet(wave))))
        waiting = startups.join(missing.select("row_id").distinct(), "row_id", "left_semi")


def ask_again(requests: DataFrame, fetch, store: str) -> DataFrame:
    """Today's answers to ``requests`` (url), kept under ``store``; only what it lacks is asked for.

    ``fetch`` takes the requests and the stored answers, and returns the
    missing ones as rows of the page store, failures included.
    """
    spark = requests.sparkSession
    stored = spark.read.schema(WEB_PAGES).parquet(store) if path_exists(spark, store) else None
    fetch(requests, stored).write.parquet(f"{store}/wave={uuid.uuid4().hex}")
    return spark.read.schema(WEB_PAGES).parquet(store)


def recheck_positions(positions: DataFrame, answers: DataFrame) -> DataFrame:
    """Whether each position is still open, by the answer its URL gives now.

    Only "not found" and "gone" prove a position closed; a failed request, a
    block or a server error leaves its state unknown.
    """
    pages = parse_fetches(answers, detail=True).select("url_key", "status", "fetched_at", "posted_days_ago")
    state = F.when(F.col("status") < 400, "open").when(F.col("status").isin(*GONE), "closed").otherwise("unknown")
    asked_on = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    return positions.select("url_key", "url", "title").join(pages, "url_key", "left").select(
        "url_key", "url", "title", "status", state.alias("state"),
        F.when(F.col("status") < 400, F.date_sub(asked_on, F.col("posted_days_ago"))).alias("posted_on"),
    )


def queue_backlog_by_hop(resume: DataFrame) -> DataFrame:
    """Outstanding URLs, requests and the oldest request per hop."""
    return resume.groupBy("hop").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("n_requests").cast("long").alias("n_requests"),
        F.min("queued_at").alias("oldest_queued_at"),
    )

# DuckDB SQL stating the results of the crawl jobs over the same tables.
FETCH_RESUME_SQL = f"""
WITH q AS (SELECT {url_key_sql('url')} AS url_key, row_id, hop, queued_at FROM crawl_queue),
done AS (SELECT DISTINCT {url_key_sql('url')} AS url_key FROM web_pages),
todo AS (SELECT * FROM q WHERE url_key IS NOT NULL AND url_key NOT IN (SELECT url_key FROM done WHERE url_key IS NOT NULL))
SELECT url_key, arg_min(hop, (queued_at, hop)) AS hop, min(queued_at) AS queued_at, count(*)::BIGINT AS n_requests,
       coalesce(list_sort(list(DISTINCT row_id) FILTER (WHERE row_id IS NOT NULL)), []::BIGINT[]) AS row_ids
FROM todo GROUP BY url_key
"""

CRAWL_SCHEDULE_SQL = f"""
WITH r AS ({FETCH_RESUME_SQL}),
p AS (SELECT url_key, {url_host_sql('url_key')} AS host,
             row_number() OVER (PARTITION BY {url_host_sql('url_key')} ORDER BY queued_at, url_key)::BIGINT AS position FROM r)
SELECT url_key, host, position, TIMESTAMP '2025-12-15 00:00:00' + to_milliseconds(1500 * (position - 1)) AS starts_at,
       (position - 1) // 400 + 1 AS wave
FROM p
"""

QUEUE_BACKLOG_BY_HOP_SQL = f"""
WITH r AS ({FETCH_RESUME_SQL})
SELECT hop, count(*)::BIGINT AS n_urls, sum(n_requests)::BIGINT AS n_requests, min(queued_at) AS oldest_queued_at
FROM r GROUP BY hop
"""
