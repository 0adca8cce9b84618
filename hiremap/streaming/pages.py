"""Keeping the current-page table and the ranked report up to date from a
stream of fetches.

Fetch rows arrive on a Structured Streaming source.  Each micro-batch is
reduced to its latest fetch per url_key and written, with ``foreachBatch``,
to its own ``batch_id=N`` folder of an append-only change log.  Writing a
batch overwrites exactly that folder, so a batch replayed after a restart
from the checkpoint replaces its earlier output instead of adding to it.

The current table is the latest row per url_key over the change log,
decided by ``fetched_at`` (ties by ``page_id``), never by arrival, so a late
fetch can neither be lost nor override a newer one.  No state is kept in
the streaming query itself, so nothing grows with the number of URLs there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.functions.urls import with_url_key
from hiremap.operators.pages import latest_per_key, live_flag
from hiremap.plans.page_uses import companies_to_rebuild, latest_rows
from hiremap.sources.parsed import stored_index
from hiremap.sources.sinks import path_exists
from hiremap.sources.tables import WEB_PAGES

CHANGES = "changes"
PARSED = "parsed"
REPORT = "report"


def _batch_latest(batch: DataFrame) -> DataFrame:
    return latest_per_key(with_url_key(batch))


def read_current_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current page per url_key over everything the stream has written."""
    changes = spark.read.parquet(os.path.join(table_dir, CHANGES)).drop("batch_id")
    latest = latest_per_key(changes)
    return latest.select("url_key", "page_id", "url", "status", "html", "fetched_at",
                         live_flag("status").alias("live"))


def run_page_stream(fetches: DataFrame, table_dir: str, checkpoint: str, on_batch=None,
                    available_now: bool = True, processing_time: str | None = None):
    """Start (and with ``available_now`` drain) the page stream into ``table_dir``.

    ``on_batch(spark, batch_id)`` runs after each batch's changes are
    written, for derived tables such as the ranked report.
    """
    changes_dir = os.path.join(table_dir, CHANGES)

    def write(batch: DataFrame, batch_id: int):
        out = os.path.join(changes_dir, f"batch_id={batch_id}")
        _batch_latest(batch).write.mode("overwrite").parquet(out)
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    writer = fetches.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def report_refresher(table_dir: str, startups: DataFrame, build_report):
    """An ``on_batch`` hook that keeps a report up to date with the work each batch causes.

    ``build_report(startups, index)`` returns report rows for the given roster
    rows, with ``page_keys`` as :func:`hiremap.plans.page_uses.with_page_keys`
    adds them.  Each batch parses only its own fetches, into the kept table of
    parsed pages, and builds only the companies whose rows depend on a page in
    it.  Their rows are added to a log as ``version=N``; a batch that is
    replayed overwrites its own.
    """
    report_dir = os.path.join(table_dir, REPORT)

    def refresh(spark: SparkSession, batch_id: int):
        batch = spark.read.parquet(os.path.join(table_dir, CHANGES, f"batch_id={batch_id}"))
        index = stored_index(spark, os.path.join(table_dir, PARSED), batch.select(*[f.name for f in WEB_PAGES.fields]), buckets=8)
        due = startups
        if path_exists(spark, report_dir):
            earlier = spark.read.parquet(report_dir).where(F.col("version") < batch_id)
            if not earlier.isEmpty():
                due = companies_to_rebuild(startups, earlier, batch.select("url_key"))
        build_report(due, index).write.mode("overwrite").parquet(os.path.join(report_dir, f"version={batch_id}"))

    return refresh


def read_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest row of every company written by :func:`report_refresher`."""
    return latest_rows(spark.read.parquet(os.path.join(table_dir, REPORT))).drop("version", "page_keys")
