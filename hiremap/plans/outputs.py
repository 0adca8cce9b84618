"""Writing each report the way its readers expect it.

- The ranked report: a ``Job_List`` and a ``Methodology`` sheet.
- The first detail report: a ``Data`` sheet that keeps the roster's own
  columns, and a five-line ``Methodology`` sheet.
- The seven-posting and blank-location reports: a new ``run_ts`` snapshot
  partition per run.
- The dated and staged reports: the roster itself is replaced by its
  enriched version, of which only the changed partitions are written.  Rows
  beyond a head limit are carried through unchanged, never dropped.
- The roster intake: the validated roster and a quarantine of invalid rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.operators.pages import current_parsed, parse_fetches
from hiremap.plans.detail import DetailRun
from hiremap.plans.ranked import RankedRun, run_instant
from hiremap.plans.roster import quarantine, roster_intake
from hiremap.session import materialize
from hiremap.sources import versions
from hiremap.sources.roster import resolve_columns
from hiremap.sources.sinks import write_sheets, write_snapshot

SIMPLE_METHOD_LINES = (
    "Each company's website was searched for a careers page: a careers link on the home page, else a standard path.",
    "From the careers page, one call-to-action or applicant tracking link was followed to the job listing.",
    "Up to three distinct posting links were taken from the listing, and their pages were read.",
    "Each posting's title is its page heading; its location is the first location word on the page.",
    "Companies without a website, careers page or postings carry a status saying which step failed.",
)


def simple_methodology(spark) -> DataFrame:
    """The five fixed lines written beside the first detail report."""
    return spark.createDataFrame([(line,) for line in SIMPLE_METHOD_LINES], "Methodology string")


def with_roster_columns(report: DataFrame, startups: DataFrame) -> DataFrame:
    """The report followed by the roster's own columns it does not already hold."""
    extra = [c for c in startups.columns if c not in report.columns]
    return report.join(startups.select("row_id", *extra), "row_id", "left")


def write_cap_first(run: DetailRun, report: DataFrame, out_dir: str, fmt: str = "parquet") -> dict:
    data = with_roster_columns(report, run.startups).orderBy("row_id")
    return write_sheets({"Data": data, "Methodology": simple_methodology(report.sparkSession)}, out_dir, fmt)


def write_run_snapshot(report: DataFrame, path: str) -> None:
    """``report`` must carry ``run_ts``; only that run's partition is replaced."""
    write_snapshot(report, path, "run_ts")


def write_backfill(startups: DataFrame, web_pages: DataFrame, pins: DataFrame, run_times, path: str, **options) -> None:
    """The ranked report as it stood at each of ``run_times``, one snapshot per time under ``path``.

    Each run knows only the pages fetched before it; every page is parsed once
    for all of them.  Snapshots are told apart by their instant, so a repeated
    time replaces its own whatever the session's time zone.
    """
    parsed = materialize(parse_fetches(web_pages))
    for run_ts in run_times:
        at = run_instant(run_ts)
        index = materialize(current_parsed(parsed.filter(F.col("fetched_at") < at)))
        report = RankedRun(startups, index, pins, run_ts=run_ts, **options).report_unsorted()
        write_snapshot(report.select(at.alias("run_ts"), "*", F.unix_seconds(at).alias("run_second")), path, "run_second")


def refresh_roster(report: DataFrame, roster: DataFrame, roster_path: str, partitions: int = 64) -> list[str]:
    """Replace the roster at ``roster_path`` with its enriched rows; returns the partitions that changed.

    Every roster row is kept: rows the report covers take its columns, other
    rows (beyond a head limit, say) pass through with their old values.
    ``roster`` may read from ``roster_path``: the new version is complete before
    readers are switched to it.
    """
    new_cols = [c for c in report.columns if c != "row_id"]
    old_cols = [c for c in roster.columns if c not in new_cols and c != "row_id"]
    merged = roster.select("row_id", *old_cols, *[
        (F.col(c) if c in roster.columns else F.lit(None).cast(report.schema[c].dataType)).alias(f"_old_{c}")
        for c in new_cols
    ]).join(report.withColumn("_in_report", F.lit(True)), "row_id", "left")
    covered = F.coalesce(F.col("_in_report"), F.lit(False))
    out = merged.select(
        "row_id", *old_cols,
        *[F.when(covered, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in new_cols],
    )
    return versions.update(out, roster_path, partitions=partitions)


def write_intake(startups: DataFrame, out_dir: str) -> dict:
    intake = roster_intake(startups)
    paths = {"roster": os.path.join(out_dir, "roster"), "quarantine": os.path.join(out_dir, "quarantine")}
    intake.write.mode("overwrite").parquet(paths["roster"])
    quarantine(intake, startups).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def sheets_report(sheets: dict[int, DataFrame], order_col: str, index: DataFrame, pins: DataFrame) -> RankedRun:
    """A ranked run over roster sheets with headers of their own; ``sheet`` says which one a row is from.

    Columns that the report does not use stay in the run's roster.
    """
    found = [resolve_columns(df, order_col, by_position=True).withColumn("sheet", F.lit(n)) for n, df in sheets.items()]
    return RankedRun(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found), index, pins)
