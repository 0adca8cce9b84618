"""How many hiring companies and postings each report's rules find over the same roster and pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.plans.detail import VARIANTS, DetailRun
from hiremap.plans.long import LongRun
from hiremap.plans.ranked import RankedRun

DETAIL_REPORTS = ("cap_first", "seven", "blank_location", "dated", "staged", "pinned")


def detail_counts(startups: DataFrame, index: DataFrame) -> dict[tuple, DataFrame]:
    """Reports named together by their rules -> (row_id, n_jobs).

    Variants that differ only in labels find the same postings and are run once.
    """
    by_rules, runs, counts = {}, {}, {}
    for name in DETAIL_REPORTS:
        v = VARIANTS[name]
        by_rules.setdefault((v.discovery, v.rules), []).append(name)
    for (discovery, _), names in by_rules.items():
        variant = VARIANTS[names[0]]
        run = runs[discovery].sibling(variant) if discovery in runs else DetailRun(startups, index, variant)
        runs.setdefault(discovery, run)
        counts[tuple(f"detail_report_{name}" for name in names)] = run.companies.select("row_id", "n_jobs")
    return counts


def long_counts(run: LongRun) -> DataFrame:
    """Postings per company in the long report, job-board placeholders left out."""
    return run.companies.select("row_id", F.coalesce(F.size("rows"), F.lit(0)).alias("n_jobs"))


def rule_set_comparison(listing_runs: dict[str, RankedRun], startups: DataFrame, index: DataFrame) -> DataFrame:
    """One row per report: companies with postings, postings, and companies only it finds or only it misses.

    ``listing_runs`` are the runs behind the reports that read listing pages;
    ``index`` must hold posting details and blocks.
    """
    counts = {(name,): run.companies.select("row_id", "n_jobs") for name, run in listing_runs.items()}
    counts |= detail_counts(startups, index) | {("long_report",): long_counts(LongRun(startups, index))}
    rows = reduce(DataFrame.unionAll, [df.withColumn("rules", F.lit(names[0])) for names, df in counts.items()])
    found = {report: F.col(names[0]) for names in counts for report in names}
    per_company = rows.where("n_jobs > 0").groupBy("row_id").agg(*[
        F.coalesce(F.max(F.when(F.col("rules") == names[0], F.col("n_jobs"))), F.lit(0)).alias(names[0]) for names in counts
    ]).withColumn("n_reports", sum((n > 0).cast("int") for n in found.values()))
    return per_company.agg(F.array(*[F.struct(
        F.lit(report).alias("report"), F.count_if(n > 0).alias("n_companies"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("n_postings"),
        F.count_if((n > 0) & (F.col("n_reports") == 1)).alias("n_only"), F.count_if(n == 0).alias("n_missed"),
    ) for report, n in found.items()]).alias("reports")).select(F.inline("reports"))
