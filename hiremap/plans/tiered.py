"""Tiered wide reports: listing postings with a network fallback or a network
presence check, two status columns and a three-level rank with pins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.operators.ranking import apply_pins
from hiremap.plans.ranked import REPORT_SLOTS, RankedRun, slot_columns

NOT_DEFINED = "Not Defined"
FOUND, NETWORK_ONLY, NOT_FOUND = "Job Found", "Jobs on LinkedIn", "No Jobs Found"


def tiered_companies(run: RankedRun, pins: DataFrame | None, presence: bool) -> DataFrame:
    """Company rows with job_status, scraping_status and rank, pins applied.

    ``run`` must be built without pins and, for the presence variant,
    without network postings: it still looks up the network page for sites
    without postings, which is exactly the presence test.
    """
    c = run.companies
    has_jobs = F.col("n_jobs") > 0
    if presence:
        network_live = F.col("site").isNotNull() & ~has_jobs & F.coalesce(F.col("network_live"), F.lit(False))
        status = F.when(has_jobs, F.lit(FOUND)).when(network_live, F.lit(NETWORK_ONLY)).otherwise(F.lit(NOT_FOUND))
        rank = F.when(has_jobs, F.lit(3)).when(network_live, F.lit(4)).otherwise(F.lit(5))
    else:
        status = F.when(has_jobs, F.lit(FOUND)).otherwise(F.lit(NOT_FOUND))
        rank = F.when(has_jobs, F.lit(3)).otherwise(F.lit(5))
    c = c.withColumns({"scraping_status": status, "rank": rank.cast("int")})
    if pins is not None:
        c = c.drop("pinned", "forced_status")
        c = apply_pins(c, pins, "rank", has_jobs, status_col="scraping_status")
    return c


def tiered_report(run: RankedRun, pins: DataFrame | None, presence: bool) -> DataFrame:
    c = tiered_companies(run, pins, presence)
    cols = {}
    for i in range(1, REPORT_SLOTS + 1):
        job = F.get(F.col("jobs"), i - 1)
        cols[f"job_post{i}_url"] = job["url"]
        cols[f"job_post{i}_title"] = job["title"]
        cols[f"job{i}_location"] = F.when(job.isNotNull(), F.coalesce(job["location"], F.lit(NOT_DEFINED)))
        cols[f"job{i}_post_date"] = F.when(job.isNotNull(), F.lit(NOT_DEFINED))
    w = c.withColumns(cols)
    slot_cols = [n for i in range(1, REPORT_SLOTS + 1) for n in slot_columns(i)]
    return w.select(
        "row_id", "startup", "website_url",
        F.col("careers_url").alias("careers_page_url"),
        F.when(F.col("careers_url").isNotNull(), F.col("listing_url")).alias("job_listings_page_url"),
        *slot_cols, "job_status", "scraping_status", "rank",
    ).orderBy("rank", "row_id")


def network_presence(run: RankedRun) -> DataFrame:
    """Companies with a site, no own postings and a live network jobs page."""
    c = run.companies.filter(
        F.col("site").isNotNull() & (F.col("n_jobs") == 0) & F.coalesce(F.col("network_live"), F.lit(False))
    )
    return c.select("row_id", "network_url")
