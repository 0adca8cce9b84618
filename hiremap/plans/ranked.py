"""The ranked hiring report and the views derived from its run.

The plan works on two grains.  The *site* grain holds one row per distinct
site URL and carries every page hop (home, careers, listing, network), so a
site shared by repeated roster rows is read once.  The *company* grain is the
roster joined to its site's results; it adds counts, rank, pins and the
wide report columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions.urls import normalize_website
from hiremap.operators.discovery import discover_careers, discover_listing, join_on_site
from hiremap.operators.postings import listing_postings, network_postings
from hiremap.operators.ranking import apply_pins, completeness_rank, name_key
from hiremap.operators.spans import has_spans, on_all_days
from hiremap.session import materialize
from hiremap.profiles import (
    DEFAULT_NETWORK_BASE, FINAL_DISCOVERY, FINAL_LISTING, FINAL_NETWORK, RUN_TS_DEFAULT,
    Discovery, ListingRules, NetworkRules,
)

NOT_MENTIONED = "Not Mentioned"
REPORT_SLOTS = 3

METHOD_STEPS = (
    "1. Normalise each company's website into a site URL; blank websites are not searched.",
    "2. Read the site's stored home page and take its first careers link, else the first live /careers or /jobs path.",
    "3. Follow the careers page to an applicant tracking board when it links to one.",
    "4. Read postings from the listing page's links, skipping page furniture and repeated links, up to three.",
    "5. Split each posting's text into job title and location, and date it with the run month.",
    "6. When a site lists no postings, take up to three from the company's professional-network jobs page.",
    "7. Rank companies by posting count and located postings; pinned companies keep their fixed rank.",
)


def run_instant(run_ts: str) -> F.Column:
    """The run time as an instant: the text is UTC whatever the session's time zone."""
    text = run_ts.strip()
    if not (text.endswith("Z") or "+" in text[10:] or text.count("-") > 2):
        text += "Z"
    return F.lit(text).cast("timestamp")


def month_stamp(run_ts: str) -> F.Column:
    """Month and year of the run in UTC, such as ``December 2025``."""
    # shift to UTC wall time, since date_format renders in the session's zone
    return F.date_format(F.to_utc_timestamp(run_instant(run_ts), F.current_timezone()), "MMMM yyyy")


def slot_columns(i: int, with_date: bool = True):
    cols = [f"job_post{i}_url", f"job_post{i}_title", f"job{i}_location"]
    if with_date:
        cols.append(f"job{i}_post_date")
    return cols


class RankedRun:
    """One run of the ranked report over a roster, a page index and pins."""

    def __init__(
        self,
        startups: DataFrame,
        index: DataFrame,
        pins: DataFrame | None,
        run_ts: str = RUN_TS_DEFAULT,
        network_base: str = DEFAULT_NETWORK_BASE,
        discovery: Discovery = FINAL_DISCOVERY,
        listing: ListingRules = FINAL_LISTING,
        network: NetworkRules | None = FINAL_NETWORK,
        post_date: F.Column | None = None,
        fallback: bool = True,
    ):
        self.startups = startups
        self.index = index
        self.pins = pins
        self.run_ts = run_ts
        self.network_base = network_base
        self.discovery = discovery
        self.listing = listing
        self.network = network
        self.post_date = month_stamp(run_ts) if post_date is None else post_date
        # without fallback the network page is still looked up (a presence
        # test) but its postings are not used
        self.fallback = fallback

    @cached_property
    def roster(self) -> DataFrame:
        return self.startups.withColumn("site", normalize_website("website_url", self.discovery.site_rule)).withColumn(
            "name_key", name_key("startup")
        )

    # Each hop's result is narrow (URLs and a few postings per site) and is
    # checkpointed: the next hop reads it twice (its distinct requests and
    # the join back), and the plan stays one hop deep instead of growing.

    @cached_property
    def careers_sites(self) -> DataFrame:
        """Distinct sites with their home page and careers page."""
        distinct = self.roster.filter(F.col("site").isNotNull()).select("site").distinct()
        return materialize(discover_careers(on_all_days(distinct) if has_spans(self.index) else distinct, self.index, self.discovery))

    @cached_property
    def sites(self) -> DataFrame:
        """Distinct sites with their careers page, listing page and postings."""
        s = materialize(discover_listing(self.careers_sites, self.index, self.discovery))
        return materialize(listing_postings(s, self.index, self.listing, self.post_date))

    @cached_property
    def network_sites(self) -> DataFrame:
        """Sites with network postings looked up, for sites without own postings only."""
        s = self.sites
        if self.network is None:
            return s.withColumn("network_postings", F.array().cast(_POSTINGS))
        return materialize(network_postings(
            s, self.index, self.network, self.network_base, self.post_date, only_when=F.size("postings") == 0
        ))

    @cached_property
    def companies(self) -> DataFrame:
        """Roster rows with their site results, final postings, counts and rank."""
        fallback = F.col("network_postings") if self.fallback else F.array().cast(_POSTINGS)
        own = F.size("postings") > 0
        jobs = F.when(own, F.col("postings")).otherwise(fallback)
        s = self.network_sites.withColumns({
            "jobs": jobs,
            "jobs_source": F.when(own, F.lit("listing")).when(F.size(jobs) > 0, F.lit("network")),
        })
        c = join_on_site(self.roster, s)
        jobs = F.coalesce(F.col("jobs"), F.array().cast(_POSTINGS))
        n_jobs = F.coalesce(F.size(jobs), F.lit(0)).cast("int")
        n_loc = F.size(F.filter(jobs, lambda x: x["location"].isNotNull())).cast("int")
        found = F.col("careers_url").isNotNull()
        c = c.withColumns({
            "jobs": jobs, "n_jobs": n_jobs, "n_located": n_loc, "careers_found": found,
            "base_rank": completeness_rank(n_jobs, n_loc, found),
            "job_status": F.when(n_jobs > 0, F.lit("Found")).otherwise(F.lit("Not Found")),
        }).withColumn("rank", F.col("base_rank"))
        if self.pins is not None:
            c = apply_pins(c, self.pins, "rank", F.col("n_jobs") > 0)
        else:
            c = c.withColumns({"pinned": F.lit(False), "forced_status": F.lit(None).cast("string")})
        return c

    def wide(self, df: DataFrame | None = None) -> DataFrame:
        """Company rows with the numbered posting columns of the report."""
        c = self.companies if df is None else df
        cols = {}
        for i in range(1, REPORT_SLOTS + 1):
            job = F.get(F.col("jobs"), i - 1)
            cols[f"job_post{i}_url"] = job["url"]
            cols[f"job_post{i}_title"] = job["title"]
            cols[f"job{i}_location"] = F.when(job.isNotNull(), F.coalesce(job["location"], F.lit(NOT_MENTIONED)))
            cols[f"job{i}_post_date"] = job["post_date"]
        return c.withColumns(cols)

    def report_unsorted(self, *roster_columns: str) -> DataFrame:
        """The report's rows in any order, after the given columns of the roster."""
        w = self.wide()
        slot_cols = [c for i in range(1, REPORT_SLOTS + 1) for c in slot_columns(i)]
        return w.select(
            *[F.col(c).alias(c) for c in roster_columns], "row_id", "startup", "website_url",
            F.col("careers_url").alias("careers_page_url"),
            F.when(F.col("careers_url").isNotNull(), F.col("listing_url")).alias("job_listings_page_url"),
            *slot_cols, "job_status", F.col("rank").cast("int").alias("rank"),
        )

    def report(self) -> DataFrame:
        """The wide hiring report, ordered by rank, then input order."""
        return self.report_unsorted().orderBy("rank", "row_id")

    def postings_long(self) -> DataFrame:
        """One row per final posting: row_id, slot, source and the posting fields."""
        c = self.companies.filter(F.col("n_jobs") > 0)
        return c.select("row_id", "jobs_source", F.posexplode("jobs").alias("i", "job")).select(
            "row_id", (F.col("i") + 1).cast("int").alias("slot"), F.col("jobs_source").alias("source"),
            F.col("job")["title"].alias("title"), F.col("job")["url"].alias("url"),
            F.col("job")["location"].alias("location"), F.col("job")["post_date"].alias("post_date"),
        )

    def summary(self) -> DataFrame:
        """Companies processed, with and without postings, and total postings."""
        return self.companies.agg(
            F.count(F.lit(1)).cast("long").alias("companies_processed"),
            F.count_if(F.col("n_jobs") > 0).cast("long").alias("companies_with_jobs"),
            F.count_if(F.col("n_jobs") == 0).cast("long").alias("companies_without_jobs"),
            F.coalesce(F.sum("n_jobs"), F.lit(0)).cast("long").alias("total_jobs"),
        )

    def methodology(self) -> DataFrame:
        """Method steps, a blank line, ``Summary`` and the four counts as text lines."""
        s = self.summary()
        lines = [F.lit(t) for t in METHOD_STEPS] + [
            F.lit(""), F.lit("Summary"),
            F.format_string("Total Companies Processed: %d", "companies_processed"),
            F.format_string("Companies With Jobs: %d", "companies_with_jobs"),
            F.format_string("Companies Without Jobs: %d", "companies_without_jobs"),
            F.format_string("Total Jobs Found: %d", "total_jobs"),
        ]
        return s.select(F.posexplode(F.array(*lines)).alias("i", "methodology")).select(
            (F.col("i") + 1).cast("int").alias("line_no"), "methodology"
        )


_POSTINGS = "array<struct<title:string,url:string,location:string,post_date:string>>"
