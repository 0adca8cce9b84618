"""Wide reports whose postings come from posting detail pages.

The listing page gives candidate links; each candidate's own page, looked up
on the page index, decides whether the posting is live and supplies its
heading, location words and posted date.  Variants differ in whether dead
links are dropped before or after the cap, in the location words, the
labels for missing values and the status labels (see :data:`VARIANTS`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions.urls import normalize_website
from hiremap.operators.discovery import discover_careers, discover_listing, join_on_site, left_join_spread
from hiremap.operators.postings import detail_candidates, detail_postings
from hiremap.operators.ranking import apply_pins, name_key
from hiremap.plans.ranked import run_instant
from hiremap.session import materialize
from hiremap.profiles import (
    STAGED_DISCOVERY, WIDE_DISCOVERY, DetailRules, Discovery,
)

NOT_SPECIFIED = "Not specified"
NOT_DEFINED = "Not Defined"


@dataclass(frozen=True)
class Labels:
    no_site: str
    no_careers: str
    no_postings: str
    found: str
    ranks: tuple | None = None          # ranks of the four outcomes, in that order


SIMPLE_LABELS = Labels("Invalid website", "No careers page", "No jobs found", "Success")
DATED_LABELS = Labels("Invalid Website", "No Career Page", "Career page but no jobs", "Jobs Found", (5, 4, 3, 1))
STAGED_LABELS = Labels("Invalid", "No Career Page", "Career page but no jobs", "Job Found")
PINNED_LABELS = Labels("Invalid", "No Career Page", "Career page but no jobs", "Job Found", (6, 5, 4, 3))


@dataclass(frozen=True)
class DetailVariant:
    discovery: Discovery
    rules: DetailRules
    location_field: str            # loc_base, loc_sydney or loc_both
    title_field: str               # anchor_text or h1
    missing_location: str | None
    missing_date: str | None       # None: no date column; "posted": the page's posted date
    date_from_page: bool
    unused: str | None             # value of unused slot cells
    page_missing: str | None       # value of careers/listing cells when not found
    labels: Labels


def _rules(**kw) -> DetailRules:
    return DetailRules(**kw)


VARIANTS = {
    "jobs": DetailVariant(
        WIDE_DISCOVERY, _rules(cap=3), "loc_both", "anchor_text", None, None, True, None, None, SIMPLE_LABELS,
    ),
    "cap_first": DetailVariant(
        WIDE_DISCOVERY, _rules(cap=3, cap_first=True), "loc_base", "h1", NOT_SPECIFIED, None, False, "", "",
        SIMPLE_LABELS,
    ),
    "seven": DetailVariant(
        WIDE_DISCOVERY, _rules(cap=7), "loc_sydney", "anchor_text", NOT_SPECIFIED, None, False, "", "",
        SIMPLE_LABELS,
    ),
    "blank_location": DetailVariant(
        WIDE_DISCOVERY, _rules(cap=3), "loc_both", "anchor_text", "", None, False, "", "", SIMPLE_LABELS,
    ),
    "dated": DetailVariant(
        WIDE_DISCOVERY, _rules(cap=3), "loc_both", "anchor_text", "", "", True, None, "", DATED_LABELS,
    ),
    "staged": DetailVariant(
        STAGED_DISCOVERY, _rules(cap=3, denied_href=()), "loc_base", "anchor_text", NOT_DEFINED, NOT_DEFINED,
        False, "", "", STAGED_LABELS,
    ),
    "pinned": DetailVariant(
        STAGED_DISCOVERY, _rules(cap=3, denied_href=()), "loc_sydney", "anchor_text", NOT_DEFINED, NOT_DEFINED,
        False, "", "", PINNED_LABELS,
    ),
}

_DETAIL_POSTINGS = "array<struct<slot:int,url:string,title:string,location:string,post_date:string>>"


class DetailRun:
    """One run of a detail-page report variant."""

    def __init__(self, startups: DataFrame, index: DataFrame, variant: DetailVariant, pins: DataFrame | None = None):
        self.startups = startups
        self.index = index
        self.v = variant
        self.pins = pins

    @cached_property
    def roster(self) -> DataFrame:
        return self.startups.withColumn("site", normalize_website("website_url", self.v.discovery.site_rule)).withColumn(
            "name_key", name_key("startup")
        )

    @cached_property
    def sites(self) -> DataFrame:
        distinct = self.roster.filter(F.col("site").isNotNull()).select("site").distinct()
        s = materialize(discover_careers(distinct, self.index, self.v.discovery))
        return materialize(discover_listing(s, self.index, self.v.discovery))

    @cached_property
    def listing_postings(self) -> DataFrame:
        """Per distinct listing page, its detail postings in slot order (at most ``cap``).

        Postings depend only on the listing URL, so a listing shared by many
        sites has its candidates and detail pages looked up once.
        """
        keys = self.sites.select("listing_url").filter(F.col("listing_url").isNotNull()).distinct()
        cands = detail_candidates(keys, self.index, self.v.rules)
        rows = detail_postings(cands, self.index, self.v.rules, group_col="listing_url")
        title = F.col("h1") if self.v.title_field == "h1" else F.col("anchor_text")
        if self.v.title_field == "h1":
            title = F.coalesce(title, F.lit(NOT_SPECIFIED))
        post = F.col("posted") if self.v.date_from_page else F.lit(None).cast("string")
        return materialize(rows.groupBy("listing_url").agg(
            F.array_sort(F.collect_list(F.struct(
                F.col("slot"), F.col("url"), title.alias("title"), F.col(self.v.location_field).alias("location"),
                post.alias("post_date"),
            ))).alias("detail")
        ))

    @cached_property
    def companies(self) -> DataFrame:
        s = left_join_spread(self.sites, self.listing_postings, "listing_url")
        c = join_on_site(self.roster, s).withColumn(
            "detail", F.coalesce("detail", F.array().cast(_DETAIL_POSTINGS))
        ).withColumn("n_jobs", F.size("detail"))
        outcome = (
            F.when(F.col("site").isNull(), F.lit("no_site"))
            .when(F.col("careers_url").isNull(), F.lit("no_careers"))
            .when(F.col("n_jobs") == 0, F.lit("no_postings"))
            .otherwise(F.lit("found"))
        )
        c = c.withColumn("outcome", outcome)
        lab = self.v.labels
        c = c.withColumn("scraping_status", _label(F.col("outcome"), lab))
        if lab.ranks is not None:
            c = c.withColumn("rank", outcome_rank(F.col("outcome"), lab.ranks))
        if self.pins is not None:
            c = apply_pins(c, self.pins, "rank", F.col("n_jobs") > 0, status_col="scraping_status")
        return c

    def sibling(self, variant: DetailVariant) -> DetailRun:
        """A run of another variant; pages found by the same rules are not looked for again."""
        run = DetailRun(self.startups, self.index, variant)
        if variant.discovery == self.v.discovery:
            run.sites = self.sites
        return run

    def report_columns(self, slots: int, with_date: bool):
        """Wide slot cells with this variant's labels for missing values."""
        v = self.v
        cols = {}
        for i in range(1, slots + 1):
            job = F.get(F.col("detail"), i - 1)
            filled = job.isNotNull()
            unused = F.lit(v.unused).cast("string")
            cols[f"job_post{i}_url"] = F.when(filled, job["url"]).otherwise(unused)
            cols[f"job_post{i}_title"] = F.when(filled, job["title"]).otherwise(unused)
            loc = job["location"] if v.missing_location is None else F.coalesce(job["location"], F.lit(v.missing_location))
            cols[f"job{i}_location"] = F.when(filled, loc).otherwise(unused)
            if with_date:
                date = F.coalesce(job["post_date"], F.lit(v.missing_date)) if v.date_from_page else F.lit(v.missing_date)
                cols[f"job{i}_post_date"] = F.when(filled, date).otherwise(unused)
        page = {}
        for name, src in (("careers_page_url", "careers_url"), ("job_listings_page_url", "listing_url")):
            found = F.col("careers_url").isNotNull()
            value = F.when(found, F.col(src))
            page[name] = value if v.page_missing is None else F.coalesce(value, F.lit(v.page_missing))
        return page, cols


def _label(outcome, lab: Labels):
    return (
        F.when(outcome == "no_site", F.lit(lab.no_site))
        .when(outcome == "no_careers", F.lit(lab.no_careers))
        .when(outcome == "no_postings", F.lit(lab.no_postings))
        .otherwise(F.lit(lab.found))
    )


def outcome_rank(outcome, ranks):
    return (
        F.when(outcome == "no_site", F.lit(ranks[0]))
        .when(outcome == "no_careers", F.lit(ranks[1]))
        .when(outcome == "no_postings", F.lit(ranks[2]))
        .otherwise(F.lit(ranks[3]))
    ).cast("int")


def _slot_names(i, with_date):
    names = [f"job_post{i}_url", f"job_post{i}_title", f"job{i}_location"]
    return names + ([f"job{i}_post_date"] if with_date else [])


def detail_report(run: DetailRun, slots: int = 3, with_date: bool = False, extra_slots: int = 0,
                  rank: bool = False, run_ts: str | None = None) -> DataFrame:
    """The wide report: roster columns, page cells, slot cells and the status.

    With ``extra_slots`` the slots beyond the first three follow the status
    column (urls and titles first, then locations), as the seven-posting
    report lays them out.
    """
    page, cols = run.report_columns(slots + extra_slots, with_date)
    c = run.companies.withColumns({**page, **cols})
    out = ["row_id", "startup", "website_url", "careers_page_url", "job_listings_page_url"]
    for i in range(1, slots + 1):
        out += _slot_names(i, with_date)
    out.append("scraping_status")
    if extra_slots:
        extra = list(range(slots + 1, slots + extra_slots + 1))
        out += [n for i in extra for n in (f"job_post{i}_url", f"job_post{i}_title")]
        out += [f"job{i}_location" for i in extra]
    if rank:
        out.append("rank")
    df = c.select(*out)
    if run_ts is not None:
        df = df.withColumn("run_ts", run_instant(run_ts))
    return df.orderBy("rank", "row_id") if rank else df


def detail_jobs(run: DetailRun, with_date: bool = True) -> DataFrame:
    """Detail postings per company, one row per slot."""
    c = run.companies.filter(F.col("n_jobs") > 0)
    e = c.select("row_id", F.explode("detail").alias("p"))
    cols = ["row_id", F.col("p")["slot"].alias("slot"), F.col("p")["title"].alias("title"),
            F.col("p")["url"].alias("url"), F.col("p")["location"].alias("location")]
    if with_date:
        cols.append(F.col("p")["post_date"].alias("post_date"))
    return e.select(*cols)
