"""The long job report: one row per posting or job-board placeholder.

This variant takes websites exactly as typed, finds the careers link by its
href alone, counts a page live only with status 200, and reads postings
either from an applicant tracking board's anchors or, on an ordinary
careers page, from its first long list-item or division texts.  A company
without a careers page or postings gets one job-board search placeholder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions.text import contains_any
from hiremap.functions.urls import resolve_urls
from hiremap.operators.discovery import first_resolved, with_page
from hiremap.session import materialize
from hiremap.profiles import INDEED_SEARCH_PREFIX, LONG_ATS_MARKERS, LONG_CAREERS_WORDS

CAREER_PAGE = "Career Page"
NOT_SPECIFIED = "Not specified"
CAP = 3
_ROWS = "array<struct<job_title:string,job_link:string>>"


class LongRun:
    def __init__(self, startups: DataFrame, index: DataFrame, cap: int = CAP):
        self.startups = startups
        self.index = index
        self.cap = cap

    @cached_property
    def roster(self) -> DataFrame:
        return self.startups.filter(F.col("website_url").isNotNull()).select("row_id", "startup", "website_url")

    @cached_property
    def sites(self) -> DataFrame:
        """Per distinct website: careers URL, whether it is a board, and its posting rows."""
        sites = self.roster.select(F.col("website_url").alias("site")).distinct()
        home = with_page(
            sites, "site", self.index, "home",
            links_filter=lambda l: contains_any(F.lower(l["href"]), LONG_CAREERS_WORDS), extra=("status",),
        )
        home = materialize(home.withColumn(
            "careers_url", F.when(F.col("home_status") == 200, first_resolved(F.col("site"), F.col("home_links")))
        ).drop("home_links"))
        page = with_page(
            home, "careers_url", self.index, "careers",
            links_filter=lambda l: (F.length(l["text_tight"]) > 5) & F.lower(l["href"]).contains("job"),
            extra=("status", "blocks"),
        )
        is_board = contains_any(F.col("careers_url"), LONG_ATS_MARKERS)
        resolved = resolve_urls(F.col("careers_url"), F.transform("careers_links", lambda l: l["href"]))
        board_rows = F.slice(F.filter(
            F.transform(F.arrays_zip(F.col("careers_links").alias("a"), resolved.alias("u")),
                        lambda z: F.struct(z["a"]["text_tight"].alias("job_title"), z["u"].alias("job_link"))),
            lambda r: r["job_link"].isNotNull(),
        ), 1, self.cap)
        card_rows = F.transform(
            F.slice(F.filter("careers_blocks", lambda b: F.length(b) > 10), 1, self.cap),
            lambda b: F.struct(b.alias("job_title"), F.col("careers_url").alias("job_link")),
        )
        rows = F.when(F.col("careers_status") == 200, F.when(is_board, board_rows).otherwise(card_rows))
        return page.select(
            "site", "careers_url", is_board.alias("is_board"),
            F.coalesce(rows, F.array().cast(_ROWS)).alias("rows"),
        )

    @cached_property
    def companies(self) -> DataFrame:
        return self.roster.join(self.sites, self.roster["website_url"] == self.sites["site"], "left").drop("site")

    def posting_rows(self, board: bool | None = None) -> DataFrame:
        c = self.companies
        if board is not None:
            c = c.filter(F.col("is_board") == board)
        c = c.filter(F.size("rows") > 0)
        return c.select("row_id", "startup", F.posexplode("rows").alias("i", "r")).select(
            "row_id", (F.col("i") + 1).cast("int").alias("slot"), F.col("startup").alias("company"),
            F.col("r")["job_title"].alias("job_title"), F.lit(NOT_SPECIFIED).alias("location"),
            F.col("r")["job_link"].alias("job_link"), F.lit(CAREER_PAGE).alias("source"),
        )

    def placeholders(self) -> DataFrame:
        c = self.companies.filter(F.coalesce(F.size("rows"), F.lit(0)) == 0)
        link = F.concat(F.lit(INDEED_SEARCH_PREFIX), F.coalesce(F.col("startup"), F.lit("")))
        return c.select(
            "row_id", F.col("startup").alias("company"), F.lit("Jobs on Indeed").alias("job_title"),
            F.lit("Check link").alias("location"), link.alias("job_link"), F.lit("Indeed").alias("source"),
        )

    def report(self) -> DataFrame:
        """Posting rows and placeholders in one pass over the companies."""
        c = self.companies
        link = F.concat(F.lit(INDEED_SEARCH_PREFIX), F.coalesce(F.col("startup"), F.lit("")))
        career = F.transform("rows", lambda r: F.struct(
            r["job_title"].alias("job_title"), F.lit(NOT_SPECIFIED).alias("location"),
            r["job_link"].alias("job_link"), F.lit(CAREER_PAGE).alias("source"),
        ))
        indeed = F.array(F.struct(
            F.lit("Jobs on Indeed").alias("job_title"), F.lit("Check link").alias("location"),
            link.alias("job_link"), F.lit("Indeed").alias("source"),
        ))
        out = F.when(F.coalesce(F.size("rows"), F.lit(0)) > 0, career).otherwise(indeed)
        return c.select("row_id", F.col("startup").alias("company"), F.posexplode(out).alias("i", "r")).select(
            "row_id", (F.col("i") + 1).cast("int").alias("slot"), "company",
            F.col("r")["job_title"].alias("job_title"), F.col("r")["location"].alias("location"),
            F.col("r")["job_link"].alias("job_link"), F.col("r")["source"].alias("source"),
        )
