"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``startups``, ``web_pages``, ``prior_reports``, ``pins``,
``crawl_queue``, ``live_web`` and the shared ``pages`` as Parquet) and returns the job's
result DataFrame.

Writing results is separate (see :mod:`hiremap.sources.sinks`), so a job can
be inspected, tested or written to any sink.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.operators import pages as page_ops
from hiremap.operators import spans
from hiremap.plans import crawl, detail, history, outputs, page_uses, reach, roster, rule_sets, tiered, views, web
from hiremap.plans.detail import DetailRun
from hiremap.plans.long import LongRun
from hiremap.plans.ranked import RankedRun, run_instant
from hiremap.profiles import (
    FINAL_NETWORK, LOOSE_NETWORK, PRESENCE_LISTING, RUN_TS_DEFAULT, TIERED_LISTING, WIDE_PREFIX_DISCOVERY,
)
from hiremap.session import checkpoint_dir, materialize
from hiremap.sources import fetch, parsed, tables


def load_index(spark: SparkSession, data_dir: str, detail: bool = False, blocks: bool = False) -> DataFrame:
    """Current pages as stored now, parsed once for the hops of one job.

    If the session names a store of parsed pages, only fetches that it lacks
    are parsed.
    """
    store = parsed.store_folder(spark, tables.table_path(data_dir, "web_pages"))
    if store:
        return parsed.stored_index(spark, store, tables.web_pages(spark, data_dir))
    return materialize(page_ops.page_index(tables.web_pages(spark, data_dir), detail=detail, blocks=blocks))


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current page per url_key without bodies: enough for liveness lookups."""
    return page_ops.page_snapshot_latest(tables.web_pages(spark, data_dir).drop("html"))


def ranked_run(spark: SparkSession, data_dir: str, **options) -> RankedRun:
    """A ranked-report run over the folder's roster, pages and pins.

    The jobs built on it take the same ``options``: ``run_ts``, the time of the
    run, and ``network_base``, the address of the professional network.
    """
    return RankedRun(
        tables.startups(spark, data_dir), load_index(spark, data_dir), tables.pins(spark, data_dir), **options
    )


# -- the ranked report and its sheets ------------------------------------------

def ranked_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Every roster company ranked by how complete its discovered postings are."""
    return ranked_run(spark, data_dir, **options).report()


def run_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Companies processed, with and without postings, and total postings."""
    return ranked_run(spark, data_dir, **options).summary()


def methodology_sheet(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Method steps and summary counts, the sheet written beside the report."""
    return ranked_run(spark, data_dir, **options).methodology()


# -- hops of the ranked report -------------------------------------------------

def home_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster site's current home page and whether it is live."""
    return roster.home_page_lookup(tables.startups(spark, data_dir), load_snapshot(spark, data_dir))


def probe_careers_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """First live conventional careers path of each site with a live home page."""
    return roster.probe_careers_paths(tables.startups(spark, data_dir), load_snapshot(spark, data_dir))


def discover_careers_page(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Careers page per company: home-page link, else a live conventional path."""
    return views.discovered_careers(ranked_run(spark, data_dir, **options))


def discover_listing_page(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Listing page one hop from the careers page: ATS board or the page itself."""
    return views.discovered_listing(ranked_run(spark, data_dir, **options))


def listing_jobs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Up to three postings per company from its listing page's anchors."""
    return views.own_postings(ranked_run(spark, data_dir, **options))


def network_jobs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Postings on each company's professional-network jobs page."""
    return views.all_network_postings(ranked_run(spark, data_dir, **options))


def network_fallback(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Own postings, or network postings for companies with none of their own."""
    return views.network_fallback(ranked_run(spark, data_dir, **options))


def dedupe_links(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """First qualifying posting link per company and exact URL, with copies."""
    return views.qualifying_links(ranked_run(spark, data_dir, **options))


def company_job_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Postings per company, how many carry a location, and whether a careers page was found."""
    return views.job_stats(ranked_run(spark, data_dir, **options))


def completeness_rank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank 2 to 8 per company from its posting count, located postings and careers page."""
    return views.base_rank(ranked_run(spark, data_dir, **options))


def apply_pins(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Ranks and status labels after fixed pins by normalised company name."""
    return views.pinned_ranks(ranked_run(spark, data_dir, **options))


def jobs_wide(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Numbered posting columns per company with at least one posting."""
    return views.jobs_wide(ranked_run(spark, data_dir, **options))


def dead_careers_links(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Careers links counted as found although they lead nowhere usable."""
    return views.dead_careers_links(ranked_run(spark, data_dir, **options))


def missed_careers_phrases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Link texts that lead to postings on home pages where no careers keyword matched."""
    return views.missed_careers_phrases(ranked_run(spark, data_dir, **options))


def open_positions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Every open position on the companies' own listings, once, with the day it was posted."""
    index = load_index(spark, data_dir, detail=True)
    return views.open_positions(RankedRun(tables.startups(spark, data_dir), index, None, **options))


# -- hiring analytics ----------------------------------------------------------

def hiring_by_location(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Postings and hiring companies per location label."""
    return views.hiring_by_location(ranked_run(spark, data_dir, **options))


def hiring_by_sector(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Companies, hiring companies, postings and careers pages per roster sector."""
    return views.hiring_by_sector(ranked_run(spark, data_dir, **options))


def ats_platform_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Companies whose careers page leads to each ATS platform, and their postings."""
    return views.ats_platform_share(ranked_run(spark, data_dir, **options))


def discovery_funnel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """How many roster companies survive each discovery step."""
    return views.discovery_funnel(ranked_run(spark, data_dir, **options))


def title_frequency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The hundred most common normalised titles of own-site postings."""
    return views.title_frequency(ranked_run(spark, data_dir, **options))


def posting_hosts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Hosts the report's postings live on, with companies, postings and whether they are ATS boards."""
    return views.posting_hosts(ranked_run(spark, data_dir, **options))


def approx_distinct_titles_by_location(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Approximate distinct titles per location label, from a mergeable sketch."""
    return views.approx_distinct_titles_by_location(ranked_run(spark, data_dir, **options))


# -- roster --------------------------------------------------------------------

def normalize_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed website as a site URL under both website rules."""
    return roster.website_rules(tables.startups(spark, data_dir))


def company_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's first host label and its professional-network jobs page."""
    return roster.company_slugs(tables.startups(spark, data_dir))


def roster_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated roster rows: name key, site, and why a row cannot be processed."""
    return roster.roster_intake(tables.startups(spark, data_dir))


def duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site identities that two or more roster rows share."""
    return roster.duplicate_companies(tables.startups(spark, data_dir))


# -- stored pages --------------------------------------------------------------

def page_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current page per normalised URL, with the live flag every lookup uses."""
    return page_ops.page_snapshot_latest(tables.web_pages(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor with an href of every stored page, in document order."""
    return page_ops.extract_links(tables.web_pages(spark, data_dir))


def shared_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors of the shared raw page table with their resolved URLs."""
    return page_ops.shared_page_links(tables.shared_pages(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted href made absolute against its page's requested URL."""
    return page_ops.resolve_links(tables.web_pages(spark, data_dir))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole visible text of each stored page."""
    return page_ops.extract_page_text(tables.web_pages(spark, data_dir))


def extract_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first h1 of each stored page."""
    return page_ops.extract_heading(tables.web_pages(spark, data_dir))


def extract_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tight text of the first ten li or div elements of each page."""
    return page_ops.extract_blocks(tables.web_pages(spark, data_dir))


def anchor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor classified by the keyword tests the hops use."""
    return web.anchor_flags(tables.web_pages(spark, data_dir))


def split_title_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anchor's text split into job title and location."""
    return web.split_titles(tables.web_pages(spark, data_dir))


def detail_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location words found in each page's text, under three word lists."""
    return web.detail_locations(tables.web_pages(spark, data_dir))


def posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting-date phrase or year found in each page's text."""
    return web.posted_dates(tables.web_pages(spark, data_dir))


def host_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes and latency per host, for throttling and spotting failing sites."""
    return web.host_fetch_health(tables.web_pages(spark, data_dir).drop("html"))


def page_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs fetched more than once with their first and last outcome."""
    return web.page_status_changes(tables.web_pages(spark, data_dir).drop("html"))


def stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages older than the freshness limit at report time."""
    return web.stale_pages(tables.web_pages(spark, data_dir).drop("html"), RUN_TS_DEFAULT)


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts the live stored pages link to, and how often."""
    return web.host_link_graph(tables.web_pages(spark, data_dir))


def approx_distinct_job_links_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job-looking links per target host: exact count, approximate distinct URLs."""
    return web.approx_distinct_job_links_by_host(tables.web_pages(spark, data_dir))


# -- crawl queue ---------------------------------------------------------------

def fetch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued requests still without a stored fetch, one per url_key, to restart a crawl."""
    return crawl.fetch_resume(tables.crawl_queue(spark, data_dir), tables.web_pages(spark, data_dir).select("url"))


def page_fetch(spark: SparkSession, data_dir: str, fetched_at: str = RUN_TS_DEFAULT) -> DataFrame:
    """One wave of the crawl queue: rows to append to the page store, answered from ``live_web``."""
    return fetch.recorded_answers(
        tables.crawl_queue(spark, data_dir), tables.web_pages(spark, data_dir).select("url"),
        tables.live_web(spark, data_dir), run_instant(fetched_at),
    )


def answers_folder(spark: SparkSession, kind: str, data_dir: str, run_ts: str) -> str:
    """Where a crawl of this table folder and run time keeps its answers if the caller names no folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared}/{kind}-{hashlib.sha256(f'{data_dir}\n{run_ts}'.encode()).hexdigest()[:16]}"


def crawl_to_report(spark: SparkSession, data_dir: str, store: str | None = None, **options) -> DataFrame:
    """The ranked report after fetching every page it lacked from ``live_web``.

    Fetched pages are kept under ``store``, where a later crawl goes on from
    them.  By default that is a folder in the shared checkpoint folder, one
    for each table folder and run time, so a crawl that stopped is continued.
    """
    web = tables.live_web(spark, data_dir)
    run_ts = options.get("run_ts", RUN_TS_DEFAULT)
    fetched_at = run_instant(run_ts)
    return crawl.crawl_to_report(
        tables.startups(spark, data_dir), tables.web_pages(spark, data_dir), tables.pins(spark, data_dir),
        lambda requests: fetch.recorded_answers(requests, None, web, fetched_at),
        store or answers_folder(spark, "pages", data_dir, run_ts), **options,
    ).report()


def recrawl_news(spark: SparkSession, data_dir: str, store: str | None = None, **options) -> DataFrame:
    """Postings that appeared or went since the stored pages, from a new visit to every site in ``live_web``.

    Answers are kept under ``store``, apart from the old pages; by default in a
    folder of this table folder and run time, where a stopped visit goes on.
    """
    startups, web = tables.startups(spark, data_dir), tables.live_web(spark, data_dir)
    run_ts = options.get("run_ts", RUN_TS_DEFAULT)
    new = crawl.crawl_to_report(
        startups, tables.web_pages(spark, data_dir).where("false"), None,
        lambda requests: fetch.recorded_answers(requests, None, web, run_instant(run_ts), newest=True),
        store or answers_folder(spark, "recrawl", data_dir, run_ts), network=None, **options,
    )
    return history.posting_news(RankedRun(startups, load_index(spark, data_dir), None, network=None, **options), new)


def recheck_positions(spark: SparkSession, data_dir: str, store: str | None = None, **options) -> DataFrame:
    """Every open position asked for again in ``live_web``: still open, closed, or unknown.

    Answers are kept as :func:`recrawl_news` keeps them.
    """
    web, run_ts = tables.live_web(spark, data_dir), options.get("run_ts", RUN_TS_DEFAULT)
    positions = materialize(open_positions(spark, data_dir, **options))
    answers = crawl.ask_again(
        positions.select("url"),
        lambda requests, stored: fetch.recorded_answers(requests, stored, web, run_instant(run_ts), newest=True),
        store or answers_folder(spark, "recheck", data_dir, run_ts),
    )
    return crawl.recheck_positions(positions, answers)


def crawl_schedule(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS_DEFAULT) -> DataFrame:
    """When each outstanding request starts if every host gets one at a time, in ten-minute waves."""
    return crawl.crawl_schedule(fetch_resume(spark, data_dir), run_instant(run_ts))


def queue_backlog_by_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding fetch backlog per hop."""
    return crawl.queue_backlog_by_hop(fetch_resume(spark, data_dir))


# -- earlier reports -----------------------------------------------------------

def prior_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest earlier report row per roster row."""
    return history.prior_report_latest(tables.prior_reports(spark, data_dir))


def report_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per earlier report run."""
    return history.report_history_trend(tables.prior_reports(spark, data_dir))


def new_postings_since_prior(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Postings this run found that the latest earlier report did not list."""
    return history.new_postings_since_prior(ranked_run(spark, data_dir, **options), tables.prior_reports(spark, data_dir))


def removed_postings_since_prior(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Postings the latest earlier report listed that this run no longer finds."""
    return history.removed_postings_since_prior(ranked_run(spark, data_dir, **options), tables.prior_reports(spark, data_dir))


def company_status_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Each company's job status against its latest earlier report."""
    return history.company_status_changes(ranked_run(spark, data_dir, **options), tables.prior_reports(spark, data_dir))


def report_diff_by_slot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Posting slots that a refresh would change in each company's latest earlier report."""
    return history.report_diff_by_slot(ranked_run(spark, data_dir, **options), tables.prior_reports(spark, data_dir))


def posting_lifetimes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """How long each posting stayed listed over all report runs, this one included."""
    return history.posting_lifetimes(ranked_run(spark, data_dir, **options), tables.prior_reports(spark, data_dir))


def report_change_feed(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Day by day, the ranked report rows that new fetches changed, with the rank before."""
    index = materialize(spans.index_by_day(page_ops.parse_fetches(tables.web_pages(spark, data_dir))))
    return history.report_change_feed(RankedRun(tables.startups(spark, data_dir), index, tables.pins(spark, data_dir), **options))


BACKFILL_TIMES = ("2025-11-15 00:00:00", "2025-12-01 00:00:00", "2025-12-15 00:00:00")


def ranked_report_backfill(spark: SparkSession, data_dir: str, run_times=BACKFILL_TIMES, path: str | None = None,
                           **options) -> DataFrame:
    """The ranked report as it stood at several past times, written as snapshots under ``path`` and read back."""
    path = path or f"{checkpoint_dir(spark)}/backfill-{uuid.uuid4().hex}"
    outputs.write_backfill(tables.startups(spark, data_dir), tables.web_pages(spark, data_dir),
                           tables.pins(spark, data_dir), run_times, path, **options)
    return spark.read.parquet(path).drop("run_second")


def ranked_report_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """This run's report merged onto the latest earlier report of each company."""
    return history.ranked_report_refresh(ranked_run(spark, data_dir, **options), tables.prior_reports(spark, data_dir))


# -- detail-page reports -------------------------------------------------------

def detail_run(spark: SparkSession, data_dir: str, variant: str, pins: bool = False) -> DetailRun:
    """A run of one detail-page report variant (see ``plans.detail.VARIANTS``)."""
    return DetailRun(
        tables.startups(spark, data_dir), load_index(spark, data_dir, detail=True), detail.VARIANTS[variant],
        tables.pins(spark, data_dir) if pins else None,
    )


def detail_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose links lead to live detail pages; dead links let later ones fill the cap."""
    return detail.detail_jobs(detail_run(spark, data_dir, "jobs"))


def detail_jobs_cap_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings from the first three distinct links, dead ones dropped afterwards."""
    return detail.detail_jobs(detail_run(spark, data_dir, "cap_first"), with_date=False)


def detail_report_cap_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide report from the first three distinct detail links; dead ones dropped after."""
    return detail.detail_report(detail_run(spark, data_dir, "cap_first"))


def detail_report_seven(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS_DEFAULT) -> DataFrame:
    """Wide report with up to seven detail postings, stamped with the run for snapshots."""
    return detail.detail_report(detail_run(spark, data_dir, "seven"), extra_slots=4, run_ts=run_ts)


def detail_report_blank_location(spark: SparkSession, data_dir: str, run_ts: str = RUN_TS_DEFAULT) -> DataFrame:
    """Wide detail report leaving a missing location empty, stamped with the run."""
    return detail.detail_report(detail_run(spark, data_dir, "blank_location"), run_ts=run_ts)


def detail_report_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide detail report with posted dates and a status rank, ordered by status."""
    return detail.detail_report(detail_run(spark, data_dir, "dated"), with_date=True, rank=True)


def detail_report_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide detail report without an href deny list, meant to replace its roster."""
    return detail.detail_report(detail_run(spark, data_dir, "staged"), with_date=True)


def detail_report_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide detail report with pins and a tiered rank, restricted to report columns."""
    return detail.detail_report(detail_run(spark, data_dir, "pinned", pins=True), with_date=True, rank=True)


def status_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per company with the dated report's label and rank and the pinned report's tier."""
    c = detail_run(spark, data_dir, "dated").companies
    return c.select(
        "row_id", "outcome", F.col("scraping_status").alias("dated_status"), F.col("rank").alias("dated_rank"),
        detail.outcome_rank(F.col("outcome"), detail.PINNED_LABELS.ranks).alias("pinned_rank"),
    )


# -- tiered reports ------------------------------------------------------------

def tiered_run(spark: SparkSession, data_dir: str, presence: bool, index: DataFrame | None = None, **options) -> RankedRun:
    """A listing run with the tiered reports' rules, without pins (they apply later)."""
    return RankedRun(
        tables.startups(spark, data_dir), index if index is not None else load_index(spark, data_dir), None,
        discovery=WIDE_PREFIX_DISCOVERY, listing=PRESENCE_LISTING if presence else TIERED_LISTING,
        network=FINAL_NETWORK if presence else LOOSE_NETWORK, fallback=not presence, **options,
    )


def tiered_report_network_postings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Wide report with network postings as fallback and a tiered rank."""
    return tiered.tiered_report(tiered_run(spark, data_dir, False, **options), tables.pins(spark, data_dir), presence=False)


def tiered_report_network_presence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Wide report marking companies whose network jobs page is live."""
    return tiered.tiered_report(tiered_run(spark, data_dir, True, **options), tables.pins(spark, data_dir), presence=True)


def network_presence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Companies with no own postings whose professional-network jobs page is live."""
    return tiered.network_presence(tiered_run(spark, data_dir, True, **options))


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status labels of each report family side by side, one row per company."""
    index = load_index(spark, data_dir, detail=True)
    startups = tables.startups(spark, data_dir)
    ranked = RankedRun(startups, index, None).companies.select("row_id", "job_status")
    simple = DetailRun(startups, index, detail.VARIANTS["cap_first"]).companies.select(
        "row_id", F.col("scraping_status").alias("simple_status"))
    staged = DetailRun(startups, index, detail.VARIANTS["staged"]).companies.select(
        "row_id", F.col("scraping_status").alias("staged_status"))
    presence = tiered.tiered_companies(tiered_run(spark, data_dir, True, index), None, True).select(
        "row_id", F.col("scraping_status").alias("presence_status"))
    return ranked.join(simple, "row_id").join(staged, "row_id").join(presence, "row_id")


# -- the long report -----------------------------------------------------------

def long_run(spark: SparkSession, data_dir: str) -> LongRun:
    """A long-report run; its page index also holds list-item and division blocks."""
    return LongRun(tables.startups(spark, data_dir), load_index(spark, data_dir, blocks=True))


def long_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting or job-board placeholder per company."""
    return long_run(spark, data_dir).report()


def ats_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-report rows read from careers URLs that are ATS boards."""
    return long_run(spark, data_dir).posting_rows(board=True).drop("company")


def card_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-report rows read from the long text blocks of other careers pages."""
    return long_run(spark, data_dir).posting_rows(board=False).drop("company")


def indeed_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job-board search placeholder of companies the long report finds nothing for."""
    return long_run(spark, data_dir).placeholders()


def rule_set_comparison(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Hiring companies and postings that each of the ten reports finds or misses over the same pages."""
    startups, index = tables.startups(spark, data_dir), load_index(spark, data_dir, detail=True, blocks=True)
    return rule_sets.rule_set_comparison({
        "ranked_report": RankedRun(startups, index, None, **options),
        "tiered_report_network_postings": tiered_run(spark, data_dir, False, index, **options),
        "tiered_report_network_presence": tiered_run(spark, data_dir, True, index, **options),
    }, startups, index)


# -- crawl planning ------------------------------------------------------------

def missing_page_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Requests the ranked report makes that no stored page answers."""
    return views.missing_page_requests(ranked_run(spark, data_dir, **options), tables.web_pages(spark, data_dir).select("url"))


def report_page_uses(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The pages each company's report row rests on, so that new fetches show which rows to rebuild."""
    return page_uses.report_page_uses(ranked_run(spark, data_dir, **options))


def not_found_reasons(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Companies that list no jobs, told from those whose pages were never fetched or failed."""
    return page_uses.not_found_reasons(ranked_run(spark, data_dir, **options))


def site_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-site pages reachable from each live home page, with link depth up to four."""
    return reach.site_reachability(tables.startups(spark, data_dir), load_index(spark, data_dir))


def overlooked_postings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Postings on the sites and linked job boards of companies for which the report found none."""
    return reach.overlooked_postings(ranked_run(spark, data_dir, **options))
