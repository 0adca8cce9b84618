"""Views of one ranked-report run: hops, postings, ranks and hiring analytics.

Each function takes a :class:`~hiremap.plans.ranked.RankedRun` and returns a
DataFrame; none of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions.text import (
    contains_any, first_contained, href_ok, normalize_title, one_space, split_title_location, title_ok,
)
from hiremap.functions.urls import resolve_urls, strip_trailing_slashes, url_host, url_key, with_url_key
from hiremap.operators.discovery import with_page
from hiremap.operators.postings import network_postings
from hiremap.plans.ranked import NOT_MENTIONED, RankedRun, slot_columns
from hiremap.profiles import APPROX_LG_K, ATS_MARKERS, ListingRules


def _with_site(run: RankedRun) -> DataFrame:
    return run.companies.filter(F.col("site").isNotNull())


def discovered_careers(run: RankedRun) -> DataFrame:
    return _with_site(run).select("row_id", "careers_url", F.col("careers_source").alias("source"))


def discovered_listing(run: RankedRun) -> DataFrame:
    return run.companies.filter(F.col("careers_url").isNotNull()).select(
        "row_id", "listing_url", F.col("listing_tier").alias("tier")
    )


def own_postings(run: RankedRun) -> DataFrame:
    """The listing-page postings of every company (no network fallback)."""
    c = run.companies.filter(F.size("postings") > 0)
    return c.select("row_id", F.posexplode("postings").alias("i", "p")).select(
        "row_id", (F.col("i") + 1).cast("int").alias("slot"),
        F.col("p")["title"].alias("title"), F.col("p")["url"].alias("url"),
        F.col("p")["location"].alias("location"), F.col("p")["post_date"].alias("post_date"),
    )


def all_network_postings(run: RankedRun) -> DataFrame:
    """Network-page postings of every company with a site, whatever its own postings."""
    s = network_postings(run.sites, run.index, run.network, run.network_base, run.post_date)
    s = s.filter(F.size("network_postings") > 0).select("site", "network_postings")
    c = run.roster.join(s, "site", "inner")
    return c.select("row_id", F.posexplode("network_postings").alias("i", "p")).select(
        "row_id", (F.col("i") + 1).cast("int").alias("slot"),
        F.col("p")["title"].alias("title"), F.col("p")["url"].alias("url"),
        F.col("p")["location"].alias("location"), F.col("p")["post_date"].alias("post_date"),
    )


def network_presence(run: RankedRun) -> DataFrame:
    """Companies with a site, no own postings and a live network jobs page."""
    c = _with_site(run).filter((F.size("postings") == 0) & F.col("network_live"))
    return c.select("row_id", "network_url")


def posting_link_test(rules: ListingRules):
    """Whether an anchor's text and href look like a posting's."""
    def test(link):
        return title_ok(link[rules.text_form], rules.min_len, rules.denied_titles) & href_ok(
            link["href"], rules.job_words, rules.denied_href
        )
    return test


def site_posting_links(run: RankedRun) -> DataFrame:
    """Per site and exact resolved URL: the earliest qualifying anchor's position and text, and its copies."""
    s = run.sites.select("site", "listing_url")
    page = with_page(s, "listing_url", run.index, "q", links_filter=posting_link_test(run.listing)).filter("q_live")
    resolved = resolve_urls(F.col("listing_url"), F.transform("q_links", lambda l: l["href"]))
    pairs = page.select("site", F.explode(F.arrays_zip(F.col("q_links").alias("a"), resolved.alias("u"))).alias("z"))
    anchor = F.col("z")["a"]
    return pairs.filter(F.col("z")["u"].isNotNull()).groupBy("site", F.col("z")["u"].alias("url")).agg(
        F.min(anchor["pos"]).alias("pos"), F.min_by(anchor[run.listing.text_form], anchor["pos"]).alias("text"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def qualifying_links(run: RankedRun) -> DataFrame:
    """Per company and exact resolved URL: earliest qualifying anchor and copies."""
    return run.roster.select("row_id", "site").join(site_posting_links(run), "site").select(
        "row_id", "url", F.col("pos").cast("int"), F.col("n_copies").cast("long")
    )


def job_stats(run: RankedRun) -> DataFrame:
    return run.companies.select("row_id", "n_jobs", "n_located", "careers_found")


def base_rank(run: RankedRun) -> DataFrame:
    return run.companies.select("row_id", F.col("base_rank").alias("rank"))


def pinned_ranks(run: RankedRun) -> DataFrame:
    return run.companies.select("row_id", "name_key", "rank", "forced_status", "pinned")


def jobs_wide(run: RankedRun) -> DataFrame:
    w = run.wide(run.companies.filter(F.col("n_jobs") > 0))
    cols = ["job_post1_url", "job_post1_title", "job_post2_url", "job_post2_title", "job_post3_url",
            "job_post3_title", "job1_location", "job1_post_date", "job2_location", "job2_post_date",
            "job3_location", "job3_post_date"]
    return w.select("row_id", *cols)


def network_fallback(run: RankedRun) -> DataFrame:
    return run.postings_long().select("row_id", "slot", "source", "title", "url", "location")


def hiring_by_location(run: RankedRun) -> DataFrame:
    p = run.postings_long().withColumn("location", F.coalesce("location", F.lit(NOT_MENTIONED)))
    return p.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("row_id").alias("n_companies")
    )


def ats_platform_share(run: RankedRun) -> DataFrame:
    c = run.companies.filter(F.col("listing_tier") == "ats").withColumn(
        "platform", first_contained(F.lower("listing_url"), ATS_MARKERS)
    ).filter(F.col("platform").isNotNull())
    n_own = F.size("postings")
    return c.groupBy("platform").agg(
        F.count_distinct("row_id").alias("n_companies"),
        F.count_distinct(F.when(n_own > 0, F.col("row_id"))).alias("n_with_postings"),
        F.coalesce(F.sum(n_own), F.lit(0)).cast("long").alias("n_postings"),
    )


def discovery_funnel(run: RankedRun) -> DataFrame:
    c = run.companies
    own = F.coalesce(F.size("postings"), F.lit(0))
    return c.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("site").isNotNull()).alias("n_with_site"),
        F.count_if(F.coalesce(F.col("home_live"), F.lit(False))).alias("n_home_live"),
        F.count_if(F.col("careers_url").isNotNull()).alias("n_careers"),
        F.count_if(F.col("careers_source") == "probe").alias("n_careers_by_probe"),
        F.count_if(F.col("listing_tier") == "ats").alias("n_listing_ats"),
        F.count_if(own > 0).alias("n_own_postings"),
        F.count_if(F.col("jobs_source") == "network").alias("n_network_fallback"),
        F.coalesce(F.sum("n_jobs"), F.lit(0)).cast("long").alias("n_postings"),
    )


def hiring_by_sector(run: RankedRun) -> DataFrame:
    c = run.companies
    return c.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count_if(F.col("n_jobs") > 0).alias("n_hiring"),
        F.coalesce(F.sum("n_jobs"), F.lit(0)).cast("long").alias("n_postings"),
        F.count_if(F.col("careers_url").isNotNull()).alias("n_careers"),
    )


def dead_careers_links(run: RankedRun) -> DataFrame:
    c = run.companies.filter((F.col("careers_source") == "link") & ~F.coalesce(F.col("careers_live"), F.lit(False)))
    reason = (
        F.when(F.col("careers_key").isNull(), F.lit("not_http"))
        .when(F.col("careers_page_id").isNull(), F.lit("missing"))
        .when(F.col("careers_status").isNull(), F.lit("failed"))
        .otherwise(F.lit("error"))
    )
    return c.select("row_id", "careers_url", reason.alias("reason"))


def title_frequency(run: RankedRun, top: int = 100) -> DataFrame:
    """The ``top`` most common normalised titles of own postings (a top-k report)."""
    p = own_postings(run).withColumn("title_norm", normalize_title("title")).filter(
        F.col("title_norm").isNotNull() & (F.col("title_norm") != "")
    )
    counts = p.groupBy("title_norm").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("row_id").alias("n_companies")
    )
    ranked = counts.orderBy(F.col("n_postings").desc(), F.col("title_norm").asc()).limit(top)
    w = Window.orderBy(F.col("n_postings").desc(), F.col("title_norm").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "title_norm", "n_postings", "n_companies")


def approx_distinct_titles_by_location(run: RankedRun) -> DataFrame:
    p = own_postings(run).withColumn("location", F.coalesce("location", F.lit(NOT_MENTIONED))).withColumn(
        "title_norm", normalize_title("title")
    )
    return p.groupBy("location").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title_norm", APPROX_LG_K)).cast("double").alias("n_titles"),
        F.count(F.lit(1)).alias("n_postings"),
    )


def report_wide_columns(with_date: bool = True, slots: int = 3):
    return [c for i in range(1, slots + 1) for c in slot_columns(i, with_date)]


HOP_ORDER = ("home", "probe", "careers", "listing", "network")


def page_requests(run: RankedRun) -> DataFrame:
    """Every page request the run makes, per company: (row_id, hop_no, hop, url)."""
    c = run.companies
    need_probe = F.coalesce(F.col("home_live"), F.lit(False)) & F.col("careers_link").isNull()
    probes = [
        F.struct(F.lit(1).alias("hop_no"), F.lit("probe").alias("hop"),
                 F.when(need_probe, F.concat(strip_trailing_slashes("site"), F.lit(p))).alias("url"))
        for p in run.discovery.probe_paths
    ]
    network = [] if run.network is None else [
        F.struct(F.lit(4).alias("hop_no"), F.lit("network").alias("hop"),
                 F.when(F.col("site").isNotNull() & (F.size("postings") == 0), F.col("network_url")).alias("url")),
    ]
    reqs = F.array(
        F.struct(F.lit(0).alias("hop_no"), F.lit("home").alias("hop"), F.col("site").alias("url")),
        *probes,
        F.struct(F.lit(2).alias("hop_no"), F.lit("careers").alias("hop"), F.col("careers_url").alias("url")),
        F.struct(F.lit(3).alias("hop_no"), F.lit("listing").alias("hop"), F.col("listing_url").alias("url")),
        *network,
    )
    return c.select("row_id", F.inline(reqs)).filter(F.col("url").isNotNull())


def missing_page_requests(run: RankedRun, web_pages: DataFrame) -> DataFrame:
    """Requests of the run that no stored page answers, one row per url_key."""
    stored = with_url_key(web_pages).select("url_key")
    r = with_url_key(page_requests(run))
    missing = r.join(stored, "url_key", "left_anti")
    g = missing.groupBy("url_key").agg(
        F.min(F.struct("hop_no", "hop")).alias("first"), F.count_distinct("row_id").alias("n_companies")
    )
    return g.select("url_key", F.col("first")["hop"].alias("hop"), "n_companies")


def posting_hosts(run: RankedRun) -> DataFrame:
    """Where postings live: per host of the posting URL, companies, postings and the share on ATS boards.

    Tells which boards and sites carry most of the hiring the report finds,
    which is where refetching effort pays off.
    """
    p = run.postings_long().withColumn("host", url_host("url")).filter(F.col("host").isNotNull())
    return p.groupBy("host", "source").agg(
        F.count_distinct("row_id").alias("n_companies"),
        F.count(F.lit(1)).alias("n_postings"),
    ).withColumn("is_ats", contains_any(F.col("host"), ATS_MARKERS))


def open_positions(run: RankedRun) -> DataFrame:
    """Every position on the companies' own listings that is not known to be closed, once per url_key.

    The run's index must hold posting details.  A position whose stored page is
    dead is closed; one never fetched counts as open.  ``posted_on`` is the UTC
    day of the page's fetch less the days its text says it has been up.
    """
    links = with_url_key(run.roster.select("row_id", "site").join(site_posting_links(run), "site"))
    positions = links.groupBy("url_key").agg(
        F.min_by(F.struct("url", "text"), F.struct("row_id", "pos")).alias("first"),
        F.count_distinct("row_id").alias("n_companies"),
    )
    pages = run.index.select("url_key", "live", F.date_sub(
        F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")), F.col("posted_days_ago")
    ).alias("posted_on"))
    title, location = split_title_location(F.col("first")["text"], run.listing.locations)
    return positions.join(pages, "url_key", "left").filter(F.coalesce("live", F.lit(True))).select(
        "url_key", F.col("first")["url"].alias("url"), title.alias("title"), location.alias("location"),
        "posted_on", "n_companies",
    )


def missed_careers_phrases(run: RankedRun) -> DataFrame:
    """Texts of home-page links that lead to pages with postings, where no careers keyword matched.

    Counts companies per phrase, and those of them left without any careers
    page: candidates for the keyword list.
    """
    missed = run.careers_sites.filter(F.col("home_live") & F.col("careers_link").isNull())
    rows = run.roster.filter(F.col("site").isNotNull()).groupBy("site").agg(F.count(F.lit(1)).alias("n_rows"))
    home = with_page(missed.select("site", F.col("careers_url").isNull().alias("unfound")), "site", run.index, "home",
                     links_filter=lambda link: F.lit(True))
    home = home.withColumn("urls", resolve_urls(F.col("site"), F.transform("home_links", lambda link: link["href"])))
    links = home.select("site", "unfound", "home_key", F.inline(F.arrays_zip(
        F.transform("home_links", lambda link: one_space(F.lower(link["text_spaced"]))).alias("phrase"),
        F.col("urls").alias("url"),
    ))).withColumn("url_key", url_key("url"))
    links = links.filter((F.col("phrase") != "") & (F.col("url_key") != F.col("home_key")))
    with_postings = run.index.filter(F.col("live") & F.exists("links", posting_link_test(run.listing))).select("url_key")
    leading = links.join(with_postings, "url_key", "left_semi").select("site", "unfound", "phrase").distinct()
    return leading.join(rows, "site").groupBy("phrase").agg(
        F.sum("n_rows").alias("n_companies"),
        F.sum(F.when(F.col("unfound"), F.col("n_rows")).otherwise(F.lit(0))).alias("n_unfound"),
    )
