"""Views of the stored web: anchors, page text, fetch health and the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions.html import parse_pages
from hiremap.functions.text import contains_any, posted_date, split_title_location, with_location_variants
from hiremap.functions.urls import is_http, resolve_url, url_host, url_host_sql, url_key, url_key_sql, with_url_key
from hiremap.operators.pages import explode_links, extract_links, extract_page_text, page_index, page_snapshot_latest
from hiremap.plans.ranked import run_instant
from hiremap.profiles import (
    APPROX_LG_K, ATS_MARKERS, CAREERS_WORDS, CTA_PHRASES, DENIED_HREF_WORDS, DENIED_TITLES,
    JOB_HREF_WORDS, RANKED_LOCATIONS,
)



def anchor_flags(web_pages: DataFrame) -> DataFrame:
    """Every anchor classified by the keyword tests the hops use."""
    a = extract_links(web_pages)
    t, s, h = F.lower("text_tight"), F.lower("text_spaced"), F.lower("href")
    return a.select(
        "page_id", "pos",
        contains_any(t, CAREERS_WORDS).alias("careers_text"),
        contains_any(h, CAREERS_WORDS).alias("careers_href"),
        contains_any(t, CTA_PHRASES).alias("cta"),
        contains_any(h, ATS_MARKERS).alias("ats"),
        ((F.length("text_spaced") >= 6) & ~contains_any(s, DENIED_TITLES)).alias("title_ok"),
        contains_any(h, JOB_HREF_WORDS + ("req",)).alias("job_href"),
        contains_any(h, DENIED_HREF_WORDS).alias("denied_href"),
    )


def split_titles(web_pages: DataFrame) -> DataFrame:
    a = extract_links(web_pages)
    title, loc = split_title_location(F.col("text_spaced"), RANKED_LOCATIONS)
    return a.select("page_id", "pos", title.alias("title"), loc.alias("location"))


def detail_locations(web_pages: DataFrame) -> DataFrame:
    located = with_location_variants(extract_page_text(web_pages), "text", "base", "with_sydney", "with_both")
    return located.select("page_id", "base", "with_sydney", "with_both")


def posted_dates(web_pages: DataFrame) -> DataFrame:
    return extract_page_text(web_pages).select("page_id", posted_date("text").alias("posted"))


def host_fetch_health(web_pages: DataFrame) -> DataFrame:
    """Fetch outcomes and latency per host, refetches included."""
    w = web_pages.select(
        url_host("url").alias("host"), "status", "elapsed_ms", "fetched_at", url_key("url").alias("url_key")
    ).filter(F.col("host").isNotNull())
    st = F.col("status")
    return w.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(st < 400).alias("n_ok"),
        F.count_if((st >= 400) & (st < 500)).alias("n_client_error"),
        F.count_if(st >= 500).alias("n_server_error"),
        F.count_if(st.isNull()).alias("n_failed"),
        F.count_distinct("url_key").alias("n_urls"),
        F.avg("elapsed_ms").cast("double").alias("avg_elapsed_ms"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def page_status_changes(web_pages: DataFrame) -> DataFrame:
    """URLs fetched more than once with their first and last outcome."""
    k = with_url_key(web_pages).select("url_key", "status", "fetched_at", "page_id")
    order = F.struct("fetched_at", "page_id")
    g = k.groupBy("url_key").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min_by(F.struct("status"), order).alias("first"),
        F.max_by(F.struct("status"), order).alias("last"),
        (F.count_distinct("status") + F.max(F.col("status").isNull().cast("int"))).alias("n_statuses"),
    ).filter(F.col("n_fetches") >= 2)
    return g.select(
        "url_key", "n_fetches", F.col("first")["status"].alias("first_status"),
        F.col("last")["status"].alias("last_status"), F.col("n_statuses").cast("long").alias("n_statuses"),
        (F.col("n_statuses") > 1).alias("changed"),
    )


def stale_pages(web_pages: DataFrame, run_ts: str, max_age_days: int = 30) -> DataFrame:
    """Current pages last fetched more than ``max_age_days`` before the run."""
    snap = page_snapshot_latest(web_pages.drop("html"))
    ts = run_instant(run_ts)
    old = snap.filter(F.col("fetched_at") < ts - F.make_interval(days=F.lit(max_age_days)))
    age = F.floor((F.unix_micros(ts) - F.unix_micros(F.col("fetched_at"))) / F.lit(86_400_000_000))
    return old.select("url_key", "fetched_at", age.cast("int").alias("age_days"), "live")


def _resolved_anchors(pages: DataFrame, link_filter=None) -> DataFrame:
    """Anchors of ``pages`` (url, html, ...) resolved against the page URL; http(s) only."""
    parsed = parse_pages(pages, ("links",))
    if link_filter is not None:
        parsed = parsed.withColumn("links", F.filter("links", link_filter))
    a = explode_links(parsed).withColumn("abs_url", resolve_url(F.col("url"), F.col("href")))
    return a.filter(F.col("abs_url").isNotNull() & is_http("abs_url"))


def host_link_graph(web_pages: DataFrame) -> DataFrame:
    """Cross-host links of the live current pages: (src_host, dst_host) counts."""
    current = page_index(web_pages).filter("live").drop("live")
    # relative links stay on their host; only those that name a scheme or a host are resolved
    named = F.regexp_replace("href", r"[\t\r\n]", "").rlike(r"^[\x00-\x20]*([A-Za-z][A-Za-z0-9+.\-]*:|//)")
    a = explode_links(current).filter(named).withColumn("abs_url", resolve_url(F.col("url"), F.col("href")))
    a = a.filter(F.col("abs_url").isNotNull() & is_http("abs_url"))
    e = a.select(url_host("url").alias("src_host"), url_host("abs_url").alias("dst_host"), "url_key").filter(
        F.col("src_host") != F.col("dst_host")
    )
    return e.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("url_key").alias("n_pages")
    )


def approx_distinct_job_links_by_host(web_pages: DataFrame) -> DataFrame:
    """Job-looking links per target host: exact anchor count, approximate distinct URLs."""
    pages = web_pages.select("url", "html").filter(F.col("html").isNotNull())
    a = _resolved_anchors(pages, lambda l: contains_any(F.lower(l["href"]), JOB_HREF_WORDS + ("req",)))
    return a.groupBy(url_host("abs_url").alias("host")).agg(
        F.count(F.lit(1)).alias("n_links"),
        F.hll_sketch_estimate(F.hll_sketch_agg("abs_url", APPROX_LG_K)).cast("double").alias("n_distinct"),
    )

# DuckDB SQL stating the results of the fetch-log jobs over the same tables.
HOST_FETCH_HEALTH_SQL = f"""
WITH w AS (SELECT {url_host_sql('url')} AS host, status, elapsed_ms, fetched_at, {url_key_sql('url')} AS url_key
           FROM web_pages)
SELECT host, count(*)::BIGINT AS n_fetches,
       count_if(status < 400)::BIGINT AS n_ok,
       count_if(status >= 400 AND status < 500)::BIGINT AS n_client_error,
       count_if(status >= 500)::BIGINT AS n_server_error,
       count_if(status IS NULL)::BIGINT AS n_failed,
       count(DISTINCT url_key)::BIGINT AS n_urls,
       avg(elapsed_ms)::DOUBLE AS avg_elapsed_ms,
       max(fetched_at) AS last_fetched_at
FROM w WHERE host IS NOT NULL GROUP BY host
"""

PAGE_STATUS_CHANGES_SQL = f"""
WITH k AS (SELECT {url_key_sql('url')} AS url_key, status, fetched_at, page_id FROM web_pages)
SELECT url_key, count(*)::BIGINT AS n_fetches,
       arg_min(struct_pack(s := status), (fetched_at, page_id)).s AS first_status,
       arg_max(struct_pack(s := status), (fetched_at, page_id)).s AS last_status,
       (count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_statuses,
       (count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END)) > 1 AS changed
FROM k WHERE url_key IS NOT NULL GROUP BY url_key HAVING count(*) >= 2
"""

STALE_PAGES_SQL = f"""
WITH k AS (SELECT {url_key_sql('url')} AS url_key, page_id, status, fetched_at FROM web_pages),
latest AS (SELECT url_key, arg_max(struct_pack(s := status), (fetched_at, page_id)).s AS status, max(fetched_at) AS fetched_at
           FROM k WHERE url_key IS NOT NULL GROUP BY url_key)
SELECT url_key, fetched_at,
       floor((epoch_us(TIMESTAMPTZ '2025-12-15 00:00:00+00') - epoch_us(fetched_at)) / 86400000000)::INTEGER AS age_days,
       coalesce(status < 400, false) AS live
FROM latest WHERE fetched_at < TIMESTAMPTZ '2025-12-15 00:00:00+00' - INTERVAL 30 DAY
"""
