"""Roster checks: intake validation, website rules, slugs, duplicates and home pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions.urls import WS_SQL, company_slug, network_jobs_url, normalize_website, normalize_website_sql
from hiremap.operators.discovery import left_join_spread, probe_paths, with_page
from hiremap.operators.ranking import name_key
from hiremap.profiles import DEFAULT_NETWORK_BASE, PROBE_PATHS


def website_rules(startups: DataFrame) -> DataFrame:
    return startups.select(
        "row_id",
        normalize_website("website_url", "prefix_first").alias("prefix_first"),
        normalize_website("website_url", "strip_first").alias("strip_first"),
    )


def company_slugs(startups: DataFrame, network_base: str = DEFAULT_NETWORK_BASE) -> DataFrame:
    s = startups.select("row_id", normalize_website("website_url", "prefix_first").alias("site")).filter(
        F.col("site").isNotNull()
    )
    slug = company_slug("site")
    return s.select("row_id", slug.alias("slug"), network_jobs_url(slug, network_base).alias("network_url"))


def roster_intake(startups: DataFrame) -> DataFrame:
    """Validated roster: name key, site, and why a row cannot be processed."""
    site = normalize_website("website_url", "prefix_first")
    problem = F.when(site.isNotNull(), F.lit(None).cast("string")).when(
        F.col("website_url").isNull(), F.lit("missing")
    ).otherwise(F.lit("blank"))
    return startups.select(
        "row_id", name_key("startup").alias("name_key"), site.alias("site"),
        site.isNotNull().alias("valid"), problem.alias("problem"),
    )


def quarantine(intake: DataFrame, startups: DataFrame) -> DataFrame:
    """Invalid roster rows with their problem, for the quarantine table."""
    bad = intake.filter(~F.col("valid")).select("row_id", "problem")
    return startups.join(bad, "row_id", "inner")


def duplicate_companies(startups: DataFrame) -> DataFrame:
    """Site identities shared by two or more roster rows."""
    site = normalize_website("website_url", "strip_first")
    host = F.regexp_replace(F.lower(F.when(site.contains("://"), F.regexp_extract(site, r"(?s)://([^/?#:]*)", 1))),
                            r"^www\.", "")
    s = startups.select("row_id", host.alias("site_host"), name_key("startup").alias("name_key")).filter(
        F.col("site_host").isNotNull() & (F.col("site_host") != "")
    )
    g = s.groupBy("site_host").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("row_id")).alias("row_ids"),
        F.array_sort(F.collect_set("name_key")).alias("name_keys"),
    )
    return g.filter(F.col("n_rows") >= 2)


def home_page_lookup(startups: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each roster site joined to its current stored home page."""
    s = startups.select("row_id", normalize_website("website_url", "prefix_first").alias("site")).filter(
        F.col("site").isNotNull()
    )
    j = with_page(s, "site", snapshot, "home", extra=("page_id", "status"), row_col="row_id")
    return j.select("row_id", "site", F.col("home_page_id").alias("page_id"), F.col("home_status").alias("status"),
                    F.col("home_live").alias("live"))


def probe_careers_paths(startups: DataFrame, snapshot: DataFrame) -> DataFrame:
    """First live conventional careers path under both site rules, for live home pages."""
    r = startups.select(
        "row_id",
        normalize_website("website_url", "prefix_first").alias("site_final"),
        normalize_website("website_url", "strip_first").alias("site_wide"),
    )
    out = r
    for tag, paths in (("final", PROBE_PATHS[:2]), ("wide", PROBE_PATHS)):
        col = f"site_{tag}"
        sites = r.filter(F.col(col).isNotNull()).select(F.col(col).alias("site")).distinct()
        home = with_page(sites, "site", snapshot, "home").select("site", "home_live")
        probes = probe_paths(sites, snapshot, paths)
        per_site = home.join(probes, "site", "left").select(
            F.col("site").alias(col), F.col("home_live").alias(f"live_{tag}"),
            F.when(F.col("home_live"), F.col("probe_url")).alias(f"probe_{tag}"),
        )
        out = left_join_spread(out, per_site, col)
    live_any = F.coalesce(F.col("live_final"), F.lit(False)) | F.coalesce(F.col("live_wide"), F.lit(False))
    return out.filter(live_any).select("row_id", "probe_final", "probe_wide")

# DuckDB SQL stating the results of the roster jobs over the same tables.
NORMALIZE_WEBSITE_SQL = f"""
SELECT row_id, {normalize_website_sql('website_url', 'prefix_first')} AS prefix_first,
       {normalize_website_sql('website_url', 'strip_first')} AS strip_first
FROM startups
"""

COMPANY_SLUG_SQL = f"""
WITH s AS (SELECT row_id, {normalize_website_sql('website_url', 'prefix_first')} AS site FROM startups),
h AS (SELECT row_id, CASE WHEN contains(site, '://') THEN regexp_extract(site, '(?s)://([^/?#]*)', 1) ELSE '' END AS host
      FROM s WHERE site IS NOT NULL)
SELECT row_id, split_part(replace(host, 'www.', ''), '.', 1) AS slug,
       'https://www.linkedin.example/company/' || split_part(replace(host, 'www.', ''), '.', 1) || '/jobs/' AS network_url
FROM h
"""

ROSTER_INTAKE_SQL = f"""
WITH s AS (SELECT row_id, startup, website_url, {normalize_website_sql('website_url', 'prefix_first')} AS site FROM startups)
SELECT row_id, lower(trim(startup, {WS_SQL})) AS name_key, site, site IS NOT NULL AS valid,
       CASE WHEN site IS NOT NULL THEN NULL WHEN website_url IS NULL THEN 'missing' ELSE 'blank' END AS problem
FROM s
"""

DUPLICATE_COMPANIES_SQL = f"""
WITH s AS (SELECT row_id, lower(trim(startup, {WS_SQL})) AS name_key,
                  {normalize_website_sql('website_url', 'strip_first')} AS site FROM startups),
h AS (SELECT row_id, name_key,
             regexp_replace(lower(CASE WHEN contains(site, '://') THEN regexp_extract(site, '(?s)://([^/?#:]*)', 1) END),
                            '^www\\.', '') AS site_host
      FROM s)
SELECT site_host, count(*)::BIGINT AS n_rows, list_sort(list(row_id)) AS row_ids,
       list_sort(list(DISTINCT name_key) FILTER (WHERE name_key IS NOT NULL)) AS name_keys
FROM h WHERE site_host IS NOT NULL AND site_host <> ''
GROUP BY site_host HAVING count(*) >= 2
"""
