"""Discovery hops: home page, careers page and job listing page.

Every hop is an equi-join of request URLs to the page index on ``url_key``.
Requests are deduplicated first (one row per distinct site), so a page that
many roster rows share is looked up and read once.  The anchor work of a hop
(keyword filter, resolution, first match) runs on the page's link array
inside the row, without another shuffle.  A request without a key joins on
a unique key that cannot match, so null keys never pile up in one partition.

If the index and the requests have spans of days (:mod:`hiremap.operators.spans`),
every hop gives its result for each span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.functions.text import contains_any
from hiremap.functions.urls import resolve_urls, strip_trailing_slashes, url_key, with_url_key
from hiremap.operators.spans import has_spans, left_join_in_time, on_all_days
from hiremap.profiles import Discovery


def with_page(df: DataFrame, url_col, index: DataFrame, prefix: str, links_filter=None, extra=(),
              row_col: str = "site") -> DataFrame:
    """Attach the current page of ``url_col`` (a column name or Column).

    Adds ``{prefix}_key``, ``{prefix}_live`` (false when absent) and, when
    ``links_filter`` is given, ``{prefix}_links``: only the anchors that pass
    it, so the join carries candidate anchors instead of whole link lists.
    ``extra`` names further index columns to bring along as ``{prefix}_{name}``.

    A request without a key (no URL, or not http/https) joins on a unique
    key that cannot match, built from ``row_col``, so such rows neither
    match nor pile up in one partition.
    """
    key = f"{prefix}_key"
    jk = f"_{prefix}_jk"
    live = f"{prefix}_live"
    k = url_key(url_col)
    keyed = df.select("*", k.alias(key), F.coalesce(k, F.concat(F.lit("\u0001"), F.col(row_col).cast("string"))).alias(jk))
    page_cols = [F.col("url_key").alias(jk), F.col("live").alias(f"_{live}")]
    if links_filter is not None:
        page_cols.append(F.filter("links", links_filter).alias(f"{prefix}_links"))
    page_cols += [F.col(c).alias(f"{prefix}_{c}") for c in extra]
    page_cols += [c for c in ("since", "until") if has_spans(index)]
    # only asked-for pages go on, so a small set of requests is sent to the index and not the index to them
    asked = with_url_key(df, url_col).select("url_key").distinct()
    pages = index.join(asked, "url_key", "left_semi").select(*page_cols)
    joined = left_join_in_time(keyed, pages, jk)
    rest = [c for c in joined.columns if c not in (jk, f"_{live}")]
    return joined.select(*rest, F.coalesce(F.col(f"_{live}"), F.lit(False)).alias(live))


def join_on_site(roster: DataFrame, sites: DataFrame, site_col: str = "site", row_col: str = "row_id") -> DataFrame:
    """Left-join per-site results onto roster rows.

    Rows without a site join on a unique key that matches nothing, so a
    roster where many rows lack a website does not send them all to one
    partition.
    """
    jk = "_site_jk"
    left = roster.withColumn(jk, F.coalesce(F.col(site_col), F.concat(F.lit("\u0001"), F.col(row_col).cast("string"))))
    right = sites.withColumnRenamed(site_col, jk)
    return left.join(right, jk, "left").drop(jk)


def left_join_spread(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join on one string column; rows without a key are spread by their content."""
    jk = "_spread_jk"
    keyed = left.withColumn(jk, F.coalesce(F.col(on), F.concat(F.lit("\u0001"), F.xxhash64(*left.columns).cast("string"))))
    return left_join_in_time(keyed, right.withColumnRenamed(on, jk), jk).drop(jk)


def per_request(df: DataFrame, url_col: str, compute, defaults: dict | None = None) -> DataFrame:
    """Run a hop once per distinct request URL and join its columns back.

    Many rows may request the same page (a shared board, a common slug):
    ``compute`` sees each distinct non-null ``url_col`` once, so the page's
    anchors are read and resolved once, and the join back spreads the hot
    key (adaptive skew handling splits it).  ``defaults`` fill the new
    columns of rows that requested nothing.
    """
    keys = df.select(url_col).filter(F.col(url_col).isNotNull()).distinct()
    done = compute(on_all_days(keys) if has_spans(df) else keys)
    out = left_join_spread(df, done, url_col)
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})
    return out


def first_resolved(base, links) -> F.Column:
    """The first anchor of ``links`` whose href resolves against ``base``, resolved."""
    resolved = resolve_urls(base, F.transform(links, lambda l: l["href"]))
    return F.get(F.filter(resolved, lambda u: u.isNotNull()), 0)


def careers_link_test(disc: Discovery):
    def test(link):
        cond = contains_any(F.lower(link["text_tight"]), disc.careers_words)
        if disc.careers_in_href:
            cond = cond | contains_any(F.lower(link["href"]), disc.careers_words)
        return cond
    return test


def probe_paths(sites: DataFrame, index: DataFrame, paths, site_col: str = "site") -> DataFrame:
    """First live conventional careers path per site: (site, probe_url).

    Candidates are exploded with their order, looked up on the index, and
    the earliest live one kept with ``min_by`` (a partial aggregate).  Over an
    index with spans the paths are looked up one after the other.
    """
    if has_spans(index):
        tried = on_all_days(sites.select(site_col))
        for i, path in enumerate(paths):
            tried = tried.withColumn(f"path{i}", F.concat(strip_trailing_slashes(site_col), F.lit(path)))
            tried = with_page(tried, f"path{i}", index, f"path{i}", row_col=site_col)
        first_live = F.coalesce(*[F.when(F.col(f"path{i}_live"), F.col(f"path{i}")) for i in range(len(paths))])
        return tried.select(site_col, "since", "until", first_live.alias("probe_url"))
    cands = sites.select(
        site_col,
        F.posexplode(F.array(*[F.concat(strip_trailing_slashes(site_col), F.lit(p)) for p in paths])).alias("i", "cand"),
    )
    live = index.filter("live").select(F.col("url_key").alias("cand_key"))
    hits = with_url_key(cands, "cand", "cand_key").join(live, "cand_key", "left_semi")
    return hits.groupBy(site_col).agg(F.min_by("cand", "i").alias("probe_url"))


def discover_careers(sites: DataFrame, index: DataFrame, disc: Discovery) -> DataFrame:
    """Careers page per distinct site.

    Input: one row per distinct non-null ``site``.  Adds home_key, home_live,
    careers_link (first careers anchor of the live home page, resolved
    against the site; a dead or mailto link still counts), probe_url (first
    live conventional path, tried only without a link) and careers_url with
    its source ``link`` or ``probe``.
    """
    home = with_page(sites, "site", index, "home", links_filter=careers_link_test(disc), extra=("page_id", "status"))
    home = home.select(
        *[c for c in home.columns if c != "home_links"],
        F.when(F.col("home_live"), first_resolved(F.col("site"), F.col("home_links"))).alias("careers_link"),
    )
    # Probes are looked up for every site in a branch of their own rather
    # than for the rows the home hop left without a link: the plan stays a
    # single pass over the home hop instead of computing it twice.
    probes = probe_paths(sites.select("site"), index, disc.probe_paths)
    out = left_join_in_time(home, probes.withColumnRenamed("probe_url", "_probe"), "site")
    probe = F.when(F.col("home_live") & F.col("careers_link").isNull(), F.col("_probe"))
    return out.select(
        *[c for c in out.columns if c != "_probe"],
        probe.alias("probe_url"),
        F.coalesce(F.col("careers_link"), probe).alias("careers_url"),
        F.when(F.col("careers_link").isNotNull(), F.lit("link")).when(probe.isNotNull(), F.lit("probe")).alias(
            "careers_source"),
    )


def discover_listing(df: DataFrame, index: DataFrame, disc: Discovery) -> DataFrame:
    """Listing page one hop from ``careers_url``.

    On a live careers page: the first call-to-action anchor (when the rule set
    has phrases), else the first ATS anchor, resolved against the careers URL;
    otherwise the careers URL itself.  Adds listing_url and listing_tier
    (``cta``, ``ats`` or ``self``); rows without a careers URL keep nulls.
    """
    def is_cta(link):
        return contains_any(F.lower(link["text_tight"]), disc.cta_phrases)

    def is_ats(link):
        return contains_any(F.lower(link["href"]), disc.ats_markers)

    def compute(keys: DataFrame) -> DataFrame:
        page = with_page(keys, "careers_url", index, "careers", links_filter=lambda l: is_cta(l) | is_ats(l),
                         extra=("status", "page_id"), row_col="careers_url")
        ranked = F.array_sort(F.transform(
            "careers_links",
            lambda l: F.struct(
                F.when(is_cta(l), F.lit(0)).otherwise(F.lit(1)).alias("tier"),
                l["pos"].alias("pos"),
                l["href"].alias("href"),
            ),
        ))
        resolved = resolve_urls(F.col("careers_url"), F.transform(ranked, lambda r: r["href"]))
        picked = F.get(
            F.filter(F.arrays_zip(ranked.alias("r"), resolved.alias("u")), lambda z: z["u"].isNotNull()), 0
        )
        page = page.select(*[c for c in page.columns if c != "careers_links"],
                           F.when(F.col("careers_live"), picked).alias("_pick"))
        pick = F.col("_pick")
        return page.select(
            *[c for c in page.columns if c != "_pick"],
            F.coalesce(pick["u"], F.col("careers_url")).alias("listing_url"),
            F.when(pick.isNull(), F.lit("self"))
            .when(pick["r"]["tier"] == 0, F.lit("cta"))
            .otherwise(F.lit("ats")).alias("listing_tier"),
        )

    return per_request(df, "careers_url", compute, {"careers_live": F.lit(False)})
