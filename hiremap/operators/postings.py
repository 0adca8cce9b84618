"""Posting extraction: listing anchors, detail pages and the network fallback.

Postings are kept as an array of structs per request row, in slot order, so
the wide report needs no pivot and no regrouping.  Caps, order and
deduplication are done with higher-order array functions inside the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions.text import href_ok, split_title_location, title_ok
from hiremap.functions.urls import company_slug, network_jobs_url, resolve_urls, with_url_key
from hiremap.operators.discovery import per_request, with_page
from hiremap.profiles import NETWORK_VIEW_MARKER, DetailRules, ListingRules, NetworkRules

POSTING_FIELDS = ("title", "url", "location", "post_date")


def _resolved_pairs(base, links):
    """Zip candidate anchors with their resolution; drop those that do not resolve."""
    resolved = resolve_urls(base, F.transform(links, lambda l: l["href"]))
    zipped = F.arrays_zip(links.alias("a"), resolved.alias("u"))
    return F.filter(zipped, lambda z: z["u"].isNotNull())


def _first_distinct(pairs, cap: int):
    """First ``cap`` pairs with distinct resolved URL, in order (O(n * cap))."""
    empty = F.array().cast("array<struct<a:struct<pos:int,href:string,text_tight:string,text_spaced:string>,u:string>>")
    return F.aggregate(
        pairs,
        empty,
        lambda acc, z: F.when(
            (F.size(acc) < cap) & ~F.array_contains(F.transform(acc, lambda y: y["u"]), z["u"]),
            F.concat(acc, F.array(z)),
        ).otherwise(acc),
    )


def listing_postings(df: DataFrame, index: DataFrame, rules: ListingRules, post_date: str | None) -> DataFrame:
    """Postings from the anchors of the live page at ``listing_url``.

    Anchors pass the title and href tests, are resolved against the listing
    URL (unresolvable ones dropped), deduplicated by exact URL keeping the
    first, and capped.  Adds ``postings``: array of (title, url, location,
    post_date); empty when the page is absent or yields nothing.
    """
    text = rules.text_form

    def keep(link):
        return title_ok(link[text], rules.min_len, rules.denied_titles) & href_ok(
            link["href"], rules.job_words, rules.denied_href
        )

    def compute(keys: DataFrame) -> DataFrame:
        page = with_page(keys, "listing_url", index, "listing", links_filter=keep, row_col="listing_url")
        chosen = _first_distinct(_resolved_pairs(F.col("listing_url"), F.col("listing_links")), rules.cap)
        postings = F.when(F.col("listing_live"), F.transform(chosen, to_posting))
        return page.select(*[c for c in page.columns if c != "listing_links"],
                           F.coalesce(postings, F.array().cast(_POSTINGS_TYPE)).alias("postings"))

    def to_posting(z):
        raw = z["a"][text]
        if rules.split_location:
            title, loc = split_title_location(raw, rules.locations)
        else:
            title, loc = raw, F.lit(None).cast("string")
        return F.struct(
            title.alias("title"), z["u"].alias("url"), loc.alias("location"),
            F.lit(post_date).cast("string").alias("post_date"),
        )

    return per_request(df, "listing_url", compute, {
        "listing_live": F.lit(False), "postings": F.array().cast(_POSTINGS_TYPE),
    })


_POSTINGS_TYPE = "array<struct<title:string,url:string,location:string,post_date:string>>"


def network_postings(df: DataFrame, index: DataFrame, rules: NetworkRules, network_base: str,
                     post_date, site_col: str = "site", only_when=None) -> DataFrame:
    """Postings of the professional-network jobs page derived from ``site``.

    Adds network_url, network_live and ``network_postings``: the first
    ``cap`` anchors whose href contains the view marker and whose tight text
    passes the title test, not deduplicated, resolved against the network
    base; location null.  With ``only_when`` (a boolean Column) the page is
    looked up only for rows where it holds; other rows get a null URL, which
    joins nothing.
    """
    url = network_jobs_url(company_slug(site_col), network_base)
    if only_when is not None:
        url = F.when(only_when, url)
    with_url = df.withColumn("network_url", url)

    def keep(link):
        return link["href"].contains(NETWORK_VIEW_MARKER) & title_ok(link["text_tight"], rules.min_len, rules.denied_titles)

    def compute(keys: DataFrame) -> DataFrame:
        page = with_page(keys, "network_url", index, "network", links_filter=keep, row_col="network_url")
        pairs = _resolved_pairs(F.lit(network_base), F.col("network_links"))
        chosen = F.slice(pairs, 1, rules.cap)
        postings = F.when(F.col("network_live"), F.transform(chosen, lambda z: F.struct(
            z["a"]["text_tight"].alias("title"), z["u"].alias("url"),
            F.lit(None).cast("string").alias("location"), F.lit(post_date).cast("string").alias("post_date"),
        )))
        return page.select(*[c for c in page.columns if c != "network_links"],
                           F.coalesce(postings, F.array().cast(_POSTINGS_TYPE)).alias("network_postings"))

    return per_request(with_url, "network_url", compute, {
        "network_live": F.lit(False), "network_postings": F.array().cast(_POSTINGS_TYPE),
    })


def detail_candidates(df: DataFrame, index: DataFrame, rules: DetailRules) -> DataFrame:
    """Distinct candidate posting links of the live listing page, in order.

    Adds ``candidates``: array of (a, u) pairs, the anchor and its resolved
    URL, first per exact URL.  With ``cap_first`` only the first ``cap``
    distinct candidates are kept.
    """
    def keep(link):
        return title_ok(link["text_tight"], rules.min_len, ()) & href_ok(link["href"], rules.job_words, rules.denied_href)

    def compute(keys: DataFrame) -> DataFrame:
        page = with_page(keys, "listing_url", index, "listing", links_filter=keep, row_col="listing_url")
        # resolved once into a column: a Python UDF may not sit inside a lambda
        page = page.withColumn("_pairs", _resolved_pairs(F.col("listing_url"), F.col("listing_links")))
        pairs = F.col("_pairs")
        if rules.cap_first:
            distinct = _first_distinct(pairs, rules.cap)
        else:
            # sorted by URL, then place, the first of each URL follows another one
            page = page.withColumn("_by_url", F.array_sort(F.transform(
                pairs, lambda z, i: F.struct(z["u"].alias("u"), i.alias("i"), z["a"].alias("a"))
            )))
            by_url = F.col("_by_url")
            firsts = F.filter(by_url, lambda z, i: (i == 0) | (F.get(by_url, i - 1)["u"] != z["u"]))
            in_order = F.array_sort(F.transform(firsts, lambda z: F.struct(z["i"].alias("i"), z["a"].alias("a"), z["u"].alias("u"))))
            distinct = F.transform(in_order, lambda z: F.struct(z["a"].alias("a"), z["u"].alias("u")))
        return page.withColumn("candidates", F.when(F.col("listing_live"), distinct)).drop("listing_links", "_pairs", "_by_url")

    return per_request(df, "listing_url", compute, {"listing_live": F.lit(False)})


def detail_postings(df: DataFrame, index: DataFrame, rules: DetailRules, group_col: str = "site") -> DataFrame:
    """Postings read from the detail pages of each row's candidates.

    Candidates are exploded and looked up on the index by URL; dead ones are
    dropped.  Without ``cap_first`` the first ``cap`` live candidates are
    kept, so later links fill in for dead ones (the window limit runs
    map-side first); with ``cap_first`` the survivors of the first ``cap``
    are renumbered.  Returns (group_col, slot, title, url, location,
    location_*, post_date) rows.
    """
    cand = with_url_key(df.filter(F.size("candidates") > 0).select(
        group_col, F.posexplode("candidates").alias("i", "z")
    ).select(
        group_col, "i", F.col("z")["u"].alias("url"), F.col("z")["a"]["text_tight"].alias("anchor_text"),
    ), "url", "detail_key")
    pages = index.filter("live").select(
        F.col("url_key").alias("detail_key"), "h1", "loc_base", "loc_sydney", "loc_both", "posted",
    )
    live = cand.join(pages, "detail_key", "inner")
    w = Window.partitionBy(group_col).orderBy("i")
    numbered = live.withColumn("slot", F.row_number().over(w))
    if not rules.cap_first:
        numbered = numbered.filter(F.col("slot") <= rules.cap)
    return numbered.select(group_col, F.col("slot").cast("int").alias("slot"), "url", "anchor_text", "h1",
                           "loc_base", "loc_sydney", "loc_both", "posted")
