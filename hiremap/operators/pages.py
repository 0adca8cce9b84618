"""Page-level operators: the current snapshot, the parsed page index and extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions.html import parse_pages
from hiremap.functions.text import days_since_posted, posted_date, with_location_variants
from hiremap.functions.urls import resolve_url, url_key_sql, with_url_key


def live_flag(status) -> F.Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s < 400)


def latest_per_key(df: DataFrame) -> DataFrame:
    """Keep the row with the greatest (fetched_at, page_id) per url_key.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated fetches of a URL are dropped map-side.
    """
    w = Window.partitionBy("url_key").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def page_snapshot_latest(web_pages: DataFrame) -> DataFrame:
    """One current page per normalised URL, with the live flag every lookup uses.

    The fetch log is append-only and rows may arrive late, so "current" is
    decided by ``fetched_at`` (ties by the larger ``page_id``), never by arrival.
    """
    latest = latest_per_key(with_url_key(web_pages))
    cols = ["url_key", "page_id", "url", "status"] + (["html"] if "html" in web_pages.columns else [])
    return latest.select(*cols, "fetched_at", live_flag("status").alias("live"))


def detail_fields(parsed: DataFrame) -> DataFrame:
    """Location variants and posted date searched in a parsed page's text; drops the text."""
    located = with_location_variants(parsed, "text", "loc_base", "loc_sydney", "loc_both")
    return located.select(
        *[c for c in parsed.columns if c != "text"], "loc_base", "loc_sydney", "loc_both",
        posted_date("text").alias("posted"), days_since_posted("text").alias("posted_days_ago"),
    )


def parse_fetches(web_pages: DataFrame, detail: bool = False, blocks: bool = False) -> DataFrame:
    """Every fetch with a key, parsed where it is read: the first half of the page index.

    Kept separate so a stream can parse each batch of new fetches once and
    append the result, instead of parsing everything again.
    """
    keyed = with_url_key(web_pages).select("url_key", "page_id", "url", "status", "fetched_at", "html")
    outputs = ("links",) + (("h1", "text") if detail else ()) + (("blocks",) if blocks else ())
    parsed = parse_pages(keyed, outputs)
    return detail_fields(parsed) if detail else parsed


def current_parsed(parsed: DataFrame) -> DataFrame:
    """The latest parsed fetch per url_key, with its live flag: the second half."""
    return latest_per_key(parsed).withColumn("live", live_flag("status"))


def page_index(web_pages: DataFrame, detail: bool = False, blocks: bool = False) -> DataFrame:
    """Current pages with their parsed content, keyed by url_key.

    Every fetch is parsed where it is read (a map-only Arrow pass), and only
    the compact parse output goes through the snapshot's shuffle, so page
    bodies never cross the network.  Refetches are parsed too; that costs a
    few percent more parsing and saves shuffling every page body.

    With ``detail`` the index also holds what posting detail pages give:
    the first h1, location words and the posted date, searched in the page
    text right after parsing so the text itself is not carried along.
    With ``blocks`` it holds the first list-item and division texts.
    """
    return current_parsed(parse_fetches(web_pages, detail=detail, blocks=blocks))


def explode_links(df: DataFrame, links_col: str = "links") -> DataFrame:
    """One row per anchor: the other columns plus pos, href, text_tight, text_spaced."""
    others = [c for c in df.columns if c != links_col]
    return df.select(*others, F.inline(F.col(links_col)))


def extract_links(web_pages: DataFrame) -> DataFrame:
    """Every anchor with an href of every stored page, in document order."""
    parsed = parse_pages(web_pages.select("page_id", "html").filter(F.col("html").isNotNull()), ("links",))
    return explode_links(parsed).select("page_id", "pos", "href", "text_tight", "text_spaced")


def resolve_links(web_pages: DataFrame) -> DataFrame:
    """Each extracted href made absolute against the URL requested for its page."""
    parsed = parse_pages(
        web_pages.select("page_id", "url", "html").filter(F.col("html").isNotNull()), ("links",)
    )
    return explode_links(parsed).select("page_id", "pos", resolve_url(F.col("url"), F.col("href")).alias("abs_url"))


def shared_page_links(pages: DataFrame) -> DataFrame:
    """Anchors of a raw page table (page_id, url, html) with their resolved URL."""
    parsed = parse_pages(pages.select("page_id", "url", "html").filter(F.col("html").isNotNull()), ("links",))
    return explode_links(parsed).select(
        "page_id", "pos", "href", "text_tight", "text_spaced",
        resolve_url(F.col("url"), F.col("href")).alias("abs_url"),
    )


def extract_page_text(web_pages: DataFrame) -> DataFrame:
    parsed = parse_pages(web_pages.select("page_id", "html").filter(F.col("html").isNotNull()), ("text",))
    return parsed.select("page_id", "text")


def extract_heading(web_pages: DataFrame) -> DataFrame:
    parsed = parse_pages(web_pages.select("page_id", "html").filter(F.col("html").isNotNull()), ("h1",))
    return parsed.select("page_id", "h1")


def extract_blocks(web_pages: DataFrame) -> DataFrame:
    parsed = parse_pages(web_pages.select("page_id", "html").filter(F.col("html").isNotNull()), ("blocks",))
    return parsed.select("page_id", F.posexplode("blocks").alias("block_no", "text")).select(
        "page_id", (F.col("block_no") + 1).cast("int").alias("block_no"), "text"
    )

# DuckDB SQL stating the current-page snapshot over the same table.
PAGE_SNAPSHOT_LATEST_SQL = f"""
WITH k AS (SELECT {url_key_sql('url')} AS url_key, * FROM web_pages)
SELECT DISTINCT ON (url_key) url_key, page_id, url, status, html, fetched_at, coalesce(status < 400, false) AS live
FROM k WHERE url_key IS NOT NULL ORDER BY url_key, fetched_at DESC, page_id DESC
"""
