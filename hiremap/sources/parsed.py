"""A kept table of parsed pages, so that every fetch is parsed once and not once per job.

The table holds what the jobs read from pages, one row per fetch, in buckets by
``url_key``.  Each run parses only the fetches that it lacks.  Lookups by
``url_key`` find their pages in the bucket where they lie, so a large set of
requests is sent to the pages and the pages are never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.operators.pages import current_parsed, parse_fetches
from hiremap.session import materialize

STORE_SETTING = "spark.hiremap.parsedPages"
BROADCAST_IDS = 2_000_000


def store_folder(spark: SparkSession, pages_path: str) -> str | None:
    """Where parses of the page table at ``pages_path`` are kept, if the session's ``spark.hiremap.parsedPages`` names a folder."""
    root = spark.conf.get(STORE_SETTING, None)
    return f"{root.rstrip('/')}/{hashlib.sha256(pages_path.encode()).hexdigest()[:16]}" if root else None


def parsed_table(spark: SparkSession, folder: str, web_pages: DataFrame, buckets: int = 64) -> str:
    """The catalog name of the bucketed table in ``folder``; it may hold rows of earlier sessions."""
    location = f"{folder.rstrip('/')}/{buckets}-buckets"
    name = f"parsed_pages_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{c}` {kind}" for c, kind in parse_fetches(web_pages, detail=True, blocks=True).dtypes)
    place = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (url_key) SORTED BY (url_key) INTO {buckets} BUCKETS LOCATION '{place}'")
    return name


def missing_fetches(web_pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``web_pages`` whose page_id is not in ``stored``; ids are compared before any page body is read."""
    if stored.isEmpty():
        return web_pages
    lacking = materialize(web_pages.where("url is not null").select("page_id").join(stored.select("page_id"), "page_id", "left_anti"))
    few = lacking.count() <= BROADCAST_IDS
    return web_pages.join(F.broadcast(lacking) if few else lacking, "page_id", "left_semi")


def extend(spark: SparkSession, folder: str, web_pages: DataFrame, buckets: int = 64) -> DataFrame:
    """Parse the fetches of ``web_pages`` that the table in ``folder`` lacks, add them, and return the whole table.

    ``web_pages`` is a log that only grows: a page_id stands for the same fetch
    for ever.  A run that stops while adding leaves whole rows, and the next
    one adds the rest.
    """
    name = parsed_table(spark, folder, web_pages, buckets)
    new = parse_fetches(missing_fetches(web_pages, spark.table(name)), detail=True, blocks=True)
    # dealt like the table's buckets, each task writes one file
    new.repartition(buckets, "url_key").write.insertInto(name)
    return spark.table(name)


def stored_index(spark: SparkSession, folder: str, web_pages: DataFrame, buckets: int = 64) -> DataFrame:
    """The page index of ``web_pages`` from the kept parses, in buckets by ``url_key``."""
    return current_parsed(extend(spark, folder, web_pages, buckets))
