"""Declared schemas and readers of the job's input tables.

Inputs are read with an explicit schema instead of an inferred one: a
missing column fails the read at analysis time, and types never drift with
the data.  Readers select only the declared columns, so the Parquet scan
prunes everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiremap.sources import versions

STARTUPS = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("startup", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("hq_city", T.StringType()),
    T.StructField("employees", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("elapsed_ms", T.IntegerType()),
])

REPORT_SLOT_COLUMNS = [
    f"{name}"
    for i in (1, 2, 3)
    for name in (f"job_post{i}_url", f"job_post{i}_title", f"job{i}_location", f"job{i}_post_date")
]

PRIOR_REPORTS = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("run_ts", T.TimestampType(), False),
        T.StructField("careers_page_url", T.StringType()),
        T.StructField("job_listings_page_url", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in REPORT_SLOT_COLUMNS]
    + [T.StructField("job_status", T.StringType()), T.StructField("scraping_status", T.StringType())]
)

PINS = T.StructType([
    T.StructField("name_key", T.StringType(), False),
    T.StructField("rank", T.IntegerType(), False),
    T.StructField("forced_status", T.StringType()),
    T.StructField("only_with_jobs", T.BooleanType(), False),
])

CRAWL_QUEUE = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("row_id", T.LongType()),
    T.StructField("hop", T.StringType(), False),
    T.StructField("queued_at", T.TimestampType(), False),
])

LIVE_WEB = T.StructType([
    T.StructField("answer_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

SHARED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType(), False),
    T.StructField("c_name", T.StringType()),
])

SCHEMAS = {
    "startups": STARTUPS,
    "web_pages": WEB_PAGES,
    "prior_reports": PRIOR_REPORTS,
    "pins": PINS,
    "crawl_queue": CRAWL_QUEUE,
    "live_web": LIVE_WEB,
    "pages": SHARED_PAGES,
    "customer": CUSTOMER,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the newest version of one input table with its declared schema.

    Columns are checked against the file's own schema first, so a missing
    or retyped column fails loudly instead of reading as nulls.
    """
    schema = SCHEMAS[name]
    path = table_path(data_dir, name)
    paths = versions.data_paths(spark, path)
    found = spark.read.parquet(*paths).schema
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    wrong = [f.name for f in schema.fields if have[f.name] != f.dataType]
    if wrong:
        raise ValueError(f"{path}: unexpected types for {wrong}")
    return spark.read.schema(schema).parquet(*paths).select(*[f.name for f in schema.fields])


def startups(spark, data_dir):
    return read_table(spark, data_dir, "startups")


def web_pages(spark, data_dir):
    return read_table(spark, data_dir, "web_pages")


def prior_reports(spark, data_dir):
    return read_table(spark, data_dir, "prior_reports")


def pins(spark, data_dir):
    return read_table(spark, data_dir, "pins")


def crawl_queue(spark, data_dir):
    return read_table(spark, data_dir, "crawl_queue")


def live_web(spark, data_dir):
    return read_table(spark, data_dir, "live_web")


def shared_pages(spark, data_dir):
    return read_table(spark, data_dir, "pages")


def customer(spark, data_dir):
    return read_table(spark, data_dir, "customer")
