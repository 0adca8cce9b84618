"""Rows that hold for a span of days, so that one pass over stored pages gives every past state.

``since`` and ``until`` are UTC days counted from 1970-01-01, the second one
exclusive.  A page index with spans holds, for each url_key, what was stored
of it on every day.  Discovery hops over such an index return a row for each
span in which their result rests on the same fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.operators.pages import live_flag

FIRST_DAY, LAST_DAY = -(2**31), 2**31 - 1


def has_spans(df: DataFrame) -> bool:
    return "since" in df.columns and "until" in df.columns


def on_all_days(df: DataFrame) -> DataFrame:
    return df.withColumns({"since": F.lit(FIRST_DAY), "until": F.lit(LAST_DAY)})


def left_join_in_time(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left join on one column; if both sides have spans, rows meet on common days and hold for these.

    For each of its keys ``right`` must cover every day.
    """
    if not (has_spans(left) and has_spans(right)):
        return left.join(right, on, "left")
    right = right.withColumnsRenamed({on: "_on", "since": "_since", "until": "_until"})
    meet = (F.col(on) == F.col("_on")) & (F.col("since") < F.col("_until")) & (F.col("_since") < F.col("until"))
    return left.join(right, meet, "left").withColumns({
        "since": F.greatest("since", "_since"), "until": F.least("until", "_until"),
    }).drop("_on", "_since", "_until")


def index_by_day(parsed: DataFrame) -> DataFrame:
    """Parsed fetches as a page index with spans: the last fetch of a day holds until the next day with one.

    Before its first fetch a url_key has a row without a page.
    """
    day = F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")
    newest = Window.partitionBy("url_key", "since").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    daily = parsed.withColumn("since", day).withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").drop("_nth")
    in_order = Window.partitionBy("url_key").orderBy(F.asc_nulls_last("since"))
    # the row before the first fetch is made from that fetch, so that the pages are parsed once
    states = F.when(F.row_number().over(in_order) == 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True)))
    held = daily.withColumns({
        "until": F.coalesce(F.lead("since").over(in_order), F.lit(LAST_DAY)), "states": states,
    }).withColumn("fetched", F.explode("states"))
    return held.select(
        "url_key", *[F.when(F.col("fetched"), F.col(c)).alias(c) for c in parsed.columns if c != "url_key"],
        F.when(F.col("fetched"), F.col("since")).otherwise(FIRST_DAY).alias("since"),
        F.when(F.col("fetched"), F.col("until")).otherwise(F.coalesce("since", F.lit(LAST_DAY))).alias("until"),
        (F.col("fetched") & live_flag("status")).alias("live"),
    )
