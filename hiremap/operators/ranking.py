"""Company statistics, ranks, status labels and pins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions.urls import trim_ws
from hiremap.session import materialize


def name_key(c) -> F.Column:
    """The key pins match on: the company name trimmed of any white space, lower-cased."""
    return F.lower(trim_ws(c))


def completeness_rank(n_jobs, n_located, careers_found) -> F.Column:
    """Rank 2..8: fully located 3/2/1 postings rank 2/3/4; other 3 postings 5;
    other 1-2 postings 6; a careers page without postings 7; nothing 8."""
    j, l, c = (F.col(x) if isinstance(x, str) else x for x in (n_jobs, n_located, careers_found))
    return (
        F.when((j == 3) & (l == 3), 2)
        .when((j == 2) & (l == 2), 3)
        .when((j == 1) & (l == 1), 4)
        .when(j == 3, 5)
        .when(j >= 1, 6)
        .when(c, 7)
        .otherwise(8)
    ).cast("int")


def apply_pins(df: DataFrame, pins: DataFrame, rank_col: str, has_jobs, status_col: str | None = None) -> DataFrame:
    """Override ranks (and optionally status labels) of pinned companies.

    ``df`` needs ``name_key``.  A pin applies when its name_key matches,
    unless it is only for companies with postings and this one has none.
    Adds ``pinned`` and ``forced_status``; replaces ``rank_col`` and, when
    given, ``status_col`` with the forced label.
    """
    p = pins.select(
        F.col("name_key").alias("_pin_key"), F.col("rank").alias("_pin_rank"),
        F.col("forced_status").alias("_pin_status"), F.col("only_with_jobs").alias("_pin_only"),
    )
    # The pin table is small but caller data: adaptive execution broadcasts it
    # after measuring it, and falls back to a shuffle join if it is not small.
    joined = df.join(p, df["name_key"] == p["_pin_key"], "left")
    jobs = F.col(has_jobs) if isinstance(has_jobs, str) else has_jobs
    applies = F.col("_pin_key").isNotNull() & ~(F.col("_pin_only") & ~jobs)
    pinned = F.coalesce(applies, F.lit(False))
    forced = F.when(pinned, F.col("_pin_status"))
    cols = {
        "pinned": pinned,
        rank_col: F.when(pinned, F.col("_pin_rank")).otherwise(F.col(rank_col)).cast("int"),
        "forced_status": forced,
    }
    if status_col is not None:
        cols[status_col] = F.coalesce(forced, F.col(status_col))
    return joined.withColumns(cols).drop("_pin_key", "_pin_rank", "_pin_status", "_pin_only")


def place_in_group(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``position``, each row's place in its group from 1, however large a group is.

    Rows are sorted over all tasks at once, numbered within each task's part of
    a group, and moved on by the sizes of the parts before.  ``order`` must
    tell the rows of a group apart.
    """
    parts = materialize(df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()))
    here = parts.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = here.select("_group", "_of", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    placed = parts.withColumn("_within", within).join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return placed.withColumn("position", (F.col("_before") + F.col("_within")).cast("long")).select(*df.columns, "position")
