"""Datasets kept in versions, so that readers always find a complete one.

Beside a dataset ``target`` lies ``target.versions`` with the data of each
version and one small manifest per version, which names the folders that make
it up.  A version exists once its manifest has been renamed into place, in a
single step after all data is written; whatever stops a writer earlier leaves
the version before it in force.  A dataset that was never replaced is its own
version 0.  Nothing is deleted, so earlier versions stay readable.

A manifest may name folders of earlier versions.  :func:`update` uses this to
write only the partitions that changed, and several sheets of one report are
switched together by naming them in one manifest.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.session import materialize

WHOLE = "whole"


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _beside(target: str, *parts: str) -> str:
    return "/".join([target.rstrip("/") + ".versions", *parts])


def versions(spark: SparkSession, target: str) -> dict[int, str]:
    """The manifest path of each version of ``target``, oldest first."""
    fs, folder = _path(spark, _beside(target, "manifests"))
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return {int(name.split("-")[0]): _beside(target, "manifests", name) for name in names if name[0].isdigit()}


def manifest(spark: SparkSession, target: str, version: int | None = None) -> dict[str, dict]:
    """What makes up a version, by default the newest: per part its ``path`` and, if known, a ``digest`` of its rows."""
    known = versions(spark, target)
    if not version and (version == 0 or not known):
        return {WHOLE: {"path": target}}
    fs, path = _path(spark, known[max(known) if version is None else version])
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_folder(target: str) -> str:
    """Where the data of a version that is being written goes."""
    return _beside(target, "data", uuid.uuid4().hex)


def switch(spark: SparkSession, target: str, parts: dict[str, dict]) -> int:
    """Make ``parts`` the newest version of ``target`` and return its number.

    Of two writers at once, both versions are kept and the later name counts.
    """
    number = max(versions(spark, target), default=0) + 1
    name = f"{number:010d}-{uuid.uuid4().hex[:12]}.json"
    fs, unfinished = _path(spark, _beside(target, "unfinished", name))
    out = fs.create(unfinished)
    out.write(bytearray(json.dumps(parts).encode()))
    out.close()
    _, place = _path(spark, _beside(target, "manifests", name))
    fs.mkdirs(place.getParent())
    if not fs.rename(unfinished, place):
        raise OSError(f"could not switch {target} to its new version")
    return number


def data_paths(spark: SparkSession, target: str, version: int | None = None) -> list[str]:
    return [part["path"] for part in manifest(spark, target, version).values()]


def read(spark: SparkSession, target: str, part: str | None = None, version: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A version of ``target``, or one part of it."""
    parts = manifest(spark, target, version)
    return spark.read.format(fmt).load([parts[part]["path"]] if part else [p["path"] for p in parts.values()])


def replace(df: DataFrame, target: str, fmt: str = "parquet") -> int:
    """Make ``df``, which may read from ``target``, its newest version."""
    folder = new_folder(target)
    df.write.format(fmt).save(folder)
    return switch(df.sparkSession, target, {WHOLE: {"path": folder}})


def update(df: DataFrame, target: str, key: str = "row_id", partitions: int = 64) -> list[str]:
    """Make ``df`` the newest version of ``target``, writing only partitions whose rows changed; returns their names.

    Rows are dealt by a hash of ``key``.  A partition is unchanged if its rows
    have the same digest as in the version before, whatever their order; then
    the new version names the old files.  If nothing changed there is no new
    version.
    """
    spark = df.sparkSession
    bucket = "partition_no"
    rows = materialize(df.withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")))
    row = F.xxhash64(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
    kind = f"{zlib.crc32(df.schema.json().encode()):08x}/{partitions}"
    found = rows.groupBy(bucket).agg(F.count("*").alias("n"), F.bit_xor(row).alias("x"), F.sum(F.shiftright(row, 8)).alias("s")).collect()
    parts = {f"{bucket}={r[0]}": {"digest": f"{kind}:{r['n']}:{r['x']}:{r['s']}"} for r in found}
    before = manifest(spark, target)
    changed = [name for name, part in parts.items() if before.get(name, {}).get("digest") != part["digest"]]
    if not changed and len(before) == len(parts):
        return []
    folder = new_folder(target)
    if changed:
        numbers = [int(name.partition("=")[2]) for name in changed]
        rows.where(F.col(bucket).isin(numbers)).repartition(bucket).write.partitionBy(bucket).parquet(folder)
    for name, part in parts.items():
        part["path"] = os.path.join(folder, name) if name in changed else before[name]["path"]
    if not parts:
        df.limit(0).write.parquet(folder)
        parts = {WHOLE: {"path": folder}}
    switch(spark, target, parts)
    return changed
