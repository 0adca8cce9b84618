"""Report sinks: the sheets of a report and run snapshots.

A report with several sheets is written as one dataset per sheet, and all of
them are switched at once (see :mod:`hiremap.sources.versions`), so nobody
reads a new sheet beside an old one.  Snapshot reports are partitioned by
``run_ts`` and written with dynamic partition overwrite, so rewriting a run
replaces only its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremap.sources import versions


def write_sheets(sheets: dict, out_dir: str, fmt: str = "parquet") -> dict:
    """Write all sheet DataFrames as the newest version of the report at ``out_dir``; returns their paths.

    :func:`read_sheet` reads the newest complete version.
    """
    folder, paths = versions.new_folder(out_dir), {}
    for name, df in sheets.items():
        paths[name] = f"{folder}/{name}"
        df.write.format(fmt).options(**({"header": True} if fmt == "csv" else {})).save(paths[name])
    versions.switch(next(iter(sheets.values())).sparkSession, out_dir, {name: {"path": path} for name, path in paths.items()})
    return paths


def read_sheet(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One sheet of the newest version of a report; sheets read from different versions are told apart by :func:`versions.manifest`."""
    path = versions.manifest(spark, out_dir)[name]["path"]
    return spark.read.format(fmt).options(**({"header": True} if fmt == "csv" else {})).load(path)


def write_ranked_report(run, out_dir: str, fmt: str = "parquet") -> dict:
    """The hiring report (``Job_List``) and its ``Methodology`` sheet."""
    return write_sheets({"Job_List": run.report(), "Methodology": run.methodology()}, out_dir, fmt)


def write_snapshot(df: DataFrame, path: str, partition_col: str = "run_ts") -> None:
    """Append or replace this run's partition; other runs' partitions are untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)
