"""Run one job from the command line and write its result.

    python -m hiremap JOB TABLES_DIR OUT_DIR [--format parquet|csv] [--master local[*]]
                      [--run-ts "2025-12-15 00:00:00"] [--network-base URL]

JOB is any function of :mod:`hiremap.jobs` taking (spark, tables_dir), such
as ``ranked_report`` or ``fetch_resume``.  The result is written to
``OUT_DIR/JOB`` as its newest version, whose path is printed.
``ranked_report`` also writes its methodology sheet.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import DataFrame

from hiremap import jobs
from hiremap.session import build_session
from hiremap.sources.parsed import STORE_SETTING
from hiremap.sources.sinks import write_sheets


def job_names():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
        further = list(sig.parameters.values())[2:]
        optional = all(p.default is not p.empty or p.kind is p.VAR_KEYWORD for p in further)
        if fn.__module__ == jobs.__name__ and list(sig.parameters)[:2] == ["spark", "data_dir"] and optional and returns_frame and name not in ("load_index", "load_snapshot"):
            out.append(name)
    return sorted(out)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hiremap", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--run-ts", help="time of the run (UTC), for jobs built on the ranked report")
    parser.add_argument("--network-base", help="address of the professional network, for the same jobs")
    parser.add_argument("--store", help="folder that keeps the pages crawl_to_report fetches")
    parser.add_argument("--parsed-pages", help="folder that keeps parsed pages between runs")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {k: v for k, v in (("run_ts", args.run_ts), ("network_base", args.network_base), ("store", args.store)) if v}
    known = inspect.signature(job).parameters
    if unknown := [k for k in options if k not in known and (k == "store" or "options" not in known)]:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    spark = build_session(args.master or os.environ.get("SPARK_MASTER"), shuffle_partitions=None)
    if args.parsed_pages:
        spark.conf.set(STORE_SETTING, args.parsed_pages)
    if args.job == "ranked_report":
        run = jobs.ranked_run(spark, args.tables_dir, **options)  # one run for both sheets
        sheets = {args.job: run.report(), "methodology_sheet": run.methodology()}
    else:
        sheets = {args.job: job(spark, args.tables_dir, **options)}
    for name, path in write_sheets(sheets, f"{args.out_dir}/{args.job}", args.format).items():
        print(f"{name}: {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
