"""Every job runs over the dirty table set (nulls, repeated rows, repeated keys)."""

import inspect
import os

import pytest
from pyspark.sql import DataFrame

from hiremap import jobs

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd table set")
    df = getattr(jobs, name)(spark, data_dir)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
