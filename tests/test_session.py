"""The checkpoint folder rule and joins of rows that have no site."""

from types import SimpleNamespace

import pytest

from hiremap.operators.discovery import join_on_site
from hiremap.session import checkpoint_dir


def _fake_session(master, named=None, current=None):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: current, setCheckpointDir=lambda d: None)
    conf = SimpleNamespace(get=lambda key, default=None: named if key == "spark.checkpoint.dir" else default)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_without_checkpoint_folder_is_an_error():
    with pytest.raises(ValueError):
        checkpoint_dir(_fake_session("yarn"))
    assert checkpoint_dir(_fake_session("yarn", named="hdfs:///shared/ckpt")) == "hdfs:///shared/ckpt"
    assert checkpoint_dir(_fake_session("yarn", current="hdfs:///x")) == "hdfs:///x"


def test_rows_without_site_keep_their_row(spark):
    roster = spark.createDataFrame(
        [(1, "https://a.io"), (2, None), (3, None), (4, "https://a.io")], "row_id long, site string"
    )
    sites = spark.createDataFrame([("https://a.io", "https://a.io/careers")], "site string, careers_url string")
    got = sorted(tuple(r) for r in join_on_site(roster, sites).select("row_id", "site", "careers_url").collect())
    assert got == [(1, "https://a.io", "https://a.io/careers"), (2, None, None), (3, None, None),
                   (4, "https://a.io", "https://a.io/careers")]
