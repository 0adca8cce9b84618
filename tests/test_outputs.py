"""Roster shapes and the report writers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.plans import outputs
from hiremap.sources import tables, versions
from hiremap.sources.roster import conform_columns, head_companies, resolve_columns


def test_named_alternative_and_positional_shapes(spark):
    named = spark.createDataFrame([(1, "Acme", "a.io", "x", "old")],
                                  "n long, Startup string, `Website URL` string, Sector string, `Scraping Status (v2)` string")
    r = resolve_columns(named, "n").first()
    assert (r.row_id, r.startup, r.website_url, r.scraping_status, r.Sector) == (1, "Acme", "a.io", "old", "x")
    alt = spark.createDataFrame([(2, "Beta", "b.io")], "n long, `Company Name` string, Website string")
    r = resolve_columns(alt, "n").first()
    assert (r.startup, r.website_url, r.scraping_status) == ("Beta", "b.io", None)
    pos = spark.createDataFrame([(3, "Gamma", "g.io")], "n long, Anything string, Second string")
    r = resolve_columns(pos, "n", website_by_position=True).first()
    assert (r.startup, r.website_url) == (None, "g.io")
    with pytest.raises(ValueError):
        resolve_columns(spark.createDataFrame([(1, "x")], "n long, Name string"), "n")


def test_conform_columns_adds_and_casts(spark):
    df = spark.createDataFrame([(1, 5)], "row_id long, job1_location int")
    out = conform_columns(df, ["job1_location", "job1_post_date"], fill="")
    assert out.columns == ["job1_location", "job1_post_date", "row_id"]
    assert tuple(out.first()) == ("5", "", 1)
    assert conform_columns(df, ["x"], fill=None).first().x is None


def test_head_companies_takes_input_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "row_id long")
    assert [r.row_id for r in head_companies(df, 2).collect()] == [1, 2]


def test_refresh_roster_keeps_every_row_and_the_old_version(spark, sf0001):
    root = tempfile.mkdtemp(prefix="refresh-")
    roster_path = os.path.join(root, "roster")
    tables.startups(spark, sf0001).write.parquet(roster_path)
    roster = spark.read.parquet(roster_path)
    report = jobs.detail_report_dated(spark, sf0001).filter(F.col("row_id") % 2 == 0)
    n_report = report.count()
    assert outputs.refresh_roster(report, roster, roster_path)
    new, old = versions.read(spark, roster_path), versions.read(spark, roster_path, version=0)
    assert new.count() == old.count()
    assert new.filter(F.col("scraping_status").isNotNull()).count() == n_report
    assert {"sector", "notes", "scraping_status", "job_post1_url"} <= set(new.columns)


def test_cap_first_sheets_keep_roster_columns(spark, sf0001):
    out = tempfile.mkdtemp(prefix="capfirst-")
    run = jobs.detail_run(spark, sf0001, "cap_first")
    from hiremap.plans.detail import detail_report
    paths = outputs.write_cap_first(run, detail_report(run), out)
    data = spark.read.parquet(paths["Data"])
    assert {"sector", "hq_city", "scraping_status"} <= set(data.columns)
    assert spark.read.parquet(paths["Methodology"]).count() == 5


def test_intake_quarantines_invalid_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="intake-")
    paths = outputs.write_intake(tables.startups(spark, sf0001), out)
    q = spark.read.parquet(paths["quarantine"])
    invalid = spark.read.parquet(paths["roster"]).filter("NOT valid").count()
    assert q.count() == invalid and set(r.problem for r in q.collect()) <= {"missing", "blank"}
