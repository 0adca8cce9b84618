"""Kept parses: only new fetches are parsed, reports stay the same, and lookups leave the pages where they are."""

import re

import pytest

from hiremap import jobs
from hiremap.operators.discovery import with_page
from hiremap.operators.pages import page_index
from hiremap.sources import parsed, tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_second_run_parses_only_new_fetches(spark, sf0001, tmp_path):
    pages = tables.web_pages(spark, sf0001)
    folder, first = str(tmp_path / "store"), pages.where("page_id % 3 > 0")
    parsed.extend(spark, folder, first, buckets=4)
    stored = spark.table(parsed.parsed_table(spark, folder, pages, 4))
    assert parsed.missing_fetches(pages, stored).count() == pages.where("page_id % 3 = 0").count()
    got = parsed.stored_index(spark, folder, pages, buckets=4)
    want = page_index(pages, detail=True, blocks=True)
    assert rows(got.select(want.columns)) == rows(want)


@pytest.fixture
def with_store(spark, tmp_path):
    spark.conf.set(parsed.STORE_SETTING, str(tmp_path / "parsed"))
    yield
    spark.conf.unset(parsed.STORE_SETTING)


def test_reports_are_the_same_from_kept_parses(spark, sf0001, with_store):
    reports = (jobs.ranked_report, jobs.detail_report_dated, jobs.long_report)
    kept = [rows(job(spark, sf0001)) for job in reports]
    spark.conf.unset(parsed.STORE_SETTING)
    assert kept == [rows(job(spark, sf0001)) for job in reports]


def test_lookups_do_not_shuffle_the_pages(spark, sf0001, tmp_path):
    pages = tables.web_pages(spark, sf0001)
    index = parsed.stored_index(spark, str(tmp_path / "store"), pages, buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        asked = tables.startups(spark, sf0001).selectExpr("website_url as site")
        plan = with_page(asked, "site", index, "home", links_filter=lambda link: link["pos"] > 0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(line for line in plan.splitlines() if "parsed_pages" in line)
    assert "Bucketed: true" in scan
    lines = plan.splitlines()
    depth = lambda line: len(re.match(r"[\s:+\-|]*", line)[0])
    at, above = lines.index(scan), []
    for line in reversed(lines[:at]):
        if depth(line) < depth(above[-1] if above else scan):
            above.append(line)
    before_join = above[: next(k for k, line in enumerate(above) if "Join" in line)]
    assert not [line for line in before_join if "Exchange" in line]
