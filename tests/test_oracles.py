"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from hiremap import jobs
from hiremap.operators.pages import PAGE_SNAPSHOT_LATEST_SQL
from hiremap.plans.crawl import CRAWL_SCHEDULE_SQL, FETCH_RESUME_SQL, QUEUE_BACKLOG_BY_HOP_SQL
from hiremap.plans.history import PRIOR_REPORT_LATEST_SQL, REPORT_HISTORY_TREND_SQL
from hiremap.plans.roster import COMPANY_SLUG_SQL, DUPLICATE_COMPANIES_SQL, NORMALIZE_WEBSITE_SQL, ROSTER_INTAKE_SQL
from hiremap.plans.web import HOST_FETCH_HEALTH_SQL, PAGE_STATUS_CHANGES_SQL, STALE_PAGES_SQL

CASES = {
    "normalize_website": (jobs.normalize_website, NORMALIZE_WEBSITE_SQL),
    "company_slug": (jobs.company_slug, COMPANY_SLUG_SQL),
    "roster_intake": (jobs.roster_intake, ROSTER_INTAKE_SQL),
    "duplicate_companies": (jobs.duplicate_companies, DUPLICATE_COMPANIES_SQL),
    "fetch_resume": (jobs.fetch_resume, FETCH_RESUME_SQL),
    "crawl_schedule": (jobs.crawl_schedule, CRAWL_SCHEDULE_SQL),
    "queue_backlog_by_hop": (jobs.queue_backlog_by_hop, QUEUE_BACKLOG_BY_HOP_SQL),
    "host_fetch_health": (jobs.host_fetch_health, HOST_FETCH_HEALTH_SQL),
    "page_status_changes": (jobs.page_status_changes, PAGE_STATUS_CHANGES_SQL),
    "stale_pages": (jobs.stale_pages, STALE_PAGES_SQL),
    "prior_report_latest": (jobs.prior_report_latest, PRIOR_REPORT_LATEST_SQL),
    "report_history_trend": (jobs.report_history_trend, REPORT_HISTORY_TREND_SQL),
    "page_snapshot_latest": (jobs.page_snapshot_latest, PAGE_SNAPSHOT_LATEST_SQL),
}

TABLES = ("startups", "web_pages", "prior_reports", "pins", "crawl_queue")


def _norm(v):
    if isinstance(v, datetime.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, data_dir).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in duck(data_dir, sql)), key=repr)
    assert len(got) == len(want)
    assert got == want
