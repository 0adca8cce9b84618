"""Merging a run onto earlier reports, and the differences between them."""

import datetime

from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.plans import history
from hiremap.sources.tables import PRIOR_REPORTS


def _prior(spark, rows):
    # made-up earlier report rows for the test
    full = []
    for r in rows:
        base = {f.name: None for f in PRIOR_REPORTS.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in PRIOR_REPORTS.fields))
    return spark.createDataFrame(full, PRIOR_REPORTS)


def _old_slots(i):
    return {f"job_post{i}_url": f"https://old.example/{i}", f"job_post{i}_title": f"Old {i}",
            f"job{i}_location": "Pune", f"job{i}_post_date": "October 2025"}


def test_refresh_keeps_cells_this_run_does_not_write(spark, sf0001):
    run = jobs.ranked_run(spark, sf0001)
    c = run.companies
    one = c.filter(F.col("n_jobs") == 1).orderBy("row_id").first().row_id
    none = c.filter((F.col("n_jobs") == 0) & F.col("careers_url").isNull()).orderBy("row_id").first().row_id
    unlocated = c.filter((F.col("n_jobs") >= 1) & (F.col("n_located") < F.col("n_jobs"))).orderBy("row_id").first()
    old_ts, new_ts = datetime.datetime(2025, 10, 15), datetime.datetime(2025, 11, 15)
    rows = []
    for rid in (one, none, unlocated.row_id):
        slots = {**_old_slots(1), **_old_slots(2), **_old_slots(3)}
        rows.append({"row_id": rid, "run_ts": new_ts, "careers_page_url": "https://old.example/careers",
                     "job_status": "Found", **slots})
        rows.append({"row_id": rid, "run_ts": old_ts, "careers_page_url": "https://older.example/careers"})
    rows.append(dict(rows[0]))  # an identical repeat collapses
    rows.append({"row_id": 10**9, "run_ts": new_ts})  # not in the roster: dropped
    merged = {r.row_id: r for r in history.ranked_report_refresh(run, _prior(spark, rows)).collect()}
    assert 10**9 not in merged and len(merged) == c.count()
    r = merged[one]
    assert r.job_post1_url != "https://old.example/1" and r.job_post2_url == "https://old.example/2"
    assert r.job_post3_title == "Old 3" and r.job_status == "Found"
    r = merged[none]
    assert r.careers_page_url == "https://old.example/careers" and r.job_post1_url == "https://old.example/1"
    assert r.job_status == "Not Found"
    r = merged[unlocated.row_id]
    locs = [r.job1_location, r.job2_location, r.job3_location][: unlocated.n_jobs]
    # a slot filled now never keeps the old 'Pune'; a missing location is labelled
    new_locs = [j.location for j in unlocated.jobs]
    assert None in new_locs
    for i, loc in enumerate(new_locs):
        assert locs[i] == (loc if loc is not None else "Not Mentioned")


def test_new_and_removed_postings(spark, sf0001):
    run = jobs.ranked_run(spark, sf0001)
    p = run.postings_long().orderBy("row_id", "slot").first()
    ts = datetime.datetime(2025, 11, 15)
    prior = _prior(spark, [
        {"row_id": p.row_id, "run_ts": ts, "job_post1_url": p.url, "job_post2_url": "https://gone.example/x",
         "job_post2_title": "Gone", "job_post3_url": ""},
    ])
    new = history.new_postings_since_prior(run, prior).collect()
    assert all(r.row_id == p.row_id and r.url != p.url for r in new)
    removed = [tuple(r) for r in history.removed_postings_since_prior(run, prior).collect()]
    assert removed == [(p.row_id, 2, "https://gone.example/x", "Gone")]
    changes = history.company_status_changes(run, prior).collect()
    assert len(changes) == 1 and changes[0].prior_status is None and changes[0].current_status == "Found"
    assert changes[0].changed is True
