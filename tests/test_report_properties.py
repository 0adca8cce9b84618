"""Properties every report must keep, on a real table set."""

import os

from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.functions.text import contains_any, normalize_title
from hiremap.functions.urls import url_host
from hiremap.plans import views, web
from hiremap.sources import tables


def _slots_without_gaps(rows):
    by = {}
    for r in rows:
        by.setdefault(r.row_id, []).append(r.slot)
    return all(sorted(v) == list(range(1, len(v) + 1)) for v in by.values())


def test_one_report_row_per_roster_row(spark, sf001):
    n = tables.startups(spark, sf001).count()
    for job in (jobs.ranked_report, jobs.detail_report_cap_first, jobs.detail_report_dated,
                jobs.tiered_report_network_presence, jobs.ranked_report_refresh):
        df = job(spark, sf001)
        assert df.count() == n and df.select("row_id").distinct().count() == n, job.__name__


def test_slots_have_no_gaps_and_sources_never_mix(spark, sf001):
    assert _slots_without_gaps(jobs.listing_jobs(spark, sf001).collect())
    assert _slots_without_gaps(jobs.detail_jobs(spark, sf001).collect())
    assert _slots_without_gaps(jobs.detail_jobs_cap_first(spark, sf001).collect())
    assert _slots_without_gaps(jobs.long_report(spark, sf001).collect())
    fb = jobs.network_fallback(spark, sf001)
    assert fb.groupBy("row_id").agg(F.count_distinct("source").alias("n")).filter("n > 1").count() == 0
    assert fb.agg(F.max("slot")).first()[0] <= 3


def test_summary_adds_up(spark, sf001):
    s = jobs.run_summary(spark, sf001).first()
    assert s.companies_with_jobs + s.companies_without_jobs == s.companies_processed
    assert s.total_jobs == jobs.network_fallback(spark, sf001).count()
    lines = [r.methodology for r in jobs.methodology_sheet(spark, sf001).orderBy("line_no").collect()]
    assert len(lines) == 13 and lines[7] == "" and lines[8] == "Summary"
    assert all(lines[i].startswith(f"{i + 1}. ") for i in range(7))
    assert lines[12] == f"Total Jobs Found: {s.total_jobs}"


def test_result_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in jobs.ranked_report(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = sorted(tuple(r) for r in jobs.ranked_report(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_approximate_counts_are_close_and_exact_when_small(spark, sf001):
    wp = tables.web_pages(spark, sf001)
    anchors = web._resolved_anchors(
        wp.select("url", "html").filter(F.col("html").isNotNull()),
        lambda l: contains_any(F.lower(l["href"]), ("job", "opening", "position", "req")),
    )
    exact = anchors.groupBy(url_host("abs_url").alias("host")).agg(F.count_distinct("abs_url").alias("exact"))
    got = exact.join(web.approx_distinct_job_links_by_host(wp), "host").collect()
    assert got
    for r in got:
        assert abs(r.n_distinct - r.exact) <= 0.05 * r.exact
        assert r.exact >= 50 or r.n_distinct == r.exact
    run = jobs.ranked_run(spark, sf001)
    p = views.own_postings(run).withColumn("location", F.coalesce("location", F.lit("Not Mentioned")))
    exact = p.groupBy("location").agg(F.count_distinct(normalize_title("title")).alias("exact"))
    for r in exact.join(views.approx_distinct_titles_by_location(run), "location").collect():
        assert abs(r.n_titles - r.exact) <= 0.05 * r.exact
        assert r.exact >= 50 or r.n_titles == r.exact


def test_fetch_resume_is_idempotent(spark, sf001, tmp_path):
    from hiremap.plans.crawl import fetch_resume
    queue = tables.crawl_queue(spark, sf001)
    pages = tables.web_pages(spark, sf001).select("url")
    first = fetch_resume(queue, pages)
    # store half of what was missing, as a partial crawl would
    fetched = first.filter(F.xxhash64("url_key") % 2 == 0).select(F.col("url_key").alias("url"))
    second = fetch_resume(queue, pages.unionByName(fetched))
    left = {r.url_key for r in second.collect()}
    assert left == {r.url_key for r in first.collect()} - {r.url for r in fetched.collect()}
    assert second.count() == second.select("url_key").distinct().count()
    assert os.path.isdir(sf001)


def test_posting_hosts_add_up(spark, sf001):
    from hiremap.plans import views as v
    run = jobs.ranked_run(spark, sf001)
    hosts = v.posting_hosts(run)
    total = hosts.agg(F.sum("n_postings")).first()[0]
    assert total == run.postings_long().filter(F.col("url").contains("://")).count()
    assert hosts.filter("is_ats").count() >= 1
