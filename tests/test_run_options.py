"""The time of a run reaches the report."""

from hiremap import jobs
from hiremap.__main__ import job_names, main
from hiremap.sources.sinks import read_sheet, write_snapshot


def test_run_time_dates_the_postings(spark, sf0001):
    report = jobs.ranked_report(spark, sf0001, run_ts="2026-02-01 00:00:00")
    cells = " ".join(str(c) for row in report.collect() for c in row)
    assert "February 2026" in cells and "December 2025" not in cells


def test_two_run_times_leave_two_snapshots(spark, sf0001, tmp_path):
    for run_ts in ("2026-01-01 00:00:00", "2026-02-01 00:00:00", "2026-02-01 00:00:00"):
        write_snapshot(jobs.detail_report_seven(spark, sf0001, run_ts=run_ts), str(tmp_path / "snapshots"))
    assert spark.read.parquet(str(tmp_path / "snapshots")).select("run_ts").distinct().count() == 2


def test_every_report_can_be_run_from_the_command_line():
    assert {"crawl_to_report", "page_fetch", "ranked_report_backfill", "detail_report_seven", "tiered_report_network_postings"} <= set(job_names())


def test_command_line_writes_both_sheets(spark, sf0001, tmp_path):
    assert main(["ranked_report", sf0001, str(tmp_path), "--run-ts", "2026-02-01 00:00:00"]) == 0
    assert read_sheet(spark, f"{tmp_path}/ranked_report", "ranked_report").count() == jobs.normalize_website(spark, sf0001).count()
    assert read_sheet(spark, f"{tmp_path}/ranked_report", "methodology_sheet").count() > 10
