"""Plan checks: no cartesian products, and page bodies never in a hash shuffle."""

import re

from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.sources import tables
from hiremap.sources.fetch import recorded_answers


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def _hash_exchange_outputs(plan: str):
    """Output column lists of the hash-partitioned exchanges of a formatted plan."""
    outs = []
    for block in re.split(r"\n\(\d+\) ", plan):
        if block.startswith("Exchange") and "hashpartitioning" in block:
            m = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block)
            outs.append(m.group(1) if m else "")
    return outs


def test_ranked_report_plan(spark, sf001):
    df = jobs.ranked_report(spark, sf001)
    plan = _formatted(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for cols in _hash_exchange_outputs(plan):
        assert not re.search(r"\bhtml#", cols), cols


def test_page_index_shuffles_no_bodies(spark, sf001):
    from hiremap.operators.pages import page_index
    from hiremap.sources import tables
    plan = _formatted(page_index(tables.web_pages(spark, sf001)))
    outs = _hash_exchange_outputs(plan)
    assert outs, "the snapshot should shuffle by url_key"
    for cols in outs:
        assert not re.search(r"\bhtml#", cols), cols


def test_detail_and_long_plans(spark, sf001):
    for df in (jobs.detail_report_dated(spark, sf001), jobs.long_report(spark, sf001)):
        plan = _formatted(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keys_are_not_made_again_to_test_them_for_null(spark, sf0001):
    requests, web = tables.crawl_queue(spark, sf0001), tables.live_web(spark, sf0001)
    answers = recorded_answers(requests, None, web, F.lit("2025-12-15").cast("timestamp"))
    assert "isnotnull(concat" not in answers._jdf.queryExecution().optimizedPlan().toString()
