"""Earlier report runs: the latest row per company, changes and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions.text import split_title_location
from hiremap.functions.urls import with_url_key
from hiremap.operators.spans import FIRST_DAY
from hiremap.plans.ranked import NOT_MENTIONED, REPORT_SLOTS, RankedRun, run_instant, slot_columns
from hiremap.plans.views import site_posting_links

PRIOR_COLUMNS = [
    "row_id", "run_ts", "careers_page_url", "job_listings_page_url",
    "job_post1_url", "job_post1_title", "job_post2_url", "job_post2_title", "job_post3_url", "job_post3_title",
    "job1_location", "job1_post_date", "job2_location", "job2_post_date", "job3_location", "job3_post_date",
    "job_status", "scraping_status",
]


def prior_report_latest(prior: DataFrame) -> DataFrame:
    """The latest written report row per row_id; identical repeats collapse."""
    w = Window.partitionBy("row_id").orderBy(F.col("run_ts").desc())
    return prior.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*PRIOR_COLUMNS)


def _prior_slots(latest: DataFrame) -> DataFrame:
    """Prior rows unpivoted to (row_id, slot, url, title)."""
    slots = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(f"job_post{i}_url").alias("url"), F.col(f"job_post{i}_title").alias("title"))
        for i in range(1, REPORT_SLOTS + 1)
    ])
    return latest.select("row_id", F.inline(slots))


def new_postings_since_prior(run: RankedRun, prior: DataFrame) -> DataFrame:
    latest = prior_report_latest(prior)
    old_urls = latest.select("row_id", F.array("job_post1_url", "job_post2_url", "job_post3_url").alias("old"))
    p = run.postings_long().select("row_id", "slot", "url", "title")
    j = p.join(old_urls, "row_id", "inner")
    keep = ~F.coalesce(F.exists("old", lambda u: u == F.col("url")), F.lit(False))
    return j.filter(keep).select("row_id", "slot", "url", "title")


def removed_postings_since_prior(run: RankedRun, prior: DataFrame) -> DataFrame:
    latest = prior_report_latest(prior).join(run.startups.select("row_id"), "row_id", "left_semi")
    old = _prior_slots(latest).filter(F.col("url").isNotNull() & (F.col("url") != ""))
    now = run.postings_long().select("row_id", "url").distinct()
    return old.join(now, ["row_id", "url"], "left_anti").select(
        "row_id", F.col("slot").cast("int"), "url", "title"
    )


def company_status_changes(run: RankedRun, prior: DataFrame) -> DataFrame:
    latest = prior_report_latest(prior).select(
        "row_id", F.col("run_ts").alias("prior_run_ts"), F.col("job_status").alias("prior_status")
    )
    cur = run.companies.select("row_id", F.col("job_status").alias("current_status"))
    j = cur.join(latest, "row_id", "inner")
    as_label = F.when(F.col("prior_status").isNull() | (F.col("prior_status") == ""), F.lit("Not Found")).otherwise(
        F.col("prior_status")
    )
    return j.select("row_id", "prior_run_ts", "prior_status", "current_status",
                    (as_label != F.col("current_status")).alias("changed"))


def report_history_trend(prior: DataFrame) -> DataFrame:
    """Coverage per earlier run: companies, found, postings and located postings."""
    rows = prior.dropDuplicates(["row_id", "run_ts"])
    filled = [F.col(f"job_post{i}_url").isNotNull() & (F.col(f"job_post{i}_url") != "") for i in (1, 2, 3)]
    located = [
        filled[i - 1] & F.col(f"job{i}_location").isNotNull()
        & ~F.col(f"job{i}_location").isin("", NOT_MENTIONED)
        for i in (1, 2, 3)
    ]
    n_post = sum(f.cast("int") for f in filled)
    n_loc = sum(x.cast("int") for x in located)
    return rows.groupBy("run_ts").agg(
        F.count_distinct("row_id").alias("n_companies"),
        F.count_distinct(F.when(F.col("job_status") == "Found", F.col("row_id"))).alias("n_found"),
        F.coalesce(F.sum(n_post), F.lit(0)).cast("long").alias("n_postings"),
        F.coalesce(F.sum(n_loc), F.lit(0)).cast("long").alias("n_located"),
    )


def _slots(report: DataFrame, *keys: str) -> DataFrame:
    """Report rows unpivoted to (keys, slot, url, title, location); all null where a slot has no URL."""
    filled = [F.nullif(F.col(f"job_post{i}_url"), F.lit("")).isNotNull() for i in range(1, REPORT_SLOTS + 1)]
    return report.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("slot"), *[
            F.when(filled[i - 1], F.col(c)).alias(name)
            for name, c in zip(("url", "title", "location"), slot_columns(i))
        ]) for i in range(1, REPORT_SLOTS + 1)
    ])))


def report_diff_by_slot(run: RankedRun, prior: DataFrame) -> DataFrame:
    """Posting slots that differ between this run and each company's latest earlier report.

    ``change`` is added, gone, replaced (another URL) or edited (the same URL
    with another title or location).  A missing title equals an empty one, and
    a missing location an empty or unlabelled one; post dates are not compared.
    """
    old = _slots(prior_report_latest(prior), "row_id").filter("url is not null")
    new = _slots(run.report_unsorted(), "row_id").filter("url is not null")
    for name in ("url", "title", "location"):
        old = old.withColumnRenamed(name, f"old_{name}")
        new = new.withColumnRenamed(name, f"new_{name}")

    def edited(name, blank):
        old_text, new_text = (F.coalesce(F.col(f"{side}_{name}"), F.lit("")) for side in ("old", "new"))
        return F.when(old_text == blank, F.lit("")).otherwise(old_text) != F.when(new_text == blank, F.lit("")).otherwise(new_text)

    change = (
        F.when(F.col("old_url").isNull(), F.lit("added"))
        .when(F.col("new_url").isNull(), F.lit("gone"))
        .when(F.col("old_url") != F.col("new_url"), F.lit("replaced"))
        .when(edited("title", "") | edited("location", NOT_MENTIONED), F.lit("edited"))
    )
    return old.join(new, ["row_id", "slot"], "full").withColumn("change", change).filter("change is not null").select(
        "row_id", "slot", "change", "old_url", "new_url", "old_title", "new_title", "old_location", "new_location"
    )


def posting_lifetimes(run: RankedRun, prior: DataFrame) -> DataFrame:
    """When each posting was first and last listed, in how many runs, and whether it is open or came back.

    Earlier runs are those before this run's time.  A posting came back when a
    run between its first and last listing reported the company without it.
    """
    now = run_instant(run.run_ts)
    earlier = prior.filter(F.col("run_ts") < now).dropDuplicates(["row_id", "run_ts"])
    current = run.report_unsorted().withColumn("run_ts", now)
    cells = ["row_id", "run_ts", *[c for i in range(1, REPORT_SLOTS + 1) for c in slot_columns(i, with_date=False)]]
    rows = earlier.select(*cells).unionByName(current.select(*cells)).withColumn(
        "run_no", F.row_number().over(Window.partitionBy("row_id").orderBy("run_ts"))
    )
    listed = _slots(rows, "row_id", "run_ts", "run_no").filter("url is not null")
    return listed.groupBy("row_id", "url").agg(
        F.min_by("title", F.struct(-F.col("run_no"), "slot")).alias("title"),
        F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"),
        F.count_distinct("run_no").alias("n_runs"), F.min("run_no").alias("first_no"), F.max("run_no").alias("last_no"),
    ).select(
        "row_id", "url", "title", "first_seen", "last_seen", "n_runs", (F.col("last_seen") == now).alias("is_open"),
        (F.col("last_no") - F.col("first_no") + 1 > F.col("n_runs")).alias("came_back"),
    )


CHANGE_COLUMNS = (
    "careers_page_url", "job_listings_page_url",
    *[c for i in range(1, REPORT_SLOTS + 1) for c in slot_columns(i, with_date=False)], "job_status",
)


def report_change_feed(run: RankedRun) -> DataFrame:
    """Report rows that changed, with the UTC day of the fetches that changed them and the rank before.

    The run's index must have spans (:func:`~hiremap.operators.spans.index_by_day`):
    one pass gives each company's row for all days.  A company that no fetch
    ever changed has no rows.
    """
    rows = run.report_unsorted("since").select("row_id", F.coalesce("since", F.lit(FIRST_DAY)).alias("since"), *CHANGE_COLUMNS, "rank")
    before = F.lag(F.struct(*CHANGE_COLUMNS, "rank")).over(Window.partitionBy("row_id").orderBy("since"))
    changed = ~F.struct(*CHANGE_COLUMNS, "rank").eqNullSafe(F.col("before"))
    return rows.withColumn("before", before).where(F.col("before").isNotNull() & changed).select(
        F.date_from_unix_date("since").alias("day"), "row_id", *CHANGE_COLUMNS, F.col("before.rank").alias("old_rank"), "rank",
    )


def posting_news(old: RankedRun, new: RankedRun) -> DataFrame:
    """Postings that only one of two runs over the same roster lists, as ``new`` or ``gone``.

    Companies whose walk in the new run ends at no live listing page are left
    out: nothing is proven gone there.
    """
    def listed(run):
        links = with_url_key(site_posting_links(run))
        return links.groupBy("site", "url_key").agg(F.min_by(F.struct("url", "text"), "pos").alias("posting"))

    seen = new.sites.where("listing_live").select("site")
    both = listed(old).withColumnRenamed("posting", "before").join(listed(new), ["site", "url_key"], "full")
    news = both.where("before is null or posting is null").join(seen, "site", "left_semi").select(
        "site", "url_key", F.when(F.col("before").isNull(), "new").otherwise("gone").alias("change"),
        F.coalesce("posting", "before").alias("posting"),
    )
    title, location = split_title_location(F.col("posting.text"), new.listing.locations)
    return new.roster.select("row_id", "site").join(news, "site").select(
        "row_id", "url_key", "change", "posting.url", title.alias("title"), location.alias("location"),
    )


REFRESH_PAGE_COLUMNS = ("careers_page_url", "job_listings_page_url")


def ranked_report_refresh(run: RankedRun, prior: DataFrame) -> DataFrame:
    """This run's report merged onto the latest earlier report per company.

    A cell this run writes replaces the old one; a cell it does not write
    keeps its old value.  Page columns are written when a careers page was
    found; posting columns only for slots this run filled (a new missing
    location is labelled first, so it never inherits an old one).  Status
    and rank are always this run's.
    """
    new = run.report_unsorted()
    old = prior_report_latest(prior).select(
        "row_id", *[F.col(c).alias(f"_old_{c}") for c in REFRESH_PAGE_COLUMNS],
        *[F.col(c).alias(f"_old_{c}") for i in range(1, REPORT_SLOTS + 1) for c in slot_columns(i)],
    )
    j = new.join(old, "row_id", "left")
    found = F.col("careers_page_url").isNotNull()
    cols = {}
    for c in REFRESH_PAGE_COLUMNS:
        cols[c] = F.when(found, F.col(c)).otherwise(F.col(f"_old_{c}"))
    for i in range(1, REPORT_SLOTS + 1):
        filled = F.col(f"job_post{i}_url").isNotNull()
        for c in slot_columns(i):
            cols[c] = F.when(filled, F.col(c)).otherwise(F.col(f"_old_{c}"))
    out = j.withColumns(cols)
    return out.select(*new.columns)

# DuckDB SQL stating the results of the report-history jobs over the same tables.
PRIOR_REPORT_LATEST_SQL = """
SELECT DISTINCT ON (row_id) row_id, run_ts, careers_page_url, job_listings_page_url,
       job_post1_url, job_post1_title, job_post2_url, job_post2_title, job_post3_url, job_post3_title,
       job1_location, job1_post_date, job2_location, job2_post_date, job3_location, job3_post_date,
       job_status, scraping_status
FROM prior_reports ORDER BY row_id, run_ts DESC
"""

REPORT_HISTORY_TREND_SQL = """
WITH r AS (SELECT DISTINCT * FROM prior_reports),
f AS (
  SELECT run_ts, row_id, job_status,
         (coalesce(job_post1_url, '') <> '')::INT AS f1, (coalesce(job_post2_url, '') <> '')::INT AS f2,
         (coalesce(job_post3_url, '') <> '')::INT AS f3,
         (coalesce(job_post1_url, '') <> '' AND coalesce(job1_location, '') NOT IN ('', 'Not Mentioned'))::INT AS l1,
         (coalesce(job_post2_url, '') <> '' AND coalesce(job2_location, '') NOT IN ('', 'Not Mentioned'))::INT AS l2,
         (coalesce(job_post3_url, '') <> '' AND coalesce(job3_location, '') NOT IN ('', 'Not Mentioned'))::INT AS l3
  FROM r)
SELECT run_ts, count(DISTINCT row_id)::BIGINT AS n_companies,
       count(DISTINCT row_id) FILTER (WHERE job_status = 'Found')::BIGINT AS n_found,
       coalesce(sum(f1 + f2 + f3), 0)::BIGINT AS n_postings, coalesce(sum(l1 + l2 + l3), 0)::BIGINT AS n_located
FROM f GROUP BY run_ts
"""
