"""Crawling to a full report, reports of past times, roster sheets, open positions and posting histories."""

import datetime
import os
import re
import uuid

import pytest
from brute import Store, join, prefix_first, url_key
from pyspark.sql import functions as F

from hiremap import jobs
from hiremap.functions.urls import url_key as url_key_column
from hiremap.operators.pages import page_index
from hiremap.plans import history, outputs
from hiremap.plans.ranked import RankedRun
from hiremap.profiles import FINAL_LISTING
from hiremap.session import checkpoint_dir, materialize
from hiremap.sources import tables
from hiremap.sources.roster import read_roster, write_sheet
from hiremap.sources.tables import PRIOR_REPORTS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_crawl_equals_a_report_that_had_every_page_from_the_start(spark, data_root, name):
    d = os.path.join(data_root, name)
    stored = tables.web_pages(spark, d)
    answers = tables.live_web(spark, d).withColumn("url_key", url_key_column("url")).join(
        stored.select(url_key_column("url").alias("url_key")), "url_key", "left_anti"
    ).withColumns({"page_id": -F.col("answer_id"), "fetched_at": F.lit("2025-12-15").cast("timestamp")})
    everything = stored.unionByName(answers.select(stored.columns))
    run = RankedRun(tables.startups(spark, d), materialize(page_index(everything)), tables.pins(spark, d))
    store = f"{checkpoint_dir(spark)}/crawl-{uuid.uuid4().hex}"
    assert _rows(jobs.crawl_to_report(spark, d, store)) == _rows(run.report())
    fetched = spark.read.parquet(store)
    keys = [url_key(r.url) for r in fetched.select("url").collect()]
    assert len(keys) == len(set(keys)) > 0
    assert not set(keys) & {url_key(r.url) for r in stored.select("url").collect()}
    # a crawl that goes on from these pages has nothing left to fetch
    assert _rows(jobs.crawl_to_report(spark, d, store)) == _rows(run.report())
    assert spark.read.parquet(store).count() == len(keys)


def test_page_fetch_answers_each_pending_url_once(spark, sf0001):
    got = {url_key(r.url): r for r in jobs.page_fetch(spark, sf0001).collect()}
    stored = {url_key(r.url) for r in tables.web_pages(spark, sf0001).collect()}
    asked = {url_key(r.url) for r in tables.crawl_queue(spark, sf0001).collect()} - {None}
    web = {url_key(r.url): r for r in tables.live_web(spark, sf0001).collect()}
    assert set(got) == asked - stored
    for key, row in got.items():
        answer = web.get(key)
        assert (row.status, row.html) == ((answer.status, answer.html) if answer else (None, None))


def test_backfill_knows_only_earlier_pages_and_replaces_only_its_own_snapshot(spark, sf0001):
    path = f"{checkpoint_dir(spark)}/backfill-{uuid.uuid4().hex}"
    jobs.ranked_report_backfill(spark, sf0001, path=path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        jobs.ranked_report_backfill(spark, sf0001, ["2025-11-15 00:00:00"], path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    kept = spark.read.parquet(path).drop("run_second")
    for day, month in (("2025-11-15", "November 2025"), ("2025-12-01", "December 2025")):
        before = tables.web_pages(spark, sf0001).filter(F.col("fetched_at") < F.lit(day).cast("timestamp"))
        run = RankedRun(tables.startups(spark, sf0001), materialize(page_index(before)), tables.pins(spark, sf0001),
                        run_ts=f"{day} 00:00:00")
        snapshot = kept.filter(F.col("run_ts") == F.lit(day).cast("timestamp")).drop("run_ts")
        assert _rows(snapshot) == _rows(run.report())
        assert {r[0] for r in snapshot.select("job1_post_date").collect()} <= {month, None}
    assert kept.count() == 3 * tables.startups(spark, sf0001).count()


def test_sheet_cells_survive_and_headers_are_found(spark, sf0001):
    # made-up cells with everything that text sheets tend to break
    cells = [("1", ' a "b", c '), ("2", "line\nbreak\r\nand\rmore"), ("3", ""), ("4", None), ("5", "back\\slash\\"),
             ("6", '"'), ("7", "  "), ("8", "é 採用, x")]
    path = f"{checkpoint_dir(spark)}/sheet-{uuid.uuid4().hex}"
    write_sheet(spark.createDataFrame(cells, "Row string, Firm string").coalesce(1), path)
    back = {r.Row: r.Firm for r in read_roster(spark, path, "csv").collect()}
    assert back == {row: text or None for row, text in cells}
    sheets = {
        0: spark.createDataFrame([("A", "a.example", "1", "x")], "Firm string, Link string, Row string, Sector string"),
        1: spark.createDataFrame([("2", "b.example", "B")], "Row string, Website string, `Company Name` string"),
    }
    run = outputs.sheets_report(sheets, "Row", jobs.load_index(spark, sf0001), tables.pins(spark, sf0001))
    got = {(r.sheet, r.Sector, r.row_id, r.startup, r.website_url) for r in run.report_unsorted("sheet", "Sector").collect()}
    assert got == {(0, "x", 1, "A", "a.example"), (1, None, 2, "B", "b.example")}


def test_open_positions_by_walking_the_links(spark, sf001):
    store = Store(sf001)
    links = jobs.dedupe_links(spark, sf001).collect()
    first, companies = {}, {}
    for r in links:
        k = url_key(r.url)
        if k is None or (k in store.snap and not store.live(k)):
            continue
        companies.setdefault(k, set()).add(r.row_id)
        first[k] = min(first.get(k, (r.row_id, r.pos, r.url)), (r.row_id, r.pos, r.url))
    expected = {}
    for k, (_, _, url) in first.items():
        day = None
        if k in store.snap:
            found = re.search(r"posted\s+([0-9]{1,4})\s+days?\s+ago", store.page(k)["text"] or "", re.I)
            day = found and store.snap[k]["fetched_at"].date() - datetime.timedelta(days=int(found.group(1)))
        expected[k] = (url, day or None, len(companies[k]))
    got = {r.url_key: (r.url, r.posted_on, r.n_companies) for r in jobs.open_positions(spark, sf001).collect()}
    assert got == expected and any(day for _, day, _ in got.values())


def test_missed_phrases_by_walking_the_home_pages(spark, sf001):
    store = Store(sf001)
    rules = FINAL_LISTING

    def leads_to_posting(link):
        text, href = link["text_spaced"].lower(), link["href"].lower()
        return (len(link["text_spaced"]) >= rules.min_len and not any(w in text for w in rules.denied_titles)
                and any(w in href for w in rules.job_words) and not any(w in href for w in rules.denied_href))

    careers = {r.row_id: r for r in jobs.discover_careers_page(spark, sf001).collect()}
    with_postings = {k for k in store.snap if store.live(k) and any(map(leads_to_posting, store.page(k)["links"]))}
    found = {}
    for row in store.startups:
        site = prefix_first(row["website_url"])
        home = url_key(site)
        if site is None or not store.live(home) or careers[row["row_id"]].source == "link":
            continue
        for link in store.page(home)["links"]:
            target = url_key(join(site, link["href"]))
            phrase = re.sub(r"\s+", " ", link["text_spaced"].lower())
            if phrase and target != home and target in with_postings:
                found.setdefault(phrase, set()).add((row["row_id"], careers[row["row_id"]].careers_url is None))
    expected = {p: (len(rows), sum(unfound for _, unfound in rows)) for p, rows in found.items()}
    got = {r.phrase: (r.n_companies, r.n_unfound) for r in jobs.missed_careers_phrases(spark, sf001).collect()}
    assert got == expected and got


class MadeUpRun:
    """Stands in for a run whose report is given."""

    run_ts = "2025-12-15 00:00:00"

    def __init__(self, report):
        self.report = report

    def report_unsorted(self):
        return self.report


def _reports(spark, rows):
    # made-up report rows: (row_id, month, {slot: (url, title, location)})
    full = []
    for row_id, month, slots in rows:
        cells = {"row_id": row_id, "run_ts": datetime.datetime(2025, month, 15)}
        for i, (url, title, location) in slots.items():
            cells |= {f"job_post{i}_url": url, f"job_post{i}_title": title, f"job{i}_location": location}
        full.append(tuple(cells.get(f.name) for f in PRIOR_REPORTS.fields))
    return spark.createDataFrame(full, PRIOR_REPORTS)


def test_slots_that_differ(spark):
    old = _reports(spark, [
        (1, 10, {1: ("ignored", "older", "")}),
        (1, 11, {1: ("a", "A", ""), 2: ("b", None, "Pune"), 3: ("c", "C", "Pune")}),
        (2, 11, {1: ("d", "D", "Pune"), 2: ("", "no url", "Pune")}),
    ])
    new = _reports(spark, [
        (1, 12, {1: ("a", "A", "Not Mentioned"), 2: ("b", "", "Delhi"), 3: ("x", "C", "Pune")}),
        (3, 12, {1: ("e", "E", None)}),
    ])
    got = {(r.row_id, r.slot): (r.change, r.old_url, r.new_url, r.old_location) for r in
           history.report_diff_by_slot(MadeUpRun(new), old).collect()}
    assert got == {(1, 2): ("edited", "b", "b", "Pune"), (1, 3): ("replaced", "c", "x", "Pune"),
                   (2, 1): ("gone", "d", None, "Pune"), (3, 1): ("added", None, "e", None)}


def test_posting_lifetimes(spark):
    a, b, blank = ("a", "A", None), ("b", "B", None), ("", "x", None)
    prior = _reports(spark, [
        (1, 9, {1: a, 2: b}), (1, 9, {1: a, 2: b}), (1, 10, {1: b, 2: blank}), (1, 11, {2: ("a", "A again", None), 3: a}),
        (2, 9, {1: a}), (2, 11, {1: a}),
    ])
    now = _reports(spark, [(1, 12, {1: a})])
    got = {(r.row_id, r.url): (r.title, r.first_seen.month, r.last_seen.month, r.n_runs, r.is_open, r.came_back)
           for r in history.posting_lifetimes(MadeUpRun(now), prior).collect()}
    assert got == {(1, "a"): ("A", 9, 12, 3, True, True), (1, "b"): ("B", 9, 10, 2, False, False),
                   (2, "a"): ("A", 9, 11, 2, False, False)}
    closed = history.posting_lifetimes(MadeUpRun(now.filter("row_id < 0")), prior).filter("row_id = 1 and url = 'a'").first()
    assert closed.title == "A again" and not closed.is_open
