"""Jobs about what changed or was missed, against loops over companies and days."""

import os
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from brute import Store, join, prefix_first, url_key
from hiremap import jobs
from hiremap.profiles import ATS_MARKERS, CAREERS_WORDS, CTA_PHRASES, DENIED_TITLES, JOB_HREF_WORDS
from test_graph_brute_force import host
from test_ranked_brute_force import LOC, brute_force_report


def has(text, words):
    return any(w in text.lower() for w in words)


def is_posting(a):
    return len(a["text_spaced"]) >= 6 and not has(a["text_spaced"], DENIED_TITLES) and has(a["href"], JOB_HREF_WORDS + ("req",))


def split(raw):
    found = LOC.search(raw)
    return (raw.replace(found.group(0), "").strip(" -–,"), found.group(0)) if found else (raw, None)


def first_link(store, base, test):
    if not store.live(url_key(base)):
        return None
    hrefs = (join(base, a["href"]) for a in store.page(url_key(base))["links"] if test(a))
    return next((u for u in hrefs if u), None)


def walk(store, website):
    """(careers, listing, whether that is live, [(pos, url, text)]) of one company, first anchor of each URL."""
    site = prefix_first(website)
    if site is None or not store.live(url_key(site)):
        return None, None, False, []
    careers = first_link(store, site, lambda a: has(a["text_tight"], CAREERS_WORDS)) or next(
        (u for u in (site.rstrip("/") + p for p in ("/careers", "/jobs")) if store.live(url_key(u))), None)
    if careers is None:
        return None, None, False, []
    listing = first_link(store, careers, lambda a: has(a["href"], ATS_MARKERS)) or careers
    if not store.live(url_key(listing)):
        return careers, listing, False, []
    found = {}
    for a in store.page(url_key(listing))["links"]:
        u = join(listing, a["href"]) if is_posting(a) else None
        if u is not None:
            found.setdefault(u, (a["pos"], u, a["text_spaced"]))
    return careers, listing, True, list(found.values())


def by_key(postings):
    first = {}
    for _, u, text in sorted(postings):
        if url_key(u):
            first.setdefault(url_key(u), (u, *split(text)))
    return first


def todays_web(data_dir):
    newest = {}
    for r in sorted(pq.read_table(os.path.join(data_dir, "live_web.parquet")).to_pylist(), key=lambda r: r["answer_id"]):
        newest[url_key(r["url"])] = r
    newest.pop(None, None)
    return newest


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def store(data_dir):
    return Store(data_dir)


def test_recrawl_news(spark, data_dir, store, tmp_path):
    now = Store(data_dir)
    now.snap = todays_web(data_dir)
    expected = set()
    for c in store.startups:
        _, _, proven, postings = walk(now, c["website_url"])
        if proven:
            old, new = by_key(walk(store, c["website_url"])[3]), by_key(postings)
            expected |= {(c["row_id"], k, "new", *new[k]) for k in new.keys() - old.keys()}
            expected |= {(c["row_id"], k, "gone", *old[k]) for k in old.keys() - new.keys()}
    got = jobs.recrawl_news(spark, data_dir, store=str(tmp_path / "answers")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
    asked = [url_key(r.url) for r in spark.read.parquet(str(tmp_path / "answers")).select("url").collect()]
    assert max(Counter(asked).values()) == 1


def test_recheck_positions(spark, data_dir, store, tmp_path):
    web, first = todays_web(data_dir), {}
    for c in sorted(store.startups, key=lambda c: c["row_id"]):
        for k, (u, title, _) in by_key(walk(store, c["website_url"])[3]).items():
            if k not in store.snap or store.live(k):
                first.setdefault(k, (u, title))
    now = Store(data_dir)
    now.snap = web
    expected = set()
    for k, (u, title) in first.items():
        status, posted = web[k]["status"] if k in web else None, None
        state = "unknown" if status is None or status >= 400 else "open"
        if status in (404, 410):
            state = "closed"
        if state == "open":
            days = re.search(r"(?i)posted\s+([0-9]{1,4})\s+days?\s+ago", now.page(k)["text"] or "")
            posted = date(2025, 12, 15) - timedelta(int(days.group(1))) if days else None
        expected.add((k, u, title, status, state, posted))
    for _ in range(2):  # the second time, every answer is already stored
        got = jobs.recheck_positions(spark, data_dir, store=str(tmp_path / "answers")).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert spark.read.parquet(str(tmp_path / "answers")).count() == len(expected)


def test_overlooked_postings(spark, data_dir, store):
    def leads_to(k, test):
        pairs = ((join(store.snap[k]["url"], a["href"]), a) for a in store.page(k)["links"] if test(a))
        return [(url_key(u), u, a) for u, a in pairs if u and url_key(u)]

    def overlooked(a):
        return is_posting(a) and not has(a["text_tight"], CAREERS_WORDS + CTA_PHRASES)

    expected = set()
    for c in store.startups:
        careers, listing, _, postings = walk(store, c["website_url"])
        home = url_key(prefix_first(c["website_url"]))
        if postings or not store.live(home):
            continue
        pages, frontier = {home}, {home}
        for _ in range(4):
            frontier = {t for k in frontier for t, _, _ in leads_to(k, lambda a: True) if store.live(t) and host(t) == host(home)} - pages
            pages |= frontier
        pages |= {t for k in pages for t, _, _ in leads_to(k, lambda a: has(a["href"], ATS_MARKERS)) if store.live(t)}
        found = {}
        for k in sorted(pages):
            for t, u, a in leads_to(k, overlooked):
                if (t not in store.snap or store.live(t)) and t not in (url_key(careers), url_key(listing)):
                    found.setdefault(t, (u, *split(a["text_spaced"]), k))
        expected |= {(c["row_id"], t, *rest) for t, rest in found.items()}
    got = jobs.overlooked_postings(spark, data_dir).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_report_change_feed(spark, data_dir):
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pylist()
    compared = [3, 4, 5, 6, 7, 9, 10, 11, 13, 14, 15, 17, 18]  # the report's columns without names and post dates
    before, expected = brute_force_report(data_dir, []), set()
    for day in sorted({p["fetched_at"].date() for p in pages}):
        after = brute_force_report(data_dir, [p for p in pages if p["fetched_at"].date() <= day])
        for row_id, row in after.items():
            cells, old = ([r[i] for i in compared] for r in (row, before[row_id]))
            if cells != old:
                expected.add((day, row_id, *cells[:-1], old[-1], cells[-1]))
        before = after
    got = jobs.report_change_feed(spark, data_dir).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_rule_set_comparison_counts_the_reports_postings(spark, sf0001):
    names = ["ranked_report", "tiered_report_network_postings", "tiered_report_network_presence", "long_report", *[
        f"detail_report_{v}" for v in ("cap_first", "seven", "blank_location", "dated", "staged", "pinned")]]
    found = defaultdict(Counter)
    for name in names:
        for r in getattr(jobs, name)(spark, sf0001).collect():
            cells = r.asDict()
            n = cells["source"] != "Indeed" if name == "long_report" else sum(
                bool(v) for c, v in cells.items() if re.fullmatch(r"job_post\d_url", c))
            if n:
                found[name][r.row_id] += n
    reports = Counter(row_id for rows in found.values() for row_id in rows)
    expected = {(name, len(found[name]), sum(found[name].values()), sum(reports[i] == 1 for i in found[name]),
                 len(reports) - len(found[name])) for name in names}
    assert {tuple(r) for r in jobs.rule_set_comparison(spark, sf0001).collect()} == expected
