"""Worked examples of the column functions."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from hiremap.functions import text, urls
from hiremap.profiles import BASE_LOCATIONS, RANKED_LOCATIONS, location_pattern


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_normalize_website_both_rules(spark):
    cases = [
        ("  ", None, None),
        (" a.io ", "https://a.io", "https://a.io"),
        (" https://a.io", "https://https://a.io", "https://a.io"),
        ("https://a.io ", "https://a.io ", "https://a.io"),
        ("httpbin.org", "httpbin.org", "httpbin.org"),
        ("HTTP://a.io", "https://HTTP://a.io", "https://HTTP://a.io"),
        (" b.io　", "https://b.io", "https://b.io"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "w string")
    got = _rows(df.select(urls.normalize_website("w", "prefix_first"), urls.normalize_website("w", "strip_first")))
    assert got == [(c[1], c[2]) for c in cases]


def test_split_title_location(spark):
    cases = [
        ("Data Engineer - Remote", "Data Engineer", "Remote"),
        ("Product Manager, Mumbai", "Product Manager", "Mumbai"),
        ("Backend Developer – Pune", "Backend Developer", "Pune"),
        ("Engineer (Remote)", "Engineer ()", "Remote"),
        ("Engineer - Bengaluru, India", "Engineer - , India", "Bengaluru"),
        ("Usability Researcher", "bility Researcher", "Usa"),
        ("Remote Lead, remote, Remote", "Lead, remote", "Remote"),
        ("Remote", "", "Remote"),
        ("Sales Associate -", "Sales Associate -", None),
        ("Engineer on-site", "Engineer", "on-site"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "r string")
    title, loc = text.split_title_location(F.col("r"), RANKED_LOCATIONS)
    assert _rows(df.select(title, loc)) == [(c[1], c[2]) for c in cases]


def test_posted_date(spark):
    cases = [
        ("Posted 3 days ago", "Posted 3"),
        ("© 2024 Acme. Posted today", "2024"),
        ("Reposted yesterday", "posted yesterday"),
        ("Posted: March 2026", None),
        ("12025 and 20245", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    assert _rows(df.select(text.posted_date("t"))) == [(c[1],) for c in cases]


def test_detail_location_word_order(spark):
    df = spark.createDataFrame([("Sydney or Hybrid",), ("Melbourne",), ("none here",)], "t string")
    got = _rows(df.select(
        text.find_location("t", BASE_LOCATIONS),
        text.find_location("t", BASE_LOCATIONS + ("Sydney",)),
        text.find_location("t", BASE_LOCATIONS + ("Sydney", "Melbourne")),
    ))
    assert got == [("Hybrid", "Sydney", "Sydney"), (None, None, "Melbourne"), (None, None, None)]


def test_company_slug(spark):
    cases = [
        ("https://www.acme.io/about us", "acme"),
        ("https://app.acme.io", "app"),
        ("https://WWW.Acme.io", "WWW"),
        ("httpbin.org", ""),
        ("https://www.www.x.io?q=1", "x"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    assert _rows(df.select(urls.company_slug("s"))) == [(c[1],) for c in cases]
    net = df.select(urls.network_jobs_url(urls.company_slug("s"), "https://net.example")).first()[0]
    assert net == "https://net.example/company/acme/jobs/"


def test_resolve_url(spark):
    cases = [
        ("https://a.io/careers", "jobs/1", "https://a.io/jobs/1"),
        ("https://a.io/careers/", "jobs/1", "https://a.io/careers/jobs/1"),
        ("https://a.io/c/d/", "../j?x=1#y", "https://a.io/c/j?x=1#y"),
        ("https://a.io/c", "//b.io/j", "https://b.io/j"),
        ("https://a.io/c", "#jobs", "https://a.io/c#jobs"),
        ("https://a.io/c", "mailto:jobs@a.io", "mailto:jobs@a.io"),
        ("https://a.io/c", "http://[bad/job", None),
        ("https://a.io/c", None, None),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "b string, h string")
    assert _rows(df.select(urls.resolve_url("b", "h"))) == [(c[2],) for c in cases]
    arr = spark.createDataFrame([("https://a.io/c", ["x", "http://[bad", "/y"])], "b string, h array<string>")
    assert arr.select(urls.resolve_urls("b", "h")).first()[0] == ["https://a.io/x", None, "https://a.io/y"]


def test_url_key(spark):
    cases = [
        ("https://WWW.X.Example#top", "https://www.x.example/"),
        (" https://a.io?x=1#f", "https://a.io/?x=1"),
        ("HTTPS://A.io/Path/", "https://a.io/Path/"),
        ("https://a.io/", "https://a.io/"),
        ("mailto:x@y", None),
        ("ftp://a.io/x", None),
        ("www.a.io", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    assert _rows(df.select(urls.url_key("u"))) == [(c[1],) for c in cases]


def test_normalize_title(spark):
    df = spark.createDataFrame([("  Senior  Data\tANALYST ",), ("   ",)], "t string")
    assert _rows(df.select(text.normalize_title("t"))) == [("senior data analyst",), ("",)]


def test_location_variants_equal_separate_searches(spark):
    texts = ["Sydney or Remote", "Melbourne, then SYDNEY, then uk", "melbourne", "on site in Sydney", "Hybrid Melbourne", "ſydney india", "none", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    words = {"base": BASE_LOCATIONS, "sydney": BASE_LOCATIONS + ("Sydney",), "both": BASE_LOCATIONS + ("Sydney", "Melbourne")}
    got = text.with_location_variants(df, "text", *words).select("text", *words)
    want = df.select("text", *[text.find_location("text", w).alias(name) for name, w in words.items()])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_posted_date_looks_at_whole_words(spark):
    said = {"re-posted 3 days ago": "posted 3", "POSTED today": "POSTED today", "in 2025.": "2025", "x2025 12024 2024é 2026": None,
            "2024 posted today": "2024", "posted!": None}
    rows = spark.createDataFrame([(t,) for t in said], "text string").select("text", text.posted_date("text").alias("d")).collect()
    assert {r["text"]: r["d"] for r in rows} == said


def test_location_words_are_found_in_every_case_form(spark):
    # made up for the test: letters whose other case is no ASCII letter
    texts = ["uſa", "ındia", "İNDIA", "uK", "ON-SITE", "on site", "xremote", "remot", "Re", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = "(?iu)(" + "|".join(RANKED_LOCATIONS) + ")"
    got = df.select("t", text.find_location("t", RANKED_LOCATIONS), F.nullif(F.regexp_extract("t", plain, 1), F.lit("")))
    assert all(found == want for _, found, want in _rows(got))
    assert location_pattern(("A|B",)) == "(?iu)(A|B)" and location_pattern(("UK?",)) == "(?iu)(UK?)"


def test_filter_on_keys_agrees_with_the_keys(spark):
    cases = ["HTTPS://a", " http://#x", "http:/a", "http:#//a", "ftp://a", "https:// ", " http://b?c/d#e", "http", "", None]
    df = spark.createDataFrame([(c,) for c in cases], "u string")
    keys = dict(_rows(df.select("u", urls.url_key("u"))))
    assert {r.u for r in df.where(urls.has_url_key("u")).collect()} == {u for u, key in keys.items() if key is not None}
    assert keys[" http://b?c/d#e"] == "http://b/?c/d" and keys[" http://#x"] == "http:///"


def test_links_of_a_large_batch_are_resolved_in_parts():
    n, each = 2_000, 50
    base = pa.array(["https://a.io/c"] * n)
    hrefs = pa.array([None if i % 7 == 0 else [f"/jobs/{i}-{k}" for k in range(each)] for i in range(n)], pa.list_(pa.string()))
    tracemalloc.start()
    done = urls.resolve_urls.func(base, hrefs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert done.to_pylist()[:2] == [None, [f"https://a.io/jobs/1-{k}" for k in range(each)]] and len(done) == n
    assert peak < 4_000_000  # all links as strings take over 10 MB
