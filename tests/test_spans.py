"""The page index with spans of days."""

from hiremap.operators.pages import parse_fetches
from hiremap.operators.spans import FIRST_DAY, LAST_DAY, index_by_day


def test_index_by_day_parses_pages_once_and_covers_every_day(spark):
    fetches = spark.createDataFrame([
        (1, "https://a.example/", 200, "<a href='/x'>x</a>", "1970-01-03 05:00:00"),
        (2, "https://a.example", 404, None, "1970-01-03 06:00:00"),
        (3, "https://a.example/", 200, "<a href='/y'>y</a>", "1970-01-06 00:00:00"),
        (4, "https://b.example/", None, None, "1970-01-01 00:00:00"),
    ], "page_id long, url string, status int, html string, at string").selectExpr("*", "to_timestamp(at || '+00:00') AS fetched_at", "1 AS elapsed_ms")
    index = index_by_day(parse_fetches(fetches))
    assert index._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    rows = sorted(tuple(r) for r in index.selectExpr("url_key", "since", "until", "coalesce(page_id, 0)", "live", "get(links, 0).href IS NOT NULL").collect())
    assert rows == [
        ("https://a.example/", FIRST_DAY, 2, 0, False, False),
        ("https://a.example/", 2, 5, 2, False, False),
        ("https://a.example/", 5, LAST_DAY, 3, True, True),
        ("https://b.example/", FIRST_DAY, 0, 0, False, False),
        ("https://b.example/", 0, LAST_DAY, 4, False, False),
    ]
