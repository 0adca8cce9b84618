"""Text column functions: keyword tests, location words and posting dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.functions.urls import WHITESPACE, trim_ws
from hiremap.profiles import BASE_LOCATIONS, POSTED_DATE_PATTERN, location_pattern

# Regex class of the same white space that trimming removes.
WHITESPACE_CLASS = "[" + "".join("\\u%04x" % ord(c) for c in WHITESPACE) + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(c, words) -> Column:
    """True when ``c`` contains any of ``words`` (plain substrings); false for an empty list.

    Built as one regex of quoted literals rather than an OR of ``contains``
    tests: the same match, but one expression instead of one per word.
    """
    col = _col(c)
    words = tuple(words)
    if not words:
        return F.lit(False)
    return col.rlike("(?s)" + "|".join("\\Q" + w + "\\E" for w in words))


def first_contained(c, words) -> Column:
    """The first of ``words``, in list order, that ``c`` contains; null if none."""
    col = _col(c)
    out = F.lit(None).cast("string")
    for w in reversed(tuple(words)):
        out = F.when(col.contains(w), F.lit(w)).otherwise(out)
    return out


def find_location(c, words) -> Column:
    """Leftmost case-insensitive location word, as written; null when none."""
    return F.regexp_substr(_col(c), F.lit(location_pattern(words)))


def find_location_without(found, c, words, dropped) -> Column:
    """``find_location(c, words)``, given that ``found`` is ``find_location(c, words + dropped)``.

    Only texts where a dropped word came first are searched again.
    """
    other = _col(found).rlike("^" + location_pattern(dropped) + "$")
    return F.when(other, find_location(c, words)).otherwise(_col(found))


def with_location_variants(df: DataFrame, text: str, base: str, sydney: str, both: str) -> DataFrame:
    """Add the location in ``text`` among the base words, with Sydney too, and with Sydney and Melbourne."""
    with_sydney = BASE_LOCATIONS + ("Sydney",)
    return df.withColumn(both, find_location(text, with_sydney + ("Melbourne",))).withColumns({
        base: find_location_without(both, text, BASE_LOCATIONS, ("Sydney", "Melbourne")),
        sydney: find_location_without(both, text, with_sydney, ("Melbourne",)),
    })


def split_title_location(raw, words):
    """Split anchor text into (title, location).

    The leftmost location word is the location; every same-case copy of it is
    removed and spaces, hyphens, en dashes and commas are trimmed from both
    ends.  Without a match the title is the text unchanged.
    """
    r = _col(raw)
    loc = find_location(r, words)
    title = F.when(
        loc.isNull(), r
    ).otherwise(F.btrim(F.replace(r, loc, F.lit("")), F.lit(" -–,")))
    return title, loc


def posted_date(c) -> Column:
    """Leftmost ``posted <word>`` phrase or standalone 2024/2025 year; null when none."""
    return F.regexp_substr(_col(c), F.lit(POSTED_DATE_PATTERN))


def days_since_posted(c) -> Column:
    """N of the leftmost ``Posted N days ago`` (any case, up to four digits); null when none."""
    gap = WHITESPACE_CLASS + "+"
    phrase = f"(?i)posted{gap}([0-9]{{1,4}}){gap}days?{gap}ago"
    return F.nullif(F.regexp_extract(_col(c), phrase, 1), F.lit("")).cast("int")


def one_space(c) -> Column:
    """Each run of white space as a single space."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " ")


def title_ok(text, min_len: int, denied) -> Column:
    t = _col(text)
    return (F.length(t) >= min_len) & ~contains_any(F.lower(t), denied)


def href_ok(href, allowed, denied) -> Column:
    h = F.lower(_col(href))
    return contains_any(h, allowed) & ~contains_any(h, denied)


def normalize_title(c) -> Column:
    """Lower-cased title with white space runs collapsed to one space and ends trimmed."""
    return trim_ws(one_space(F.lower(_col(c))))
