"""URL column functions.

All but :func:`resolve_url` are built-in Column expressions, so they stay
inside whole-stage code generation.  Resolving a relative reference needs
RFC 3986 merge rules that Spark has no built-in for; it runs as an Arrow UDF
and is applied only after cheap JVM-side filters have cut the anchors down to
the candidates a job actually needs.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Every character Python's str.strip() removes (str.isspace()), so trimming
# here agrees with trimming text typed into a spreadsheet cell.
WHITESPACE = "".join(c for c in map(chr, range(0x110000)) if c.isspace())

SLICE_ROWS = 200

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*)://"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim any Unicode white space from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_website(c, rule: str = "prefix_first") -> Column:
    """Turn a typed website into a site URL, or null when it is missing or blank.

    ``prefix_first`` keeps a value that starts with ``http`` untouched (white
    space included) and otherwise prefixes ``https://`` to the trimmed value.
    ``strip_first`` trims first, then applies the same test.
    """
    raw = _col(c)
    trimmed = trim_ws(raw)
    blank = raw.isNull() | (trimmed == "")
    if rule == "prefix_first":
        kept = raw
        tested = raw
    elif rule == "strip_first":
        kept = trimmed
        tested = trimmed
    else:
        raise ValueError(f"unknown website rule {rule!r}")
    return (
        F.when(blank, F.lit(None).cast("string"))
        .when(tested.startswith("http"), kept)
        .otherwise(F.concat(F.lit("https://"), trimmed))
    )


def url_key(c) -> Column:
    """Identity of a fetchable URL, the join key between requests and pages.

    Trims white space, drops the fragment, lower-cases scheme and authority
    and turns an empty path into ``/``.  A URL whose scheme is not http or
    https has a null key.
    """
    # plain string functions: every fetch and request gets a key, and patterns take several times as long
    u = F.substring_index(trim_ws(c), "#", 1)
    start = F.lower(F.substring(u, 1, len("https://")))
    scheme = F.when(start == "https://", start).when(start.startswith("http://"), F.lit("http://"))
    rest = F.substring(u, F.length(scheme) + 1, F.lit(2**31 - 1))
    authority = F.substring_index(F.substring_index(rest, "/", 1), "?", 1)
    tail = F.substring(rest, F.length(authority) + 1, F.lit(2**31 - 1))
    # null without a scheme
    return F.concat(scheme, F.lower(authority), F.when(tail.startswith("/"), F.lit("")).otherwise(F.lit("/")), tail)


def has_url_key(c) -> Column:
    """Whether :func:`url_key` gives a key; for filters, which would make the key once more to test it."""
    return trim_ws(c).rlike("(?i)^https?://")


def with_url_key(df: DataFrame, url="url", name: str = "url_key") -> DataFrame:
    """The rows whose ``url`` has a key, with it as a column.

    The column is never null by its type.  A join or filter would test it
    otherwise, and make each part of the key over and over for the test.
    """
    return df.filter(has_url_key(url)).withColumn(name, F.coalesce(url_key(url), F.lit("")))


def url_host(c) -> Column:
    """Lower-cased host: the text between ``://`` and the next ``/ ? # :``.

    Null when the trimmed URL has no ``://``.
    """
    u = trim_ws(c)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"(?s)://([^/?#:]*)", 1)))


def company_slug(site) -> Column:
    """First host label of a site, with every lower-case ``www.`` removed; case kept."""
    s = _col(site)
    host = F.when(s.contains("://"), F.regexp_extract(s, r"(?s)://([^/?#]*)", 1)).otherwise(F.lit(""))
    return F.substring_index(F.replace(host, F.lit("www."), F.lit("")), ".", 1)


def network_jobs_url(slug, network_base: str) -> Column:
    return F.concat(F.lit(network_base.rstrip("/") + "/company/"), _col(slug), F.lit("/jobs/"))


def strip_trailing_slashes(c) -> Column:
    return F.regexp_replace(_col(c), r"/+$", "")


def _resolve_one(base, href):
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def _in_parts(resolve, base: pa.Array, href: pa.Array, kind: pa.DataType) -> pa.Array:
    """Apply ``resolve`` to some rows at a time: only these are Python strings, however large a batch is."""
    done = [pa.array([], kind)]
    for i in range(0, len(href), SLICE_ROWS):
        pairs = zip(base.slice(i, SLICE_ROWS).to_pylist(), href.slice(i, SLICE_ROWS).to_pylist())
        done.append(pa.array([resolve(b, h) for b, h in pairs], kind))
    return pa.concat_arrays(done)


def _resolve_links(base: pa.Array, href: pa.Array) -> pa.Array:
    """Resolve ``href`` against ``base`` per RFC 3986; null when unparsable."""
    return _in_parts(_resolve_one, base, href, pa.string())


# The resolvers are marked non-deterministic only to keep the optimizer from
# copying them: a filter on their result would otherwise be pushed below the
# projection with the call duplicated, resolving every link twice.
resolve_url = arrow_udf(_resolve_links, T.StringType()).asNondeterministic()


def is_http(c) -> Column:
    return F.lower(F.regexp_extract(_col(c), _SCHEME, 1)).isin("http", "https")


def _resolve_arrays(base: pa.Array, hrefs: pa.Array) -> pa.Array:
    """Resolve every href of an array against one base; unparsable ones become null."""
    def resolve(b, hs):
        return None if hs is None else [_resolve_one(b, h) for h in hs]

    return _in_parts(resolve, base, hrefs, pa.list_(pa.string()))


resolve_urls = arrow_udf(_resolve_arrays, T.ArrayType(T.StringType())).asNondeterministic()


# SQL text of the same URL rules, for DuckDB queries that state what a job
# returns.  Regexes are RE2, whose syntax agrees with Java's for these.
WS_SQL = "'" + WHITESPACE + "'"
_SCHEME_SQL = r"'^([A-Za-z][A-Za-z0-9+.\-]*)://'"


def url_key_sql(col: str) -> str:
    """DuckDB expression of :func:`url_key` over the column or expression ``col``."""
    v = f"regexp_replace(trim({col}, {WS_SQL}), '(?s)#.*$', '')"
    scheme = f"lower(regexp_extract({v}, {_SCHEME_SQL}, 1))"
    auth = f"lower(regexp_extract({v}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?]*)', 1))"
    tail = f"regexp_extract({v}, '(?s)^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?]*(.*)$', 1)"
    path = f"(CASE WHEN {tail} = '' THEN '/' WHEN starts_with({tail}, '?') THEN '/' || {tail} ELSE {tail} END)"
    return f"(CASE WHEN {scheme} IN ('http', 'https') THEN {scheme} || '://' || {auth} || {path} END)"


def url_host_sql(col: str) -> str:
    v = f"trim({col}, {WS_SQL})"
    return f"(CASE WHEN contains({v}, '://') THEN lower(regexp_extract({v}, '(?s)://([^/?#:]*)', 1)) END)"


def normalize_website_sql(col: str, rule: str) -> str:
    t = f"trim({col}, {WS_SQL})"
    tested = col if rule == "prefix_first" else t
    return (f"(CASE WHEN {col} IS NULL OR {t} = '' THEN NULL WHEN starts_with({tested}, 'http') THEN {tested} "
            f"ELSE 'https://' || {t} END)")
