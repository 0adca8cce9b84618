"""Reading rosters in the shapes people keep them in.

Rosters arrive as sheets exported to CSV or Parquet.  The company name and
website are found by header, by an alternative header, or by position, and
a status column by a header that merely contains ``Scraping Status``.  The
result is the declared roster schema the jobs expect, with a ``row_id``
taken from a column the caller names (input order must be data, not the
order rows happen to be read in).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_HEADERS = ("Startup", "Company Name", "Company")
WEBSITE_HEADERS = ("Website URL", "Website")
STATUS_HEADER_PART = "Scraping Status"


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a roster sheet; CSV is read with a header and every column as text.

    Cells keep their blanks, quotes, commas and line breaks; an empty one is null.
    """
    if fmt == "csv":
        sheet = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
        return sheet.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in sheet.columns])
    return spark.read.format(fmt).load(path)


def write_sheet(df: DataFrame, path: str) -> None:
    """Write text columns as a CSV sheet with a header that :func:`read_roster` reads back unchanged."""
    df.write.options(header=True, quoteAll=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False).csv(path)


def _find(columns, headers):
    exact = {c: c for c in columns}
    for h in headers:
        if h in exact:
            return h
    return None


def resolve_columns(df: DataFrame, order_col: str, website_by_position: bool = False, by_position: bool = False) -> DataFrame:
    """Map a roster sheet to (row_id, startup, website_url, scraping_status, *others).

    ``order_col`` names the unique column giving input order.  The name is
    the first of ``Startup``, ``Company Name``, ``Company`` present; the
    website is ``Website URL`` or ``Website``, or the second column (not
    counting ``order_col``) when ``website_by_position``.  With ``by_position``
    the first and second column of the sheet stand in for a name and a website
    whose headers are not found.  The status column
    is the first whose header contains ``Scraping Status``; without one a
    null status column is added rather than overwriting another column.
    """
    cols = [c for c in df.columns if c != order_col]
    name = _find(cols, NAME_HEADERS)
    if website_by_position:
        if len(cols) < 2:
            raise ValueError("a positional roster needs at least two columns besides the order column")
        website = cols[1]
    else:
        website = _find(cols, WEBSITE_HEADERS)
    if by_position:
        name = name or df.columns[0]
        website = website or df.columns[1]
    if website is None:
        raise ValueError(f"no website column among {cols}")
    status = next((c for c in cols if STATUS_HEADER_PART in c), None)
    others = [c for c in cols if c not in (name, website, status)]
    return df.select(
        F.col(order_col).cast("long").alias("row_id"),
        (F.col(name).cast("string") if name else F.lit(None).cast("string")).alias("startup"),
        F.col(website).cast("string").alias("website_url"),
        (F.col(status).cast("string") if status else F.lit(None).cast("string")).alias("scraping_status"),
        *[F.col(c) for c in others],
    )


def conform_columns(df: DataFrame, columns, fill: str | None = "") -> DataFrame:
    """Make sure every output column exists and holds text.

    Missing columns are added with ``fill`` (``""`` or null); existing ones
    are cast to string; other columns are kept after them.
    """
    have = set(df.columns)
    out = [
        (F.col(c).cast("string") if c in have else F.lit(fill).cast("string")).alias(c) for c in columns
    ]
    rest = [F.col(c) for c in df.columns if c not in set(columns)]
    return df.select(*out, *rest)


def head_companies(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` roster rows in input order (an optional trial-run limit)."""
    return df.orderBy("row_id").limit(n)
