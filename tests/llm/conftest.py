import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, line string, fp string"


@pytest.fixture
def table(spark):
    """Builds a documents table from (doc_id, text[, source]); its further columns have names that operators use too."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", 0.5, "line", "fp") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture
def odd_rows():
    """Null, empty and blank texts, a null id, a repeated row, one very long text."""
    long = " ".join(f"w{i % 997}x{i % 89}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (None, "no id here at all"), (4, "same row twice over"), (4, "same row twice over"), (5, long), (6, "é ß 漢字")]
