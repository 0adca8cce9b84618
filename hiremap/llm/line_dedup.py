"""Removal of passages that repeat across documents, by a suffix array over line ids.

The corpus is read as one sequence of line ids per document.  Prefix doubling
ranks the suffixes of these sequences by their first 1, 2, 4, ... lines; equal
ranks are the intervals of the suffix array whose members share that many
lines.  Two kinds of passage are compared: the fewest lines from a line on that
reach ``min_words`` words, and the fewest lines up to a line that do.  A passage
is covered by two ranks of the largest fitting power of two, so doubling ends
there and not at the longest repeat.  Every maximal repeated run is the union of
the passages in it: each of its lines lies in a passage of the first kind or
ends one of the second.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.llm.frames import free_name, settle

BLANKS = r"[^\x20\x09-\x0D]+"
PLACE = ["doc_id", "text_id", "seq"]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that has words; ``seq`` counts these, ``line`` all lines of the text."""
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_id"), F.posexplode(F.split(text, "\n")).alias("line", "said"))
    rows = rows.select("doc_id", "text_id", "line", F.btrim("said", F.lit(" \t\r\v\f")).alias("said")).where("said <> ''")
    return rows.select(
        "doc_id", "text_id", "line", F.regexp_count("said", F.lit(BLANKS)).alias("words"),
        F.xxhash64("said").alias("h1"), F.xxhash64(F.lit(1), "said").alias("h2"),
    )


def _ranked(keys: DataFrame, *by: str) -> DataFrame:
    """Distinct keys with ``new_rank``, numbers that follow their global order."""
    return settle(keys.select(*by).distinct().orderBy(*by).withColumn("new_rank", F.monotonically_increasing_id()))


def _repeated_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur at two places or more, ranked, each with the passages that start there.

    These have ``n`` to ``most`` lines.  The first is the shortest with
    ``min_words`` words; the others are the shortest that end at their last
    line.  Both are null where the repeated lines end before ``min_words`` words.
    ``last`` is the last line that ``rank`` covers.
    """
    place = F.struct("doc_id", "text_id", "line")
    again = lines.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("latest")).where("first <> latest").select("h1", "h2")
    ranks = _ranked(again, "h1", "h2").withColumnRenamed("new_rank", "rank")
    document = Window.partitionBy("doc_id", "text_id")
    # repeated rows of one document give the same lines twice; they count once
    found = lines.withColumn("seq", F.dense_rank().over(document.orderBy("line"))).join(ranks, ["h1", "h2"]).dropDuplicates(PLACE)
    found = found.withColumn("run", F.col("seq") - F.row_number().over(document.orderBy("seq")))
    run = Window.partitionBy("doc_id", "text_id", "run")
    found = found.withColumn("through", F.sum("words").over(run.orderBy("seq"))).withColumn("before", F.col("through") - F.col("words"))
    ahead = run.orderBy("before").rangeBetween(0, min_words - 1)
    needed = run.orderBy("through").rangeBetween(0, min_words - 1)  # up to the last line that cannot do without this one
    found = found.withColumn("n", F.when(F.sum("words").over(ahead) >= min_words, F.count("*").over(ahead)))
    most = F.when(F.col("n").isNotNull(), F.greatest("n", F.count("*").over(needed)))
    return settle(found.select(*PLACE, "run", "line", "rank", "n", most.alias("most"), F.col("line").alias("last")))


def _later_copies(named: DataFrame) -> DataFrame:
    """All but the first place of each passage; a passage is named by its length and two ranks."""
    name = ["n", "rank", "end_rank"]
    place = F.struct(*PLACE)
    firsts = named.groupBy(*name).agg(F.min(place).alias("first"), F.max(place).alias("latest")).where("first <> latest")
    return named.join(firsts.drop("latest"), name).where(place != F.col("first")).select("doc_id", "text_id", "line", "last")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """(doc_id, text_id, line, last): lines ``line`` to ``last`` of that document repeat an earlier place.

    Earlier means a smaller document id, then a smaller line.  Passages may
    overlap; together they cover every repeated run of whole lines with at
    least ``min_words`` words, except where it occurs first.
    """
    state = _repeated_lines(_lines(docs, id_col, text_col), min_words)
    longest = state.agg(F.max("most")).first()[0] or 0
    found, size = None, 1
    while size <= longest:
        lengths = F.sequence(F.greatest("n", F.lit(size)), F.least("most", F.lit(2 * size - 1)))
        starts = state.where((F.col("most") >= size) & (F.col("n") < 2 * size)).withColumn("n", F.explode(lengths))
        if size == 1:
            named = starts.withColumn("end_rank", F.col("rank"))
        else:
            starts = starts.drop("last")
            ends = state.select("doc_id", "text_id", F.col("seq").alias("end_seq"), F.col("rank").alias("end_rank"), "last")
            same = starts["doc_id"].eqNullSafe(ends["doc_id"]) & (starts["text_id"] == ends["text_id"])
            named = starts.join(ends, same & (starts["seq"] + starts["n"] - size == ends["end_seq"])).select(*(starts[c] for c in starts.columns), "end_rank", "last")
        copies = _later_copies(named)
        found = copies if found is None else found.unionByName(copies)
        if 2 * size <= longest:
            ahead = Window.partitionBy("doc_id", "text_id", "run").orderBy("seq")
            pairs = state.withColumn("next", F.coalesce(F.lead("rank", size).over(ahead), F.lit(-1))).withColumn("last", F.lead("last", size).over(ahead))
            state = settle(pairs.join(_ranked(pairs, "rank", "next"), ["rank", "next"]).drop("rank", "next").withColumnRenamed("new_rank", "rank"))
        size *= 2
    return found if found is not None else _later_copies(state.withColumn("end_rank", F.col("rank")).where("n > 0"))


def _without(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
    out = []
    for text, spans in zip(texts, passages):
        if text is None or spans is None:
            out.append((None, 0))
            continue
        kept, removed, until = [], 0, -1
        starts = {}
        for s in spans:
            starts[s["line"]] = max(s["last"], starts.get(s["line"], -1))
        for k, line in enumerate(text.split("\n")):
            until = max(until, starts.get(k, -1))
            if k > until:
                kept.append(line)
            else:
                removed += 1
        out.append(("\n".join(kept), removed))
    return pd.DataFrame(out, columns=["text", "removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, count_col: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of their texts.

    Every row stays, in its columns; ``count_col`` names an optional further
    column with the number of lines removed.  Lines are compared without
    white space at their ends, and blank lines inside a removed passage go with
    it.  Null texts stay null; a text that is nothing but copies becomes
    empty.  Rows that repeat the same id and text count as one document and
    are cut alike.
    """
    spans, doc_id, text_id, edit = (free_name(docs, x) for x in ("passages", "passage_doc", "passage_text", "edit"))
    cuts = repeated_passages(docs, id_col, text_col, min_words).groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("line", "last")).alias(spans))
    cuts = cuts.withColumnsRenamed({"doc_id": doc_id, "text_id": text_id})
    text = F.col(text_col).cast("string")
    joined = docs.join(cuts, docs[id_col].eqNullSafe(cuts[doc_id]) & (F.xxhash64(text) == cuts[text_id]), "left")
    without = F.pandas_udf(_without, "struct<text string, removed int>")
    joined = joined.withColumn(edit, without(F.when(F.col(spans).isNotNull(), text), F.col(spans)))
    columns = [F.coalesce(F.col(edit)["text"], text).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return joined.select(*columns, *([F.col(edit)["removed"].cast("long").alias(count_col)] if count_col else []))
