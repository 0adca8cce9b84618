"""Ranked lexical search over an index whose documents are grouped by length.

A term's share of a document's score depends on how often it occurs there and
on the document's normaliser m, which stands for its length.  Documents with
one m form a stratum.  In a stratum the postings of a term are grouped by its
frequency, so every share is computed once per frequency and not per document.
The highest frequency of each term bounds what any document of the stratum can
score.  Strata are visited from the highest bound down, and a query leaves out
those that cannot reach its best documents so far.

All scores are whole numbers.  With w(t) = floor(1000 ln((2N + 2) / (2 df + 1)))
and m = 25 + 75 n N div L, a document scores the sum of
w(t) * (10^9 tf div (1000 tf + 8 m)) over the terms of the query.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hiremap.llm.frames import broadcast_if_small, settle
from hiremap.session import checkpoint_dir

# ASCII letters in lower case, digits and every byte of a longer character stay; the rest parts terms
TERM_BYTES = bytes(b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
PIECE_POSTINGS = 200_000
QUERIES_AT_ONCE = 256
TEXTS_AT_ONCE = 250
TASK_POSTINGS = 2_000_000
EXACT = 2**53  # whole numbers up to here are exact in floating point


def term_counts(text: str | None) -> Counter:
    return Counter((text or "").encode("utf-8", "replace").translate(TERM_BYTES).split())


def count_terms(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, tfs): how many terms each text has, its distinct terms and how often each occurs."""

    def run(batches):
        for batch in (whole.slice(k, TEXTS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            counts = [term_counts(t) for t in batch.column(1).to_pylist()]
            columns = [
                batch.column(0), pa.array([sum(c.values()) for c in counts], pa.int64()),
                pa.array([b" ".join(c) for c in counts], pa.binary()).cast(pa.string()),
                pa.array([list(c.values()) for c in counts], pa.list_(pa.int32())),
            ]
            yield pa.record_batch(columns, names=["id", "n", "terms", "tfs"])

    source = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"id {dict(source.dtypes)['id']}, n bigint, terms string, tfs array<int>")


def _stratum_piece(m: int, ids: pa.Array, terms: pa.Array, tfs: np.ndarray, sizes: np.ndarray) -> tuple:
    """One index row: the documents and, for each term and frequency, the places of the documents that have it."""
    coded = terms.dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.lexsort((tfs, codes))
    codes, tfs, at = codes[order], tfs[order], np.repeat(np.arange(sizes.size, dtype=np.int32), sizes)[order]
    starts = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (tfs[1:] != tfs[:-1])])
    return m, ids, coded.dictionary.take(pa.array(codes[starts])), tfs[starts], np.diff(np.r_[starts, codes.size]).astype(np.int32), at


def _strata(batches):
    """Index rows from documents (id, terms, tfs, m) that arrive by ascending m."""
    names = ["m", "ids", "terms", "tfs", "docs", "places"]
    for batch in batches:
        ids, m = batch.column(0), batch.column(3).to_numpy()
        words, tfs = pc.split_pattern(batch.column(1), " "), batch.column(2)
        sizes = np.diff(tfs.offsets.to_numpy())
        ends, first = np.cumsum(sizes), 0
        rows = []
        while first < m.size:
            most = (ends[first - 1] if first else 0) + PIECE_POSTINGS
            last = max(first + 1, min(np.searchsorted(m, m[first], side="right"), np.searchsorted(ends, most, side="right")))
            part = slice(first, last)
            rows.append(_stratum_piece(int(m[first]), ids[part], words[part].flatten(), tfs[part].flatten().to_numpy(), sizes[part]))
            first = last
        if rows:
            column = lambda k, kind: pa.array([r[k] for r in rows], pa.list_(kind))
            lists = lambda k: pa.ListArray.from_arrays(np.cumsum([0, *(len(r[k]) for r in rows)]).astype(np.int32), pa.concat_arrays([r[k] for r in rows]))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), lists(1), lists(2), *(column(k, pa.int32()) for k in (3, 4, 5))], names=names)


def _dealt_by_length(docs: DataFrame) -> DataFrame:
    """``docs`` by ascending m, in partitions of about ``TASK_POSTINGS`` postings.

    Long documents are few to a partition, and an m that very many documents
    share is spread over several.
    """
    postings = docs.groupBy(F.col("m").alias("of")).agg(F.sum(F.size("tfs")).alias("own"))
    before = F.coalesce(F.sum("own").over(Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    postings = settle(postings.withColumn("before", before))
    tasks = (postings.agg(F.sum("own")).first()[0] or 0) // TASK_POSTINGS + 1
    within = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 20)) / (1 << 20)
    placed = docs.join(broadcast_if_small(postings), F.col("m") == F.col("of"))
    placed = placed.withColumn("task", F.floor((F.col("before") + within * F.col("own")) / TASK_POSTINGS))
    return placed.repartitionByRange(tasks, "task").sortWithinPartitions("m").select("id", "terms", "tfs", "m")


@dataclass
class Index:
    """A stored index: its folder, and how many documents and terms it covers."""

    folder: str
    n_docs: int
    n_terms: int

    def strata(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/strata")


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index every whole text of ``docs`` under a new ``folder``.

    Texts without terms, null ones included, can never be found and are left
    out of the counts.  A stratum row holds about ``PIECE_POSTINGS`` postings at
    most, or one document.
    """
    spark = docs.sparkSession
    count_terms(docs, id_col, text_col).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").where("n > 0")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"25 + (75 * n * {n_docs}L) div {max(n_terms, 1)}L")
    by_length = _dealt_by_length(counts.select("id", "terms", "tfs", m.alias("m")))
    by_length.mapInArrow(_strata, f"m bigint, ids array<{dict(counts.dtypes)['id']}>, terms array<string>, tfs array<int>, docs array<int>, places array<int>").write.parquet(f"{folder}/strata")
    return Index(folder, n_docs, n_terms)


def impacts(tf: np.ndarray, m) -> np.ndarray:
    tf = tf.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class QueryBlock:
    """Some queries with their weighted terms, and the best documents found for each."""

    def __init__(self, queries: dict, query_type: pa.DataType, df: dict[str, int], n_docs: int, k: int):
        """``queries`` maps an id of ``query_type`` to its terms and their counts; terms that no document has are left out."""
        numbers = {term: i for i, term in enumerate(df)}
        rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.values()]
        entries = [(q, numbers[t], times * rarity[numbers[t]]) for q, counts in enumerate(queries.values()) for t, times in counts.items() if t in numbers]
        self.ids, self.k, self.n_queries, self.terms = list(queries), k, len(queries), pa.array(df, pa.string())
        self.query_type = query_type
        self.query, self.term, self.weight = np.array(entries, np.int64).reshape(-1, 3).T

    def start(self) -> None:
        self.best: list[list] = [[] for _ in range(self.n_queries)]
        self.least = np.ones(self.n_queries, np.int64)  # a document must score this much to count

    def known(self, row) -> tuple | None:
        """(m, ids, term, share, document) of a stratum row's postings of query terms, and each query's bound."""
        m, ids, terms, tfs, docs, places = row
        code = pc.index_in(terms, self.terms).fill_null(-1).to_numpy(zero_copy_only=False)
        mine = code >= 0
        if not mine.any():
            return None
        share, per_group = impacts(tfs[mine], m), docs[mine]
        present, column = np.unique(code[mine], return_inverse=True)
        highest = np.zeros(present.size, np.int64)
        np.maximum.at(highest, column, share)
        place = np.full(len(self.terms), -1)
        place[present] = np.arange(present.size)
        asked = place[self.term]
        used = asked >= 0
        bound = np.zeros(self.n_queries, np.int64)
        np.add.at(bound, self.query[used], self.weight[used] * highest[asked[used]])
        return bound, ids, np.repeat(column, per_group), np.repeat(share, per_group), places[np.repeat(mine, docs)], asked, used, present.size

    def visit(self, known: tuple) -> None:
        """Score a stratum's documents for the queries whose best ones they might join."""
        bound, ids, column, share, at, asked, used, n_present = known
        active = np.flatnonzero(bound >= self.least)
        if not active.size:
            return
        kind = np.float64 if bound.max() < EXACT else np.int64
        row = np.full(self.n_queries, -1)
        row[active] = np.arange(active.size)
        used = used & (row[self.query] >= 0)
        weights = np.zeros((active.size, n_present), kind)
        weights[row[self.query[used]], asked[used]] = self.weight[used]
        shares = np.zeros((n_present, len(ids)), kind)
        shares[column, at] = share
        scores = (weights @ shares).astype(np.int64)
        for q, found in zip(active[scores.max(axis=1) >= self.least[active]], scores[scores.max(axis=1) >= self.least[active]]):
            least = max(self.least[q], np.partition(found, -self.k)[-self.k] if found.size > self.k else 0)
            new = np.flatnonzero(found >= least)
            self.best[q] = nsmallest(self.k, [*self.best[q], *((-s, i is None, i) for s, i in zip(found[new].tolist(), ids.take(pa.array(new)).to_pylist()))])
            if len(self.best[q]) == self.k:
                self.least[q] = -self.best[q][-1][0]

    def run(self, batches):
        """The best documents of one task's strata for every query."""
        self.start()
        id_type = None
        for batch in batches:
            id_type = batch.column(1).type.value_type
            numbers = [[row.values.to_numpy(zero_copy_only=False) for row in batch.column(k)] for k in (3, 4, 5)]
            rows = zip(batch.column(0).to_pylist(), (r.values for r in batch.column(1)), (r.values for r in batch.column(2)), *numbers)
            strata = [known for row in rows if (known := self.known(row)) is not None]
            for known in sorted(strata, key=lambda s: -s[0].max()):
                self.visit(known)
        found = [(q, -s, i) for q, best in enumerate(self.best) for s, _, i in best]
        if found:
            queries, scores, docs = zip(*found)
            yield pa.record_batch([pa.array([self.ids[q] for q in queries], self.query_type), pa.array(scores, pa.int64()), pa.array(docs, id_type)], names=["query_id", "score", "doc_id"])


def _document_counts(strata: DataFrame, queries: DataFrame) -> dict[str, int]:
    """How many documents hold each term of ``queries``; terms in none are missing."""
    terms = queries.select(F.explode(F.split("terms", " ")).alias("term")).distinct()
    groups = strata.select(F.explode(F.arrays_zip("terms", "docs")).alias("group")).select("group.terms", "group.docs")
    held = groups.join(broadcast_if_small(terms), F.col("terms") == F.col("term"), "left_semi").groupBy("terms").agg(F.sum("docs"))
    return dict(map(tuple, held.collect()))


def search(spark: SparkSession, index: Index, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents of every query, equal scores by ascending id.

    Documents without a term of the query are never found, so a query may have
    fewer.  Identical query rows count once; other rows with one id are one
    query of all their terms.  Queries are answered in blocks of about
    ``QUERIES_AT_ONCE``, each in one pass over the index.  A task passes on at
    most ``k`` documents per query.
    """
    folder = f"{checkpoint_dir(spark)}/queries-{uuid.uuid4().hex}"
    count_terms(queries.select(id_col, text_col).distinct(), id_col, text_col).where("n > 0").write.parquet(folder)
    asked, strata = spark.read.parquet(folder), index.strata(spark)
    id_type, doc_type = dict(asked.dtypes)["id"], dict(strata.dtypes)["ids"].removeprefix("array<")[:-1]
    schema, blocks, found = f"query_id {id_type}, score bigint, doc_id {doc_type}", -(-asked.count() // QUERIES_AT_ONCE), []
    for number in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)
        counts: dict = {}
        for row in mine.collect():
            counts.setdefault(row["id"], Counter()).update(dict(zip(row["terms"].split(" "), row["tfs"])))
        if counts:
            block = QueryBlock(counts, to_arrow_type(asked.schema["id"].dataType), _document_counts(strata, mine), index.n_docs, k)
            found.append(strata.mapInArrow(block.run, schema))
    best = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
