"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms.  The machine gives every term a weight and
a short vector; the products of two terms' vectors score what the terms mean
together, such as an insult beside the mention of a group, which a sum of
single weights misses.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.llm.frames import free_name

EDGES = "\"'.,;:!?()[]{}<>*_-#%&$|/\\~`«»“”‘’„…"
TERM_MEMORY = 300_000
BUCKETS = 1 << 20


STEM, STEPS = 5, 3


def term_buckets(text: str | None, buckets: int, memory: dict) -> set[int]:
    """Hash buckets of a text's terms: its words, and word beginnings seen once, twice and three times.

    Beginnings catch inflected and compound forms; their steps tell a chance
    match from a habit.  ``memory`` keeps the hashes of words between texts.
    """
    found, stems = set(), {}
    for word, times in Counter((text or "").split()).items():
        known = memory.get(word)
        if known is None:
            if len(memory) >= TERM_MEMORY:
                memory.clear()
            plain = word.strip(EDGES).lower().encode("utf-8", "surrogatepass").decode("utf-8", "replace")
            known = memory[word] = zlib.crc32(plain.encode()) % buckets, zlib.crc32(b"^" + plain[:STEM].encode())
        found.add(known[0])
        stems[known[1]] = stems.get(known[1], 0) + times
    for stem, times in stems.items():
        found.update([(stem + step * 40503) % buckets for step in range(min(times, STEPS))])
    return found


@dataclass
class FactorizationMachine:
    """Weights of the telling terms; row 0 stands for every other term and is zero."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    slots: np.ndarray  # from a term's hash bucket to its row
    _memory: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_memory": {}}

    def terms(self, text: str | None) -> np.ndarray:
        """The rows of the telling terms in a text, then row 0."""
        found = term_buckets(text, self.slots.size, self._memory)
        rows = self.slots[np.fromiter(found, np.int64, len(found))]
        return np.append(rows[rows > 0], 0)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        rows = [self.terms(t) for t in texts]
        return 1 / (1 + np.exp(-self.margins(np.concatenate(rows), np.cumsum([0, *map(len, rows)])[:-1]))) if rows else np.empty(0)

    def margins(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bias, weights and pairwise products of each document, whose rows begin at ``starts``."""
        v = self.vectors[rows]
        pairs = np.add.reduceat(v, starts) ** 2 - np.add.reduceat(v * v, starts)
        return self.bias + np.add.reduceat(self.weights[rows], starts) + pairs.sum(axis=1) / 2


def telling_terms(documents: list[np.ndarray], labels: np.ndarray, buckets: int, min_score: float) -> np.ndarray:
    """Buckets whose share of documents differs between the labels by ``min_score`` standard errors."""
    rows, sizes = np.concatenate(documents), [d.size for d in documents]
    of = np.repeat(labels > 0, sizes)
    one, zero = (np.bincount(rows[of == side], minlength=buckets) for side in (True, False))
    n1, n0 = (labels > 0).sum(), (labels <= 0).sum()
    share = (one + zero) / (n1 + n0)
    return np.flatnonzero(np.abs(one / n1 - zero / n0) > min_score * np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-12)


def telling_pairs(documents: list[np.ndarray], labels: np.ndarray, most_terms: int = 1024, min_share: float = 0.01, min_gap: float = 0.5, min_score: float = 6.0) -> np.ndarray:
    """Buckets of terms that go together under one label and not, or less, under the other.

    Either term may be as common under both labels, so neither tells anything
    alone.  All pairs of the ``most_terms`` most common terms are compared by
    the gap between their correlations under the two labels.
    """
    held = np.bincount(np.concatenate(documents))
    common = np.sort(np.argsort(-held, kind="stable")[:most_terms])
    common = common[held[common] >= max(1, min_share * len(documents))]
    column = np.full(held.size, -1, np.int32)
    column[common] = np.arange(common.size)
    correlations, sizes = [], []
    for side in (True, False):
        chosen = [d for d, label in zip(documents, labels) if (label > 0) == side]
        both = np.zeros((common.size, common.size), np.float32)  # documents that hold a pair
        for terms in chosen:
            known = column[terms]
            known = known[known >= 0]
            both[np.ix_(known, known)] += 1
        share = both.diagonal() / len(chosen)
        spread = np.sqrt(share * (1 - share))
        spread[spread == 0] = 1
        both /= len(chosen)
        both -= np.outer(share, share)
        both /= np.outer(spread, spread)
        correlations.append(both)
        sizes.append(len(chosen))
    gap = np.abs(correlations[0] - correlations[1])
    np.fill_diagonal(gap, 0)
    return common[(gap > max(min_gap, min_score * np.sqrt(1 / sizes[0] + 1 / sizes[1]))).any(axis=1)]


def text_terms(text: str | None, memory: dict, buckets: int = BUCKETS) -> np.ndarray:
    return np.array(sorted(term_buckets(text, buckets, memory)), np.int64)


def fit(texts: list[str | None], labels: np.ndarray, **options) -> FactorizationMachine:
    """:func:`fit_terms` on the terms of whole texts."""
    memory: dict = {}
    return fit_terms([text_terms(t, memory, options.get("buckets", BUCKETS)) for t in texts], labels, **options)


def fit_terms(documents: list[np.ndarray], labels: np.ndarray, buckets: int = BUCKETS, factors: int = 4, min_score: float = 4.0, epochs: int = 30, seed: int = 0) -> FactorizationMachine:
    """Learn from the terms of texts labelled 0 or 1; both labels weigh the same, however rare one is.

    Terms that do not tell the labels apart, alone or in a pair, are left out,
    or long documents would drown in them.  Without examples of both labels
    nothing can be learned, and every score is 0.
    """
    slots = np.zeros(buckets, np.int32)
    labels = np.asarray(labels, float)
    if not 0 < labels.sum() < labels.size:
        return FactorizationMachine(-np.inf, np.zeros(1), np.zeros((1, factors)), slots)
    documents = np.split(np.concatenate(documents).astype(np.int64), np.cumsum([len(terms) for terms in documents])[:-1])
    telling = np.union1d(telling_terms(documents, labels, buckets, min_score), telling_pairs(documents, labels))
    slots[telling] = np.arange(1, telling.size + 1)
    documents = [np.append(slots[d][slots[d] > 0], 0) for d in documents]
    rng = np.random.default_rng(seed)
    n = telling.size + 1
    model = FactorizationMachine(0.0, np.zeros(n), rng.normal(0, 0.02, (n, factors)), slots)
    model.vectors[0] = 0
    table = np.hstack([model.weights[:, None], model.vectors])
    slopes = np.full_like(table, 1e-4)
    share = labels.mean()
    balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(documents)), max(1, len(documents) // 64)):
            rows = np.concatenate([documents[i] for i in batch])
            sizes = np.array([documents[i].size for i in batch])
            starts = np.cumsum(sizes) - sizes
            model.weights, model.vectors = table[:, 0], table[:, 1:]
            error = (1 / (1 + np.exp(-model.margins(rows, starts))) - labels[batch]) * balance[batch]
            each = np.repeat(error, sizes)
            v = table[rows, 1:]
            together = np.repeat(np.add.reduceat(v, starts), sizes, axis=0) - v
            steps = np.hstack([each[:, None], each[:, None] * together]) / batch.size
            gradient = np.stack([np.bincount(rows, steps[:, k], n) for k in range(factors + 1)], axis=1)
            seen = np.bincount(rows, minlength=n) > 0
            gradient[seen] += 2e-4 * table[seen]
            gradient[0] = 0
            slopes += gradient**2
            table -= 0.1 * gradient / np.sqrt(slopes)
            model.bias -= 0.1 * float(error.mean())
    model.weights, model.vectors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, per_label: int, describe, values: tuple[int, ...] = (0, 1), id_col: str = "doc_id", text_col: str = "text") -> pd.DataFrame:
    """(rated_id, found, label): what ``describe`` makes of at most ``per_label`` texts of each label, chosen by a hash of their id.

    ``describe`` takes a text and a dict to remember words in, and returns an
    array of numbers.  It runs where the texts are; only its arrays leave them,
    so the sample may be held in one place however long a text is.
    ``usable`` is a condition on ``rated_id``.  Other labels, null ids and null
    labels are left out; an id that is labelled twice counts once.
    """
    rated = labels.select(F.col(id_col).alias("rated_id"), F.col(label_col).cast("int").alias("label"))
    rated = rated.where(F.col("label").isin(*values) & F.col("rated_id").isNotNull() & usable).groupBy("rated_id").agg(F.min("label").alias("label"))
    order = F.xxhash64("rated_id"), F.col("rated_id")
    chosen = reduce(DataFrame.unionByName, (rated.where(F.col("label") == v).orderBy(*order).limit(per_label) for v in values))
    texts = docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        memory: dict = {}
        for batch in batches:
            found = [describe(t, memory).astype(np.float32) for t in batch.column(1).to_pylist()]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate([np.empty(0, np.float32), *found]))
            yield pa.record_batch([batch.column(0), lists, batch.column(2)], names=["rated_id", "found", "label"])

    joined = texts.join(F.broadcast(chosen), "rated_id").select("rated_id", "text", "label")
    # all arrays lie in one, whose memory is given back as a whole
    found = joined.mapInArrow(run, f"rated_id {dict(joined.dtypes)['rated_id']}, found array<float>, label int").toArrow().combine_chunks()
    lists = pa.concat_arrays(found["found"].chunks or [pa.array([], pa.list_(pa.float32()))])
    sample = found.select(["rated_id", "label"]).to_pandas().assign(found=np.split(lists.values.to_numpy(), lists.offsets.to_numpy()[1:-1]) if len(lists) else [])
    return sample.drop_duplicates("rated_id").sort_values("rated_id", ignore_index=True)


def score_texts(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1; null and empty texts get the score of no known term."""

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()), pa.float64())], names=["doc_id", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, in their columns; null and empty texts score like unknown terms."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype="float64")

    name = free_name(docs, "toxicity")
    return docs.withColumn(name, score(F.col(text_col).cast("string"))).where(F.col(name) < threshold).drop(name)
