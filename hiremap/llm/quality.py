"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed features places a text on a scale, and ordered
thresholds cut the scale into grades: P(grade > k) = sigmoid(w.x - t_k).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MEMORY = 300_000
SHAPED = 64
BUCKETS = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def word_features(word: str, buckets: int) -> tuple[int, ...]:
    """Buckets of the word itself and of its shape, such as ``Aa.`` or ``a###``; long words have one for every ``SHAPED`` characters."""
    shapes = [
        LETTERS.sub(lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper() else "a", DIGITS.sub("0", word[k : k + SHAPED]))
        for k in range(0, len(word), SHAPED)
    ]
    return zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % buckets, *(zlib.crc32(b"=" + s.encode("utf-8", "surrogatepass")) % buckets for s in shapes)


def text_features(text: str | None, buckets: int, memory: dict) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values): roots of the shares of words, word shapes and repeats of the word before; bucket 0 is always 1."""
    words = (text or "").split()
    shares: dict[int, int] = {}
    pieces = 0
    for word, times in Counter(words).items():
        known = memory.get(word)
        if known is None:
            if len(memory) >= WORD_MEMORY:
                memory.clear()
            known = memory[word] = word_features(word, buckets)
        pieces += times * (len(known) - 1)
        for bucket in known:
            shares[bucket] = shares.get(bucket, 0) + times
    if repeats := sum(map(str.__eq__, words, words[1:])):
        shares[1] = shares.get(1, 0) + repeats
    values = np.sqrt(np.fromiter(shares.values(), float, len(shares)) / max(1, pieces))
    return np.append(np.fromiter(shares, np.int64, len(shares)), 0), np.append(values, 1.0)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one between each grade and the next
    _memory: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_memory": {}}

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """P(grade > k) for each text (rows) and each k but the highest grade (columns)."""
        found = [text_features(t, self.weights.size, self._memory) for t in texts]
        place = np.array([self.weights[b] @ v for b, v in found])
        return 1 / (1 + np.exp(np.clip(self.thresholds - place[:, None], -500, 500))) if texts else np.empty((0, self.thresholds.size))


def described(text: str | None, memory: dict, buckets: int = BUCKETS) -> np.ndarray:
    """A text's features as one array: the buckets, then their values."""
    return np.concatenate(text_features(text, buckets, memory))


def fit(texts: list[str | None], grades: np.ndarray, n_grades: int, **options) -> OrdinalModel:
    """:func:`fit_features` on the features of whole texts."""
    memory: dict = {}
    return fit_features([described(t, memory, options.get("buckets", BUCKETS)) for t in texts], grades, n_grades, **options)


def fit_features(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, buckets: int = BUCKETS, rounds: int = 250, penalty: float = 1e-4) -> OrdinalModel:
    """Fit by gradient steps over all given texts, as :func:`described`; ``grades`` run from 0 to ``n_grades`` - 1.

    Thresholds are kept in order.  A grade without examples gets no room
    between its thresholds; without any example all tails are near one half.
    """
    if not len(texts):
        return OrdinalModel(np.zeros(buckets), np.arange(n_grades - 1) * 1e-6)
    found = [(t[: t.size // 2].astype(np.int64), t[t.size // 2 :]) for t in map(np.asarray, texts)]
    rows, values = np.concatenate([b for b, _ in found]), np.concatenate([v for _, v in found])
    used, rows = np.unique(rows, return_inverse=True)
    of = np.repeat(np.arange(len(found)), [b.size for b, _ in found])
    above = np.asarray(grades)[:, None] > np.arange(n_grades - 1)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = -np.log(share / (1 - share))
    weights, slope_w, slope_t = np.zeros(used.size), np.full(used.size, 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(rounds):
        place = np.bincount(of, weights[rows] * values, len(found))
        error = 1 / (1 + np.exp(np.clip(thresholds - place[:, None], -500, 500))) - above
        gradient = np.bincount(rows, error.sum(axis=1)[of] * values, used.size) / len(found) + penalty * weights
        slope_w += gradient**2
        weights -= 0.5 * gradient / np.sqrt(slope_w)
        step = -error.mean(axis=0)
        slope_t += step**2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * step / np.sqrt(slope_t))
    full = np.zeros(buckets)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def grade_texts(docs: DataFrame, model: OrdinalModel, select_above: int = 0, min_probability: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, expected_grade, tail_probability, kept) for every row, from its whole text.

    ``tail_probability`` is that of a grade above ``select_above``; a row is
    kept if it reaches ``min_probability``.  Null texts count as empty.
    """

    def run(batches):
        for batch in batches:
            tails = model.tails(batch.column(1).to_pylist())
            tail = tails[:, select_above]
            yield pa.record_batch([batch.column(0), pa.array(tails.sum(axis=1)), pa.array(tail), pa.array(tail >= min_probability)], names=["doc_id", "expected_grade", "tail_probability", "kept"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, expected_grade double, tail_probability double, kept boolean")
