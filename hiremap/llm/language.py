"""Language identification with Bloom filters that hold a bitmask of languages per slot.

One look-up of a character n-gram gives all languages that know it.  The
languages of a text's n-grams are counted bit by bit, and what each filter
answers by chance is taken off before the counts decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
PROBES = 3
CHUNK = 1 << 15
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


LETTERS: list[np.ndarray] = []


def gram_hashes(text: str | None):
    """Hashes of a text's n-grams in chunks, and nothing for a text without letters.

    The text is lower-cased and everything but letters counts as a blank.
    Grams of one letter or none say little and are left out.
    """
    if not LETTERS:
        LETTERS.append(_letters())
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for k in range(0, max(points.size, 1), CHUNK):
        part = points[max(0, k - GRAM + 1) : k + CHUNK]
        letter = np.zeros(part.size + GRAM, np.int8)
        letter[1 : part.size + 1] = LETTERS[0][part]
        if not letter.any():
            continue
        padded = np.zeros(letter.size, np.uint64)
        padded[1 : part.size + 1] = part
        padded *= letter.view(np.uint8)
        size = padded.size - GRAM + 1
        grams, count = padded[:size].copy(), letter[:size].copy()
        for i in range(1, GRAM):
            grams *= MIX[i]
            grams += padded[i : i + size]
            count += letter[i : i + size]
        yield grams[count > 1] if (count > 1).any() else grams[count > 0]


@dataclass
class LanguageFilters:
    """Filters of all languages, sliced so that one slot holds a bit of each."""

    languages: list[str]
    slots: np.ndarray  # (slots, bytes of language bits)
    chance: np.ndarray  # how often each language's filter says yes to an unknown n-gram

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and the corrected share of n-grams it knows; ``und`` without letters."""
        hits, total = np.zeros(8 * self.slots.shape[1], np.int64), 0
        for grams in gram_hashes(text):
            known = lookup(self.slots, grams)
            hits += np.unpackbits(known, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += grams.size
        if not total or not self.languages:
            return "und", 0.0
        share = (hits[: len(self.languages)] / total - self.chance) / (1 - self.chance)
        best = int(share.argmax())
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def probes(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    """Where each n-gram is marked; ``slots`` is a power of two."""
    grams = grams ^ grams >> np.uint64(29)
    shift = np.uint64(64 - slots.bit_length() + 1)
    return [((grams * MIX[i]) >> shift).view(np.int64) for i in range(PROBES)]


def lookup(slots: np.ndarray, grams: np.ndarray) -> np.ndarray:
    first, *rest = (slots[p] for p in probes(grams, len(slots)))
    for other in rest:
        first &= other
    return first


def distinct_grams(text: str | None) -> np.ndarray:
    return np.unique(np.concatenate([*gram_hashes(text), np.empty(0, np.uint64)]))


def fit(texts: list[str], languages: list[str], slots: int = 1 << 20, min_share: float = 0.01) -> LanguageFilters:
    """Filters of the n-grams that at least ``min_share`` of a language's texts contain (and two texts, if it has more)."""
    own: dict[str, np.ndarray] = {}
    for name in set(languages):
        known = [distinct_grams(t) for t, lang in zip(texts, languages) if lang == name]
        grams, seen = np.unique(np.concatenate(known), return_counts=True)
        own[name] = grams[seen >= least_texts(len(known), min_share)]
    return filters_of(own, slots)


def least_texts(texts: int, min_share: float) -> float:
    return max(min(2, texts), min_share * texts)


def fit_sample(sample: DataFrame, slots: int = 1 << 20, min_share: float = 0.01) -> LanguageFilters:
    """:func:`fit` on (text, lang) rows; n-grams are counted where the texts are, and only those that make a filter are collected."""

    def run(batches):
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                grams = distinct_grams(text).view(np.int64)
                yield pa.record_batch([pa.array(grams), pa.array([lang] * grams.size, pa.string())], names=["gram", "lang"])

    sizes = dict(map(tuple, sample.groupBy("lang").count().collect()))
    least = F.create_map([F.lit(x) for lang, texts in sizes.items() for x in (lang, least_texts(texts, min_share))]) if sizes else F.lit(None)
    seen = sample.select("text", "lang").mapInArrow(run, "gram bigint, lang string").groupBy("lang", "gram").count()
    own = seen.where(F.col("count") >= least[F.col("lang")]).select("lang", "gram").toPandas() if sizes else None
    return filters_of({name: own["gram"][own["lang"] == name].to_numpy(np.int64).view(np.uint64) for name in sizes}, slots)


def filters_of(own: dict[str, np.ndarray], slots: int) -> LanguageFilters:
    """Filters that hold each language's n-grams."""
    names = sorted(own)
    filters = np.zeros((slots, max(1, -(-len(names) // 8))), np.uint8)
    for bit, name in enumerate(names):
        grams = own[name]
        for p in probes(grams, slots):
            filters[p, bit // 8] |= np.uint8(1 << bit % 8)
    full = np.unpackbits(filters, axis=1, bitorder="little").mean(axis=0)[: len(names)]
    return LanguageFilters(names, filters, full**PROBES)


def learning_sample(docs: DataFrame, usable: Column, per_language: int, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(doc_id, text, lang) of at most ``per_language`` texts of each language, chosen by a hash of their id.

    Ids are drawn first, so that about four times the wanted number are ranked
    however many documents a language has.
    """
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where(usable)
    known = known.where("lang is not null and text is not null and doc_id is not null")
    ids = known.select("doc_id", "lang")
    sizes = ids.groupBy("lang").count().select(F.col("lang").alias("of"), "count")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(4.0 * (per_language + 10) * (1 << 30)) / F.col("count")
    turn = Window.partitionBy("lang").orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), "doc_id")
    chosen = ids.join(sizes, F.col("lang") == F.col("of")).where(drawn).withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_language).select("doc_id").distinct()
    return known.join(F.broadcast(chosen), "doc_id")


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text; ``und`` where a text is null or has no letter."""

    def run(batches):
        for batch in batches:
            found = [filters.identify(t) for t in batch.column(1).to_pylist()]
            names, scores = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, lang_pred string, score double")
