"""Document fingerprints: weighted SimHash of 128 bits, and a search over permuted block tables."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
BLOCK = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)
MAX_RANGES = 20_000
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def _votes(pairs: np.ndarray) -> np.ndarray:
    """Signed votes of terms, each weighted by the root of how often it occurs."""
    terms, times = np.unique(pairs, return_counts=True)
    votes = np.zeros(BITS)
    for n in np.unique(times):
        own = terms[times == n]
        for k in range(0, own.size, BLOCK):
            low = own[k : k + BLOCK]
            high = (low ^ low >> np.uint64(29)) * SPREAD
            bits = np.unpackbits(np.stack([low, high ^ high >> np.uint64(32)], axis=1).view(np.uint8), axis=1)
            votes += np.sqrt(n) * (2.0 * bits.sum(axis=0, dtype=np.int64) - len(bits))
    return votes


def fingerprint(text: str | None) -> bytes:
    """16 bytes: each bit is the sign of the votes of all terms, which are pairs of neighbouring words.

    A single word votes alone; a text without words has a fingerprint of zeros.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return bytes(BITS // 8)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * MIX + (hashes[1:] ^ hashes[1:] >> np.uint64(31)) if len(words) > 1 else hashes
    return np.packbits(_votes(pairs) > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of two texts' weighted terms: 1 for equal fingerprints, 0 for unrelated ones."""
    apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return float(max(0.0, np.cos(np.pi * apart / BITS))) if apart else 1.0


def add_fingerprint(docs: DataFrame, name: str = "fingerprint", text_col: str = "text") -> DataFrame:
    """``docs`` with a column of 32 lowercase hex digits; equal texts have equal ones, null counts as empty."""

    @F.pandas_udf("string")
    def digits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t).hex() for t in texts], dtype="object")

    return docs.withColumn(name, digits(F.col(text_col).cast("string")))


def _tables(fp: Column, max_bits: int) -> Column:
    """Keys of the block tables: all choices of two out of ``max_bits`` + 2 blocks of hex digits.

    At most ``max_bits`` blocks can differ between near fingerprints, so at
    least two blocks agree and their table brings the pair together.
    """
    edges = np.linspace(0, BITS // 4, max_bits + 3).astype(int)
    blocks = [F.substring(fp, int(a) + 1, int(b - a)) for a, b in zip(edges, edges[1:])]
    return F.explode(F.array(*(F.concat(F.lit(f"{i}-{j}:"), blocks[i], blocks[j]) for i, j in combinations(range(max_bits + 2), 2))))


def within_radius(queries: DataFrame, index: DataFrame, max_bits: int = 3, name: str = "fingerprint") -> DataFrame:
    """(fingerprint, found, bits): every distinct fingerprint of ``index`` within ``max_bits`` bits of one of ``queries``.

    The search is exact.  Null fingerprints find nothing.
    """
    asked = queries.select(F.col(name).alias("fingerprint")).where("fingerprint is not null").distinct()
    known = index.select(F.col(name).alias("found")).where("found is not null").distinct()
    met = asked.withColumn("key", _tables(F.col("fingerprint"), max_bits)).join(known.withColumn("key", _tables(F.col("found"), max_bits)), "key")

    def half(col: str, k: int) -> Column:
        words = [F.conv(F.substring(col, at, 8), 16, 10).cast("long") for at in (16 * k + 1, 16 * k + 9)]
        return F.shiftleft(words[0], 32).bitwiseOR(words[1])

    bits = sum(F.bit_count(half("fingerprint", k).bitwiseXOR(half("found", k))) for k in (0, 1))
    return met.withColumn("bits", bits).where(F.col("bits") <= max_bits).select("fingerprint", "found", "bits").distinct()


def _cuts(docs: DataFrame, rows_per_range: int) -> list:
    """Ids that cut the table into ranges of about ``rows_per_range`` rows, or more rows once there are ``MAX_RANGES``."""
    ranges = min(MAX_RANGES, max(1, docs.count() // rows_per_range))
    shares = [k / ranges for k in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] if shares else []
    return sorted(set(found or []))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows_per_range: int = 5_000) -> DataFrame:
    """How fingerprints move when the last third of each text gives way to the start of the next document.

    Documents follow each other by descending id, and the first comes after
    the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Ids are integers; rows
    without one come last.  Null texts count as empty.  A single document is
    its own next one.

    Texts are shuffled once, by ranges of ids.  Every range also gets the
    first document of the range after it.
    """
    source = docs.select(F.coalesce(F.col(id_col), F.lit(-(2**63))).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    cuts = np.array(_cuts(source, rows_per_range), np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="left").astype("int32"))

    heads = source.select("doc_id").groupBy(range_of("doc_id").alias("range")).agg(F.max("doc_id").alias("head")).orderBy("range").collect()
    wanted: dict[int, list[int]] = {}  # from the first document of a range to the range before it
    for k, row in enumerate(heads):
        wanted.setdefault(row["head"], []).append(heads[(k + 1) % len(heads)]["range"])

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids.to_numpy(), side="left")
        return pd.Series([[int(r), *(-1 - x for x in wanted.get(i, []))] for r, i in zip(own, ids)])

    def run(batches):
        now = None  # (range, id, text, fingerprint) of the document that waits for its next one
        for batch in batches:
            rows = []
            for place, ahead, doc, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                after = (place, doc, text, fingerprint(text))
                if now and now[0] == place:
                    size = len(now[2]) // 3
                    edited = now[2][: len(now[2]) - size] + text[:size]
                    moved = fingerprint(edited)
                    rows.append((now[1] if now[1] != -(2**63) else None, len(now[2]), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                 now[3].hex(), moved.hex(), likeness(now[3], moved), likeness(now[3], after[3])))
                now = None if ahead else after
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    placed = source.withColumn("place", F.explode(places("doc_id")))
    placed = placed.select(F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("range"), (F.col("place") < 0).alias("ahead"), "doc_id", "text")
    in_order = placed.repartition("range").sortWithinPartitions("range", "ahead", F.desc("doc_id"), "text")
    return in_order.mapInArrow(run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
