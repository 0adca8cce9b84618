"""Near-duplicate documents by SimHash fingerprints and covering-code anchors."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.llm.components import connected_components
from hiremap.llm.frames import free_name, settle

HASH_SEED = 42
BLOCK = 1 << 16


def simhash64(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: a bit is set if over half of the shingle hashes have it set.

    A-Z are lowered, words are runs without ASCII white space, shingles are
    hashed as often as they occur.  Fewer words than a shingle needs form one
    shingle; no word at all gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes, total = np.zeros(64, np.int64), 0
    while (block := np.fromiter(islice(hashes, BLOCK), np.uint64)).size:
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += block.size
    return int.from_bytes(np.packbits(2 * votes > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text as a signed 64-bit number."""

    def run(batches):
        for batch in batches:
            fp = np.array([simhash64(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(fp)], names=["doc_id", "fp"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, fp bigint")


def anchor_offsets(radius: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming [63, 57] code, the flips of at most ``radius`` bits that lead to a codeword.

    Bit positions 1 to 63 belong to the code; bit 0 is not looked at.
    """
    found: list[list[int]] = [[] for _ in range(64)]
    for weight in range(radius + 1):
        for at in combinations(range(1, 64), weight):
            syndrome = flips = 0
            for i in at:
                syndrome ^= i
                flips |= 1 << i
            found[syndrome].append(flips)
    return [np.array(x, np.uint64) for x in found]


def syndromes(fps: np.ndarray) -> np.ndarray:
    out = np.zeros(fps.size, np.int64)
    for k in range(6):
        mask = np.uint64(sum(1 << i for i in range(1, 64) if i >> k & 1))
        out |= (np.bitwise_count(fps & mask).astype(np.int64) & 1) << k
    return out


def to_anchors(fps: np.ndarray, offsets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(anchors, fingerprints): a row for every anchor near each fingerprint."""
    of, anchors, copies = syndromes(fps), [], []
    for s in np.unique(of):
        own = fps[of == s]
        anchors.append(((own & ~np.uint64(1))[:, None] ^ offsets[s]).ravel())
        copies.append(np.repeat(own, offsets[s].size))
    return np.concatenate(anchors), np.concatenate(copies)


def link_forest(anchors: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``max_bits`` at a common anchor, as one star per joined set.

    ``anchors`` is sorted.  Members are compared with the next one of their
    anchor, then the one after, so the work stays in whole arrays.
    """
    if not fps.size:
        return fps, fps
    left, right, at, step = [], [], np.arange(fps.size), 0
    while at.size:
        step += 1
        at = at[at < fps.size - step]
        at = at[anchors[at] == anchors[at + step]]
        near = at[np.bitwise_count(fps[at] ^ fps[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    nodes, ends = np.unique(fps[np.concatenate([*left, *right]).astype(np.int64)], return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(nodes.size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(nodes.size)
    return nodes[moved], nodes[label[moved]]


def fingerprint_links(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) links that connect the distinct fingerprints ``fp`` lying within ``max_bits`` bits of each other.

    Codewords of a perfect code with covering radius 1 serve as anchors.  Two
    fingerprints within ``max_bits`` have a point halfway between them, and an
    anchor within 1 of that point, so a copy at every anchor within
    1 + ceil(max_bits / 2) makes each such pair meet.  That is 32 copies for
    2 bits.  An anchor has at most a few thousand points in reach, however
    many documents there are, so none becomes a hot spot.  Links that others
    imply are left out.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4: copies grow steeply beyond")
    offsets = anchor_offsets(1 + (max_bits + 1) // 2)

    def replicate(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for k in range(0, own.size, 4096):
                anchors, copies = to_anchors(own[k : k + 4096], offsets)
                yield pa.record_batch([anchors.view(np.int64), copies.view(np.int64)], names=["anchor", "fp"])

    def compare(batches):
        rest_a, rest_f = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(a, f):
            x, y = link_forest(a, f, max_bits)
            return pa.record_batch([x.view(np.int64), y.view(np.int64)], names=["a", "b"])

        for batch in batches:
            a = np.concatenate([rest_a, batch.column(0).to_numpy()])
            f = np.concatenate([rest_f, batch.column(1).to_numpy().view(np.uint64)])
            if not a.size:
                continue
            cut = int(np.searchsorted(a, a[-1]))  # the last anchor may go on in the next batch
            yield links(a[:cut], f[:cut])
            rest_a, rest_f = a[cut:], f[cut:]
        yield links(rest_a, rest_f)

    copies = fps.select("fp").mapInArrow(replicate, "anchor bigint, fp bigint")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row: the smallest id reachable over links of ``max_bits`` bits or fewer.

    Texts without words (null, empty, blank) have fingerprint 0 and are linked
    like any other.  A null id keeps its row; its component is null only if
    no member has an id.  Repeated rows come back as often as they were given.
    """
    own = settle(fingerprints(docs, id_col, text_col, shingle_words))
    firsts = settle(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    comps = connected_components(fingerprint_links(firsts, max_bits))
    placed = firsts.join(comps.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return own.join(placed.join(smallest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group, with all their columns.

    Rows that repeat such an id stay together.  Rows without an id stay only
    if nobody in their group has one.
    """
    keep = free_name(docs, "kept_id")
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(keep)).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept[keep]), "left_semi")
