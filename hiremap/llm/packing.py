"""Token counts of whole documents and their packing into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.llm.frames import settle

WORD_MEMORY = 800_000
CONTEXT_CASE = frozenset("\u03a3\u0130")  # letters whose lower case is not one letter everywhere
# byte-level vocabularies write bytes without a visible Latin-1 character as the characters from U+0100 on
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + k for k, byte in enumerate(HIDDEN_BYTES)}


class WordIds(dict):
    """Words and their token ids as little-endian 32-bit bytes, encoded when first asked for.

    The tokenizer never joins characters across white space nor letters with
    punctuation, and it ignores case, so a text's ids are those of its words
    and most words are known without their capitals and commas.  The memory is
    emptied when it is full.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_MEMORY:
            self.clear()
        if word[-1] in ".," and word[:-1].isalpha() and not CONTEXT_CASE.intersection(word):
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and not CONTEXT_CASE.intersection(word) and is_normalized("NFC", word):
            ids = self[word.lower()] if word.lower() != word else self.plain_ids(word)
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def plain_ids(self, word: str) -> bytes:
        """Ids of a word of lower-case letters, which the vocabulary takes as it is."""
        tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_SIGNS))
        return np.array([t.id for t in tokens], "<u4").tobytes()


_WORD_IDS: dict[str, WordIds] = {}


def token_bytes(text: str | None, tokenizer_file: str) -> bytes:
    """The ids of a text as little-endian 32-bit numbers, for a tokenizer that drops white space."""
    known = _WORD_IDS.get(tokenizer_file) or _WORD_IDS.setdefault(tokenizer_file, WordIds(tokenizer_file))
    return b"".join(map(known.__getitem__, filter(None, (text or "").replace("\n", " ").split(" "))))


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids and ``end_id``, cut only beyond ``max_tokens``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = token_bytes(text, tokenizer_file) + end
                for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_two_fit(counts: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Bins of lengths that use up ``counts`` (how many documents there are of each length, 0 to ``capacity``).

    A bin takes the longest document that fits until none does.  If room is
    left, its smallest document makes way for the two unpacked ones that fill
    the wider gap most tightly, if they fill it better.
    """
    counts = counts.copy()
    sizes = np.arange(capacity + 1)
    fits = np.maximum.accumulate(np.where(counts > 0, sizes, 0))  # the longest there is, up to each length

    def take(size: int) -> None:
        counts[size] -= 1
        if not counts[size]:
            upper = np.searchsorted(fits[size:], size, side="right") + size
            fits[size:upper] = fits[size - 1]

    while fits[capacity]:
        packed, gap = [], capacity
        while gap and (size := int(fits[gap])):
            take(size)
            packed.append(size)
            gap -= size
        if gap and len(packed) > 1 and fits[capacity]:
            smallest = packed[-1]
            room = gap + smallest
            first = sizes[1 : room // 2 + 1][counts[1 : room // 2 + 1] > 0]
            second = fits[room - first]
            second = np.where((second == first) & (counts[first] < 2), 0, second)
            filled = np.where(second > 0, first + second, 0)
            if filled.size and filled.max() > smallest:
                best = int(filled.argmax())
                pair = [int(first[best]), int(second[best])]
                for size in pair:
                    take(size)
                counts[smallest] += 1
                if counts[smallest] == 1:
                    upper = np.searchsorted(fits[smallest:], smallest, side="left") + smallest
                    fits[smallest:upper] = smallest
                packed[-1:] = pair
        yield packed


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in the bin) for documents of these lengths, each from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    free = np.searchsorted(lengths[order], np.arange(capacity + 2))
    bins, offsets = np.empty(lengths.size, np.int64), np.empty(lengths.size, np.int64)
    for number, packed in enumerate(best_two_fit(np.bincount(lengths, minlength=capacity + 1), capacity)):
        at = 0
        for size in packed:
            who = order[free[size]]
            free[size] += 1
            bins[who], offsets[who] = number, at
            at += size
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, shard_rows: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and a gapless ``offset`` in it; no sequence exceeds ``capacity``.

    Pieces are dealt by a hash over shards of about ``shard_rows``, and each
    shard is packed on its own, which wastes at most about one sequence in
    every few thousand.  Identical rows are spread by a number of their own.
    """
    pieces = settle(pieces)
    shards = max(1, -(-pieces.count() // shard_rows))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        bins, offsets = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["shard"].astype("int64") * (1 << 32) + bins, offset=offsets).drop(columns="shard")

    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(pack, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents in sequences of at most ``max_tokens`` ids, one row per piece.

    A null or empty text is a document of ``end_id`` alone.  Only documents
    longer than a sequence are cut.  Repeated rows are packed as often as they
    occur; an empty table gives no sequences.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, max_tokens, end_id, id_col, text_col), max_tokens)
