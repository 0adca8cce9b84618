"""Exact duplicate texts by a distributed content sort."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.llm.frames import settle

LEAD_CHARS = 32


def _runs(batches):
    """Rows sorted by content, with the run of equal neighbours each belongs to.

    ``part`` is set on the first and the last run of the partition, which may
    go on in other partitions, and -1 on the rest.
    """
    part = TaskContext.get().partitionId()
    names = ["doc_id", "keep_id", "group_size", "text_sha256", "first", "part"]
    ids: list = []  # of the run that may go on in the next batch
    text = digest = id_type = None
    outer, rows = True, []

    def finish(last: bool = False):
        nonlocal outer
        rows.extend((i, ids[0], len(ids), digest, k == 0, part if outer or last else -1) for k, i in enumerate(ids))
        outer = False

    def flush():
        kinds = [id_type, id_type, pa.int64(), pa.string(), pa.bool_(), pa.int32()]
        out = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        rows.clear()
        return out

    for batch in batches:
        if not batch.num_rows:
            continue
        id_type, texts = batch.schema.field(0).type, batch.column(1)
        starts = [0] if texts[0].as_py() != text else []
        changed = pc.not_equal(texts.slice(1), texts.slice(0, batch.num_rows - 1))
        starts += [k + 1 for k in pc.indices_nonzero(changed).to_pylist()]
        new_ids, digests, at = batch.column(0).to_pylist(), batch.column(2), 0
        for k in starts:
            ids += new_ids[at:k]
            if ids:
                finish()
            ids, digest, at = [], digests[k].as_py(), k
        ids += new_ids[at:]
        text = texts[batch.num_rows - 1].as_py()
        if rows:
            yield flush()
    if ids:
        finish(last=True)
        yield flush()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False, normalise=lambda text: text) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row, by groups of equal normalised texts.

    Texts are range-partitioned and sorted by their first characters, then
    their digest, then the id, so equal texts are neighbours and are compared
    in full.  A group of any size may span partitions; its parts are put
    together from the outermost runs of each partition, two rows at most.
    The smallest id stays, or the largest.  Null counts as the empty text.
    Null ids come last and stay only when alone; of rows that repeat the
    staying id one stays.
    """
    text: Column = normalise(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    order = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    source = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    source = source.select("doc_id", "text", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.substring("text", 1, LEAD_CHARS).alias("lead"))
    by_content = source.repartitionByRange(F.col("lead"), F.col("digest"), order).sortWithinPartitions(F.col("lead"), F.col("digest"), order).drop("lead")
    id_type = dict(source.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, keep_id {id_type}, group_size bigint, text_sha256 string, first boolean, part int"
    runs = settle(by_content.mapInArrow(_runs, schema))
    outer = runs.where("first and part >= 0").groupBy(F.col("text_sha256").alias("outer_sha256")).agg(
        F.count("*").alias("parts"), F.min("part").alias("first_part"), F.min_by("keep_id", "part").alias("outer_id"), F.sum("group_size").alias("outer_size")
    ).where("parts > 1")
    joined = runs.join(F.broadcast(outer), runs["text_sha256"] == F.col("outer_sha256"), "left")
    return joined.select(
        "doc_id", F.when(F.col("parts").isNull(), F.col("keep_id")).otherwise(F.col("outer_id")).alias("keep_id"),
        F.coalesce("outer_size", "group_size").alias("group_size"),
        (F.col("first") & (F.col("parts").isNull() | (F.col("part") == F.col("first_part")))).alias("kept"), "text_sha256",
    )
