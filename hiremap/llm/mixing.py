"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Every document gets a rate: how often the mix takes it on average.  Among all
rates that give a source its target words, the balanced ones are closest to 1
in relative entropy.  They have the form exp(b * size), with b per source from
the convex dual, which Newton iterations solve over the counted sizes of all
documents.  The mean document length may be held too; then rates are
exp(a + b * size).  Rates are rounded into whole copies that meet the target
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremap.llm.frames import broadcast_if_small, free_name, settle

WORD = r"[^\x20\x09-\x0D]+"
CELL_DOCS = 10_000


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by rank from 1."""
    return (rank - 1) % 3 + 1


def source_targets(sizes: DataFrame, max_copies: int = 3, weight=cyclic_weight) -> DataFrame:
    """(source, source_size, docs, target): the words each source gives to a mix as large as the corpus.

    Sources are weighted by their rank in code-point order, null last.  No
    target exceeds ``max_copies`` times its source; what such a source cannot
    give is shared again by weight among the others.  The final level of words
    per weight is found over the sources sorted by what they can give per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    totals = totals.withColumn("weight", weight(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).cast("double"))
    most = F.col("source_size") * max_copies
    rising = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    below, rest = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(below), F.lit(0))) / F.sum("weight").over(rest)
    levels = totals.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size", "docs", F.least(most.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _newton_step(classes, now, wanted: Column, length_factor: float | None, most: float) -> Column:
    """The next (a, b, lo, hi) of the dual; ``classes`` hold (docs, x), with x the size over the source's mean."""
    def add(sums, c):
        rate = F.exp(now["a"] + now["b"] * c["x"])
        # a rate at its cap no longer moves
        free, rate = (rate < most, F.least(rate, F.lit(most))) if length_factor is None else (F.lit(True), rate)
        return _let(c["docs"] * rate, lambda r: F.struct(
            (sums["r0"] + r).alias("r0"), (sums["r1"] + r * c["x"]).alias("r1"), (sums["r2"] + F.when(free, r * c["x"] * c["x"]).otherwise(0.0)).alias("r2"),
        ))

    def step(s):
        if length_factor is None:
            off = s["r1"] - wanted
            lo, hi = F.when(off < 0, now["b"]).otherwise(now["lo"]), F.when(off < 0, now["hi"]).otherwise(now["b"])
            to, middle = now["b"] - off / s["r2"], (lo + hi) / 2
            b = F.when(off == 0, now["b"]).when((to > lo) & (to < hi), to).otherwise(middle)
            return F.struct(F.lit(0.0).alias("a"), b.alias("b"), lo.alias("lo"), hi.alias("hi"))
        g0, g1 = s["r0"] - wanted / length_factor, s["r1"] - wanted
        h0, h1, h2 = s["r0"] * (1 + 1e-9), s["r1"], s["r2"] + s["r0"] * 1e-9
        move = F.struct(((h2 * g0 - h1 * g1) / (h0 * h2 - h1 * h1)).alias("a"), ((h0 * g1 - h1 * g0) / (h0 * h2 - h1 * h1)).alias("b"))
        return _let(move, lambda d: _let(F.greatest(F.lit(1.0), F.abs(d["a"]), F.abs(d["b"])), lambda damping: F.struct(
            (now["a"] - d["a"] / damping).alias("a"), (now["b"] - d["b"] / damping).alias("b"), now["lo"].alias("lo"), now["hi"].alias("hi"),
        )))

    none = F.struct(F.lit(0.0).alias("r0"), F.lit(0.0).alias("r1"), F.lit(0.0).alias("r2"))
    return F.aggregate(classes, none, add, step)


def balanced_rates(sizes: DataFrame, targets: DataFrame, length_factor: float | None = None, max_copies: int = 3, rounds: int = 60) -> DataFrame:
    """``targets`` with the dual solution ``a`` and ``b`` and the ``mean`` size: a document's rate is exp(a + b * size / mean).

    Sizes are counted first over all documents, in steps of one percent from
    128 words on, so a source has at most a few thousand classes however many
    documents it has, and its Newton iterations run in one place while those of
    other sources run elsewhere.  Without ``length_factor`` only the words are
    held, a is 0 and no rate exceeds ``max_copies``.  With it, the mean document
    length becomes that times the source's own.  A source without words keeps
    rate 1.
    """
    step = F.when(F.col("size") < 128, F.col("size")).otherwise(128 + F.floor(F.log(F.col("size") / 128) * 100))
    counted = sizes.where("size > 0").groupBy(F.col("source").alias("of"), step.alias("step")).agg(F.count("*").cast("double").alias("docs"), F.avg("size").alias("size"))
    counted = counted.groupBy("of").agg(F.collect_list(F.struct("docs", "size")).alias("classes"))
    plan = targets.join(counted, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = plan.withColumn("mean", F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)))
    classes = F.transform("classes", lambda c: F.struct(c["docs"].alias("docs"), (c["size"] / F.col("mean")).alias("x")))
    plan = plan.withColumn("classes", classes)
    even = F.log(F.col("target") / F.col("source_size")) if length_factor else F.lit(0.0)
    start = F.struct(even.alias("a"), F.lit(0.0).alias("b"), F.lit(-1e6).alias("lo"), F.lit(1e6).alias("hi"))
    wanted = F.col("target") / F.col("mean")
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda now, _: _newton_step(F.col("classes"), now, wanted, length_factor, float(max_copies)))
    has_words = F.col("source_size") > 0
    return plan.withColumn("dual", F.when(has_words, solved)).select(
        "source", "source_size", "target", "mean", *[F.coalesce(F.round(F.col("dual")[c], 9), F.lit(0.0)).alias(c) for c in ("a", "b")]
    )


def _copies_per_size(counted: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """(of, size, docs, copies): how many copies the mix takes of all documents of one source and size.

    Sizes are settled from the largest down.  What one size gives too much or
    too little is made up for by the smaller ones; at last, documents without a
    copy fill what room is left.  Sizes are handled in stretches of about the
    root of their number, so that a result is not copied for every size.
    """
    rate = F.least(F.exp(F.col("a") + F.col("b") * F.col("size") / F.col("mean")), F.lit(float(max_copies)))
    rated = counted.where("size > 0").join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("wanted", F.col("docs") * rate)
    by_source = rated.groupBy("of").agg(
        F.round(F.first("target")).cast("long").alias("target"), F.sum(F.col("wanted") * F.col("size")).alias("expected"),
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "docs", "wanted")))).alias("sizes"),
    )
    length = F.greatest(F.lit(1), F.sqrt(F.size("sizes")).cast("int"))
    stretches = F.transform(F.sequence(F.lit(1), F.size("sizes"), length), lambda at: F.slice("sizes", at, length))

    def settle_size(now, c):
        ideal = F.round(c["wanted"] * F.greatest(now["left"], F.lit(0)) / F.greatest(now["expected"], F.lit(1e-9)))
        copies = F.least(ideal, c["docs"] * max_copies, F.floor(now["left"] / c["size"])).cast("long")
        return _let(copies, lambda n: state(
            now["left"] - n * c["size"], now["expected"] - c["wanted"] * c["size"], now["done"], F.struct(c["size"].alias("size"), c["docs"].alias("docs"), n.alias("copies")),
        ))

    def fill_size(now, c):
        more = F.least(F.greatest(c["docs"] - c["copies"], F.lit(0)), F.floor(now["left"] / c["size"])).cast("long")
        return _let(more, lambda n: state(
            now["left"] - n * c["size"], now["expected"], now["done"], F.struct(c["size"].alias("size"), c["docs"].alias("docs"), (c["copies"] + n).alias("copies")),
        ))

    def state(left, expected, done, *more):
        return F.struct(left.cast("long").alias("left"), expected.cast("double").alias("expected"), (F.concat(done, F.array(*more)) if more else done).alias("done"))

    none = F.array().cast("array<struct<size:bigint,docs:bigint,copies:bigint>>")

    def walk(stretches, left, expected, settle_one):
        """All sizes in order; each stretch collects its own results."""
        outer = F.struct(left.alias("left"), expected.alias("expected"), F.array().cast("array<array<struct<size:bigint,docs:bigint,copies:bigint>>>").alias("done"))
        return F.aggregate(stretches, outer, lambda now, part: _let(
            F.aggregate(part, state(now["left"], now["expected"], none), settle_one),
            lambda got: F.struct(got["left"].alias("left"), got["expected"].alias("expected"), F.concat(now["done"], F.array(got["done"])).alias("done")),
        ))

    first = by_source.withColumn("got", walk(stretches, F.col("target"), F.col("expected"), settle_size))
    last = first.withColumn("got", walk(F.col("got.done"), F.col("got.left"), F.col("got.expected"), fill_size))
    return last.select("of", F.inline(F.flatten("got.done")))


def _order_in_size(id_col: str, seed: int) -> Column:
    """A fixed random number for every document."""
    return F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))


def _with_cell(rows: DataFrame, classes: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the copies of their size, their place ``turn`` in it, and the cell of at most about ``CELL_DOCS`` they are in."""
    joined = rows.join(classes, F.col("mix_source").eqNullSafe(F.col("of")) & (F.col("mix_size") == F.col("size")), "left").drop("of", "size")
    turn = _order_in_size("mix_id", seed)
    return joined.withColumn("turn", turn).withColumn("cell", F.pmod(F.xxhash64("turn"), F.ceil(F.col("docs") / CELL_DOCS)))


def _cutoffs(sized: DataFrame, classes: DataFrame, seed: int) -> DataFrame:
    """(of, of_size, of_cell, cutoff): the last turn that gets one copy more than the others of its size.

    Cells share the odd copies of a size by their number of documents, to the
    copy.  So a size that very many documents have is ranked in many places.
    """
    cells = _with_cell(sized.where("mix_size > 0"), classes, seed).withColumn("odd", F.col("copies") % F.col("docs")).where("odd > 0")
    by_turn = Window.partitionBy("mix_source", "mix_size", "cell").orderBy("turn", F.col("mix_id").cast("string"))
    key = ["mix_source", "mix_size", "cell"]
    counts = cells.groupBy(*key).agg(F.count("*").alias("here"), F.first("odd").alias("of_odd"), F.first("docs").alias("of_docs"))
    upto = F.sum("here").over(Window.partitionBy("mix_source", "mix_size").orderBy("cell"))
    share = lambda n: F.floor(F.col("of_odd") * n / F.col("of_docs") + 1e-9)
    quota = counts.withColumn("upto", upto).select(
        F.col("mix_source").alias("of"), F.col("mix_size").alias("of_size"), F.col("cell").alias("of_cell"), (share(F.col("upto")) - share(F.col("upto") - F.col("here"))).alias("quota"),
    )
    ranked = cells.withColumn("nth", F.row_number().over(by_turn)).select(*key, "turn", "nth")
    same = F.col("mix_source").eqNullSafe(F.col("of")) & (F.col("mix_size") == F.col("of_size")) & (F.col("cell") == F.col("of_cell"))
    return ranked.join(quota, same).where("nth = quota").select("of", "of_size", "of_cell", F.col("turn").alias("cutoff"))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> list[Column]:
    return [F.col(id_col).alias("mix_id"), F.col(source_col).cast("string").alias("mix_source"), word_count(text_col).alias("mix_size")]


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = 3, seed: int = 0, length_factor: float | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken): how often the mix takes each row, in whole copies.

    ``taken`` is ``copies`` times the row's words.  Null and empty texts have
    no words; they are taken once and never count towards a target.  A null
    source is a source like any other.  The same input gives the same mix; rows
    that repeat an id and a size are treated alike.  ``length_factor`` is the
    wanted mean document length of each source over its own; without it only
    the words are held, and a source that must grow repeats its longer
    documents first, one that must shrink drops them first.
    """
    sized = settle(docs.select(*_sized(docs, id_col, text_col, source_col)))
    return _mixed(sized, sized, max_copies, seed, length_factor).select(F.col("mix_id").alias("doc_id"), F.col("mix_size").alias("size"), "source_size", "target", "copies", (F.col("copies") * F.col("mix_size")).alias("taken"))


def _mixed(sized: DataFrame, rows: DataFrame, max_copies: int, seed: int, length_factor: float | None) -> DataFrame:
    """``rows`` with ``copies``, decided over all rows of ``sized``."""
    sizes = sized.select(F.col("mix_source").alias("source"), F.col("mix_size").alias("size"))
    plan = broadcast_if_small(settle(balanced_rates(sizes, source_targets(sizes, max_copies), length_factor, max_copies)))
    counted = sizes.groupBy(F.col("source").alias("of"), "size").agg(F.count("*").alias("docs"))
    classes = broadcast_if_small(settle(_copies_per_size(counted, plan, max_copies)))
    cutoffs = broadcast_if_small(settle(_cutoffs(sized, classes, seed)))
    found = _with_cell(rows, classes, seed).join(
        cutoffs, F.col("mix_source").eqNullSafe(F.col("of")) & (F.col("mix_size") == F.col("of_size")) & (F.col("cell") == F.col("of_cell")), "left",
    )
    copies = F.floor(F.col("copies") / F.col("docs")) + F.coalesce(F.col("turn") <= F.col("cutoff"), F.lit(False)).cast("int")
    found = found.withColumn("copies", F.coalesce(copies, F.lit(1)).cast("int")).drop("of", "of_size", "of_cell", "cutoff", "turn", "cell", "docs")
    return found.join(plan, F.col("mix_source").eqNullSafe(F.col("source")))


def take_mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = 3, seed: int = 0, length_factor: float | None = None) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mixture` takes them, in their columns.

    The decisions are made from a narrow table and applied as the texts are
    read, so texts are not shuffled.
    """
    sized = settle(docs.select(*_sized(docs, id_col, text_col, source_col)))
    whole = docs.select(F.struct(*docs.columns).alias("row"), *_sized(docs, id_col, text_col, source_col))
    return _mixed(sized, whole, max_copies, seed, length_factor).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where("copies > 0").select("row.*")
