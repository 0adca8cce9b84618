"""Source mixing and sequence packing on small rows, and the pipeline's stages."""

import os
import random
import zlib

import numpy as np
import pytest

from hiremap.llm import mixing, packing


def slow_targets(sizes):
    """Share by weights 1, 2, 3, ..., cap at three times the source, share the rest again."""
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, free, out = float(sum(sizes.values())), set(sizes), {}
    while free:
        share = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * share > 3 * sizes[s] + 1e-9}
        for s in full or free:
            out[s] = 3.0 * sizes[s] if full else weights[s] * share
            left -= out[s]
        free -= full or free
    return out


def test_mixture_meets_capped_targets(table):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None, "é"] + ["tiny"] * (i < 30))) for i in range(1500)]
    docs = table(rows)
    got = mixing.mixture(docs).collect()
    sizes, taken, source = {}, {}, {i: s for i, _, s in rows}
    for r in got:
        s = source[r["doc_id"]]
        sizes[s], taken[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
    want = slow_targets(sizes)
    for r in got:
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]]) and r["source_size"] == sizes[source[r["doc_id"]]]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(2, 0.01 * want[s])
    assert sorted(map(tuple, mixing.mixture(docs).collect())) == sorted(map(tuple, got))
    mixed = mixing.take_mixture(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)


def test_a_document_that_does_not_fit_is_passed_over(table):
    """Ten long texts lie among short ones; what no long one fits into is filled with short ones in turn."""
    rng = random.Random(4)
    short = [(i, "w " * rng.randint(10, 59), "a") for i in range(1000)]
    words = sum(len(text.split()) for _, text, _ in short)
    rows = [*short, *((2000 + k, "w " * (words * 9 // 10), "a") for k in range(10)), (3000, "w " * (words * 10), "b")]
    got = mixing.mixture(table(rows)).where("doc_id < 3000").collect()
    room = got[0]["target"] - sum(r["taken"] for r in got)
    assert -1 <= room < min(r["size"] for r in got if r["copies"] == 0)


def test_balanced_rates_reach_another_mean_length(spark):
    sizes = spark.createDataFrame([("a", k % 20 + 1) for k in range(2000)], "source string, size long")
    plan = mixing.balanced_rates(sizes, mixing.source_targets(sizes), length_factor=1.2).first()
    size = np.arange(2000) % 20 + 1
    rate = np.exp(plan["a"] + plan["b"] * size / plan["mean"])
    assert (rate * size).sum() == pytest.approx(plan["target"], rel=1e-6)
    assert (rate * size).sum() / rate.sum() == pytest.approx(1.2 * size.mean(), rel=1e-6)


def test_mixture_can_prefer_longer_documents(table):
    docs = table([(i, "w " * (i % 20 + 1), "a") for i in range(2000)])
    got = mixing.take_mixture(docs, length_factor=1.2).selectExpr("avg(size(split(trim(text), ' ')))").first()[0]
    assert got == pytest.approx(1.2 * 10.5, rel=0.05)


def test_mixture_on_odd_rows(table, odd_rows):
    got = mixing.mixture(table(odd_rows)).collect()
    assert len(got) == len(odd_rows) and {r["size"] for r in got if r["doc_id"] in (1, 2, 3)} == {0}
    assert mixing.take_mixture(table([])).count() == 0


def test_best_two_fit_uses_everything_once_and_wastes_little():
    rng = np.random.default_rng(0)
    for top in (10, 60, 100):
        lengths = rng.integers(1, top + 1, 3000)
        bins, offsets = packing.pack_lengths(lengths, 100)
        for b in np.unique(bins):
            own = np.flatnonzero(bins == b)
            own = own[np.argsort(offsets[own])]
            assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all() and lengths[own].sum() <= 100
        pairs_alone = (lengths > 50).sum()
        assert bins.max() + 1 <= max(-(-lengths.sum() // 100), pairs_alone) * 1.02 + 1


def test_a_pair_replaces_the_smallest_document():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(map(sorted, packing.best_two_fit(counts, 10))) == [[2, 2, 6], [3]]


def test_packed_documents_hold_all_tokens(table, odd_rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    rows = [*odd_rows, (9, "Σας İx, it's DON'T 漢字 éa.\x1cb <|endoftext|> 12,3")]
    got = packing.pack_documents(table(rows), file).collect()
    for i, text in rows:
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        parts = sorted({(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == i})
        assert parts == [(k, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    assert sum(r["doc_id"] == 4 for r in got) == 2
    assert packing.pack_documents(table([]), file).count() == 0


def test_token_ids_of_random_words_are_the_tokenizers():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known, rng = Tokenizer.from_file(file), random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("TARİHİabß.,' é", k=rng.randrange(12)))
        assert packing.token_bytes(text, file) == np.array(known.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_stages_keep_the_columns_and_run_on_odd_rows(spark, table, odd_rows, data_root):
    import corpus_pipeline

    docs, folder = table(odd_rows), os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        assert after.count() > 0, name
        if name != "packing":
            assert after.columns == docs.columns
            docs = after
