"""Near, exact and passage duplicates against brute-force versions on small rows."""

import hashlib
import random
import re

import numpy as np
import xxhash

from hiremap.llm.components import connected_components
from hiremap.llm.exact_dedup import exact_duplicates
from hiremap.llm.line_dedup import drop_repeated_passages
from hiremap.llm.near_dedup import drop_near_duplicates, fingerprint_links, near_duplicates, simhash64


def components(points, near):
    """Smallest member reachable from each point."""
    label = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if near(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def slow_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_follows_its_definition():
    for text in [None, "", " ", "One", "One two", "a b c", "A b C d É e a b c d", "x " * 50, "a b c d e"]:
        assert simhash64(text) == slow_simhash(text)


def test_links_find_every_pair_within_two_bits(spark):
    rng = random.Random(3)
    points = set()
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(8):
            points.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(x),) for x in points], "fp long")
    found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(frame)).collect()}
    want = components([signed(x) for x in points], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: found.get(p, p) for p in want} == want


def test_dense_cluster_gives_no_more_links_than_points(spark):
    """Every combination of 12 bits: each point has 78 partners, links stay linear."""
    frame = spark.range(4096).selectExpr("id * 2 as fp")
    links = fingerprint_links(frame)
    assert links.count() <= 32 * 4096
    assert connected_components(links).where("component = 0").count() == 4096


def test_long_path_is_one_component(spark):
    edges = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.where("a < 0")).count() == 0


def test_near_duplicates_on_odd_rows(table, odd_rows):
    got = near_duplicates(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    group = {r["doc_id"]: r["component_id"] for r in got}
    assert group[1] == group[2] == group[3] == 1  # texts without words are alike
    assert group[4] == 4 and group[None] is None and group[5] == 5
    kept = drop_near_duplicates(table(odd_rows))
    assert kept.columns == table(odd_rows).columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "4", "5", "6", "None"]
    assert drop_near_duplicates(table([])).count() == 0


def test_exact_duplicates_keep_one_of_each_text(table):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "", None, "long " * 400, "A", f"own {i}"])) for i in range(400)]
    for largest, pick in ((True, max), (False, min)):
        got = exact_duplicates(table(rows), keep_largest=largest).collect()
        groups = {}
        for i, text in rows:
            groups.setdefault(text or "", []).append(i)
        assert len(got) == len(rows)
        for r in got:
            text = dict(rows)[r["doc_id"]] or ""
            assert (r["keep_id"], r["group_size"]) == (pick(groups[text]), len(groups[text]))
            assert r["kept"] == (r["doc_id"] == r["keep_id"]) and r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_one_text_over_many_partitions(spark, table):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_duplicates(table([(i, "all alike") for i in range(500)])).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r["keep_id"], r["group_size"]) for r in got} == {(0, 500)}
    assert [r["doc_id"] for r in got if r["kept"]] == [0]


def test_exact_duplicates_on_odd_rows(table, odd_rows):
    got = exact_duplicates(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert sum(r["kept"] for r in got) == 6  # two empty texts and the repeated row lose one each
    assert exact_duplicates(table([])).count() == 0


def slow_passages(rows, min_words):
    """Cut every run of lines with enough words that an earlier place has, one document after the other."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        kept = [(k, x.strip(" \t\r\v\f")) for k, x in enumerate(lines) if x.strip(" \t\r\v\f")]
        cut = set()
        for a in range(len(kept)):
            words = 0
            for b in range(a, len(kept)):
                words += len(kept[b][1].split())
                if words >= min_words:
                    key = tuple(x for _, x in kept[a : b + 1])
                    cut |= set(range(kept[a][0], kept[b][0] + 1)) if key in seen else set()
                    seen.add(key)
        out[i] = "\n".join(x for k, x in enumerate(lines) if k not in cut)
    return out


def test_repeated_passages_match_brute_force(table):
    rng = random.Random(5)
    lines = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(9)] + ["", "  "]
    rows = []
    for i in range(60):
        text = [rng.choice(lines) for _ in range(rng.randint(0, 12))]
        if i > 20 and rng.random() < 0.5:
            other = rows[rng.randrange(len(rows))][1].split("\n")
            text += other[rng.randrange(len(other)) :]
        rows.append((i, "\n".join(text)))
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(table(rows), min_words=12).collect()}
    assert got == slow_passages(rows, 12)


def test_short_lines_at_the_end_of_a_repeated_run_go_with_it(table):
    run = "\n".join(" ".join(f"{name}{k}" for k in range(n)) for name, n in (("a", 30), ("b", 30), ("c", 10), ("d", 5)))
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(table([(1, run + "\nfirst"), (2, "own\n" + run + "\nsecond")])).collect()}
    assert got == {1: run + "\nfirst", 2: "own\nsecond"}


def test_repeated_passages_on_odd_rows(table, odd_rows):
    passage = " ".join(f"p{k}" for k in range(60))
    docs = table([*odd_rows, (8, "own start\n" + passage), (9, passage + "\nown end"), (9, passage + "\nown end")])
    out = drop_repeated_passages(docs, count_col="cut")
    assert out.columns == [*docs.columns, "cut"]
    got = [(r["doc_id"], r["text"], r["cut"]) for r in out.collect()]
    assert (8, "own start\n" + passage, 0) in got and got.count((9, "own end", 1)) == 2
    assert sorted(map(str, [(i, t) for i, t, _ in got if i not in (8, 9)])) == sorted(map(str, odd_rows))
    assert drop_repeated_passages(table([])).count() == 0


def test_anchor_offsets_reach_every_codeword_near():
    from hiremap.llm.near_dedup import anchor_offsets, syndromes

    offsets = anchor_offsets(2)
    assert [len(x) for x in offsets] == [1] + [32] * 63
    assert all((syndromes(x) == s).all() for s, x in enumerate(offsets) if s) and syndromes(np.array([0], np.uint64))[0] == 0
