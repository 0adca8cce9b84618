import math
import random
import re
from collections import Counter

import pytest

from hiremap.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute(docs, queries, k=10):
    """Scores of every document for every query, straight from the formula."""
    counted = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df, out = Counter(t for _, c in counted for t in c), {}
    for q, text in queries:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1):
            out[q, rank] = i, -score
    return out


def found(spark, folder, docs, queries):
    docs = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n long, terms string")
    index = search.build_index(docs.repartition(3), str(folder))
    rows = search.search(spark, index, spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert len({(r.query_id, r["rank"]) for r in rows}) == len(rows)
    return {(r.query_id, r["rank"]): (r.doc_id, r.score) for r in rows}


@pytest.mark.parametrize("piece, at_once", [(200_000, 256), (40, 7)])
def test_finds_what_scoring_every_document_finds(spark, tmp_path, monkeypatch, piece, at_once):
    monkeypatch.setattr(search, "PIECE_POSTINGS", piece)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(4)
    words = ["the", "The", "é", "É", "x9", "漢字", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "\n", "-", "\x7f"]).join(rng.choice(words[: rng.choice([8, 66])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 5, 5, 30, 200]))) for i in range(300)] + [(900 + i, "the same copy w1 w2") for i in range(60)]
    queries = [(i, text(rng.randrange(1, 40))) for i in range(30)]
    assert found(spark, tmp_path / "index", docs, queries) == brute(docs, queries)


def test_odd_rows(spark, tmp_path, odd_rows):
    queries = [(1, "SAME row no"), (1, "SAME row no"), (2, None), (3, "漢字 ß w5x5"), (None, "twice"), (4, "nowhere")]
    assert found(spark, tmp_path / "index", odd_rows, queries) == brute(odd_rows, dict(queries).items())


def test_nothing_to_find(spark, tmp_path):
    assert found(spark, tmp_path / "a", [], [(1, "x")]) == {}
    assert found(spark, tmp_path / "b", [(1, "x")], []) == {}
    assert found(spark, tmp_path / "c", [(1, "x")], [(None, "x")]) == brute([(1, "x")], [(None, "x")])
