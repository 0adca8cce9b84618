"""Toxicity, quality, languages, fingerprints and personal data.  All texts and all personal data here are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremap.llm import fingerprints, language, pii, quality, tagger, toxicity

WORDS = "the river runs past an old mill where people bake bread and talk about rain".split()


def prose(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_factorization_machine_learns_a_pair_that_single_words_miss():
    """'grue' and 'folk' are harmless alone and toxic together."""
    rng = random.Random(0)
    texts, labels = [], []
    for k in range(1200):
        grue, folk = k % 4 in (1, 3), k % 4 in (2, 3)
        texts.append(" ".join([prose(rng, 8), "grue" * grue, "folk" * folk, "calm" * (not grue), "kind" * (not folk)]))
        labels.append(int(grue and folk))
    model = toxicity.fit(texts[:1000], np.array(labels[:1000]), epochs=60)
    assert ((model.scores(texts[1000:]) >= 0.5) == np.array(labels[1000:])).mean() > 0.97


def test_factorization_machine_learns_a_pair_that_tells_only_together():
    """Each word is as common under both labels; texts with both or neither are toxic."""
    rng = random.Random(0)
    texts = [" ".join([prose(rng, 8), "grue" * (k % 4 in (1, 3)), "folk" * (k % 4 in (2, 3))]) for k in range(1600)]
    labels = np.array([int(k % 4 in (0, 3)) for k in range(1600)])
    model = toxicity.fit(texts[:1200], labels[:1200], epochs=60)
    assert ((model.scores(texts[1200:]) >= 0.5) == labels[1200:]).mean() > 0.95


def test_toxicity_on_odd_rows(table, odd_rows):
    rng = random.Random(1)
    texts = [prose(rng) + " grumblefrot" * (k % 2) for k in range(200)]
    model = toxicity.fit(texts, np.arange(200) % 2)
    docs = table([*odd_rows, (9, "you Grumblefrot!")])
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[9] > 0.5 and scores[1] == scores[2]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id = 9").count() == 0
    assert toxicity.fit([], np.empty(0)).scores([None, "a"]).tolist() == [0, 0]


def test_labelled_sample_is_bounded_and_skips_unusable_labels(spark, table):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (60, None), (3, 1)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(table([(i, f"t{i}") for i in range(70)]), labels, "toxic", F.col("rated_id") > 4, 10, toxicity.text_terms)
    assert sample["label"].value_counts().to_dict() == {0: 10, 1: 10} and sample["rated_id"].min() > 4


def test_quality_grades_are_ordered(table, odd_rows):
    rng = random.Random(2)
    kinds = [lambda: " ".join(f"{w}###" for w in prose(rng).split()), lambda: " | ".join(prose(rng).split()), lambda: prose(rng)]
    texts, grades = zip(*((kinds[k % 3](), k % 3) for k in range(450)))
    model = quality.fit(list(texts[:300]), np.array(grades[:300]), 3)
    tails = model.tails(list(texts[300:]))
    assert (np.diff(model.thresholds) >= 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert ((tails > 0.5).sum(axis=1) == np.array(grades[300:])).mean() > 0.9
    assert quality.grade_texts(table(odd_rows), model).count() == len(odd_rows)
    assert quality.grade_texts(table([]), model).count() == 0


def test_long_words_count_whole():
    memory: dict = {}
    one, other = (quality.text_features("x" * 70 + end, quality.BUCKETS, memory) for end in ("aaaa", "A7-b"))
    assert len(set(other[0]) - set(one[0])) == 2  # the word and the shape of its end


def test_filters_learned_from_a_table_equal_those_from_texts(table):
    rng = random.Random(5)
    rows = [(i, prose(rng)) for i in range(60)]
    sample = language.learning_sample(table(rows), F.lit(True), 1000)
    assert sample.count() == 60 and language.learning_sample(table(rows), F.lit(True), 7).count() == 7
    got, want = language.fit_sample(sample, slots=1 << 12), language.fit([t for _, t in rows], ["en"] * 60, slots=1 << 12)
    assert got.languages == want.languages and (got.slots == want.slots).all()
    assert language.fit_sample(language.learning_sample(table([]), F.lit(True), 5)).identify("some text") == ("und", 0.0)


def test_languages_are_told_apart(table, odd_rows):
    rng = random.Random(4)
    own = {"xx": ["banu", "rake", "tolim", "sur"], "yy": ["græf", "høl", "mørk", "ysk"], "zz": ["baku", "tolen", "surit", "rami"]}
    make = lambda lang: " ".join(rng.choice(own[lang]) for _ in range(20))
    langs = [rng.choice(list(own)) for _ in range(300)]
    filters = language.fit([make(x) for x in langs], langs, slots=1 << 14)
    assert [filters.identify(make(x))[0] for x in langs] == langs
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(table([*odd_rows, (9, "12 + 3!")]), filters).collect()}
    assert got[1] == got[2] == got[3] == got[9] == ("und", 0.0)
    assert all(0 <= s <= 1 for _, s in got.values())


def test_fingerprint_search_finds_all_within_the_radius(spark):
    rng = random.Random(6)
    points = {rng.getrandbits(128) for _ in range(30)}
    for x in list(points):
        for flips in range(1, 6):
            points.add(x ^ sum(1 << b for b in rng.sample(range(128), flips)))
    index = spark.createDataFrame([(f"{x:032x}",) for x in points] + [(None,)], "fingerprint string")
    asked = sorted(points)[::7]
    queries = spark.createDataFrame([(f"{x:032x}",) for x in asked], "fingerprint string")
    got = {(r["fingerprint"], r["found"], r["bits"]) for r in fingerprints.within_radius(queries, index).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in asked for b in points if (a ^ b).bit_count() <= 3}


@pytest.mark.parametrize("rows_per_range", [3, 1000])
def test_edited_fingerprints_follow_descending_ids(table, rows_per_range):
    rng = random.Random(7)
    rows = [(i * i, rng.choice(["", None, prose(rng, i + 1), "é" * i])) for i in range(20)]
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(table(rows), rows_per_range=rows_per_range).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        size = len(text) // 3
        edited = text[: len(text) - size] + after[:size]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
        assert got[i]["edited_fingerprint"] == fingerprints.fingerprint(edited).hex()
        assert got[i]["near_next"] == fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(after))


def test_edited_fingerprints_on_odd_rows(table, odd_rows):
    assert fingerprints.edited_fingerprints(table(odd_rows)).count() == len(odd_rows)
    assert fingerprints.edited_fingerprints(table([])).count() == 0


def test_tagger_slopes_match_differences():
    rng = np.random.default_rng(0)
    model = tagger.CharTagger(3, hidden=3)
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    chars, labels = rng.integers(60, 64, (5, 4)), rng.integers(0, 3, (5, 4))

    def loss():
        scores, total = model._scores(chars)[0], 0.0
        for w in range(4):
            paths = scores[0, w]
            for t in range(1, 5):
                paths = scores[t, w] + np.log(np.exp(paths[:, None] + model.p["next"]).sum(axis=0))
            said = sum(scores[t, w, labels[t, w]] for t in range(5)) + sum(model.p["next"][labels[t, w], labels[t + 1, w]] for t in range(4))
            total += np.log(np.exp(paths).sum()) - said
        return total / 4

    slopes = model.gradients(chars, labels)
    for name, at in [("out", (1, 2)), ("bias", (0,)), ("next", (1, 0)), ("ahead_in", (61, 4)), ("back_in", (62, 9)), ("ahead_state", (0, 5)), ("back_state", (2, 1))]:
        model.p[name][at] += 1e-3
        up = loss()
        model.p[name][at] -= 2e-3
        slope = (up - loss()) / 2e-3
        model.p[name][at] += 1e-3
        assert abs(slope - slopes[name][at]) < 1e-3


def test_windows_reach_to_both_sides_of_every_digit_and_at():
    rng = random.Random(2)
    for text in ["-" * 40 + "1" + "-" * 94 + "@" + "-" * 60, *("".join(rng.choices("-1@", (60, 1, 1), k=700)) for _ in range(200))]:
        covered = {k for at in pii.windows(text) for k in range(at, at + pii.WINDOW)}
        for k, char in enumerate(text):
            assert char == "-" or covered.issuperset(range(max(0, k - pii.REACH), min(len(text), k + pii.REACH)))


def test_a_tagged_span_is_followed_beyond_its_window():
    """Made-up addresses, longer than a window on either side of their @."""

    class AllButTildes:
        def label(self, chars):
            return np.where((chars == ord("~")) | (chars == 32) & (np.roll(chars, 1, 1) == 32), 0, 2)

    for name, host in (("n" * 20, "h" * 150 + ".example"), ("n" * 150, "host.example"), ("n" * 150, "h" * 150 + ".example")):
        said = f"{name} @ {host}"
        base, every = pii.all_spans(["~" * 130 + said + "~" * 130], AllButTildes())[0]
        assert base == [] and every == [("email", 130, 130 + len(said))]


def test_long_numbers_are_harmless():
    start = time.time()
    assert pii.pattern_spans("0" * 5000 + ".0.0.1") == [("ip", 0, 5006)]
    assert pii.pattern_spans("7" * 100_000 + " 1.2.3." + "9" * 5000) == []
    assert time.time() - start < 2
    rng, plain = random.Random(3), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("12.. a", k=rng.randrange(24)))
        want = [("ip", m.start(), m.end()) for m in plain.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pii.pattern_spans(text) if s[0] == "ip"] == want


def test_personal_data_keeps_pattern_spans_and_adds_missed_ones(table, odd_rows):
    rng = random.Random(8)
    model = pii.fit(pii.labelled_spans([prose(rng) for _ in range(50)], examples=1200))
    texts = ["mail a.b@c.example, x@y, ring +1 (555) 010-9999 or 10.0.0.999 and 10.0.0.1.", "the number 4111 1111 1111 1111 is a test card"]
    base = [("email", 5, 18), ("phone", 30, 47), ("ip", 66, 74)]
    (found, every), (card, _) = pii.all_spans(texts, model)
    assert found == base and set(base) <= set(every) and card == [("card", 11, 30)]
    beside = "bake bread and ring +1 (132) 555-0152 10.20.30.40 about rain and the old mill"
    assert pii.all_spans([beside], model)[0] == ([("ip", 38, 49)], [("phone", 20, 37), ("ip", 38, 49)])
    got = {r["doc_id"]: r for r in pii.find_personal_data(table([*odd_rows, (9, texts[0])]), model).collect()}
    assert (got[9]["n_email"], got[9]["n_ip"], got[9]["n_card"], got[9]["n_phone"]) == (1, 1, 0, 1)
    assert got[9]["base_sha256"] == hashlib.sha256(b"email:5:18,phone:30:47,ip:66:74").hexdigest()
    assert got[1]["spans"] == "" == got[2]["spans"]
