"""Conversation repair against a search over all edits.  All chat turns are made up for these tests."""

import hashlib
import random
from functools import cache

import pytest

from hiremap.llm import conversations as conv


def brute(digits: str) -> tuple[int, str]:
    """Least (cost, edits) by plain recursion over turns, states and at most two inserts in a row."""

    @cache
    def best(at, state, inserted):
        found = []
        if at == len(digits) and state in (conv.START, conv.PAIRED):
            found.append((0, ""))
        if inserted < 2:
            cost, edits = best(at, conv.AFTER_DUE[state], inserted + 1)
            found.append((cost + 5, "I" + edits))
        if at < len(digits):
            digit = int(digits[at])
            cost, edits = best(at + 1, state, 0)
            found.append((cost + 2, "D" + edits))
            if digit < 8:
                late = 5 if digit >= 4 else 0
                cost, edits = best(at + 1, conv.AFTER_DUE[state], 0)
                found.append((cost + late + 1, "R" + edits))
                to = {"s0": 1, "u0": 2, "u1": 2, "a2": 3, "u3": 2}.get("sua?"[digit % 4] + str(state))
                if to:
                    cost, edits = best(at + 1, to, 0)
                    found.append((cost + late, "K" + edits))
        return min(found, default=(10**9, ""))

    return best(0, conv.START, 0)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    assert conv.cheapest_repair("") == (0, "")
    for _ in range(3000):
        digits = "".join(rng.choice("0121212345678") for _ in range(rng.randrange(14)))
        assert conv.cheapest_repair(digits) == brute(digits), digits


ROWS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
    (2, 0, "assistant", "Starts wrong."), (2, 2, "assistant", "Cut off"), (2, 5, "assistant", "Ends."),
    (3, None, None, None), (3, None, "user", " \n"),
    (4, 0, "user", "Same?"), (4, 0, "user", "Same?"), (4, 1, "assistant", "Yes. "),
    (None, 7, "system", "Rules."), (None, 8, "user", "Ok?"),
]


def plain_report(rows):
    """What the report must say of one conversation, worked out turn by turn."""
    rows = [(t, r or "", x or "") for _, t, r, x in rows]
    rows.sort(key=lambda v: (v[0] is not None, v[0] or 0, v[1], hashlib.sha256(v[2].encode()).hexdigest()))
    seen, digits, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = text.strip(conv.BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        digits += str(conv.turn_digit(role[:1], fault))
    cost, audit = brute(digits)
    out, left, state = [], list(rows), "start"
    for letter in audit:
        due = "assistant" if state == "u" else "user"
        role, text = (due, "") if letter == "I" else left.pop(0)[1:]
        if letter == "D":
            continue
        role = due if letter == "R" else role
        out.append(f"{role}:{text}")
        state = role[0]
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (audit, cost, *faults.values(), illegal, gaps, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("seed", [None, 1])
def test_report_equals_a_turn_by_turn_one(spark, seed):
    rows = ROWS
    if seed:
        rng = random.Random(seed)
        texts = ["Yes.", "No", "", "Why?", "  ", "Long " * 3000 + "."]
        rows = [(c, rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(texts)) for c in range(60) for _ in range(rng.randrange(12))]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn int, role string, text string, audit string, digest string")
    got = {r[0]: tuple(r[1:]) for r in conv.repair_report(df).collect()}
    assert got == {c: plain_report([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_no_conversations(spark):
    assert conv.repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
