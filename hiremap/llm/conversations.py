"""Repairing the turn structure of chat conversations at the least cost.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn, or nothing at all.  Each turn is kept, given the role
that is due, or deleted, and empty turns may be inserted.

What the turns from some place on will cost is a vector over the states a
conversation can be in.  Up to a constant there are few such vectors, so a
table holds what every block of ``BLOCK`` turns does to each of them.  A
conversation is then costed one block per lookup, from its end.  The edits are
read off from its start by expanding one block at a time; of equally cheap
repairs the one whose edits sort first is taken.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremap.llm.frames import settle

BLANKS = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, PAIRED = range(4)  # nothing yet; a system turn; a user turn without its answer; whole pairs
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRED, (PAIRED, "u"): USER}
DUE = ("user", "user", "assistant", "user")  # the role that an inserted or reroled turn gets in each state
AFTER_DUE = (USER, USER, PAIRED, USER)
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# A turn as one digit: its role's initial and whether it is cut short; 8 must be deleted, 9 is no turn.
INITIALS = "sua"
MUST_GO, NO_TURN = 8, 9
BLOCK = 4


def turn_digit(initial: str, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return MUST_GO
    return (INITIALS.find(initial) % 4 if initial else 3) + 4 * (fault == "truncated")


def _edits(digit: int, state: int):
    """(letter, cost, next state) of every edit a turn allows in a state, letters ascending."""
    yield "D", DELETE, state
    if digit < MUST_GO:
        extra = UNFINISHED * (digit >= 4)
        kept = AFTER.get((state, "sua?"[digit % 4]))
        if kept is not None:
            yield "K", extra, kept
        yield "R", extra + REROLE, AFTER_DUE[state]


def _with_inserts(costs: list[float]) -> tuple[int, tuple]:
    """(least, costs above it) once empty turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[AFTER_DUE[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return int(least), tuple(int(cost - least) for cost in costs)


@cache
def block_tables():
    """(vectors, one, block): all cost vectors, and what one turn and one block of turns make of each.

    ``one[v][digit]`` and ``block[v][digits]`` give the number of the vector
    before the turns and the constant they add.
    """
    _, end = _with_inserts([0, float("inf"), float("inf"), 0])
    numbers, vectors, one = {end: 0}, [end], []
    for after in vectors:  # grows while it is read
        row = []
        for digit in range(10):
            if digit == NO_TURN:
                least, before = 0, after
            else:
                least, before = _with_inserts([min(cost + after[to] for _, cost, to in _edits(digit, state)) for state in range(4)])
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
            row.append((numbers[before], least))
        one.append(row)
    block = [[(v, 0)] for v in range(len(vectors))]
    for _ in range(BLOCK):
        block = [[(one[w][digit][0], added + one[w][digit][1]) for digit, (w, added) in product(range(10), row)] for row in block]
    return vectors, one, block


def cheapest_repair(digits: str) -> tuple[int, str]:
    """(cost, edits) for the turns written as digits: Delete, Insert, Keep and Rerole by their initials, in order."""
    vectors, one, block = block_tables()
    digits += str(NO_TURN) * (-len(digits) % BLOCK)
    ends, v, total = bytearray(), 0, 0  # the vector behind each block, last block first
    for at in range(len(digits) - BLOCK, -1, -BLOCK):
        ends.append(v)
        v, added = block[v][int(digits[at : at + BLOCK])]
        total += added
    cost, state, edits = total + vectors[v][START], START, bytearray()

    for at in range(0, len(digits), BLOCK):
        inner = [ends.pop()]
        steps = []
        for digit in map(int, reversed(digits[at : at + BLOCK])):
            before, added = one[inner[-1]][digit]
            steps.append((digit, added, vectors[before], vectors[inner[-1]]))
            inner.append(before)
        for digit, added, before, after in reversed(steps):
            while digit != NO_TURN:
                left = before[state] + added
                fitting = [(letter, to) for letter, price, to in _edits(digit, state) if price + after[to] == left]
                if before[AFTER_DUE[state]] + INSERT == before[state] and not (fitting and fitting[0][0] == "D"):
                    edits += b"I"
                    state = AFTER_DUE[state]
                    continue
                letter, state = fitting[0]
                edits += letter.encode()
                break
    while state in (SYSTEM, USER):
        edits += b"I"
        state = AFTER_DUE[state]
    return cost, edits.decode()


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, role_col))
    return rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("digest"))


def _fault(nth: Column) -> Column:
    """The first fault of a turn; ``nth`` counts the turns so far with its role and text."""
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    return F.when(said == "", "blank").when(nth > 1, "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")


class _Plan:
    """One conversation while its turns arrive in order."""

    def __init__(self, conv_id):
        self.conv_id, self.digits, self.faults = conv_id, bytearray(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.before, self.first, self.last, self.numbers = 0, None, None, None, 0

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        self.digits.append(48 + turn_digit(initial, fault))
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + initial not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self) -> tuple:
        cost, audit = cheapest_repair(self.digits.decode())
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return self.conv_id, audit, cost, *self.faults.values(), self.illegal, gaps


def _plans(batches):
    """One plan per conversation from its turns, which arrive in order."""
    plan, id_type = None, None

    def out(rows):
        names = ["conv_id", "audit", "cost", "blank", "duplicate", "truncated", "illegal", "gaps"]
        kinds = [id_type, pa.string(), *[pa.int64()] * 6]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        id_type, rows = batch.schema.field(0).type, []
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is None or plan.conv_id != conv_id:
                if plan is not None:
                    rows.append(plan.row())
                plan = _Plan(conv_id)
            plan.add(turn, initial, fault)
        if rows:
            yield out(rows)
    if plan is not None:
        yield out([plan.row()])


PLAN = "audit string, cost bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, gaps bigint"


def repair_plan(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, audit, cost, blank, duplicate, truncated, illegal, gaps), one row per conversation.

    ``audit`` holds the initials of the edits in order: Keep is free, Rerole
    costs 1, Delete 2, Insert 5, and a turn that stays although it was cut
    short 5 more.  Blank turns and repeated ones (role and text said earlier)
    must go.  A turn counts for its first fault only.  ``illegal`` counts
    neighbours that may not follow each other, ``gaps`` missing turn numbers.

    Turns are taken by number, null first, then by role and text digest.  Null
    texts and roles count as empty; a null conversation id is one like any
    other.  No text is shuffled here, and of each turn of a conversation its
    task holds one digit and one letter.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col)
    last_sign = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    narrow = turns.select("conv_id", "turn", "role", "digest", last_sign.alias("text")).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    marked = narrow.withColumn("nth", nth).select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), _fault(F.col("nth")).alias("fault"))
    in_order = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest").select("conv_id", "turn", "initial", "fault")
    return in_order.mapInArrow(_plans, f"conv_id {dict(turns.dtypes)['conv_id']}, {PLAN}")


def _repaired(batches):
    """Turns after the edits of their conversation's audit, which arrives before them."""
    names = ["conv_id", "position", "edit", "role", "text"]
    conv_id, audit, at, state, position, id_type = None, "", 0, START, 0, None

    def put(rows, letter, role, text):
        nonlocal position
        rows.append((conv_id, position, letter, role, text))
        position += 1

    def inserts(rows):
        nonlocal at, state
        while audit[at : at + 1] == "I":
            put(rows, "I", DUE[state], "")
            at, state = at + 1, AFTER_DUE[state]

    for batch in batches:
        id_type, rows = batch.schema.field(0).type, []
        for key, plan, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is not None:
                conv_id, audit, at, state, position = key, plan, 0, START, 0
                inserts(rows)
                continue
            letter, at = audit[at], at + 1
            if letter == "K":
                put(rows, "K", role, text)
                state = AFTER[state, role[0]]
            elif letter == "R":
                put(rows, "R", DUE[state], text)
                state = AFTER_DUE[state]
            inserts(rows)
        if rows:
            kinds = [id_type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def repair(rows: DataFrame, plan: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, position, edit, role, text): the turns that remain after ``plan``, made from the same rows.

    A conversation's turns lie together in one partition and in order.  They
    stream through their task; only one batch is held at a time.
    """
    turns = _turns(rows, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    both = plan.select("conv_id", "audit").unionByName(turns, allowMissingColumns=True)
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, position bigint, edit string, role string, text string"
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, schema)


def _digests(batches):
    conv_id, digest, id_type = None, None, None

    def out(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (id_type, pa.string()))], names=["conv_id", "repaired_sha256"])

    for batch in batches:
        id_type, rows = batch.schema.field(0).type, []
        for key, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if digest is not None:
                    rows.append((conv_id, digest.hexdigest()))
                conv_id, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if rows:
            yield out(rows)
    if digest is not None:
        yield out([(conv_id, digest.hexdigest())])


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the turns that :func:`repair` returns, one ``role:text`` a line.

    A digest runs over a conversation from start to end, so this follows the
    order in which the turns lie.  Conversations without turns have no row.
    """
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(_digests, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")


def repair_report(rows: DataFrame) -> DataFrame:
    """:func:`repair_plan` of every conversation with the digest of its repaired turns."""
    plan = settle(repair_plan(rows))
    found = repaired_digests(repair(rows, plan)).withColumnRenamed("conv_id", "repaired_id")
    joined = plan.join(found, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
