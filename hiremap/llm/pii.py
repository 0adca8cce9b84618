"""Personal data in texts: exact patterns, and a character tagger that adds what they miss.

A character takes part in an e-mail address, IP address, card or phone number
only near a digit or an @.  The tagger therefore reads overlapping windows over
all such places, and on from there while a span goes on.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremap.llm.tagger import CharTagger, symbols

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TRIGGER = re.compile(r"[0-9@]")
WINDOW, REACH = 96, 32
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid(kind: str, said: str) -> bool:
    digits = re.sub("[^0-9]", "", said)
    if kind == "ip":
        parts = [part.lstrip("0") for part in said.split(".")]  # of any length
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of each kind's pattern, leftmost first, without those that fail its check."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:  # the pattern's part before the @ is the run of its characters there
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    if re.search("[0-9]", text):
        for kind, pattern in PATTERNS.items():
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def windows(text: str) -> list[int]:
    """Starts of windows over every place near a digit or an @, half a window apart."""
    starts, covered = [], -REACH - 1
    for m in TRIGGER.finditer(text):
        while covered < min(m.start() + REACH, len(text)):
            at = max(0, m.start() - REACH) if m.start() - REACH > covered else covered - WINDOW // 2
            starts.append(at)
            covered = at + WINDOW
    return starts


def further_windows(length: int, read: dict[int, np.ndarray]) -> list[int]:
    """Starts of windows half a window on from those in ``read`` where a tagged span runs into text that no window covers."""
    starts, more = sorted(read), set()
    for before, at, after in zip([-WINDOW - 1, *starts], starts, [*starts[1:], length + WINDOW]):
        if read[at][0] and at > 0 and before + WINDOW < at:
            more.add(max(0, at - WINDOW // 2))
        if read[at][-1] and at + WINDOW < min(after, length):
            more.add(at + WINDOW // 2)
    return sorted(more)


def _cut(text: str, at: int) -> np.ndarray:
    """The symbols of a window, with blanks beyond the text's end."""
    part = symbols(text[at : at + WINDOW])
    return np.concatenate([part, np.full(WINDOW - part.size, 32, np.int64)])


def _labelled(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside, then a label for a span's first character and one for its others, by kind."""
    out = np.zeros(length, np.int64)
    for kind, start, end in spans:
        out[start:end] = 2 + 2 * KINDS.index(kind)
        out[start] -= 1
    return out


def _invented(kind: str, rng: np.random.Generator) -> str:
    """Made-up personal data in a notation people use, not only in those the patterns know."""
    d = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    w = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9)))
    if kind == "email":
        return f"{w()}{rng.choice(['', '.', '_'])}{rng.choice([w(), d(2)])}{rng.choice(['@', '@', ' @ ', '(@)'])}{w()}.{rng.choice(['com', 'org', 'net', 'example', 'de'])}"
    if kind == "ip":
        return ".".join(str(x) for x in rng.integers(0, 256, 4))
    if kind == "card":
        body = str(rng.integers(3, 7)) + d(14)
        number = next(body + str(k) for k in range(10) if luhn(body + str(k)))
        return rng.choice(["", " ", "-", "."]).join(number[k : k + 4] for k in range(0, 16, 4))
    area, a, b = d(3), d(3), d(4)
    return rng.choice([f"+{rng.integers(1, 99)} ({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"+{rng.integers(1, 99)} {area} {a} {b}"])


def labelled_spans(texts: list[str], examples: int = 2400, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Stretches of real text with made-up personal data put in, alone or side by side, and where it lies.

    A third of the stretches stay as they are, around digits where there are
    any, with the spans that the patterns find.
    """
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t and not t.isspace()] or ["no text to learn from "]
    out = []
    for k in range(examples):
        text = texts[rng.integers(len(texts))]
        if k % 3 == 0:
            spots = [m.start() for m in TRIGGER.finditer(text[:100_000])] or [int(rng.integers(len(text)))]
            at = max(0, spots[rng.integers(len(spots))] - int(rng.integers(WINDOW)))
            stretch = text[at : at + WINDOW]
            out.append((stretch, pattern_spans(stretch)))
            continue
        at = int(rng.integers(len(text)))
        stretch = text[at : at + int(rng.integers(0, 50))]
        if stretch and rng.random() < 0.9:
            stretch += " "
        spans = []
        for kind in rng.choice(KINDS, 1 + int(rng.random() < 0.3)):
            said = str(_invented(str(kind), rng))
            spans.append((str(kind), len(stretch), len(stretch) + len(said)))
            stretch += said + str(rng.choice([" ", " ", ", ", ".\n"]))
        out.append((stretch + text[at : at + WINDOW], spans))
    return out


def fit(examples: list[tuple[str, list[Span]]], epochs: int = 6, seed: int = 0) -> CharTagger:
    """Train a tagger on texts with labelled spans; each text counts up to one window's length."""
    chars = np.stack([_cut(text, 0) for text, _ in examples])
    labels = np.stack([_labelled(max(WINDOW, len(text)), spans)[:WINDOW] for text, spans in examples])
    return CharTagger(1 + 2 * len(KINDS), seed=seed).fit(chars, labels, epochs=epochs, seed=seed)


def _tagged_spans(text: str, starts: list[int], labels: list[np.ndarray]) -> list[Span]:
    """Spans over all windows of a text; where two overlap, each character counts where it is further from the edge."""
    joined: dict[int, int] = {}
    depth: dict[int, int] = {}
    for at, row in zip(starts, labels):
        for k in np.flatnonzero(row).tolist() + [k for k in range(WINDOW) if at + k in depth]:
            inside = min(k if at else WINDOW, WINDOW - 1 - k)
            if inside > depth.get(at + k, -1) and at + k < len(text):
                joined[at + k], depth[at + k] = int(row[k]), inside
    spans: list[list] = []
    for at in sorted(joined):
        kind, first = (joined[at] - 1) // 2, joined[at] % 2 == 1
        if not joined[at]:
            continue
        if spans and not first and spans[-1][2] == at and spans[-1][0] == kind:
            spans[-1][2] = at + 1
        else:
            spans.append([kind, at, at + 1])
    return [trimmed(text, (KINDS[kind], start, end)) for kind, start, end in spans]


def trimmed(text: str, span: Span) -> Span:
    """The span without blanks and punctuation at its ends, but for an opening + or bracket."""
    kind, start, end = span
    while end - start > 1 and not text[end - 1].isalnum():
        end -= 1
    while end - start > 1 and not text[start].isalnum() and text[start] not in "+(":
        start += 1
    return kind, start, end


def plausible(kind: str, said: str) -> bool:
    """What a tagged span must have to be added: an address around an @, or the right number of digits."""
    if kind == "email":
        return re.fullmatch(r"[\w.%+-]+\W{1,3}[\w-]+(\.[\w-]+)+", said) is not None and "@" in said
    if kind == "ip":
        return re.fullmatch(r"\d+\.\d+\.\d+\.\d+", said) is not None and valid(kind, said)
    return re.fullmatch(r"[+(]?[0-9][0-9 ().-]*[0-9]", said) is not None and valid(kind, said)


def whole(text: str, span: Span) -> bool:
    """Whether a span is not a part of a longer word or number."""
    _, start, end = span
    return not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())


def all_spans(texts: list[str], tagger: CharTagger, batch: int = 512) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text; tagged spans are added where no pattern span lies."""
    read: list[dict[int, np.ndarray]] = [{} for _ in texts]  # labels by the start of their window
    places = [(n, at) for n, text in enumerate(texts) for at in windows(text)]
    while places:
        for k in range(0, len(places), batch):
            part = places[k : k + batch]
            for (n, at), row in zip(part, tagger.label(np.stack([_cut(texts[n], at) for n, at in part]))):
                read[n][at] = row
        places = [(n, at) for n in sorted({n for n, _ in places}) for at in further_windows(len(texts[n]), read[n])]
    out = []
    for n, text in enumerate(texts):
        base = pattern_spans(text)
        starts = sorted(read[n])
        added = _tagged_spans(text, starts, [read[n][at] for at in starts])
        taken = np.zeros(len(text) if added else 0, bool)
        for _, start, end in base if added else ():
            taken[start:end] = True
        added = [s for s in added if not taken[s[1] : s[2]].any() and plausible(s[0], text[s[1] : s[2]]) and whole(text, s)]
        out.append((base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: CharTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts and digest of the pattern spans, and all spans as ``kind:start:end``.

    Positions are code points, ends exclusive.  Null texts count as empty.
    """

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = all_spans(texts, tagger)
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
            yield pa.record_batch(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([written(s) for _, s in found], pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {dict(source.dtypes)['doc_id']}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def learning_texts(docs: DataFrame, rows: int = 1000, chars: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Real text to set learning examples in: at most ``chars`` characters from anywhere in at most ``rows`` documents, chosen by a hash of their id."""
    chosen = docs.select(F.col(id_col).alias("chosen_id")).where("chosen_id is not null").distinct().orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("chosen_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "chosen_id")
    start = F.pmod(F.xxhash64("chosen_id"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    texts = texts.select("chosen_id", F.substring("text", start.cast("int"), F.lit(chars)).alias("text"))
    return [row["text"] for row in texts.orderBy("chosen_id", "text").collect() if row["text"]]
