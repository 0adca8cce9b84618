"""Lenient HTML reading, applied to a pages DataFrame with ``mapInArrow``.

One pass over a document yields what the jobs read from pages: anchors with
their href and two text forms, the whole visible text, the first ``h1`` and
the first ten ``li``/``div`` blocks.  The pass runs inside Spark tasks on
Arrow batches (never on the driver) and only computes the outputs asked for,
so the common case (anchors only) skips text assembly.

Parsing rules: entities are decoded; comments and the contents of
``script``, ``style`` and ``template`` are ignored; an unclosed ``a`` ends at
the next ``a`` or at its parent's end, an unclosed ``li`` at the next ``li``
of the same list or at its parent's end; void elements never open.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen command basefont bgsound frame isindex".split()
)
SKIPPED = frozenset(("script", "style", "template"))
LIST_SCOPE = frozenset(("ul", "ol", "menu"))
MAX_BLOCKS = 10
LONG_REFERENCE = re.compile("&#([0-9]{8,})")
# a text and the plain tag after it: </name>, or <name> with double-quoted attributes and no references in them
NAME = "([a-zA-Z][a-zA-Z0-9]*)"
PLAIN_TAG = re.compile(f"""([^<]*)<(?:/{NAME}|{NAME}((?: [a-zA-Z][a-zA-Z0-9-]*="[^"&]*")*))>""")
ATTRIBUTE = re.compile(' ([^=]+)="([^"]*)"')
RAW_END = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style")}
SLICE_CHARS, SLICE_PAGES = 500_000, 100

LINK_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("text_tight", T.StringType()),
    T.StructField("text_spaced", T.StringType()),
])
OUTPUT_TYPES = {
    "links": T.ArrayType(LINK_TYPE),
    "text": T.StringType(),
    "h1": T.StringType(),
    "blocks": T.ArrayType(T.StringType()),
}
_ARROW_LINK = pa.struct([
    ("pos", pa.int32()), ("href", pa.string()), ("text_tight", pa.string()), ("text_spaced", pa.string()),
])
ARROW_TYPES = {
    "links": pa.list_(_ARROW_LINK),
    "text": pa.string(),
    "h1": pa.string(),
    "blocks": pa.list_(pa.string()),
}


class _Collector:
    """Text pieces of one element, stripped, empty ones dropped."""

    __slots__ = ("pieces",)

    def __init__(self):
        self.pieces = []


class PageReader(HTMLParser):
    """Collects anchors, text, the first h1 and the first blocks of one page."""

    def __init__(self, want_links=True, want_text=False, want_h1=False, want_blocks=False):
        super().__init__(convert_charrefs=True)
        self.want_links = want_links
        self.want_text = want_text
        self.want_h1 = want_h1
        self.want_blocks = want_blocks
        self.stack = []            # open element names
        self.open = defaultdict(int)  # how many of each are open
        self.owners = []           # parallel: collector of that element or None
        self.active = []           # the owners that are not None
        self.pending = []          # pieces of the text node being read
        self.skip = 0              # depth inside skipped elements
        self.links = []
        self.texts = []
        self.h1 = None
        self.h1_seen = False
        self.blocks = []
        self.n_blocks = 0

    # -- tokens -------------------------------------------------------------
    def read(self, html):
        """Handle a whole document, plain tags at once and anything else by the general parser."""
        self.rawdata = html
        i = 0
        while True:
            plain = PLAIN_TAG.match(html, i)
            if plain:
                text, closed, opened, attrs = plain.groups()
                if text:
                    self.handle_data(unescape(text) if "&" in text else text)
                i = plain.end()
                if closed:
                    self.handle_endtag(closed.lower())
                    continue
                tag = opened.lower()
                if tag not in RAW_END:
                    self.handle_starttag(tag, [(k.lower(), v) for k, v in ATTRIBUTE.findall(attrs)] if tag == "a" else ())
                    continue
                end = RAW_END[tag].search(html, i)
                if end and html.startswith(">", end.end()):
                    self.handle_starttag(tag, ())
                    self.handle_endtag(tag)
                    i = end.end() + 1
                    continue
                i = plain.end(1)
            else:
                at = html.find("<", i)
                if at < 0:
                    break
                if at > i:
                    self.handle_data(unescape(html[i:at]))
                    i = at
            if html.startswith("<!--", i):
                after = self.parse_comment(i)
            elif html.startswith("<!", i):
                after = self.parse_html_declaration(i)
            elif html[i + 1 : i + 2].isalpha() and html[i + 1].isascii():
                after = self.parse_starttag(i)
            else:
                break
            if after < 0:
                break
            i = after
            if self.cdata_elem:
                break
        self.rawdata = ""
        self.feed(html[i:])

    def updatepos(self, i, j):
        return j  # lines are not counted

    # -- tree maintenance -------------------------------------------------
    def _pop_to(self, index):
        while len(self.stack) > index:
            self.open[self.stack.pop()] -= 1
            owner = self.owners.pop()
            if owner is not None:
                self.active.pop()
                if owner[0] == "h1":
                    self.h1 = "".join(owner[1].pieces)

    def _close_last(self, tag):
        if self.open[tag]:
            i = len(self.stack) - 1
            while self.stack[i] != tag:
                i -= 1
            self._pop_to(i)

    def _open(self, tag, owner):
        self.stack.append(tag)
        self.open[tag] += 1
        self.owners.append(owner)
        if owner is not None:
            self.active.append(owner)

    def handle_starttag(self, tag, attrs):
        self._end_text()
        if self.skip:
            if tag == "template":
                self.skip += 1
            return
        if tag in SKIPPED:
            if tag == "template":
                self.skip = 1
            else:
                # script and style bodies arrive as raw data; mark them skipped
                self.skip = -1
            return
        if tag in VOID:
            return
        if tag == "a":
            self._close_last("a")
        elif tag == "li" and self.open["li"]:
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i]
                if name in LIST_SCOPE:
                    break
                if name == "li":
                    self._pop_to(i)
                    break
        owner = None
        if tag == "a":
            href = None
            for k, v in attrs:
                if k == "href":
                    href = "" if v is None else v
                    break
            if href is not None and self.want_links:
                c = _Collector()
                self.links.append((href, c))
                owner = ("a", c)
        elif tag == "h1":
            if not self.h1_seen and self.want_h1:
                self.h1_seen = True
                owner = ("h1", _Collector())
        elif tag in ("li", "div"):
            if self.want_blocks and self.n_blocks < MAX_BLOCKS:
                self.n_blocks += 1
                c = _Collector()
                self.blocks.append(c)
                owner = ("block", c)
        self._open(tag, owner)

    def handle_startendtag(self, tag, attrs):
        # "<a .../>" is an ordinary start tag in HTML; void elements never open.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end_text()
        if self.skip:
            if self.skip == -1:
                if tag in ("script", "style"):
                    self.skip = 0
            elif tag == "template":
                self.skip -= 1
            return
        self._close_last(tag)

    def parse_marked_section(self, i, report=1):
        """``<![anything`` is a comment up to the next ``>``."""
        self._end_text()
        return self.rawdata.find(">", i) + 1 or -1

    def handle_comment(self, data):
        self._end_text()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_data(self, data):
        # the parser hands a text over in pieces, for one at every bare "<"
        if not self.skip:
            self.pending.append(data)

    def _end_text(self):
        if not self.pending:
            return
        piece = "".join(self.pending).strip()
        self.pending.clear()
        if not piece:
            return
        if self.want_text:
            self.texts.append(piece)
        for owner in self.active:
            owner[1].pieces.append(piece)

    def finish(self):
        if self.rawdata.startswith(("<!--", "<![")):  # never closed: hidden to the end
            self.rawdata = ""
        self.close()
        self._end_text()
        self._pop_to(0)


def _plain_reference(match) -> str:
    digits = match[1].lstrip("0")
    return f"&#{digits or 0}" if len(digits) <= 7 else "&#65533"  # beyond any character


def read_page(html, want_links=True, want_text=False, want_h1=False, want_blocks=False):
    """Parse one document; returns a dict with the requested outputs."""
    reader = PageReader(want_links, want_text, want_h1, want_blocks)
    reader.read(LONG_REFERENCE.sub(_plain_reference, html))
    reader.finish()
    out = {}
    if want_links:
        out["links"] = [
            {"pos": i, "href": href, "text_tight": "".join(c.pieces), "text_spaced": " ".join(c.pieces)}
            for i, (href, c) in enumerate(reader.links, 1)
        ]
    if want_text:
        out["text"] = " ".join(reader.texts)
    if want_h1:
        out["h1"] = reader.h1
    if want_blocks:
        out["blocks"] = ["".join(c.pieces) for c in reader.blocks]
    return out


def page_slices(batch: pa.RecordBatch, html_col: str):
    """A batch in parts of few pages, so that a task holds the parse of some pages at a time, however large its batches are."""
    # from the offsets: the first call of a compute function takes 35 MB in every Python worker
    pages = batch.column(html_col)
    offsets = np.frombuffer(pages.buffers()[1], np.int64 if pa.types.is_large_string(pages.type) else np.int32)
    sizes = np.diff(offsets[pages.offset : pages.offset + len(pages) + 1]).tolist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > SLICE_CHARS or i - start >= SLICE_PAGES):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def parse_pages(df: DataFrame, outputs=("links",), html_col: str = "html", partitions: int | None = None) -> DataFrame:
    """Replace the html column of ``df`` by the requested parse outputs.

    Pages are parsed where they are read.  A table of a few large files can be
    dealt over ``partitions`` tasks first, which shuffles the page bodies.

    Runs as ``mapInArrow``: each task parses its own Arrow batches, other
    columns pass through unchanged, and rows with null html get null outputs.
    """
    outputs = tuple(outputs)
    unknown = set(outputs) - set(OUTPUT_TYPES)
    if unknown:
        raise ValueError(f"unknown parse outputs {sorted(unknown)}")
    keep = [f for f in df.schema.fields if f.name != html_col]
    schema = T.StructType(keep + [T.StructField(o, OUTPUT_TYPES[o]) for o in outputs])
    keep_names = [f.name for f in keep]
    flags = dict(
        want_links="links" in outputs, want_text="text" in outputs,
        want_h1="h1" in outputs, want_blocks="blocks" in outputs,
    )

    def run(batches):
        for batch in (part for whole in batches for part in page_slices(whole, html_col)):
            docs = batch.column(html_col).to_pylist()
            results = [read_page(d, **flags) if d is not None else None for d in docs]
            arrays = [batch.column(n) for n in keep_names]
            for o in outputs:
                arrays.append(pa.array([None if r is None else r[o] for r in results], type=ARROW_TYPES[o]))
            yield pa.RecordBatch.from_arrays(arrays, names=keep_names + list(outputs))

    return (df.repartition(partitions) if partitions else df).mapInArrow(run, schema)
