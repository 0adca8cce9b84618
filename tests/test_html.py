"""The lenient HTML reader: rules on small documents and agreement of the
Spark pass with a direct per-document call."""

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from hiremap.functions.html import PageReader, page_slices, parse_pages, read_page


def links(html):
    return [(x["href"], x["text_tight"], x["text_spaced"]) for x in read_page(html)["links"]]


def test_anchor_text_forms():
    assert links("<a href='x'><b>Analyst</b> <i>Pune</i></a>") == [("x", "AnalystPune", "Analyst Pune")]


def test_entities_comments_scripts_and_templates_ignored():
    html = (
        "<!-- <a href='c'>hidden</a> --><script>var s='<a href=\"/j\">x</a></p>';</script>"
        "<style>a{}</style><template><a href='t'>tpl</a></template>"
        "<a href='q?a=1&amp;b=2'>Caf&eacute; &amp; Co</a>"
    )
    assert links(html) == [("q?a=1&b=2", "Café & Co", "Café & Co")]


def test_unclosed_anchor_and_list_items():
    html = "<ul><li><a href=1>one<li><a href=2><b>two</ul><p><a href=3>three"
    assert links(html) == [("1", "one", "one"), ("2", "two", "two"), ("3", "three", "three")]
    blocks = read_page(html, want_links=False, want_blocks=True)["blocks"]
    assert blocks == ["one", "two"]


def test_empty_and_valueless_href_count():
    assert links("<a href>e</a><a name=x>no</a><a href=''>f</a>") == [("", "e", "e"), ("", "f", "f")]


def test_multiline_and_nested_text():
    assert links("<a href='j'>\n  Senior\n  <span> Data </span>\n Analyst </a>") == [
        ("j", "SeniorDataAnalyst", "Senior Data Analyst")
    ]


def test_heading_text_and_blocks():
    out = read_page("<title>T</title><div><li>Senior Data Analyst</li></div><h1></h1><h1>x</h1>",
                    want_links=False, want_text=True, want_h1=True, want_blocks=True)
    assert out["h1"] == ""
    assert out["text"] == "T Senior Data Analyst x"
    assert out["blocks"] == ["Senior Data Analyst", "Senior Data Analyst"]
    assert read_page("<p>no heading</p>", want_h1=True)["h1"] is None


def test_first_ten_blocks_only():
    html = "".join(f"<div>block {i}</div>" for i in range(15))
    assert read_page(html, want_links=False, want_blocks=True)["blocks"] == [f"block {i}" for i in range(10)]


def test_spark_pass_matches_direct_calls(spark, sf0001):
    pages = spark.read.parquet(os.path.join(sf0001, "web_pages.parquet")).select("page_id", "html")
    parsed = parse_pages(pages, ("links", "h1", "text", "blocks"))
    got = {r.page_id: r for r in parsed.collect()}
    for r in pages.collect():
        row = got[r.page_id]
        if r.html is None:
            assert row.links is None
            continue
        direct = read_page(r.html, True, True, True, True)
        assert [l.asDict() for l in row.links] == direct["links"]
        assert row.h1 == direct["h1"] and row.text == direct["text"] and list(row.blocks) == direct["blocks"]


def test_parse_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "u", "<a href=x>y</a>"), (2, "v", None)], "id long, url string, html string")
    out = parse_pages(df, ("links",)).orderBy("id").collect()
    assert [r.url for r in out] == ["u", "v"]
    assert out[0].links[0].href == "x" and out[1].links is None
    assert "html" not in parse_pages(df, ("links",)).columns
    assert parse_pages(df, ("links",)).select(F.size("links")).count() == 2


def test_unknown_markup_and_open_comments_are_hidden():
    for page, text in [("a<![foo]>b", "a b"), ("seen<!-- x <b>y</b>", "seen"), ("a<!foo>b", "a b"), ("a<?php x?>b", "a b")]:
        got = read_page(page, want_text=True)["text"]
        assert got == text


def test_a_bare_less_than_sign_does_not_split_a_text():
    got = read_page('<a href="/x">Salary < 50k jobs</a>', want_text=True)
    assert got["links"][0]["text_tight"] == got["text"] == "Salary < 50k jobs"


def test_many_unclosed_elements_take_linear_time():
    import time

    began = time.process_time()
    assert len(read_page("<p>x" * 40_000, want_text=True)["text"]) == 79_999
    assert time.process_time() - began < 2


def test_long_character_references_are_harmless():
    for said, means in (("9" * 5000, "\ufffd"), ("0" * 5000 + "65", "A"), ("00000000", "\ufffd")):
        got = read_page(f"<a href='/x&#{said};'>y&#{said};</a>")["links"][0]
        assert (got["href"], got["text_tight"]) == ("/x" + means, "y" + means)


def test_plain_tags_read_as_the_general_parser_reads_them():
    pieces = ('<a href="/x">', "<A HREF='/y'>", "</a>", "text & more", "a < b", "&amp;", "<!-- c -->", '<script>"<a href=/z>"</script>',
              "<style>", "</STYLE>", "<li>", "</li >", '<div class="q">', "<h1>", "</h1>", "<br/>", '<a href="/p?a=1&amp;b=2">', "<!x>", "</>")
    rnd = random.Random(7)
    for _ in range(500):
        html = "".join(rnd.choices(pieces, k=9))  # made up for the test
        seen = []
        for read in (PageReader.read, PageReader.feed):
            reader = PageReader(True, True, True, True)
            read(reader, html)
            reader.finish()
            seen.append(([(h, c.pieces) for h, c in reader.links], reader.texts, reader.h1, [c.pieces for c in reader.blocks]))
        assert seen[0] == seen[1], html


def test_large_batches_are_parsed_in_small_parts():
    docs = ["<p>x</p>"] * 1200 + [None] * 300 + ["y" * 900_000] * 5
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(len(docs))), "html": docs})
    parts = list(page_slices(batch, "html"))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert max(part.num_rows for part in parts) <= 500
    assert max(sum(len(d or "") for d in part.column("html").to_pylist()) for part in parts) <= 2_000_000
