"""Line validation, splitting and the text readers on lines the tests write."""

import bz2
import os

import pytest

from linkrank.functions.lines import is_well_formed, line_quality
from linkrank.operators.links import link_edges, parse_triples, project_edges, raw_links, split_links, strip_iri_brackets
from linkrank.operators.quality import sample_lines

# Lines of a dump, good and malformed; "\t" is a tab.  Made up for the tests.
LINES = [
    "<a> <p> <b> .",
    "<é> <q> <a,b> .",
    "<a> <p> <b>",
    "<a> <p>",
    "",
    "<a>  <p> <b> .",
    "<a>\t<p>\t<b>\t.",
    "# started 2024-01-01",
    '<a> <p> "two words" .',
    "_:b1 <p> <b> .",
    "<a> <p> <b> .\r",
    "<a> <p> <b> . ",
    '<a> <p> "Ab Cd"@de .',
    "<x> <p> <y> . extra",
]


@pytest.fixture()
def lines(spark):
    rows = [(i, "links_en/chunk-00000.nt.bz2", line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, dump_file string, line string")


def test_well_formed_only_exact_statements(lines):
    got = [r["line"] for r in lines.where(is_well_formed("line")).orderBy("line_id").collect()]
    assert got == ["<a> <p> <b> .", "<é> <q> <a,b> ."]


def test_quality_reasons_in_order(lines):
    got = [r["q"] for r in lines.select("line_id", line_quality("line").alias("q")).orderBy("line_id").collect()]
    assert got == [
        "ok", "ok", "no_final_dot", "too_few_terms", "empty", "double_space", "tab", "comment",
        "literal", "blank_node", "carriage_return", "trailing_space", "literal", "other",
    ]


def test_link_edges_strip_brackets(lines):
    assert sorted(tuple(r) for r in link_edges(lines).collect()) == [("a", "b"), ("é", "a,b")]


def test_parse_and_strip(lines):
    parsed = {r["line_id"]: tuple(r)[1:] for r in parse_triples(lines).collect()}
    assert parsed[4] == ("", None, None)
    assert parsed[5] == ("<a>", "", "<p>")
    assert parsed[6] == ("<a>\t<p>\t<b>\t.", None, None)
    stripped = {r["line_id"]: tuple(r)[1:] for r in strip_iri_brackets(parse_triples(lines)).collect()}
    assert stripped[1] == ("é", "q", "a,b")
    assert stripped[4] == ("", None, None)
    assert stripped[7] == ("", "tarte", "024-01-0")
    assert stripped[8] == ("a", "p", "tw")
    assert stripped[9] == (":b", "p", "b")


def test_project_edges_keep_every_line_with_three_fields(lines):
    edges = split_links(lines)
    assert edges.count() == sum(1 for line in LINES if len(line.split(" ")) >= 3)
    assert project_edges(parse_triples(lines)).columns == ["source", "target"]


def test_raw_links_keep_brackets_and_skip_literals(lines):
    got = sorted(tuple(r) for r in raw_links(lines).collect())
    assert ("<a>", "<b>") in got and ("<a>", "<p>") in got
    assert all(not t.startswith('"') for _, t in got)


def test_sample_is_deterministic_and_near_fraction(spark):
    big = spark.range(0, 200_000).selectExpr("id AS line_id", "'f' AS dump_file", "'x' AS line")
    a = sample_lines(big, 0.01, seed=7)
    b = sample_lines(big.repartition(13), 0.01, seed=7)
    ids_a = {r[0] for r in a.select("line_id").collect()}
    ids_b = {r[0] for r in b.select("line_id").collect()}
    assert ids_a == ids_b
    n, f = 200_000, 0.01
    assert abs(len(ids_a) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    assert ids_a != {r[0] for r in sample_lines(big, 0.01, seed=8).select("line_id").collect()}
