"""Edge, rank and node lines: literal cases, failures and round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from linkgraph.plans import batch_jobs
from linkgraph.sources import edge_text, node_text, rank_text

ERRORS = (PySparkException, Py4JJavaError)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.mark.parametrize(
    "line,expected",
    [
        ("1 2", ("1", "2")),
        ("1\t2", ("1", "2")),
        ("1   2", ("1", "2")),
        ("1 2 ", ("1", "2")),
        ("1 2 3", ("1", "2")),
        (" 1 2", ("", "1")),
        (" 1", ("", "1")),
        ("a b", ("a", "b")),
        ("007 7", ("007", "7")),
        ("# Nodes: 6", ("#", "Nodes:")),
        ("9223372036854775808 1", ("9223372036854775808", "1")),
    ],
)
def test_string_reader(spark, line, expected):
    assert [tuple(r) for r in edge_text.string_edges(lines(spark, [line])).collect()] == [expected]


@pytest.mark.parametrize("line", ["1", "1,2", "", "  "])
def test_string_reader_fails_on_short_lines(spark, line):
    with pytest.raises(ERRORS):
        edge_text.string_edges(lines(spark, [line])).collect()


@pytest.mark.parametrize(
    "line,expected",
    [
        ("1 2", [(1, 2)]),
        ("1\t2", [(1, 2)]),
        ("1 2 ", [(1, 2)]),
        ("1 2 3", []),
        (" 1 2", []),
        ("1", []),
        ("1,2", []),
        ("", []),
        ("  ", []),
        ("007 7", [(7, 7)]),
        ("+5 -6", [(5, -6)]),
        ("# Nodes: 6", []),
    ],
)
def test_integer_reader(spark, line, expected):
    assert [tuple(r) for r in edge_text.integer_edges(lines(spark, [line])).collect()] == expected


@pytest.mark.parametrize("line", [" 1", "a b", "# header", "9223372036854775808 1"])
def test_integer_reader_fails_on_bad_numbers(spark, line):
    with pytest.raises(ERRORS):
        edge_text.integer_edges(lines(spark, [line])).collect()


def test_upload_checks_and_reasons(spark):
    values = ["1 2", " 1 2", "", "\t ", "5", "1,2", "u1f3a 42", "-3 0007", "１２ 3", "99999999999999999999 1", "1 2 3"]
    got = {r.value: (r.string_reader, r.integer_reader, r.reason, r.src, r.dst)
           for r in edge_text.edge_line_checks(lines(spark, values)).collect()}
    assert got["1 2"] == ("edge", "edge", None, 1, 2)
    assert got[" 1 2"] == ("edge", "skip", "token_count", None, None)
    assert got[""] == ("error", "skip", "blank", None, None)
    assert got["\t "] == ("error", "skip", "blank", None, None)
    assert got["5"] == ("error", "skip", "token_count", None, None)
    assert got["1,2"] == ("error", "skip", "token_count", None, None)
    assert got["u1f3a 42"] == ("edge", "error", "bad_number", None, None)
    assert got["-3 0007"] == ("edge", "edge", None, -3, 7)
    assert got["１２ 3"] == ("edge", "error", "bad_number", None, None)
    assert got["99999999999999999999 1"] == ("edge", "error", "bad_number", None, None)
    assert got["1 2 3"] == ("edge", "skip", "token_count", None, None)


def test_rank_lines(spark):
    got = [tuple(r) for r in rank_text.parse_rank_lines(lines(spark, ["(7,1.0E-4)", "(dummy,1.0)", "(7,dummy)", "(007, 0.5)"])).collect()]
    assert got == [(7, 1.0e-4), (7, 0.5)]


@pytest.mark.parametrize("line", ["(a,1.0)", "(7)", ""])
def test_rank_lines_fail(spark, line):
    with pytest.raises(ERRORS):
        rank_text.parse_rank_lines(lines(spark, [line])).collect()


def test_node_lines(spark):
    rows = node_text.parse_node_lines(
        lines(spark, ['7,{"nid":7,"pr":0.5}', '8,{"nid":9,"pr":1.0,"top":{"key":2,"value":1.5},"adj":[3,3,1]}'])
    ).collect()
    assert [tuple(r) for r in rows][0] == (7, 7, 0.5, None, [])
    assert rows[1].id == 8 and rows[1].nid == 9 and tuple(rows[1].top) == (2, 1.5) and rows[1].adj == [3, 3, 1]


@pytest.mark.parametrize("line", ["7,{bad", "7", "x,{}"])
def test_node_lines_fail(spark, line):
    with pytest.raises(ERRORS):
        node_text.parse_node_lines(lines(spark, [line])).collect()


def test_node_text_is_literal(spark):
    nodes = spark.createDataFrame(
        [(1, 0.5, (2, 1.5), []), (2, 1.0e-4, None, None)],
        "id bigint, rank double, top struct<key:bigint,value:double>, adj array<bigint>",
    )
    got = sorted(r.value for r in node_text.node_text(nodes).collect())
    assert got == ['1,{"nid":1,"pr":0.5,"top":{"key":2,"value":1.5},"adj":[]}', '2,{"nid":2,"pr":1.0E-4,"adj":[]}']


def test_rank_text_round_trip(spark, scratch):
    ranks = spark.createDataFrame([(1, 0.1 + 0.2), (2, 1.0e-4), (3, 0.0), (4, 123456789.5)], "id bigint, rank double")
    path = os.path.join(scratch, "ranks")
    rank_text.write_ranks(ranks, path, pool=2.5)
    written = sorted(open(f).read() for f in glob.glob(os.path.join(path, "part-*")))
    text = "".join(written)
    assert "(dummy,2.5)" in text and "(2,1.0E-4)" in text and "(1,0.30000000000000004)" in text
    back = sorted(tuple(r) for r in rank_text.read_ranks(spark, path).collect())
    assert back == sorted(tuple(r) for r in ranks.collect())


def test_pipeline_folders_for_single_edge(spark, scratch):
    edges = lines(spark, ["1 2"])
    ranks = lines(spark, ["(1,0.5)", "(2,1.5)", "(dummy,1.0)"])
    out = os.path.join(scratch, "out")
    batch_jobs.neighborhood_job(spark, edges, ranks, out)

    def stage(name):
        folder = glob.glob(os.path.join(out, name, "attempt-*"))[0]
        return sorted(line.rstrip("\n") for f in glob.glob(os.path.join(folder, "part-*")) for line in open(f))

    assert stage("adj") == ['1,{"nid":1,"pr":0.0,"adj":[]}', '2,{"nid":2,"pr":0.0,"adj":[1]}']
    assert stage("join") == ['1,{"nid":1,"pr":0.5,"adj":[]}', '2,{"nid":2,"pr":1.5,"adj":[1]}']
    expected = ['1,{"nid":1,"pr":0.5,"top":{"key":2,"value":1.5},"adj":[]}', '2,{"nid":2,"pr":1.5,"adj":[1]}']
    assert stage("search1") == expected
    assert stage("search2") == expected


def test_attach_ranks_keeps_nodes(spark):
    from linkgraph.operators.neighborhood import attach_ranks
    from linkgraph.operators.structure import in_adjacency

    nodes = in_adjacency(spark.createDataFrame([(1, 2)], "src bigint, dst bigint"))
    parsed = rank_text.parse_rank_lines(lines(spark, ["(1,0.5)", "(9,3.0)", "(dummy,1.0)"]))
    assert sorted((r.id, r.rank) for r in attach_ranks(nodes, parsed).collect()) == [(1, 0.5), (2, 0.0)]
    more = rank_text.parse_rank_lines(lines(spark, ["(1,0.5)", "(1,0.7)"]))
    assert sorted((r.id, r.rank) for r in attach_ranks(nodes, more).collect()) == [(1, 0.7), (2, 0.0)]


def test_signs_and_line_ends_of_integer_tokens(spark):
    from linkgraph.sources.edge_text import edge_line_checks

    rows = spark.createDataFrame([("+5 3",), ("1 2\r",), ("-1 2",)], "value string")
    found = {r.value: (r.integer_reader, r.reason) for r in edge_line_checks(rows).collect()}
    assert found == {"+5 3": ("edge", "bad_number"), "1 2\r": ("error", "bad_number"), "-1 2": ("edge", None)}


def test_string_ids_may_hold_commas_and_parentheses(spark):
    from linkgraph.sources.rank_text import rank_fields

    rows = spark.createDataFrame([("((v2),0.5)",), ("(a,b,1.0E-4)",)], "value string")
    assert sorted(tuple(r) for r in rank_fields(rows).collect()) == [("(v2)", "0.5"), ("a,b", "1.0E-4")]
