"""Line readers and reports over stored text lines match their reference SQL."""

from __future__ import annotations

import os

import pytest

from linkgraph.plans import file_queries as fq
from tests.conftest import assert_matches_sql

CASES = [
    (fq.edge_lines_as_strings, fq.READ_EDGES_STRING_SQL),
    (fq.edge_lines_as_integers, fq.READ_EDGES_LONG_SQL),
    (fq.rank_lines_read, fq.READ_RANKS_SQL),
    (fq.node_lines_read, fq.READ_NODES_SQL),
    (fq.mixed_records, fq.READ_MIXED_RECORDS_SQL),
    (fq.upload_line_checks, fq.VALIDATE_EDGE_LINES_SQL),
    (fq.rank_file_counts, fq.RANK_FILE_AUDIT_SQL),
    (fq.node_file_findings, fq.NODE_FILE_AUDIT_SQL),
    (fq.attach_rank_file, fq.ATTACH_RANKS_SQL),
    (fq.stored_node_offers, fq.NEIGHBOR_OFFERS_SQL),
    (fq.stored_nodes_one_hop, fq.TOP_NEIGHBOR_1HOP_SQL),
    (fq.rank_file_roundtrip, fq.RANK_FILE_ROUNDTRIP_SQL),
    (fq.node_file_roundtrip, fq.NODE_FILE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_report_matches_sql(spark, data_root, scale, report, sql):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(report(spark, tables), tables, sql, rel=0.0, abs_=0.0)
