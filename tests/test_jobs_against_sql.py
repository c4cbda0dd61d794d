"""Batch programs and table jobs return the rows their reference SQL computes."""

from __future__ import annotations

import os

import pytest

from linkgraph.plans import file_queries as fq
from linkgraph.plans import maintenance as mt
from tests.conftest import assert_matches_sql

CASES = [
    (fq.adjacency_job_output, fq.ADJACENCY_JOB_SQL, 0.0),
    (fq.join_job_output, fq.JOIN_JOB_SQL, 0.0),
    (fq.search_job_output, fq.SEARCH_JOB_SQL, 0.0),
    (fq.neighborhood_job_output, fq.NEIGHBORHOOD_JOB_SQL, 0.0),
    (fq.neighborhood_job_resumed, fq.NEIGHBORHOOD_JOB_SQL, 0.0),
    (fq.rank_job_output, fq.RANK_JOB_SQL, 1e-9),
    (fq.rank_job_resumed, fq.RANK_JOB_SQL, 1e-9),
    (fq.influence_job_output, fq.INFLUENCE_JOB_SQL, 1e-9),
    (mt.ingest_upload_table, mt.EDGE_TABLE_INGEST_SQL, 0.0),
    (mt.merged_edge_table, mt.EDGE_TABLE_MERGE_SQL, 0.0),
    (mt.rank_merged_edges, mt.RANK_AFTER_MERGE_SQL, 1e-9),
    (mt.latest_rank_table, mt.RANK_TABLE_UPSERT_SQL, 0.0),
    (mt.resumed_run_ranks, mt.PAGE_RANK_RESTART_SQL, 1e-9),
    (mt.run_rank_diff, mt.RANK_RUN_DIFF_SQL, 0.0),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql, tol):
    tables = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, tables), tables, sql, rel=tol, abs_=tol)
