"""Stored tables stay correct under reruns; stopped jobs resume from complete stages."""

from __future__ import annotations

import datetime as dt
import glob
import os

from linkgraph.operators import tables as stored
from linkgraph.plans import batch_jobs
from linkgraph.sources.stages import MARKER, StageFolders

T0 = dt.datetime(2026, 3, 1)


def test_merge_appends_only_new_pairs(spark, scratch):
    path = os.path.join(scratch, "edges")
    rows = spark.createDataFrame(
        [(1, 2, T0), (1, 2, T0 + dt.timedelta(hours=1)), (None, 3, T0), (2, 3, T0)],
        "src bigint, dst bigint, seen_at timestamp",
    )
    stored.create_edge_table(rows, path)
    stored.create_edge_table(rows, path)
    candidates = spark.createDataFrame(
        [(1, 2, T0 + dt.timedelta(days=3)), (5, 6, T0 + dt.timedelta(days=2))],
        "src bigint, dst bigint, first_seen timestamp",
    )
    assert stored.merge_new_edges(spark, path, candidates) == 1
    assert stored.merge_new_edges(spark, path, candidates) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, 2, T0), (2, 3, T0), (5, 6, T0 + dt.timedelta(days=2))]


def test_upsert_is_idempotent_and_ordered_by_run(spark, scratch):
    path = os.path.join(scratch, "latest")
    runs = spark.createDataFrame(
        [("run-a", 5, 1, 0.1, T0), ("run-a", 5, 2, 0.2, T0), ("run-b", 3, 2, 0.3, T0)],
        "run_id string, round int, id bigint, rank double, saved_at timestamp",
    )
    first = stored.upsert_latest_ranks(spark, path, runs)
    second = stored.upsert_latest_ranks(spark, path, runs)
    a = sorted(tuple(r) for r in spark.read.parquet(first).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(second).collect())
    assert a == b == [(1, 0.1, "run-a", 5, T0), (2, 0.3, "run-b", 3, T0)]


def test_complete_rounds(spark):
    rows = [("r", 1, 1, 1.0), ("r", 1, 2, 1.0), ("r", 2, 1, 1.0), ("r", 2, 2, 1.0), ("r", 2, 2, 1.0),
            ("r", 3, 1, 1.0), ("r", 3, 3, 1.0), ("s", 1, 1, 1.0)]
    df = spark.createDataFrame([(*r, T0) for r in rows], "run_id string, round int, id bigint, rank double, saved_at timestamp")
    assert sorted(tuple(r) for r in stored.complete_rounds(df).collect()) == [("r", 2), ("s", 1)]


def test_partial_stage_is_ignored_and_redone(spark, scratch):
    edges = spark.createDataFrame([("1 2",), ("2 3",), ("3 1",)], "value string")
    ranks = spark.createDataFrame([("(1,0.5)",), ("(2,1.5)",), ("(3,0.7)",)], "value string")
    clean = batch_jobs.read_stage(spark, batch_jobs.neighborhood_job(spark, edges, ranks, os.path.join(scratch, "clean")))
    out = os.path.join(scratch, "stopped")
    batch_jobs.neighborhood_job(spark, edges, ranks, out, stop_after="join")
    # A stop in the middle of search1: part files without a completion marker.
    partial = os.path.join(out, "search1", "attempt-stopped")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.txt"), "w") as f:
        f.write('1,{"nid":1,"pr":9.9,"adj":[]}\n')
    join_before = StageFolders(spark, out).completed("join")
    final = batch_jobs.read_stage(spark, batch_jobs.neighborhood_job(spark, edges, ranks, out))
    assert StageFolders(spark, out).completed("join") == join_before
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in clean.collect())
    assert os.path.exists(os.path.join(partial, "part-00000.txt"))
    assert len(glob.glob(os.path.join(out, "search1", "*", MARKER))) == 1


def test_ranking_program_resumes_from_last_complete_round(spark, scratch):
    lines = spark.createDataFrame(
        [("1 2",), ("1 3",), ("2 3",), ("3 1",), ("3 4",), ("5 1",), ("6 5",), ("007 7",)], "value string"
    )
    clean = batch_jobs.read_rank_rows(spark, batch_jobs.rank_job(spark, lines, os.path.join(scratch, "clean")))
    out = os.path.join(scratch, "stopped")
    assert batch_jobs.rank_job(spark, lines, out, stop_after_round=2) is None
    rounds = StageFolders(spark, os.path.join(out, "rounds")).completed_stages("round=")
    assert sorted(rounds) == ["round=0001", "round=0002"]
    # A stop while round 3 was being written: part files but no completion marker.
    partial = os.path.join(out, "rounds", "round=0003", "attempt-stopped")
    os.makedirs(partial)
    open(os.path.join(partial, "part-00000.parquet"), "w").close()
    resumed = batch_jobs.read_rank_rows(spark, batch_jobs.rank_job(spark, lines, out))
    expected = {r.id: r.rank for r in clean.collect()}
    got = {r.id: r.rank for r in resumed.collect()}
    assert got.keys() == expected.keys() and "dummy" in got
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_a_half_written_edge_table_is_completed(spark, scratch):
    path = os.path.join(scratch, "edges")
    rows = spark.createDataFrame([(k, k + 1, T0) for k in range(3)], "src bigint, dst bigint, seen_at timestamp")
    stored.create_edge_table(rows.limit(1), path)
    os.rename(os.path.join(path, "_SUCCESS"), os.path.join(scratch, "moved-marker"))
    stored.create_edge_table(rows, path)
    assert sorted(r.src for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_upserts_give_the_same_table_in_any_order_and_after_a_crash(spark, scratch):
    path = os.path.join(scratch, "latest")
    schema = "run_id string, round int, id bigint, rank double, saved_at timestamp"
    run = {r: spark.createDataFrame([(r, 1, 1, rank, T0)], schema) for r, rank in (("a", 0.1), ("b", 0.2))}
    for name in ("a", "b"):
        stored.upsert_latest_ranks(spark, path, run[name])
    os.makedirs(os.path.join(path, "version=2", "attempt-stopped"))
    last = stored.upsert_latest_ranks(spark, path, run["a"])
    assert [r["rank"] for r in spark.read.parquet(last).collect()] == [0.2]
    assert stored.latest_version(spark, path).endswith(last.rsplit("/", 1)[1])


def test_other_settings_redo_a_stage(spark, scratch):
    from linkgraph.__main__ import main

    edges, out = os.path.join(scratch, "edges"), os.path.join(scratch, "out")
    spark.createDataFrame([("1 2",), ("2 3",), ("3 1",), ("3 2",)], "value string").write.text(edges)
    lines = lambda path: sorted(r.value for r in spark.read.text(path).collect())
    two = lines(main(["rank", edges, out, "--rounds", "2"]))
    ten = lines(main(["rank", edges, out, "--rounds", "10"]))
    assert two != ten == lines(main(["rank", edges, os.path.join(scratch, "fresh"), "--rounds", "10"]))
    assert lines(main(["rank", edges, out, "--rounds", "2"])) == two
    assert batch_jobs.read_stage(spark, main(["influence", edges, out, "--hops", "1"])).count() == 3


def test_a_finished_resume_appends_nothing(spark, scratch):
    from linkgraph.plans.maintenance import resume_ranking

    path = os.path.join(scratch, "checkpoints")
    # Id 9 has left the graph, and round 2 was saved in part only.
    saved = [("r", 1, 1, 1.0, T0), ("r", 1, 2, 0.5, T0), ("r", 1, 9, 0.1, T0), ("r", 2, 1, 99.0, T0)]
    schema = "run_id string, round int, id bigint, rank double, saved_at timestamp"
    spark.createDataFrame(saved, schema).write.parquet(path)
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "src bigint, dst bigint")
    ranks = lambda: sorted(tuple(r) for r in resume_ranking(spark, edges, path, "r", 3).collect())
    first = ranks()
    rows = spark.read.parquet(path).count()
    assert len(first) == 3 and rows == 4 + 2 * 3
    assert ranks() == first and spark.read.parquet(path).count() == rows


def test_other_input_in_the_same_output_folder_is_not_answered_with_old_results(spark, scratch):
    out, edges = os.path.join(scratch, "out"), {}
    for name, lines in (("a", ["1 2", "2 3", "3 1"]), ("b", ["1 2", "1 3", "3 2"])):
        edges[name] = os.path.join(scratch, name)
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(edges[name])
    rows = lambda path: sorted(tuple(r) for r in batch_jobs.read_stage(spark, path).collect())
    ranks = lambda path: sorted(tuple(r) for r in batch_jobs.read_rank_rows(spark, path).collect())
    fresh = {k: rows(batch_jobs.influence_job(spark, edges[k], os.path.join(scratch, f"fresh-{k}"))) for k in edges}
    assert fresh["a"] != fresh["b"]
    first = batch_jobs.influence_job(spark, edges["a"], out)
    # A stopped run over one input leaves rounds that a run over the other must not go on from.
    batch_jobs.rank_job(spark, edges["a"], out, iterations=7, stop_after_round=6)
    second = batch_jobs.influence_job(spark, edges["b"], out)
    assert rows(first) == fresh["a"] and rows(second) == fresh["b"]
    assert batch_jobs.influence_job(spark, edges["a"], out).endswith(first)
    seven = [batch_jobs.rank_job(spark, edges["b"], root, iterations=7) for root in (out, os.path.join(scratch, "seven"))]
    assert ranks(seven[0]) == ranks(seven[1])
    lines = {k: spark.read.text(path) for k, path in edges.items()}
    by_rows = {k: batch_jobs.rank_job(spark, lines[k], os.path.join(scratch, "rows")) for k in edges}
    assert by_rows["a"] != by_rows["b"]
    assert batch_jobs.rank_job(spark, lines["a"].repartition(3), os.path.join(scratch, "rows")).endswith(by_rows["a"])
