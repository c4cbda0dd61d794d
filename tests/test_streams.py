"""Streaming jobs over small landing folders built by the tests.

Rows are landed file by file; the stream runs, stops, and is started again
with the same checkpoint after more files land.
"""

from __future__ import annotations

import datetime as dt
import os

from linkgraph.streaming import follow_streams as fs

T0 = dt.datetime(2026, 3, 1, 10, 0)
SCHEMA = "src bigint, dst bigint, followed_at timestamp, logged_at timestamp"


def land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_degrees_survive_a_restart(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    land(spark, landing, [(1, 2, at(0), at(1)), (1, 2, at(0), at(1)), (3, 2, at(5), at(6))])
    fs.stream_degrees(spark, landing, table, ckpt, "in")
    land(spark, landing, [(1, 2, at(50), at(51)), (4, 2, at(60), at(61)), (None, 2, at(1), at(2)), (4, 5, None, at(70))])
    fs.stream_degrees(spark, landing, table, ckpt, "in")
    fs.stream_degrees(spark, landing, table, ckpt, "in")
    got = sorted(tuple(r) for r in fs.read_degrees(spark, table, "in").collect())
    assert got == [(2, 3), (5, 1)]


def test_first_follows(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    land(spark, landing, [(1, 2, None, at(3)), (1, 2, at(5), at(9))])
    fs.stream_first_follows(spark, landing, table, ckpt)
    land(spark, landing, [(1, 2, at(1), at(20))])
    fs.stream_first_follows(spark, landing, table, ckpt)
    got = [tuple(r) for r in fs.read_first_follows(spark, table).collect()]
    assert got == [(1, 2, at(1), at(3), 3)]


def test_hourly_windows_close_and_count_once(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    rows = [
        (1, 9, at(5), at(6)),
        (1, 9, at(5), at(6)),  # an exact repeat counts once
        (2, 9, at(10), at(100)),
        (4, 8, None, at(30)),
    ]
    land(spark, landing, rows)
    fs.stream_hourly_follows(spark, landing, table, ckpt)
    assert fs.read_hourly_follows(spark, table).count() == 0  # the hour is still open
    # Arrives after 13:00: it closes the 10:00 hour and does not count in it.
    land(spark, landing, [(3, 8, at(20), at(60 * 3 + 30))])
    fs.stream_hourly_follows(spark, landing, table, ckpt)
    got = sorted(tuple(r) for r in fs.read_hourly_follows(spark, table).collect())
    assert got == [(T0, 2, 2)]


def test_bursts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    rows = [(k, 7, at(k % 50), at(k % 50 + 1)) for k in range(120)] + [(k, 8, at(k % 50), at(k % 50 + 1)) for k in range(99)]
    land(spark, landing, rows)
    land(spark, landing, [(1, 1, at(60 * 10), at(60 * 10 + 1))])
    fs.stream_follower_bursts(spark, landing, table, ckpt, threshold=100)
    fs.stream_follower_bursts(spark, landing, table, ckpt, threshold=100)
    assert [tuple(r) for r in fs.read_follower_bursts(spark, table).collect()] == [(7, T0, 120)]


def test_edge_ingest_restart(spark, scratch):
    landing, root, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    schema = "path string, line_no bigint, value string, uploaded_at timestamp"
    first = [("a", 1, "1 2", at(0)), ("a", 2, "x y", at(0)), ("a", 3, "", at(0))]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    fs.stream_edge_ingest(spark, landing, root, ckpt)
    resent = [(p, n, v, at(30)) for p, n, v, _ in first] + [("b", 1, "1 2", at(30)), ("b", 2, "3\t4 ", at(30))]
    spark.createDataFrame(resent, schema).coalesce(1).write.mode("append").parquet(landing)
    fs.stream_edge_ingest(spark, landing, root, ckpt)
    edges = sorted(tuple(r) for r in fs.read_ingested_edges(spark, root).collect())
    assert edges == [(1, 2, at(0)), (3, 4, at(30))]
    bad = sorted((r.path, r.line_no, r.reason) for r in fs.read_quarantine(spark, root).collect())
    assert bad == [("a", 2, "bad_number"), ("a", 3, "blank")]


def test_a_follow_time_in_the_future_closes_no_other_hour(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    year = 60 * 24 * 365
    land(spark, landing, [(1, 9, at(year), at(1))])
    fs.stream_hourly_follows(spark, landing, table, ckpt)
    land(spark, landing, [(1, 9, at(5), at(6)), (2, 9, at(7), at(8))])
    fs.stream_hourly_follows(spark, landing, table, ckpt)
    land(spark, landing, [(None, None, None, at(2 * year))])
    fs.stream_hourly_follows(spark, landing, table, ckpt, files_per_batch=5)
    got = sorted(tuple(r) for r in fs.read_hourly_follows(spark, table).collect())
    assert got == [(T0, 2, 2), (at(year), 1, 1)]


def test_the_end_of_the_input_closes_the_hours_still_open(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    land(spark, landing, [(1, 9, at(5), at(6)), (2, 9, at(65), at(66)), (2, 9, at(65), at(66))])
    fs.stream_hourly_follows(spark, landing, table, ckpt)
    land(spark, landing, [(3, 9, at(6), at(60 * 3 + 1))])  # too late for its hour, which it closes
    for _ in range(2):
        fs.stream_hourly_follows(spark, landing, table, ckpt, input_ended=True)
    got = sorted(tuple(r) for r in fs.read_hourly_follows(spark, table).collect())
    assert got == [(T0, 1, 1), (at(60), 1, 1)]


def test_a_batch_takes_all_files_that_landed_and_keeps_its_pairs_off_the_heap(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    for run in range(2):
        for k in range(5):
            land(spark, landing, [(k, 9, at(k), at(k)), (10 * run + k, 8, at(k), at(k))])
        fs.stream_degrees(spark, landing, table, ckpt, "in")
    assert len(fs.BatchTable(spark, table).stages.completed_stages("batch=")) == 2
    assert sorted(tuple(r) for r in fs.read_degrees(spark, table, "in").collect()) == [(8, 10), (9, 5)]
    with open(os.path.join(ckpt, "offsets", "0")) as progress:
        assert "RocksDBStateStoreProvider" in progress.read()


def test_an_hour_counts_rows_of_all_runs_before_it_closes(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    for rows in (
        [(1, 9, at(5), at(6)), (2, 9, at(65), at(66))],
        [(1, 9, at(5), at(6)), (3, 9, at(6), at(170))],
        [(4, 9, at(200), at(200))],  # closes the first hour
        [(5, 9, at(7), at(8)), (6, 9, at(300), at(300))],  # landed out of order: the first hour is written again
    ):
        land(spark, landing, rows)
        fs.stream_hourly_follows(spark, landing, table, ckpt)
    got = sorted(tuple(r) for r in fs.read_hourly_follows(spark, table).collect())
    assert got == [(T0, 3, 3), (at(60), 1, 1)]
