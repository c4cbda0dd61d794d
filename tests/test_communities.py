"""Components, distances, triangles, audiences and weekly ranks on graphs built here."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from linkgraph.operators.ranking import page_rank
from linkgraph.plans.maintenance import update_rank_history

EDGES = "src bigint, dst bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_weekly_ranks_are_kept_once_and_redone_for_a_week_that_grew(spark, scratch):
    path = os.path.join(scratch, "history")
    monday = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    schema = f"{EDGES}, seen_at timestamp"
    log = [(1, 2, monday), (2, 3, monday + dt.timedelta(days=6, hours=23)), (3, 1, monday + dt.timedelta(days=14))]
    first = update_rank_history(spark.createDataFrame(log, schema), path)
    kept = rows(first)
    assert Counter(r[0] for r in kept) == {monday.date(): 3, monday.date() + dt.timedelta(days=14): 3}
    again = update_rank_history(spark.createDataFrame(log, schema), path)
    assert sorted(again.inputFiles()) == sorted(first.inputFiles())

    log.append((4, 1, monday + dt.timedelta(days=15)))
    grown = update_rank_history(spark.createDataFrame(log, schema), path)
    last = {r.id: r for r in grown.where(F.col("week_start") == (monday + dt.timedelta(days=14)).date()).collect()}
    now = {r.id: r.rank for r in page_rank(spark.createDataFrame([r[:2] for r in log], EDGES), 5).collect()}
    assert {k: r.rank for k, r in last.items()} == pytest.approx(now)
    before = {r[1]: r[2] for r in kept if r[0] == monday.date()}
    assert {k: r.previous_rank for k, r in last.items()} == {**before, 4: None}
