"""Stored day sets: every look-back from them, and what a further delivery changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_reports.jobs import day_sets as ds
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_lookbacks_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(ds.active_day_sets_job(spark, path), ds.ACTIVE_DAY_SETS_SQL, path)


def _usage(spark, *rows):
    return spark.createDataFrame(rows, "subscriber_id long, t string").select(
        "subscriber_id", F.col("t").cast("timestamp_ntz").alias("event_time"))


def test_a_late_delivery_changes_its_own_days_and_can_run_again(spark, tmp_path):
    lines = spark.createDataFrame([(1, "A"), (2, "A"), (40_000, "A"), (5, None)], "subscriber_id long, segment string")
    target = str(tmp_path)
    ds.add_delivery(_usage(spark, (1, "2024-02-01 10:00:00"), (5, "2024-02-01 10:00:00"), (1, "2024-02-02 10:00:00"),
                           (7, "2024-02-02 10:00:00")), lines, target, 0)
    before = {(r.activity_date, r.segment, r.bucket): bytes(r.bits) for r in ds.read_day_sets(spark, target).collect()}
    late = _usage(spark, (40_000, "2024-02-01 23:59:59"), (1, "2024-02-01 11:00:00"), (2, "2024-02-01 11:00:00"))
    for _ in range(2):
        ds.add_delivery(late, lines, target, 1)
        sets = ds.read_day_sets(spark, target)
        after = {(r.activity_date, r.segment, r.bucket): bytes(r.bits) for r in sets.collect()}
        assert sets.count() == len(after)
        changed = {key for key in after if after[key] != before.get(key)}
        assert {day for day, _, _ in changed} == {dt.date(2024, 2, 1)} and set(before) <= set(after)
        got = {tuple(r) for r in ds.lookback_counts(sets, "2024-02-01", "2024-02-03", 2).collect()}
        assert got == {(dt.date(2024, 2, 1), n, s, c) for n in (1, 2) for s, c in (("A", 3), (None, 1))} | {
            (dt.date(2024, 2, 2), 1, "A", 1), (dt.date(2024, 2, 2), 2, "A", 3), (dt.date(2024, 2, 2), 2, None, 1),
            (dt.date(2024, 2, 3), 2, "A", 1)}


def test_sets_stay_dealt_over_all_partitions(spark):
    # Bitmaps of 4 kB that shrink to almost nothing in the shuffle.
    ids = range(0, 2_000_000, 32_768)
    lines = spark.createDataFrame([(i, "AB"[i // 32_768 % 2]) for i in ids], "subscriber_id long, segment string")
    usage = _usage(spark, *[(i, f"2024-02-{1 + i // 32_768 % 9:02} 10:00:00") for i in ids])
    assert ds.day_sets(usage, lines).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
