"""Usage reports against SQL statements of the same result, and bound checks."""

from __future__ import annotations

import math

import pytest

from subscriber_reports.plans import usage_reports as ur
from tests.compare import assert_matches_sql, duckdb_frame, spark_frame

CASES = [
    (ur.daily_revenue_by_service, ur.DAILY_REVENUE_BY_SERVICE_SQL),
    (ur.roaming_daily_report, ur.ROAMING_DAILY_REPORT_SQL),
    (ur.cell_hourly_load, ur.CELL_HOURLY_LOAD_SQL),
    (ur.top_cells_per_region, ur.TOP_CELLS_PER_REGION_SQL),
    (ur.top_subscribers_by_charge, ur.TOP_SUBSCRIBERS_BY_CHARGE_SQL),
    (ur.subscriber_monthly_usage, ur.SUBSCRIBER_MONTHLY_USAGE_SQL),
    (ur.monthly_arpu_by_segment, ur.MONTHLY_ARPU_BY_SEGMENT_SQL),
    (ur.data_allowance_overage, ur.DATA_ALLOWANCE_OVERAGE_SQL),
    (ur.hour_of_week_profile, ur.HOUR_OF_WEEK_PROFILE_SQL),
    (ur.hot_subscriber_share, ur.HOT_SUBSCRIBER_SHARE_SQL),
    (ur.load_lag_by_switch, ur.LOAD_LAG_BY_SWITCH_SQL),
    (ur.duplicate_delivery_report, ur.DUPLICATE_DELIVERY_REPORT_SQL),
    (ur.orphan_reference_report, ur.ORPHAN_REFERENCE_REPORT_SQL),
    (ur.msisdn_normalize, ur.MSISDN_NORMALIZE_SQL),
    (ur.in_network_call_pairs, ur.IN_NETWORK_CALL_PAIRS_SQL),
    (ur.usage_sessions, ur.USAGE_SESSIONS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, report, sql):
    assert_matches_sql(report(spark, sf_dir), sql, sf_dir, rel=1e-9)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, report, sql):
    assert_matches_sql(report(spark, odd_dir), sql, odd_dir, rel=1e-9)


def test_sessions_with_small_buckets_equal_plain_window(spark, sf_dir):
    """Bucketing is an execution detail: 5-minute buckets give the same sessions."""
    from pyspark.sql import functions as F

    from subscriber_reports.operators.sessions import sessionize
    rows = spark.createDataFrame(
        [(1, 1, "2024-02-01 00:00:00"), (1, 2, "2024-02-01 00:29:00"), (1, 3, "2024-02-01 00:59:00"),
         (1, 4, "2024-02-01 01:29:01"), (2, 5, "2024-02-01 23:50:00"), (2, 6, "2024-02-02 00:10:00"),
         (2, 7, "2024-02-02 00:10:00"), (3, 8, "2024-02-01 10:00:00")],
        "subscriber_id long, record_id long, t string").withColumn(
        "event_time", F.col("t").cast("timestamp_ntz"))
    for minutes in (5, 60, 1440):
        got = {(r.subscriber_id, r.record_id): r.session_no
               for r in sessionize(rows, 30, minutes).collect()}
        assert got == {(1, 1): 1, (1, 2): 1, (1, 3): 1, (1, 4): 2, (2, 5): 1, (2, 6): 1, (2, 7): 1,
                       (3, 8): 1}


def test_call_duration_quantiles_within_one_percent_rank(spark, sf_dir):
    exact = duckdb_frame("""
        SELECT DISTINCT u.record_id, s.segment, u.duration_s
        FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
        WHERE u.event_time IS NOT NULL AND LOWER(TRIM(u.service)) = 'voice' AND u.duration_s > 0""", sf_dir)
    got = spark_frame(ur.approx_call_duration_quantiles(spark, sf_dir))
    for row in got.itertuples(index=False):
        values = sorted(exact[exact.segment.isna()].duration_s if row.segment is None
                        else exact[exact.segment == row.segment].duration_s)
        n = len(values)
        assert row.n_calls == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitter_cells_cover_every_one_percent_cell(spark, sf_dir):
    counts = duckdb_frame("SELECT cell_id, COUNT(*) AS n FROM usage_records WHERE cell_id IS NOT NULL "
                          "GROUP BY 1", sf_dir)
    total = counts.n.sum()
    got = {r.cell_id: r.est_rows for r in ur.approx_heavy_hitter_cells(spark, sf_dir).collect()}
    must = set(counts[counts.n >= 0.01 * total].cell_id)
    never = set(counts[counts.n < 0.009 * total].cell_id)
    assert must <= set(got) and not (never & set(got))
    true = dict(zip(counts.cell_id, counts.n))
    assert all(abs(got[c] - true[c]) <= 0.001 * total for c in got)


def test_sample_is_reproducible_and_sized(spark, sf_dir):
    a = ur.usage_sample_audit(spark, sf_dir, seed=7)
    b = ur.usage_sample_audit(spark, sf_dir, seed=7)
    ids_a = sorted(r.record_id for r in a.collect())
    assert ids_a == sorted(r.record_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    records = duckdb_frame("SELECT COUNT(DISTINCT record_id) AS r FROM usage_records", sf_dir).r[0]
    assert abs(len(ids_a) - 0.01 * records) <= 4 * math.sqrt(0.0099 * records)
    other = sorted(r.record_id for r in ur.usage_sample_audit(spark, sf_dir, seed=8).collect())
    assert other != ids_a


def test_written_forms_of_one_number_normalise_alike(spark):
    from subscriber_reports.functions.usage import normalize_msisdn
    forms = ["+999 001 234-56-78", "(999) 0012345678", "009990012345678", "9990012345678", "", "anonymous",
             "5050", None]
    df = spark.createDataFrame([(f,) for f in forms], "n string")
    got = [r.x for r in df.select(normalize_msisdn("n").alias("x")).collect()]
    assert got == ["9990012345678"] * 4 + [None, None, "5050", None]
