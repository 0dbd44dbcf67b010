"""Active-subscriber reports against their SQL statements of the same result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_reports.plans import active_reports as ar
from tests.compare import assert_matches_sql, duckdb_frame

CASES = [
    (ar.active_subscribers_daily, ar.ACTIVE_SUBSCRIBERS_DAILY_SQL),
    (ar.active_subscribers_backfill, ar.ACTIVE_SUBSCRIBERS_BACKFILL_SQL),
    (ar.active_subscribers_by_region, ar.ACTIVE_SUBSCRIBERS_BY_REGION_SQL),
    (ar.active_subscribers_by_service, ar.ACTIVE_SUBSCRIBERS_BY_SERVICE_SQL),
    (ar.active_subscribers_by_cell_region, ar.ACTIVE_SUBSCRIBERS_BY_CELL_REGION_SQL),
    (ar.rolling_active_counts, ar.ROLLING_ACTIVE_COUNTS_SQL),
    (ar.monthly_stickiness_by_segment, ar.MONTHLY_STICKINESS_BY_SEGMENT_SQL),
    (ar.new_active_subscribers, ar.NEW_ACTIVE_SUBSCRIBERS_SQL),
    (ar.dormant_subscribers, ar.DORMANT_SUBSCRIBERS_SQL),
    (ar.reactivated_subscribers, ar.REACTIVATED_SUBSCRIBERS_SQL),
    (ar.account_active_lines, ar.ACCOUNT_ACTIVE_LINES_SQL),
    (ar.tariff_mix_of_active, ar.TARIFF_MIX_OF_ACTIVE_SQL),
    (ar.time_to_first_use, ar.TIME_TO_FIRST_USE_SQL),
    (ar.late_arrival_restatement, ar.LATE_ARRIVAL_RESTATEMENT_SQL),
    (ar.weekly_retention_cohorts, ar.WEEKLY_RETENTION_COHORTS_SQL),
    (ar.report_target_audit, ar.REPORT_TARGET_AUDIT_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, report, sql):
    assert_matches_sql(report(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, report, sql):
    assert_matches_sql(report(spark, odd_dir), sql, odd_dir)


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_backfill_days_equal_single_day_reports(spark, sf_dir):
    rows = ar.active_subscribers_backfill(spark, sf_dir, "2024-02-15", "2024-02-19", 3).collect()
    for day in ("2024-02-15", "2024-02-17", "2024-02-19"):
        single = ar.active_subscribers_daily(spark, sf_dir, day, 3).collect()
        part = [r for r in rows if r.report_date == dt.date.fromisoformat(day)]
        assert _rows(part) == _rows(single)


def test_counts_never_fall_as_lookback_grows(spark, sf_dir):
    totals = []
    for lookback in (1, 2, 5):
        df = ar.active_subscribers_backfill(spark, sf_dir, "2024-02-10", "2024-02-20", lookback)
        totals.append({r.report_date: r.n for r in df.groupBy("report_date").agg(
            F.sum("active_subscribers").alias("n")).collect()})
    for small, big in zip(totals, totals[1:]):
        assert all(big.get(d, 0) >= n for d, n in small.items())


def test_backfill_rejects_bad_arguments(spark, sf_dir):
    with pytest.raises(ValueError):
        ar.active_subscribers_backfill(spark, sf_dir, "2024-02-19", "2024-02-15", 1)
    with pytest.raises(ValueError):
        ar.active_subscribers_backfill(spark, sf_dir, "2024-02-15", "2024-02-19", 0)


def test_rolling_counts_laws(spark, sf_dir):
    rows = ar.rolling_active_counts(spark, sf_dir).collect()
    assert len(rows) == 60
    assert all(r.dau <= r.wau <= r.mau for r in rows)


def test_approx_active_within_bounds(spark, sf_dir):
    est = {(r.report_date, r.segment): r.active_estimate
           for r in ar.approx_active_subscribers(spark, sf_dir).collect()}
    exact = duckdb_frame("""
        SELECT CAST(u.event_time AS DATE) AS d, s.segment, COUNT(DISTINCT u.subscriber_id) AS n
        FROM usage_records u JOIN subscribers s ON s.subscriber_id = u.subscriber_id
        WHERE u.event_time IS NOT NULL GROUP BY 1, 2""", sf_dir)
    assert len(est) == len(exact)
    for d, seg, n in exact.itertuples(index=False, name=None):
        seg = None if seg is None or seg != seg else seg
        got = est[(d.date() if hasattr(d, "date") else d, seg)]
        assert abs(got - n) <= (2 if n < 40 else 0.05 * n)
