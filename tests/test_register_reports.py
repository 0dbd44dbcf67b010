"""Register, change-feed, top-up and date-text reports."""

from __future__ import annotations

import datetime as dt

import pytest

from subscriber_reports.functions.dates import parse_report_date, parse_report_date_strict
from subscriber_reports.plans import register_reports as rr
from tests.compare import assert_matches_sql

CASES = [
    (rr.parse_report_date, rr.PARSE_REPORT_DATE_SQL),
    (rr.parse_report_date_strict, rr.PARSE_REPORT_DATE_STRICT_SQL),
    (rr.subscriber_date_update, rr.SUBSCRIBER_DATE_UPDATE_SQL),
    (rr.status_log_clean_history, rr.STATUS_LOG_CLEAN_HISTORY_SQL),
    (rr.status_history_intervals, rr.STATUS_HISTORY_INTERVALS_SQL),
    (rr.subscriber_base_on_date, rr.SUBSCRIBER_BASE_ON_DATE_SQL),
    (rr.subscriber_status_merge, rr.SUBSCRIBER_STATUS_MERGE_SQL),
    (rr.topup_daily_summary, rr.TOPUP_DAILY_SUMMARY_SQL),
    (rr.days_since_last_topup, rr.DAYS_SINCE_LAST_TOPUP_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, report, sql):
    assert_matches_sql(report(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, report, sql):
    assert_matches_sql(report(spark, odd_dir), sql, odd_dir)


DATE_CASES = [
    # text, lenient, strict
    ("15.02.2016", "2016-02-15", "2016-02-15"),
    ("29.02.2016", "2016-02-29", "2016-02-29"),
    ("1.2.2016", "2016-02-01", None),
    ("31.02.2016", "2016-03-02", None),
    ("00.03.2016", "2016-02-29", None),
    ("15.13.2016", "2017-01-15", None),
    ("15.02.2016 x", "2016-02-15", None),
    ("15. 02.2016", "2016-02-15", None),
    ("\t 15.02.2016", "2016-02-15", None),
    ("15.02.16", None, None),
    ("15.02.20161", None, None),
    ("-1.02.2016", None, None),
    ("2016-02-15", None, None),
    ("", None, None),
    (None, None, None),
    ("99.99.2024", "2032-06-07", None),
]


def test_date_texts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(DATE_CASES)], "i int, t string")
    got = {r.i: (r.lenient, r.strict) for r in df.select(
        "i", parse_report_date("t").alias("lenient"), parse_report_date_strict("t").alias("strict")).collect()}
    for i, (_, lenient, strict) in enumerate(DATE_CASES):
        want = (lenient and dt.date.fromisoformat(lenient), strict and dt.date.fromisoformat(strict))
        assert got[i] == want, DATE_CASES[i]
