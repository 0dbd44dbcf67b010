"""Monthly statements and nightly publication: results, and what a repeated run leaves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_reports.jobs import publication_jobs as pj
from subscriber_reports.jobs import statement_jobs as sj
from subscriber_reports.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_statements_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(sj.account_monthly_statement_job(spark, path), sj.ACCOUNT_MONTHLY_STATEMENT_SQL, path)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_published_versions_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(pj.nightly_report_versions_job(spark, path), pj.NIGHTLY_REPORT_VERSIONS_SQL, path)


def test_writing_a_month_again_replaces_only_that_month(spark, sf_dir, tmp_path):
    usage, lines, plans = (read_table(spark, sf_dir, t) for t in ("usage_records", "subscribers", "tariff_plans"))
    months = ["2024-02-01", "2024-03-01"]
    sj.write_statements(usage, lines, plans, str(tmp_path), months)
    before = {(r.account_id, r.month): r.total for r in sj.read_statements(spark, str(tmp_path), months).collect()}
    sj.write_statements(usage.where("false"), lines, plans.withColumn("monthly_fee", F.lit(1.0)), str(tmp_path), months[1:])
    after = sj.read_statements(spark, str(tmp_path), months).collect()
    february, march = ([r for r in after if r.month == dt.date(2024, m, 1)] for m in (2, 3))
    assert {(r.account_id, r.month): r.total for r in february} == {k: v for k, v in before.items() if k[1].month == 2}
    # Lines without a plan have no fee.
    assert march and all(r.usage_charge == 0 and r.total == r.fees <= r.n_lines for r in march)


def test_repeated_nights_publish_nothing_and_late_usage_adds_a_version(spark, tmp_path):
    lines = spark.createDataFrame([(1, None), (2, None), (3, "A")], "subscriber_id long, segment string")

    def usage(*rows):
        return spark.createDataFrame(rows, "subscriber_id long, e string, l string").select(
            "subscriber_id", F.col("e").cast("timestamp_ntz").alias("event_time"),
            F.col("l").cast("timestamp_ntz").alias("loaded_at"))

    first = [(1, "2024-01-01 10:00:00", "2024-01-02 01:00:00"), (3, "2024-01-01 10:00:00", "2024-01-02 01:00:00")]
    target = str(tmp_path / "published")
    pj.publish_nights(usage(*first), lines, target)
    pj.publish_nights(usage(*first), lines, target)
    # A repeat of a known subscriber changes no count; a second subscriber does.
    late = [(3, "2024-01-01 11:00:00", "2024-01-05 01:00:00"), (2, "2024-01-01 12:00:00", "2024-01-06 23:59:59")]
    pj.publish_nights(usage(*first, *late), lines, target)
    got = sorted(((r.segment or "", r.version, r.published_on.day, r.active_subscribers)
                  for r in pj.read_published(spark, target).collect()))
    assert got == [("", 1, 2, 1), ("", 2, 6, 2), ("A", 1, 2, 1)]
