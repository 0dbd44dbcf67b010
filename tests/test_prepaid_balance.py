"""The prepaid ledger over several runs, with late and repeated records."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subscriber_reports.jobs import prepaid_balance as pb
from subscriber_reports.sources.tables import USAGE_RECORDS
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_ledger_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(pb.prepaid_balance_job(spark, path), pb.PREPAID_BALANCE_SQL, path)


def test_late_records_correct_later_days(spark, tmp_path):
    lines = spark.createDataFrame([(1, "PREPAID"), (2, "PREPAID"), (3, "POSTPAID")], "subscriber_id long, segment string")
    target = str(tmp_path)

    def usage(*rows):
        given = spark.createDataFrame(rows, "record_id long, subscriber_id long, day int, charge double").withColumns({
            "event_time": F.make_date(F.lit(2024), F.lit(2), "day").cast("timestamp_ntz"), "loaded_at": F.lit("2024-03-01").cast("timestamp_ntz"),
            "source_file": F.lit("f")})
        return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in USAGE_RECORDS])

    def topups(*rows):
        return spark.createDataFrame(rows, "subscriber_id long, day int, amount double, status string").select(
            "subscriber_id", "amount", "status", F.make_date(F.lit(2024), F.lit(2), "day").cast("timestamp_ntz").alias("topup_time"))

    def balances():
        return {(r.subscriber_id, r.day.day): r.balance for r in pb.read_balances(spark, target).collect()}

    none = topups((1, 1, 0.0, "reversed"))
    pb.update_balances(usage((10, 1, 2, 1.5), (11, 1, 5, 2.0), (12, 2, 3, 1.0), (13, 3, 3, 9.0)),
                       topups((1, 1, 10.0, "ok"), (1, 2, 50.0, "pending")), lines, target, 0)
    first = {(1, 1): Decimal(10), (1, 2): Decimal("8.5"), (1, 5): Decimal("6.5"), (2, 3): Decimal(-1)}
    assert balances() == first
    # Record 10 comes again with another charge, which does not count; record 14 is late; line 2 has no news.
    late = usage((10, 1, 2, 7.0), (14, 1, 3, -0.25), (15, 1, 6, None))
    for _ in range(2):
        pb.update_balances(late, none, lines, target, 1)
        assert balances() == first | {(1, 3): Decimal("8.75"), (1, 5): Decimal("6.75"), (1, 6): Decimal("6.75")}
