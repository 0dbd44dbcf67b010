"""Silence alerts: raised once, withdrawn by late records, kept over a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from subscriber_reports.sources.tables import USAGE_RECORDS
from subscriber_reports.streaming import silence
from subscriber_reports.streaming.jobs import read_feed


def _day(n: int) -> dt.date:
    return dt.date(2024, 2, n)


def test_alerts_follow_the_stream(spark, tmp_path):
    landing, checkpoint, sink = (f"{tmp_path}/{name}" for name in ("landing", "checkpoint", "sink"))
    lines = spark.createDataFrame([(1,), (2,)], "subscriber_id long")

    def deliver(chunk: int, *rows: tuple[int | None, int]) -> set[tuple]:
        given = spark.createDataFrame([(i, f"2024-02-{d:02d} 12:00:00") for i, d in rows], "subscriber_id long, t string")
        columns = [F.col("subscriber_id") if f.name == "subscriber_id" else F.col("t").cast(f.dataType).alias(f.name)
                   if f.name == "event_time" else F.lit(None).cast(f.dataType).alias(f.name) for f in USAGE_RECORDS]
        given.select(*columns).coalesce(1).write.parquet(f"{landing}/{chunk}")
        for _ in range(2):
            silence.stream_line_days(read_feed(spark, f"{landing}/*", USAGE_RECORDS), lines, checkpoint, sink)
        alerts = silence.read_silence_alerts(spark, sink).collect()
        assert len(alerts) == len({(r.subscriber_id, r.last_active_day) for r in alerts})
        return {tuple(r) for r in alerts}

    # The seventh silent day of line 1 has not come yet; a line that is not in the register moves no clock.
    assert deliver(1, (1, 1), (2, 7), (99, 20), (None, 20)) == set()
    assert deliver(2, (2, 8)) == {(1, _day(1), _day(8), None)}
    assert deliver(3, (1, 9), (2, 16)) == {(1, _day(1), _day(8), _day(9)), (2, _day(8), _day(15), _day(16)),
                                           (1, _day(9), _day(16), None)}
    # A record that arrives late shows that line 1 was not silent.
    assert deliver(4, (1, 5)) == {(2, _day(8), _day(15), _day(16)), (1, _day(9), _day(16), None)}
