"""Key ranges of equal size, whatever the spread of the keys."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from subscriber_reports.operators.sequence import numbered

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_numbering_follows_the_order(spark):
    rows = spark.range(500).select((F.col("id") * 37 % 101).alias("a"), "id").repartition(9)
    got = sorted((r.place, r.a, r.id) for r in numbered(rows, [F.desc("a"), F.col("id")], "place").collect())
    expected = sorted(((k * 37 % 101, k) for k in range(500)), key=lambda row: (-row[0], row[1]))
    assert got == [(place, *row) for place, row in enumerate(expected, 1)]
