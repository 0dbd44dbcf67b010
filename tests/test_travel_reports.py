"""Alerts for lines that move faster than anything could."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subscriber_reports.plans import travel_reports as tr
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_alerts_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(tr.impossible_travel_alerts(spark, path), tr.IMPOSSIBLE_TRAVEL_SQL, path, rel=1e-6)


def test_known_distances(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (52.52, 13.405, 48.8566, 2.3522), (10.0, 20.0, 10.0, 20.0)],
                                   "a double, b double, c double, d double")
    km = [r[0] for r in points.select(tr.great_circle_km(*map(F.col, "abcd"))).collect()]
    assert km == pytest.approx([20015.087, 877.46, 0], abs=0.05)
