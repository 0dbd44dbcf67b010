"""Lines used at places too far apart to travel between: a sign of a cloned SIM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.operators.activity import dedupe_records, first_delivery_sql, valid_usage
from subscriber_reports.operators.sequence import ordered_sequence
from subscriber_reports.sources.tables import USAGE_RECORDS, read_table

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over ground between two points in degrees, on a sphere (haversine formula)."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def impossible_travel(usage: DataFrame, subscribers: DataFrame, cell_sites: DataFrame, min_km: float = 50,
                      max_km_per_hour: float = 900) -> DataFrame:
    """``record_id, previous_record_id, subscriber_id, distance_km, gap_s`` of records too far from the one before.

    Records are first deliveries of known lines at known cells, in the order
    of their time and id. A line's records are numbered in time buckets, so a
    very busy line is spread over tasks.
    """
    valid = valid_usage(usage)
    unknown = (valid.select("subscriber_id").distinct()
               .join(subscribers.select("subscriber_id"), "subscriber_id", "left_anti"))
    records = dedupe_records(valid.join(unknown, "subscriber_id", "left_anti"), USAGE_RECORDS.fieldNames())
    placed = records.select("record_id", "subscriber_id", "event_time", "cell_id").join(
        cell_sites.select("cell_id", "latitude", "longitude"), "cell_id")
    moves = ordered_sequence(placed, "subscriber_id", "event_time", "record_id",
                             lag_columns=["record_id", "event_time", "latitude", "longitude"])
    km = great_circle_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("prev_event_time"), F.col("event_time")) / 1e6
    return (moves.where("prev_record_id is not null")
            .select("record_id", F.col("prev_record_id").alias("previous_record_id"), "subscriber_id",
                    km.alias("distance_km"), seconds.alias("gap_s"))
            .where((F.col("distance_km") > min_km) & (F.col("distance_km") > F.col("gap_s") * max_km_per_hour / 3600)))


def impossible_travel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Usage records of ``folder`` over 50 km from the line's record before, and faster than 900 km/h."""
    return impossible_travel(*(read_table(spark, folder, t) for t in ("usage_records", "subscribers", "cell_sites")))


_KNOWN = "event_time IS NOT NULL AND subscriber_id IN (SELECT subscriber_id FROM subscribers)"

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH r AS ({first_delivery_sql(_KNOWN, USAGE_RECORDS.fieldNames()[1:])}),
p AS (SELECT r.record_id, r.subscriber_id, r.event_time, radians(c.latitude) AS lat, radians(c.longitude) AS lon
      FROM r JOIN cell_sites c ON c.cell_id = r.cell_id),
m AS (SELECT record_id, subscriber_id, lat, lon, event_time, LAG(record_id) OVER w AS previous_record_id, LAG(lat) OVER w AS lat0,
             LAG(lon) OVER w AS lon0, LAG(event_time) OVER w AS t0
      FROM p WINDOW w AS (PARTITION BY subscriber_id ORDER BY event_time, record_id)),
d AS (SELECT record_id, previous_record_id, subscriber_id, 2 * 6371 * asin(least(1, sqrt(
               pow(sin((lat - lat0) / 2), 2) + cos(lat0) * cos(lat) * pow(sin((lon - lon0) / 2), 2)))) AS distance_km,
             date_diff('microsecond', t0, event_time) / 1e6 AS gap_s
      FROM m WHERE previous_record_id IS NOT NULL)
SELECT * FROM d WHERE distance_km > 50 AND distance_km > gap_s * 900 / 3600
"""
