"""Joins with keys that many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, parts: int = 16,
                  broadcast_rows: int = 0) -> DataFrame:
    """Left join of ``rows`` with a ``lookup`` that has one row per ``key``, for keys that many rows share.

    Rows of one key are dealt over ``parts`` tasks by the hash of
    ``spread_by``, and each lookup row is sent to all of them. Meant for a
    lookup much smaller than ``rows``.

    With ``broadcast_rows``, a lookup of at most so many rows is sent to every
    executor instead, and ``rows`` stay where they are. Spark cannot tell the
    size of a computed lookup before it has shuffled ``rows``, so the lookup is
    counted first; set it aside (checkpoint) before.
    """
    if broadcast_rows and lookup.count() <= broadcast_rows:
        return rows.join(F.broadcast(lookup), key, "left")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    sent = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(sent, [key, "_part"], "left").drop("_part")
