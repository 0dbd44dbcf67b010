"""Communities and influence in the in-network call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.operators.graph import connected_components, pagerank
from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.plans.usage_reports import call_pairs
from subscriber_reports.sources.tables import read_table


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    pairs = call_pairs(read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers"))
    return pairs.where(F.col("caller_id") != F.col("callee_id"))


def call_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers grouped into connected communities of who calls or messages whom."""
    edges = _pairs(spark, folder).select(F.col("caller_id").alias("src"), F.col("callee_id").alias("dst"))
    comps = connected_components(edges)
    # Sizes come from a partially aggregated count, not a window: one
    # component can hold most subscribers, and a window would put all of
    # them in one task.
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return spread_lookup(comps, sizes, "component", "node").select(
        F.col("node").alias("subscriber_id"), F.col("component").alias("component_id"), "component_size")


def call_graph_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers ranked by weighted PageRank over calls and messages."""
    edges = _pairs(spark, folder).select(F.col("caller_id").alias("src"), F.col("callee_id").alias("dst"),
                                         (F.col("n_calls") + F.col("n_messages")).alias("weight"))
    return pagerank(edges).select(F.col("node").alias("subscriber_id"), "rank")
