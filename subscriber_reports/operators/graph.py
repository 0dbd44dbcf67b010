"""Iterative graph algorithms as DataFrame plans.

Both algorithms keep one row per node and one row per edge, and each round
is a join of edges with node values followed by an aggregation per node
(combined map-side, so a hub's many edges reach the shuffle as one partial
value per task). The node table is checkpointed to the shared checkpoint
folder every round or two: that cuts the lineage, so the plan does not
grow with the number of rounds and a lost executor recomputes at most a
couple of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import shared_dir


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src"), F.col("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """``node, component``: the smallest node id of each connected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label. Labels only fall and always name a node of the same component,
    so when no label changes every node carries its component's minimum.
    The rounds go on until then, however many it takes.
    """
    shared_dir(edges.sparkSession)
    both = _undirected(edges).checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    round_no = 0
    while True:
        round_no += 1
        from_neighbours = (both.join(labels.withColumnRenamed("node", "src"), "src")
                           .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nbr")))
        hooked = (labels.join(from_neighbours, "node", "left")
                  .select("node", F.col("label").alias("old"),
                          F.least("label", F.coalesce("nbr", "label")).alias("label")))
        jumped = spread_lookup(hooked, labels.where("label < node").toDF("label", "next"), "label", "node").select(
            "node", "old", F.least("label", F.coalesce("next", "label")).alias("label"))
        if round_no % checkpoint_every == 0:
            jumped = jumped.checkpoint()
            if jumped.where(F.col("label") != F.col("old")).isEmpty():
                return jumped.select("node", F.col("label").alias("component"))
        labels = jumped.select("node", "label")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_rounds: int = 10_000) -> DataFrame:
    """``node, rank`` of weighted PageRank over directed edges ``src, dst, weight``.

    rank(v) = (1 - d) / N + d * (sum over in-edges of rank(u) * w(u, v) / out(u)
    + sum of ranks of nodes without out-edges / N). Rounds continue until
    the largest change of a rank is below ``tolerance``. Each round's ranks
    are checkpointed; one small aggregate over them gives both the largest
    change and the rank mass of nodes without out-edges for the next round.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = (e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    nodes = nodes.checkpoint()
    stats = nodes.agg(F.count(F.lit(1)), F.count_if(~F.col("has_out"))).first()
    n, n_dangling = stats[0], stats[1]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = n_dangling / n
    for _ in range(max_rounds):
        flow = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = (ranks.join(flow, "node", "left")
                 .select("node", "has_out",
                         (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                         F.col("rank").alias("prev"))
                 .checkpoint())
        change, dangling = ranks.agg(F.max(F.abs(F.col("rank") - F.col("prev"))),
                                     F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))),
                                                F.lit(0.0))).first()
        ranks = ranks.drop("prev")
        if change < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")
