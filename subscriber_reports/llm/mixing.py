"""Sampling of sources to target weights.

Every source gets a share of the mix in proportion to its weight, but never
more than a number of passes over its own text. What a capped source cannot
take is shared out among the others by weight, until no source is above its
cap (water-filling). A source's target is then met by whole passes over all
its documents and one partial pass. That pass first decides on documents that
are large against it, then takes the others in a seeded random order.

Documents are reduced to one small row each before anything is shuffled,
and the order within a source is worked out from sums over ranges of the
random numbers, so a source with most of the documents spreads over tasks
like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import shared_dir

#: A plan of at most so many sources (up to about 1 kB each) is broadcast.
BROADCAST_SOURCES = 20_000
#: Documents with more than this share of a partial pass are decided on one by one.
LARGE = 0.01


def word_count(text: Column) -> Column:
    """Words of a text separated by blanks, tabs and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A string that orders sources by code point, NULL last, and is never NULL itself."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows with the plan of their source, without dealing rows out by source."""
    if plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(plan), "key", "left")
    return spread_lookup(rows, plan, "key", "draw")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``key, available, weight``: shares of ``total`` by weight, capped at ``max_epochs``.

    Each round clamps the sources above their cap and raises the level of
    the others by the excess; it ends when no further source is above.
    Sources without a positive weight get 0.
    """
    cap, weight = F.col("available") * F.lit(float(max_epochs)), F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0))
    level, clamped = 0.0, -1
    while True:
        above = weight * F.lit(level) > cap
        free, used, now = sources.agg(F.sum(F.when(~above, weight)), F.sum(F.when(above, cap)), F.count_if(above)).first()
        if now == clamped or not free:
            break
        clamped, level = now, max(total - (used or 0.0), 0.0) / free
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)).cast("double"))


def _lot(draw: Column, use: int) -> Column:
    """A number from 0 to 1 that goes with a draw, another one for each use."""
    return F.pmod(F.xxhash64(draw, F.lit(use)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _choose_large() -> Column:
    """``missing, left, pooled, chosen``: which of the ``large`` documents a partial pass takes, longest first.

    Each has the chance of any other word of the source. It is left out if
    it does not fit, and taken if the rest could not meet the target.
    """
    def state(missing: Column, left: Column, pooled: Column, chosen: Column) -> Column:
        return F.struct(missing.cast("double").alias("missing"), left.cast("double").alias("left"),
                        pooled.cast("double").alias("pooled"), chosen.cast("array<bigint>").alias("chosen"))

    def decide(at: Column, doc: Column) -> Column:
        needed = at["left"] - doc["size"] < at["missing"]
        take = (doc["size"] <= at["missing"]) & (needed | (_lot(doc["draw"], 2) * at["pooled"] < at["missing"]))
        return state(at["missing"] - F.when(take, doc["size"]).otherwise(0), at["left"] - doc["size"],
                     at["pooled"] - doc["size"], F.when(take, F.concat(at["chosen"], F.array(doc["draw"]))).otherwise(at["chosen"]))

    words = F.coalesce("large_words", F.lit(0))
    start = state(F.col("rest"), words + F.col("small"), words + F.col("small") * F.col("pool"), F.array())
    return F.when(F.col("large").isNull(), start).otherwise(F.aggregate("large", start, decide))


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often each document is taken, from ``key, size, draw`` and ``key, available, target``.

    Adds ``passes`` (whole repetitions) and what the partial pass of
    ``rest`` words takes: ``chosen`` (the draws of large documents), ``cut``
    (other documents with a smaller ``draw``) and ``extra`` (the draw of one
    further document, the one that best fills what is still missing).
    """
    passes = F.when(F.col("available") > 0, F.floor(F.col("target") / F.col("available"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("available")).checkpoint()
    is_large = F.col("size") > F.col("rest") * LARGE
    sums = with_plan(sized, targets.select("key", "rest")).groupBy("key").agg(
        F.coalesce(F.sum(F.when(~is_large, F.col("size"))), F.lit(0)).alias("small"),
        F.sum(F.when(F.col("size") <= F.col("rest"), F.col("size"))).alias("fitting"))
    # Large documents worth about thirty partial passes are a wide enough choice, and few enough for one list.
    pool = F.when(F.col("fitting") > 0, F.least(F.lit(1.0), 30 * F.col("rest") / F.col("fitting"))).otherwise(1.0)
    targets = targets.join(sums, "key").withColumn("pool", pool).checkpoint()
    large = (with_plan(sized, targets.select("key", "rest", "pool"))
             .where(is_large & (F.col("size") <= F.col("rest")) & (_lot(F.col("draw"), 1) < F.col("pool")))
             .groupBy("key", "draw").agg(F.sum("size").alias("size")).groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("size", "draw")), False).alias("large"), F.sum("size").alias("large_words")))
    targets = (targets.join(large, "key", "left").withColumn("state", _choose_large())
               .select("key", "available", "target", "passes", "rest", "small", "state.chosen", "state.missing").checkpoint())

    others = with_plan(sized, targets.select("key", "rest")).where(~is_large).select("key", "size", "draw")
    bucket = F.shiftright("draw", 52)
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    reached = (others.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
               .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
               .join(targets.select("key", "missing"), "key")
               .where("missing > 0 and before <= missing and before + words > missing").select("key", "bucket", "before", "missing"))
    so_far = F.col("before") + F.sum("size").over(
        Window.partitionBy("key").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = (others.withColumn("bucket", bucket).join(reached, ["key", "bucket"]).withColumn("so_far", so_far)
            .groupBy("key").agg(F.min(F.when(F.col("so_far") > F.col("missing"), F.col("draw"))).alias("cut"),
                                F.max(F.greatest("before", F.when(F.col("so_far") <= F.col("missing"),
                                                                  F.col("so_far")))).alias("taken")))
    # Without a cut, the other documents are all needed, or none is.
    all_needed = F.col("cut").isNull() & (F.col("missing") > 0)
    plan = (targets.join(cuts, "key", "left")
            .withColumn("missing", F.col("missing") - F.when(all_needed, F.col("small")).otherwise(F.coalesce("taken", F.lit(0))))
            .withColumn("cut", F.when(all_needed, F.lit((1 << 63) - 1)).otherwise(F.col("cut"))).checkpoint())
    off = F.abs(F.col("size") - F.col("missing"))
    fillers = (with_plan(sized, plan.select("key", "rest", "chosen", "cut", "missing")).where(~_in_partial_pass())
               .where(off < F.col("missing")).groupBy("key").agg(F.min(F.struct(off, "draw"))["draw"].alias("extra")))
    return plan.join(fillers, "key", "left").select(
        "key", "available", "target", "passes", "rest", "chosen", "cut", "extra").checkpoint()


def _in_partial_pass() -> Column:
    taken = F.when(F.col("size") > F.col("rest") * LARGE, F.array_contains("chosen", F.col("draw"))).otherwise(
        F.col("draw") < F.col("cut"))
    return F.coalesce(taken, F.lit(False))


def copies() -> Column:
    """How often the mix takes a row that has its ``size``, its ``draw`` and its source's plan."""
    once_more = _in_partial_pass() | F.col("draw").eqNullSafe(F.col("extra"))
    return F.col("passes") + F.when(once_more, 1).otherwise(0)


def plan_mix(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int,
             source_col: str, text_col: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """One row ``id, key, size, draw`` per document, and the sampling plan per source."""
    shared_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), _source_key(F.col(source_col)).alias("key"),
                        word_count(F.col(text_col)).alias("size"), draw(seed, id_col, text_col)).checkpoint()
    sources = sized.groupBy("key").agg(F.sum("size").alias("available"))
    place = F.row_number().over(Window.orderBy("key")) - 1
    by_place = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", by_place.cast("double")).checkpoint()
    total = share * (sources.agg(F.sum("available")).first()[0] or 0)
    return sized, sampling_plan(sized, fill_targets(sources, total, max_epochs))


def draw(seed: int, id_col: str, text_col: str) -> Column:
    """A document's random number: the same in every run with the same seed."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
               seed: int = 0, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``<id_col>, size, source_size, target, taken``: what the mix takes of each row of ``docs``.

    ``weights`` go to the sources in order of their names (by code point,
    NULL last) and repeat. The mix aims at ``share`` times all words and
    takes no document more than ``max_epochs`` times. A NULL text has no
    words. Rows equal in id and text are taken alike. Other columns are not
    read.
    """
    sized, plan = plan_mix(docs, weights, share, max_epochs, seed, source_col, text_col, id_col)
    return with_plan(sized, plan).select(F.col("id").alias(id_col), "size", F.col("available").alias("source_size"),
                                         "target", (copies() * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
                seed: int = 0, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_report`` takes it. Columns stay as they are."""
    _, plan = plan_mix(docs, weights, share, max_epochs, seed, source_col, text_col, id_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(_source_key(F.col(source_col)).alias("key"), draw(seed, id_col, text_col),
                       word_count(F.col(text_col)).alias("size"), row)
    taken = with_plan(rows, plan).withColumn("copies", copies()).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed by source: weights 3, 1, 2 repeating, 1.5 times all words, two passes at most."""
    return mix_report(spark.read.parquet(f"{folder}/documents.parquet"))
