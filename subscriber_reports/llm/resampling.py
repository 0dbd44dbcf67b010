"""Drawing the documents that resemble a target corpus.

Texts are taken as bags of short word runs, hashed into a fixed number of
buckets. Comparing how often the corpus and the target use each bucket gives
an array of gains; a document's weight is its mean gain. Adding Gumbel noise
to the weights and taking the highest scores draws without replacement in
proportion to the exponentiated weights.

The lowest score that is still drawn is found by selection, not by sorting
all documents: every block of rows names the median of what it has left, the
median of these weighted by the blocks' remaining sizes splits the rest, and
at least a quarter of it is discarded each time. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.llm.decontamination import normalised_words
from subscriber_reports.operators.sequence import numbered
from subscriber_reports.session import shared_dir

#: Rows whose median is taken together.
BLOCK_ROWS = 1 << 20
#: Stands for a missing id where ids are compared.
_NO_ID = -(1 << 63)


def run_buckets(text: str | None, max_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``max_run`` words (CRC-32 of the run, joined by blanks)."""
    words = normalised_words(text)
    sums = list(map(crc32, words))
    found = [np.array(sums, np.int64)]
    for length in range(2, min(max_run, len(words)) + 1):
        # A run's checksum goes on from that of the run one word shorter.
        sums = list(map(crc32, words[length - 1:], map(crc32, repeat(b" "), sums)))
        found.append(np.array(sums, np.int64))
    return len(words), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, text_col: str, max_run: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(run_buckets(text.as_py(), max_run, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(F.col(text_col).alias("text")).where("text <> ''").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between a bucket's smoothed share of the target and of the corpus, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel number that depends on the id and the seed alone."""
    name = "" if doc_id is None else doc_id
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _score(gains: np.ndarray, max_run: int, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_words, found = run_buckets(text.as_py(), max_run, len(gains))
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((n_words, len(found), weight, weight + gumbel_noise(doc_id, seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["id", "n_words", "n_features", "weight", "score"])

    return score


def _medians(above: tuple | None, pivot: tuple | None, below: tuple | None):
    """Task function over ``down, id``: sizes and medians of what lies before and after the pivot, block by block."""

    def before(down, ids, key):
        return (down < key[0]) | ((down == key[0]) & (ids < key[1]))

    def after(down, ids, key):
        return (down > key[0]) | ((down == key[0]) & (ids > key[1]))

    def median(down, ids, chosen):
        down, ids = down[chosen], ids[chosen]
        if not len(down):
            return 0, 0, 0
        middle = np.lexsort((ids, down))[(len(down) - 1) // 2]
        return len(down), int(down[middle]), int(ids[middle])

    def block(parts) -> pa.RecordBatch:
        down, ids = (np.concatenate(column) for column in zip(*parts, strict=True))
        if pivot is None:
            less, more, equal = np.ones(len(down), bool), np.zeros(len(down), bool), 0
        else:
            less, more = before(down, ids, pivot), after(down, ids, pivot)
            equal = len(down) - int(less.sum()) - int(more.sum())
        row = [*median(down, ids, less), equal, *median(down, ids, more)]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row],
                                          names=["less", "less_down", "less_id", "equal", "more", "more_down", "more_id"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            down, ids = (column.to_numpy() for column in batch.columns)
            rest = np.ones(len(down), bool)
            if above is not None:
                rest &= after(down, ids, above)
            if below is not None:
                rest &= before(down, ids, below)
            parts.append((down[rest], ids[rest]))
            n += len(parts[-1][0])
            if n >= BLOCK_ROWS:
                yield block(parts)
                parts, n = [], 0
        if n:
            yield block(parts)

    return scan


def weighted_median(rows: list[tuple[int, tuple]]) -> tuple:
    """The first key, in order, up to which half of the weight lies."""
    half, done = sum(size for size, _ in rows) / 2, 0
    for size, key in sorted(rows, key=lambda row: row[1]):
        done += size
        if done >= half:
            return key
    raise ValueError("no rows")


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th smallest ``(down, id)`` of a table with these two integer columns, k counted from 1.

    Each round scans the keys once and brings back one row per block. Equal
    keys count as often as they occur.
    """
    schema = "less long, less_down long, less_id long, equal long, more long, more_down long, more_id long"
    above = pivot = below = None
    while True:
        found = keys.mapInArrow(_medians(above, pivot, below), schema).collect()
        n_less, n_equal = sum(r.less for r in found), sum(r.equal for r in found)
        if k <= n_less:
            below = pivot
            medians = [(r.less, (r.less_down, r.less_id)) for r in found if r.less]
        elif k <= n_less + n_equal:
            return pivot
        else:
            above, k = pivot, k - n_less - n_equal
            medians = [(r.more, (r.more_down, r.more_id)) for r in found if r.more]
        pivot = weighted_median(medians)


def score_documents(docs: DataFrame, target: DataFrame, max_run: int = 2, buckets: int = 10_000, seed: int = 7,
                    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight, score`` of every row of ``docs``; ``weight`` says how much it resembles ``target``.

    A NULL text has no words; texts without words weigh 0. An empty target
    gives every bucket the same small count. Ids must be integers; repeated
    ids share their noise, and so do all rows without an id.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, max_run, buckets),
                         bucket_counts(target, target_text_col, max_run, buckets))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _score(gains, max_run, seed), "id long, n_words long, n_features long, weight long, score long")


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_run: int = 2,
                   buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                   target_text_col: str = "text") -> DataFrame:
    """``<id_col>, n_features, weight, score, rank``: every row of ``docs``, with a rank from 1 if it is drawn.

    Drawn are ``percent`` of the documents with at least ``min_words`` words,
    rounded down: those with the highest scores, smaller ids first among equal
    ones (no id before any). Of rows equal in id and score, as many are drawn
    as fit. See ``score_documents`` for missing values. Other columns are not
    read.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    shared_dir(docs.sparkSession)
    scored = score_documents(docs, target, max_run, buckets, seed, id_col, text_col, target_text_col).checkpoint()
    fits = F.col("n_words") >= min_words
    order = [(-F.col("score")).alias("down"), F.coalesce("id", F.lit(_NO_ID)).alias("id")]
    k = scored.where(fits).count() * percent // 100
    result = ["id", "n_features", "weight", "score"]
    if k == 0:
        return scored.select(*result, F.lit(None).cast("long").alias("rank")).withColumnRenamed("id", id_col)
    down, last_id = cutoff_key(scored.where(fits).select(*order), k)
    ahead = (F.col("score") > -down) | ((F.col("score") == -down) & (F.coalesce("id", F.lit(_NO_ID)) <= last_id))
    winners = scored.where(fits & ahead).select(*result)
    ranked = numbered(winners, [F.desc("score"), F.asc_nulls_first("id")], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
            .unionByName(scored.where(~(fits & ahead)).select(*result, F.lit(None).cast("long").alias("rank")))
            .withColumnRenamed("id", id_col))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id",
                   **options) -> DataFrame:
    """The rows of ``docs`` that ``rank_documents`` draws, with all their columns.

    Rows that share a drawn id are all kept; rows without an id are left out.
    """
    ranks = rank_documents(docs, target, percent, id_col=id_col, **options)
    drawn = ranks.where("rank is not null").select(id_col).distinct()
    return docs.join(drawn, id_col, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the ``documents`` table that reads most like the ``benchmark`` table, drawn with seeded noise."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, target)
