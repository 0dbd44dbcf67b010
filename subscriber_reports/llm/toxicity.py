"""Toxic documents, by a linear classifier over character n-grams.

A document's features are the distinct n-grams of its characters, hashed.
Each feature is scaled by its naive Bayes log-count ratio, which tells how
much more often toxic documents have it than others, and a logistic
regression is fitted over the scaled features. Counting runs on Spark over
a bounded sample of the labelled rows, and all features that tell the
classes apart enter the fit, as sparse vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from subscriber_reports.session import shared_dir

#: N-grams of so many characters are features; they are hashed to 2 ** HASH_BITS numbers.
LENGTHS = (3, 4, 5)
HASH_BITS = 20
#: Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 12_000
#: Characters hashed at a time, which bounds memory for very long texts.
_BLOCK = 1 << 20


def features(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct hashed n-grams of a text in lower case, or those marked in ``wanted``."""
    text, found = f" {(text or '').lower()} ", []
    for start in range(0, len(text), _BLOCK):
        part = text[start:start + _BLOCK + max(LENGTHS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = codes
        for n in range(2, max(LENGTHS) + 1):
            if len(codes) < n:
                break
            hashes = hashes[:-1] * np.uint64(0x100000001B3) + codes[n - 1:]
            if n in LENGTHS:
                numbers = (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int32)
                found.append(numbers if wanted is None else numbers[wanted[numbers]])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many documents of each class a feature occurs."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts[int(toxic), features(text.as_py())] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])],
                                     names=["feature", "clean", "toxic"])


def _rows_of(wanted: np.ndarray):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([features(t.as_py(), wanted) for t in batch.column(1)], pa.list_(pa.int32()))],
                names=["toxic", "found"])

    return select


def fit_logistic(rows: DataFrame, penalty: float = 1.0, rounds: int = 200) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression of ``label`` on ``features``; the intercept is not penalised."""
    fitted = LogisticRegression(regParam=penalty / rows.count(), maxIter=rounds, tol=1e-10, standardization=False,
                                family="binomial").fit(rows)
    return fitted.coefficients.toArray(), float(fitted.intercept)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Broadcast:
    """Fit a model on the texts of labelled documents: one weight per hashed n-gram, and an intercept.

    ``labels`` holds ids and 0/1 labels; rows with a NULL or without a
    document are passed over. At most ``sample_rows`` labels are used, picked
    by a hash of their ids. With no label of one class the model knows no
    features and scores every text by the share of toxic labels.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    picked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id")
              .select("toxic", "text").checkpoint())
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    weights, clean = np.zeros(1 << HASH_BITS, np.float32), total - toxic
    share = (toxic + 0.5) / (total + 2)
    by_share = (weights, float(np.log(share / (1 - share))))
    if not toxic or not clean:
        return spark.sparkContext.broadcast(by_share)

    p, q = F.col("toxic") / toxic, F.col("clean") / clean
    pooled = (F.col("toxic") + F.col("clean")) / total
    apart = F.abs(p - q) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean) + 1e-12)
    chosen = (sample.mapInArrow(_class_counts, "feature long, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .withColumn("apart", apart).where("apart > 4 and clean + toxic > 2")
              .select("feature", "clean", "toxic").orderBy("feature").toPandas())
    if chosen.empty:
        return spark.sparkContext.broadcast(by_share)
    numbers = chosen["feature"].to_numpy(np.int64)
    ratio = np.log((chosen["toxic"].to_numpy() + 1) / (toxic + 2)) - np.log((chosen["clean"].to_numpy() + 1) / (clean + 2))
    wanted = np.zeros(1 << HASH_BITS, bool)
    wanted[numbers] = True
    rows = (sample.mapInArrow(_rows_of(wanted), "toxic int, found array<int>")
            .select(F.col("toxic").cast("double").alias("label"), F.col("found").cast("array<string>").alias("found")).checkpoint())
    present = CountVectorizerModel.from_vocabulary([str(n) for n in numbers], "found", "present").setBinary(True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratio), inputCol="present", outputCol="features")
    fitted, intercept = fit_logistic(scaled.transform(present.transform(rows)).select("label", "features"))
    weights[numbers] = fitted * ratio
    return spark.sparkContext.broadcast((weights, intercept))


def _scores(texts: pd.Series, model: tuple[np.ndarray, float]) -> np.ndarray:
    weights, intercept = model
    wanted = weights != 0
    sums = np.array([weights[features(t, wanted)].sum(dtype=np.float64) for t in texts])
    return 1 / (1 + np.exp(-np.clip(intercept + sums, -500, 500)))


def score_column(text, model: Broadcast):
    """Probability that each text of a column is toxic; an empty or NULL text has no n-grams that speak for it."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_scores(texts, model.value), dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more. Columns stay as they are."""
    model = train(docs, labels, id_col, text_col, label_col)

    @F.pandas_udf(BooleanType())
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series(_scores(texts, model.value) < threshold, dtype=bool)

    return docs.where(accepted(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), score_column(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
