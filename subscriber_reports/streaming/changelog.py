"""A streaming sink whose writes are idempotent per micro-batch.

Each micro-batch's rows go to their own ``batch_id`` partition, replacing
whatever a failed earlier attempt of the same batch left there; a restarted
query that replays a batch therefore never doubles rows. For update-mode
aggregations, the table's current content is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "batch_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The last written row of every key (update-mode results)."""
    rows = read_changelog(spark, path, schema)
    order = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1)
            .select(*schema.fieldNames()))
