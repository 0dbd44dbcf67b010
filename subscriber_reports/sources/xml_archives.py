"""XML files read straight from the ZIP archives they arrive in.

Archives are read in parallel, each by one task, from any storage that Spark
reaches. An archive counts as a whole: if it cannot be opened or any of its
files is damaged, it gives a single row with the reason and no files.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.functions.xml import xml_document

# The function below travels to Python workers with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Unpacked bytes handed over at a time.
BATCH_BYTES = 16 << 20
FILES = "archive string, file_name string, n_bytes long, content binary, damage string"


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: (archive name, content) to one row per file."""

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), kinds, strict=True)],
                                          names=["archive", "file_name", "n_bytes", "content", "damage"])

    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
                # Checks every file's checksum, so that no row leaves before all are known to be sound.
                damaged = archive.testzip()
                damage = f"damaged file {damaged}" if damaged else None
            except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError) as err:
                damage = str(err) or type(err).__name__
            if damage:
                yield rows([(name, None, None, None, damage)])
                continue
            found, size = [], 0
            for info in archive.infolist():
                if info.is_dir():
                    continue
                data = archive.read(info)
                found.append((name, info.filename, len(data), data, None))
                size += len(data)
                if size >= BATCH_BYTES:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, file_name, n_bytes, content, damage`` for the ``.zip`` files under ``folder``.

    One row per file of each sound archive, empty files included; one row
    with ``damage`` and nothing else for any other archive.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
                .load(folder))
    return archives.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content").mapInArrow(_unpack, FILES)


def ingest_archives(spark: SparkSession, folder: str, target: str) -> None:
    """Unpack and parse every archive under ``folder`` once, and write the outcome to ``target``."""
    parsed = read_archives(spark, folder).withColumn("xml", xml_document("content"))
    ok = F.coalesce(F.col("xml.status") == "ok", F.lit(False))
    (parsed.select("archive", "file_name", "n_bytes", F.when(F.col("damage").isNull(), ok).alias("ok"),
                   "xml.root_name", "xml.n_children", "damage").write.mode("overwrite").parquet(target))


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """``archive, file_name, n_bytes, ok, root_name, n_children``: the files of sound archives."""
    return spark.read.parquet(target).where("damage is null").drop("damage")


def read_damaged(spark: SparkSession, target: str) -> DataFrame:
    """``archive, damage``: the archives set aside, with the reason."""
    return spark.read.parquet(target).where("damage is not null").select("archive", "damage")
