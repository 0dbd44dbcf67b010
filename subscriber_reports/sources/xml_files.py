"""Scanning a folder of XML files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.functions.xml import xml_document

#: Parts of a file listing that one task reads at most.
FILE_PARTS = 16


def read_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content``: every file under ``folder``, ``path`` relative to it.

    Spark's binary-file source lists the folder in parallel and skips empty
    files and names starting with ``_`` or ``.``.
    """
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "content"))
    relative = F.regexp_extract(F.col("path"), re.escape(root) + r"(/.*)$", 1)
    # Spark gives a task at most 32 small files, which take less time than starting the parser there. Parts are put
    # together as long as every core keeps several of them.
    parts, cores = files.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    return files.select(relative.alias("path"), "content").coalesce(max(1, parts // FILE_PARTS, min(parts, 4 * cores)))


def scan_xml(spark: SparkSession, folder: str) -> DataFrame:
    """``path, ok, root_name, n_children`` for every XML file under ``folder``."""
    files = read_xml_files(spark, folder)
    doc = xml_document("content", "path")
    parsed = files.select("path", doc.alias("xml"))
    ok = F.col("xml.status") == "ok"
    return parsed.select("path", ok.alias("ok"), F.col("xml.root_name").alias("root_name"),
                         F.col("xml.n_children").alias("n_children"))
