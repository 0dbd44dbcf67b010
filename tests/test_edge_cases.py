"""Small tables built here, with the awkward rows real feeds carry."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from subscriber_reports.sources.xml_files import scan_xml

USAGE = "subscriber_id long, t string"
REGISTER = "subscriber_id long, segment string"


def _usage(spark, rows):
    return spark.createDataFrame(rows, USAGE).withColumn("event_time", F.col("t").cast("timestamp_ntz"))


def test_scan_skips_empty_and_hidden_files(spark):
    folder = tempfile.mkdtemp(prefix="xml-scan-")
    os.makedirs(f"{folder}/in")
    # Made-up documents for the test.
    for name, data in (("1.xml", b"<doc><a/><b/></doc>"), ("2.xml", b""), ("_3.xml", b"<doc/>"),
                       (".4.xml", b"<doc/>"), ("5.xml", b"<doc><a>")):
        with open(f"{folder}/in/{name}", "wb") as fh:
            fh.write(data)
    rows = {r.path: (r.ok, r.root_name, r.n_children) for r in scan_xml(spark, f"{folder}/in").collect()}
    assert rows == {"/1.xml": (True, "doc", 2), "/5.xml": (False, None, None)}


def test_small_xml_files_share_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    n = 32 * 4 * cores + 200
    for i in range(n):
        (tmp_path / f"{i}.xml").write_text("<r><a/></r>")
    found = scan_xml(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 4 * cores
    assert found.where("ok and n_children = 1").select("path").distinct().count() == n
