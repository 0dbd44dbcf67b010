"""Erasing lines that were terminated long ago from every table that names them.

The cleaned tables are written to a folder of their own, and afterwards
searched again for erased ids and numbers. The caller switches over to them once the job is done.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.functions.usage import normalize_msisdn
from subscriber_reports.operators.joins import spread_lookup
from subscriber_reports.session import fresh_path, shared_dir
from subscriber_reports.sources.tables import read_table, table_path

#: Tables with a ``subscriber_id``, and what tells their rows apart.
KEYED = {"subscribers": "subscriber_id", "usage_records": "record_id", "status_log": "change_id", "topups": "topup_id"}


class LeftoverError(RuntimeError):
    """An erased id or number is still in a cleaned table."""


@dataclass(frozen=True)
class Erased:
    """The ids of erased lines, and the phone numbers that no remaining line has."""

    ids: DataFrame
    numbers: DataFrame


def erased_lines(subscribers: DataFrame, before: str) -> Erased:
    """Lines terminated before a date."""
    shared_dir(subscribers.sparkSession)
    gone = (F.col("status") == "terminated") & (F.col("terminated_on") < F.lit(before).cast("date"))
    lines = subscribers.select("subscriber_id", "msisdn", F.coalesce(gone, F.lit(False)).alias("gone")).checkpoint()
    numbers = (lines.where("gone and msisdn is not null").select("msisdn").distinct()
               .join(lines.where("not gone").select("msisdn"), "msisdn", "left_anti"))
    return Erased(lines.where("gone").select("subscriber_id").distinct(), numbers.select(F.col("msisdn").alias("number")).checkpoint())


def _marked(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, mark: str) -> DataFrame:
    """``rows`` with a column that tells whether ``key`` is in ``lookup``."""
    return spread_lookup(rows, lookup.withColumn(mark, F.lit(True)), key, spread_by).withColumn(
        mark, F.coalesce(mark, F.lit(False)))


def clean_rows(rows: DataFrame, erased: Erased, key: str) -> DataFrame:
    """``rows`` of a table with subscriber ids, less those of erased lines; ``blanked`` marks numbers set to NULL."""
    columns = rows.columns
    left = _marked(rows, erased.ids, "subscriber_id", key, "gone").where("not gone")
    if "other_party" not in columns:
        return left.select(*columns, F.lit(False).alias("blanked"))
    left = _marked(left.withColumn("number", normalize_msisdn("other_party")), erased.numbers, "number", key, "blanked")
    return left.select(*[F.when(~F.col("blanked"), F.col(c)).alias(c) if c == "other_party" else c for c in columns], "blanked")


def documents_naming(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """``doc_id`` of documents whose bytes hold one of ``numbers`` as a whole run of digits."""
    # Every byte is a character of its own in this encoding, whatever the document's is.
    runs = F.regexp_extract_all(F.decode("content", "ISO-8859-1"), F.lit("[0-9]+"), F.lit(0))
    found = docs.select("doc_id", F.explode(F.array_distinct(runs)).alias("number"))
    return found.join(numbers, "number", "left_semi").select("doc_id").distinct()


def erase_lines(spark: SparkSession, folder: str, target: str, before: str = "2024-01-01") -> DataFrame:
    """Write the five cleaned tables of ``folder`` to ``target`` and account for each.

    Returns ``table_name, n_rows, n_removed, n_blanked``. Everything that
    names no erased line stays as it is, repeated rows included. Raises
    ``LeftoverError`` if a cleaned table still names one.
    """
    erased = erased_lines(read_table(spark, folder, "subscribers"), before)
    docs = read_table(spark, folder, "xml_docs")
    cleaned = {name: clean_rows(read_table(spark, folder, name), erased, key) for name, key in KEYED.items()}
    cleaned["xml_docs"] = (docs.join(documents_naming(docs, erased.numbers), "doc_id", "left_anti")
                           .select(*docs.columns, F.lit(False).alias("blanked")))
    account = []
    for name, rows in cleaned.items():
        rows.drop("blanked").write.mode("errorifexists").parquet(table_path(target, name))
        n_rows, n_kept = (read_table(spark, place, name).count() for place in (folder, target))
        account.append((name, n_rows, n_rows - n_kept, rows.where("blanked").count()))
    check_erased(spark, target, erased)
    return spark.createDataFrame(account, "table_name string, n_rows long, n_removed long, n_blanked long")


def check_erased(spark: SparkSession, target: str, erased: Erased) -> None:
    """Search the tables in ``target`` for erased ids and numbers."""
    for name in KEYED:
        rows = read_table(spark, target, name)
        found = [rows.select("subscriber_id").distinct().join(erased.ids, "subscriber_id", "left_semi")]
        if "other_party" in rows.columns:
            found.append(rows.select(normalize_msisdn("other_party").alias("number")).distinct()
                         .join(erased.numbers, "number", "left_semi"))
        if not all(left.isEmpty() for left in found):
            raise LeftoverError(f"{name} still names an erased line")
    if not documents_naming(read_table(spark, target, "xml_docs"), erased.numbers).isEmpty():
        raise LeftoverError("xml_docs still holds an erased number")


def subscriber_erasure_job(spark: SparkSession, folder: str, before: str = "2024-01-01") -> DataFrame:
    """Erase the lines of ``folder`` terminated before a date, into a fresh folder."""
    return erase_lines(spark, folder, fresh_path(spark, "erased"), before)


SUBSCRIBER_ERASURE_SQL = """
WITH e AS (SELECT * FROM subscribers WHERE status = 'terminated' AND terminated_on < DATE '2024-01-01'),
n AS (SELECT DISTINCT msisdn FROM e WHERE msisdn NOT IN (
        SELECT msisdn FROM subscribers WHERE msisdn IS NOT NULL AND subscriber_id NOT IN (SELECT subscriber_id FROM e))),
u AS (SELECT COALESCE(subscriber_id IN (SELECT subscriber_id FROM e), FALSE) AS gone,
             COALESCE(regexp_replace(regexp_replace(other_party, '[^0-9]', '', 'g'), '^00', '') IN (SELECT msisdn FROM n), FALSE) AS named
      FROM usage_records),
x AS (SELECT DISTINCT doc_id FROM (
        SELECT doc_id, UNNEST(regexp_extract_all(CAST(content AS VARCHAR), '(?:\\\\x[0-9A-F]{2}|[^0-9\\\\])|([0-9]+)', 1)) AS run
        FROM xml_docs) WHERE run IN (SELECT msisdn FROM n))
SELECT 'subscribers' AS table_name, (SELECT COUNT(*) FROM subscribers) AS n_rows, (SELECT COUNT(*) FROM e) AS n_removed, 0 AS n_blanked
UNION ALL SELECT 'usage_records', COUNT(*), COUNT(*) FILTER (WHERE gone), COUNT(*) FILTER (WHERE named AND NOT gone) FROM u
UNION ALL SELECT 'status_log', COUNT(*), COUNT(*) FILTER (WHERE subscriber_id IN (SELECT subscriber_id FROM e)), 0 FROM status_log
UNION ALL SELECT 'topups', COUNT(*), COUNT(*) FILTER (WHERE subscriber_id IN (SELECT subscriber_id FROM e)), 0 FROM topups
UNION ALL SELECT 'xml_docs', COUNT(*), (SELECT COUNT(*) FROM x), 0 FROM xml_docs
"""
