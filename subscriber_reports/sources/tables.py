"""Readers for the raw reporting tables.

Each table is one Parquet dataset named after the table inside a folder.
Reads use explicit schemas, so a schema drift in a delivered file fails
loudly instead of silently changing a column type, and Parquet column
pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USAGE_RECORDS = _schema(
    ("record_id", T.LongType()), ("subscriber_id", T.LongType()), ("event_time", _NTZ),
    ("service", T.StringType()), ("direction", T.StringType()), ("other_party", T.StringType()),
    ("duration_s", T.IntegerType()), ("volume_kb", T.LongType()), ("charge", T.DoubleType()),
    ("cell_id", T.LongType()), ("roaming", T.BooleanType()), ("attrs", T.StringType()),
    ("source_file", T.StringType()), ("loaded_at", _NTZ))

SUBSCRIBERS = _schema(
    ("subscriber_id", T.LongType()), ("msisdn", T.StringType()), ("account_id", T.LongType()),
    ("segment", T.StringType()), ("tariff_code", T.StringType()), ("home_region", T.StringType()),
    ("status", T.StringType()), ("activated_on", T.DateType()), ("terminated_on", T.DateType()),
    ("last_active_date", T.DateType()), ("updated_at", _NTZ))

STATUS_LOG = _schema(
    ("change_id", T.LongType()), ("subscriber_id", T.LongType()), ("changed_at", _NTZ),
    ("old_status", T.StringType()), ("new_status", T.StringType()), ("tariff_code", T.StringType()),
    ("reason", T.StringType()), ("loaded_at", _NTZ))

TOPUPS = _schema(
    ("topup_id", T.LongType()), ("subscriber_id", T.LongType()), ("amount", T.DoubleType()),
    ("currency", T.StringType()), ("channel", T.StringType()), ("status", T.StringType()),
    ("topup_time", _NTZ))

XML_DOCS = _schema(
    ("doc_id", T.LongType()), ("path", T.StringType()), ("content", T.BinaryType()),
    ("received_at", _NTZ))

REPORT_REQUESTS = _schema(
    ("request_id", T.LongType()), ("report", T.StringType()), ("date_text", T.StringType()),
    ("reload", T.BooleanType()), ("lookback_days", T.IntegerType()), ("requested_at", _NTZ),
    ("requested_by", T.StringType()))

CELL_SITES = _schema(
    ("cell_id", T.LongType()), ("region_code", T.StringType()), ("city", T.StringType()),
    ("technology", T.StringType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("opened_on", T.DateType()), ("closed_on", T.DateType()))

TARIFF_PLANS = _schema(
    ("tariff_code", T.StringType()), ("plan_name", T.StringType()), ("segment", T.StringType()),
    ("monthly_fee", T.DoubleType()), ("data_mb", T.LongType()), ("valid_from", T.DateType()),
    ("valid_to", T.DateType()))

SQL_FILES = _schema(
    ("file_id", T.LongType()), ("path", T.StringType()), ("encoding", T.StringType()),
    ("content", T.BinaryType()), ("modified_at", _NTZ))

DAILY_ACTIVE_HISTORY = _schema(
    ("report_date", T.DateType()), ("segment", T.StringType()),
    ("active_subscribers", T.LongType()), ("loaded_at", _NTZ))

CONFIG_RUNS = _schema(
    ("run_id", T.LongType()), ("config_path", T.StringType()), ("config", T.BinaryType()),
    ("date_text", T.StringType()), ("reload", T.BooleanType()))

SCHEMAS: dict[str, T.StructType] = {
    "usage_records": USAGE_RECORDS,
    "subscribers": SUBSCRIBERS,
    "status_log": STATUS_LOG,
    "topups": TOPUPS,
    "xml_docs": XML_DOCS,
    "report_requests": REPORT_REQUESTS,
    "cell_sites": CELL_SITES,
    "tariff_plans": TARIFF_PLANS,
    "sql_files": SQL_FILES,
    "daily_active_history": DAILY_ACTIVE_HISTORY,
    "config_runs": CONFIG_RUNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def register_views(spark: SparkSession, folder: str, names: list[str] | tuple[str, ...] | None = None) -> None:
    """Register tables of ``folder`` as temporary views under their own names."""
    for name in names or SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
