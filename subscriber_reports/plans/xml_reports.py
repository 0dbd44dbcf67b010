"""Reports over the CRM XML landing files and job configuration documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_reports.operators.xml_docs import element_tree, field_values, parse_documents, section_children
from subscriber_reports.sources.tables import read_table

# Padding that CRM exports put around values: spaces, tabs and line breaks.
BLANKS = " \t\r\n"

PROFILE_SECTION = "subscriber"
PROFILE_FIELDS = ("msisdn", "segment", "tariff", "region")
CONFIG_SECTION = "parameters"
# Settings of a job configuration document, by element name.
CONFIG_FIELDS = ("prodURL", "prodUSER", "prodPWD", "stbURL", "insertTable", "sqlFullFilePath", "log4jPath")


def xml_section_children(spark: SparkSession, folder: str) -> DataFrame:
    """Child elements of every readable document's ``subscriber`` section, in order."""
    docs = read_table(spark, folder, "xml_docs")
    return section_children(docs, PROFILE_SECTION)


def xml_field_value(spark: SparkSession, folder: str) -> DataFrame:
    """Fields msisdn, segment, tariff and region of each document's ``subscriber`` section."""
    docs = read_table(spark, folder, "xml_docs")
    return field_values(docs, PROFILE_SECTION, PROFILE_FIELDS).drop("section_found")


def config_fields(docs: DataFrame) -> DataFrame:
    """``doc_id`` and each setting of documents that have a ``parameters`` section."""
    values = field_values(docs, CONFIG_SECTION, CONFIG_FIELDS)
    return values.where(F.col("ok") & F.col("section_found")).select("doc_id", *CONFIG_FIELDS)


def job_config_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Connection, target and query-file settings of the job configuration documents."""
    return config_fields(read_table(spark, folder, "xml_docs"))


def xml_encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and bytes by declared encoding and by why they cannot be read."""
    docs = read_table(spark, folder, "xml_docs")
    parsed = parse_documents(docs.select("content", "path"))
    return (parsed.groupBy(F.col("xml.declared_encoding").alias("declared_encoding"),
                           F.col("xml.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.length("content")).cast("long").alias("total_bytes")))


def xml_profile_register_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Fields on which CRM XML profiles and the register disagree.

    Profiles are matched to the register by msisdn (blanks trimmed); the
    register side is first reduced to one subscriber per number. Values
    compare after trimming blanks (spaces, tabs, line breaks) and
    upper-casing.
    """
    def clean(c: str) -> F.Column:
        return F.upper(F.trim(F.col(c), F.lit(BLANKS)))

    docs = read_table(spark, folder, "xml_docs")
    subs = read_table(spark, folder, "subscribers")
    profiles = (field_values(docs, PROFILE_SECTION, PROFILE_FIELDS)
                .where(F.col("ok") & F.col("msisdn").isNotNull())
                .withColumn("key", F.trim(F.col("msisdn"), F.lit(BLANKS))))
    register = (subs.groupBy("msisdn").agg(F.min_by(F.struct(
        "subscriber_id", F.col("segment").alias("reg_segment"), F.col("tariff_code").alias("reg_tariff"),
        F.col("home_region").alias("reg_region")), "subscriber_id").alias("r"))
                .select(F.col("msisdn").alias("key"), "r.*"))
    joined = profiles.join(register, "key", "left")
    unmatched = joined.where(F.col("subscriber_id").isNull()).select(
        "doc_id", F.lit("msisdn").alias("field"), F.lit(None).cast("long").alias("subscriber_id"),
        F.col("msisdn").alias("xml_value"), F.lit(None).cast("string").alias("register_value"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(x).alias("xml_value"),
                               F.col(r).alias("register_value"))
                      for f, x, r in (("segment", "segment", "reg_segment"), ("tariff", "tariff", "reg_tariff"),
                                      ("region", "region", "reg_region"))])
    matched = (joined.where(F.col("subscriber_id").isNotNull())
               .select("doc_id", "subscriber_id", F.inline(pairs))
               .where(~clean("xml_value").eqNullSafe(clean("register_value"))))
    return unmatched.unionByName(matched.select("doc_id", "field", "subscriber_id", "xml_value", "register_value"))


def xml_element_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every readable document of ``xml_docs``, with its path and value."""
    return element_tree(read_table(spark, folder, "xml_docs"))
