"""Usage files are taken or refused whole, once, and only if what is written is what was checked."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from subscriber_reports.jobs import file_acceptance as fa
from subscriber_reports.sources.tables import USAGE_RECORDS, read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_report_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(fa.usage_file_acceptance_job(spark, path), fa.USAGE_FILE_ACCEPTANCE_SQL, path)


def _usage(spark, *files: tuple[str | None, int, int]):
    """Files by name, number of rows and how many of these lack a subscriber."""
    rows = [(name, None if k < bad else 1, k) for name, n, bad in files for k in range(n)]
    given = spark.createDataFrame(rows, "source_file string, subscriber_id long, record_id long").withColumns(
        {"event_time": F.lit("2024-02-01").cast("timestamp_ntz"), "service": F.lit("sms")})
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in USAGE_RECORDS])


def test_each_file_is_dealt_with_once(spark, tmp_path):
    lines, store = spark.createDataFrame([(1,)], "subscriber_id long"), str(tmp_path)
    usage = _usage(spark, ("at the limit", 20, 1), ("above", 19, 1), ("clean", 3, 0), (None, 5, 0))
    for _ in range(2):
        fa.accept_files(usage, lines, store)
    # A further delivery holds an old file, too; only the new one is taken.
    fa.accept_files(usage.unionByName(_usage(spark, ("late", 2, 0))), lines, store)
    got = {r.source_file: tuple(r)[1:] for r in fa.file_report(spark, store).collect()}
    assert got == {"at the limit": (20, 1, True, 19), "above": (19, 1, False, 0), "clean": (3, 0, True, 3), "late": (2, 0, True, 2)}
    assert fa.read_loaded(spark, store).count() == 24
    assert [r.source_file for r in fa.read_loaded(spark, store, invalid=True).collect()] == ["at the limit"]


def test_rows_that_change_while_loading_stop_the_commit(spark, tmp_path, monkeypatch):
    lines, store = spark.createDataFrame([(1,)], "subscriber_id long"), str(tmp_path)
    usage, looks = _usage(spark, ("a", 40, 0)), iter((40, 39))

    def lookup(rows, *args):
        # Made up for the test: a row is gone by the time the accepted files are written.
        return fa_lookup(rows.where(F.col("record_id") < next(looks)), *args)

    fa_lookup = fa.spread_lookup
    monkeypatch.setattr(fa, "spread_lookup", lookup)
    with pytest.raises(fa.LoadMismatchError):
        fa.accept_files(usage, lines, store)
    monkeypatch.undo()
    assert fa.read_loaded(spark, store).count() == 0
    fa.accept_files(usage, lines, store)
    assert fa.read_loaded(spark, store).count() == 40


def test_known_columns_are_kept(spark, sf_dir, tmp_path):
    usage, lines = read_table(spark, sf_dir, "usage_records"), read_table(spark, sf_dir, "subscribers")
    fa.accept_files(usage, lines, str(tmp_path), max_invalid=1)
    assert fa.read_loaded(spark, str(tmp_path)).unionByName(fa.read_loaded(spark, str(tmp_path), True)).exceptAll(usage).isEmpty()


def test_usage_is_checked_without_a_shuffle(spark):
    usage, threshold = _usage(spark, ("a", 40, 2)), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        rows = fa.checked_rows(usage, spark.createDataFrame([(2,)], "subscriber_id long"))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.where("invalid").count() == 40
    finally:
        spark.conf.set(threshold, before)
