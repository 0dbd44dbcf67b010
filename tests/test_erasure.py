"""Erased lines leave every table, everything else stays, and a second run changes nothing."""

from __future__ import annotations

import pytest

from subscriber_reports.jobs import erasure as er
from subscriber_reports.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_account_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(er.subscriber_erasure_job(spark, path), er.SUBSCRIBER_ERASURE_SQL, path)


def test_cleaned_tables(spark, sf_dir, tmp_path):
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    removed = {r.table_name: r.n_removed + r.n_blanked for r in er.erase_lines(spark, sf_dir, first).collect()}
    assert all(removed.values())
    for name in removed:
        before, after = read_table(spark, sf_dir, name), read_table(spark, first, name)
        same = [c for c in before.columns if c != "other_party"]
        assert after.select(*same).exceptAll(before.select(*same)).isEmpty()
    assert [(r.n_removed, r.n_blanked) for r in er.erase_lines(spark, first, second).collect()] == [(0, 0)] * 5
    with pytest.raises(er.LeftoverError):
        er.check_erased(spark, sf_dir, er.erased_lines(read_table(spark, sf_dir, "subscribers"), "2024-01-01"))


def test_numbers_count_as_whole_runs_of_digits(spark):
    texts = [b"<n>9991</n>", b"19991", b"99912", b"a9991b", "№9991 ".encode(), b"", None, b"9991 9991"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, content binary")
    numbers = spark.createDataFrame([("9991",)], "number string")
    assert sorted(r.doc_id for r in er.documents_naming(docs, numbers).collect()) == [0, 3, 4, 7]
