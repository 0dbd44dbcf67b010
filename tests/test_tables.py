"""Declared table schemas match the files they read."""

from __future__ import annotations

import pytest

from subscriber_reports.sources.tables import SCHEMAS, read_table, table_path


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_declared_schema_matches_the_files(spark, sf_dir, name):
    inferred = spark.read.parquet(table_path(sf_dir, name)).schema
    declared = read_table(spark, sf_dir, name).schema
    assert [(f.name, f.dataType) for f in declared] == [(f.name, f.dataType) for f in inferred]
