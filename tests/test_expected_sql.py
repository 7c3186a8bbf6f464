"""Every report with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from scanflow import jobs
from scanflow.plans.sql_text import expected_sql, expected_sql_names

from compare import duckdb_result, rows_of, same_multiset, spark_rows

NAMES = expected_sql_names()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, dataset):
    import os
    from conftest import data_dir
    root = os.path.join(data_dir(), dataset)
    got = getattr(jobs, name)(spark, root)
    want = duckdb_result(root, expected_sql(name))
    assert list(got.columns) == list(want.columns)
    g, w = spark_rows(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    assert same_multiset(g, w), (sorted(map(str, g))[:5], sorted(map(str, w))[:5])
