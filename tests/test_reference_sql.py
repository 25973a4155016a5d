"""Every bar-store query against its DuckDB reference statement, on clean and on odd tables."""

import os

import pytest

import compare
from sessionbars.plans import analytics, reference_sql

NAMES = sorted(reference_sql.QUERIES)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    cols, got = compare.spark_rows(getattr(analytics, name)(spark, base))
    want = compare.duck_rows(compare.duck(base), reference_sql.QUERIES[name], cols)
    only_spark, only_reference = compare.diff(got, want)
    assert not only_spark and not only_reference, (only_spark, only_reference)
