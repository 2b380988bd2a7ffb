"""Queries with a DuckDB statement of their result agree with it over the same tables."""

import os

import pytest

from hashtide.plans import catalog
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(catalog.ORACLE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    assert_same(df, duck(folder), catalog.ORACLE_SQL[name])
