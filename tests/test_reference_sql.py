"""Every query that has reference SQL returns the same multiset of rows, with the
same column names, as DuckDB running that SQL over the same tables."""

import os

import pytest

import compare
from loginlens import jobs
from loginlens.plans.reference_sql import reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]
# Day D of the small tables has no timestamp ties; the hand-made cases cover them.
MAY_BE_EMPTY = {"timestamp_ties"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = compare.duckdb_rows(tables_dir, reference_sql(name))
    assert list(df.columns) == cols
    assert compare.same_multiset(rows, expected), compare.diff(rows, expected)
    if scale == "sf0.01" and name not in MAY_BE_EMPTY:
        # A check that passes on nothing proves nothing.
        assert rows, f"{name} returned no rows"
