"""Every named query against its DuckDB reference SQL, on two table sets.

``sf0.001`` is the smallest regular set; ``odd`` carries nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from mailsift.plans import catalog
from mailsift.plans.reference_sql import reference_queries
from oracle import compare, duckdb_rows

REFERENCE = reference_queries()
TABLE_SETS = ("sf0.001", "odd")


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, data_dir, table_set, name):
    tables_dir = f"{data_dir}/{table_set}"
    df = getattr(catalog, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(tables_dir, REFERENCE[name])
    problem = compare(df.columns, rows, cols, expected)
    assert problem is None, problem
