"""Each job against reference SQL run by DuckDB over the same raw tables."""

import os

import pytest

from ledgerline.operators import (
    normalize,
    quality,
    staging,
)
from ledgerline.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_rows_match_reference_sql_apart_from_the_clock(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    df = jobs.check_row_counts_and_audit(spark, root).drop("completed_at")
    columns, expected = duckdb_rows(root, quality.AUDIT_ROWS_SQL)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
