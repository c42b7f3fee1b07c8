"""Every report with a SQL statement gives the same rows as DuckDB running that statement,
on the regular tables and on the small copy full of NULLs, repeated rows and repeated keys."""

import pytest

from starloom.queries import listening, report_sql, report_sql_names, retail
from tests.compare import assert_same_rows, data_dir, duckdb_rows


def report(name):
    for module in (listening, retail):
        for candidate in (f"{name}_query", name):
            if hasattr(module, candidate):
                return getattr(module, candidate)
    raise LookupError(name)


@pytest.mark.parametrize("name", report_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = report(name)(spark, folder)
    cols, expected = duckdb_rows(folder, report_sql(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
