"""Every report with a SQL statement of its rules gives the same rows as that SQL in DuckDB."""

import pytest

from quire.plans import jobs, pipeline
from quire.streaming import sales_stream
from quire.plans.expected_sql import BY_QUERY
from tests.compare import duckdb_rows, same_rows


@pytest.mark.parametrize("name", sorted(BY_QUERY))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    job = next(getattr(module, name) for module in (jobs, pipeline, sales_stream) if hasattr(module, name))
    df = job(spark, folder)
    names, expected = duckdb_rows(folder, BY_QUERY[name])
    assert df.columns == names
    ok, why = same_rows(df.collect(), expected)
    assert ok, why
