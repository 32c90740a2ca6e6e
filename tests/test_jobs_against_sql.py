"""Every job with reference SQL returns the same rows as DuckDB on the sample tables."""

from __future__ import annotations

import inspect
import os

import pytest

from cardlake.plans import (api_jobs, catalog_jobs, gold_jobs, graph_jobs, history_jobs, layer_jobs, search_jobs,
                            silver_jobs, sketch_jobs, stream_jobs)
from tests.oracle import duckdb_rows, normalized

MODULES = (api_jobs, catalog_jobs, gold_jobs, graph_jobs, history_jobs, layer_jobs, search_jobs, silver_jobs,
           sketch_jobs, stream_jobs)


def _jobs_with_sql():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if not name.startswith("_") and fn.__module__ == module.__name__ and isinstance(sql, str):
                found.append(pytest.param(fn, sql, id=name))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", _jobs_with_sql())
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    # "odd" holds the same tables with extra nulls, repeated rows and repeated keys.
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{folder} tables not present")
    got = normalized(job(spark, tables_dir).collect())
    expected = normalized(duckdb_rows(tables_dir, sql))
    assert got == expected
