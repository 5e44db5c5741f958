"""Every job that has reference SQL returns the same rows as DuckDB running it
over the same tables, on the regular tables and on the odd ones."""

from __future__ import annotations

import pytest

from lakestage.plans import extract_jobs, layer_jobs, reports
from lakestage.plans.oracles import oracle_statements

from .compare import assert_same_rows, duckdb_rows

STATEMENTS = oracle_statements()
MODULES = (reports, layer_jobs, extract_jobs)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


def test_every_statement_has_a_job():
    for name in STATEMENTS:
        job(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    df = job(name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, STATEMENTS[name])
    assert list(df.columns) == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
