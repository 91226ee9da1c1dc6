"""Every query that has reference SQL returns the same rows as that SQL run by DuckDB.

Runs over the smallest scale and over the odd tables (nulls, repeated rows and keys).
"""

import importlib
import inspect
import os

import pytest

from tests.compare import assert_same_rows, duck, rows_of, sql_rows

MODULES = ["core", "audits", "analytics", "views", "jobs", "state", "approx", "streams"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"tillroll.plans.{name}")
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fn_name.startswith("_"):
                continue
            sql = getattr(mod, fn_name.upper() + "_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=f"{name}.{fn_name}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_reference_sql(spark, fn, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(fn(spark, folder))
    expected = sql_rows(duck(folder), sql)
    assert_same_rows(got, expected)
