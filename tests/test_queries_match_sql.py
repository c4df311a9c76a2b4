"""Check that each query with a SQL equivalent returns the same rows as DuckDB."""

import importlib
import pkgutil

import pytest

from citeloom import plans
from tests.support import assert_matches_sql


def discover_sql_queries():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"citeloom.plans.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for query_name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, query_name.upper()
            ):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
