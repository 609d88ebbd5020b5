"""Check that every built-in query with a ``*_SQL`` constant returns the same rows as that SQL in DuckDB."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pytest

import cohortspark.queries
from cohortspark.operators.skew import HOT_KEY_THRESHOLD_CONFIG_KEY
from tests.support import assert_matches_sql, data_dir, settings


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(cohortspark.queries.__path__):
        module = importlib.import_module(f"cohortspark.queries.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and function.__module__ == module.__name__:
                yield pytest.param(function, sql, id=name)


QUERIES = list(_discover_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_at_smallest_scale_factor(spark, query, sql):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(query(spark, input_dir), sql, input_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_dirty_data_with_large_scale_plans(spark, query, sql):
    input_dir = (
        data_dir("odd") if Path(data_dir("odd")).exists() else data_dir("sf0.01")
    )
    large_scale_conf = {
        HOT_KEY_THRESHOLD_CONFIG_KEY: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.ansi.enabled": False,
    }
    with settings(large_scale_conf):
        assert_matches_sql(query(spark, input_dir), sql, input_dir)
