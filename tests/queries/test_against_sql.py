"""Check that every query with reference SQL matches it on both edge-case and empty tables."""

from importlib import import_module
from inspect import isfunction

import pytest

from tests.tables import assert_same_rows


def _queries_with_sql():
    for module_name in (
        "jobs",
        "loading",
        "scaling",
        "scoring",
        "evaluation",
        "streams",
    ):
        query_module, sql_module = (
            import_module(f"sensorflock.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in vars(query_module).items():
            if (
                isfunction(query)
                and query.__module__ == query_module.__name__
                and hasattr(sql_module, name.upper())
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, empty_tables, query, sql):
    for source in (tables, empty_tables):
        actual = query(spark, str(source.folder)).toArrow()
        expected = source.sql(sql)
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)
        assert actual.num_rows or source is empty_tables
