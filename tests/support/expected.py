"""Validate query results against reference SQL, brute-force implementations, or error bounds."""

import inspect

from backissue.plans.catalog import discover_queries
from tests.support import bounds, expected_loads, expected_reports
from tests.support.tables import assert_same_rows, load_tables, run_sql

QUERIES = discover_queries()


def assert_query_result(name, rows, data_dir):
    if sql := getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None):
        assert_same_rows(rows, run_sql(data_dir, sql))
    elif check_bounds := getattr(bounds, name, None):
        check_bounds(rows, load_tables(data_dir))
    else:
        brute_force = getattr(expected_loads, name, None) or getattr(
            expected_reports, name
        )
        assert_same_rows(rows, list(brute_force(load_tables(data_dir))))
