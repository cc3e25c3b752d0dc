"""Helpers to read, write, query and compare tables as lists of dicts, using Parquet and DuckDB."""

import math
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from backissue import schemas


def write_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.BY_TABLE[table])), path
    )


def write_tables(folder, **tables):
    """Write all input tables to Parquet; omitted tables are written empty."""
    for table in schemas.BY_TABLE:
        write_file(f"{folder}/{table}.parquet", table, tables.get(table, []))
    return str(folder)


@cache
def load_tables(folder):
    return SimpleNamespace(
        **{
            name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in schemas.BY_TABLE
        }
    )


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table in schemas.BY_TABLE:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def make_df(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert equal values, types and column order, ignoring row order; floats use a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: actual_row[name]
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"got {mismatches} instead of {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    return [repr(value) for value in row.values() if not isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
