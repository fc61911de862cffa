"""Helpers for comparing a query's result with its SQL definition."""

import json
from collections import Counter
from fractions import Fraction
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerwake.queries import definitions

JSON_COLUMNS = {"after_json", "before_json", "msg_key", "msg_value"}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def select(data_dir: str, sql: str, **relations: str) -> list[tuple]:
    """Run SQL in DuckDB, with ``relations`` mapping table aliases to SQL definition names."""
    with connect_duckdb(data_dir) as connection:
        for alias, name in relations.items():
            connection.sql(definitions.statement(name)).create(alias)
        return connection.sql(sql).fetchall()


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that columns, types and rows match, ignoring row order; return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(definitions.statement(name))
        duckdb_types = [str(column_type).lower() for column_type in relation.types]
        spark_types = [SPARK_TYPES.get(name, name) for name in duckdb_types]
        assert result_df.dtypes == list(zip(relation.columns, spark_types))
        expected = _to_multiset(relation.fetchall(), result_df.columns)
    actual = _to_multiset(result_df.collect(), result_df.columns)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{missing.total()} rows are missing, such as {list(missing)[:3]}; "
        f"{extra.total()} are extra, such as {list(extra)[:3]}"
    )
    return expected.total()


def _to_multiset(rows: list[tuple], columns: list[str]) -> Counter:
    normalizers = [
        _canonical_json if name in JSON_COLUMNS else lambda v: v for name in columns
    ]
    return Counter(
        tuple(normalize(value) for normalize, value in zip(normalizers, row))
        for row in rows
    )


def _canonical_json(text: str | None) -> str | None:
    def parse_exact_number(literal: str) -> dict:
        return {"exact number": str(Fraction(literal))}

    try:
        return json.dumps(
            json.loads(
                text, parse_float=parse_exact_number, parse_int=parse_exact_number
            ),
            sort_keys=True,
        )
    except (TypeError, ValueError):
        return text
