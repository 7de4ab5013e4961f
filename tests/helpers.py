"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schoolsignal.sources.schemas import SCHEMAS, to_ddl

Row = Mapping[str, Any]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(schema: str, rows: Iterable[Row | tuple]) -> pa.Table:
    """Build an Arrow table from ``rows``, where ``schema`` is a raw table name or a DDL string.

    Omitted columns are null. Dates and timestamps may be given as ISO strings.
    """
    ddl = to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def coerce_value(value: Any, data_type: pa.DataType) -> Any:
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return utc(value) if data_type.tz else datetime.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_date(data_type):
            return date.fromisoformat(value)
        return value

    row_dicts = (
        dict(zip(arrow_schema.names, row)) if isinstance(row, tuple) else row
        for row in rows
    )
    records = [
        {k: coerce_value(v, arrow_schema.field(k).type) for k, v in row.items()}
        for row in row_dicts
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Row | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: Iterable[Row | tuple]) -> str:
    """Write all raw tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect ``columns`` as sorted tuples, nulls first. A single column yields scalars."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.selectExpr(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_sorted_values(df: DataFrame, order_by: str, *columns: str) -> list[Any]:
    """Like ``values``, but sort by ``order_by`` first and omit it from the result."""
    return [
        row[1] if len(columns) == 1 else row[1:]
        for row in values(df, order_by, *columns)
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        mismatches = {
            name: (actual_value, expected_value)
            for name, actual_value, expected_value in zip(
                actual.column_names, actual_row, expected_row
            )
            if not _is_close(actual_value, expected_value)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_broadcasts(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    return session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def _normalize_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(name: str, value: Any) -> Any:
        if name.endswith("_final_snapshot") and value is not None:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value

    rows = (
        tuple(normalize_value(*item) for item in row.items())
        for row in table.to_pylist()
    )
    return sorted(rows, key=lambda row: (_sort_key(row, 0), _sort_key(row, 8)))


def _sort_key(row: tuple, digits: int = 17) -> list[tuple]:
    """Return a nulls-first sort key with floats rounded to ``digits`` significant digits.

    Float values are ignored when ``digits`` is 0.
    """

    def round_if_float(value: Any) -> Any:
        if isinstance(value, float):
            return float(f"{value:.{digits}g}") if digits else 0
        return value

    return [(value is not None, round_if_float(value)) for value in row]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)
