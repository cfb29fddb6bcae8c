"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.sources.inputs import INPUT_SCHEMAS


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp. The tests treat naive values as UTC."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from records. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from records, filling missing fields with null."""
    return spark.createDataFrame(
        make_arrow_table(schema, records), INPUT_SCHEMAS.get(schema, schema)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, as they may have rounding errors."""

    def nulls_first_key(value: object) -> tuple:
        if isinstance(value, (list, tuple)):
            return (1, [nulls_first_key(item) for item in value])
        return (0,) if value is None else (1, value)

    def sort_key(row: tuple) -> list:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [nulls_first_key(exact_values), nulls_first_key(row)]

    return sorted(records, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value: object) -> object:
        return value.astimezone(UTC) if getattr(value, "tzinfo", None) else value

    return list(
        zip(*(map(normalize_timezone, column.to_pylist()) for column in table.columns))
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of input records read by its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def read_visible_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under `directory`, keyed by relative path."""
    paths = (path for path in directory.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}
