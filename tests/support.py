"""Test helpers for building small tables, querying them with DuckDB and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from jamcast.sources.schemas import TABLES

START_TIME = datetime(2024, 3, 5, 10)


def make_incident(id: str | None, minutes: float | None = 30, **overrides) -> dict:
    """Build a closed incident record with the given duration; ``overrides`` replace the default column values."""
    closed_datetime = (
        None if minutes is None else str(START_TIME + timedelta(minutes=minutes))
    )
    defaults = {
        "event_cause": "accident",
        "status": "closed",
        "start_datetime": str(START_TIME),
    }
    return {"id": id, "closed_datetime": closed_datetime} | defaults | overrides


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(TABLES[table_name], timestamp_utc=False)
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **extra_tables) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def macro_f1(actual, predicted) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    scores = [
        2
        * ((actual == label) & (predicted == label)).sum()
        / max((actual == label).sum() + (predicted == label).sum(), 1)
        for label in range(3)
    ]
    return float(np.mean(scores))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalise_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> list[str]:
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values + [
            f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
        ]

    rows = [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in table.to_pylist()
    ]
    return sorted(rows, key=sort_key)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    return got == wanted
