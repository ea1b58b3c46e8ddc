"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimwright.schemas import INGESTION_TIME_COLUMN, Dataset

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def get_scale_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def hour(number: int) -> datetime:
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(hours=number)


def make_raw_table(dataset: Dataset, rows: Sequence[tuple]) -> pa.Table:
    """Build a raw table from rows whose last value is the ingestion time as an hour offset."""
    fields = [field.with_nullable(True) for field in to_arrow_schema(dataset.schema)]
    schema = pa.schema([*fields, pa.field(INGESTION_TIME_COLUMN, TIMESTAMP_TYPE)])
    records = [dict(zip(schema.names, (*row[:-1], hour(row[-1])))) for row in rows]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def load(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    return _sort_records([tuple(row) for row in df.collect()])


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_records(records: list[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        cells = [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in record
        ]
        return [
            (is_not_null, value if is_not_null else 0) for is_not_null, value in cells
        ]

    return sorted(records, key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected


def assert_tables_equal(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    found, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (found, expected)
    )
    assert [(f.name, f.type) for f in found.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert found.num_rows == expected.num_rows
    found_rows, expected_rows = (
        _sort_records(list(zip(*t.to_pydict().values()))) for t in (found, expected)
    )
    differences = [
        pair
        for pair in zip(found_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not differences, f"{len(differences)} rows differ, such as {differences[:3]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def force_large_table_paths(spark: SparkSession):
    """Disable auto-broadcast so that small tables take the large-table code paths."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
