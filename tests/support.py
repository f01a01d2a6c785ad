"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayput.sources.catalog import Sources
from stayput.sources.files import Folder
from stayput.sources.schemas import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_data_dir(dataset: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], dataset))


def get_dirty_data_dir() -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to the same-sized ``sf0.01``."""
    return get_data_dir("odd" if Path(get_data_dir("odd")).is_dir() else "sf0.01")


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def create_arrow_table(table_name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the schema of the source table ``table_name``. Omitted columns are null."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_sources(
    spark: SparkSession, folder: Path, **tables: Sequence[Mapping[str, Any]]
) -> Sources:
    """Write all source tables to ``folder`` as Parquet. Tables that are not supplied are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return Sources(spark, str(folder))


def read_table(folder: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting ``columns``. Timestamps are in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = [
        column.to_pylist()
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*values), key=_sort_key)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(collect_sorted_tuples(actual), collect_sorted_tuples(expected))


def assert_rows_equal(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Inject a failure between the write to ``table_name`` and its commit, and assert that the block raises it."""
    original_touch = Folder.touch

    def failing_touch(folder: Folder, name: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise SimulatedJobFailure("stopped by the test")
        original_touch(folder, name)

    with mock.patch.object(Folder, "touch", failing_touch), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _is_close(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
