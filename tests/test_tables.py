"""Test that table writes are atomic, even when interrupted or retried."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from stayput.operators.constraints import ConstraintError
from stayput.session import create_small_df
from stayput.sources import tables
from stayput.sources.tables import (
    CounterTable,
    DatePartitionedTable,
    KeyedTable,
    MissingTableError,
    Table,
)
from tests.support import stopped_before_publishing, collect_sorted_tuples

SCHEMA = "name string, version int, day date"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def test_table_is_readable_only_after_first_write(spark, tmp_path, rows):
    table = Table(spark, f"{tmp_path}/odd [name] 100%", SCHEMA)
    with pytest.raises(MissingTableError):
        table.read()
    table.create_if_missing()
    assert table.read().isEmpty()
    table.append(rows(("a", 1, MONDAY)))
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY)]


def test_interrupted_writes_are_invisible_and_retries_are_idempotent(
    spark, tmp_path, rows
):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, partition_by="day")
    table.replace(rows(("a", 1, MONDAY)))
    for write in (partial(table.append, tag="second"), table.replace):
        with stopped_before_publishing("table"):
            write(rows(("b", 2, TUESDAY)))
        assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY)]
    for _ in range(2):
        assert collect_sorted_tuples(
            table.append(rows(("b", 2, TUESDAY)), "second")
        ) == [("b", 2, TUESDAY)]
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY), ("b", 2, TUESDAY)]


def test_rejects_conflicting_concurrent_write(spark, tmp_path, rows, monkeypatch):
    slow_writer, fast_writer = (Table(spark, str(tmp_path), SCHEMA) for _ in range(2))
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_, **__: fast_writer.create_if_missing()
    )
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.append(rows(("a", 1, MONDAY)))
    assert len(slow_writer.commits()) == 1


def test_reads_have_snapshot_isolation(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1, None)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("day", "version + 1 AS version", "name"))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1, None)], [("a", 2, None)])


def test_upsert_keeps_highest_version_before_and_after_compaction(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], version=["version"])
    table.MERGE_WIDTH = 2
    table.replace(
        rows(("newer", 5, MONDAY), ("tied", 5, MONDAY), ("unknown", None, MONDAY))
    )
    table.upsert(
        rows(("newer", 4, TUESDAY), ("tied", 5, TUESDAY), ("unknown", 0, TUESDAY))
    )
    expected = [("newer", 5, MONDAY), ("tied", 5, TUESDAY), ("unknown", 0, TUESDAY)]
    assert collect_sorted_tuples(table.read()) == expected
    table.upsert(rows(("added", 1, None)))
    assert table.commits()[-1].kind == "merge"
    assert collect_sorted_tuples(table.read()) == [("added", 1, None), *expected]


@pytest.mark.parametrize("second", ["a", None])
def test_duplicate_or_null_key_is_not_committed(spark, tmp_path, rows, second):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    with pytest.raises(ConstraintError):
        table.replace(rows(("a", 1, None), (second, 2, None)))
    assert not table.exists()


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, rows):
    table = DatePartitionedTable(
        spark, f"{tmp_path}/table", SCHEMA, "day", ["name", "day"]
    )
    table.replace_days(
        rows(("a", 1, MONDAY), ("a", 1, TUESDAY), ("b", 1, TUESDAY)), [MONDAY, TUESDAY]
    )
    monday_files = table.read(last=MONDAY).inputFiles()
    with stopped_before_publishing("table"):
        table.replace_days(rows(("x", 9, MONDAY)), [MONDAY])
    table.replace_days(rows(("a", 2, TUESDAY)), [TUESDAY])
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY), ("a", 2, TUESDAY)]
    assert table.read(last=MONDAY).inputFiles() == monday_files

    table.replace_days(rows(), [TUESDAY])
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY)]
    assert table.read(TUESDAY).isEmpty()
    with pytest.raises(ConstraintError, match="outside"):
        table.replace_days(rows(("a", 3, MONDAY)), [TUESDAY])


def test_multilevel_compaction_preserves_counts_and_tags(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "_MARKERS_PER_FOLDER", 3)
    monkeypatch.setattr(Table, "MERGE_WIDTH", 2)
    table, reader = (
        CounterTable(spark, str(tmp_path), SCHEMA, ["name", "day"], day="day")
        for _ in range(2)
    )
    for increment in (1, 2, 4, 8, 16, 2):
        table.append(
            rows(("a", increment, MONDAY), ("a", 1, TUESDAY)), f"batch-{increment}"
        )
        assert reader.commits() == table.commits()
    assert collect_sorted_tuples(reader.read()) == [
        ("a", 5, TUESDAY),
        ("a", 31, MONDAY),
    ]
    assert collect_sorted_tuples(reader.read([MONDAY])) == [("a", 31, MONDAY)]
    assert len(reader.read().inputFiles()) == 4
