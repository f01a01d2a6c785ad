"""Tests for CSV parsing, type casting and loading. All IDs and malformed files are synthetic."""

import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayput.ingest import queries
from stayput.ingest.csv_load import (
    SCORE_COLUMNS,
    load_csv,
    load_score_files,
    cast_score_records,
)
from stayput.operators.constraints import ConstraintError
from stayput.session import session_conf, create_small_df
from stayput.sources import csv_files, landing
from stayput.sources.csv_files import parse_records, read_csv, read_records
from stayput.sources.lines import read_lines
from stayput.sources.tables import MissingTableError, Table
from stayput.warehouse import Warehouse
from tests.support import (
    get_data_dir,
    create_source_df,
    read_table,
    stopped_before_publishing,
    collect_sorted_tuples,
    utc,
    write_sources,
)

LOAD_TIME = utc("2025-06-30 12:00")
HEADER = ",".join(SCORE_COLUMNS)


def user(index: int) -> str:
    return f"abcdef00-0000-4000-8000-{index:012d}"


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def parse_typed_scores(spark, header, data_lines):
    lines = [
        ("file", line_no, body) for line_no, body in enumerate([header, *data_lines], 1)
    ]
    records_df = parse_records(
        create_small_df(spark, lines, "file_name string, line_no int, body string"),
        SCORE_COLUMNS,
    )
    return cast_score_records(records_df, LOAD_TIME)


def test_read_across_input_splits_matches_python_csv_module(spark, tmp_path):
    rng, buffer = random.Random(3), io.StringIO()
    fragments = ["", " ", "a", ",", '"', "\n", "\r\n", "\n\n", "\\", "해지", " "]
    writer = csv.writer(buffer)
    writer.writerow(["c", "other", "a", "b", "a"])
    for _ in range(600):
        writer.writerow(
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 4)))
                for _ in range(rng.randint(0, 6))
            ]
        )
    files = {
        "random 100%+.csv": buffer.getvalue(),
        "plain.csv": 'a,b\n1,\n\n2,""\n3\n4,5,6',
        "header only.csv": "a,b,c\n",
        "empty.csv": "",
    }
    expected = [
        (name, row.get("a"), row.get("b"), row.get("c"))
        for name, content in files.items()
        for row in csv.DictReader(io.StringIO(content, newline=""))
    ]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_sorted_tuples(
            read_csv(spark, write_files(tmp_path, files), "abc"),
            "file_name",
            "a",
            "b",
            "c",
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_only_leading_quote_starts_quoted_field(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_STRETCH_BITS", 2)
    rng = random.Random(5)
    fragments = ["a", "a", ",", '"', '"', '""', "\n", "\n"]
    # The last line of each random file closes any open quoted field without starting a new one.
    files = {
        f"{n}.csv": "a,b\n" + "".join(rng.choices(fragments, k=400)) + '\nx"x\n'
        for n in range(6)
    }
    files["inches.csv"] = 'a,b\n1,TV 55" plan\n2,b\n3,c\n4,Tab 10" plan\n5,e\n'
    expected = [
        (name, row["a"], row["b"])
        for name, content in files.items()
        for row in csv.DictReader(io.StringIO(content, newline=""))
    ]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = collect_sorted_tuples(
            read_csv(spark, write_files(tmp_path, files), "ab"), "file_name", "a", "b"
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_unclosed_quote_preserves_later_lines_and_oversized_record_raises(
    spark, tmp_path
):
    folder = write_files(tmp_path, {"one.csv": 'a\n"x\ny"\n"open\nnext\n'})
    assert collect_sorted_tuples(read_csv(spark, folder, "a"), "line_no", "a") == [
        (2, "x\ny"),
        (4, '"open'),
        (5, "next"),
    ]
    with pytest.raises(ValueError, match="line 2 of one.csv"):
        read_records(spark, folder, max_record_bytes=5)


def test_all_readers_treat_bom_as_part_of_header(spark, tmp_path):
    csv_lines = ["\ufeffuser_id,prod_id", f"{user(1)},P"]
    landing_rows = [
        {"feed": "metrics", "file_name": "a.csv", "line_no": n, "body": body}
        for n, body in enumerate(csv_lines, 1)
    ]
    folder = write_sources(spark, tmp_path, landing_lines=landing_rows).folder
    assert collect_sorted_tuples(
        queries.csv_extract(spark, folder), "user_id", "prod_id"
    ) == [(None, "P")]
    assert collect_sorted_tuples(
        queries.csv_transform_validate(spark, folder), "fault"
    ) == [("header",)]
    assert collect_sorted_tuples(queries.csv_load_report(spark, folder)) == [
        ("a.csv", 1, "bad_header", 2)
    ]


def test_load_report_includes_files_without_records(spark):
    folder = get_data_dir("sf0.01")
    file_names = {
        line["file_name"]
        for line in read_table(folder, "landing_lines")
        if line["feed"] == "metrics"
    }
    record_counts = dict(
        collect_sorted_tuples(
            queries.csv_load_report(spark, folder), "file_name", "n_records"
        )
    )
    assert set(record_counts) == file_names and 0 in record_counts.values()


def test_reading_single_file_preserves_file_name(spark, tmp_path):
    folder = write_files(
        tmp_path, {"one.csv": 'a\n"x\ny"\nz\n', "two.csv": "a\nother\n"}
    )
    records_df = read_csv(spark, f"{folder}/one.csv", ["a"])
    assert collect_sorted_tuples(records_df, "file_name", "line_no", "a") == [
        ("one.csv", 2, "x\ny"),
        ("one.csv", 4, "z"),
    ]


def test_landing_lines_round_trip_through_part_files(spark, tmp_path):
    lines = [
        (name, line_no, f"line {line_no}")
        for name in ("_a/b=c 5%+.csv", "해지.csv")
        for line_no in range(1, 40)
    ]
    landing_df = create_small_df(
        spark, lines[::-1], "file_name string, line_no int, body string"
    )
    with session_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"},
    ):
        landing.unpack_files(landing_df, f"{tmp_path}/files")
    assert len(list(tmp_path.glob("files/*/piece=*"))) >= 13
    assert (
        collect_sorted_tuples(
            read_lines(spark, f"{tmp_path}/files"), "file_name", "line_no", "body"
        )
        == lines
    )


def test_scores_are_rounded_to_column_scale(spark):
    cases = {
        " +1.5e-1 ": "0.15",
        ".00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999999999999999999999999999999999999999": "0",
        "9.99994": "9.9999",
        "5.": "5",
        "0e999": "0",
        "1e-999999999": "0",
        **dict.fromkeys(
            ["9.99995", "-10", "1e999999999", "", "NaN", "1d", "0x1", "\t1", "83%"]
        ),
    }
    rows = collect_sorted_tuples(
        parse_typed_scores(
            spark, "user_id,prod_id,score", [f"{user(1)},P,{text}" for text in cases]
        )
    )
    assert [(row[4], row[7], row[8]) for row in rows] == [
        (Decimal(value), LOAD_TIME, None) if value else (None, LOAD_TIME, "score")
        for value in cases.values()
    ]


def test_timestamps_without_time_zone_default_to_utc(spark):
    cases = {
        "2025-06-01 10:00:00": utc("2025-06-01 10:00"),
        "2025-06-01T10:00:00.25+09:00": utc("2025-06-01 01:00:00.25"),
        "2024-02-29T23:59:59Z": utc("2024-02-29 23:59:59"),
        **dict.fromkeys(
            [
                "2025-02-29 00:00:00",
                "2025-06-01",
                "2025-06-01 24:00:00",
                "2025-06-01 10:00:00 ",
                "",
            ]
        ),
    }
    rows = collect_sorted_tuples(
        parse_typed_scores(
            spark,
            "user_id,prod_id,scored_at",
            [f"{user(1)},P,{text}" for text in cases],
        )
    )
    assert [row[7:] for row in rows] == [
        (value, None if value else "time") for value in cases.values()
    ]


def test_reports_first_validation_error(spark):
    data_lines = [
        f"{user(1).upper()},",
        f"{user(1)}0,P,bad",
        user(1),
        f"{user(1)},P,bad,,,bad",
    ]
    assert collect_sorted_tuples(
        parse_typed_scores(spark, HEADER, data_lines), "line_no", "user_id", "fault"
    ) == [
        (2, user(1), None),
        (3, None, "key"),
        (4, user(1), "key"),
        (5, user(1), "score"),
    ]
    for header in ("user_id,prod_id,memo", "user_id,prod_id,prod_id"):
        assert collect_sorted_tuples(
            parse_typed_scores(spark, header, ["bad"]), "fault"
        ) == [("header",)]


def test_each_file_loads_atomically(spark, tmp_path):
    def build_csv(*records):
        return "".join(
            f"{line}\n"
            for line in [
                "user_id,prod_id,score",
                *(f"{user(n)},P,{score}" for n, score in records),
            ]
        )

    folder = write_files(
        tmp_path / "in",
        {
            "a.csv": build_csv((1, 0.1), (2, "bad")),
            "b.csv": build_csv((1, 0.2), (3, 0.3)),
            "c.csv": build_csv((4, 0.4), (0, 0.4)),
            "d.csv": build_csv((4, 0.5), (5, 0.5)),
            "e.csv": build_csv((6, 0.6), (6, 0.6)),
        },
    )
    target = Warehouse(spark, str(tmp_path)).current_scores
    with pytest.raises(MissingTableError):
        load_score_files(spark, folder, target, LOAD_TIME)
    target.replace(
        create_source_df(
            spark, "ai_user_metrics", [{"user_id": user(0), "prod_id": "P"}]
        )
    )
    with stopped_before_publishing("ai_user_metrics"):
        load_score_files(spark, folder, target, LOAD_TIME)
    assert target.read().count() == 1

    report_df = load_score_files(
        spark, folder, target, LOAD_TIME, lambda df: df.fillna({"risk_level": "low"})
    )
    assert collect_sorted_tuples(report_df) == [
        ("a.csv", 2, "bad_score", 3),
        ("b.csv", 2, None, None),
        ("c.csv", 2, "pair_in_table", None),
        ("d.csv", 2, "pair_in_earlier_file", None),
        ("e.csv", 2, "repeated_pair", None),
    ]
    load_score_files(spark, folder, target, LOAD_TIME)
    assert collect_sorted_tuples(target.read(), "user_id", "score", "risk_level") == [
        (user(0), None, None),
        (user(1), Decimal("0.2"), "low"),
        (user(3), Decimal("0.3"), "low"),
    ]


def test_load_csv_matches_columns_by_name(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/table", "number int, word string, unused date")
    target.create_if_missing()
    folder = write_files(
        tmp_path / "in", {"a.csv": "word,number\n x ,1\n", "b.csv": "number\n2\n"}
    )
    load_csv(spark, folder, target, lambda df: df.withColumn("word", F.trim("word")))
    write_files(tmp_path / "in", {"c.csv": "number,memo\n3,m\n"})
    with pytest.raises(ConstraintError, match="c.csv"):
        load_csv(spark, folder, target)
    assert collect_sorted_tuples(target.read()) == [(1, "x", None), (2, None, None)]
