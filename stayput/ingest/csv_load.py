"""Extract, transform and load CSV files into an existing table."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.functions.dates import parse_database_time
from stayput.operators.constraints import ConstraintError
from stayput.operators.lookup import lookup_join
from stayput.session import materialized
from stayput.sources.csv_files import parse_records, read_csv, read_records
from stayput.sources.jdbc import JdbcTable
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import MissingTableError, Table

Transform = Callable[[DataFrame], DataFrame]

SCORE_COLUMNS = (
    "user_id",
    "prod_id",
    "score",
    "risk_level",
    "model_version",
    "scored_at",
)

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def unchanged(records: DataFrame) -> DataFrame:
    """Return the records unchanged. This is the default transform."""
    return records


def load_csv(
    spark: SparkSession,
    path: str,
    target: Table | JdbcTable,
    transform: Transform = unchanged,
) -> None:
    """Atomically append the CSV files at ``path`` to the target table.

    Fields are mapped to columns by header name, passed to ``transform`` as strings and then cast to
    the target schema. Columns missing from every file are null or take the database default. A header
    with duplicate or unknown column names raises ``ConstraintError``.
    """
    _require_table(target)
    columns = target.columns
    records = read_csv(spark, path, columns)
    invalid_record = (
        records.filter(_has_invalid_header(columns))
        .select("file_name", "header")
        .first()
    )
    if invalid_record:
        raise ConstraintError(
            f"the header of {invalid_record.file_name} does not fit the table: {invalid_record.header}"
        )
    header_columns = {
        row.name
        for row in records.selectExpr("explode(header) AS name").distinct().collect()
    }
    if not header_columns:
        return
    df = records.select([name for name in columns if name in header_columns]).transform(
        transform
    )
    if isinstance(target, Table):
        df = df.withColumns(
            {name: F.lit(None) for name in columns if name not in df.columns}
        )
    target.append(df)


def load_score_files(
    spark: SparkSession,
    path: str,
    target: Table | JdbcTable,
    load_time: datetime,
    transform: Transform = unchanged,
) -> DataFrame:
    """Insert CSV score files into the current-score table, accepting or rejecting each file as a whole.

    The load is insert-only and idempotent. ``transform`` receives the fields as strings and must preserve
    ``file_name``, ``line_no`` and ``header``. Returns the report from :func:`validate_files`.
    """
    _require_table(target)
    lines = read_records(spark, path)
    records = materialized(
        cast_score_records(
            parse_records(lines, SCORE_COLUMNS).transform(transform), load_time
        )
    )
    existing_df = (
        target.read_by_uuid("user_id")
        if isinstance(target, JdbcTable)
        else target.read()
    )
    report = materialized(
        validate_files(
            lines.filter("line_no = 1").select("file_name"), records, existing_df
        )
    )
    accepted_files = report.filter("reason IS NULL").select("file_name")
    target.append(
        lookup_join(records, accepted_files, ["file_name"], "left_semi").select(
            *SCORE_COLUMNS
        )
    )
    return report


def cast_score_records(records: DataFrame, load_time: datetime) -> DataFrame:
    """Cast string fields to the score table schema and set ``fault`` to each record's first validation error.

    Values that cannot be cast become null. Files without a ``scored_at`` column default to ``load_time``.
    """
    has_scored_at = F.array_contains("header", "scored_at")
    typed_df = records.withColumns(
        {
            "typed_user": F.when(
                F.col("user_id").rlike(_UUID_PATTERN),
                F.translate("user_id", "ABCDEF", "abcdef"),
            ),
            "typed_score": _parse_score("score"),
            "typed_time": F.when(
                has_scored_at, parse_database_time("scored_at")
            ).otherwise(F.lit(load_time)),
            "bad_header": _has_invalid_header(SCORE_COLUMNS),
        }
    )
    return typed_df.selectExpr(
        "file_name",
        "line_no",
        "typed_user AS user_id",
        "prod_id",
        "typed_score AS score",
        "risk_level",
        "model_version",
        "typed_time AS scored_at",
        """CASE WHEN bad_header THEN 'header'
                WHEN typed_user IS NULL OR prod_id IS NULL THEN 'key'
                WHEN score IS NOT NULL AND typed_score IS NULL THEN 'score'
                WHEN scored_at IS NOT NULL AND typed_time IS NULL THEN 'time' END AS fault""",
    )


def validate_files(
    file_names: DataFrame, records: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return ``n_records`` and a rejection ``reason`` (null if accepted) for each file in ``file_names``.

    The reason is the error of the first invalid record (at ``fault_line``), otherwise ``repeated_pair``,
    ``pair_in_table`` or ``pair_in_earlier_file``. Each pair is assigned to the first valid file, by name,
    that contains it. A file is accepted only if its assigned pair count equals its record count.
    """
    file_stats = records.groupBy("file_name").agg(
        F.expr("count(*) AS n_records"),
        F.expr("min(IF(fault IS NOT NULL, struct(line_no, fault), NULL)) AS first_bad"),
    )
    valid_files = file_stats.filter("first_bad IS NULL").select("file_name")
    file_pairs = lookup_join(
        records.select("file_name", "line_no", *PAIR_KEY),
        valid_files,
        ["file_name"],
        "left_semi",
    )
    file_pairs = file_pairs.select("file_name", *PAIR_KEY).distinct()
    pair_counts = file_pairs.groupBy("file_name").agg(F.expr("count(*) AS n_pairs"))
    assigned_pair_counts = (
        file_pairs.groupBy(*PAIR_KEY)
        .agg(F.expr("min(file_name) AS file_name"))
        .join(
            existing_df.selectExpr(*PAIR_KEY, "true AS known"), list(PAIR_KEY), "left"
        )
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_owned"), F.expr("count(known) AS n_known"))
    )
    return (
        file_names.join(file_stats, "file_name", "left")
        .fillna({"n_records": 0})
        .join(pair_counts, "file_name", "left")
        .join(assigned_pair_counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "n_records",
            """CASE WHEN first_bad IS NOT NULL THEN concat('bad_', first_bad.fault)
                    WHEN n_pairs < n_records THEN 'repeated_pair'
                    WHEN n_known > 0 THEN 'pair_in_table'
                    WHEN coalesce(n_owned, 0) < n_records THEN 'pair_in_earlier_file' END AS reason""",
            "first_bad.line_no AS fault_line",
        )
    )


def _require_table(target: Table | JdbcTable) -> None:
    if not target.exists():
        raise MissingTableError(
            "the target table does not exist, and a load never creates it"
        )


def _has_invalid_header(columns: Sequence[str]) -> Column:
    """Check whether the header has duplicate names or names not in ``columns``."""
    return F.size(F.array_intersect("header", F.lit(list(columns)))) < F.size("header")


def _parse_score(column: str) -> Column:
    # Check the magnitude as a double first: rounding "1e-999999999" as a decimal would stall the task.
    magnitude_sql = f"abs(try_cast({column} AS double))"
    score_sql = f"CASE WHEN {magnitude_sql} < 1e-5 THEN 0 WHEN {magnitude_sql} < 10 THEN try_cast({column} AS decimal(5,4)) END"
    return F.when(
        F.col(column).rlike(_NUMBER_PATTERN),
        F.expr(f"CAST({score_sql} AS decimal(5,4))"),
    )
