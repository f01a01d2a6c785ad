"""CSV reader that uses per-file headers and keeps every field as a string.

Spark's CSV source is unsuitable for these feeds: it applies one header to all files, cannot distinguish an
empty field from a missing one, and reads each file in a single task in multiline mode. Files are
therefore read as lines and parsed with column expressions. Quoting follows RFC 4180.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stayput.operators.lookup import lookup_join
from stayput.operators.running import running_totals
from stayput.session import materialized
from stayput.sources.lines import read_lines

MAX_RECORD_BYTES = 64 << 20

_STRETCH_BITS = 16
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_FIELD_PATTERN = '("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"'


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read and parse the CSV files at ``path``. See :func:`parse_records` for the output schema."""
    return parse_records(read_records(spark, path), columns)


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read records as ``file_name, line_no, body``, reassembling those that contain quoted line breaks.

    A quote opens a quoted field only at the start of a field; elsewhere it is a literal character. The lines of an
    unterminated record stay separate. A multiline record larger than ``max_record_bytes`` raises ``ValueError``.
    """
    lines = read_lines(spark, path).drop("received_at")
    multiline_files = materialized(
        lines.filter(_has_unclosed_quote(F.col("body"))).select("file_name").distinct()
    )
    if multiline_files.isEmpty():
        return lines
    quote_state_df = materialized(
        _with_quote_state(
            lookup_join(lines, multiline_files, ["file_name"], "left_semi")
        )
    )
    record_key = ["file_name", "record"]
    is_multiline = F.col("starts_open") | F.col("ends_open")
    fragments = materialized(
        running_totals(
            quote_state_df.filter(is_multiline),
            ["file_name"],
            ["line_no"],
            {"record": "NOT starts_open"},
            ["stretch"],
        )
    )
    record_stats = materialized(
        fragments.groupBy(record_key).agg(
            F.expr("IF(bool_and(ends_open), NULL, min(line_no)) AS first_line"),
            F.expr("sum(octet_length(body) + 1) AS bytes"),
        )
    )
    if oversized := record_stats.filter(
        f"first_line IS NOT NULL AND bytes > {max_record_bytes}"
    ).first():
        raise ValueError(
            f"the record in line {oversized.first_line} of {oversized.file_name} is too long"
        )
    reassembled_df = materialized(
        lookup_join(fragments, record_stats, record_key)
        .groupBy("file_name", F.coalesce("first_line", "line_no"))
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, body))).body, '\n')"
            )
        )
    )
    passthrough_df = lookup_join(lines, multiline_files, ["file_name"], "left_anti")
    return passthrough_df.union(
        quote_state_df.filter(~is_multiline).select(lines.columns)
    ).union(reassembled_df)


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``, which flag lines that start or end inside a quoted field.

    ``effect`` is a line's state transition: its end state for each start state. Transitions are composed within
    chunks of lines (``stretch``) and then across the chunks of a file, so no task has to read a whole file.
    """
    body = F.col("body")
    chunk_key = ["file_name", "stretch"]
    transition = F.array(
        _has_unclosed_quote(body), _has_unclosed_quote(F.concat(F.lit('"'), body))
    )
    transitions_df = lines.withColumns(
        {"effect": transition, "stretch": F.shiftright("line_no", _STRETCH_BITS)}
    ).withColumn(
        "before",
        _compose_preceding_transitions(
            Window.partitionBy(chunk_key).orderBy("line_no")
        ),
    )
    cumulative_transition = F.array(
        *[_apply_quote_transition("effect", F.col("before")[state]) for state in (0, 1)]
    )
    chunk_start_states = (
        transitions_df.groupBy(chunk_key)
        .agg(F.max_by(cumulative_transition, "line_no").alias("effect"))
        .select(
            *chunk_key,
            _compose_preceding_transitions(
                Window.partitionBy("file_name").orderBy("stretch")
            )[0].alias("opening"),
        )
    )
    return (
        transitions_df.join(chunk_start_states, chunk_key)
        .withColumn("starts_open", _apply_quote_transition("before", F.col("opening")))
        .select(
            *lines.columns,
            "stretch",
            "starts_open",
            _apply_quote_transition("effect", F.col("starts_open")).alias("ends_open"),
        )
    )


def _apply_quote_transition(effect: str, starts_open: Column) -> Column:
    return F.col(effect)[starts_open.cast("int")]


def _compose_preceding_transitions(window: WindowSpec) -> Column:
    """Compose the ``effect`` of all preceding rows: take the last constant transition and apply later toggles."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    from_closed = F.col("effect")[0]
    from_open = F.col("effect")[1]
    is_toggled = (
        F.coalesce(F.count_if(from_closed & ~from_open).over(preceding), F.lit(0)) % 2
        == 1
    )
    base_state = F.last(
        F.when(from_closed == from_open, from_closed != is_toggled), ignorenulls=True
    ).over(preceding)
    return F.array(
        *[F.coalesce(base_state, F.lit(state)) != is_toggled for state in (False, True)]
    )


def parse_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``file_name, line_no, body`` rows into string columns, using line 1 of each file as its header.

    Returns ``file_name``, ``line_no``, the file's ``header`` and ``columns``. An empty field is ``''``; a
    field missing from the header or the record is null. For duplicate header names, the last column is used.
    """
    trimmed_df = records.select(
        "file_name", "line_no", F.regexp_replace("body", r"\r\z", "").alias("body")
    )
    column_indices_sql = ", ".join(
        f"int(size(header) - nullif(array_position(reverse(header), '{name}'), 0))"
        for name in columns
    )
    headers = (
        trimmed_df.filter("line_no = 1")
        .select("file_name", _fields("body").alias("header"))
        .withColumn("places", F.expr(f"array({column_indices_sql})"))
    )
    return (
        lookup_join(
            trimmed_df.filter("line_no > 1 AND body <> ''"),
            headers,
            ["file_name"],
            "inner",
        )
        .withColumn("fields", _fields("body"))
        .selectExpr(
            "file_name",
            "line_no",
            "header",
            *[
                f"get(fields, places[{index}]) AS `{name}`"
                for index, name in enumerate(columns)
            ],
        )
    )


def _fields(record: str) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"'),
            F.concat(unescaped, F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "")),
        ).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)),
        unquote,
    )
    return F.when(F.contains(record, F.lit('"')), parsed_fields).otherwise(
        F.split(record, ",")
    )
