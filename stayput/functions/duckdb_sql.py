"""SQL fragments shared by the ``duckdb_sql`` modules.

Each package has reference implementations of its queries in simple DuckDB SQL, over views named after
the input tables. They are not meant to scale; the tests compare the Spark jobs' results against them.
"""

LAST_DAY = "DATE '2025-06-30'"
RUN_TIME = "TIMESTAMPTZ '2025-06-30 12:00:00+00'"


def day(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def pair_join_condition(left: str, right: str) -> str:
    return f"{left}.user_id = {right}.user_id AND {left}.prod_id = {right}.prod_id"


def period_contains(date_expr: str) -> str:
    return f"sbsc_start_dt <= {date_expr} AND coalesce(sbsc_end_dt, DATE '9999-12-31') > {date_expr}"


def is_active(alias: str, date_expr: str) -> str:
    return f"EXISTS (SELECT 1 FROM subscriptions s WHERE {pair_join_condition('s', alias)} AND {period_contains(date_expr)})"


def label(alias: str, date_expr: str) -> str:
    return f"""(SELECT CAST(max(coalesce(sbsc_end_dt, DATE '9999-12-31')) <= {date_expr} + 7 AS INTEGER)
                FROM subscriptions s
                WHERE {pair_join_condition('s', alias)} AND {period_contains(date_expr)} AND {date_expr} + 7 <= {LAST_DAY})"""


def level(score: str) -> str:
    return f"CASE WHEN {score} >= 0.7 THEN 'high' WHEN {score} >= 0.4 THEN 'medium' ELSE 'low' END"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def tokens(text: str) -> str:
    return f"regexp_extract_all({ascii_lower(text)}, '[a-z0-9가-힣]+')"


def json_string(text: str, path: str) -> str:
    return f"CASE WHEN json_type({text}, '{path}') = 'VARCHAR' THEN json_extract_string({text}, '{path}') END"
