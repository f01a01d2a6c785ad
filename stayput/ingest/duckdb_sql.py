"""DuckDB reference implementations of the ingest queries."""

from stayput.functions.duckdb_sql import (
    RUN_TIME,
    day,
    is_active,
    json_string,
    pair_join_condition,
)

_SCORE_COLUMNS = [
    "user_id",
    "prod_id",
    "score",
    "risk_level",
    "model_version",
    "scored_at",
]
_FIELDS_BY_NAME = ", ".join(
    f"r.fields[len(h.fields) + 1 - list_position(list_reverse(h.fields), '{name}')] AS {name}"
    for name in _SCORE_COLUMNS
)

_CSV_RECORDS = rf"""
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(body, '\r$', '') AS body
    FROM landing_lines WHERE feed = 'metrics'),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines)
SELECT r.file_name, r.line_no, h.fields AS header, {_FIELDS_BY_NAME}
FROM split r JOIN split h ON h.file_name = r.file_name AND h.line_no = 1
WHERE r.line_no > 1 AND r.body <> ''
"""

CSV_EXTRACT_SQL = f"SELECT * EXCLUDE (line_no, header) FROM ({_CSV_RECORDS})"

CSV_TRANSFORM_VALIDATE_SQL = rf"""
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(user_id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}')
             THEN lower(user_id) END AS typed_user,
        CASE WHEN regexp_full_match(score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN TRY_CAST(round(TRY_CAST(trim(score) AS DECIMAL(38, 20)), 4) AS DECIMAL(5, 4))
        END AS typed_score,
        CASE WHEN NOT list_contains(header, 'scored_at') THEN {RUN_TIME}
             WHEN regexp_full_match(scored_at, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
             THEN TRY_CAST(scored_at || 'Z' AS TIMESTAMPTZ)
             WHEN regexp_full_match(
                 scored_at, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN TRY_CAST(scored_at AS TIMESTAMPTZ) END AS typed_time
    FROM ({_CSV_RECORDS}))
SELECT file_name, line_no, typed_user AS user_id, prod_id, typed_score AS score, risk_level, model_version,
       typed_time AS scored_at,
       CASE WHEN len(list_distinct(header)) < len(header) OR NOT list_has_all({_SCORE_COLUMNS}, header)
            THEN 'header'
            WHEN typed_user IS NULL OR prod_id IS NULL THEN 'key'
            WHEN typed.score IS NOT NULL AND typed_score IS NULL THEN 'score'
            WHEN typed.scored_at IS NOT NULL AND typed_time IS NULL THEN 'time' END AS fault
FROM typed
"""

METRICS_CSV_LOAD_SQL = f"""
WITH records AS ({CSV_TRANSFORM_VALIDATE_SQL}),
valid AS (SELECT * FROM records QUALIFY count(fault) OVER (PARTITION BY file_name) = 0),
refused AS (
    SELECT file_name FROM valid r
    WHERE EXISTS (SELECT 1 FROM ai_user_metrics m WHERE {pair_join_condition("m", "r")})
       OR EXISTS (SELECT 1 FROM valid o
                  WHERE {pair_join_condition("o", "r")} AND (o.file_name, o.line_no) < (r.file_name, r.line_no)))
SELECT {", ".join(_SCORE_COLUMNS)} FROM ai_user_metrics
UNION ALL
SELECT {", ".join(_SCORE_COLUMNS)} FROM valid WHERE file_name NOT IN (SELECT file_name FROM refused)
"""

PARSED_LOG_LINES_SQL = rf"""
WITH objects AS (
    SELECT line_id, file_name, line_no, body, received_at,
           CASE WHEN json_valid(body) AND ltrim(body) LIKE '{{%' THEN body END AS event
    FROM landing_lines WHERE feed = 'logs'),
decoded AS (
    SELECT *,
        CASE WHEN json_type(event, '$.event_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(event, '$.event_id') AS BIGINT) END AS event_id,
        CASE WHEN regexp_full_match({json_string("event", "$.ts")},
                                    '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
             THEN TRY_CAST(json_extract_string(event, '$.ts') AS TIMESTAMPTZ) END AS ts,
        json_extract_string(event, '$.user_id') AS user_id,
        json_extract_string(event, '$.prod_id') AS prod_id,
        json_extract_string(event, '$.kind') AS kind,
        json_extract_string(event, '$.detail') AS detail
    FROM objects)
SELECT *, {day("ts")} AS event_date,
       CASE WHEN event IS NULL THEN 'malformed' WHEN event_id IS NULL THEN 'bad_id'
            WHEN ts IS NULL THEN 'bad_time' END AS reason,
       reason IS NULL AND line_id = min(line_id) OVER (PARTITION BY reason, event_id) AS accepted
FROM decoded
"""

LOG_INGEST_SQL = f"""
SELECT event_id, user_id, prod_id, ts, kind, detail, received_at, event_date
FROM ({PARSED_LOG_LINES_SQL}) WHERE accepted
"""

LOG_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no::BIGINT AS line_no, body, received_at, reason
FROM ({PARSED_LOG_LINES_SQL}) WHERE reason IS NOT NULL
"""

LOG_INGEST_REPORT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (reason = 'malformed') AS malformed,
       count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (accepted) AS accepted,
       count(*) FILTER (reason IS NULL AND NOT accepted) AS repeated,
       count(*) FILTER (accepted AND received_at > ts + INTERVAL 24 HOUR) AS late
FROM ({PARSED_LOG_LINES_SQL}) GROUP BY file_name
"""

SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source, (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_events,
       count(*) FILTER (user_id IS NULL OR prod_id IS NULL) AS null_key,
       count(*) FILTER (ts IS NULL) AS null_ts,
       count(*) FILTER (user_id IS NOT NULL AND prod_id IS NOT NULL AND NOT known) AS unknown_pair,
       count(*) FILTER (known AND ts IS NOT NULL AND NOT active) AS inactive
FROM (SELECT *, EXISTS (SELECT 1 FROM subscriptions s WHERE {pair_join_condition("s", "e")}) AS known,
             {is_active("e", day("e.ts"))} AS active
      FROM (SELECT DISTINCT * FROM {table}) e)
""" for table in ("payments", "plan_events", "behavior_logs"))
