"""Tests for log parsing and ingestion. All events and malformed lines are synthetic."""

import json
from datetime import date

from stayput.ingest import logs
from tests.support import (
    create_source_df,
    stopped_before_publishing,
    collect_sorted_tuples,
    utc,
)


def event(event_id, ts="2025-06-28T10:00:00Z", **fields) -> str:
    return json.dumps({"event_id": event_id, "ts": ts, **fields})


def create_landing_lines_df(spark, bodies):
    rows = [
        {"line_id": line_id, "file_name": "f", "body": body}
        for line_id, body in enumerate(bodies)
    ]
    return create_source_df(spark, "landing_lines", rows)


def test_parse_reports_first_applicable_rejection_reason(spark):
    bodies_by_reason = {
        "malformed": [
            "",
            "null",
            "7",
            f"[{event(1)}]",
            event(1)[:-1],
            "{'event_id': 1}",
            '{"a": NaN}',
        ],
        "bad_id": [
            "{}",
            event("1"),
            event(1.0),
            event(2**63),
            event(None, "bad"),
            event(True),
        ],
        "bad_time": [
            event(1, ts)
            for ts in (
                None,
                5,
                "2025-06-28T10:00:00",
                "2025-02-30T10:00:00Z",
                "2025-06-28",
            )
        ],
        None: [
            event(2**63 - 1),
            event(-(2**63)),
            f" {event(0)} \r",
            event(1, "2025-06-28T10:00-03:30"),
        ],
    }
    bodies_by_reason["malformed"] += [
        event(1) + suffix
        for suffix in (" junk", "]", "}", ",{}", event(2), ',{"_seal": 1}]')
    ]
    cases = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    parsed_df = logs.parse_log_lines(
        create_landing_lines_df(spark, [body for body, _ in cases])
    )
    assert [
        row[1:] for row in collect_sorted_tuples(parsed_df, "line_id", "body", "reason")
    ] == cases


def test_parse_decodes_fields_and_derives_utc_event_date(spark):
    body = event(
        7,
        "2025-06-29T08:59:59.5+09:00",
        user_id=" Ü\n",
        prod_id=12,
        kind=None,
        detail={"a": [1]},
        extra=1,
    )
    parsed_df = logs.parse_log_lines(create_landing_lines_df(spark, [body]))
    assert collect_sorted_tuples(
        parsed_df,
        "event_id",
        "user_id",
        "prod_id",
        "ts",
        "kind",
        "detail",
        "event_date",
    ) == [
        (
            7,
            " Ü\n",
            "12",
            utc("2025-06-28 23:59:59.5"),
            None,
            '{"a":[1]}',
            date(2025, 6, 28),
        )
    ]


def test_ingest_is_idempotent_across_overlapping_and_interrupted_runs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    events = logs.event_table(spark, f"{tmp_path}/events")
    quarantine = logs.quarantine_table(spark, f"{tmp_path}/quarantine")

    def run_ingest():
        logs.ingest_logs(
            logs.read_log_files(spark, str(raw_dir), collected=False),
            events,
            quarantine,
        )

    (raw_dir / "a.jsonl").write_text(f"{event(1)}\ncut {{\n{event(1)}\n")
    with stopped_before_publishing("quarantine"):
        run_ingest()
    (raw_dir / "b.jsonl").write_text(
        f"{event(1)}\n{event(2, '2025-06-01T00:00:00Z')}\n\n"
    )
    run_ingest()
    run_ingest()
    assert collect_sorted_tuples(events.read(), "event_id", "event_date") == [
        (1, date(2025, 6, 28)),
        (2, date(2025, 6, 1)),
    ]
    assert collect_sorted_tuples(
        quarantine.read(), "file_name", "line_no", "body", "reason"
    ) == [
        ("a.jsonl", 2, "cut {", "malformed"),
        ("b.jsonl", 3, "", "malformed"),
    ]
    assert all("/event_date=" in path for path in events.read().inputFiles())


def test_ingest_summary_accounts_for_every_line(spark):
    lines = [
        ("b", event(1), "2025-06-29 10:00:00"),
        ("a", event(1), "2025-06-30 10:00:00"),
        ("a", event(2), "2025-06-29 10:00:00.000001"),
        ("a", event(2, "never"), "2025-06-29 10:00:00"),
        ("c", "", "2025-06-29 10:00:00"),
    ]
    rows = [
        {
            "line_id": line_id,
            "file_name": file_name,
            "body": body,
            "received_at": utc(received_at),
        }
        for line_id, (file_name, body, received_at) in enumerate(lines)
    ]
    assert collect_sorted_tuples(
        logs.summarize_ingested_lines(create_source_df(spark, "landing_lines", rows))
    ) == [
        ("a", 3, 0, 0, 1, 1, 1, 1),
        ("b", 1, 0, 0, 0, 1, 0, 0),
        ("c", 1, 1, 0, 0, 0, 0, 0),
    ]
