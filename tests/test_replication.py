"""Replication of the five collections, the two marts and the key checks."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import replication
from quarry.sources import schemas

LOADS = [
    "replicate_user_sessions",
    "replicate_event_logs",
    "replicate_support_tickets",
    "replicate_user_recommendations",
    "replicate_moderation_queue",
]


def _sessions(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_SESSIONS_SRC)


def test_first_document_wins_even_with_null_fields(spark):
    docs = _sessions(spark, [
        ("b", "s1", "u1", "2025-03-01T10:00:00Z", "2025-03-01T11:30:00Z", ["/home"], None, ["login"]),
        ("a", "s1", "u1", "2025-03-01T10:00:00Z", None, None, "mobile", None),
    ])
    rows = replication.user_sessions_rows(replication.keep_first(docs, "session_id", "_id")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.end_time, r.session_duration_minutes, r.pages_visited_count, r.pages_visited_list, r.device,
            r.actions_list) == (None, None, None, "", "mobile", "")


def test_duration_units_and_rounding(spark):
    docs = _sessions(spark, [
        ("a", "s1", "u", "2025-03-01T10:00:00Z", "2025-03-01T11:30:00.500Z", [], "tablet", []),
        ("b", "s2", "u", "2025-03-01T10:00:00", "2025-03-01T09:59:00Z", ["/a", None, "/b"], "tablet", ["x"]),
        ("c", "s3", "u", "2025-03-01T10:00:00Z", "2025-03-01T10:00:00.300Z", ["/a"], "tablet", ["x"]),
        ("d", "s4", "u", "2025-03-01T10:00:00Z", "2025-03-01T10:00:00.900Z", ["/a"], "tablet", ["x"]),
    ])
    got = {r.session_id: (r.session_duration_minutes, r.pages_visited_count, r.pages_visited_list)
           for r in replication.user_sessions_rows(docs).collect()}
    # 90.0083 min; -1 min; 0.005 min is a tie going to even 0.00; 0.015 min goes to even 0.02
    assert got == {"s1": (90.01, 0, ""), "s2": (-1.0, 3, "/a, /b"), "s3": (0.0, 1, "/a"), "s4": (0.02, 1, "/a")}


def test_open_ticket_resolution_hours(spark):
    docs = spark.createDataFrame([
        ("a", "t1", "u", "open", "payment", [], "2025-03-01T10:00:00Z", "2025-03-01T11:30:00Z"),
        ("b", "t2", "u", "closed", None, None, "2025-03-01T10:00:00Z", None),
    ], schemas.SUPPORT_TICKETS_SRC)
    got = {r.ticket_id: (r.message_count, r.resolution_time_hours) for r in replication.support_tickets_rows(docs).collect()}
    assert got == {"t1": (0, 1.5), "t2": (None, None)}


def test_event_details_columns_exist_without_codes(spark):
    docs = spark.createDataFrame([
        ("a", "e1", "2025-03-01T10:00:00Z", "click", ("/home", "menu", None, None, None, None)),
        ("b", "e2", "2025-03-01T10:00:00Z", None, None),
    ], schemas.EVENT_LOGS_SRC)
    rows = replication.event_logs_rows(docs)
    assert rows.columns == schemas.column_names(schemas.EVENT_LOGS)
    got = sorted(tuple(r) for r in rows.collect())
    assert got[1][3:] == (None, None, None, None, None, None)
    assert rows.schema["error_code"].dataType.typeName() == "integer"


def test_parse_iso_variants(spark):
    from quarry.functions import parse_iso_utc
    df = spark.createDataFrame([("2025-03-04T10:11:12Z",), ("2025-03-04T10:11:12.123Z",), ("2025-03-04T10:11:12",),
                                ("not a time",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_iso_utc("t")).collect()]
    assert got == [dt.datetime(2025, 3, 4, 10, 11, 12), dt.datetime(2025, 3, 4, 10, 11, 12, 123000),
                   dt.datetime(2025, 3, 4, 10, 11, 12), None, None]
