"""Session, event, ticket and review analytics against their reference SQL."""

from __future__ import annotations

import pytest

from quarry.plans import activity, reviews, support
from quarry.sources import schemas

QUERIES = {
    "session_page_views": activity,
    "popular_session_pages": activity,
    "popular_session_actions": activity,
    "device_daily_sessions": activity,
    "user_session_intervals": activity,
    "session_funnel": activity,
    "user_profile_summary": activity,
    "session_page_paths": activity,
    "ticket_messages": support,
    "ticket_first_response_time": support,
    "daily_ticket_intake": support,
    "ticket_backlog_by_day": support,
    "ticket_sla_breaches": support,
    "review_flag_counts": reviews,
    "product_review_summary": reviews,
    "duplicate_review_texts": reviews,
    "recommendation_product_counts": reviews,
}


def _write(spark, scratch, name, table, rows, ddl):
    path = str(scratch / name)
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{path}/{table}.parquet")
    return path


def test_funnel_reports_zero_rows_for_every_step(spark, scratch):
    rows = [
        ("1", "s1", "u", None, None, [], "tablet", ["login", "checkout"]),
        ("2", "s2", "u", None, None, [], "tablet", ["checkout", "add_to_cart", "view_product", "login"]),
        ("3", "s3", "u", None, None, [], None, None),
    ]
    src = _write(spark, scratch, "funnel", "user_sessions_src", rows, schemas.USER_SESSIONS_SRC)
    got = {(r.device, r.step_number): r.sessions for r in activity.session_funnel(spark, src).collect()}
    assert got == {("tablet", 1): 2, ("tablet", 2): 1, ("tablet", 3): 1, ("tablet", 4): 1,
                   (None, 1): 0, (None, 2): 0, (None, 3): 0, (None, 4): 0}


def test_first_response_uses_support_messages_only(spark, scratch):
    msgs = [("user", "hi", "2025-03-01T10:00:00Z"), ("support", "hello", "2025-03-01T10:45:00Z"),
            ("support", "again", "2025-03-01T10:30:00.500Z")]
    rows = [("1", "t1", "u", "open", "payment", msgs, "2025-03-01T10:00:00Z", None),
            ("2", "t2", "u", "open", "payment", [msgs[0]], "2025-03-01T10:00:00Z", None)]
    src = _write(spark, scratch, "response", "support_tickets_src", rows, schemas.SUPPORT_TICKETS_SRC)
    got = {r.ticket_id: r.first_response_minutes for r in support.ticket_first_response_time(spark, src).collect()}
    assert got["t1"] == pytest.approx(30 + 0.5 / 60) and got["t2"] is None
