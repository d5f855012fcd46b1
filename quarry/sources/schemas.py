"""Declared schemas of every input and target table.

Inputs are read with these schemas rather than inferred ones, so a file that lacks a field still
produces the column (as NULL) and a file with extra fields cannot change the output.
"""

from __future__ import annotations

# Sensor export, as received: every value as text except the integer temperature.
IOT_READINGS = "id STRING, room_id STRING, noted_date STRING, temp INT, out_in STRING"

# Target of the sensor loads; partitioned by `date` when created by the load jobs.
TEMPERATURE_READINGS = (
    "id STRING, room_id STRING, noted_date TIMESTAMP_NTZ, temp INT, out_in STRING, date DATE"
)

USER_SESSIONS_SRC = (
    "_id STRING, session_id STRING, user_id STRING, start_time STRING, end_time STRING, "
    "pages_visited ARRAY<STRING>, device STRING, actions ARRAY<STRING>"
)

EVENT_LOGS_SRC = (
    "_id STRING, event_id STRING, timestamp STRING, event_type STRING, "
    "details STRUCT<page: STRING, element: STRING, product_id: STRING, amount: DOUBLE, "
    "query: STRING, code: INT>"
)

SUPPORT_TICKETS_SRC = (
    "_id STRING, ticket_id STRING, user_id STRING, status STRING, issue_type STRING, "
    "messages ARRAY<STRUCT<sender: STRING, message: STRING, timestamp: STRING>>, "
    "created_at STRING, updated_at STRING"
)

USER_RECOMMENDATIONS_SRC = (
    "_id STRING, user_id STRING, recommended_products ARRAY<STRING>, last_updated STRING"
)

MODERATION_QUEUE_SRC = (
    "_id STRING, review_id STRING, user_id STRING, product_id STRING, review_text STRING, "
    "rating INT, moderation_status STRING, flags ARRAY<STRING>, submitted_at STRING"
)

NUTRITION_XML = "doc_id BIGINT, file_name STRING, xml STRING"
PETS_JSON = "doc_id BIGINT, file_name STRING, json STRING"

# Replicated tables; the first column is the primary key.
USER_SESSIONS = (
    "session_id STRING, user_id STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "session_duration_minutes DOUBLE, pages_visited_count INT, pages_visited_list STRING, "
    "device STRING, actions_list STRING"
)
EVENT_LOGS = (
    "event_id STRING, timestamp TIMESTAMP_NTZ, event_type STRING, page STRING, element STRING, "
    "product_id STRING, amount DOUBLE, query STRING, error_code INT"
)
SUPPORT_TICKETS = (
    "ticket_id STRING, user_id STRING, status STRING, issue_type STRING, message_count INT, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, resolution_time_hours DOUBLE"
)
USER_RECOMMENDATIONS = (
    "user_id STRING, recommended_count INT, recommended_products_list STRING, "
    "last_updated TIMESTAMP_NTZ"
)
MODERATION_QUEUE = (
    "review_id STRING, user_id STRING, product_id STRING, review_text STRING, rating INT, "
    "moderation_status STRING, flags_list STRING, submitted_at TIMESTAMP_NTZ"
)

EVENT_SESSIONS_SRC = "link_id BIGINT, event_id STRING, session_id STRING"
MODERATION_DECISIONS_SRC = "decision_id BIGINT, review_id STRING, decision STRING, decided_at STRING"

DM_USER_ACTIVITY = (
    "user_id STRING, total_sessions BIGINT, total_session_duration_min DECIMAL(18,2), "
    "avg_session_duration_min DECIMAL(18,2), total_pages_visited BIGINT, "
    "first_session TIMESTAMP_NTZ, last_session TIMESTAMP_NTZ, most_common_device STRING"
)
DM_SUPPORT_EFFICIENCY = (
    "status STRING, issue_type STRING, ticket_count BIGINT, avg_resolution_time_hours DECIMAL(18,2), "
    "min_resolution_time_hours DECIMAL(18,2), max_resolution_time_hours DECIMAL(18,2), "
    "open_tickets_count BIGINT"
)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL string (nested types may contain commas)."""
    names, depth, token = [], 0, ""
    for ch in ddl + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split()[0].strip("`"))
            token = ""
        else:
            token += ch
    return names
