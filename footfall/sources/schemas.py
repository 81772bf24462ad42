"""Explicit schemas for events and tables. Readers never use schema inference."""

# The six string fields of a web-log event, in the order and casing used by producers.
EVENT_FIELDS = ("t", "intag", "evt_time", "Uid", "gender", "total_price")
EVENT_COLUMNS = tuple(name.lower() for name in EVENT_FIELDS)

_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)

RECORDS_SCHEMA = (
    "record_id bigint, partition_id bigint, offset_no bigint, arrived_at timestamp_ntz,"
    " msg_key string, msg_value string"
)
MESSAGES_SCHEMA = "message_id bigint, topic string, arrived_at timestamp_ntz, msg_key string, msg_value string"
ARCHIVE_SCHEMA = f"event_id bigint, arrived_at timestamp_ntz, {_EVENT_SCHEMA}"
LANDED_ROWS_SCHEMA = f"table_name string, {_EVENT_SCHEMA}"
SAVED_USERS_SCHEMA = "uid string, msg_value string, exit_pending boolean"
REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, endpoint string, criterion string, criterion_value string"
CONNECTORS_SCHEMA = "connector_name string, topics_regex string"
REPAIRS_SCHEMA = (
    "repair_id bigint, record_id bigint, repaired_at timestamp_ntz, msg_value string"
)
TYPED_EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"

TABLE_SCHEMAS = {
    "web_log_topic": RECORDS_SCHEMA,
    "web_log_archive": ARCHIVE_SCHEMA,
    "envelope_topics": MESSAGES_SCHEMA,
    "landed_rows": LANDED_ROWS_SCHEMA,
    "saved_user_state": SAVED_USERS_SCHEMA,
    "job_requests": REQUESTS_SCHEMA,
    "sink_connectors": CONNECTORS_SCHEMA,
    "record_repairs": REPAIRS_SCHEMA,
    "events": TYPED_EVENTS_SCHEMA,
}
