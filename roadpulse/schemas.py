"""Explicit schemas for all inputs. Schema inference is never used."""

PING_SCHEMA = (
    "vehicle_id string, timestamp_text string, latitude double, longitude double, speed double, "
    "segment_id_actual string, received_at timestamp"
)
# Fields of a serialised ping, in Avro record order.
PAYLOAD_SCHEMA = (
    "vehicle_id string, timestamp string, latitude double, longitude double, speed double, "
    "segment_id_actual string"
)
MESSAGE_SCHEMA = "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, received_at timestamp"
LANDED_PING_SCHEMA = (
    "msg_partition int, msg_offset bigint, vehicle_id string, event_time timestamp, latitude double, "
    "longitude double, speed float, segment_id_actual string, received_at timestamp"
)
SEGMENT_SCHEMA = (
    "segment_id string, ord bigint, lat double, lon double, segment_name string, district string, "
    "polyline array<struct<lat: double, lon: double>>"
)
STATUS_SCHEMA = (
    "segment_id string, window_start timestamp, window_end timestamp, avg_speed float, "
    "vehicle_count int, status string"
)
HISTORY_SCHEMA = f"{STATUS_SCHEMA}, processing_time timestamp"
UPDATE_SCHEMA = f"epoch_id bigint, {STATUS_SCHEMA}"
STATE_ENTRY_SCHEMA = "state_key string, state_value string"
STATE_POLL_SCHEMA = f"polled_at timestamp, {STATE_ENTRY_SCHEMA}"
INCIDENT_REPORT_SCHEMA = "report_id bigint, segment_id string, started_at timestamp, ended_at timestamp, kind string"
STATE_DOCUMENT_SCHEMA = (
    "avg_speed double, vehicle_count int, status string, window_end string"
)

STATUS_COLUMNS = (
    "segment_id",
    "window_start",
    "window_end",
    "avg_speed",
    "vehicle_count",
    "status",
)
HISTORY_COLUMNS = (*STATUS_COLUMNS, "processing_time")
STATE_COLUMNS = ("segment_id", "avg_speed", "vehicle_count", "status", "window_end")
WINDOW_KEY = ("segment_id", "window_start")
# Pings have no unique ID, so these columns form the deduplication key.
READING_COLUMNS = ("vehicle_id", "event_time", "latitude", "longitude", "speed")

TABLE_SCHEMAS = {
    "pings": PING_SCHEMA,
    "avro_messages": MESSAGE_SCHEMA,
    "json_messages": MESSAGE_SCHEMA,
    "road_segments": SEGMENT_SCHEMA,
    "status_history": HISTORY_SCHEMA,
    "status_updates": UPDATE_SCHEMA,
    "state_entries": STATE_ENTRY_SCHEMA,
    "state_polls": STATE_POLL_SCHEMA,
    "incident_reports": INCIDENT_REPORT_SCHEMA,
}
