"""Record layout of a web-server request log.

A log record is one flat JSON object per HTTP request. Nothing in it is a key:
client retries reuse `request_id`, and collectors may deliver the same record
more than once. Every column may be NULL except `request_id`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 23 record columns in table order, with their Spark types.
LOG_COLUMNS: list[tuple[str, str]] = [
    ("request_id", "string"),
    ("timestamp", "string"),
    ("user", "string"),
    ("user_role", "string"),
    ("department", "string"),
    ("ip_address", "string"),
    ("method", "string"),
    ("endpoint", "string"),
    ("status_code", "string"),
    ("response_time", "bigint"),
    ("user_agent", "string"),
    ("device", "string"),
    ("browser", "string"),
    ("referrer", "string"),
    ("bytes_sent", "bigint"),
    ("bytes_received", "bigint"),
    ("suspicious_pattern", "string"),
    ("suspicious_action", "string"),
    ("severity", "string"),
    ("failed_attempts", "bigint"),
    ("requests_per_minute", "bigint"),
    ("malicious_payload", "string"),
    ("label", "bigint"),
]

LOG_COLUMN_NAMES: list[str] = [name for name, _ in LOG_COLUMNS]

# Fields that describe the request itself, in the order they are written to
# text features. The annotation fields (pattern, action, severity and the
# pattern-specific counters) exist only on labelled rows, so featurizing them
# leaks the label; `label` and the row key never enter features either.
REQUEST_FIELDS: list[str] = [
    "timestamp",
    "user",
    "user_role",
    "department",
    "ip_address",
    "method",
    "endpoint",
    "status_code",
    "response_time",
    "user_agent",
    "device",
    "browser",
    "referrer",
    "bytes_sent",
    "bytes_received",
]

ANNOTATION_FIELDS: list[str] = [
    "suspicious_pattern",
    "suspicious_action",
    "severity",
    "failed_attempts",
    "requests_per_minute",
    "malicious_payload",
]

_SPARK_TYPES = {"string": StringType(), "bigint": LongType()}

LOG_SCHEMA = StructType(
    [StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_COLUMNS]
)

# Landed raw lines: one row per physical line of a collector's file.
LOG_LINES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("line_no", LongType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("collector", StringType(), False),
        StructField("line", StringType(), False),
    ]
)

# Lookup tables.
APP_USERS_SCHEMA = StructType(
    [
        StructField("user", StringType(), False),
        StructField("user_role", StringType(), False),
        StructField("department", StringType(), True),
        StructField("is_service", BooleanType(), False),
    ]
)


def log_schema_ddl() -> str:
    """The record schema as a DDL string, for `from_json` and readers."""
    return ", ".join(f"`{name}` {kind}" for name, kind in LOG_COLUMNS)
