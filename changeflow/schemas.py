"""Schemas of the change log, the change envelope and the tables built from them.

The protobuf field tables below are the wire format of the change events: field numbers,
names and scalar types must match what the producers write, so they are stated here once and
every Spark schema, the protobuf descriptor and the JSON renderings are derived from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source metadata message (package cdc.oracle.v1): (field number, name, protobuf scalar type).
SOURCE_FIELDS: list[tuple[int, str, str]] = [
    (1, "version", "string"),
    (2, "connector", "string"),
    (3, "name", "string"),
    (4, "ts_ms", "int64"),
    (5, "snapshot", "string"),
    (6, "db", "string"),
    (7, "schema", "string"),
    (8, "table", "string"),
    (9, "tx_id", "string"),
    (10, "scn", "string"),
    (11, "commit_scn", "int64"),
]

# Customer row image message: (field number, name, protobuf scalar type).
IMAGE_FIELDS: list[tuple[int, str, str]] = [
    (1, "id", "string"),
    (2, "first_name", "string"),
    (3, "last_name", "string"),
    (4, "email", "string"),
    (5, "status", "string"),
    (6, "credit_limit", "double"),
    (7, "city", "string"),
    (8, "country", "string"),
    (9, "source_system", "string"),
    (10, "payload_padding", "string"),
    (11, "phone_number", "string"),
    (12, "middle_name", "string"),
    (13, "date_of_birth", "string"),
    (14, "loyalty_tier", "string"),
    (15, "account_number", "string"),
    (16, "postal_code", "string"),
    (17, "state", "string"),
    (18, "street_address", "string"),
    (19, "company", "string"),
    (20, "department", "string"),
    (21, "job_title", "string"),
    (22, "preferred_language", "string"),
    (23, "marketing_opt_in", "bool"),
    (24, "risk_score", "int32"),
    (25, "last_login_ts_ms", "int64"),
    (26, "updated_by", "string"),
    (27, "segment", "string"),
    (28, "tax_id", "string"),
    (29, "external_reference", "string"),
    (30, "notes", "string"),
]

# Envelope message: (field number, name, protobuf type); message-typed fields name their message.
ENVELOPE_FIELDS: list[tuple[int, str, str]] = [
    (1, "before", "CustomerState"),
    (2, "after", "CustomerState"),
    (3, "source", "OracleSourceMetadata"),
    (4, "op", "string"),
    (5, "ts_ms", "int64"),
    (6, "transaction_id", "string"),
]

# Protobuf package and message names; the order is the order of messages in the schema file,
# which fixes the registry message index of the envelope (third message, index 2).
PROTO_PACKAGE = "cdc.oracle.v1"
SOURCE_MESSAGE = "OracleSourceMetadata"
IMAGE_MESSAGE = "CustomerState"
ENVELOPE_MESSAGE = "OracleCdcEnvelope"
MESSAGE_ORDER = [SOURCE_MESSAGE, IMAGE_MESSAGE, ENVELOPE_MESSAGE]
ENVELOPE_FULL_NAME = f"{PROTO_PACKAGE}.{ENVELOPE_MESSAGE}"

_SCALAR_TO_SPARK = {
    "string": T.StringType(),
    "int64": T.LongType(),
    "int32": T.IntegerType(),
    "double": T.DoubleType(),
    "bool": T.BooleanType(),
}


def _struct(fields: list[tuple[int, str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SCALAR_TO_SPARK[t], True) for _, n, t in fields])


SOURCE_TYPE = _struct(SOURCE_FIELDS)
IMAGE_TYPE = _struct(IMAGE_FIELDS)
IMAGE_FIELD_NAMES = [n for _, n, _ in IMAGE_FIELDS]

ENVELOPE_TYPE = T.StructType(
    [
        T.StructField("before", IMAGE_TYPE, True),
        T.StructField("after", IMAGE_TYPE, True),
        T.StructField("source", SOURCE_TYPE, True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("transaction_id", T.StringType(), True),
    ]
)

# Decoder output: the envelope plus `decoded`, which is NULL for a null value, false when the
# value cannot be parsed and true otherwise.
DECODED_TYPE = T.StructType([T.StructField("decoded", T.BooleanType(), True)] + list(ENVELOPE_TYPE.fields))

HEADER_TYPE = T.StructType(
    [T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)]
)

# Columns of a change-log record as a log source delivers it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("headers", T.ArrayType(HEADER_TYPE, True), True),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The 16-column change table, in table order.
CHANGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_timestamp", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("source_db", T.StringType(), True),
        T.StructField("source_schema", T.StringType(), True),
        T.StructField("source_table", T.StringType(), True),
        T.StructField("source_scn", T.StringType(), True),
        T.StructField("source_commit_scn", T.LongType(), True),
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("iceberg_written_at", T.TimestampType(), True),
        T.StructField("before_json", T.StringType(), True),
        T.StructField("after_json", T.StringType(), True),
    ]
)
CHANGE_TABLE_COLUMNS = [f.name for f in CHANGE_TABLE_SCHEMA.fields]

# Commit ledger: one row per committed (group, topic, partition) position.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("consumer_group", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("next_offset", T.LongType(), False),
        T.StructField("commit_seq", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

# Audit snapshot written once per committed ingest batch.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("consumer_group", T.StringType(), True),
        T.StructField("offsets_json", T.StringType(), True),
        T.StructField("commit_result_json", T.StringType(), True),
        T.StructField("committed_at", T.StringType(), True),
    ]
)

WORKER_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("messages_per_second", T.IntegerType(), True),
        T.StructField("key_prefix", T.StringType(), True),
    ]
)
