"""Column-level steps that turn raw log records into change-table rows.

Each function maps a DataFrame to a DataFrame and works the same on batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.codec import decode_envelope
from changeflow.schemas import CHANGE_TABLE_COLUMNS

RECORD_KEY = ["topic", "partition", "offset"]
CHANGE_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]


# Epoch milliseconds, either way, that a timestamp in 64-bit microseconds can hold.
MOST_MS = (2**63 - 1) // 1000


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): rows equal on the log position are copies."""
    return log.dropDuplicates(RECORD_KEY)


def project_log_metadata(log: DataFrame) -> DataFrame:
    """Rename the log position columns to ``kafka_*``, carry ``value`` and drop the key."""
    return log.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        "value",
    )


def event_time(ts_ms: Column | str) -> Column:
    """Exact event timestamp of epoch milliseconds (no rounding through floating point); NULL beyond
    what a timestamp can hold."""
    ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.when(ms.between(-MOST_MS, MOST_MS), F.timestamp_millis(ms))


def with_decoded(df: DataFrame, value: str = "value", into: str = "ev", decode: Callable[[str], Column] = decode_envelope) -> DataFrame:
    """Add the decoded envelope struct of ``value`` as column ``into``."""
    return df.withColumn(into, decode(value))


def flat_envelope_columns(ev: str = "ev") -> list[Column]:
    """The eight flat envelope columns of the change table, from a decoded envelope struct."""
    return [
        F.col(f"{ev}.op").alias("op"),
        F.col(f"{ev}.transaction_id").alias("transaction_id"),
        F.col(f"{ev}.ts_ms").alias("ts_ms"),
        F.col(f"{ev}.source.db").alias("source_db"),
        F.col(f"{ev}.source.schema").alias("source_schema"),
        F.col(f"{ev}.source.table").alias("source_table"),
        F.col(f"{ev}.source.scn").alias("source_scn"),
        F.col(f"{ev}.source.commit_scn").alias("source_commit_scn"),
    ]


def image_json_columns(ev: str = "ev") -> list[Column]:
    """Before and after images as JSON objects in field order, NULL fields omitted."""
    return [
        F.to_json(F.col(f"{ev}.before")).alias("before_json"),
        F.to_json(F.col(f"{ev}.after")).alias("after_json"),
    ]


def as_utc_instant(clock: datetime) -> datetime:
    """A timezone-aware instant; naive datetimes are taken as UTC."""
    if clock.tzinfo is None:
        return clock.replace(tzinfo=timezone.utc)
    return clock.astimezone(timezone.utc)


def stamp_batch(df: DataFrame, clock: datetime, column: str = "iceberg_written_at") -> DataFrame:
    """Add one write time, identical for every row, independent of the session time zone."""
    return df.withColumn(column, F.lit(as_utc_instant(clock)).cast("timestamp"))


def to_change_rows(log: DataFrame, written_at: datetime | Column | None = None, decode: Callable[[str], Column] = decode_envelope) -> DataFrame:
    """Decode and flatten log records into the 16 change-table columns.

    Null or undecodable values give rows with only the ``kafka_*`` columns and the write time.
    The decode runs once per record; every output column reads the same decoded struct. ``decode`` may be one for
    envelopes with images of another type.
    """
    return decoded_to_change_rows(with_decoded(project_log_metadata(log), decode=decode), written_at)


def decoded_to_change_rows(decoded: DataFrame, written_at: datetime | Column | None = None) -> DataFrame:
    """Change-table columns from ``kafka_*`` columns plus the decoded envelope ``ev``."""
    if written_at is None:
        stamp = F.lit(None).cast("timestamp")
    elif isinstance(written_at, Column):
        stamp = written_at
    else:
        stamp = F.lit(as_utc_instant(written_at)).cast("timestamp")
    out = decoded.select(
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        *flat_envelope_columns(),
        event_time("ev.ts_ms").alias("event_ts"),
        stamp.alias("iceberg_written_at"),
        *image_json_columns(),
    )
    return out.select(*CHANGE_TABLE_COLUMNS)


def decoded_distinct(log: DataFrame, **keep: Column) -> DataFrame:
    """Decode every log row, keep ``topic, partition, offset, timestamp`` plus the ``keep``
    expressions (which may reference the decoded struct ``ev`` and ``value``), then drop copies.

    Copies share their position and bytes, so decoding before de-duplication gives the same
    result while the shuffle carries only the projected columns instead of whole payloads.
    """
    decoded = with_decoded(log)
    cols = [F.col(c) for c in ("topic", "partition", "offset", "timestamp")]
    cols += [expr.alias(name) for name, expr in keep.items()]
    return decoded.select(*cols).dropDuplicates(RECORD_KEY)


def customer_id(ev: str = "ev") -> Column:
    """Customer of a change: the after image's id, else the before image's id."""
    return F.coalesce(F.col(f"{ev}.after.id"), F.col(f"{ev}.before.id"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a batch input at least as many partitions as the cluster has task slots.

    Large inputs already arrive in many file splits and are left alone; a small input that
    lands in a few splits is spread round-robin so the Python decode runs on every core.
    Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    slots = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
