"""Checks and summaries over the change table written by the at-least-once ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import CHANGE_KEY, RECORD_KEY


def replay_duplicates(history: DataFrame) -> DataFrame:
    """Log records stored more than once, with their first and last write times."""
    return (
        history.groupBy(*CHANGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("iceberg_written_at").alias("first_written_at"),
            F.max("iceberg_written_at").alias("last_written_at"),
        )
        .where(F.col("copies") > 1)
    )


def reconcile_with_log(log: DataFrame, history: DataFrame) -> DataFrame:
    """Records missing on either side over the period both cover.

    The overlap runs from the log's first timestamp to the table's last ``kafka_timestamp``;
    both bounds are one-row aggregates joined to every row by broadcast.
    """
    records = log.select(*RECORD_KEY, "timestamp").dropDuplicates(RECORD_KEY)
    stored = history.select(
        F.col("kafka_topic").alias("topic"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("kafka_timestamp").alias("timestamp"),
    )
    lo = records.agg(F.min("timestamp").alias("_lo")).withColumn("_k", F.lit(1))
    hi = stored.agg(F.max("timestamp").alias("_hi")).withColumn("_k", F.lit(1))
    bounds = F.broadcast(lo.join(hi, "_k"))

    def within(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_k", F.lit(1)).join(bounds, "_k")
        return joined.where((F.col("timestamp") >= F.col("_lo")) & (F.col("timestamp") <= F.col("_hi"))).select(*RECORD_KEY)

    log_side = within(records)
    table_side = within(stored).distinct()
    missing_history = log_side.join(stored.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_anti").withColumn(
        "status", F.lit("missing_in_history")
    )
    missing_log = table_side.join(records.select(*RECORD_KEY), RECORD_KEY, "left_anti").withColumn(
        "status", F.lit("missing_in_log")
    )
    both = missing_history.unionByName(missing_log)
    return both.groupBy("topic", "partition", "status").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def latency_ms(history: DataFrame) -> F.Column:
    """Write time minus event time in milliseconds (write time truncated to the millisecond)."""
    return F.unix_millis("iceberg_written_at") - F.col("ts_ms")


def ingest_latency(history: DataFrame) -> DataFrame:
    """Latency statistics per (UTC write date, topic), every stored row counted."""
    rows = history.where(F.col("ts_ms").isNotNull()).withColumn("_lat", latency_ms(history))
    return rows.groupBy(F.to_date("iceberg_written_at").alias("write_date"), "kafka_topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_lat").alias("min_ms"),
        F.max("_lat").alias("max_ms"),
        F.avg("_lat").alias("avg_ms"),
    )


def latency_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per UTC write date (Greenwald-Khanna sketches,
    rank error about ``1 / accuracy`` of the rows)."""
    rows = history.where(F.col("ts_ms").isNotNull()).withColumn("_lat", latency_ms(history))
    q = F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy(F.to_date("iceberg_written_at").alias("write_date")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return out.select(
        "write_date",
        "rows",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def late_partition_writes(history: DataFrame) -> DataFrame:
    """Per ingest batch (distinct write time): rows, distinct event dates and their range."""
    d = F.to_date("event_ts")
    return history.groupBy("iceberg_written_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(d).alias("dates"),
        F.min(d).alias("oldest_date"),
        F.max(d).alias("newest_date"),
        F.count_if(F.col("event_ts").isNull()).alias("null_event_rows"),
    )
