"""Steps from raw log records to change rows and audit files, on small rows built here."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from changeflow.functions import changes as C
from changeflow.functions.codec import encode_envelope, frame
from changeflow.plans import offset_jobs
from changeflow.schemas import CHANGE_TABLE_COLUMNS, ENVELOPE_TYPE, LOG_SCHEMA
from changeflow.sources.tables import read_change_log

AT = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
EVENT = {
    "before": {"id": "7", "status": "a"}, "after": {"id": "7", "status": "b", "credit_limit": 1.5, "risk_score": 3}, "op": "u", "ts_ms": 1234,
    "source": {"db": "D", "schema": "S", "table": "T", "scn": "9", "commit_scn": 10}, "transaction_id": "x",
}


def log_of(spark, rows):
    """Log records of (partition, offset, event or None)."""
    made = spark.createDataFrame([(p, o, None if e is None else json.dumps(e)) for p, o, e in rows], "partition int, offset bigint, js string")
    value = F.when(F.col("js").isNotNull(), frame(encode_envelope(F.from_json("js", ENVELOPE_TYPE))))
    return made.select(
        F.lit(b"k").alias("key"), value.alias("value"), F.lit("t").alias("topic"), "partition", "offset", F.lit(AT).alias("timestamp"),
        F.lit(0).alias("timestampType"), F.array().cast(LOG_SCHEMA["headers"].dataType).alias("headers"),
    )


def test_change_rows_hold_position_envelope_and_images(spark):
    log = log_of(spark, [(0, 5, EVENT), (1, 6, None)])
    assert C.project_log_metadata(log).columns == ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value"]
    row, tombstone = C.to_change_rows(log, AT).orderBy("kafka_offset").collect()
    assert list(row.asDict()) == CHANGE_TABLE_COLUMNS
    assert (row.kafka_topic, row.kafka_partition, row.kafka_offset) == ("t", 0, 5)
    assert (row.op, row.transaction_id, row.ts_ms) == ("u", "x", 1234)
    assert (row.source_db, row.source_schema, row.source_table, row.source_scn, row.source_commit_scn) == ("D", "S", "T", "9", 10)
    assert row.before_json == '{"id":"7","status":"a"}' and json.loads(row.after_json) == EVENT["after"]
    assert tombstone.op is None and tombstone.before_json is None and tombstone.kafka_offset == 6


def test_a_batch_has_one_write_time_whatever_the_time_zone(spark):
    two = dt.timezone(dt.timedelta(hours=2))
    stamped = C.stamp_batch(spark.range(5), dt.datetime(2026, 5, 4, 14, tzinfo=two))
    assert [r[0] for r in stamped.select(F.unix_seconds("iceberg_written_at")).distinct().collect()] == [int(AT.timestamp())]


def test_scan_starts_at_committed_positions(spark, tmp_path):
    """Partition 0 starts inside the log, 1 before its first record, 2 behind its last one, 3 has no position."""
    log_of(spark, [(p, o, None) for p in range(4) for o in (10, 11, 11, 12)]).write.parquet(f"{tmp_path}/change_log.parquet")
    rows = [("cdc-audit-reader", 0, 12, 5), ("cdc-audit-reader", 0, 11, 6), ("cdc-audit-reader", 1, 2, 5), ("cdc-audit-reader", 2, 13, 5), ("other", 3, 12, 5)]
    commits = spark.createDataFrame(rows, "consumer_group string, partition int, next_offset bigint, commit_seq bigint")
    commits.withColumn("topic", F.lit("t")).withColumn("committed_at", F.lit(AT)).write.parquet(f"{tmp_path}/offset_commits.parquet")
    scanned = offset_jobs.scan_change_log(spark, str(tmp_path))
    assert sorted((r.partition, r.offset) for r in scanned.collect()) == [(0, 11), (0, 12), (1, 10), (1, 11), (1, 12), (3, 10), (3, 11), (3, 12)]
    assert scanned.columns == read_change_log(spark, str(tmp_path)).columns
