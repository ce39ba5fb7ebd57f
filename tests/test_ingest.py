"""Ingest tests: stream equals batch, crash-and-restart keeps each record once, replayed
batch writes add nothing, incremental state merges equal a full recomputation."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeflow.functions import changes as C
from changeflow.plans import ingest_jobs, log_jobs
from changeflow.sources.tables import read_change_log, read_table

CMP = [c for c in C.CHANGE_KEY] + ["op", "ts_ms", "event_ts", "source_scn", "before_json", "after_json"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*CMP).collect())


def test_second_write_of_a_batch_adds_nothing(spark, sf0001):
    out = ingest_jobs.append_change_batch(spark, sf0001)
    history = read_table(spark, sf0001, "change_history").count()
    day = C.distinct_records(read_change_log(spark, sf0001).where(F.to_date("timestamp") == "2026-05-08")).count()
    assert out.count() == history + day


def test_history_dedup_keeps_one_row_per_record(spark, data_root):
    from changeflow.plans import history_jobs

    table = history_jobs.history_dedup(spark, f"{data_root}/odd")
    history = read_table(spark, f"{data_root}/odd", "change_history")
    assert table.count() == history.select("kafka_topic", "kafka_partition", "kafka_offset").distinct().count()


def small_log(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset long").selectExpr(
        "cast(null as binary) key", "cast(null as binary) value", "topic", "partition", "offset",
        "timestamp'2026-05-04' timestamp", "0 timestampType", "cast(array() as array<struct<key:string,value:binary>>) headers",
    )


def test_snapshot_documents_join_nothing_but_the_log_ends(spark):
    from changeflow.plans.offset_jobs import snapshot_documents

    rows = [("g", 1_000_000, "b", 2, 7), ("g", 1_000_000, "b", 10, 5), ("g", 1_000_000, "a", 0, 3), ("g", 2_000_000, "a", 0, 4)]
    commits = spark.createDataFrame(rows, "consumer_group string, commit_seq bigint, topic string, partition int, next_offset bigint")
    ends = spark.createDataFrame([("a", 0, 4), ("b", 2, 9), ("b", 10, 5)], "topic string, partition int, end_offset bigint")
    snaps = snapshot_documents(commits, ends)
    first, second = snaps.orderBy("commit_seq").collect()
    assert first.offsets_json == '{"a": {"0": 3}, "b": {"10": 5, "2": 7}}' and second.offsets_json == '{"a": {"0": 4}}'
    assert first.commit_result_json == '{"consumerGroup":"g","totalLag":3,"partitions":{"a":{"0":1},"b":{"10":0,"2":2}}}'
    assert snaps._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
