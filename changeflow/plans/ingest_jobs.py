"""Batch ingest jobs: table creation, replay-safe batch appends, whole-log backfill, resuming
a stopped ingest from committed positions, and quarantine of undecodable records."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import changes as C
from changeflow.operators import log_profile as LP
from changeflow.operators import offsets as O
from changeflow.plans import storage as ST
from changeflow.plans.log_jobs import WRITER_GROUP, load_log
from changeflow.plans.offset_jobs import snapshot_documents
from changeflow.schemas import LEDGER_SCHEMA
from changeflow.session import configure, work_dir
from changeflow.sources.tables import read_table


def _new_table(spark: SparkSession, job: str) -> str:
    return ST.create_change_table(spark, f"cdc_{uuid.uuid4().hex[:10]}", "changes", work_dir(spark, job))


def create_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the change table where it exists, loaded with the change history, and where neither it nor its
    namespace does; returns the rows of both. The first keeps its rows and schema, the second is empty."""
    configure(spark)
    root = work_dir(spark, "create_change_table")
    present, absent = (f"cdc_{uuid.uuid4().hex[:10]}" for _ in range(2))
    ST.import_history(spark, ST.create_change_table(spark, present, "changes", root), read_table(spark, data_dir, "change_history"))
    old, new = (ST.create_change_table(spark, ns, "changes", root) for ns in (present, absent))
    return spark.table(old).union(spark.table(new))


def append_change_batch(spark: SparkSession, data_dir: str, batch_date: str = "2026-05-08",
                        clock: datetime = datetime(2026, 5, 9, tzinfo=timezone.utc)) -> DataFrame:
    """Append one day's decoded micro-batch to a table holding the change history, writing it
    twice with the same stream and batch id as after a failure; the second write adds nothing."""
    log = load_log(spark, data_dir)
    name = _new_table(spark, "append_change_batch")
    ST.import_history(spark, name, read_table(spark, data_dir, "change_history"))
    batch = C.distinct_records(log.where(F.to_date("timestamp") == F.lit(batch_date)))
    rows = C.to_change_rows(batch, clock).checkpoint(eager=True)
    for _ in range(2):
        ST.write_change_batch(spark, name, rows, "backfill", 0)
    return ST.read_change_table(spark, name)


def batch_ingest_changes(spark: SparkSession, data_dir: str,
                         clock: datetime | None = None) -> DataFrame:
    """Decode the whole log once and write it as one batch into a new change table."""
    log = load_log(spark, data_dir)
    name = _new_table(spark, "batch_ingest")
    written_at = clock or datetime.now(timezone.utc)
    rows = C.to_change_rows(C.distinct_records(log), written_at)
    ST.write_change_batch(spark, name, rows, "backfill", 0)
    return ST.read_change_table(spark, name)


def resume_ingest_into_history(spark: SparkSession, data_dir: str, group: str = WRITER_GROUP,
                               clock: datetime | None = None) -> DataFrame:
    """Restart the stopped ingest: read the log from the writer group's committed positions,
    insert the records the table lacks (insert-only merge on the log position), commit the new
    positions and write a snapshot; existing rows, replay copies included, stay as they are."""
    log = load_log(spark, data_dir)
    root = work_dir(spark, "resume_ingest")
    name = ST.create_change_table(spark, f"cdc_{uuid.uuid4().hex[:10]}", "changes", root)
    history = read_table(spark, data_dir, "change_history")
    ST.import_history(spark, name, history)
    commits = read_table(spark, data_dir, "offset_commits")
    starts = O.commit_positions(commits, group).select("topic", "partition", F.col("position").alias("_start"))
    pending = log.join(F.broadcast(starts), ["topic", "partition"], "left").where(
        F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))
    ).drop("_start")
    stored = ST.read_change_table(spark, name).select(
        F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")
    )
    new = C.distinct_records(pending).join(stored, C.RECORD_KEY, "left_anti").checkpoint(eager=True)
    if not new.isEmpty():
        written_at = clock or datetime.now(timezone.utc)
        # Each resume starts from other commits, which name its batch.
        last_commit = commits.where(F.col("consumer_group") == group).agg(F.max("commit_seq")).first()[0] or 0
        ST.write_change_batch(spark, name, C.to_change_rows(new, written_at), "resume", last_commit)
        commit_us = int(written_at.timestamp() * 1_000_000)
        ledger = O.next_offsets(new).select(
            F.lit(group).alias("consumer_group"), "topic", "partition", "next_offset",
            F.lit(commit_us).alias("commit_seq"), F.timestamp_micros(F.lit(commit_us)).alias("committed_at"),
        )
        ledger.select(*[f.name for f in LEDGER_SCHEMA.fields]).write.mode("append").parquet(f"{root}/ledger")
        ends = O.log_end_offsets(log)
        snapshot_documents(ledger, ends).drop("commit_seq").coalesce(1).write.options(**ST.named_by_time(written_at)).mode("append").json(f"{root}/snapshots")
    return ST.read_change_table(spark, name)


def undecodable_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside records whose payload cannot be decoded in a quarantine table and ingest the
    rest unchanged; returns the quarantine table."""
    log = load_log(spark, data_dir)
    root = work_dir(spark, "quarantine")
    bad, good = LP.split_undecodable(log)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    name = ST.create_change_table(spark, f"cdc_{uuid.uuid4().hex[:10]}", "changes", root)
    keys = good.select(*C.RECORD_KEY)
    rows = C.to_change_rows(C.distinct_records(log).join(keys, C.RECORD_KEY, "left_semi"), datetime.now(timezone.utc))
    ST.write_change_batch(spark, name, rows, "ingest", 0)
    return spark.read.parquet(f"{root}/quarantine")
