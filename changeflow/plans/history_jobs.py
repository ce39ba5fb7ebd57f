"""Jobs over the change table (change history) written by the ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.changes import CHANGE_KEY
from changeflow.functions.sequences import null_safe_left_join
from changeflow.operators import history as H
from changeflow.operators.state import first_copies
from changeflow.plans import storage as ST
from changeflow.session import configure, work_dir
from changeflow.sources.tables import read_change_log, read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "change_history")


def history_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records the at-least-once ingest stored more than once."""
    return H.replay_duplicates(_history(spark, data_dir))


def dedup_change_table(spark: SparkSession, name: str) -> None:
    """Rewrite a change table so each log record appears once, keeping its first write.

    Repeated records are found by their positions alone; only the dates that hold them are rewritten, and
    readers see all of them change at once.
    """
    table = spark.table(ST.stored_table(spark, name))
    repeated = table.groupBy(*CHANGE_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n").checkpoint(eager=True)
    copies = table.join(repeated, CHANGE_KEY, "left_semi")
    dates = [r.event_date for r in copies.select("event_date").distinct().collect()]
    if not dates:
        return
    first = first_copies(copies, CHANGE_KEY, ["iceberg_written_at", "write_batch"])
    others = table.where(ST.in_dates(dates)).join(repeated, CHANGE_KEY, "left_anti")
    rows = others.unionByName(first).hint("rebalance", F.col("event_date"))
    ST.replace_dates(spark, name, rows, dates)


def compact_change_table(spark: SparkSession, data_dir: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Import the change history as its write days left it, rewrite its many small files into few large ones, and
    report files and bytes of every date."""
    history = _history(spark, data_dir)
    name = ST.create_change_table(spark, f"cdc_{uuid.uuid4().hex[:10]}", "changes", work_dir(spark, "compact"))
    ST.import_history(spark, name, history)
    before = ST.date_files(spark, name).checkpoint(eager=True)
    ST.compact_change_table(spark, name, target_bytes)
    after = ST.date_files(spark, name).select("event_date", "rows", F.col("files").alias("files_after"))
    counts = before.select("event_date", F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before"))
    return null_safe_left_join(after, counts, ["event_date"]).select("event_date", "rows", "files_before", "files_after", "bytes_before")


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the change history into a day-partitioned table, rewrite it without replay
    copies (first write kept) and return the rewritten table."""
    history = _history(spark, data_dir)
    ns = f"cdc_{uuid.uuid4().hex[:10]}"
    name = ST.create_change_table(spark, ns, "changes", work_dir(spark, "history_dedup"))
    ST.import_history(spark, name, history)
    dedup_change_table(spark, name)
    return ST.read_change_table(spark, name)


def log_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records missing from the change table or from the log over the period both cover."""
    history = _history(spark, data_dir)
    return H.reconcile_with_log(read_change_log(spark, data_dir), history)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write time minus event time, summarised per write day and topic."""
    return H.ingest_latency(_history(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per write day."""
    return H.latency_percentiles(_history(spark, data_dir))


def late_partition_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day partitions each ingest batch wrote into."""
    return H.late_partition_writes(_history(spark, data_dir))


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the jobs
# above return, used by the tests.
HISTORY_REPLAY_DUPLICATES_SQL = """
SELECT kafka_topic, kafka_partition, kafka_offset, count(*) AS copies,
       min(iceberg_written_at) AS first_written_at, max(iceberg_written_at) AS last_written_at
FROM change_history GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

INGEST_LATENCY_SQL = """
WITH l AS (SELECT CAST(timezone('UTC', iceberg_written_at) AS DATE) AS write_date, kafka_topic,
                  epoch_us(iceberg_written_at) // 1000 - ts_ms AS lat
           FROM change_history WHERE ts_ms IS NOT NULL)
SELECT write_date, kafka_topic, count(*) AS rows, min(lat) AS min_ms, max(lat) AS max_ms, avg(lat) AS avg_ms
FROM l GROUP BY 1, 2
"""

LATE_PARTITION_WRITES_SQL = """
SELECT iceberg_written_at, count(*) AS rows,
       count(DISTINCT CAST(timezone('UTC', event_ts) AS DATE)) AS dates,
       min(CAST(timezone('UTC', event_ts) AS DATE)) AS oldest_date,
       max(CAST(timezone('UTC', event_ts) AS DATE)) AS newest_date,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_event_rows
FROM change_history GROUP BY 1
"""
