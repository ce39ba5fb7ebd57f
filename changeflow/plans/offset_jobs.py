"""Jobs over the commit ledger, the offset snapshots and the log's offsets.

Each job takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import changes as C
from changeflow.functions import documents as D
from changeflow.operators import offsets as O
from changeflow.plans.log_jobs import AUDIT_GROUP, WRITER_GROUP
from changeflow.plans.storage import append_new_rows, write_snapshots
from changeflow.schemas import LEDGER_SCHEMA, LOG_COLUMNS
from changeflow.session import configure, work_dir
from changeflow.sources.tables import read_change_log, read_table


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "offset_commits")


def commit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed position of every group on every partition (last commit wins)."""
    return O.commit_positions(_commits(spark, data_dir)).drop("commit_seq")


def partition_lag(spark: SparkSession, data_dir: str, group: str = WRITER_GROUP) -> DataFrame:
    """Per-partition lag of one consumer group, floored at zero."""
    positions = O.commit_positions(_commits(spark, data_dir), group)
    ends = O.log_end_offsets(read_change_log(spark, data_dir))
    return O.partition_lag(positions, ends)


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lag and the JSON lag report of every consumer group."""
    commits = _commits(spark, data_dir)
    positions = O.commit_positions(commits)
    ends = O.log_end_offsets(read_change_log(spark, data_dir))
    return O.lag_reports(positions, ends, commits)


def over_committed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions where a group's position is beyond the log's end offset."""
    positions = O.commit_positions(_commits(spark, data_dir))
    return O.over_committed(positions, O.log_end_offsets(read_change_log(spark, data_dir)))


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards on a partition."""
    return O.commit_regressions(_commits(spark, data_dir))


def offsets_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's current positions as the sorted offsets document."""
    positions = O.commit_positions(_commits(spark, data_dir))
    return D.offsets_json(positions, ["consumer_group"], "position")


def parse_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets documents of the snapshots back to rows, failing on any malformed document."""
    configure(spark)
    snaps = read_table(spark, data_dir, "offset_snapshots")
    return D.parse_offsets_strict(snaps, "offsets_json", ["consumer_group", "committed_at"])


def _snapshot_time(text: str) -> F.Column:
    return F.col(text).try_cast("timestamp")


def snapshot_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lag over time as recorded in the offset snapshots."""
    configure(spark)
    snaps = read_table(spark, data_dir, "offset_snapshots").dropDuplicates()
    report = F.from_json(
        "commit_result_json", "struct<totalLag:bigint,partitions:map<string,map<string,bigint>>>", {"mode": "PERMISSIVE"}
    )
    parsed = snaps.withColumn("_r", report)
    total = F.col("_r.totalLag")
    count = F.aggregate(
        F.map_values(F.coalesce(F.col("_r.partitions"), F.create_map().cast(D.OFFSETS_TYPE))),
        F.lit(0),
        lambda acc, m: acc + F.coalesce(F.size(m), F.lit(0)),
    )
    return parsed.select(
        _snapshot_time("committed_at").alias("committed_at"),
        "consumer_group",
        total.alias("total_lag"),
        F.when(total.isNotNull(), count).cast("int").alias("partitions"),
    )


def snapshots_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild commit-ledger rows from the snapshots; documents that do not parse go to a
    quarantine table, which every run replaces. Ledger rows are appended only when not already
    present, so a rerun adds nothing."""
    configure(spark)
    snaps = read_table(spark, data_dir, "offset_snapshots").dropDuplicates()
    checked = D.parse_offsets_lenient(snaps, "offsets_json")
    out = work_dir(spark, "snapshots_to_ledger")
    checked.where(F.col("_status") == "bad").select(*snaps.columns).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = D.explode_offsets(checked.where(F.col("_status") == "ok"), ["consumer_group", "committed_at"])
    ts = _snapshot_time("committed_at")
    ledger = rows.select(
        "consumer_group", "topic", "partition", "next_offset", F.unix_micros(ts).alias("commit_seq"), ts.alias("committed_at")
    ).dropDuplicates(["consumer_group", "topic", "partition", "commit_seq"])
    key = ["consumer_group", "topic", "partition", "commit_seq"]
    append_new_rows(spark, ledger, f"{out}/ledger", key, LEDGER_SCHEMA)
    append_new_rows(spark, ledger, f"{out}/ledger", key, LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger")


def _iso_utc(micros: F.Column) -> F.Column:
    return F.concat(F.date_format(F.timestamp_micros(micros), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def snapshot_documents(commit_rows: DataFrame, ends: DataFrame, group_col: str = "consumer_group") -> DataFrame:
    """One audit snapshot per (group, commit_seq) from ledger rows: sorted offsets document,
    compact lag report over the committed partitions and the ISO-8601 commit time."""
    lag = commit_rows.join(F.broadcast(ends), ["topic", "partition"], "left").withColumn(
        "lag",
        F.greatest(
            F.lit(0),
            F.when(F.col("end_offset").isNull(), F.raise_error(F.lit("committed partition has no record in the log")))
            .otherwise(F.col("end_offset"))
            - F.col("next_offset"),
        ).cast("bigint"),
    )
    keys = [group_col, "commit_seq"]
    return D.offsets_and_lag(lag, keys, "next_offset", "lag").select(
        F.col(group_col).alias("consumer_group"),
        "offsets_json",
        D.lag_report_json(F.col(group_col), F.col("total"), F.col("partitions")).alias("commit_result_json"),
        _iso_utc(F.col("commit_seq")).alias("committed_at"),
        "commit_seq",
    )


def write_offset_snapshot(spark: SparkSession, data_dir: str, group: str = WRITER_GROUP) -> DataFrame:
    """One audit snapshot per commit of the writer group, written as one compact JSON file per
    snapshot (named by commit time and a unique id) and read back with an explicit schema."""
    commits = _commits(spark, data_dir).where(F.col("consumer_group") == group)
    rows = commits.select("consumer_group", "topic", "partition", "next_offset", "commit_seq").dropDuplicates(
        ["consumer_group", "commit_seq", "topic", "partition"]
    )
    ends = O.log_end_offsets(read_change_log(spark, data_dir))
    snaps = snapshot_documents(rows, ends)
    path = work_dir(spark, "offset_snapshots")
    return write_snapshots(spark, snaps, path)


def ingest_offset_accounting(spark: SparkSession, data_dir: str, group: str = WRITER_GROUP) -> DataFrame:
    """Backfill the whole retained log as daily batches: per batch and partition the records,
    next offset, log end and remaining lag; appends the batch commits to a ledger and writes one
    lag report and one offset snapshot per batch."""
    configure(spark)
    log = read_change_log(spark, data_dir)
    acct = O.daily_offset_accounting(log).cache()
    out = work_dir(spark, "ingest_offset_accounting")
    # One commit per daily batch: the commit clock is the end of the batch day.
    commit_seq = F.unix_micros(F.to_timestamp(F.date_add("batch_date", 1)))
    ledger = acct.select(
        F.lit(group).alias("consumer_group"),
        "topic",
        "partition",
        "next_offset",
        commit_seq.alias("commit_seq"),
        F.timestamp_micros(commit_seq).alias("committed_at"),
    )
    append_new_rows(spark, ledger, f"{out}/ledger", ["consumer_group", "topic", "partition", "commit_seq"], LEDGER_SCHEMA)
    ends = acct.select("topic", "partition", "end_offset").distinct()
    snaps = snapshot_documents(ledger, ends)
    snaps.select(F.col("commit_seq"), F.col("commit_result_json").alias("report")).write.mode("overwrite").json(
        f"{out}/lag_reports"
    )
    write_snapshots(spark, snaps, f"{out}/snapshots")
    return acct.select("batch_date", "topic", "partition", "records", "next_offset", "end_offset", "lag")


def scan_change_log(spark: SparkSession, data_dir: str, group: str = AUDIT_GROUP) -> DataFrame:
    """Read the log from the audit group's committed positions; a start below the earliest
    retained offset begins at the earliest, partitions without a start read everything."""
    configure(spark)
    log = read_change_log(spark, data_dir)
    starts = O.commit_positions(_commits(spark, data_dir), group).select(
        "topic", "partition", F.col("position").alias("_start")
    )
    # One row per log partition: a small table, broadcast to every scan task.
    scanned = log.join(F.broadcast(starts), ["topic", "partition"], "left")
    kept = scanned.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
    return C.distinct_records(kept.select(*LOG_COLUMNS))


def consumer_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag as time: how long records waited for each consumer group, per topic and hour."""
    return O.consumer_wait_times(read_change_log(spark, data_dir), _commits(spark, data_dir))


def backlog_drain_plan(spark: SparkSession, data_dir: str, cap: int = 50_000, trigger_s: int = 30,
                       group: str = WRITER_GROUP) -> DataFrame:
    """Simulate draining the backlog left by the stopped ingest, trigger by trigger.

    The queue recursion ``b_k = max(0, b_{k-1} + a_k - cap)`` has the closed form
    ``b_k = S_k - min(-b_0, min_{j<=k} S_j)`` with ``S_k`` the running sum of ``a_j - cap``, so
    it is two running window aggregates over the slot table, which has one row per trigger
    interval of the retained log's time span, whatever the data volume.
    """
    commits = _commits(spark, data_dir).where(F.col("consumer_group") == group)
    positions = O.commit_positions(commits).select("topic", "partition", F.col("position").alias("_pos"))
    stop_us = commits.agg(F.max("commit_seq")).first()[0]
    log = C.distinct_records(read_change_log(spark, data_dir).select(*C.RECORD_KEY, "timestamp"))
    pending = log.join(F.broadcast(positions), ["topic", "partition"], "left").where(
        F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos"))
    )
    period = trigger_s * 1_000_000
    t = F.unix_micros("timestamp")
    slot = F.when(t <= F.lit(stop_us), F.lit(0)).otherwise(F.floor((t - F.lit(stop_us) - 1) / F.lit(period)) + 1)
    arrivals = pending.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("arrivals")).cache()
    b0 = arrivals.where(F.col("slot") == 0).agg(F.coalesce(F.sum("arrivals"), F.lit(0))).first()[0]
    last_arrival = arrivals.agg(F.coalesce(F.max("slot"), F.lit(0))).first()[0]
    # Slots after the last arrival only drain; enough of them to empty any backlog left then.
    n_slots = max(int(last_arrival), 0) + (int(b0) + int(arrivals.agg(F.sum("arrivals")).first()[0] or 0)) // cap + 1
    series = spark.range(1, n_slots + 1).withColumnRenamed("id", "slot")
    series = series.join(arrivals.where(F.col("slot") > 0), "slot", "left").fillna(0, ["arrivals"])
    ordered = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    series = series.withColumn("_s", F.sum(F.col("arrivals") - F.lit(cap)).over(ordered))
    series = series.withColumn("_m", F.least(F.lit(-int(b0)), F.min("_s").over(ordered)))
    series = series.withColumn("backlog", (F.col("_s") - F.col("_m")).cast("bigint"))
    before = F.coalesce(F.lag("backlog").over(Window.orderBy("slot")), F.lit(int(b0)))
    series = series.withColumn("processed", (before + F.col("arrivals") - F.col("backlog")).cast("bigint"))
    last_kept = series.where((F.col("arrivals") > 0) | (F.col("backlog") > 0)).agg(F.max("slot")).first()[0] or 0
    return series.where(F.col("slot") <= last_kept).select(
        F.col("slot").cast("bigint").alias("slot"),
        F.timestamp_micros(F.lit(stop_us) + F.col("slot") * period).alias("slot_end"),
        F.col("arrivals").cast("bigint").alias("arrivals"),
        "processed",
        "backlog",
    )


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the jobs
# above return, used by the tests.
COMMIT_POSITIONS_SQL = """
SELECT consumer_group, topic, "partition", arg_max(next_offset, commit_seq) AS position,
       arg_max(committed_at, commit_seq) AS committed_at
FROM offset_commits GROUP BY 1, 2, 3
"""

PARTITION_LAG_SQL = """
WITH pos AS (SELECT consumer_group, topic, "partition", arg_max(next_offset, commit_seq) AS committed
             FROM offset_commits WHERE consumer_group = 'cdc-history-writer' GROUP BY 1, 2, 3),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_log GROUP BY 1, 2)
SELECT consumer_group, topic, "partition", committed, end_offset, greatest(0, end_offset - committed) AS lag
FROM pos JOIN e USING (topic, "partition")
"""

OVER_COMMITTED_PARTITIONS_SQL = """
WITH pos AS (SELECT consumer_group, topic, "partition", arg_max(next_offset, commit_seq) AS position
             FROM offset_commits GROUP BY 1, 2, 3),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_log GROUP BY 1, 2)
SELECT consumer_group, topic, "partition", position, end_offset, position - end_offset AS excess
FROM pos JOIN e USING (topic, "partition") WHERE position > end_offset
"""

COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT consumer_group, topic, "partition", commit_seq, any_value(committed_at) AS committed_at,
                  any_value(next_offset) AS next_offset
           FROM offset_commits GROUP BY 1, 2, 3, 4),
p AS (SELECT *, lag(next_offset) OVER (PARTITION BY consumer_group, topic, "partition" ORDER BY commit_seq) AS prev FROM d)
SELECT consumer_group, topic, "partition", commit_seq, committed_at, prev AS previous_offset, next_offset
FROM p WHERE next_offset < prev
"""

CONSUMER_WAIT_TIMES_SQL = """
WITH r AS (SELECT topic, "partition", "offset", min("timestamp") AS logged FROM change_log GROUP BY ALL),
g AS (SELECT DISTINCT consumer_group, topic FROM offset_commits),
w AS (SELECT g.consumer_group, r.topic, date_trunc('hour', r.logged) AS log_hour,
             greatest(0, floor((epoch_us((SELECT min(c.committed_at) FROM offset_commits c
                                         WHERE c.consumer_group = g.consumer_group AND c.topic = r.topic AND c."partition" = r."partition"
                                           AND c.next_offset > r."offset")) - epoch_us(r.logged)) / 1000)) AS raw,
             EXISTS (SELECT 1 FROM offset_commits c WHERE c.consumer_group = g.consumer_group AND c.topic = r.topic
                     AND c."partition" = r."partition" AND c.next_offset > r."offset") AS done
      FROM r JOIN g USING (topic)),
v AS (SELECT *, CASE WHEN done THEN CAST(raw AS BIGINT) END AS wait FROM w),
n AS (SELECT *, row_number() OVER (PARTITION BY consumer_group, topic, log_hour ORDER BY wait NULLS LAST) AS rank,
             count(wait) OVER (PARTITION BY consumer_group, topic, log_hour) AS consumed FROM v)
SELECT consumer_group, topic, log_hour, count(*) AS records, count(*) - count(wait) AS pending,
       max(wait) FILTER (WHERE rank = (consumed * 50 + 99) // 100) AS p50_wait_ms,
       max(wait) FILTER (WHERE rank = (consumed * 99 + 99) // 100) AS p99_wait_ms, max(wait) AS max_wait_ms
FROM n GROUP BY 1, 2, 3
"""
