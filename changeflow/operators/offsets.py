"""Offset accounting: next offsets, log ends, committed positions, lag, gaps and regressions.

Offsets, positions and lag are DataFrames; nothing is collected to the driver. Every
aggregate here is a partial (map-side) aggregation followed by one shuffle on its group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import documents as D
from changeflow.functions.changes import RECORD_KEY
from changeflow.functions.sequences import null_safe_left_join, offset_bucket, time_bucket, with_previous, with_prior_max

LEDGER_KEY = ["consumer_group", "topic", "partition"]


def next_offsets(batch: DataFrame, topic: str = "topic", partition: str = "partition", offset: str = "offset") -> DataFrame:
    """Next offset to commit per partition present in a batch: largest offset + 1."""
    return batch.groupBy(F.col(topic).alias("topic"), F.col(partition).alias("partition")).agg(
        (F.max(offset) + 1).alias("next_offset")
    )


def log_end_offsets(log: DataFrame) -> DataFrame:
    """End offset of each log partition: one past its largest offset (copies do not matter)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def commit_positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Current position per (group, topic, partition): the commit with the greatest commit_seq
    wins, even when it moves backwards. Copies and ties on commit_seq are alike."""
    if group is not None:
        commits = commits.where(F.col("consumer_group") == F.lit(group))
    latest = commits.groupBy(*LEDGER_KEY).agg(
        F.max_by(F.struct("next_offset", "committed_at"), F.col("commit_seq")).alias("c"),
        F.max("commit_seq").alias("commit_seq"),
    )
    return latest.select(
        *LEDGER_KEY,
        F.col("c.next_offset").alias("position"),
        F.col("c.committed_at").alias("committed_at"),
        "commit_seq",
    )


def _require_end(end: str) -> F.Column:
    return F.when(F.col(end).isNull(), F.raise_error(F.lit("committed partition has no record in the log"))).otherwise(
        F.col(end)
    )


def partition_lag(positions: DataFrame, ends: DataFrame) -> DataFrame:
    """Lag per committed partition: ``greatest(0, end - committed)``.

    The end-offset side has one row per log partition (a bounded, small table), so the join is
    broadcast. A committed partition missing from the log raises an error instead of lag 0.
    """
    joined = positions.join(F.broadcast(ends), ["topic", "partition"], "left")
    end = _require_end("end_offset")
    return joined.select(
        "consumer_group",
        "topic",
        "partition",
        F.col("position").alias("committed"),
        end.alias("end_offset"),
        F.greatest(F.lit(0), end - F.col("position")).cast("bigint").alias("lag"),
    )


def lag_reports(positions: DataFrame, ends: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per consumer group: total lag and the compact JSON lag report."""
    lag = partition_lag(positions, ends)
    totals = lag.groupBy("consumer_group").agg(F.sum("lag").alias("total_lag"))
    maps = D.nested_map(lag, ["consumer_group"], "lag", "partitions")
    out = totals.join(maps, "consumer_group", "full")
    if groups is not None:
        out = groups.select("consumer_group").distinct().join(out, "consumer_group", "left")
    total = F.coalesce(F.col("total_lag"), F.lit(0)).cast("bigint")
    return out.select(
        "consumer_group",
        total.alias("total_lag"),
        D.lag_report_json(F.col("consumer_group"), total, F.col("partitions")).alias("report_json"),
    )


def over_committed(positions: DataFrame, ends: DataFrame) -> DataFrame:
    """Positions beyond the log end; partitions absent from the log are skipped."""
    joined = positions.join(F.broadcast(ends), ["topic", "partition"], "inner")
    return joined.where(F.col("position") > F.col("end_offset")).select(
        *LEDGER_KEY, "position", "end_offset", (F.col("position") - F.col("end_offset")).alias("excess")
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Holes between neighbouring distinct offsets of each partition.

    The previous offset is found per offset-range bucket and stitched across buckets, so a hot
    partition is sorted in many tasks instead of one.
    """
    offsets = log.select("topic", "partition", "offset").distinct()
    prev = with_previous(offsets, ["topic", "partition"], ["offset"], ["offset"], offset_bucket("offset"))
    gaps = prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose next_offset is below the previous commit's on the same partition."""
    distinct = commits.select(*LEDGER_KEY, "commit_seq", "committed_at", "next_offset").dropDuplicates(
        LEDGER_KEY + ["commit_seq"]
    )
    bucket = F.floor(F.col("commit_seq") / F.lit(86_400_000_000))
    prev = with_previous(distinct, LEDGER_KEY, ["commit_seq"], ["next_offset"], bucket)
    return prev.where(F.col("next_offset") < F.col("prev_next_offset")).select(
        *LEDGER_KEY, "commit_seq", "committed_at", F.col("prev_next_offset").alias("previous_offset"), "next_offset"
    )


def batch_offsets(log: DataFrame, batch_col: str) -> DataFrame:
    """Per (batch, topic, partition): distinct records and next offset of that batch."""
    return log.groupBy(batch_col, "topic", "partition").agg(
        F.count_distinct("offset").alias("records"), (F.max("offset") + 1).alias("next_offset")
    )


def daily_offset_accounting(log: DataFrame) -> DataFrame:
    """Replay the log as daily batches: per (batch date, partition) records, next offset,
    the partition's log end and the lag left after that batch."""
    records = log.dropDuplicates(RECORD_KEY).withColumn("batch_date", F.to_date("timestamp"))
    per_batch = batch_offsets(records, "batch_date")
    ends = log_end_offsets(records)
    out = per_batch.join(F.broadcast(ends), ["topic", "partition"])
    return out.select(
        "batch_date",
        "topic",
        "partition",
        "records",
        "next_offset",
        "end_offset",
        F.greatest(F.lit(0), F.col("end_offset") - F.col("next_offset")).cast("bigint").alias("lag"),
    )


def positions_as_of(samples: DataFrame, commits: DataFrame) -> DataFrame:
    """For each sample row ``(consumer_group, topic, partition, sample_ts, ...)``, the ledger
    position in force at ``sample_ts``: next_offset of the greatest commit_seq among commits with
    ``committed_at <= sample_ts`` (``ledger`` is NULL when there is none).

    An as-of join done as one ordered pass: samples and commits are merged per partition key,
    ordered by time (commits first on ties), and each sample takes the running maximum
    (commit_seq, next_offset) of the commits before it. The running maximum is computed per day
    and carried across days, so no task holds a whole partition's history.
    """
    c = commits.select(
        *LEDGER_KEY,
        F.col("committed_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("commit_seq", "next_offset").alias("_commit"),
    ).distinct()
    s_cols = [x for x in samples.columns if x not in LEDGER_KEY]
    s = samples.select(*LEDGER_KEY, F.col("sample_ts").alias("_t"), F.lit(1).alias("_kind"), F.struct(*s_cols).alias("_sample"))
    merged = c.unionByName(s, allowMissingColumns=True)
    merged = merged.withColumn("_b", time_bucket("_t"))
    w_in = Window.partitionBy(*LEDGER_KEY, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_run", F.max("_commit").over(w_in))
    bmax = merged.groupBy(*LEDGER_KEY, "_b").agg(F.max("_commit").alias("_bmax"))
    before = Window.partitionBy(*LEDGER_KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bmax = bmax.select(*LEDGER_KEY, "_b", F.max("_bmax").over(before).alias("_carry"))
    joined = null_safe_left_join(merged.where(F.col("_kind") == 1), bmax, LEDGER_KEY + ["_b"])
    best = F.greatest("_run", "_carry")
    return joined.select(*LEDGER_KEY, *[F.col(f"_sample.{x}").alias(x) for x in s_cols], best["next_offset"].alias("ledger"))


def lag_impact(runs: DataFrame, log: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag of every consumer group when a run (job_id, topic, started_at, ended_at) began and when it ended, and the
    time by which the group had committed all that the log held at the end.

    A group's partitions are those that it has committed on and that the log holds. Ends, positions and catch-up times
    are running maxima over records or commits merged with the times asked for, so nothing is compared pair by pair."""
    parts = log.select("topic", "partition").distinct().join(commits.select(*LEDGER_KEY).distinct(), ["topic", "partition"])
    moments = F.explode(F.array(*[F.struct(F.lit(after).alias("after"), F.col(at).alias("sample_ts")) for after, at in ((False, "started_at"), (True, "ended_at"))]))
    asked = runs.join(parts, "topic").select("job_id", *LEDGER_KEY, "started_at", "ended_at", moments.alias("_m")).select("*", "_m.*").drop("_m")

    times = asked.select("topic", "partition", F.col("sample_ts").alias("_t"), F.lit(1).alias("_kind")).distinct()
    records = log.join(times.select("topic").distinct(), "topic", "left_semi")
    records = records.select("topic", "partition", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), "offset")
    ends = with_prior_max(records.unionByName(times, allowMissingColumns=True), ["topic", "partition"], ["_t", "_kind"], "offset", time_bucket("_t"), "_last")
    ends = ends.where("_kind = 1").select("topic", "partition", F.col("_t").alias("sample_ts"), (F.col("_last") + 1).alias("end"))
    known = positions_as_of(asked.join(ends, ["topic", "partition", "sample_ts"]), commits)

    reached = commits.groupBy(*LEDGER_KEY, (-F.col("next_offset")).alias("_at")).agg((-F.unix_micros(F.min("committed_at"))).alias("_done"))
    merged = known.withColumn("_at", -F.col("end")).withColumn("_kind", F.lit(1)).unionByName(reached.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    merged = with_prior_max(merged, LEDGER_KEY, ["_at", "_kind"], "_done", offset_bucket("_at"), "_first").where("_kind = 1")

    lag = F.coalesce(F.greatest(F.lit(0), F.col("end") - F.col("ledger")), F.lit(0))
    behind = F.col("after") & F.col("end").isNotNull() & F.col("_first").isNull()
    caught_up = F.greatest(F.col("ended_at"), F.timestamp_micros(F.max(F.when(F.col("after"), -F.col("_first")))))
    return merged.groupBy("job_id", "consumer_group", "started_at", "ended_at").agg(
        F.sum(F.when(~F.col("after") & F.col("ledger").isNotNull(), lag).otherwise(0)).cast("bigint").alias("lag_before"),
        F.sum(F.when(F.col("after") & F.col("ledger").isNotNull(), lag).otherwise(0)).cast("bigint").alias("lag_after"),
        F.when(~F.bool_or(behind), caught_up).alias("caught_up_at"),
    )


def consumer_wait_times(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How long records waited until each group first committed past them, per topic and hour of the log.

    A record's wait ends at the earliest commit of a higher offset. Records and commits are merged by falling
    offset, where that is a running minimum of the commit times, kept per offset range."""
    records = log.groupBy(*RECORD_KEY).agg(F.min("timestamp").alias("_logged"))
    # One row per group and topic.
    readers = F.broadcast(commits.select("consumer_group", "topic").distinct())
    records = records.join(readers, "topic").select(*LEDGER_KEY, (-F.col("offset")).alias("_at"), F.lit(0).alias("_kind"), "_logged")
    reached = commits.groupBy(*LEDGER_KEY, (-F.col("next_offset")).alias("_at")).agg((-F.unix_micros(F.min("committed_at"))).alias("_done"))
    merged = records.unionByName(reached.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    merged = with_prior_max(merged, LEDGER_KEY, ["_at", "_kind"], "_done", offset_bucket("_at"), "_first")
    hours = ["consumer_group", "topic", F.date_trunc("hour", "_logged").alias("log_hour")]
    wait = F.greatest(F.lit(0), F.floor((-F.col("_first") - F.unix_micros("_logged")) / 1000))
    waits = merged.where("_kind = 0").select(*hours, F.when(F.col("_first").isNotNull(), wait).cast("bigint").alias("wait_ms"))
    keys = ["consumer_group", "topic", "log_hour"]
    counts = waits.groupBy(*keys, "wait_ms").agg(F.count(F.lit(1)).alias("_n"))
    done = F.when(F.col("wait_ms").isNotNull(), F.col("_n")).otherwise(0)
    hour = Window.partitionBy(*keys)
    counts = counts.withColumn("_upto", F.sum(done).over(hour.orderBy("wait_ms"))).withColumn("_all", F.sum(done).over(hour))

    def quantile(percent: int) -> F.Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("wait_ms"))).alias(f"p{percent}_wait_ms")

    pending = F.coalesce(F.sum(F.when(F.col("wait_ms").isNull(), F.col("_n"))), F.lit(0))
    return counts.groupBy(*keys).agg(
        F.sum("_n").alias("records"), pending.alias("pending"), quantile(50), quantile(99), F.max("wait_ms").alias("max_wait_ms")
    )
