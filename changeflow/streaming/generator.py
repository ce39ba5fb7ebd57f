"""Continuous synthetic change traffic: a load job's workers emit status-flip events at their
own rates as a stream, published to the log.

The stream is Spark's ``rate-micro-batch`` source: each micro-batch is one simulated second
and carries one row per message due in that second across all workers (the sum of the rates).
A row's position in the second selects the worker and its sequence number through a broadcast
slot table (one row per message slot of a second, so its size is the job's total rate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.codec import encode_envelope, frame
from changeflow.operators import offsets as O
from changeflow.operators import workload as W
from changeflow.plans.workload_jobs import SCHEMA_ID, SEED, publish
from changeflow.session import configure, work_dir
from changeflow.sources.tables import read_change_log, read_table


def slot_table(job_workers: DataFrame) -> DataFrame:
    """One row per message slot of a simulated second: (slot, worker_index, local index)."""
    start = F.sum("rate").over(Window.orderBy("worker_index").rowsBetween(Window.unboundedPreceding, -1))
    ranged = job_workers.withColumn("_start", F.coalesce(start, F.lit(0)).cast("bigint"))
    return ranged.select(
        "worker_index", "worker", "topic", "rate", "key_prefix", "submitted_at", "source",
        F.posexplode(F.sequence(F.col("_start"), F.col("_start") + F.col("rate") - 1)).alias("local", "slot"),
    )


def status_flip_stream(spark: SparkSession, job: DataFrame, schema_id: int = SCHEMA_ID, seed: int = SEED) -> tuple[DataFrame, int, int]:
    """(stream of framed status-flip records, messages per second, duration in seconds)."""
    ws = W.workers(job)
    total, duration = ws.agg(F.sum("rate"), F.max("duration_seconds")).first()
    slots = slot_table(ws).cache()
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(total)).load()
    second = F.floor(F.col("value") / F.lit(int(total)))
    rows = ticks.select(second.alias("_second"), F.pmod(F.col("value"), F.lit(int(total))).alias("slot"))
    rows = rows.where(F.col("_second") < F.lit(int(duration))).join(F.broadcast(slots), "slot")
    seq = F.col("_second") * F.col("rate") + F.col("local")
    rows = rows.withColumn("seq", seq.cast("bigint")).withColumn(
        "due_at", W.due_time(F.col("submitted_at"), F.col("seq"), F.col("rate"))
    )
    job_id = job.select("job_id").first()[0]
    env = W.status_flip_envelope(F.col("seq"), F.unix_millis("due_at"), F.col("source"), F.lit(seed) + F.lit(job_id) * 1000 + F.col("worker_index"))
    out = rows.select(
        "worker_index", "topic", F.concat(F.col("key_prefix"), F.col("seq").cast("string")).alias("key_text"), "seq",
        frame(encode_envelope(env), schema_id).alias("value"), F.col("due_at").alias("timestamp"),
    )
    return out, int(total), int(duration)


def generate_change_stream(spark: SparkSession, data_dir: str, job_id: int | None = None) -> DataFrame:
    """Run one valid finite load job as a stream (the lowest such job id by default), publishing
    its records to a log folder after each partition's end, and stop after its duration."""
    configure(spark)
    jobs = W.valid_jobs(read_table(spark, data_dir, "load_jobs"))
    if job_id is None:
        job_id = jobs.agg(F.min("job_id")).first()[0]
    job = jobs.where(F.col("job_id") == F.lit(job_id))
    root = work_dir(spark, "generate_change_stream")
    log_path = f"{root}/log"
    if job_id is None or job.isEmpty():
        return spark.createDataFrame([], "worker_index int, topic string, key string, seq bigint, value binary")
    stream, _, duration = status_flip_stream(spark, job)
    # One row for each log partition: where it ended after every batch.
    ends_path, ends_schema = f"{root}/ends", "topic string, partition int, end_offset bigint"
    O.log_end_offsets(read_change_log(spark, data_dir)).write.parquet(f"{ends_path}/before=0")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        recs = batch.withColumn("key", F.col("key_text").cast("binary")).withColumn("timestampType", F.lit(0)).withColumn(
            "headers", F.array().cast("array<struct<key:string,value:binary>>")
        )
        # Offsets go on after the batch before this one, and a batch that runs again replaces itself.
        ends = spark.read.schema(ends_schema).parquet(f"{ends_path}/before={batch_id}")
        sent = publish(spark, recs, ends, f"{log_path}/batch={batch_id}", ["timestamp", "worker_index", "seq"], "timestamp", mode="overwrite")
        after = ends.union(O.log_end_offsets(sent)).groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset"))
        after.coalesce(1).write.mode("overwrite").parquet(f"{ends_path}/before={batch_id + 1}")

    query = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(publish_batch).start()
    while not query.awaitTermination(0.2):
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= duration:
            break
    query.stop()
    out = spark.read.parquet(log_path)
    return out.select("worker_index", "topic", F.col("key_text").alias("key"), "seq", "value")
