"""Jobs over the raw change log: decoded views, profiles and offset accounting.

Each job takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import changes as C
from changeflow.functions.codec import encode_envelope, frame, frame_header, is_framed
from changeflow.operators import log_profile as LP
from changeflow.operators import offsets as O
from changeflow.session import configure
from changeflow.sources.tables import read_change_log, read_table

WRITER_GROUP = "cdc-history-writer"
AUDIT_GROUP = "cdc-audit-reader"


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw change log, spread over the cluster's task slots for decoding."""
    configure(spark)
    return C.spread(read_change_log(spark, data_dir))


def _decoded_view(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    log = load_log(spark, data_dir)
    decoded = C.with_decoded(log).select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        *cols,
    )
    return decoded.dropDuplicates(C.CHANGE_KEY)


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation, transaction, commit time and five source fields of every distinct record."""
    return _decoded_view(spark, data_dir, *C.flat_envelope_columns())


def derive_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope commit time in epoch milliseconds and its exact event timestamp."""
    return _decoded_view(spark, data_dir, F.col("ev.ts_ms").alias("ts_ms"), C.event_time("ev.ts_ms").alias("event_ts"))


def images_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after row images of every distinct record as JSON text."""
    return _decoded_view(spark, data_dir, *C.image_json_columns())


def project_log_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with positions renamed to ``kafka_*``, the value kept and the key dropped."""
    configure(spark)
    return C.project_log_metadata(read_change_log(spark, data_dir))


def stamp_batch(spark: SparkSession, data_dir: str, batch_date: str = "2026-05-06",
                clock: datetime = datetime(2026, 5, 7, tzinfo=timezone.utc)) -> DataFrame:
    """One day's micro-batch of distinct records stamped with a single UTC write time."""
    log = load_log(spark, data_dir)
    batch = C.distinct_records(log.where(F.to_date("timestamp") == F.lit(batch_date)))
    batch = C.project_log_metadata(batch).drop("value", "kafka_timestamp")
    return C.stamp_batch(batch, clock)


def next_offsets(spark: SparkSession, data_dir: str, batch_date: str = "2026-05-06") -> DataFrame:
    """Next offset to commit per partition present in one day's micro-batch."""
    configure(spark)
    log = read_change_log(spark, data_dir)
    return O.next_offsets(log.where(F.to_date("timestamp") == F.lit(batch_date)))


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset (largest offset + 1) of every log partition."""
    configure(spark)
    return O.log_end_offsets(read_change_log(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each log partition's offset sequence."""
    configure(spark)
    return O.offset_gaps(read_change_log(spark, data_dir))


def daily_partition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, changes, tombstones and next offset per day, topic and partition."""
    return LP.daily_partition_changes(load_log(spark, data_dir))


def op_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change operations per event day, topic and operation code."""
    return LP.op_mix_daily(load_log(spark, data_dir))


def hot_customers_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 customers by change records in the retained log."""
    return LP.hot_customers_topk(load_log(spark, data_dir), 20)


def transaction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and time span of each source transaction."""
    return LP.transaction_sizes(load_log(spark, data_dir))


def transaction_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each source transaction took from its commit to the log, to find slow ones."""
    return LP.transaction_commit_lag(load_log(spark, data_dir))


def scn_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose commit SCN is below one already seen earlier in the partition."""
    return LP.scn_order_violations(load_log(spark, data_dir))


def image_field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of update images in which each customer field is set."""
    return LP.image_field_fill_rates(load_log(spark, data_dir))


def payload_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload size statistics per topic and framing."""
    configure(spark)
    return LP.payload_size_profile(read_change_log(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per partition relative to its topic's mean partition."""
    configure(spark)
    return LP.partition_skew(read_change_log(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers changed per event day and topic."""
    return LP.approx_distinct_customers(load_log(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the producer appended more than once within a partition."""
    configure(spark)
    return LP.producer_retry_duplicates(read_change_log(spark, data_dir))


def framing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload framing per topic: plain, framed by schema id, tombstones and undecodable."""
    return LP.framing_mix(load_log(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late change events reach the log, per log day and topic."""
    return LP.late_events(load_log(spark, data_dir))


def tombstone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes followed by tombstones for the same key, per topic."""
    return LP.tombstone_pairs(load_log(spark, data_dir))


def unframe_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry framing of every distinct non-null value: schema id, message indexes, payload."""
    log = load_log(spark, data_dir)
    recs = C.distinct_records(log.where(F.col("value").isNotNull()).select(*C.RECORD_KEY, "value"))
    head = recs.withColumn("h", frame_header("value"))
    payload = F.when(~F.col("h.framed"), F.col("value")).when(
        F.col("h.payload_start").isNotNull(),
        F.substring(F.col("value"), F.col("h.payload_start") + 1, F.octet_length("value")),
    )
    return head.select(
        *C.RECORD_KEY,
        F.col("h.framed").alias("framed"),
        F.col("h.schema_id").alias("schema_id"),
        F.col("h.message_indexes").alias("message_indexes"),
        payload.alias("payload"),
    )


def frame_payloads(spark: SparkSession, data_dir: str, schema_id: int = 1) -> DataFrame:
    """Registry-framed copies of every distinct plain (unframed, non-null) value."""
    configure(spark)
    log = read_change_log(spark, data_dir)
    recs = C.distinct_records(log.where(F.col("value").isNotNull() & ~is_framed("value")).select(*C.RECORD_KEY, "value"))
    return recs.select(*C.RECORD_KEY, frame("value", schema_id).alias("framed"))


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical plain protobuf bytes of every decodable record's envelope."""
    recs = C.decoded_distinct(load_log(spark, data_dir), ev=F.col("ev"))
    good = recs.where(F.col("ev.decoded"))
    return good.select(*C.RECORD_KEY, encode_envelope(F.col("ev").dropFields("decoded")).alias("value_out"))


# Expected-result SQL (DuckDB, tables registered as views under their names) stating what the jobs
# above return, used by the tests.
LOG_END_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_log GROUP BY 1, 2
"""

NEXT_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM change_log
WHERE CAST(timezone('UTC', "timestamp") AS DATE) = DATE '2026-05-06' GROUP BY 1, 2
"""

PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
c AS (SELECT topic, "partition", count(*) AS records FROM r GROUP BY 1, 2),
t AS (SELECT topic, sum(records) AS tot, count(*) AS n FROM c GROUP BY 1)
SELECT c.topic, c."partition", c.records, c.records / t.tot AS share,
       c.records / (t.tot / t.n) AS ratio, c.records / (t.tot / t.n) > 2 AS hot
FROM c JOIN t USING (topic)
"""

PAYLOAD_SIZE_PROFILE_SQL = """
WITH r AS (SELECT topic, "partition", "offset", any_value(value) AS value FROM change_log
           GROUP BY 1, 2, 3)
SELECT topic, substr(hex(value), 1, 2) = '00' AS framed, count(*) AS records,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes, CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes, CAST(sum(octet_length(value)) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE octet_length(value) > 1024) AS over_1k,
       count(*) FILTER (WHERE octet_length(value) > 8192) AS over_8k
FROM r WHERE value IS NOT NULL GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM change_log),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""
