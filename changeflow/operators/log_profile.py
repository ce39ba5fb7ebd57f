"""Profiles of the raw change log: arrivals, payload framing and sizes, skew, duplicates,
transactions, ordering and lateness.

Every function takes the raw log DataFrame (copies included) and counts each
(topic, partition, offset) once. Functions that need the payload decode each row once with
the codec and de-duplicate the projected columns afterwards (see ``decoded_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.changes import RECORD_KEY, customer_id, decoded_distinct, distinct_records, event_time
from changeflow.functions.codec import frame_schema_id, is_framed
from changeflow.functions.sequences import offset_bucket, with_next, with_previous, with_prior_max
from changeflow.schemas import IMAGE_FIELD_NAMES


def daily_partition_changes(log: DataFrame) -> DataFrame:
    """Per (UTC log date, topic, partition): records, decodable changes, tombstones, next offset."""
    recs = decoded_distinct(log, decoded=F.col("ev.decoded"), tomb=F.col("value").isNull())
    return recs.groupBy(F.to_date("timestamp").alias("log_date"), "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("decoded")).alias("changes"),
        F.count_if(F.col("tomb")).alias("tombstones"),
        (F.max("offset") + 1).alias("next_offset"),
    )


def op_mix_daily(log: DataFrame) -> DataFrame:
    """Changes per (UTC event date, topic, op) over decodable records."""
    recs = decoded_distinct(log, decoded=F.col("ev.decoded"), op=F.col("ev.op"), ts_ms=F.col("ev.ts_ms"))
    return (
        recs.where(F.col("decoded"))
        .groupBy(F.to_date(event_time("ts_ms")).alias("event_date"), "topic", "op")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def _customer_changes(log: DataFrame) -> DataFrame:
    recs = decoded_distinct(
        log, decoded=F.col("ev.decoded"), source_db=F.col("ev.source.db"), customer_id=customer_id()
    )
    return recs.where(F.col("decoded") & F.col("customer_id").isNotNull())


def hot_customers_topk(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with most change records, ranked by changes then db and id.

    Counting is a two-phase aggregate, so a house account holding a tenth of the log is summed
    map-side; the top-k is a bounded ``takeOrdered`` merge and only ``k`` rows meet the total.
    """
    counts = _customer_changes(log).groupBy("source_db", "customer_id").agg(F.count(F.lit(1)).alias("changes"))
    total = counts.agg(F.sum("changes").alias("_total")).withColumn("_k", F.lit(1))
    top = counts.orderBy(F.col("changes").desc(), F.col("source_db").asc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    w = Window.partitionBy("_k").orderBy(F.col("changes").desc(), F.col("source_db").asc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "source_db",
        "customer_id",
        "changes",
        (F.col("changes") / F.col("_total")).alias("share"),
    )


def transaction_commit_lag(log: DataFrame) -> DataFrame:
    """Per (source db, transaction id): time from the commit until the last change reached the log.

    A change is a distinct (commit SCN, SCN) and reached the log with its first record, so copies and
    producer retries neither count nor delay it. The commit time is the latest of the records' source
    times; without one, it and the lag are NULL."""
    recs = decoded_distinct(
        log,
        decoded=F.col("ev.decoded"),
        source_db=F.col("ev.source.db"),
        transaction_id=F.col("ev.transaction_id"),
        scn=F.col("ev.source.scn"),
        commit_scn=F.col("ev.source.commit_scn"),
        ts_ms=F.col("ev.ts_ms"),
    )
    changes = recs.where(F.col("decoded") & F.col("transaction_id").isNotNull()).groupBy(
        "source_db", "transaction_id", "commit_scn", "scn"
    ).agg(
        F.min("timestamp").alias("logged_at"),
        F.max("ts_ms").alias("ts_ms"),
        F.collect_set(F.struct("topic", "partition")).alias("places"),
    )
    return changes.groupBy("source_db", "transaction_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("bigint").alias("partitions"),
        event_time(F.max("ts_ms")).alias("committed_at"),
        F.max("logged_at").alias("last_logged_at"),
        (F.unix_millis(F.max("logged_at")) - F.max("ts_ms")).alias("lag_ms"),
    )


def transaction_sizes(log: DataFrame) -> DataFrame:
    """Per (source db, transaction id): records, distinct SCNs, customers, topics, time span and
    distinct commit SCNs."""
    recs = decoded_distinct(
        log,
        decoded=F.col("ev.decoded"),
        source_db=F.col("ev.source.db"),
        transaction_id=F.col("ev.transaction_id"),
        scn=F.col("ev.source.scn"),
        commit_scn=F.col("ev.source.commit_scn"),
        customer_id=customer_id(),
        event_ts=event_time("ev.ts_ms"),
    )
    recs = recs.where(F.col("decoded") & F.col("transaction_id").isNotNull())
    return recs.groupBy("source_db", "transaction_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("scn").alias("changes"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("topic").alias("topics"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("commit_scn").alias("commit_scns"),
    )


def scn_order_violations(log: DataFrame) -> DataFrame:
    """Records whose commit SCN is below the largest commit SCN at a smaller offset of the same
    partition (a running maximum, computed per offset range and carried across ranges)."""
    recs = decoded_distinct(log, decoded=F.col("ev.decoded"), commit_scn=F.col("ev.source.commit_scn"))
    recs = recs.where(F.col("decoded") & F.col("commit_scn").isNotNull())
    prior = with_prior_max(recs, ["topic", "partition"], ["offset"], "commit_scn", offset_bucket(), "prior_max_commit_scn")
    return prior.where(F.col("commit_scn") < F.col("prior_max_commit_scn")).select(
        "topic", "partition", "offset", "commit_scn", "prior_max_commit_scn"
    )


def image_field_fill_rates(log: DataFrame) -> DataFrame:
    """Share of update images (per side) in which each of the 30 fields is set."""
    recs = decoded_distinct(log, decoded=F.col("ev.decoded"), op=F.col("ev.op"), before=F.col("ev.before"), after=F.col("ev.after"))
    updates = recs.where(F.col("decoded") & (F.col("op") == "u"))
    frames = []
    for side in ("before", "after"):
        aggs = [F.count(F.col(side)).alias("_images")] + [
            F.count(F.col(f"{side}.{f}")).alias(f"_p_{f}") for f in IMAGE_FIELD_NAMES
        ]
        one = updates.agg(*aggs)
        stacked = one.select(
            F.lit(side).alias("side"),
            F.col("_images").alias("images"),
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_p_{f}").alias("present")) for f in IMAGE_FIELD_NAMES])
            ).alias("e"),
        )
        frames.append(stacked)
    out = frames[0].unionByName(frames[1])
    return out.select(
        "side",
        F.col("e.field").alias("field"),
        "images",
        F.col("e.present").alias("present"),
        F.try_divide(F.col("e.present").cast("double"), F.col("images")).alias("fill_rate"),
    )


def payload_size_profile(log: DataFrame) -> DataFrame:
    """Payload size statistics per (topic, framed) over non-null values."""
    recs = distinct_records(log.select(*RECORD_KEY, F.octet_length("value").alias("n"), is_framed("value").alias("framed")))
    recs = recs.where(F.col("n").isNotNull())
    return recs.groupBy("topic", "framed").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("n").cast("int").alias("min_bytes"),
        F.max("n").cast("int").alias("max_bytes"),
        F.avg("n").alias("avg_bytes"),
        F.sum("n").cast("bigint").alias("total_bytes"),
        F.count_if(F.col("n") > 1024).alias("over_1k"),
        F.count_if(F.col("n") > 8192).alias("over_8k"),
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """Records per partition relative to its topic's mean partition; ``hot`` when over twice."""
    counts = log.select(*RECORD_KEY).distinct().groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    topics = counts.groupBy("topic").agg(F.sum("records").alias("_t"), F.count(F.lit(1)).alias("_n"))
    out = counts.join(F.broadcast(topics), "topic")
    ratio = F.col("records") / (F.col("_t") / F.col("_n"))
    return out.select(
        "topic",
        "partition",
        "records",
        (F.col("records") / F.col("_t")).alias("share"),
        ratio.alias("ratio"),
        (ratio > 2).alias("hot"),
    )


def approx_distinct_customers(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per (UTC event date, topic) from mergeable HLL sketches
    (about 0.8% standard error at ``lg_config_k`` 14; small groups are counted exactly)."""
    recs = decoded_distinct(
        log,
        decoded=F.col("ev.decoded"),
        source_db=F.col("ev.source.db"),
        customer_id=customer_id(),
        ts_ms=F.col("ev.ts_ms"),
    ).where(F.col("decoded") & F.col("customer_id").isNotNull())
    who = F.to_json(F.struct("source_db", "customer_id"))
    return recs.groupBy(F.to_date(event_time("ts_ms")).alias("event_date"), "topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(who, lg_config_k)).alias("customers_est")
    )


def producer_retry_duplicates(log: DataFrame) -> DataFrame:
    """Records appended more than once by the producer: same key and value bytes at several
    offsets of a partition.

    Candidates are found on a 256-bit digest of the value, so the shuffle carries digests, not
    payloads; only candidate rows then have their bytes compared exactly.
    """
    recs = distinct_records(log.where(F.col("value").isNotNull()).select(*RECORD_KEY, "key", "value"))
    hashed = recs.withColumn("_h", F.sha2("value", 256))
    cand_keys = (
        hashed.groupBy("topic", "partition", "key", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    cond = (
        (hashed["topic"] == cand_keys["topic"])
        & (hashed["partition"] == cand_keys["partition"])
        & hashed["key"].eqNullSafe(cand_keys["key"])
        & (hashed["_h"] == cand_keys["_h"])
    )
    cands = hashed.join(cand_keys, cond, "left_semi")
    groups = cands.groupBy("topic", "partition", "key", "value").agg(
        F.count_distinct("offset").alias("copies"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return groups.where(F.col("copies") > 1).select("topic", "partition", "key", "copies", "first_offset", "last_offset")


def split_undecodable(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into (quarantine, decodable-or-tombstone rest).

    Quarantine rows carry the log columns plus ``framed`` and ``value_length``.
    """
    recs = decoded_distinct(
        log, decoded=F.col("ev.decoded"), key=F.col("key"), value=F.col("value")
    )
    bad = recs.where(F.col("decoded") == F.lit(False)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        is_framed("value").alias("framed"),
        F.octet_length("value").cast("int").alias("value_length"),
    )
    good = recs.where(F.col("decoded").isNull() | F.col("decoded"))
    return bad, good


def framing_mix(log: DataFrame) -> DataFrame:
    """Records per (topic, kind, schema id): tombstone, undecodable, framed or raw."""
    recs = decoded_distinct(
        log, decoded=F.col("ev.decoded"), framed=is_framed("value"), schema_id=frame_schema_id("value")
    )
    kind = (
        F.when(F.col("decoded").isNull(), "tombstone")
        .when(~F.col("decoded"), "undecodable")
        .when(F.col("framed"), "framed")
        .otherwise("raw")
    )
    return recs.groupBy("topic", kind.alias("kind"), "schema_id").agg(F.count(F.lit(1)).alias("records"))


def late_events(log: DataFrame, threshold_s: int = 300) -> DataFrame:
    """Per (UTC log date, topic): changes, late (log time more than ``threshold_s`` after event
    time), early (log time before event time) and the largest lateness in seconds."""
    recs = decoded_distinct(log, decoded=F.col("ev.decoded"), ts_ms=F.col("ev.ts_ms"))
    recs = recs.where(F.col("decoded") & F.col("ts_ms").isNotNull())
    late_us = F.try_subtract(F.unix_micros("timestamp"), F.unix_micros(event_time("ts_ms")))
    recs = recs.withColumn("_late", late_us)
    return recs.groupBy(F.to_date("timestamp").alias("log_date"), "topic").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_late") > threshold_s * 1_000_000).alias("late"),
        F.count_if(F.col("_late") < 0).alias("early"),
        (F.max("_late") / F.lit(1e6)).alias("max_lateness_s"),
    )


def tombstone_pairs(log: DataFrame) -> DataFrame:
    """Per topic: deletes, tombstones, tombstones right after a delete of the same key, deletes
    not followed by a tombstone, and tombstones without a delete.

    Neighbours within (topic, partition, key) are found per offset range, so a house account
    holding a tenth of a partition is spread over many tasks.
    """
    recs = decoded_distinct(log, decoded=F.col("ev.decoded"), op=F.col("ev.op"), key=F.col("key"))
    recs = recs.withColumn("is_delete", F.coalesce(F.col("decoded") & (F.col("op") == "d"), F.lit(False)))
    recs = recs.withColumn("is_tomb", F.col("decoded").isNull())
    keys = ["topic", "partition", "key"]
    prev = with_previous(recs, keys, ["offset"], ["is_delete"], offset_bucket())
    both = with_next(prev, keys, ["offset"], ["is_tomb"], offset_bucket())
    return both.groupBy("topic").agg(
        F.count_if("is_delete").alias("deletes"),
        F.count_if("is_tomb").alias("tombstones"),
        F.count_if(F.col("is_tomb") & F.coalesce(F.col("prev_is_delete"), F.lit(False))).alias("paired"),
        F.count_if(F.col("is_delete") & ~F.coalesce(F.col("next_is_tomb"), F.lit(False))).alias(
            "deletes_without_tombstone"
        ),
        (
            F.count_if("is_tomb") - F.count_if(F.col("is_tomb") & F.coalesce(F.col("prev_is_delete"), F.lit(False)))
        ).alias("tombstones_without_delete"),
    )
