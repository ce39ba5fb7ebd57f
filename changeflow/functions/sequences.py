"""Ordered operations within a key (previous row, running maximum, position) that stay parallel.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key in one task, and one log
partition, customer or series may hold a third of all rows. These helpers split every key into
buckets of a monotone bucket expression (an offset range or a time slice), run the window
inside each bucket, and stitch the buckets together through a per-bucket summary that has one
row per bucket. Each task then sorts at most one bucket, whatever the skew.

``bucket`` must be non-decreasing in the order columns, so that a bucket holds a contiguous run
of the key's ordered rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL equals NULL; keeps the left columns' names."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def offset_bucket(offset: str = "offset", width: int = 1 << 20) -> Column:
    """Offset-range bucket: at most ``width`` distinct offsets per bucket."""
    return F.floor(F.col(offset) / F.lit(width))


def time_bucket(ts: str, seconds: int = 86400) -> Column:
    """Time-slice bucket of a timestamp column (whole days by default)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value on the row just before, within ``keys``
    ordered by ``order`` (which should be unique per key). NULL on each key's first row."""
    df = df.withColumn(_B, bucket).withColumn("_seq_row", F.struct(*[F.col(v) for v in values]))
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    df = df.withColumn("_seq_prev", F.lag("_seq_row").over(w)).withColumn("_seq_pos", F.row_number().over(w))
    tails = df.groupBy(*keys, _B).agg(F.max_by("_seq_row", F.struct(*order)).alias("_seq_tail"))
    tails = tails.select(
        *keys, _B, F.lag("_seq_tail").over(Window.partitionBy(*keys).orderBy(_B)).alias("_seq_prev_tail")
    )
    joined = null_safe_left_join(df, tails, keys + [_B])
    prev = F.when(F.col("_seq_pos") == 1, F.col("_seq_prev_tail")).otherwise(F.col("_seq_prev"))
    joined = joined.withColumn("_seq_prev", prev)
    for v in values:
        joined = joined.withColumn(prefix + v, F.col(f"_seq_prev.{v}"))
    return joined.drop(_B, "_seq_row", "_seq_pos", "_seq_prev_tail", "_seq_prev")


def with_next(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column, prefix: str = "next_"
) -> DataFrame:
    """Add ``prefix + v``: the value on the row just after, within ``keys`` ordered by ``order``."""
    df = df.withColumn(_B, bucket).withColumn("_seq_row", F.struct(*[F.col(v) for v in values]))
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).desc() for c in order])
    df = df.withColumn("_seq_next", F.lag("_seq_row").over(w)).withColumn("_seq_pos", F.row_number().over(w))
    heads = df.groupBy(*keys, _B).agg(F.min_by("_seq_row", F.struct(*order)).alias("_seq_head"))
    heads = heads.select(
        *keys, _B, F.lead("_seq_head").over(Window.partitionBy(*keys).orderBy(_B)).alias("_seq_next_head")
    )
    joined = null_safe_left_join(df, heads, keys + [_B])
    nxt = F.when(F.col("_seq_pos") == 1, F.col("_seq_next_head")).otherwise(F.col("_seq_next"))
    joined = joined.withColumn("_seq_next", nxt)
    for v in values:
        joined = joined.withColumn(prefix + v, F.col(f"_seq_next.{v}"))
    return joined.drop(_B, "_seq_row", "_seq_pos", "_seq_next_head", "_seq_next")


def with_prior_max(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` on rows strictly before, within ``keys`` by ``order``."""
    df = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_seq_in", F.max(value).over(w))
    maxes = df.groupBy(*keys, _B).agg(F.max(value).alias("_seq_bmax"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    maxes = maxes.select(*keys, _B, F.max("_seq_bmax").over(before).alias("_seq_before"))
    joined = null_safe_left_join(df, maxes, keys + [_B])
    return joined.withColumn(out, F.greatest("_seq_in", "_seq_before")).drop(_B, "_seq_in", "_seq_before")


def with_position(df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``keys`` ordered by ``order``."""
    df = df.withColumn(_B, bucket)
    df = df.withColumn("_seq_rn", F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*order)))
    counts = df.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, _B, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_before"))
    joined = null_safe_left_join(df, counts, keys + [_B])
    return joined.withColumn(out, (F.col("_seq_before") + F.col("_seq_rn") - 1).cast("bigint")).drop(
        _B, "_seq_rn", "_seq_before"
    )
