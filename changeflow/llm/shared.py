"""Helpers that several corpus operators use."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import work_dir

# Arrays over a slice's bytes take about 50 times as much.
TEXT_BYTES = 1 << 18
BATCH_ROWS = 2000


def short_batches(spark: SparkSession) -> None:
    """Have the session pass texts to Python at most ``BATCH_ROWS`` at a time. Spark and the Python process
    hold a whole batch several times over, which long texts would make a large part of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text (one text at least)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def finite_vectors(df: DataFrame, id_col: str, vector_col: str, allow_zero: bool) -> DataFrame:
    """(id, vector of doubles) of the usable rows: null ids, null or empty vectors, and vectors with a
    null or non-finite component are left out, as are zero vectors unless ``allow_zero``. Rows that
    repeat an id count once, with the smallest vector."""
    x = F.col("vector")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where(F.col("id").isNotNull() & (F.size(x) > 0) & ~odd)
    if not allow_zero:
        kept = kept.where(F.exists(x, lambda v: v != 0))
    return kept.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    rows = list(vectors)
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, : len(v)] = v
    return out


def search_blocks(
    queries: DataFrame,
    rows: DataFrame,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Meet every block of queries with every shard of rows, in one task for each pair.

    Both sides are (id, vector). ``search`` takes the query ids, query matrix, row ids and row matrix of
    a pair and returns the (query id, row id, score) of the pair's best hits. A task holds at most about
    ``shard_rows`` rows and ``block_rows`` queries, whatever the size of either table."""
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def pair(left, right):
        import pandas as pd

        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
        q, i, s = search(
            left["id"].to_numpy(), matrix(left["vector"], width), right["id"].to_numpy(), matrix(right["vector"], width)
        )
        return pd.DataFrame({"query_id": q, "vec_id": i, "score": s})

    return (
        dealt(queries, "block", blocks, "shard", shards)
        .groupBy("block", "shard")
        .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy("block", "shard"))
        .applyInPandas(pair, f"query_id long, vec_id long, score {score_type}")
    )
