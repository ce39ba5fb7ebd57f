"""Exact top-k inner products by term-at-a-time accumulation.

Vectors are sparse rows of integer weights. For every term (dimension) the posting list holds the rows
with a weight there; a block of queries adds its weighted postings into a dense score array, from which
each query's best rows are partitioned out. The best rows of all shards are merged at the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import finite_vectors, search_blocks
from changeflow.sources.tables import read_table

SHARD_ROWS = 8192
BLOCK_ROWS = 2048
SCORED_QUERIES = 256
SCALE = 64


def top_scores(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of each query, its own row left out, as flat (query, id, score)."""
    queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    postings = [np.flatnonzero(rows[:, term]) for term in range(rows.shape[1])]
    out = []
    for start in range(0, len(queries), SCORED_QUERIES):
        block = queries[start : start + SCORED_QUERIES]
        scores = np.zeros((len(rows), len(block)), dtype=np.int64)
        for term, holders in enumerate(postings):
            asking = np.flatnonzero(block[:, term])
            if len(asking) and len(holders):
                weighted = rows[holders, term][:, None] * block[None, :, term]
                if len(holders) == len(rows):
                    scores += weighted
                else:
                    scores[holders] += weighted
        for j, q in enumerate(q_ids[start : start + SCORED_QUERIES]):
            others = np.flatnonzero(ids != q)
            own = scores[others, j]
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                others, own = others[own >= least], own[own >= least]
            order = np.lexsort((ids[others], -own))[:k]
            out.append((np.full(len(order), q), ids[others][order], own[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def best_inner_products(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query, ties to the smaller id; a row
    with the query's own id is no candidate.

    Both sides are (id, vector of whole numbers); products and sums must fit a long. A query with
    fewer than ``k`` candidates gets them all; an empty side gives no rows."""
    hits = search_blocks(queries, rows, lambda a, b, c, d: top_scores(a, b, c, d, k), "long", SHARD_ROWS, BLOCK_ROWS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_scaled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings``, with components in whole 64ths."""
    rows = finite_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", allow_zero=True)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    return best_inner_products(rows.where(F.col("id") % 20 == 0), rows)
