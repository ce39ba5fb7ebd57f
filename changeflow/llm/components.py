"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.shared import stored


def roots(links: Iterator[tuple[int, int]], parent: dict[int, int]) -> dict[int, int]:
    """Union-find: each linked id's smallest linked id."""

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def joined_locally(batches) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by links to the smallest id that the batch's links reach."""
    for batch in batches:
        found = roots(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), {})
        pairs = np.array([(x, root) for x, root in found.items() if x != root], dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every linked id but the roots: the smallest id that can be reached.

    ``links`` are (a, b). Every round joins the links within a task, then links each id's larger neighbours,
    and then its smaller ones, to the smallest of them, until nothing changes. The number of rounds grows
    with the logarithm of a component's size."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    state = None
    while True:
        local = now.mapInArrow(joined_locally, "a long, b long")
        both = local.union(local.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        now = stored(small.select("x.*").where("a <> b").distinct(), "links")
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
