"""Document lengths in flat token files.

A token file is a plain run of fixed-width ids in which an end-of-document id closes every document; it
has no index. Each file is cut into blocks, every block is searched for the separator with one vectorised
comparison, and a prefix scan over the blocks' open ends stitches documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19


def separators(batches: Iterable[pa.RecordBatch], dtype: str, separator: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    """For each block (file, number, bytes): its tokens, and the places of its separators in the file."""
    for batch in batches:
        for file, block, data in zip(*(batch.column(i) for i in range(3))):
            ids = np.frombuffer(data.as_buffer(), dtype=dtype)
            ends = np.flatnonzero(ids == separator) + block.as_py() * block_tokens
            yield pa.record_batch(
                [pa.array([file.as_py()]), pa.array([block.as_py()], pa.int64()), pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                names=["file", "block", "tokens", "ends"],
            )


def token_counts(files: DataFrame, dtype: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document of each file: its first token's place and its tokens, without the separator.

    ``files`` has path and content, as Spark's binaryFile source gives them; ``dtype`` is the ids' numpy
    type, such as ``<u2``. Neighbouring separators enclose an empty document. Tokens after the last
    separator are a document that was cut off (``closed`` is false); an empty file has no documents, and
    a file that ends within an id fails. A null content counts as an empty file."""
    width = np.dtype(dtype).itemsize
    size = F.length("content")
    blocks = files.where(size > 0).select(
        F.assert_true(size % width == 0, "a token file ends within an id").alias("whole"),
        F.col("path").alias("file"),
        "content",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / (block_tokens * width)))).alias("block"),
    )
    start = (F.col("block") * block_tokens * width + 1).cast("int")
    cut = blocks.where(F.col("whole").isNull()).select("file", "block", F.substring("content", start, F.lit(block_tokens * width)).alias("data"))
    scanned = cut.mapInArrow(
        lambda batches: separators(batches, dtype, separator, block_tokens), "file string, block long, tokens long, ends array<long>"
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    last = F.element_at("ends", -1)
    stitched = scanned.select(
        "file",
        "ends",
        F.coalesce(F.max(F.when(F.size("ends") > 0, last)).over(before), F.lit(-1).cast("long")).alias("open"),
        (F.col("block") * block_tokens + F.col("tokens")).alias("stop"),
        F.count("*").over(later).alias("following"),
    )
    closed = stitched.select("file", "open", F.posexplode("ends").alias("i", "end"), "ends").select(
        "file",
        (F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1)) + 1).alias("start"),
        "end",
        F.lit(True).alias("closed"),
    )
    rest = stitched.where(F.col("following") == 0).select(
        "file", (F.coalesce(F.when(F.size("ends") > 0, last), F.col("open")) + 1).alias("start"), F.col("stop").alias("end"), F.lit(False).alias("closed")
    )
    return closed.unionByName(rest.where("start < end")).select("file", "start", (F.col("end") - F.col("start")).alias("tokens"), "closed")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Path and content of the files in a folder."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
