"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over each text's bytes and ends a chunk wherever some of its bits are zero. As the hash
depends on the last few bytes alone, an insertion moves no border beyond them. A chunk whose digest occurs
earlier (in a document with a smaller id, or before it in the same one) is a repeat; runs of repeats that
are long enough to be a passage are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.cutting import cut_digests, cut_out, joined_bytes, with_bases
from changeflow.llm.shared import text_slices
from changeflow.sources.tables import read_table

WINDOW_BYTES = 16
BORDER_MASK = 0xF000
# A border needs this distance from the last place where the hash would allow one.
BORDER_GAP = 12
PASSAGE_BYTES = 64


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last ``WINDOW_BYTES`` bytes' random numbers, each doubled once for every
    byte since. Both halves of a window add up, so that four doublings make sixteen bytes."""
    gear = np.random.default_rng(0).integers(0, 1 << 16, 256, dtype=np.uint16)
    out, size = gear[data], 1
    while size < WINDOW_BYTES:
        earlier = out[:-size].copy()
        out[size:] += earlier << np.uint16(size)
        size *= 2
    return out


def borders(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks start and stop; the first and last place of every text is a border."""
    places = np.flatnonzero((gear_hash(data) & np.uint16(BORDER_MASK)) == 0) + 1
    text = np.searchsorted(starts, places, side="right") - 1
    # Up to there, the hash also holds bytes of the text before.
    places = places[places - starts[np.minimum(text, len(starts) - 1)] >= WINDOW_BYTES]
    return np.union1d(places[np.diff(places, prepend=-BORDER_GAP) >= BORDER_GAP], starts)


def chunked(batches) -> Iterator[pa.RecordBatch]:
    """(id, text, base) to one row for each chunk: the halves of its digest, id, start, stop, and whether the same
    batch holds it earlier. Such repeats are known and needn't be compared with other batches."""
    for batch in text_slices(batches):
        data, starts = joined_bytes(batch.column(1))
        if not len(data):
            continue
        cuts = borders(data, starts)
        text = np.searchsorted(starts, cuts[:-1], side="right") - 1
        ids, bases, whole = batch.column(0).to_numpy(), batch.column(2).to_numpy(), data.tobytes()
        digests = np.frombuffer(b"".join([blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(cuts.tolist(), cuts[1:].tolist())]), dtype="<i8").reshape(-1, 2)
        moved = bases[text] - starts[text]
        start, stop = cuts[:-1] + moved, cuts[1:] + moved
        order = np.lexsort((start, ids[text], digests[:, 1], digests[:, 0]))
        head = np.ones(len(order), dtype=bool)
        head[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
        earliest = order[np.flatnonzero(head)][np.cumsum(head) - 1]
        again = np.zeros(len(order), dtype=bool)
        again[order] = (ids[text][order] != ids[text][earliest]) | (start[order] != start[earliest])
        # Known repeats are dealt out by their place, lest a frequent chunk gathers in one task.
        first = np.where(again, start * 0x9E3779B1 + ids[text], digests[:, 0])
        yield pa.record_batch([pa.array(x) for x in (first, digests[:, 1], ids[text], start, stop, again)], names=["high", "low", "doc_id", "start", "stop", "again"])


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, start and stop (in bytes, from ``base``) of every chunk that occurs earlier."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "base")
    chunks = texts.mapInArrow(chunked, "high long, low long, doc_id long, start long, stop long, again boolean")
    # Rows that repeat a document's id and text have the same place.
    place = F.rank().over(Window.partitionBy("high", "low", "again").orderBy("doc_id", "start"))
    return chunks.withColumn("place", place).where("again or place > 1").select("doc_id", "start", "stop")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``kept``, the text without passages that occur earlier, and what was cut.

    Null and empty texts have nothing to remove; rows with a null ``doc_id`` are neither compared nor cut.
    Rows that repeat an id with the same text are one document; those with another text stand behind it.
    Other columns are not read."""
    texts = with_bases(docs)
    return cut_out(texts, repeated_chunks(texts), PASSAGE_BYTES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of ``documents`` loses as a repeated passage."""
    return cut_digests(without_repeated_chunks(read_table(spark, data_dir, "documents")))
