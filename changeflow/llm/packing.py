"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence give whole sequences first; what is left of each document is its tail.
Tails are counted by length, in steps of ``STEP`` tokens. All combinations of up to ``DEPTH`` lengths
that fill a sequence are enumerated, and non-negative least squares finds how often to use each so that
the histogram of tails is used up. The counts are rounded down and the combinations dealt out; the tails
that rounding leaves over are packed greedily: they fill the gaps, then sequences of their own.

Each task packs its own documents, a bounded number of tokens at a time, so nothing is shuffled, and a
task that runs again gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import short_batches
from changeflow.llm.tokens import byte_encoder, tokenizer_text
from changeflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
STEP = 32
DEPTH = 3
WINDOW_TOKENS = 4 << 20
END_ID = 1

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# A piece: (document id, first token in the document, token ids, tokens of the document).
Piece = tuple[int, int, np.ndarray, int]


def length_combinations(steps: int, depth: int) -> np.ndarray:
    """One column for each way to reach ``steps`` with up to ``depth`` lengths of 1 to ``steps``; entry
    (length - 1, column) says how often the length is used."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int, most: int) -> None:
        if left == 0:
            found.append(chosen)
        elif len(chosen) < depth:
            for length in range(min(left, most), 0, -1):
                extend([*chosen, length], left - length, length)

    extend([], steps, steps)
    out = np.zeros((steps, len(found)))
    for column, lengths in enumerate(found):
        np.add.at(out[:, column], np.array(lengths) - 1, 1)
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(b).max(initial=0)):
            break
        used[gain.argmax()] = True
        while used.any():
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def plan_tails(lengths: np.ndarray, combinations: np.ndarray, step: int) -> tuple[list[list[int]], list[int]]:
    """Groups of tails (by index) that each fit one sequence, and the tails left over."""
    bins = -(-lengths // step)
    waiting = [list(np.flatnonzero(bins == b + 1)) for b in range(len(combinations))]
    histogram = np.array([len(x) for x in waiting], dtype=float)
    planned = []
    for column, times in enumerate(np.floor(non_negative_least_squares(combinations, histogram) + 1e-6).astype(int)):
        need = np.repeat(np.arange(len(combinations)), combinations[:, column].astype(int))
        for _ in range(times):
            if any(len(waiting[b]) < n for b, n in zip(*np.unique(need, return_counts=True))):
                break
            planned.append([waiting[b].pop() for b in need])
    return planned, [i for b in reversed(waiting) for i in b]


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[:tokens], total), (doc, start + tokens, ids[tokens:], total)


def fill(parts: list[Piece], spare: list[Piece], size: int) -> list[Piece]:
    """Add to ``parts`` from the end of ``spare``, cutting its last piece if need be, up to ``size`` tokens."""
    room = size - sum(len(p[2]) for p in parts)
    while room and spare:
        first, rest = cut(spare.pop(), room)
        parts.append(first)
        room -= len(first[2])
        if len(rest[2]):
            spare.append(rest)
    return parts


def packed(documents: Iterable[tuple[int, np.ndarray]], size: int, step: int, depth: int, window: int) -> Iterator[list[Piece]]:
    """Sequences of ``size`` tokens. What remains at the end, less than a sequence, is cut into sequences
    whose lengths are powers of two."""
    combinations = length_combinations(size // step, depth)
    tails: list[Piece] = []
    held = 0

    def flush() -> Iterator[list[Piece]]:
        planned, left = plan_tails(np.array([len(t[2]) for t in tails], dtype=int), combinations, step)
        spare = [tails[i] for i in left]
        gaps = sum(size - sum(len(tails[i][2]) for i in group) for group in planned)
        while planned and gaps > sum(len(p[2]) for p in spare):
            group = planned.pop()
            gaps -= size - sum(len(tails[i][2]) for i in group)
            spare += [tails[i] for i in group]
        for group in planned:
            yield fill([tails[i] for i in group], spare, size)
        while sum(len(p[2]) for p in spare) >= size:
            yield fill([], spare, size)
        tails[:] = spare

    for doc, ids in documents:
        rest: Piece = (doc, 0, ids, len(ids))
        while len(rest[2]) >= size:
            first, rest = cut(rest, size)
            yield [first]
        if len(rest[2]):
            tails.append(rest)
            held += len(rest[2])
        if held >= window:
            yield from flush()
            held = sum(len(t[2]) for t in tails)
    yield from flush()
    left = sum(len(t[2]) for t in tails)
    for power in range(left.bit_length() - 1, -1, -1):
        if left >> power & 1:
            yield fill([], tails, 1 << power)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document: where it starts in the document, its ids (little-endian
    unsigned 32-bit), and its sequence and place there.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` follows every document. A null or empty text
    has that id alone; a null ``doc_id`` and repeated rows are packed like any other; other columns are
    not read. An empty table gives no rows."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode: Callable[[str | None], np.ndarray] = byte_encoder(tokenizer)
        end = np.array([end_id], dtype=np.uint32)
        documents = (
            (doc.as_py(), np.concatenate([encode(text.as_py()), end]))
            for batch in batches
            for doc, text in zip(batch.column(0), batch.column(1))
        )
        first = TaskContext.get().partitionId() << 33
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
        rows: list[tuple] = []
        for number, parts in enumerate(packed(documents, size, STEP, DEPTH, WINDOW_TOKENS)):
            offset = 0
            for doc, start, ids, total in parts:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, first + number, offset))
                offset += len(ids)
            if len(rows) >= 1000:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
                rows = []
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    short_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` as pieces of sequences of 2048 tokens."""
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents"), tokenizer_text()))
