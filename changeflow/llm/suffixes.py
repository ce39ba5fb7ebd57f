"""Removal of every byte that lies in a long string which also starts earlier, by sorting suffixes.

Sorted suffixes bring equal strings together, but only those at repeated places need sorting. Every string
of ``LENGTH`` bytes is named by the smallest hash among its ``TOKEN`` byte tokens; neighbouring strings
mostly share that token and travel together, as one run of text. Tokens that occur once are dropped with
their runs. The other runs are range-partitioned by their token at sampled splitters; each bucket sorts its
suffixes locally by multikey sorting, eight bytes at a time, and strings of a token that two buckets share
are compared across the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.cutting import cut_digests, cut_out, joined_bytes, maybe_among, with_bases
from changeflow.llm.shared import short_batches, stored, text_slices
from changeflow.sources.tables import read_table

LENGTH = 100
TOKEN = 32
MULTIPLIER = 0x9E3779B97F4A7C15
BUCKET_BYTES = 1 << 20


def token_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``TOKEN`` bytes that start at each place, from the hashes of their halves."""
    out, size = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)[data], 1
    while size < TOKEN:
        out = out[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + out[size:]
        size *= 2
    out ^= out >> np.uint64(31)
    return out * np.uint64(MULTIPLIER)


def extreme_ahead(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (``pick`` is np.minimum or np.maximum) of the ``width`` values from each place."""
    out, size = values, 1
    while size * 2 <= width:
        out, size = pick(out[:-size], out[size:]), size * 2
    rest = width - size
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def smallest_tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, and for every string of ``LENGTH`` bytes the smallest of its tokens' hashes and
    whether the string lies in one text. Strings that don't have the hash 0."""
    if len(data) < LENGTH:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=bool)
    hashes = token_hashes(data)
    names = extreme_ahead(hashes, LENGTH - TOKEN + 1, np.minimum)
    ends = np.repeat(starts[1:], np.diff(starts))[: len(names)]
    whole = np.arange(len(names)) + LENGTH <= ends
    return hashes, np.where(whole, names, np.uint64(0)), whole


def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same token: its hash, text number, and the places from and
    until which the strings start."""
    _, names, whole = smallest_tokens(data, starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(names)]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    stop = np.append(first[1:], len(names))
    kept = whole[first]
    first, stop = first[kept], stop[kept]
    return names[first].view(np.int64), text[first], first, stop


def named_tokens(batches) -> Iterator[pa.RecordBatch]:
    """(id, text) to a row for every place whose token names a string there. A periodic text may hold equal
    strings in a single run; its token then has several places."""
    for batch in text_slices(batches):
        data, starts = joined_bytes(batch.column(1))
        hashes, names, _ = smallest_tokens(data, starts)
        around = np.zeros(LENGTH - TOKEN, dtype=np.uint64)
        greatest = extreme_ahead(np.concatenate([around, names, around]), LENGTH - TOKEN + 1, np.maximum) if len(names) else names
        places = np.flatnonzero((hashes == greatest) & (greatest > 0))
        text = np.searchsorted(starts, places, side="right") - 1
        yield pa.record_batch([pa.array(hashes[places].view(np.int64)), pa.array(batch.column(0).to_numpy(zero_copy_only=False)[text])], names=["token", "doc_id"])


def token_runs(batches) -> Iterator[pa.RecordBatch]:
    """(id, text, repeated tokens, base) to the text of the runs of those tokens."""
    for batch in text_slices(batches):
        data, starts = joined_bytes(batch.column(1))
        names, text, first, stop = runs(data, starts)
        tokens = batch.column(2)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(tokens.offsets.to_numpy()))
        # A chance match of these sums only adds a run that turns out not to repeat.
        wanted = tokens.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * np.uint64(MULTIPLIER)
        kept = np.isin(names.view(np.uint64) + text.astype(np.uint64) * np.uint64(MULTIPLIER), wanted)
        names, text, first, stop = names[kept], text[kept], first[kept], stop[kept]
        whole, ids, moved = data.tobytes(), batch.column(0).to_numpy(), batch.column(3).to_numpy() - starts[:-1]
        cut = [whole[a:b] for a, b in zip(first.tolist(), (stop + LENGTH - 1).tolist())]
        yield pa.record_batch([pa.array(names), pa.array(ids[text]), pa.array(first + moved[text]), pa.array(cut, pa.binary())], names=["token", "doc_id", "start", "run"])


def first_equals(data: np.ndarray, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Multikey sorting of the strings at ``places``: by group, then eight bytes at a time, going on only
    with strings that are still equal to another. Returns the position of the first string that is equal to
    each, in the given order."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray(len(data) + 1, dtype=">u8", buffer=padded, strides=(1,))
    equal, left = groups.astype(np.int64), np.arange(len(places))
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        key = words[places[left] + depth].astype(np.uint64)
        order = np.lexsort((key, equal))
        key, equal, left = key[order], equal[order], left[order]
        new = np.ones(len(left) + 1, dtype=bool)
        new[1:-1] = (key[1:] != key[:-1]) | (equal[1:] != equal[:-1])
        several = ~(new[:-1] & new[1:])
        equal, left = np.cumsum(new[:-1])[several], left[several]
        if not len(left):
            break
    first = np.arange(len(places))
    if len(left):
        head = np.diff(equal, prepend=-1) != 0
        first[left] = left[np.flatnonzero(head)][np.cumsum(head) - 1]
    return first


def compared_runs(batches) -> Iterator[pa.RecordBatch]:
    """Runs sorted by token, document and start, to the spans of strings that occur before. The first and
    last token of a piece may go on in another one: their first strings come out with the string."""
    for batch in batches:
        sizes = np.cumsum([len(x.as_buffer()) for x in batch.column(3)]) // BUCKET_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield compared_piece(batch.slice(a, b - a))


def compared_piece(piece: pa.RecordBatch) -> pa.RecordBatch:
    token, doc, start = (piece.column(i).to_numpy() for i in range(3))
    data, starts = joined_bytes(piece.column(3))
    coded = piece.column(3).dictionary_encode().indices.to_numpy()
    _, first, group = np.unique(coded, return_index=True, return_inverse=True)
    # Rows that repeat a document have the same places and are no copies of one another.
    copy = (doc != doc[first][group]) | (start != start[first][group])
    # All strings of a run that is a copy of an earlier one occur earlier; only the others are sorted.
    count = np.where(copy, 0, np.diff(starts) - LENGTH + 1)
    row = np.repeat(np.arange(len(count)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    equal = first_equals(data, starts[row] + inside, np.cumsum(np.diff(token, prepend=token[0]) != 0)[row])
    later = (doc[row] != doc[row][equal]) | ((start[row] + inside) != (start[row] + inside)[equal])
    open_ = ~later & ((token[row] == token[0]) | (token[row] == token[-1]))
    # Neighbouring repeats make one span.
    edge = np.flatnonzero(np.diff(np.concatenate([[False], later, [False]]).astype(np.int8)))
    broken = np.flatnonzero((np.diff(row, prepend=-1) != 0) & later)
    begin = np.union1d(edge[::2], broken)
    end = np.searchsorted(edge[1::2], begin, side="right")
    stop = np.minimum(edge[1::2][end], np.append(begin[1:], len(row))) if len(begin) else begin
    rows = np.concatenate([np.flatnonzero(copy), row[begin], row[open_]])
    from_ = np.concatenate([start[copy], start[row[begin]] + inside[begin], start[row[open_]] + inside[open_]])
    until = np.concatenate([start[copy] + np.diff(starts)[copy], start[row[begin]] + inside[begin] + (stop - begin) + LENGTH - 1, start[row[open_]] + inside[open_] + LENGTH])
    whole, at = data.tobytes(), (starts[row] + inside)[open_].tolist()
    strings = [None] * (len(rows) - len(at)) + [whole[i : i + LENGTH] for i in at]
    return pa.record_batch([pa.array(doc[rows]), pa.array(from_), pa.array(until), pa.array(strings, pa.binary())], names=["doc_id", "start", "stop", "string"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, start and stop (in bytes, from ``base``) of spans that together cover every string of ``LENGTH`` bytes that also starts
    earlier: in a document with a smaller id, or before it in the same document."""
    short_batches(docs.sparkSession)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "base")
    tokens = texts.select("doc_id", "text").mapInArrow(named_tokens, "token long, doc_id long")
    again = tokens.withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1")
    again = stored(again.groupBy("doc_id").agg(F.collect_set("token").alias("tokens")), "repeated-tokens")
    likely = texts.where(maybe_among(again.select("doc_id"))(F.col("doc_id")))
    cut = likely.join(again, "doc_id").select("doc_id", "text", "tokens", "base").mapInArrow(token_runs, "token long, doc_id long, start long, run binary")
    order = ["token", "doc_id", "start"]
    buckets = stored(cut, "token-runs").repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(buckets.mapInArrow(compared_runs, "doc_id long, start long, stop long, string binary"), "repeated-strings")
    across = F.rank().over(Window.partitionBy("string").orderBy("doc_id", "start"))
    shared = found.where("string is not null").withColumn("place", across).where("place > 1")
    return found.where("string is null").select("doc_id", "start", "stop").union(shared.select("doc_id", "start", "stop"))


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``kept``, the text without the bytes that ``repeated_strings`` covers, what was cut, and
    ``other``, a struct of the other columns.

    Null and empty texts have nothing to remove; rows with a null ``doc_id`` are neither compared nor cut.
    Rows that repeat an id with the same text are one document; those with another text stand behind it."""
    texts = with_bases(docs)
    return cut_out(texts, repeated_strings(texts))


def with_first_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings taken out of ``text``, and characters that a cut went through with them;
    ``n_chars``, if there is one, becomes the new length. Null texts and other columns stay as they are."""
    text = F.when(F.size("cuts") == 0, F.col("text")).otherwise(F.replace(F.make_valid_utf8("kept"), F.lit("\ufffd"), F.lit("")))
    cut = without_repeated_strings(docs).withColumn("text", text)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select([changed.get(c, F.col("other")[c]).alias(c) for c in docs.columns])


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of ``documents`` loses as a repeated string."""
    return cut_digests(without_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text")))
