"""Phrases whose words occur together far more often than by chance, mined with counting automata.

An automaton reads words; each of its states stands for the words read so far and carries the number of
their occurrences. It is built from the windows of up to ``LONGEST`` words that start at each word:

1. Every task counts its texts' windows and sends equal ones as one.
2. Windows are sorted and range-partitioned, so that a prefix has one range of neighbours. Each partition
   unites the tasks' windows incrementally: while the next window continues the path of open states, their
   weights grow, and the states that it leaves are finished. States at a partition's edge are summed last.
3. A phrase's two parts are looked up in the same counts, by a join on their words.

A window is cut before the first word that can't continue a frequent phrase, because the last two or three
words occur too seldom. This is told by hashed counts beforehand; a collision lets words through, but loses
none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.cutting import ID_BITS, bitmap, is_set, joined_bytes
from changeflow.llm.shared import short_batches, stored, text_slices
from changeflow.llm.shingles import mixed, random_numbers
from changeflow.sources.tables import read_table

LONGEST = 5
LEAST = 100
REPORTED = 2000
HASH_PLACES = 4096
HELD_COUNTS = 1 << 21
HELD_WINDOWS = 1 << 20
PARTITION_TEXT = 16 << 20

BLANKS = np.isin(np.arange(256), [0x20, 0x09])
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NAMES = [f"w{i}" for i in range(1, LONGEST + 1)]


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All texts' words in order, the number of the text that each is from, and whether each is followed by
    another word of the same piece of text."""
    data, starts = joined_bytes(texts)
    letter = np.append(~(BLANKS | BREAKS)[data], False)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[starts] = True
    head = letter & (begins | ~np.concatenate([[False], letter[:-1]]))
    first = np.flatnonzero(head)
    if not len(first):
        return pa.array([], pa.string()).dictionary_encode(), first, first.astype(bool)
    size = np.add.reduceat(letter[:-1].astype(np.int32), first)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[letter[:-1]]])])
    text = np.searchsorted(starts, first, side="right") - 1
    piece = np.cumsum(BREAKS[data])[first] + text
    return words.dictionary_encode(), text, np.append(piece[1:] == piece[:-1], False)


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A number for each of some distinct words, none of them empty."""
    data, starts = joined_bytes(words)
    inside = np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts))
    return mixed(np.add.reduceat(random_numbers(256, 4)[data] * random_numbers(HASH_PLACES, 5)[inside % HASH_PLACES], starts[:-1]))


class Reader:
    """Turns (lang, text) into words and hashes of each word, and of two and three words in a row."""

    def __init__(self, batch: pa.RecordBatch):
        langs = batch.column(0).dictionary_encode()
        words, text, self.followed = words_of(batch.column(1))
        self.words, self.ids = words.dictionary, words.indices.to_numpy()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text]
        if len(self.ids):
            tongue = word_hashes(pc.binary_join_element_wise(self.langs, "", "/"))[self.lang]
            own = word_hashes(self.words)[self.ids]
            self.word = mixed(own + tongue)
            pair = mixed(own[:-1] * np.uint64(3) + own[1:] * np.uint64(5) + tongue[:-1])
            self.twice = np.append(self.followed[:-1] & self.followed[1:], False)
            self.pair = pair[self.followed[:-1]]
            self.triple = mixed(pair[:-1] * np.uint64(3) + own[2:] * np.uint64(7))[self.twice[:-2]] if len(own) > 2 else own[:0]


def added_up(packed: np.ndarray, bits: int, most: int) -> np.ndarray:
    """Hashes with their counts in the lowest ``bits``: equal hashes as one, counts no larger than ``most``."""
    packed = np.sort(packed)
    key = packed >> np.uint64(bits)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, dtype=np.int64)
    total = np.add.reduceat(packed & np.uint64((1 << bits) - 1), first) if len(key) else packed
    return (key[first] << np.uint64(bits)) | np.minimum(total, np.uint64(most))


def hashed_counts(batches, least: int) -> Iterator[pa.RecordBatch]:
    """(lang, text) to the counts of hashed words, pairs and triples, each with its hash in one number."""
    bits = least.bit_length()
    held, size = [], 0

    def sent():
        total = added_up(np.concatenate(held), bits, least)
        return pa.record_batch([pa.array(total.view(np.int64))], names=["packed"])

    for batch in text_slices(batches):
        reader = Reader(batch)
        if len(reader.ids):
            keys = np.concatenate([reader.word, reader.pair, reader.triple])
            held.append(added_up((keys >> np.uint64(bits) << np.uint64(bits)) | np.uint64(1), bits, least))
            size += len(held[-1])
        if size > HELD_COUNTS:
            yield sent()
            held, size = [], 0
    if held:
        yield sent()


def frequent_places(batches, least: int) -> Iterator[pa.RecordBatch]:
    """The partition's hashes with a total of ``least`` or more, as places in a bitmap."""
    bits, total = least.bit_length(), np.empty(0, dtype=np.uint64)
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy().view(np.uint64))
        size += len(held[-1])
        if size > HELD_COUNTS:
            total, held, size = added_up(np.concatenate([total, *held]), bits, least), [], 0
    total = added_up(np.concatenate([total, *held]), bits, least)
    kept = total[(total & np.uint64((1 << bits) - 1)) >= least] >> np.uint64(bits)
    yield pa.record_batch([pa.array((kept % np.uint64(ID_BITS)).view(np.int64))], names=["place"])


def united(tables: list[pa.Table]) -> pa.Table:
    """Equal windows as one."""
    return pa.concat_tables(tables).group_by(["lang", *NAMES], use_threads=False).aggregate([("n", "sum")]).rename_columns(["lang", *NAMES, "n"])


def counted_windows(batches, frequent: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    """(lang, text) to distinct windows with their numbers. A row without words has the number of all words."""
    bits = np.uint64(least.bit_length())
    maybe = lambda hashes: is_set(frequent, ((hashes >> bits) % np.uint64(ID_BITS)).astype(np.int64))
    held, size = [], 0
    for batch in text_slices(batches):
        reader = Reader(batch)
        count = len(reader.ids)
        if not count:
            continue
        pair, triple = reader.followed.copy(), reader.twice.copy()
        pair[reader.followed], triple[reader.twice] = maybe(reader.pair), maybe(reader.triple)
        at = np.flatnonzero(maybe(reader.word))
        columns, open_ = [reader.ids[at]], np.ones(len(at), dtype=bool)
        for i in range(1, LONGEST):
            open_ &= pair[at] if i == 1 else triple[np.minimum(at + i - 2, count - 1)]
            columns.append(np.where(open_, reader.ids[np.minimum(at + i, count - 1)], -1))
        codes = pa.table([reader.lang[at], *columns], names=["lang", *NAMES]).group_by(["lang", *NAMES], use_threads=False).aggregate([([], "count_all")])
        spelled = [pc.take(reader.langs, codes["lang"])]
        for name in NAMES:
            spelled.append(pc.take(reader.words, pc.if_else(pc.less(codes[name], 0), pa.scalar(None, codes[name].type), codes[name])))
        held.append(pa.table([*spelled, codes["count_all"]], names=["lang", *NAMES, "n"]))
        langs = np.bincount(reader.lang, minlength=len(reader.langs))
        nothing = pa.nulls(len(langs), pa.string())
        held.append(pa.table([reader.langs, *[nothing] * LONGEST, pa.array(langs)], names=["lang", *NAMES, "n"]))
        size += held[-2].num_rows
        if size > HELD_WINDOWS:
            held = [united(held)]
            size = held[0].num_rows
            if size > HELD_WINDOWS // 2:
                yield from held[0].to_batches()
                held, size = [], 0
    if held:
        yield from united(held).to_batches()


def weighted_states(batches, least: int) -> Iterator[pa.RecordBatch]:
    """Sorted windows to the states of their automaton: lang, phrase, number of words and weight.

    States on the first and last path of a batch may go on in another one and always come out; others do
    only with a weight of ``least`` or more."""
    for batch in batches:
        weights, out = batch.column("n").to_numpy(), []
        new = np.ones(batch.num_rows, dtype=bool)
        new[1:] = pc.not_equal(batch.column("lang")[1:], batch.column("lang")[:-1]).to_numpy(zero_copy_only=False)
        for depth, name in enumerate(NAMES, start=1):
            words = batch.column(name)
            there = words.is_valid().to_numpy(zero_copy_only=False)
            new[1:] |= pc.fill_null(pc.not_equal(words[1:], words[:-1]), True).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new & there)
            if not len(first):
                break
            total = np.add.reduceat(np.where(there, weights, 0), first)
            kept = total >= least
            kept[0] |= there[0]
            kept[-1] |= there[-1]
            states = batch.take(pa.array(first[kept]))
            phrases = pc.binary_join_element_wise(*[states.column(w) for w in NAMES[:depth]], " ")
            out.append(pa.table([states.column("lang"), phrases, pa.array(np.full(len(phrases), depth)), pa.array(total[kept])], names=["lang", "phrase", "words", "n"]))
        if out:
            yield from pa.concat_tables(out).combine_chunks().to_batches()


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases with ``least`` occurrences or more, and (lang, total) with the
    number of all words. ``texts`` are (lang, text)."""
    spark = texts.sparkSession
    short_batches(spark)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hashed = texts.mapInArrow(lambda batches: hashed_counts(batches, least), "packed long")
    dealt = hashed.repartition(max(1, math.ceil(size / PARTITION_TEXT)), F.shiftrightunsigned("packed", least.bit_length()))
    places = stored(dealt.mapInArrow(lambda batches: frequent_places(batches, least), "place long"), "frequent-hashes")
    frequent = spark.sparkContext.broadcast(bitmap(places))

    columns = ", ".join(f"{name} string" for name in ["lang", *NAMES])
    windows = stored(texts.mapInArrow(lambda batches: counted_windows(batches, frequent.value, least), f"{columns}, n long"), "windows")
    totals = windows.where("w1 is null").groupBy("lang").agg(F.sum("n").alias("total"))
    order = ["lang", *NAMES]
    ranges = windows.where("w1 is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    states = ranges.mapInArrow(lambda batches: weighted_states(batches, least), "lang string, phrase string, words long, n long")
    counts = states.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(counts, "phrases"), totals


def collocations(docs: DataFrame, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's first ``reported`` phrases.

    A phrase has two to ``LONGEST`` words of one piece of text and ``a`` occurrences, ``least`` or more. Its
    score is 1000 a n / (l r), rounded down, where n is the number of all words and l and r are the numbers of
    occurrences of its two parts, cut where that is lowest. Phrases that only occur inside a longer one are
    left out. Null texts count as empty, a null ``lang`` as ``und``; other columns are not read. Repeated rows
    count as often as they occur. An empty table gives no rows."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts, totals = phrase_counts(texts.where("text is not null"), least)
    words = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    # A phrase that a longer one always holds is also always held by one that is longer by one word.
    longer = counts.where("words > 2").select("lang", "n", F.explode(F.array(joined(1, F.col("words") - 1), joined(2, F.col("words") - 1))).alias("phrase"))
    held = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    phrases = counts.where("words > 1").join(held, ["lang", "phrase"], "left").where("longer is null or longer < n").drop("longer")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.select("lang", "phrase", F.col("n").alias("a"), "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    known = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(cast(1000 * a as decimal(38, 0)) * cast(total as decimal(38, 0))) div (cast(l as decimal(38, 0)) * cast(r as decimal(38, 0)))")
    lowest = known.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("x"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "x.*").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
