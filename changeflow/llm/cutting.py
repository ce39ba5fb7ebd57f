"""Removal of byte ranges from texts, and the shared steps of the operators that find such ranges."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import stored

ID_BITS = 1 << 26
# Size of a bucket of Spark's bitmap functions.
BUCKET_BYTES = 4096


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes behind one another, and where each starts, with the end of the last."""
    parts = [x.as_buffer() if x.is_valid else b"" for x in texts.cast(pa.binary())]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int64)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def bitmap(places: DataFrame) -> np.ndarray:
    """``ID_BITS`` bits, packed lowest first, of which those in the one column of ``places`` (from 0) are set."""
    placed = places.select((F.col(places.columns[0]) + 1).alias("p"))
    parts = placed.groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bits = np.zeros((ID_BITS // 8 // BUCKET_BYTES, BUCKET_BYTES), dtype=np.uint8)
    for part in parts.toLocalIterator():
        bits[part.bucket - 1] = np.frombuffer(part.bits, dtype=np.uint8)
    return bits.reshape(-1)


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places // 8] >> (places % 8) & 1).astype(bool)


def maybe_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every id in the one column of ``ids``, and for few others.

    The ids are hashed into a bitmap of fixed size. With it, a join need only shuffle the texts that are
    likely to find a partner."""
    place = lambda value: F.pmod(F.xxhash64(value.cast("long")), F.lit(ID_BITS))
    shared = ids.sparkSession.sparkContext.broadcast(bitmap(ids.select(place(F.col(ids.columns[0])))))

    @F.arrow_udf("boolean")
    def test(places: pa.Array) -> pa.Array:
        return pa.array(is_set(shared.value, places.to_numpy()))

    return lambda value: test(place(value))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows with a null one stay."""
    likely = F.col("doc_id").isNotNull() & maybe_among(ids)(F.coalesce("doc_id", F.lit(0)))
    return docs.where(~likely).union(docs.where(likely).join(ids, "doc_id", "left_anti").select(docs.columns))


def with_bases(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``base`` and ``other`` (the other columns) of ``docs``. If rows with one id have different
    texts, these stand behind one another in the order of their bytes, each from its ``base``."""
    columns = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(None)]
    rows = docs.select("doc_id", "text", F.struct(*columns).alias("other"), F.lit(0).cast("long").alias("base"))
    repeated = stored(rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return rows
    likely = F.col("doc_id").isNotNull() & maybe_among(repeated)(F.coalesce("doc_id", F.lit(0)))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    several = rows.where(likely).withColumn("digest", F.sha2(text.cast("binary"), 256))
    sizes = several.groupBy("doc_id", "digest").agg(F.max(F.octet_length(text)).cast("long").alias("size"))
    before = Window.partitionBy("doc_id").orderBy("digest").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("doc_id", "digest", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    based = several.drop("base").join(bases, ["doc_id", "digest"]).select(rows.columns)
    return rows.where(~likely).union(based)


def merged_spans(spans: DataFrame, at_least: int = 1) -> DataFrame:
    """doc_id and its sorted, disjoint ``cuts`` (start, stop) from spans that may touch or overlap; runs
    shorter than ``at_least`` are left out."""
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", (reach.isNull() | (F.col("start") > reach)).cast("int")).withColumn("run", F.sum("new").over(order))
    runs = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).where(F.col("stop") - F.col("start") >= at_least)
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))


def cut_out(docs: DataFrame, spans: DataFrame, at_least: int = 1) -> DataFrame:
    """The rows of ``with_bases`` with the columns cuts, n_bytes, n_removed and kept: the text without the
    bytes in ``spans``.

    A null text counts as empty; rows with a null ``doc_id`` keep their text. ``kept`` may hold parts of
    characters where a cut goes through one."""
    cuts = stored(merged_spans(spans, at_least), "cuts")
    touched = F.col("doc_id").isNotNull() & maybe_among(cuts.select("doc_id"))(F.coalesce(F.col("doc_id"), F.lit(0)))
    none = F.lit(None).cast(cuts.schema["cuts"].dataType)
    marked = docs.withColumn("cut_here", touched)
    both = marked.where("cut_here").join(cuts, "doc_id", "left").select(*docs.columns, "cuts")
    both = both.unionByName(marked.where("not cut_here").select(*docs.columns, none.alias("cuts")))
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # A document's cuts may go on in another text with its id.
    end = F.col("base") + F.length(data)
    own = F.transform("cuts", lambda x: F.struct((F.greatest(x["start"], "base") - F.col("base")).alias("start"), (F.least(x["stop"], end) - F.col("base")).alias("stop")))
    both = both.withColumn("cuts", F.filter(own, lambda x: x["start"] < x["stop"]))
    after = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("cuts", i - 1)["stop"]).cast("int")
    until = lambda i: F.coalesce(F.get("cuts", i)["start"], F.length(data)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.size("cuts")), lambda i: F.substring(data, after(i) + 1, until(i) - after(i)).cast("string"))
    return (
        both.withColumn("cuts", F.coalesce("cuts", F.array().cast(cuts.schema["cuts"].dataType)))
        .withColumn("n_bytes", F.length(data).cast("long"))
        .withColumn("n_removed", F.aggregate("cuts", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"]))
        .withColumn("kept", F.when(F.size("cuts") == 0, data.cast("string")).otherwise(F.array_join(pieces, "")))
        .drop("base")
    )


def cut_digests(cut: DataFrame) -> DataFrame:
    """What was removed from each document, and the hash of the rest."""
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("cuts").cast("long").alias("n_spans"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
