"""Near-duplicate vectors by binary codes from iterative quantisation.

The rotation that puts vectors closest to the corners of a cube is learned on a sample; the signs of the
rotated components are a vector's code, with balanced bits. The code is cut into parts, one for each table of
a multi-index, and vectors with an equal part meet in that table. How many tables are needed is measured on
copies of the sample that are turned by the largest angle allowed. Vectors that have a neighbour within
the codes' Hamming distance are then compared by cosine with their original components.

Equal vectors are compared once. A crowded entry of a table is split into blocks, and every two blocks meet.
A pair that several tables hold counts in the first one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.shared import stored
from changeflow.llm.vectors import dense, is_usable
from changeflow.sources.tables import read_table

SIMILARITY = 0.95
RECALL = 0.98
SAMPLE = 8192
ROUNDS = 20
# In few dimensions, rotations learned from different starts are soon the same; later ones stay random.
LEARNED = 4
ENTRY_ROWS = 64
BLOCK_ROWS = 1024
CELL_ROWS = 16384


@dataclass
class Codes:
    """Projections whose signs are a vector's bits, the size of a table's part, and how many bits of two
    similar vectors' codes can differ."""

    center: np.ndarray
    projection: np.ndarray
    part_bits: int
    distance: int

    def parts(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's code, as one whole number for each table."""
        bits = ((unit - self.center) @ self.projection >= 0).reshape(len(unit), -1, self.part_bits)
        return bits @ (1 << np.arange(self.part_bits, dtype=np.int64))


def balanced_rotation(centered: np.ndarray, rng: np.random.Generator, rounds: int) -> np.ndarray:
    """Iterative quantisation: turn the principal components until they lie close to their own signs."""
    _, axes = np.linalg.eigh(centered.T @ centered)
    values = centered @ axes
    rotation = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))[0]
    for _ in range(rounds):
        signs = np.where(values @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(values.T @ signs)
        rotation = left @ right
    return axes @ rotation


def turned(unit: np.ndarray, similarity: float, rng: np.random.Generator) -> np.ndarray:
    """Vectors with the given cosine to those of ``unit``, in random directions from them."""
    aside = rng.normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return similarity * unit + math.sqrt(1 - similarity**2) * aside


def learn_codes(unit: np.ndarray, rows: int, similarity: float) -> Codes:
    """Codes for ``rows`` vectors, learned on a sample: parts long enough that a table's entries stay short,
    and enough of them that ``RECALL`` of the pairs at the least similarity share one."""
    rng = np.random.default_rng(0)
    center, part_bits = unit.mean(axis=0), max(1, min(62, round(math.log2(max(2, rows / ENTRY_ROWS)))))
    other, projections = turned(unit, similarity, rng), []
    while True:
        projections.append(balanced_rotation(unit - center, rng, ROUNDS if len(projections) < LEARNED else 0))
        joined = np.concatenate(projections, axis=1)
        tables = joined.shape[1] // part_bits
        if not tables:
            continue
        codes = Codes(center, joined[:, : tables * part_bits], part_bits, 0)
        a, b = codes.parts(unit), codes.parts(other)
        found = (np.cumsum(a == b, axis=1) > 0).mean(axis=0)
        if found[-1] >= RECALL:
            enough = int(np.searchsorted(found, RECALL)) + 1
            distances = np.bitwise_count(a[:, :enough] ^ b[:, :enough]).sum(axis=1)
            return Codes(center, joined[:, : enough * part_bits], part_bits, int(np.quantile(distances, 0.999)) + 1)


def unit_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = dense(column, width)
    # Divided by the largest component first, lest squares get too large or small.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def coded(batches, codes: Codes) -> Iterator[pa.RecordBatch]:
    """(id, vector) to (id, parts of the code)."""
    for batch in batches:
        parts = codes.parts(unit_rows(batch.column(1), len(codes.center)))
        offsets = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * np.int32(parts.shape[1]))
        yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(parts.reshape(-1)))], names=["id", "parts"])


def entries(cell: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, bool, int, np.ndarray]]:
    """A cell's rows by table, entry and pair of blocks: those of the first block, those of the second,
    whether both are the same block, the table, and all rows' parts."""
    keys = [cell[c].to_numpy() for c in ("high_block", "low_block", "part", "at")]
    parts, own = dense(cell["parts"], len(cell["parts"][0]), np.int64), cell["own_block"].to_numpy()
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    for rows in np.split(order, np.flatnonzero(new)):
        if len(rows) > 1:
            first = rows[0]
            left, right = rows[own[rows] == keys[1][first]], rows[own[rows] == keys[0][first]]
            if len(left) and len(right):
                yield left, right, keys[0][first] == keys[1][first], int(keys[3][first]), parts


def close_codes(cell: pa.Table, distance: int) -> pa.Table:
    """The rows of a cell that have a partner within the Hamming distance."""
    kept = np.zeros(cell.num_rows, dtype=bool)
    for left, right, _, _, parts in entries(cell):
        apart = np.zeros((len(left), len(right)), dtype=np.int64)
        for part in parts.T:
            apart += np.bitwise_count(part[left][:, None] ^ part[right])
        near = (apart <= distance) & (left[:, None] != right)
        kept[left[near.any(axis=1)]] = True
        kept[right[near.any(axis=0)]] = True
    return cell.filter(pa.array(kept))


def joined_pairs(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each position's smallest position that can be reached over the pairs."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        now = root.copy()
        np.minimum.at(now, root[a], least)
        np.minimum.at(now, root[b], least)
        now = now[now]
        if (now == root).all():
            return root
        root = now


def similar_vectors(cell: pa.Table, width: int, similarity: float) -> pa.Table:
    """For each row of a cell with links: how many vectors it links to that no earlier table showed it, and
    the smallest id that the cell's links reach."""
    ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
    unit, out = unit_rows(cell["vector"], width), [(ids[:0], ids[:0], ids[:0])]
    for left, right, within, table, parts in entries(cell):
        a, b = np.nonzero(unit[left] @ unit[right].T >= similarity)
        a, b = left[a], right[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            continue
        fresh = np.ones(len(a), dtype=bool)
        for earlier in range(table):
            fresh &= parts[a, earlier] != parts[b, earlier]
        rows = np.unique(np.concatenate([a, b]))
        rows = rows[np.argsort(ids[rows])]
        place = np.zeros(len(ids), dtype=np.int64)
        place[rows] = np.arange(len(rows))
        links = np.zeros(len(rows), dtype=np.int64)
        np.add.at(links, place[a[fresh]], copies[b[fresh]])
        if not within:
            np.add.at(links, place[b[fresh]], copies[a[fresh]])
        out.append((ids[rows], links, ids[rows][joined_pairs(len(rows), place[a], place[b])]))
    return pa.table({name: np.concatenate(x) for name, x in zip(("id", "links", "root"), zip(*out))})


def in_cells(coded_rows: DataFrame) -> DataFrame:
    """A row for each place where a vector meets others: its table (``at``), entry, and pair of blocks."""
    listed = coded_rows.select("id", "parts", F.posexplode("parts").alias("at", "part"))
    crowded = listed.groupBy("at", "part").count().where(F.col("count") > BLOCK_ROWS)
    crowded = crowded.select("at", "part", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    spread = listed.join(crowded, ["at", "part"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("own_block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumn("low_block", F.least("own_block", "other")).withColumn("high_block", F.greatest("own_block", "other"))
    cells = max(1, coded_rows.count() // CELL_ROWS) * len(coded_rows.select("parts").head().parts)
    entry = F.xxhash64("at", "part", "low_block", "high_block")
    return spread.withColumn("cell", F.when(F.col("blocks") > 1, entry).otherwise(F.pmod(entry, F.lit(cells)))).drop("blocks", "other")


def near_vectors(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """id, n_links and component_id of every vector: the number of others with a cosine of ``similarity`` or
    more, and the smallest id that such links reach.

    ``rows`` are (id, vector). Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing. Rows with a null id are left out; of rows that repeat an id, the smallest usable
    vector counts. Shorter vectors are filled up with zeros. An empty table gives no rows. Links are never
    wrong, but some pairs near the least similarity share no part of their codes and are missed."""
    table = rows.select(F.col("id").cast("long").alias("id"), "vector").where("id is not null")
    usable = table.where(is_usable(F.col("vector")) & F.exists("vector", lambda v: v != 0))
    single = usable.groupBy("id").agg(F.min("vector").alias("vector"))
    digests = single.withColumn("digest", F.xxhash64("vector")).withColumn("check", F.xxhash64(F.lit(1), "vector"))
    same = digests.groupBy("digest", "check").agg(F.min(F.struct("id", "vector")).alias("x"), F.count("*").alias("copies"))
    firsts = stored(same.select("x.id", "x.vector", "copies", "digest", "check"), "distinct-vectors")
    every = table.select("id").distinct()
    count, width = firsts.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))

    share = min(10_000, math.ceil(20_000 * SAMPLE / count))
    sample = firsts.where(F.pmod(F.xxhash64("id"), F.lit(10_000)) < share).select("vector").limit(SAMPLE).toArrow()
    codes = learn_codes(unit_rows(sample["vector"], width), count, similarity)

    known = stored(firsts.select("id", "vector").mapInArrow(lambda batches: coded(batches, codes), "id long, parts array<long>"), "codes")
    placed = in_cells(known)
    near = stored(placed.groupBy("cell").applyInArrow(lambda cell: close_codes(cell, codes.distance), placed.schema), "close-codes")
    met = near.join(firsts.select("id", "vector", "copies"), "id").groupBy("cell")
    found = stored(met.applyInArrow(lambda cell: similar_vectors(cell, width, similarity), "id long, links long, root long"), "similar-vectors")

    reached = components(found.where("root <> id").select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links")).join(reached, "id", "left")
    whole = firsts.join(totals, "id", "left").select(
        F.col("id").alias("first"), "digest", "check", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "id").alias("component_id")
    )
    # Only vectors with copies need to look up the first of them.
    alone = whole.where("copies = 1").select(F.col("first").alias("id"), F.col("links").alias("n_links"), "component_id")
    several = whole.where("copies > 1")
    copied = digests.select("id", "digest", "check").join(several, ["digest", "check"]).select("id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = alone.union(copied)
    return every.join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of each of ``embeddings``, and whether it stays when one of each group does."""
    found = near_vectors(read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
