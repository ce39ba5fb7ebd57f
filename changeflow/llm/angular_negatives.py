"""Hard negatives for contrastive training, found by angular triangle filtering.

Every row stores its angles to a few reference directions. For two rows, the triangle inequality on the
sphere turns each pair of these angles into an interval for the angle between them; its cosine times both
norms bounds their inner product, with room for rounding. Rows with similar angles lie side by side in
tiles, and only tiles whose bounds overlap the scores that an anchor looks for are scored, in whole numbers.

An anchor's positives are its best rows of the same label. Its negatives are the best rows of other labels
among those that score a given share of the positive: close enough to be hard, and not so close that they
are likely to be positives without the label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import stored
from changeflow.llm.vectors import dense, is_usable

REFERENCES = 8
TILE_ROWS = 64
FIRST_TILES = 4
SHARD_BYTES = 8 << 20
BLOCK_ANCHORS = 4096
SCORED_ANCHORS = 256
SLACK = 1e-7
LARGEST_EXACT = 2.0**53
UNSCORED = np.iinfo(np.int64).min


@dataclass
class Rows:
    """Ids, labels, vectors of whole numbers, norms, and angles to the reference directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Rows:
        ids, labels, norms = (table[c].to_numpy() for c in ("id", "label", "norm"))
        return cls(ids, labels, dense(table["vector"], width, np.int64), norms, dense(table["angles"], len(table["angles"][0])))

    def take(self, at: np.ndarray | slice) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at], self.norms[at], self.angles[at])


def with_angles(batches, references: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(id, label, vector) with the vector's norm and its angles to the references."""
    for batch in batches:
        vectors = dense(batch.column(2), references.shape[1])
        norms = np.sqrt((vectors**2).sum(axis=1))
        cosines = (vectors @ references.T) / np.maximum(norms, 1e-300)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * np.int32(len(references))), pa.array(angles.reshape(-1)))
        yield pa.record_batch([*batch.columns, pa.array(norms), lists], names=["id", "label", "vector", "norm", "angles"])


def score_bounds(anchors: Rows, rows: Rows, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that an anchor can have with a row of each tile."""
    least, most = np.minimum.reduceat(rows.angles, starts), np.maximum.reduceat(rows.angles, starts)
    own = anchors.angles[:, None, :]
    near = np.maximum(np.maximum(own - most, least - own).max(axis=2) - SLACK, 0)
    far = np.minimum(np.minimum(own + most, 2 * np.pi - own - least).min(axis=2) + SLACK, np.pi)
    short, long_ = np.minimum.reduceat(rows.norms, starts), np.maximum.reduceat(rows.norms, starts)
    high, low = np.cos(near), np.cos(far)
    room = SLACK * anchors.norms[:, None] * long_
    return (
        anchors.norms[:, None] * np.where(low > 0, short, long_) * low - room,
        anchors.norms[:, None] * np.where(high > 0, long_, short) * high + room,
    )


def inner_products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact products of whole rows: in doubles as long as no sum can pass 53 bits."""
    if largest < LARGEST_EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Tiles:
    """A block of anchors against rows in tiles, of which only some are scored."""

    def __init__(self, anchors: Rows, rows: Rows):
        self.anchors, self.rows = anchors, rows
        self.starts = np.arange(0, len(rows.ids), TILE_ROWS)
        self.low, self.high = score_bounds(anchors, rows, self.starts)
        self.scores = np.full((len(anchors.ids), len(rows.ids)), UNSCORED)
        self.largest = anchors.norms.max() * rows.norms.max() * (1 + SLACK)
        self.same = anchors.labels[:, None] == rows.labels

    def score(self, wanted: np.ndarray) -> None:
        for tile in np.flatnonzero(wanted.any(axis=0)).tolist():
            who = np.flatnonzero(wanted[:, tile])
            part = slice(self.starts[tile], self.starts[tile] + TILE_ROWS)
            self.scores[who, part] = inner_products(self.anchors.vectors[who], self.rows.vectors[part], self.largest)

    def best(self, anchor: int, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the anchor's first ``k`` allowed rows."""
        at = np.flatnonzero(allowed)
        scores = self.scores[anchor, at]
        if len(at) > k:
            least = np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[scores >= least], scores[scores >= least]
        order = np.lexsort((self.rows.ids[at], -scores))[:k]
        return self.rows.ids[at][order], scores[order]


def best_positives(tiles: Tiles, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, ids, scores) of each anchor's first ``k`` other rows of its label. The likeliest tiles are
    scored first; then all those that may still hold a better row."""
    tiles.same &= tiles.anchors.ids[:, None] != tiles.rows.ids
    likeliest = np.argsort(-tiles.high, axis=1, kind="stable")[:, :FIRST_TILES]
    first = np.zeros(tiles.high.shape, dtype=bool)
    np.put_along_axis(first, likeliest, True, axis=1)
    tiles.score(first)
    known = np.where(tiles.same, tiles.scores, UNSCORED)
    least = np.partition(known, -k, axis=1)[:, -k] if known.shape[1] > k else np.full(len(known), UNSCORED)
    tiles.score(~first & (tiles.high >= least[:, None]))
    for a, anchor in enumerate(tiles.anchors.ids):
        yield anchor, *tiles.best(a, tiles.same[a] & (tiles.scores[a] != UNSCORED), k)


def best_negatives(tiles: Tiles, windows: list[list[dict]], k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, positive, ids, scores) of the first ``k`` rows of other labels in the window of each positive."""
    wanted = np.zeros(tiles.high.shape, dtype=bool)
    for a, own in enumerate(windows):
        for w in own:
            wanted[a] |= (tiles.high[a] >= w["least"]) & (tiles.low[a] <= w["most"])
    tiles.score(wanted)
    for a, anchor in enumerate(tiles.anchors.ids):
        others = ~tiles.same[a] & (tiles.scores[a] != UNSCORED)
        for w in windows[a]:
            yield anchor, w["id"], *tiles.best(a, others & (tiles.scores[a] >= w["least"]) & (tiles.scores[a] <= w["most"]), k)


def against_all(anchors: DataFrame, rows: DataFrame, width: int, search: Callable[[Tiles, list], Iterator], names: list[str]) -> DataFrame:
    """Meet every block of anchors with every shard of rows, in one task for each pair. ``search`` gives
    tuples of ids, then arrays of the row ids and scores found; together they are the columns ``names``."""
    shards = max(1, math.ceil(rows.count() * width * 8 / SHARD_BYTES))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
        return df.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))).groupBy("block", "shard")

    def met(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[np.empty(0, dtype=np.int64)] for _ in names]
        if left.num_rows and right.num_rows:
            asking, rows = Rows.of(left, width), Rows.of(right, width)
            rows = rows.take(np.lexsort((rows.angles.min(axis=1), rows.angles.argmin(axis=1))))
            windows = left["windows"].to_pylist() if "windows" in left.column_names else []
            for start in range(0, len(asking.ids), SCORED_ANCHORS):
                part = slice(start, start + SCORED_ANCHORS)
                for *ids, hits, scores in search(Tiles(asking.take(part), rows), windows[part]):
                    for column, value in zip(found, [*(np.full(len(hits), i) for i in ids), hits, scores]):
                        column.append(value)
        return pa.table({name: np.concatenate(column) for name, column in zip(names, found)})

    schema = ", ".join(f"{name} long" for name in names)
    return dealt(anchors, "block", blocks, "shard", shards).cogroup(dealt(rows, "shard", shards, "block", blocks)).applyInArrow(met, schema)


def in_whole_parts(vector: Column, parts: int) -> Column:
    """A vector's components in whole ``parts``-ths, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * parts))


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score: for each of an anchor's
    first ``positives`` other rows of its label, the first ``negatives`` rows of other labels whose score is
    within ``percent`` of the positive's. Higher inner products come first, ties by smaller id.

    ``rows`` are (id, label, vector of whole numbers); ``is_anchor`` is a condition on ``id``. Rows with a
    null id, label or vector, or with a null component, take no part; of rows that repeat an id, the one with
    the smallest vector does. Scores must fit a long. An anchor without others of its label, or
    without rows in a window, has no output there, and an empty table gives none."""
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector")))
    single = usable.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("x")).select("id", "x.label", "x.vector")
    single = stored(single, "labelled-vectors")
    width = single.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = single.where(F.exists("vector", lambda v: v != 0)).orderBy(F.xxhash64("id")).limit(REFERENCES).select("vector").collect()
    references = np.zeros((max(1, len(chosen)), width))
    for i, row in enumerate(chosen):
        references[i, : len(row.vector)] = np.array(row.vector) / math.hypot(*row.vector)
    schema = "id long, label long, vector array<long>, norm double, angles array<double>"
    known = stored(single.mapInArrow(lambda batches: with_angles(batches, references), schema), "angles")
    anchors = known.where(is_anchor)

    near = against_all(anchors, known, width, lambda tiles, _: best_positives(tiles, positives), ["anchor_id", "positive_id", "positive_score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    near = stored(near, "positives")
    # A negative score is no share of itself, so such positives have no window.
    least, most = F.expr(f"({percent[0]} * wide + 99) div 100"), F.expr(f"{percent[1]} * wide div 100")
    window = F.struct(F.col("positive_id").alias("id"), least.alias("least"), most.alias("most"))
    windows = near.where("positive_score >= 0").withColumn("wide", F.col("positive_score").cast("decimal(20, 0)")).groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))

    asking = stored(anchors.join(windows.withColumnRenamed("anchor_id", "id"), "id"), "windows")
    far = against_all(asking, known, width, lambda tiles, own: best_negatives(tiles, own, negatives), ["anchor_id", "positive_id", "negative_id", "negative_score"])
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return far.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
