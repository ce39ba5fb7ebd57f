"""Near-duplicate vectors and hard negatives on small made-up vectors, compared with a full computation."""

import math

import numpy as np
import pytest

from changeflow.llm import angular_negatives, binary_codes


def components_by_definition(linked):
    root = list(range(len(linked)))
    for a, b in zip(*np.nonzero(linked)):
        if root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


@pytest.fixture(scope="module")
def families():
    """Random directions, some with many near and exact copies."""
    rng = np.random.default_rng(4)
    vectors = [*rng.normal(size=(400, 16))]
    for family, size in enumerate([150, 20, 3]):
        vectors += [vectors[family] * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.12 for _ in range(size)]
    vectors += [vectors[0]] * 40 + [vectors[399]] * 2
    return np.array(vectors)


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_near_vectors_equal_all_pairs(spark, families, monkeypatch, block_rows):
    monkeypatch.setattr(binary_codes, "BLOCK_ROWS", block_rows)
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [math.nan] * 16), (9003, [None, 1.0]), (9004, []), (None, [1.0] * 16), (0, families[0].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(families)] + odd, "id long, vector array<double>")
    rows = binary_codes.near_vectors(table).collect()
    found = {r.id: (r.n_links, r.component_id) for r in rows}
    assert len(rows) == len(found) == len(families) + 5
    assert all(found[i] == (0, i) for i in range(9000, 9005))
    unit = families / np.linalg.norm(families, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links, roots = linked.sum(axis=1), components_by_definition(linked)
    assert all(found[i][0] <= links[i] for i in range(len(families)))
    assert sum(found[i][0] for i in range(len(families))) >= 0.95 * links.sum()
    assert np.mean([found[i][1] == roots[i] for i in range(len(families))]) > 0.98


def test_near_vectors_of_other_widths_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (3, [-1.0]), (4, [2.0, 0.0]), (5, [1e300, 1e300])], "id long, vector array<double>")
    found = {r.id: (r.n_links, r.component_id) for r in binary_codes.near_vectors(table).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (2, 1), 5: (0, 5)}
    assert binary_codes.near_vectors(table.where("false")).count() == 0
    assert binary_codes.near_vectors(table.where("id = 3")).collect()[0].n_links == 0


def negatives_by_definition(rows, is_anchor):
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, i, other in [s for s in scored if s[2] == label][:5]:
            hard = [(n, j) for n, j, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(hard, start=1)]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes,scale", [(8 << 20, 40), (4096, 40), (8 << 20, 1 << 27)])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, shard_bytes, scale):
    monkeypatch.setattr(angular_negatives, "SHARD_BYTES", shard_bytes)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 5))
    rows = [(i, i % 4, np.floor(scale * (centers[i % 12] + 0.3 * rng.normal(size=5))).astype(int).tolist()) for i in range(600)]
    rows += [(600 + i, 7 if i == 0 else 1, rows[i % 3][2]) for i in range(60)] + [(700, 2, [0] * 5), (701, 1, [0, 0, 0, 0, 0])]
    odd = [(800, None, [1] * 5), (801, 1, None), (802, 1, [None] * 5), (None, 1, [1] * 5), (803, 1, [])]
    table = spark.createDataFrame(rows + odd + rows[:2], "id long, label int, vector array<long>")
    found = angular_negatives.hard_negatives(table, "id % 50 = 0").collect()
    assert sorted(tuple(r) for r in found) == negatives_by_definition(rows, lambda i: i % 50 == 0)
    assert angular_negatives.hard_negatives(table.where("false"), "id % 50 = 0").count() == 0


def test_tiles_that_cannot_reach_the_window_are_not_scored():
    rng = np.random.default_rng(6)
    references = np.eye(8)
    vectors = np.round(1000 * np.repeat(np.eye(8), 64, axis=0) + rng.normal(size=(512, 8))).astype(np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    rows = angular_negatives.Rows(np.arange(512), np.arange(512) % 2, vectors, norms, np.arccos(np.clip(vectors @ references.T / norms[:, None], -1, 1)))
    tiles = angular_negatives.Tiles(rows.take(slice(0, 1)), rows)
    found = list(angular_negatives.best_negatives(tiles, [[{"id": 2, "least": 900_000, "most": 1_100_000}]], 3))
    assert len(found[0][2]) == 3 and (tiles.scores != angular_negatives.UNSCORED).sum() == 64
