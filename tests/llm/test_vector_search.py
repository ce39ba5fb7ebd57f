"""Vector searches on small made-up vectors, compared with a full computation."""

import math

import numpy as np
import pytest

from changeflow.llm import shared, term_scores, vantage_tree


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[i % 5][1]) for i in range(300)]
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [math.nan] * 6), (2003, [math.inf, 1.0]), (2004, [None, 1.0]), (2005, []), (None, [1.0]), (3, rows[3][1])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), dict(rows)


@pytest.mark.parametrize("shard_rows", [100, 5000])
def test_nearest_is_exact_without_relaxation(vectors, monkeypatch, shard_rows):
    monkeypatch.setattr(vantage_tree, "SHARD_ROWS", shard_rows)
    table, plain = vectors
    rows = shared.finite_vectors(table, "vec_id", "embedding", allow_zero=False)
    found = vantage_tree.nearest(rows.where("id % 50 = 0"), rows, k=10, relax=1.0).toPandas()
    for q, hits in found.groupby("query_id"):
        best = sorted((math.dist(plain[q], v), i) for i, v in plain.items() if i != q)[:10]
        hits = hits.sort_values("rank")
        assert hits["rank"].tolist() == list(range(1, 11))
        assert np.allclose(hits.score, [d for d, _ in best]) and hits.vec_id.tolist() == [i for _, i in best]
    assert found.query_id.nunique() == 24
    assert vantage_tree.nearest(rows.where("false"), rows).count() == 0


def test_inner_products_are_exact(vectors, monkeypatch):
    monkeypatch.setattr(term_scores, "SHARD_ROWS", 200)
    table, plain = vectors
    whole = {i: [math.floor(x * 10) for x in v] for i, v in plain.items()} | {2001: [0] * 6}
    rows = shared.finite_vectors(table, "vec_id", "embedding", allow_zero=True).selectExpr("id", "transform(vector, x -> cast(floor(x * 10) as double)) as vector")
    found = term_scores.best_inner_products(rows.where("id % 100 = 0"), rows, k=20).toPandas()
    for q, hits in found.groupby("query_id"):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        hits = hits.sort_values("rank")
        assert list(zip(-hits.score, hits.vec_id)) == best
    few = rows.where("id < 4")
    assert term_scores.best_inner_products(few, few).count() == 12
