"""The search for the highest scores against plain sorting, and how little of the catalogue it scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import scoring


def _vectors(n: int, seed: int, dim: int = 6) -> np.ndarray:
    # Like movies with few features: a handful of directions, and small differences.
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, dim))[rng.integers(0, 12, n)] + 0.01 * rng.normal(size=(n, dim))


@pytest.mark.parametrize("block", [9, 1000])
def test_recommendations_over_several_blocks(spark, block):
    rng = np.random.default_rng(4)
    movies, users = np.round(rng.normal(size=(40, 2)), 1), np.round(rng.normal(size=(15, 2)), 1)
    movies[20:] = movies[:20]
    rows = [(side, f"{i}", i, 0.5 * (i % 2), [float(x) for x in v]) for side, vectors in (("user", users), ("item", movies)) for i, v in enumerate(vectors)]
    reps = spark.createDataFrame(rows, "side string, id string, idx long, bias double, embedding array<double>")
    rated = {(u, m) for u in range(1, 15) for m in range(40) if (u * m) % 3 == 1 or u == 5}
    interactions = spark.createDataFrame(sorted(rated), "user_idx long, item_idx long")
    scores = np.round(users @ movies.T + 0.5 * (np.arange(15) % 2)[:, None] + 0.5 * (np.arange(40) % 2), 6)
    expected = {(str(u), at): m for u in range(15)
                for at, (_, m) in enumerate(sorted((-scores[u, m], str(m)) for m in range(40) if (u, m) not in rated)[:4], 1)}
    found = scoring.recommend_top_k(reps, interactions, 4, block).collect()
    assert {(r["user_id"], r["position"]): r["movie_id"] for r in found} == expected and len(found) == len(expected)

    ranks = {(u, m): int((scores[u] >= scores[u, m]).sum()) - 1 for u, m in rated}
    precision = {u: sum(r < 3 for (v, _), r in ranks.items() if v == u) / 3 for u in {u for u, _ in rated}}
    per_user = scoring.precision_per_user(reps, interactions, 3, block).agg(F.map_from_entries(F.collect_list(F.struct("user_idx", "precision")))).first()[0]
    assert per_user == pytest.approx(precision)
