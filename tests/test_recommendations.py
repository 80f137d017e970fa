"""Recommendations for held-out ratings and unrated movies, and similar movies, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.operators import  scoring, stats, transforms
from cinerank.plans import batch
from cinerank.plans.workload import Workload


def test_held_out_movies_are_marked(spark, tiny):
    found = batch.held_out_recommendations(spark, tiny).toPandas()
    rated = set(map(tuple, batch.load_ratings(spark, tiny).select("user_id", "movie_id").collect()))
    assert len(found) and not found.duplicated(["user_id", "movie_id"]).any()
    assert [(u, m) in rated for u, m in zip(found["user_id"], found["movie_id"])] == list(found["held_out"])
    assert found.sort_values(["user_id", "position"]).groupby("user_id")["score"].apply(lambda s: s.is_monotonic_decreasing).all()


def test_unrated_movies_are_scored_by_their_features(spark, tiny):
    w = Workload(spark, tiny)
    found = batch.cold_start_recommendations(spark, tiny).toPandas()
    unrated = {r[0] for r in w.current.select("movie_id").collect()} - {r[0] for r in w.ratings.select("movie_id").distinct().collect()}
    assert len(unrated) and set(found["movie_id"]) <= unrated
    assert set(found.groupby("user_id").size()) == {min(10, len(unrated))}

    model = {r["feature"]: (np.array(r["embedding"]), r["bias"]) for r in w.model.where("side = 'item'").collect()}
    limits = w.indexed_item_values.agg({"avg_rating": "min"}).first()[0], w.indexed_item_values.agg({"avg_rating": "max"}).first()[0]
    lowest = w.indexed_item_values.agg({"num_ratings": "min"}).first()[0], w.indexed_item_values.agg({"num_ratings": "max"}).first()[0]
    row = found.iloc[0]
    cells = {r["feature"]: r["value"] for r in w.item_feature_set.features.where(f"movie_id = '{row['movie_id']}'").collect()}
    cells |= {"avg_rating": -limits[0] / (limits[1] - limits[0]), "num_ratings": -lowest[0] / (lowest[1] - lowest[0])}
    user = w.representations.where(f"side = 'user' and id = '{row['user_id']}'").first()
    known = [(v, *model[f]) for f, v in cells.items() if v and f in model]
    vector, bias = sum(v * e for v, e, _ in known), sum(v * b for v, _, b in known)
    assert row["score"] == pytest.approx(np.dot(user["embedding"], vector) + user["bias"] + bias, abs=2e-6)


@pytest.mark.parametrize("block", [50, 50_000])
def test_similar_movies(spark, tiny, block):
    w = Workload(spark, tiny)
    catalogued = {r[0] for r in w.current.select("movie_id").collect()}
    rows = [r for r in w.representations.where("side = 'item'").collect() if r["id"] in catalogued and any(r["embedding"])]
    vectors = np.array([r["embedding"] for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -2)
    found = scoring.similar_movies(w.representations, w.current, block_items=block).toPandas()
    for i in range(0, len(rows), 17):
        own = found[found["movie_id"] == rows[i]["id"]].sort_values("position")
        assert own["similarity"].to_numpy() == pytest.approx(np.sort(cosine[i])[::-1][:10], abs=2e-6)
        assert rows[i]["id"] not in set(own["similar_movie_id"])


def test_more_labels_than_any_catalogue_has(spark):
    rows = spark.range(25_000).selectExpr("'u' || id % 2 as user_id", "'label ' || id as genre", "id % 7 + 1 as count", "1.5D as avg_rating")
    labels = rows.select("genre")
    counts = stats.user_genre_counts(rows.select("user_id").distinct(), rows.where("genre in ('label 3', 'label 4')"), labels)
    assert counts.count() == 50_000
    assert transforms.quantile_bins(counts.selectExpr("user_id", "feature as column_name", "double(count) as value")).count() == 4
