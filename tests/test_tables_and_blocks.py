"""Written tables, streams that resume, missing and empty inputs, and scoring in small blocks."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cinerank.operators import scoring
from cinerank.plans import batch, streams
from cinerank.plans.workload import Workload


def folder_of(base: str, ratings, names=("movie_rows", "ranker_weights")) -> str:
    """A base directory with the given rating rows as a folder of part files and links to other tables."""
    made = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in names:
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(made, f"{name}.parquet"))
    os.mkdir(f"{made}/rating_rows.parquet")
    for i, rows in enumerate(ratings):
        pq.write_table(rows, f"{made}/rating_rows.parquet/part-{i}.parquet")
    return made


@pytest.fixture(scope="module")
def lines(tiny):
    return pq.read_table(os.path.join(tiny, "rating_rows.parquet"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streams_read_folder_tables_and_go_on_after_a_stop(spark, tiny, lines):
    half = len(lines) // 2
    base, work = folder_of(tiny, [lines.slice(0, half)]), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs = {"ingest": streams.ratings_stream_ingest, "movies": streams.streaming_movie_stats, "users": streams.streaming_user_stats}
    first = {name: job(spark, base, f"{work}/{name}").count() for name, job in jobs.items()}
    pq.write_table(lines.slice(half - 50), f"{base}/rating_rows.parquet/part-1.parquet")
    found = {name: job(spark, base, f"{work}/{name}") for name, job in jobs.items()}
    assert 0 < first["ingest"] < found["ingest"].count()
    assert rows_of(found["ingest"].drop("arrived_at")) == rows_of(batch.load_ratings(spark, tiny))
    assert {r[0]: r[2] for r in rows_of(found["movies"])} == {r[0]: r["num_ratings"] for r in batch.movie_stats(spark, tiny).collect()}
    assert {r[0]: r[1] for r in rows_of(found["users"])} == {r["user_id"]: r["num_ratings"] for r in batch.user_stats(spark, tiny).collect()}


def test_latest_ratings_do_not_depend_on_batches(spark, tiny, lines):
    cuts = [lines.slice(i * len(lines) // 3, len(lines) // 3 + 3) for i in range(3)]
    expected = rows_of(batch.latest_ratings(spark, tiny))
    for order in ((0, 1, 2), (2, 0, 0, 1)):
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i in order:
            table = batch.latest_ratings(spark, folder_of(tiny, [cuts[i]]), out)
        assert rows_of(table) == expected


def test_no_profiles_and_no_ratings(spark, tiny, lines):
    base = folder_of(tiny, [lines.slice(0, 0)])
    movies = batch.catalog_current(spark, base).count()
    assert batch.load_viewers(spark, base).columns == ["user_id", "age", "gender", "occupation", "zip_code"]
    for job in (batch.load_viewers, batch.ratings_with_users, batch.popular_movies, batch.minmax_scale, batch.feature_matrices,
                batch.recommend_top_k, batch.rank_items, batch.rating_time_profile, streams.ratings_stream_ingest, streams.streaming_user_stats):
        assert job(spark, base).count() == 0, job.__name__
    features = batch.item_features(spark, base)
    assert features.select("movie_id").distinct().count() == movies
    assert batch.auc(spark, base).first()["users"] == 0
    assert batch.duplicate_ratings(spark, base).first()["duplicates"] == 0
    assert batch.feature_vocabulary(spark, base).where("side = 'item'").count() > 0


def test_ratings_stay_without_any_profiles(spark, tiny, lines):
    found = batch.ratings_with_users(spark, folder_of(tiny, [lines])).collect()
    assert len(found) == batch.ratings_with_movies(spark, tiny).count() > 0
    assert all(r["age"] is None and r["gender"] is None and r["occupation"] is None and r["zip_code"] is None for r in found)


def test_small_blocks_give_the_same_ranking(spark, tiny):
    w = Workload(spark, tiny)
    reps = scoring.representations(w.matrices, w.vocabulary, w.model, w.index).persist()
    small = max(1, reps.where("side = 'item'").count() // 3)
    assert rows_of(scoring.recommend_top_k(reps, w.interactions, block_items=small)) == rows_of(scoring.recommend_top_k(reps, w.interactions))
    for metric, column in ((scoring.precision_per_user, "precision"), (scoring.auc_per_user, "auc")):
        one, many = (metric(reps, w.interactions, block_items=n).toPandas().set_index("user_idx").sort_index() for n in (10**6, small))
        assert (one["positives"] == many["positives"]).all()
        assert one[column].to_numpy() == pytest.approx(many[column].to_numpy())
    assert rows_of(scoring.rank_items(reps, small, small // 2)) == rows_of(scoring.rank_items(reps))


def test_parameters_in_small_blocks_give_the_same_vectors(spark, tiny):
    w = Workload(spark, tiny)
    one, many = ({(r["side"], r["id"]): [r["bias"], *r["embedding"]] for r in scoring.representations(w.matrices, w.vocabulary, w.model, w.index, block_features=n).collect()}
                 for n in (10**6, 7))
    assert one.keys() == many.keys() and all(one[key] == pytest.approx(many[key], abs=1e-12) for key in one)


def test_features_by_mean_embedding(spark, tiny):
    w = Workload(spark, tiny)
    means = {(r["side"], r["feature"]): round(sum(r["embedding"]) / 50, 9) for r in w.model.collect()}
    ranked: dict[str, list] = {"user": [], "item": []}
    for r in w.vocabulary.collect():
        value = means.get((r["side"], r["feature"]), 0.0)
        ranked[r["side"]].append((-abs(value), r["feature"], value))
    for side, rows in ranked.items():
        found = batch.top_embedding_features(spark, tiny).where(f"side = '{side}'").orderBy("position").collect()
        assert [(r["feature"], pytest.approx(r["mean_embedding"], abs=2e-9)) for r in found] == [(f, v) for _, f, v in sorted(rows)[:15]]
