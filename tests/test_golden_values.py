"""A small catalogue and its ratings, made up for this test, with results worked out by hand."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from cinerank.functions import parse
from cinerank.operators import indexing
from cinerank.plans.workload import Workload
from cinerank.plans import batch

MOVIES = [("1", "Alpha (1995)", "Comedy|Action"), ("2", "Beta, The (1980)", "Drama"), ("3", "Alpha (2010)", "Action|Drama|Action"),
          ("4", "Gamma", "(no genres listed)"), ("5", "Delta (2025)", ""), ("6", "Unrated (1979)", "Comedy")]
RATINGS = [("u1", "1", "4.0"), ("u1", "2", "2.0"), ("u1", "3", "3.0"), ("u2", "1", "5.0"), ("u2", "1", "3.0"), ("u3", "4", "1.0"),
           ("u3", "2", "5.0"), ("u4", "99", "0.5"), ("u5", "5", "2.5")]


@pytest.fixture(scope="module")
def base(spark):
    made = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, *m, None) for i, m in enumerate(MOVIES)], "line_no long, movie_id string, title string, genres string, extra_fields string"
                          ).write.parquet(os.path.join(made, "movie_rows.parquet"))
    spark.createDataFrame([(i, *r, "1", datetime.datetime(2020, 1, 1)) for i, r in enumerate(RATINGS)],
                          "line_no long, user_id string, movie_id string, rating string, rated_at string, arrived_at timestamp"
                          ).write.parquet(os.path.join(made, "rating_rows.parquet"))
    return made


@pytest.fixture(scope="module")
def work(spark, base):
    return Workload(spark, base, min_genre_users=2, min_genre_movies=2)


def test_user_features(work):
    stats = {r["user_id"]: (r["num_ratings"], r["mean_rating"], r["rating_var"]) for r in work.user_stats.collect()}
    assert stats == {"u1": (3, 3, 1), "u2": (2, 4, 2), "u3": (2, 3, 8), "u4": (1, 0.5, 0), "u5": (1, 2.5, 0)}
    features = work.user_feature_set
    bins = {(r["user_id"], r["column_name"]): r["bin"] for r in features.bins.collect()}
    expected = {"u1": [3, 2, 1], "u2": [1, 4, 2], "u3": [1, 2, 3], "u4": [0, 0, 0], "u5": [0, 1, 0]}
    assert {u: [bins[u, c] for c in ("num_ratings", "mean_rating", "rating_var")] for u in expected} == expected
    action = {r["user_id"]: r["value"] for r in features.features.where("feature = 'avg_rating_Action'").collect()}
    assert action == pytest.approx({"u1": 0.862840, "u2": 1.128330, "u3": -0.995585, "u5": -0.995585}, abs=1e-6)
    top = {}
    for r in features.top.orderBy("user_id", "slot").collect():
        top.setdefault(r["user_id"], []).append(r["genre"])
    assert top == {"u1": ["Action", "Drama", "Comedy"], "u2": ["Action", "Comedy", "Drama"], "u3": ["Drama", "Action", "Comedy"],
                   "u5": ["Action", "Comedy", "Drama"]}


def test_item_features(work):
    raw = {r["movie_id"]: (r["avg_rating"], r["popular"]) for r in work.item_raw.collect()}
    scores = {"1": 1.244731, "2": 0.851658, "3": 0.458585, "4": -1.113707, "5": 0.065512, "99": -1.506780}
    assert {m: z for m, (z, _) in raw.items()} == pytest.approx(scores, abs=1e-6)
    assert {m for m, (_, popular) in raw.items() if popular} == {"1"}
    scaled = {(r["movie_id"], r["feature"]): r["value"] for r in work.scaled_items.collect()}
    assert [scaled[m, "avg_rating"] for m in scores] == pytest.approx([1, 0.833333, 0.666667, 0, 0.5, 0.472222], abs=1e-6)
    assert [scaled[m, "num_ratings"] for m in scores] == pytest.approx([1, 0.792481, 0.5, 0.5, 0.5, 0], abs=1e-6)


def test_reports(spark, base):
    genres = {r["genre"]: r["avg_rating"] for r in batch.top_genre_ratings(spark, base).collect()}
    assert genres == pytest.approx({"Comedy": 4, "Action": 3.75, "Drama": 3.333333, "": 2.5, "(no genres listed)": 1}, abs=1e-6)
    assert {tuple(r)[:2] for r in batch.rating_by_year(spark, base).collect()} == {(1980, 3.5), (1995, 4.0), (2010, 3.0), (2025, 2.5)}
    assert batch.duplicate_ratings(spark, base).first()["duplicates"] == 1
    assert tuple(batch.top_titles(spark, base).orderBy("position").first())[1:] == ("Alpha", 4)


def test_first_lines_are_cut_at_n(work):
    for n in (0, 1, 4, 9, 20):
        assert sorted(r["line_no"] for r in indexing.first_valid_rows(work.ratings, n).collect()) == list(range(min(n, 9)))


def test_ratings_and_event_times_as_written(spark):
    texts = ["0.5", "5", "3.7", " 4.0", "4e0", "+3.0", "0.0", "5.5", "nan", "n/a", "4d", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(parse.rating_reason(rows["t"])).collect()] == [None] * 6 + ["out_of_range"] * 3 + ["not_a_number"] * 3
    times = spark.createDataFrame([(t,) for t in ("60", "60.0", "0000000000060", "1500000000000", "9" * 18, "9" * 40, "6.5", "")], "t string")
    seconds = [r[0] for r in times.select(parse.event_time(times["t"]).cast("long")).collect()]
    assert seconds == [60, 60, 60, 1_500_000_000_000, None, None, None, None]
