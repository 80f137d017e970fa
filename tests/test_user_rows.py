"""Packed user rows against the dense tables they stand for, and what a query keeps of the ratings."""

from __future__ import annotations

import pytest

from cinerank.operators import features, stats, transforms, user_rows
from cinerank.operators.ranks import keys_at_ranks
from cinerank.plans import batch
from cinerank.plans.workload import Workload
from pyspark.sql import functions as F


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def tables(spark):
    """Ratings of 60 users; two labels share a column name, and the last user has no rated label."""
    labels = ["Sci Fi", "Sci_Fi", "Drama", "War"]
    rated = [(f"u{u}", labels[i], (u * 3 + i) % 5 + 1, (u * i) % 9 / 2 + 0.5) for u in range(59) for i in range(4) if (u + i) % 3]
    genre_stats = spark.createDataFrame(rated, "user_id string, genre string, count long, avg_rating double")
    users = spark.createDataFrame([(f"u{u}", u % 7 + 1, u % 9 / 2 + 0.5, float(u % 4)) for u in range(60)],
                                  "user_id string, num_ratings long, mean_rating double, rating_var double")
    return users, genre_stats, user_rows.placed_labels(genre_stats.select("genre").distinct()).persist()


def test_packed_users_have_the_bins_and_genres_of_the_dense_tables(tables):
    users, genre_stats, places = tables
    values = transforms.user_stat_columns(users, stats.user_genre_counts(users, genre_stats, places))
    supported = places.where("genre != 'War'").select("genre")
    edges = transforms.exact_quantile_edges(user_rows.listed_values(*tables))
    assert rows_of(edges) == rows_of(transforms.exact_quantile_edges(values))
    coded = user_rows.coded_users(user_rows.user_profiles(*tables), places, edges, supported).persist()
    assert rows_of(user_rows.bins_of(coded, places)) == rows_of(transforms.quantile_bins(values))
    assert rows_of(user_rows.top_of(coded, places)) == rows_of(transforms.user_top_genres(genre_stats, supported))


def test_moments_count_the_gaps(tables):
    _, genre_stats, places = tables
    dense = stats.user_genre_means(genre_stats, places).groupBy("feature").agg(F.avg("avg_rating"), F.stddev_pop("avg_rating")).collect()
    assert {r[0]: r[1:] for r in user_rows.genre_moments(genre_stats, places).collect()} == {r[0]: pytest.approx(r[1:]) for r in dense}


def test_one_row_stands_for_many_zeros(spark):
    rows = spark.createDataFrame([("a", 0, 7), ("a", 5, 1), ("a", 2, 1), ("a", 9, 1)], "g string, k long, size long")
    found = keys_at_ranks(rows, F.array(F.lit(6), F.lit(7), F.lit(9)).cast("array<long>"), smallest=0).first()
    assert (found["n"], found["keys"]) == (10, {7: 2, 9: 9})


def test_genre_statistics_keep_no_copy_of_the_joined_ratings(spark, tiny):
    w = Workload(spark, tiny)
    assert w.user_genre_stats.count() and not w.genres.is_cached and not w.ratings.is_cached


def test_packed_rows_need_no_shuffle(spark, tiny):
    w = Workload(spark, tiny)
    assert features.packed_cells(w.packed) is w.packed
    assert rows_of(features.packed_cells(w.matrices)) == rows_of(w.packed)
    assert rows_of(batch.feature_matrices(spark, tiny)) == rows_of(w.matrices)
