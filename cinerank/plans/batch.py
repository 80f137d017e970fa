"""Batch jobs over the inputs of a base directory.

Each function takes a SparkSession and the directory holding ``movie_rows``,
``rating_rows``, ``viewers`` and ``ranker_weights`` and returns the job's result as
a DataFrame; callers store it with ``df.write``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import audience, diagnostics, features, indexing, joins, reasons, reports, scoring, stats, transforms
from cinerank.plans.workload import Workload
from cinerank.sources import catalog, csv_files, quarantine, ratings, tables
from cinerank.sources.storage import add_version, read_latest, shared_path, stored


# ------------------------------------------------------------------ loading
#
# Loaders write their result as a new version of a table below ``output_dir`` (by default a
# new folder under the session's shared checkpoint folder) and return it as read back.


def _loaded(spark: SparkSession, output_dir: str | None, **results: DataFrame) -> DataFrame:
    """Writes each result as a table named after it and returns the first."""
    out = (output_dir or shared_path(spark, "tables")).rstrip("/")
    return [add_version(df, f"{out}/{name}") for name, df in results.items()][0]


def _loaded_lines(spark: SparkSession, output_dir: str | None, name: str, lines: DataFrame) -> DataFrame:
    """Writes checked lines in one pass, the accepted and the rejected ones as a partition each, and returns the accepted."""
    out = (output_dir or shared_path(spark, "tables")).rstrip("/")
    table = add_version(lines.withColumn("accepted", F.col("reason").isNull()), f"{out}/{name}", by=("accepted",))
    return table.where("accepted").drop("accepted", "reason")


def load_catalog(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the parsed catalogue as ``movies``; rejected lines are its partition ``accepted=false``, with a reason."""
    return _loaded_lines(spark, output_dir, "movies", catalog.catalog_lines(tables.read_movie_rows(spark, base_dir)))


def load_ratings(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the distinct rating lines as ``ratings``; rejected lines are its partition ``accepted=false``, with a reason."""
    return _loaded_lines(spark, output_dir, "ratings", ratings.checked_lines(tables.read_rating_rows(spark, base_dir)))


def import_csv_files(spark: SparkSession, movies_csv: str, ratings_csv: str, output_dir: str | None = None) -> DataFrame:
    """Loads the original CSV files, or folders of them, into the tables ``movies`` and ``ratings``, rejected records included.

    Returns the accepted records of both: source, row_no and the columns of either table.
    """
    movie_rows, rating_rows = csv_files.read_movies_csv(spark, movies_csv), csv_files.read_ratings_csv(spark, ratings_csv)
    out = output_dir or shared_path(spark, "tables")
    movies = _loaded_lines(spark, out, "movies", catalog.catalog_lines(movie_rows))
    rated = _loaded_lines(spark, out, "ratings", ratings.checked_lines(rating_rows))
    both = movies.withColumn("source", F.lit("movies")).unionByName(rated.withColumn("source", F.lit("ratings")), allowMissingColumns=True)
    return both.select("source", F.col("line_no").alias("row_no"), "user_id", "movie_id", "rating", "title", "year", "genres")


def rejected_rows(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the quarantine: rejected catalogue and rating lines with reasons."""
    found = quarantine.rejected_rows(tables.read_movie_rows(spark, base_dir), tables.read_rating_rows(spark, base_dir))
    return _loaded(spark, output_dir, quarantine=found)


def load_viewers(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the user profiles, conformed to five columns, as ``users``; without profiles an empty table."""
    return _loaded(spark, output_dir, users=Workload(spark, base_dir).users)


def first_valid_rows(spark: SparkSession, base_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first n accepted rating lines in feed order."""
    return indexing.first_valid_rows(Workload(spark, base_dir).ratings, n)


def catalog_current(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes one catalogue row per movie id, the earliest accepted line winning, as ``current_movies``."""
    return _loaded(spark, output_dir, current_movies=catalog.catalog_current(tables.read_movie_rows(spark, base_dir)))


def latest_ratings(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merges the feed into the table ``latest_ratings``: the latest accepted rating of each user for each movie.

    Given the folder of an earlier run, its table is brought up to date. Feeding lines
    again, or in another order, gives the same table.
    """
    new = ratings.latest_ratings(tables.read_rating_rows(spark, base_dir))
    if output_dir:
        new = ratings.merge_latest(read_latest(spark, f"{output_dir.rstrip('/')}/latest_ratings", new.schema), new)
    return _loaded(spark, output_dir, latest_ratings=new)


# ------------------------------------------------------------------ report


def _rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rated_movies(*_clean_tables(spark, base_dir))


def _clean_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean ratings and the accepted catalogue lines, read straight from their inputs."""
    return (ratings.load_ratings(tables.read_rating_rows(spark, base_dir)),
            catalog.load_catalog(tables.read_movie_rows(spark, base_dir)))


def ratings_with_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.ratings_with_movies(*_clean_tables(spark, base_dir))


def ratings_with_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.ratings_with_users(joins.ratings_with_movies(*_clean_tables(spark, base_dir)), Workload(spark, base_dir).users)


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dataset_profile(_rated_movies(spark, base_dir))


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rating_distribution(_rated_movies(spark, base_dir))


def top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_titles(_rated_movies(spark, base_dir))


def rating_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.rating_genres(joins.ratings_with_movies(*_clean_tables(spark, base_dir)))


def top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_genres(_rated_movies(spark, base_dir))


def top_genre_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_genre_ratings(_rated_movies(spark, base_dir))


def rating_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rating_by_year(_rated_movies(spark, base_dir))


def duplicate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_ratings(*_clean_tables(spark, base_dir))


def ratings_in_top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean_tables(spark, base_dir)
    labels = [r["genre"] for r in reports.top_genres(reports.rated_movies(*clean)).collect()]
    return joins.keep_labels(joins.rating_genres(joins.ratings_with_movies(*clean)), labels)


def rating_time_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating lines per day of their event time."""
    return reports.rating_time_profile(ratings.accepted_lines(tables.read_rating_rows(spark, base_dir), "rated_at"))


# ------------------------------------------------------------------ statistics


def user_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).user_stats


def user_genre_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).user_genre_stats


def user_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).user_genre_counts


def user_genre_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).user_genre_means


def genre_user_support(spark: SparkSession, base_dir: str, min_genre_users: int = 50) -> DataFrame:
    return stats.genre_user_support(Workload(spark, base_dir).user_genre_stats, min_genre_users)


def genre_movie_support(spark: SparkSession, base_dir: str, min_genre_movies: int = 20) -> DataFrame:
    return stats.genre_movie_support(Workload(spark, base_dir).current, min_genre_movies)


def approx_genre_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_genre_reach(Workload(spark, base_dir).genres)


def movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).movie_stats


def catalog_with_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return joins.catalog_with_stats(w.current, w.movie_stats)


def movie_ages(spark: SparkSession, base_dir: str, reference_year: int = 2025) -> DataFrame:
    return transforms.movie_ages(Workload(spark, base_dir).current, reference_year)


def movie_eras(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.movie_eras(Workload(spark, base_dir).current)


def user_top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return transforms.user_top_genres(w.user_genre_stats, w.supported_user_genres)


def id_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).index


def interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).interactions


def train_test_split(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return indexing.train_test_split(Workload(spark, base_dir).ratings, test_size, seed)


# ------------------------------------------------------------------ feature transforms


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).bins


def approx_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.quantile_bins(Workload(spark, base_dir).binned_values, approximate=True)


def bin_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.bin_one_hot(quantile_bins(spark, base_dir))


def user_genre_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.user_genre_zscore(Workload(spark, base_dir).user_genre_means)


def top_genre_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return transforms.top_genre_one_hot(w.user_genre_stats, w.supported_user_genres)


def genre_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return transforms.genre_multi_hot(w.current, w.supported_movie_genres)


def movie_rating_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.movie_rating_zscore(Workload(spark, base_dir).movie_stats)


def popular_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.popular_movies(Workload(spark, base_dir).movie_stats)


def approx_popular_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.popular_movies(Workload(spark, base_dir).movie_stats, approximate=True)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).scaled_items


# ------------------------------------------------------------------ features and matrices


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).user_feature_set.features


def item_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).item_feature_set.features


def feature_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).vocabulary


def feature_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).matrices


def feature_density(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return diagnostics.feature_density(w.matrices, w.vocabulary, w.index)


def feature_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return diagnostics.feature_preview(w.matrices, w.vocabulary, w.index)


def distinct_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return diagnostics.distinct_feature_rows(w.packed, w.index)


def feature_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return diagnostics.feature_column_stats(w.matrices, w.vocabulary, w.index)


def feature_column_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return diagnostics.feature_column_sums(w.matrices, w.vocabulary)


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return diagnostics.feature_correlation(w.packed, w.vocabulary, w.index)


# ------------------------------------------------------------------ scoring with given parameters


def representations(spark: SparkSession, base_dir: str) -> DataFrame:
    return Workload(spark, base_dir).representations


def rank_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.rank_items(representations(spark, base_dir))


def recommend_top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    w = Workload(spark, base_dir)
    return scoring.recommend_top_k(w.representations, w.interactions, k)


def held_out_recommendations(spark: SparkSession, base_dir: str, k: int = 10, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Recommendations made from the training part, marked where the user rated the movie in the test part."""
    ratings_ = Workload(spark, base_dir).ratings
    in_test = indexing.in_test_part(ratings_, test_size, seed)
    train = Workload(spark, base_dir, ratings_override=stored(ratings_.where(~in_test), "training-part"))
    return scoring.flag_held_out(scoring.recommend_top_k(train.representations, train.interactions, k), ratings_.where(in_test))


def cold_start_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The best catalogued movies that nobody has rated yet, for every user, from the movies' features alone."""
    w = Workload(spark, base_dir)
    unrated = features.unrated_items(w.current, w.index)
    cells = features.unrated_item_cells(unrated, w.item_feature_set.features, w.indexed_item_values, w.vocabulary)
    movies = scoring.representations(cells, w.vocabulary, w.model, unrated)
    reps = stored(w.representations.where("side = 'user'").unionByName(movies), "unrated-movies")
    return scoring.recommend_top_k(reps, w.interactions.limit(0), k)


def similar_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The movies most like each movie under the stored model."""
    w = Workload(spark, base_dir)
    return scoring.similar_movies(w.representations, w.current, k)


def explain_recommendations(spark: SparkSession, base_dir: str, k: int = 10, reasons_each: int = 3) -> DataFrame:
    """The features that speak most for each recommended movie with its user."""
    w = Workload(spark, base_dir)
    best = stored(scoring.recommend_top_k(w.representations, w.interactions, k), "recommendations")
    return reasons.explain_recommendations(best, w.representations, w.packed, w.vocabulary, w.model, reasons_each)


def movies_rated_together(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The movies that share most of each movie's audience, whatever the ratings were."""
    w = Workload(spark, base_dir)
    return audience.movies_rated_together(w.interactions, w.index, w.current, k)


def precision_at_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    w = Workload(spark, base_dir)
    return scoring.precision_at_k(scoring.precision_per_user(w.representations, w.interactions, k))


def auc(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Workload(spark, base_dir)
    return scoring.auc(scoring.auc_per_user(w.representations, w.interactions))


def top_feature_weights(spark: SparkSession, base_dir: str, top_n: int = 15) -> DataFrame:
    w = Workload(spark, base_dir)
    return scoring.top_feature_weights(w.vocabulary, w.model, top_n)


def top_embedding_features(spark: SparkSession, base_dir: str, top_n: int = 15) -> DataFrame:
    """The features with the largest mean embedding weight on each side."""
    w = Workload(spark, base_dir)
    return scoring.top_embedding_features(w.vocabulary, w.model, top_n)


def eda_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the exploratory report, one folder per section, below ``output_dir`` and returns it as read back."""
    out = (output_dir or shared_path(spark, "eda-report")).rstrip("/")
    path = f"{out}/{uuid.uuid4().hex}"
    report = reports.eda_report(*_clean_tables(spark, base_dir))
    report.write.partitionBy("section").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)
