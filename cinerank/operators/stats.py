"""Per-user, per-genre and per-movie statistics.

Aggregations group by user, movie or genre with partial (map-side) aggregation, so
a user or movie holding a large share of the lines costs one partial row per map
task rather than a hot reduce task.

Dense user x genre tables are produced by exploding each user's row over the genre
vocabulary, a table with one row per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse
from cinerank.operators.joins import JOINED_CTES


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds to every row the array ``labels`` of all genres in ``labels``, in code-point order."""
    return df.crossJoin(labels.agg(F.array_sort(F.collect_set("genre")).alias("labels")))


def user_stats(ratings: DataFrame) -> DataFrame:
    """Count, mean and sample variance (0 for one rating) of each user's rating lines."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.coalesce(F.var_samp("rating"), F.lit(0.0)).alias("rating_var"),
    )


def user_genre_stats(genres: DataFrame) -> DataFrame:
    """Rows and mean rating per (user, genre label) of the exploded joined ratings."""
    return genres.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("count"), F.avg("rating").alias("avg_rating")
    )


def _per_user_map(stats: DataFrame, measure: str) -> DataFrame:
    # A user's map holds at most one entry per vocabulary label.
    return stats.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", measure))).alias("m")
    )


def user_genre_counts(users: DataFrame, stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Dense user x label rating counts, 0 where the user has none.

    ``users`` lists every user with an accepted rating; users whose ratings are all
    uncatalogued get 0 for every label.
    """
    per_user = _per_user_map(stats, "count")
    dense = with_labels(users.select("user_id").join(per_user, "user_id", "left"), labels).select(
        "user_id", "m", F.explode("labels").alias("genre")
    )
    return dense.select(
        "user_id",
        "genre",
        F.concat(F.lit("count_"), parse.underscore_spaces(F.col("genre"))).alias("feature"),
        F.coalesce(F.try_element_at(F.col("m"), F.col("genre")), F.lit(0)).cast("bigint").alias("count"),
    )


def user_genre_means(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Dense user x label mean ratings for users with a catalogued rating, 0 where they have none."""
    dense = with_labels(_per_user_map(stats, "avg_rating"), labels).select("user_id", "m", F.explode("labels").alias("genre"))
    return dense.select(
        "user_id",
        "genre",
        F.concat(F.lit("avg_rating_"), parse.underscore_spaces(F.col("genre"))).alias("feature"),
        F.coalesce(F.try_element_at(F.col("m"), F.col("genre")), F.lit(0.0)).cast("double").alias("avg_rating"),
    )


def genre_user_support(stats: DataFrame, min_genre_users: int = 50) -> DataFrame:
    """Labels rated by at least ``min_genre_users`` distinct users ('' can qualify)."""
    return (
        stats.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("users"))
        .where(F.col("users") >= min_genre_users)
    )


def approx_genre_reach(genres: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per label from a HyperLogLog++ sketch (relative std error ``rsd``).

    The sketch is fixed-size per label and merges map-side, so a label's users are
    never gathered in one place.
    """
    return genres.groupBy("genre").agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def genre_movie_support(current: DataFrame, min_genre_movies: int = 20) -> DataFrame:
    """Labels listed on at least ``min_genre_movies`` catalogue movies; '' never qualifies.

    Genre sets are already free of repeats, so each (movie, label) row counts once.
    """
    labels = current.select("movie_id", F.explode(parse.split_labels(F.col("genres"))).alias("genre"))
    return (
        labels.where(F.col("genre") != "")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"))
        .where(F.col("movies") >= min_genre_movies)
    )


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Mean rating and number of rating lines of every rated movie id, catalogued or not."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings")
    )


# Reference SQL for the statistics. "ugs" is user_genre_stats, "labels" its distinct labels.
STATS_CTES = f"""{JOINED_CTES},
user_stats AS (
  SELECT user_id, count(*) AS num_ratings, avg(rating) AS mean_rating, coalesce(var_samp(rating), 0) AS rating_var
  FROM ratings GROUP BY user_id),
ugs AS (SELECT user_id, genre, count(*) AS count, avg(rating) AS avg_rating FROM genre_rows GROUP BY user_id, genre),
labels AS (SELECT DISTINCT genre FROM ugs),
user_genre_counts AS (
  SELECT u.user_id, l.genre, 'count_' || replace(l.genre, ' ', '_') AS feature, coalesce(s.count, 0) AS count
  FROM user_stats u CROSS JOIN labels l LEFT JOIN ugs s ON s.user_id = u.user_id AND s.genre = l.genre),
user_genre_means AS (
  SELECT u.user_id, l.genre, 'avg_rating_' || replace(l.genre, ' ', '_') AS feature, coalesce(s.avg_rating, 0.0) AS avg_rating
  FROM (SELECT DISTINCT user_id FROM ugs) u CROSS JOIN labels l LEFT JOIN ugs s ON s.user_id = u.user_id AND s.genre = l.genre),
user_support AS (SELECT genre, count(*) AS users FROM ugs GROUP BY genre HAVING count(*) >= 50),
movie_support AS (
  SELECT genre, count(DISTINCT movie_id) AS movies
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies)
  WHERE genre <> '' GROUP BY genre HAVING count(DISTINCT movie_id) >= 20),
movie_stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings FROM ratings GROUP BY movie_id)"""

USER_STATS_SQL = f"WITH {STATS_CTES} SELECT user_id, num_ratings, mean_rating, rating_var FROM user_stats"
USER_GENRE_STATS_SQL = f"WITH {STATS_CTES} SELECT user_id, genre, count, avg_rating FROM ugs"
USER_GENRE_COUNTS_SQL = f"WITH {STATS_CTES} SELECT user_id, genre, feature, count FROM user_genre_counts"
USER_GENRE_MEANS_SQL = f"WITH {STATS_CTES} SELECT user_id, genre, feature, avg_rating FROM user_genre_means"
GENRE_USER_SUPPORT_SQL = f"WITH {STATS_CTES} SELECT genre, users FROM user_support"
GENRE_MOVIE_SUPPORT_SQL = f"WITH {STATS_CTES} SELECT genre, movies FROM movie_support"
MOVIE_STATS_SQL = f"WITH {STATS_CTES} SELECT movie_id, avg_rating, num_ratings FROM movie_stats"
