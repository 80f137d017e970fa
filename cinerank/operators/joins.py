"""Joins of ratings, catalogue and profiles.

All are equi-joins left to Spark's join selection. A movie that holds a large share
of the ratings makes the ratings side of the movie join skewed; adaptive execution
(``spark.sql.adaptive.skewJoin.enabled``) splits that partition at run time and
replicates only the few catalogue rows of the hot id, so no hot key is handled by
one task and no rows are dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse
from cinerank.sources.catalog import CATALOG_CTES
from cinerank.sources.ratings import RATINGS_CTES

JOINED_COLUMNS = [
    "line_no",
    "catalog_line_no",
    "review_id",
    "user_id",
    "movie_id",
    "rating",
    "title",
    "year",
    "genres",
]


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of clean ratings to every accepted catalogue line on the exact movie id.

    A movie id on k catalogue lines gives k rows per rating; ratings of uncatalogued
    ids (including ids with stray spaces) drop out.
    """
    catalogue = movies.select(
        F.col("line_no").alias("catalog_line_no"), "movie_id", "title", "year", "genres"
    )
    return ratings.join(catalogue, "movie_id").select(*JOINED_COLUMNS)


def ratings_with_users(joined: DataFrame, users: DataFrame) -> DataFrame:
    """Adds profile attributes; a user with k profiles gives k rows, raters without one drop out.

    Profiles are optional: if there are none at all, every rating stays, with null attributes.
    """
    return joined.join(users, "user_id", "left" if users.isEmpty() else "inner").select(
        *JOINED_COLUMNS, "age", "gender", "occupation", "zip_code"
    )


def rating_genres(joined: DataFrame) -> DataFrame:
    """One row per joined rating and genre label; an empty genres string gives the label ''."""
    return joined.select(
        "line_no",
        "catalog_line_no",
        "user_id",
        "movie_id",
        "rating",
        F.explode(parse.split_labels(F.col("genres"))).alias("genre"),
    )


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id, rating, genre) of :func:`rating_genres`; labels are split once per catalogue line, not once per rating."""
    labels = movies.select("movie_id", F.explode(parse.split_labels(F.col("genres"))).alias("genre"))
    return ratings.select("user_id", "movie_id", "rating").join(labels, "movie_id").select("user_id", "rating", "genre")


def catalog_with_stats(current: DataFrame, movie_stats: DataFrame) -> DataFrame:
    """Every catalogue movie with its rating statistics; unrated movies keep null statistics.

    Both sides hold one row per movie id, so neither side is skewed.
    """
    return current.join(movie_stats, "movie_id", "left").select(
        "movie_id", "title", "year", "genres", "avg_rating", "num_ratings"
    )


def keep_labels(rows: DataFrame, labels: list[str], column: str = "genre") -> DataFrame:
    """Keeps the rows whose label is one of a small, already collected list (compared exactly)."""
    return rows.where(F.col(column).isin(labels))


# Reference SQL: the joined ratings ("joined") and their genre rows ("genre_rows").
JOINED_CTES = f"""{RATINGS_CTES}, {CATALOG_CTES},
joined AS (
  SELECT r.line_no, m.line_no AS catalog_line_no, r.review_id, r.user_id, r.movie_id, r.rating, m.title, m.year, m.genres
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id),
genre_rows AS (
  SELECT line_no, catalog_line_no, user_id, movie_id, rating, unnest(string_split(genres, '|')) AS genre FROM joined)"""

RATINGS_WITH_MOVIES_SQL = f"""WITH {JOINED_CTES}
SELECT line_no, catalog_line_no, review_id, user_id, movie_id, rating, title, year, genres FROM joined"""

RATINGS_WITH_USERS_SQL = f"""WITH {JOINED_CTES}
SELECT j.line_no, j.catalog_line_no, j.review_id, j.user_id, j.movie_id, j.rating, j.title, j.year, j.genres,
       v.age, v.gender, v.occupation, v.zip_code
FROM joined j LEFT JOIN viewers v ON j.user_id = v.user_id
WHERE v.user_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM viewers)"""

RATING_GENRES_SQL = f"""WITH {JOINED_CTES}
SELECT line_no, catalog_line_no, user_id, movie_id, rating, genre FROM genre_rows"""

RATINGS_IN_TOP_GENRES_SQL = f"""WITH {JOINED_CTES},
top AS (SELECT genre FROM genre_rows GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10)
SELECT line_no, catalog_line_no, user_id, movie_id, rating, genre FROM genre_rows WHERE genre IN (SELECT genre FROM top)"""

CATALOG_WITH_STATS_SQL = f"""WITH {RATINGS_CTES}, {CATALOG_CTES},
movie_stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS num_ratings FROM ratings GROUP BY movie_id)
SELECT c.movie_id, c.title, c.year, c.genres, s.avg_rating, s.num_ratings
FROM current_movies c LEFT JOIN movie_stats s ON c.movie_id = s.movie_id"""
