"""Loading and validating the movie catalogue.

A catalogue line is accepted when its id, title and genres fields are all present;
fields beyond the third are ignored. Accepted lines are parsed into the clean
``movies`` table: trimmed id, cleaned title, release year and a sorted genre set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse

MOVIE_COLUMNS = ["line_no", "movie_id", "title", "year", "genres"]


def catalog_lines(movie_rows: DataFrame) -> DataFrame:
    """Every catalogue line with its parsed fields and the reason it is rejected (null if accepted)."""
    short = F.col("movie_id").isNull() | F.col("title").isNull() | F.col("genres").isNull()
    return movie_rows.select(
        "line_no",
        parse.strip_space(F.col("movie_id")).alias("movie_id"),
        parse.title_clean(F.col("title")).alias("title"),
        parse.title_year(F.col("title")).alias("year"),
        parse.genre_set(F.col("genres")).alias("genres"),
        F.when(short, F.lit("too_few_fields")).alias("reason"),
    )


def load_catalog(movie_rows: DataFrame) -> DataFrame:
    """The clean movies table: one row per accepted catalogue line, repeated ids kept."""
    return catalog_lines(movie_rows).where(F.col("reason").isNull()).select(*MOVIE_COLUMNS)


def catalog_current(movie_rows: DataFrame) -> DataFrame:
    """One row per trimmed movie id: the accepted line with the smallest line number.

    The minimum of a struct led by ``line_no`` picks that line in a single
    aggregation with map-side combining, so a movie listed many times never
    gathers its lines in one place.
    """
    movies = load_catalog(movie_rows)
    first = movies.groupBy("movie_id").agg(
        F.min(F.struct("line_no", "title", "year", "genres")).alias("first")
    )
    return first.select(
        "movie_id",
        F.col("first.line_no").alias("line_no"),
        F.col("first.title").alias("title"),
        F.col("first.year").alias("year"),
        F.col("first.genres").alias("genres"),
    )


# Reference SQL: accepted catalogue lines ("movies") and the earliest line per id ("current_movies").
CATALOG_CTES = f"""
catalog_line AS (
  SELECT line_no,
         regexp_replace(movie_id, {parse.STRIP_SQL}, '', 'g') AS movie_id,
         title AS raw_title,
         regexp_extract(title, '\\(([0-9]{{4}})\\)', 1) AS ydigits,
         genres AS raw_genres,
         CASE WHEN movie_id IS NULL OR title IS NULL OR genres IS NULL THEN 'too_few_fields' END AS reason
  FROM movie_rows),
movies AS (
  SELECT line_no, movie_id,
         CASE WHEN ydigits <> '' THEN regexp_replace(replace(raw_title, '(' || ydigits || ')', ''), {parse.STRIP_SQL}, '', 'g')
              ELSE raw_title END AS title,
         CASE WHEN ydigits <> '' THEN CAST(ydigits AS INTEGER) END AS year,
         array_to_string(list_sort(list_distinct(string_split(raw_genres, '|'))), '|') AS genres
  FROM catalog_line WHERE reason IS NULL),
current_movies AS (
  SELECT movie_id, line_no, title, year, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1)"""

LOAD_CATALOG_SQL = f"WITH {CATALOG_CTES} SELECT line_no, movie_id, title, year, genres FROM movies"
CATALOG_CURRENT_SQL = f"WITH {CATALOG_CTES} SELECT movie_id, line_no, title, year, genres FROM current_movies"
