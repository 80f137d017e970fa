"""The quarantine output: every rejected catalogue and rating line with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.catalog import CATALOG_CTES, catalog_lines
from cinerank.sources.ratings import RATINGS_CTES, rating_lines


def rejected_movies(movie_rows: DataFrame) -> DataFrame:
    """One row per rejected catalogue line: source, line_no and reason."""
    return catalog_lines(movie_rows).where(F.col("reason").isNotNull()).select(F.lit("movies").alias("source"), "line_no", "reason")


def rejected_ratings(rating_rows: DataFrame) -> DataFrame:
    """One row per distinct rejected rating line: source, line_no and reason."""
    return rating_lines(rating_rows).where(F.col("reason").isNotNull()).select(F.lit("ratings").alias("source"), "line_no", "reason")


def rejected_rows(movie_rows: DataFrame, rating_rows: DataFrame) -> DataFrame:
    """The rejected lines of both sources.

    Accepted and rejected lines of each source are disjoint and together cover the
    distinct line numbers of its table.
    """
    return rejected_movies(movie_rows).unionByName(rejected_ratings(rating_rows))


# Reference SQL for the quarantine.
REJECTED_ROWS_SQL = f"""WITH {CATALOG_CTES}, {RATINGS_CTES}
SELECT 'movies' AS source, line_no, reason FROM catalog_line WHERE reason IS NOT NULL
UNION ALL
SELECT 'ratings' AS source, line_no, reason FROM rating_class WHERE reason IS NOT NULL"""
