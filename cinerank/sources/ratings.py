"""Loading and validating the ratings feed.

A line delivered twice carries the same line number and identical content, so the
feed is first reduced to one row per line number. A line is accepted when user,
movie, rating and timestamp fields are present and the rating is a plain number in
[0.5, 5.0]. Ids are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse

RATING_COLUMNS = ["line_no", "review_id", "user_id", "movie_id", "rating"]


def distinct_lines(rating_rows: DataFrame, *extra: str) -> DataFrame:
    """One row per line number.

    Copies of a line are identical in every column, so a plain ``distinct`` over
    the needed columns removes them with a hash aggregate that combines map-side;
    the shuffle key is the whole row, which spreads evenly.
    """
    cols = ["line_no", "user_id", "movie_id", "rating", "rated_at", *extra]
    return rating_rows.select(*cols).distinct()


def classify_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Adds the parsed rating ('value') and the rejection reason (null if accepted) to raw rating lines."""
    short = (
        F.col("user_id").isNull()
        | F.col("movie_id").isNull()
        | F.col("rating").isNull()
        | F.col("rated_at").isNull()
    )
    reason = F.when(short, F.lit("too_few_fields")).otherwise(parse.rating_reason(F.col("rating")))
    return lines.select(
        "line_no",
        "user_id",
        "movie_id",
        parse.rating_value(F.col("rating")).alias("value"),
        "rated_at",
        *extra,
        reason.alias("reason"),
    )


def rating_lines(rating_rows: DataFrame, *extra: str) -> DataFrame:
    """Every distinct rating line with its parsed rating and rejection reason (null if accepted)."""
    return classify_lines(distinct_lines(rating_rows, *extra), *extra)


def clean_layout(lines: DataFrame, *extra: str) -> DataFrame:
    """Accepted classified lines in the clean ratings layout, plus extra columns."""
    return layout(lines.where(F.col("reason").isNull()), *extra)


def layout(lines: DataFrame, *extra: str) -> DataFrame:
    return lines.select(
        "line_no",
        parse.review_key(F.col("user_id"), F.col("movie_id")).alias("review_id"),
        "user_id",
        "movie_id",
        F.col("value").alias("rating"),
        *extra,
    )


def accepted_lines(rating_rows: DataFrame, *extra: str) -> DataFrame:
    """Accepted lines in the clean ratings layout, plus any extra raw columns asked for.

    Only the columns that are returned are compared to find copies of a line, so the shuffle
    carries the parsed rating and no time that nobody asked for.
    """
    value = parse.rating_value(F.col("rating"))
    complete = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull()
    parsed = rating_rows.where(complete).select("line_no", "user_id", "movie_id", value.alias("value"), *extra).distinct()
    return layout(parsed.where(F.col("value").between(parse.MIN_RATING, parse.MAX_RATING)), *extra)


def checked_lines(rating_rows: DataFrame) -> DataFrame:
    """Every distinct line in the clean ratings layout, with the reason it is rejected (null if accepted)."""
    return layout(rating_lines(rating_rows), "reason")


def load_ratings(rating_rows: DataFrame) -> DataFrame:
    """The clean ratings table: one row per distinct accepted line."""
    return accepted_lines(rating_rows).select(*RATING_COLUMNS)


def latest_ratings(rating_rows: DataFrame) -> DataFrame:
    """The latest accepted rating of each (user, movie) pair.

    Event time is ``rated_at`` as Unix seconds; a missing or malformed time is
    older than any time, and equal times go to the larger line number.
    """
    lines = accepted_lines(rating_rows, "rated_at").withColumn(
        "rated_at", parse.event_time(F.col("rated_at"))
    )
    return merge_latest(lines.select("user_id", "movie_id", "line_no", "rating", "rated_at"))


def merge_latest(*tables: DataFrame) -> DataFrame:
    """Reduces rating rows (user_id, movie_id, line_no, rating, rated_at) to the latest per pair.

    The reduction is a maximum, so it is idempotent and order-free: merging a
    table with itself, or a feed in any split into batches, gives the same result.
    This is the upsert used to keep a latest-ratings table current.
    """
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    best = union.groupBy("user_id", "movie_id").agg(
        F.max(
            F.struct(
                F.col("rated_at").isNotNull().alias("timed"),
                F.col("rated_at").alias("rated_at"),
                F.col("line_no").alias("line_no"),
                F.col("rating").alias("rating"),
            )
        ).alias("best")
    )
    return best.select(
        "user_id",
        "movie_id",
        F.col("best.line_no").alias("line_no"),
        F.col("best.rating").alias("rating"),
        F.col("best.rated_at").alias("rated_at"),
    )


# Reference SQL: classified distinct lines ("rating_class") and the clean ratings ("ratings").
RATINGS_CTES = f"""
rating_line AS (SELECT DISTINCT line_no, user_id, movie_id, rating, rated_at, arrived_at FROM rating_rows),
rating_value AS (
  SELECT *, CASE WHEN regexp_full_match(rating, {parse.NUMBER_SQL})
                 THEN TRY_CAST(regexp_replace(rating, {parse.STRIP_SQL}, '', 'g') AS DOUBLE) END AS value
  FROM rating_line),
rating_class AS (
  SELECT line_no, user_id, movie_id, rated_at, arrived_at, value,
         CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'too_few_fields'
              WHEN value IS NOT NULL AND value >= 0.5 AND value <= 5.0 THEN NULL
              WHEN value IS NOT NULL OR regexp_full_match(rating, {parse.NON_FINITE_SQL}) THEN 'out_of_range'
              ELSE 'not_a_number' END AS reason
  FROM rating_value),
ratings AS (
  SELECT line_no, 'r' || user_id || '_' || movie_id AS review_id, user_id, movie_id, value AS rating, arrived_at
  FROM rating_class WHERE reason IS NULL)"""

LOAD_RATINGS_SQL = f"WITH {RATINGS_CTES} SELECT line_no, review_id, user_id, movie_id, rating FROM ratings"

LATEST_RATINGS_SQL = f"""WITH {RATINGS_CTES},
timed AS (
  SELECT line_no, user_id, movie_id, value AS rating,
         CASE WHEN regexp_full_match(rated_at, '-?[0-9]{{1,12}}(\\.0)?')
              THEN make_timestamp(CAST(regexp_replace(rated_at, '\\.0$', '') AS BIGINT) * 1000000) END AS rated_at
  FROM rating_class WHERE reason IS NULL)
SELECT user_id, movie_id, line_no, rating, rated_at FROM timed
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, line_no DESC) = 1"""
