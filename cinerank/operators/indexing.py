"""Id numbering, interaction cells and the seeded train/test split."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ordering import add_positions
from cinerank.operators.ranks import key_at_rank
from cinerank.sources.ratings import RATINGS_CTES


def first_seen_index(ratings: DataFrame, id_column: str) -> DataFrame:
    """(id, idx): distinct ids numbered from 0 by the smallest line number they appear on.

    The first line per id is a map-side-combined minimum; the numbering uses range
    partitioning and per-partition offsets, never a single-task window.
    """
    firsts = ratings.groupBy(id_column).agg(F.min("line_no").alias("first_line"))
    numbered = add_positions(firsts, "first_line", "idx")
    return numbered.select(F.col(id_column).alias("id"), "idx")


def id_index(ratings: DataFrame) -> DataFrame:
    """(kind, id, idx) for kind 'user' and 'movie', each numbered separately without gaps."""
    users = first_seen_index(ratings, "user_id").select(F.lit("user").alias("kind"), "id", "idx")
    movies = first_seen_index(ratings, "movie_id").select(F.lit("movie").alias("kind"), "id", "idx")
    return users.unionByName(movies)


def index_of(index: DataFrame, kind: str, id_column: str, idx_column: str) -> DataFrame:
    return index.where(F.col("kind") == kind).select(F.col("id").alias(id_column), F.col("idx").alias(idx_column))


def interactions(ratings: DataFrame, index: DataFrame) -> DataFrame:
    """(line_no, user_idx, item_idx, rating float) for every rating line whose ids are indexed.

    Lines whose user or movie is missing from the index drop out; over the same
    ratings the index covers every line.
    """
    users = index_of(index, "user", "user_id", "user_idx")
    movies = index_of(index, "movie", "movie_id", "item_idx")
    return (
        ratings.join(users, "user_id")
        .join(movies, "movie_id")
        .select("line_no", "user_idx", "item_idx", F.col("rating").cast("float").alias("rating"))
    )


def _split_key(seed: int):
    # A 63-bit pseudo-random key per line, fixed by the seed and the line number only.
    return F.xxhash64(F.lit(seed), F.col("line_no")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def in_test_part(ratings: DataFrame, test_size: float = 0.2, seed: int = 42) -> Column:
    """Whether a line belongs to the test part, which has exactly ceil(test_size * n) lines.

    Lines are ordered by a seeded hash of their line number (ties by line number) and
    the first ones form the test part, so the result depends on ``line_no`` alone and
    needs no join.
    """
    lines = ratings.select("line_no", _split_key(seed).alias("key"))
    n = lines.count()
    k = math.ceil(test_size * n)
    if k == 0:
        return F.lit(False)
    cut = key_at_rank(lines, "key", k - 1)
    below = lines.where(F.col("key") < cut).count()
    last_line = lines.where(F.col("key") == cut).orderBy("line_no").limit(k - below).agg(F.max("line_no")).first()[0]
    return (_split_key(seed) < cut) | ((_split_key(seed) == cut) & (F.col("line_no") <= last_line))


def in_newest_part(ratings: DataFrame, share: float = 0.2) -> Column:
    """Whether a line (line_no, rated_at) is among the newest ceil(share * n).

    Lines without an event time are the oldest; equal times are ordered by line number.
    """
    age = F.coalesce(F.unix_seconds("rated_at"), F.lit(-(2**62)))
    lines = ratings.select("line_no", age.alias("key"))
    n = lines.count()
    k = math.ceil(share * n)
    if k == 0:
        return F.lit(False)
    cut = key_at_rank(lines, "key", n - k)
    tied, newer = lines.where(F.col("key") == cut), lines.where(F.col("key") > cut).count()
    size = tied.count()
    first_line = key_at_rank(tied, "line_no", size - (k - newer))
    return (age > cut) | ((age == cut) & (F.col("line_no") >= first_line))


def train_test_split(ratings: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(line_no, split) with split 'test' or 'train' (see :func:`in_test_part`)."""
    return ratings.select("line_no", F.when(in_test_part(ratings, test_size, seed), "test").otherwise("train").alias("split"))


def first_valid_rows(ratings: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The accepted lines with the n smallest line numbers (all of them when there are fewer)."""
    total = ratings.count()
    if total <= n:
        return ratings
    if n <= 0:
        return ratings.where(F.lit(False))
    return ratings.where(F.col("line_no") <= key_at_rank(ratings, "line_no", n - 1))


# Reference SQL: first-seen numbering, interaction cells and the first accepted lines.
INDEX_ONLY_CTES = """
user_index AS (SELECT user_id AS id, row_number() OVER (ORDER BY min(line_no)) - 1 AS idx FROM ratings GROUP BY user_id),
movie_index AS (SELECT movie_id AS id, row_number() OVER (ORDER BY min(line_no)) - 1 AS idx FROM ratings GROUP BY movie_id)"""
INDEX_CTES = f"{RATINGS_CTES}, {INDEX_ONLY_CTES}"

ID_INDEX_SQL = f"""WITH {INDEX_CTES}
SELECT 'user' AS kind, id, idx FROM user_index UNION ALL SELECT 'movie' AS kind, id, idx FROM movie_index"""

INTERACTIONS_SQL = f"""WITH {INDEX_CTES}
SELECT r.line_no, u.idx AS user_idx, m.idx AS item_idx, CAST(r.rating AS FLOAT) AS rating
FROM ratings r JOIN user_index u ON r.user_id = u.id JOIN movie_index m ON r.movie_id = m.id"""

FIRST_VALID_ROWS_SQL = f"""WITH {RATINGS_CTES}
SELECT line_no, review_id, user_id, movie_id, rating FROM ratings ORDER BY line_no LIMIT 1000000"""
