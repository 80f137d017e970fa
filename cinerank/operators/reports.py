"""The exploratory report over the joined ratings.

Each function returns the table behind one chart or printout of the report. All start
from :func:`rated_movies`, which counts the ratings per movie and value before it joins
them to the catalogue, so rating lines are shuffled only as partial counts. Top-k tables
break ties by the label in code-point order so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions import parse
from cinerank.operators.joins import JOINED_COLUMNS, JOINED_CTES
from cinerank.sources.ratings import RATINGS_CTES
from cinerank.sources.storage import stored

# Column types of the joined ratings, as reported by the profile.
JOINED_TYPES = {
    "line_no": "bigint",
    "catalog_line_no": "bigint",
    "review_id": "string",
    "user_id": "string",
    "movie_id": "string",
    "rating": "double",
    "title": "string",
    "year": "int",
    "genres": "string",
}


def top_k(df: DataFrame, measure: str, label: str, k: int) -> DataFrame:
    """The k rows with the largest measure, ties by label ascending, numbered from 1.

    ``limit`` after ``orderBy`` plans as a per-partition top-k, so only k rows per
    partition move; the numbering window then runs over those k rows.
    """
    order = [F.col(measure).desc(), F.col(label).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined ratings as counts: one row per catalogue line and rating value, ``n`` ratings each."""
    counts = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    catalogue = movies.select(F.col("line_no").alias("catalog_line_no"), "movie_id", "title", "year", "genres")
    return counts.join(catalogue, "movie_id")


def _mean_rating():
    return F.sum(F.col("rating") * F.col("n")) / F.sum("n")


def dataset_profile(rated: DataFrame) -> DataFrame:
    """One row per joined column: position, type name, row count and non-null count."""
    in_catalogue = {"catalog_line_no", "title", "year", "genres"}
    total = F.coalesce(F.sum("n"), F.lit(0))
    counts = rated.agg(total.alias("rows"), *[
        (F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("n"))), F.lit(0)) if c in in_catalogue else total).alias(f"nn_{c}")
        for c in JOINED_COLUMNS])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(JOINED_TYPES[c]).alias("data_type"),
                     F.col("rows"), F.col(f"nn_{c}").alias("non_null")) for i, c in enumerate(JOINED_COLUMNS, start=1)]
    return counts.select(F.inline(F.array(*rows)))


def rating_distribution(rated: DataFrame) -> DataFrame:
    """Joined rows per rating value (values compared as doubles)."""
    return rated.groupBy("rating").agg(F.sum("n").alias("count"))


def top_titles(rated: DataFrame, k: int = 10) -> DataFrame:
    """The k cleaned titles with the most joined ratings; movies sharing a title merge."""
    counts = rated.groupBy("title").agg(F.sum("n").alias("count"))
    return top_k(counts, "count", "title", k).select("position", "title", "count")


def genre_counts(rated: DataFrame) -> DataFrame:
    """Joined rows and mean rating per genre label; an empty genres string gives the label ''."""
    genres = rated.select("rating", "n", F.explode(parse.split_labels(F.col("genres"))).alias("genre"))
    return genres.groupBy("genre").agg(F.sum("n").alias("count"), _mean_rating().alias("avg_rating"))


def top_genres(rated: DataFrame, k: int = 10) -> DataFrame:
    """The k genre labels with the most joined ratings."""
    return top_k(genre_counts(rated), "count", "genre", k).select("position", "genre", "count")


def top_genre_ratings(rated: DataFrame, k: int = 10) -> DataFrame:
    """Mean rating of the k most-rated genre labels, highest mean first (ties by label)."""
    top = top_k(genre_counts(rated), "count", "genre", k).drop("position")
    order = [F.col("avg_rating").desc(), F.col("genre").asc()]
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "genre", "avg_rating", "count"
    )


def rating_by_year(rated: DataFrame) -> DataFrame:
    """Mean rating and row count per release year; rows without a year are left out."""
    dated = rated.where(F.col("year").isNotNull())
    return dated.groupBy("year").agg(_mean_rating().alias("avg_rating"), F.sum("n").alias("count"))


def duplicate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Joined rows beyond the first of each (user, movie) pair, and the number of pairs.

    Ratings are counted per pair and then per movie; only movies meet the catalogue,
    where a movie on several lines multiplies its ratings.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = pairs.groupBy("movie_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs"))
    lines = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_movie.join(lines, "movie_id").agg(
        F.coalesce(F.sum(F.col("n") * F.col("lines") - F.col("pairs")), F.lit(0)).cast("bigint").alias("duplicates"),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
    )


def rating_time_profile(lines: DataFrame) -> DataFrame:
    """Rating lines per UTC day of their event time; lines without one share the null day.

    ``lines`` are accepted rating lines with ``rated_at`` as text.
    """
    seconds = F.unix_seconds(parse.event_time(F.col("rated_at")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    return lines.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("ratings"))


def eda_report(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """All report sections in long form: section, label, value and rank (null where unranked)."""
    def section(df: DataFrame, name: str, label, value, rank=None) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
            (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        )

    rated = stored(rated_movies(ratings, movies), "rated-movies")
    parts = [
        section(dataset_profile(rated), "dataset_profile", F.col("column_name"), F.col("non_null"), F.col("position")),
        section(rating_distribution(rated), "rating_distribution", F.col("rating"), F.col("count")),
        section(top_titles(rated, k), "top_titles", F.col("title"), F.col("count"), F.col("position")),
        section(top_genre_ratings(rated, k), "top_genre_ratings", F.col("genre"), F.col("avg_rating"), F.col("position")),
        section(rating_by_year(rated), "rating_by_year", F.col("year"), F.col("avg_rating")),
        section(duplicate_ratings(ratings, movies), "duplicate_ratings", F.lit("duplicates"), F.col("duplicates")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL for the report sections.
_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{t}' AS data_type, count(*) AS rows, count({c}) AS non_null FROM joined"
    for i, (c, t) in enumerate(JOINED_TYPES.items(), start=1)
)
DATASET_PROFILE_SQL = f"WITH {JOINED_CTES} {_PROFILE_ROWS}"

RATING_DISTRIBUTION_SQL = f"WITH {JOINED_CTES} SELECT rating, count(*) AS count FROM joined GROUP BY rating"

TOP_TITLES_SQL = f"""WITH {JOINED_CTES},
counts AS (SELECT title, count(*) AS count FROM joined GROUP BY title),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, title) AS INTEGER) AS position, title, count FROM counts)
SELECT position, title, count FROM ranked WHERE position <= 10"""

TOP_GENRES_SQL = f"""WITH {JOINED_CTES},
counts AS (SELECT genre, count(*) AS count FROM genre_rows GROUP BY genre),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, genre) AS INTEGER) AS position, genre, count FROM counts)
SELECT position, genre, count FROM ranked WHERE position <= 10"""

TOP_GENRE_RATINGS_SQL = f"""WITH {JOINED_CTES},
counts AS (SELECT genre, count(*) AS count, avg(rating) AS avg_rating FROM genre_rows GROUP BY genre),
top AS (SELECT * FROM counts ORDER BY count DESC, genre LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) AS position, genre, avg_rating, count FROM top"""

RATING_BY_YEAR_SQL = f"""WITH {JOINED_CTES}
SELECT year, avg(rating) AS avg_rating, count(*) AS count FROM joined WHERE year IS NOT NULL GROUP BY year"""

DUPLICATE_RATINGS_SQL = f"""WITH {JOINED_CTES},
pairs AS (SELECT count(*) AS n FROM joined GROUP BY user_id, movie_id)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates, count(*) AS pairs FROM pairs"""

EDA_REPORT_SQL = f"""WITH {JOINED_CTES},
profile AS ({_PROFILE_ROWS}),
title_counts AS (SELECT title, count(*) AS count FROM joined GROUP BY title),
top_titles AS (SELECT row_number() OVER (ORDER BY count DESC, title) AS position, title, count FROM title_counts),
genre_counts AS (SELECT genre, count(*) AS count, avg(rating) AS avg_rating FROM genre_rows GROUP BY genre),
top_genres AS (SELECT * FROM genre_counts ORDER BY count DESC, genre LIMIT 10),
pairs AS (SELECT count(*) AS n FROM joined GROUP BY user_id, movie_id)
SELECT 'dataset_profile' AS section, column_name AS label, CAST(non_null AS DOUBLE) AS value, CAST(position AS INTEGER) AS rank FROM profile
UNION ALL SELECT 'rating_distribution', CAST(rating AS VARCHAR), CAST(count(*) AS DOUBLE), CAST(NULL AS INTEGER) FROM joined GROUP BY rating
UNION ALL SELECT 'top_titles', title, CAST(count AS DOUBLE), CAST(position AS INTEGER) FROM top_titles WHERE position <= 10
UNION ALL SELECT 'top_genre_ratings', genre, avg_rating, CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) FROM top_genres
UNION ALL SELECT 'rating_by_year', CAST(year AS VARCHAR), avg(rating), CAST(NULL AS INTEGER) FROM joined WHERE year IS NOT NULL GROUP BY year
UNION ALL SELECT 'duplicate_ratings', 'duplicates', CAST(coalesce(sum(n - 1), 0) AS DOUBLE), CAST(NULL AS INTEGER) FROM pairs"""

RATING_TIME_PROFILE_SQL = f"""WITH {RATINGS_CTES},
timed AS (
  SELECT CASE WHEN regexp_full_match(rated_at, '-?[0-9]{{1,12}}(\\.0)?')
              THEN CAST(regexp_replace(rated_at, '\\.0$', '') AS BIGINT) END AS seconds
  FROM rating_class WHERE reason IS NULL)
SELECT DATE '1970-01-01' + CAST(floor(seconds / 86400) AS INTEGER) AS day, count(*) AS ratings FROM timed GROUP BY ALL"""
