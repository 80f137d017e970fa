"""Fitted feature transforms: quantile bins, standardisation, top-genre slots, popularity, min-max.

Each transform has a *fit* step, an aggregate whose result is a handful of numbers
per feature column (quantile edges, mean and deviation, a threshold, a range), and
an *apply* step. Numbers fitted for many columns are a small stored table that is
joined to the values, so Spark knows its size when it chooses the join; a single
threshold or range becomes a literal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse
from cinerank.operators.ranks import keys_of_counts
from cinerank.operators.stats import STATS_CTES, with_labels
from cinerank.sources.catalog import CATALOG_CTES
from cinerank.sources.storage import stored

QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
VALUE_DECIMALS = 9
EDGE_DECIMALS = 10
STAT_COLUMNS = ("num_ratings", "mean_rating", "rating_var")


# ---------------------------------------------------------------- quantile bins


def rounded_statistics() -> list[Column]:
    """The columns of user_stats that are binned, in the order of STAT_COLUMNS: ln(1 + n), mean and variance, to 9 decimals."""
    return [F.round(c.cast("double"), VALUE_DECIMALS) for c in (F.log1p("num_ratings"), F.col("mean_rating"), F.col("rating_var"))]


def user_stat_columns(user_stats: DataFrame, genre_counts: DataFrame) -> DataFrame:
    """Long table (user_id, column_name, value) of the binned user columns.

    Columns: the rounded statistics and every count_ feature of the dense genre counts (zeros included).
    """
    cells = [F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in zip(STAT_COLUMNS, rounded_statistics())]
    counts = genre_counts.select("user_id", F.col("feature").alias("column_name"), F.col("count").cast("double").alias("value"))
    return user_stats.select("user_id", F.inline(F.array(*cells))).unionByName(counts)


def exact_quantile_edges(values: DataFrame, probs=QUINTILES) -> DataFrame:
    """(column_name, edges): distinct quantile edges, linearly interpolated and rounded to 10 decimals.

    ``values`` is (column_name, value) with values from 0 on a 1e-9 grid, so that they are
    exact integer keys. Equal values are counted before anything else. A column of zeros has no row.
    With a column ``size``, a row stands for that many.
    """
    scale = 10**VALUE_DECIMALS
    size = F.sum("size") if "size" in values.columns else F.count(F.lit(1))
    counted = values.groupBy(F.col("column_name").alias("g"), "value").agg(size.alias("size")).select("g", F.round(F.col("value") * scale).cast("bigint").alias("k"), "size")
    places = F.array(*[F.lit(p) * (F.col("n") - 1) for p in probs])
    ranks = F.flatten(F.transform(places, lambda at: F.array(F.floor(at), F.ceil(at))))

    def edge(at):
        low, high = (F.element_at("keys", rank) / scale for rank in (F.floor(at), F.ceil(at)))
        return F.round(low + (high - low) * (at - F.floor(at)), EDGE_DECIMALS)

    found = keys_of_counts(counted, ranks).select(F.col("g").alias("column_name"), F.array_distinct(F.transform(places, edge)).alias("edges"))
    return found.where(F.array_max("edges") > 0)


def approx_quantile_edges(values: DataFrame, probs=QUINTILES, accuracy: int = 10000) -> DataFrame:
    """(column_name, edges): distinct quantile edges from Spark's mergeable quantile sketch.

    Rank error is at most n / ``accuracy``; the sketch has a fixed size per column.
    """
    edges = F.percentile_approx("value", list(probs), accuracy)
    return values.groupBy("column_name").agg(F.array_distinct(F.transform(edges, lambda e: F.round(e, EDGE_DECIMALS))).alias("edges"))


def quantile_bins(values: DataFrame, approximate: bool = False) -> DataFrame:
    """Quintile bin of every user in every binned column (exact unless ``approximate``).

    bin = max(0, number of distinct edges below the value - 1); one-edge columns give no rows.
    """
    edges = stored((approx_quantile_edges if approximate else exact_quantile_edges)(values), "quantile-edges")
    below = F.size(F.filter("edges", lambda e: e < F.col("value")))
    return values.join(edges.where(F.size("edges") > 1), "column_name").select(
        "user_id", "column_name", F.greatest(F.lit(0), below - 1).cast("int").alias("bin")
    )


def bin_one_hot(bins: DataFrame) -> DataFrame:
    """One indicator per observed bin: feature 'bin_<column>_<bin>', value 1.0."""
    return bins.select(
        "user_id",
        F.concat(F.lit("bin_"), F.col("column_name"), F.lit("_"), F.col("bin").cast("string")).alias("feature"),
        F.lit(1.0).alias("value"),
    )


# --------------------------------------------------------------- standardising


def _zscore(x, m, s):
    return F.when(s == 0, F.lit(0.0)).otherwise((x - m) / s)


def user_genre_zscore(means: DataFrame) -> DataFrame:
    """Standardises each avg_rating_ feature over all its rows (zeros included); 0 for a constant feature."""
    moments = stored(means.groupBy("feature").agg(F.avg("avg_rating").alias("m"), F.stddev_pop("avg_rating").alias("s")), "genre-moments")
    return means.join(moments, "feature").select("user_id", "feature", _zscore(F.col("avg_rating"), F.col("m"), F.col("s")).alias("value"))


def movie_rating_zscore(movie_stats: DataFrame) -> DataFrame:
    """Standardises movie means over every rated movie id, each weighted equally."""
    m, s = movie_stats.agg(F.avg("avg_rating"), F.stddev_pop("avg_rating")).first()
    return movie_stats.select("movie_id", _zscore(F.col("avg_rating"), F.lit(m), F.lit(s)).alias("avg_rating_z"))


# ------------------------------------------------------------ top-genre slots


def ranked_supported_genres(stats: DataFrame, supported: DataFrame, slots: int = 3) -> DataFrame:
    """(user_id, top) where top is the user's first ``slots`` supported labels.

    Labels rank by the user's count (0 when none), descending, then by label. The
    ranking sorts a per-user array whose length is the supported vocabulary.
    """
    per_user = stats.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "count"))).alias("m"))
    ranked = F.array_sort(
        F.transform(
            "labels",
            lambda g: F.struct(
                (-F.coalesce(F.try_element_at(F.col("m"), g), F.lit(0)).cast("bigint")).alias("neg"),
                g.alias("genre"),
            ),
        )
    )
    return with_labels(per_user, supported).select("user_id", F.slice(ranked, 1, slots).alias("top"))


def user_top_genres(stats: DataFrame, supported: DataFrame, slots: int = 3) -> DataFrame:
    """(user_id, slot, genre) for the user's top supported labels; missing slots have no row."""
    return ranked_supported_genres(stats, supported, slots).select(
        "user_id", F.posexplode("top").alias("p", "g")
    ).select("user_id", (F.col("p") + 1).cast("int").alias("slot"), F.col("g.genre").alias("genre"))


def top_genre_one_hot(stats: DataFrame, supported: DataFrame, slots: int = 3) -> DataFrame:
    """'top_genre_<slot>_<label>' per user and slot, or 'top_genre_<slot>_unknown' for an empty slot."""
    ranked = ranked_supported_genres(stats, supported, slots)
    slot = F.explode(F.sequence(F.lit(1), F.lit(slots))).alias("slot")
    return ranked.select("user_id", "top", slot).select(
        "user_id",
        F.concat(
            F.lit("top_genre_"),
            F.col("slot").cast("string"),
            F.lit("_"),
            F.coalesce(F.try_element_at(F.col("top"), F.col("slot")).getField("genre"), F.lit("unknown")),
        ).alias("feature"),
        F.lit(1.0).alias("value"),
    )


# ------------------------------------------------------------- item transforms


def genre_multi_hot(current: DataFrame, supported: DataFrame) -> DataFrame:
    """'genre_<label>' = 1.0 for every supported label a catalogue movie carries."""
    labels = current.select("movie_id", F.explode(parse.split_labels(F.col("genres"))).alias("genre"))
    return labels.join(supported, "genre", "left_semi").select(
        "movie_id", F.concat(F.lit("genre_"), F.col("genre")).alias("feature"), F.lit(1.0).alias("value")
    )


def movie_ages(current: DataFrame, reference_year: int = 2025) -> DataFrame:
    """Age relative to ``reference_year``; null without a year, negative for later years."""
    return current.select("movie_id", "year", (F.lit(reference_year) - F.col("year")).cast("int").alias("movie_age"))


def movie_eras(current: DataFrame, eras=parse.ERAS) -> DataFrame:
    """Era label of each catalogue movie, null outside every era."""
    return current.select("movie_id", parse.era_label(F.col("year"), eras).alias("era"))


def popularity_threshold(movie_stats: DataFrame, q: float = 0.9, approximate: bool = False):
    """The q-quantile of ln(1 + num_ratings) over rated ids, as a Spark expression.

    ln(1 + n) is increasing in n, so the exact quantile is found on the integer
    counts and interpolated with Spark's own log1p, which keeps
    the comparison with each movie's value exact.
    """
    if approximate:
        t = movie_stats.agg(F.percentile_approx(F.log1p("num_ratings"), q, 10000).alias("t")).collect()[0]["t"]
        return F.lit(t)
    place = F.lit(q) * (F.col("n") - 1)
    counts = movie_stats.groupBy(F.lit(0).alias("g"), F.col("num_ratings").alias("k")).agg(F.count(F.lit(1)).alias("size"))
    found = keys_of_counts(counts, F.array(F.floor(place), F.ceil(place))).first()
    if found is None:
        return F.lit(0.0)
    keys, pos = found["keys"], q * (found["n"] - 1)
    lo = F.log1p(F.lit(keys[math.floor(pos)]).cast("double"))
    hi = F.log1p(F.lit(keys[math.ceil(pos)]).cast("double"))
    frac = pos - math.floor(pos)
    return lo if frac == 0 else lo + (hi - lo) * F.lit(frac)


def popular_movies(movie_stats: DataFrame, q: float = 0.9, approximate: bool = False) -> DataFrame:
    """popular = 1 when ln(1 + num_ratings) reaches the q-quantile; ties can flag more than 1 - q."""
    threshold = popularity_threshold(movie_stats, q, approximate)
    x = F.log1p("num_ratings")
    return movie_stats.select(
        "movie_id", x.alias("log_num_ratings"), F.when(x >= threshold, 1).otherwise(0).alias("popular")
    )


def minmax_scale(indexed_items: DataFrame) -> DataFrame:
    """Scales avg_rating and num_ratings to [0, 1] over all indexed movie ids (0 for a constant feature).

    ``indexed_items`` has movie_id, avg_rating and num_ratings, already zero-filled
    for ids outside the catalogue.
    """
    r = indexed_items.agg(
        *[F.min(c).alias(f"lo_{c}") for c in ("avg_rating", "num_ratings")],
        *[F.max(c).alias(f"hi_{c}") for c in ("avg_rating", "num_ratings")],
    ).collect()[0]
    cells = []
    for c in ("avg_rating", "num_ratings"):
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        value = F.lit(0.0) if lo is None or hi == lo else (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
        cells.append(F.struct(F.lit(c).alias("feature"), value.cast("double").alias("value")))
    return indexed_items.select("movie_id", F.inline(F.array(*cells)))


# Reference SQL for the fitted transforms, on top of the statistics CTEs.
TRANSFORM_CTES = f"""{STATS_CTES},
binned AS (
  SELECT user_id, 'num_ratings' AS column_name, round(ln(1 + num_ratings), 9) AS value FROM user_stats
  UNION ALL SELECT user_id, 'mean_rating', round(mean_rating, 9) FROM user_stats
  UNION ALL SELECT user_id, 'rating_var', round(rating_var, 9) FROM user_stats
  UNION ALL SELECT user_id, feature, round(CAST(count AS DOUBLE), 9) FROM user_genre_counts),
edges AS (
  SELECT column_name,
         list_distinct(list_transform(quantile_cont(value, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), lambda e: round(e, 10))) AS e
  FROM binned GROUP BY column_name),
quantile_bins AS (
  SELECT b.user_id, b.column_name, CAST(greatest(0, len(list_filter(e.e, lambda x: x < b.value)) - 1) AS INTEGER) AS bin
  FROM binned b JOIN edges e ON b.column_name = e.column_name WHERE len(e.e) > 1),
bin_one_hot AS (
  SELECT user_id, 'bin_' || column_name || '_' || CAST(bin AS VARCHAR) AS feature, CAST(1.0 AS DOUBLE) AS value FROM quantile_bins),
genre_z AS (
  SELECT user_id, feature, CASE WHEN s = 0 THEN CAST(0.0 AS DOUBLE) ELSE (avg_rating - m) / s END AS value
  FROM (SELECT *, avg(avg_rating) OVER (PARTITION BY feature) AS m, stddev_pop(avg_rating) OVER (PARTITION BY feature) AS s
        FROM user_genre_means)),
top_ranked AS (
  SELECT u.user_id, g.genre,
         row_number() OVER (PARTITION BY u.user_id ORDER BY coalesce(s.count, 0) DESC, g.genre) AS slot
  FROM (SELECT DISTINCT user_id FROM ugs) u CROSS JOIN user_support g
  LEFT JOIN ugs s ON s.user_id = u.user_id AND s.genre = g.genre),
user_top_genres AS (SELECT user_id, CAST(slot AS INTEGER) AS slot, genre FROM top_ranked WHERE slot <= 3),
top_genre_one_hot AS (
  SELECT u.user_id, 'top_genre_' || CAST(k.slot AS VARCHAR) || '_' || coalesce(t.genre, 'unknown') AS feature,
         CAST(1.0 AS DOUBLE) AS value
  FROM (SELECT DISTINCT user_id FROM ugs) u CROSS JOIN (SELECT unnest([1, 2, 3]) AS slot) k
  LEFT JOIN user_top_genres t ON t.user_id = u.user_id AND t.slot = k.slot),
genre_multi_hot AS (
  SELECT DISTINCT c.movie_id, 'genre_' || g.genre AS feature, CAST(1.0 AS DOUBLE) AS value
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM current_movies) c
  JOIN movie_support g ON c.genre = g.genre),
movie_z AS (
  SELECT movie_id, CASE WHEN s = 0 THEN CAST(0.0 AS DOUBLE) ELSE (avg_rating - m) / s END AS avg_rating_z
  FROM (SELECT *, avg(avg_rating) OVER () AS m, stddev_pop(avg_rating) OVER () AS s FROM movie_stats)),
popular AS (
  SELECT movie_id, ln(1 + num_ratings) AS log_num_ratings,
         CASE WHEN ln(1 + num_ratings) >= (SELECT quantile_cont(ln(1 + num_ratings), 0.9) FROM movie_stats) THEN 1 ELSE 0 END AS popular
  FROM movie_stats),
indexed_raw AS (
  SELECT i.movie_id,
         CASE WHEN c.movie_id IS NOT NULL THEN z.avg_rating_z ELSE 0.0 END AS avg_rating,
         CASE WHEN c.movie_id IS NOT NULL THEN p.log_num_ratings ELSE 0.0 END AS num_ratings
  FROM (SELECT DISTINCT movie_id FROM ratings) i
  LEFT JOIN current_movies c ON c.movie_id = i.movie_id
  LEFT JOIN movie_z z ON z.movie_id = i.movie_id
  LEFT JOIN popular p ON p.movie_id = i.movie_id),
minmax_scale AS (
  SELECT movie_id, 'avg_rating' AS feature,
         CASE WHEN max(avg_rating) OVER () = min(avg_rating) OVER () THEN CAST(0.0 AS DOUBLE)
              ELSE (avg_rating - min(avg_rating) OVER ()) / (max(avg_rating) OVER () - min(avg_rating) OVER ()) END AS value
  FROM indexed_raw
  UNION ALL
  SELECT movie_id, 'num_ratings' AS feature,
         CASE WHEN max(num_ratings) OVER () = min(num_ratings) OVER () THEN CAST(0.0 AS DOUBLE)
              ELSE (num_ratings - min(num_ratings) OVER ()) / (max(num_ratings) OVER () - min(num_ratings) OVER ()) END AS value
  FROM indexed_raw)"""

QUANTILE_BINS_SQL = f"WITH {TRANSFORM_CTES} SELECT user_id, column_name, bin FROM quantile_bins"
BIN_ONE_HOT_SQL = f"WITH {TRANSFORM_CTES} SELECT user_id, feature, value FROM bin_one_hot"
USER_GENRE_ZSCORE_SQL = f"WITH {TRANSFORM_CTES} SELECT user_id, feature, value FROM genre_z"
USER_TOP_GENRES_SQL = f"WITH {TRANSFORM_CTES} SELECT user_id, slot, genre FROM user_top_genres"
TOP_GENRE_ONE_HOT_SQL = f"WITH {TRANSFORM_CTES} SELECT user_id, feature, value FROM top_genre_one_hot"
GENRE_MULTI_HOT_SQL = f"WITH {TRANSFORM_CTES} SELECT movie_id, feature, value FROM genre_multi_hot"
MOVIE_RATING_ZSCORE_SQL = f"WITH {TRANSFORM_CTES} SELECT movie_id, avg_rating_z FROM movie_z"
POPULAR_MOVIES_SQL = f"WITH {TRANSFORM_CTES} SELECT movie_id, log_num_ratings, popular FROM popular"
MINMAX_SCALE_SQL = f"WITH {TRANSFORM_CTES} SELECT movie_id, feature, value FROM minmax_scale"
MOVIE_AGES_SQL = f"WITH {CATALOG_CTES} SELECT movie_id, year, CAST(2025 - year AS INTEGER) AS movie_age FROM current_movies"
MOVIE_ERAS_SQL = f"WITH {CATALOG_CTES} SELECT movie_id, {parse.ERA_SQL} AS era FROM current_movies"
