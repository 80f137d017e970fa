"""User and item feature tables, their vocabulary, and the aligned sparse matrices.

Features stay in long form (entity, feature, value) with only non-zero cells, so the
schema is fixed, every fitted statistic is one aggregate over all feature columns,
and the width of the data never depends on the labels present.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions import parse
from cinerank.operators import transforms
from cinerank.operators.indexing import INDEX_ONLY_CTES, index_of
from cinerank.operators.ordering import add_positions
from cinerank.operators.transforms import TRANSFORM_CTES

ITEM_NUMERIC = ("avg_rating", "num_ratings")


@dataclass
class UserFeatureSet:
    """The user features and what they are made of."""

    features: DataFrame  # user_id, feature, value (non-zero cells)
    bins: DataFrame  # user_id, column_name, bin
    top: DataFrame  # user_id, slot, genre


@dataclass
class SeenFeatures:
    """Which features the users have, for the vocabulary."""

    bins: DataFrame  # column_name, bin: every bin that holds a user
    top: DataFrame  # slot, genre: every label in a user's top slot
    labels: DataFrame  # genre: every label of user_genre_stats


@dataclass
class ItemFeatureSet:
    features: DataFrame  # movie_id, feature, value (null for unrated statistics)
    supported: DataFrame  # genre: labels on enough catalogue movies
    eras: tuple


def user_features(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(user_id, feature, value): bins, standardised genre means, top-genre slots and a bias of every user.

    Users are every user with an accepted rating; a user whose ratings are all
    uncatalogued has only bins and the bias. ``cells`` are the packed cells by user.
    """
    names = vocabulary.where("side = 'user'").select("feature_idx", "feature")
    return cells.select("user_id", F.inline(F.arrays_zip(F.col("f").alias("feature_idx"), F.col("v").alias("value")))).join(
        F.broadcast(names), "feature_idx").select("user_id", "feature", "value")


def item_raw_statistics(movie_stats: DataFrame, approximate: bool = False) -> DataFrame:
    """(movie_id, avg_rating, num_ratings, popular) for every rated id: z-scored mean, ln(1 + count), flag."""
    z = transforms.movie_rating_zscore(movie_stats)
    pop = transforms.popular_movies(movie_stats, approximate=approximate)
    return z.join(pop, "movie_id").select(
        "movie_id",
        F.col("avg_rating_z").alias("avg_rating"),
        F.col("log_num_ratings").alias("num_ratings"),
        F.col("popular").cast("double").alias("popular"),
    )


def assemble_item_features(current: DataFrame, raw: DataFrame, supported: DataFrame, eras=parse.ERAS) -> ItemFeatureSet:
    """Standardised mean, log count, popularity, supported genres, era and a bias per catalogue movie.

    Unrated movies keep their three statistics as null cells; other zero cells are
    left out. Rated ids missing from the catalogue get no rows here.
    """
    numeric = current.select("movie_id").join(raw, "movie_id", "left").select(
        "movie_id",
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in ("avg_rating", "num_ratings", "popular")]
            )
        ),
    ).where(F.col("value").isNull() | (F.col("value") != 0))
    genre_cells = transforms.genre_multi_hot(current, supported)
    era_cells = (
        transforms.movie_eras(current, eras)
        .where(F.col("era").isNotNull())
        .select("movie_id", F.concat(F.lit("year_bin_"), F.col("era")).alias("feature"), F.lit(1.0).alias("value"))
    )
    bias = current.select("movie_id", F.lit("item_bias").alias("feature"), F.lit(1.0).alias("value"))
    features = numeric.unionByName(genre_cells).unionByName(era_cells).unionByName(bias)
    return ItemFeatureSet(features, supported, eras)


def feature_vocabulary(spark: SparkSession, users: SeenFeatures, items: ItemFeatureSet) -> DataFrame:
    """Ordered feature columns of both matrices (side, feature, feature_idx).

    Each name has a place (block, label, number): blocks of columns follow one another,
    labels within a block are in code-point order. A name that two labels share counts once.
    """

    def names(source: DataFrame, side: str, block, feature, label="", number=0) -> DataFrame:
        as_column = lambda x, kind: (F.lit(x) if isinstance(x, (int, str)) else x).cast(kind)
        place = F.struct(as_column(block, "int"), as_column(label, "string"), as_column(number, "int"))
        return source.select(F.lit(side).alias("side"), as_column(feature, "string").alias("feature"), place.alias("place"))

    def fixed(side: str, features: dict[int, str]) -> DataFrame:
        rows = spark.createDataFrame(list(features.items()), "block int, name string")
        return names(rows, side, F.col("block"), F.col("name"))

    genre = F.col("genre")
    counted = users.labels.groupBy(F.concat(F.lit("count_"), parse.underscore_spaces(genre)).alias("column_name")).agg(F.min("genre").alias("genre"))
    bins = users.bins.select("column_name", "bin").distinct().join(counted, "column_name", "left")
    statistic = F.array_position(F.array(*map(F.lit, transforms.STAT_COLUMNS)), F.col("column_name"))
    slots = users.top.select("slot", "genre").distinct()
    eras = {20 + i: f"year_bin_{label}" for i, (label, _, _) in enumerate(items.eras)}
    parts = [
        names(bins, "user", F.when(statistic > 0, statistic).otherwise(4), F.concat_ws("_", F.lit("bin"), "column_name", "bin"),
              F.coalesce(genre, F.lit("")), F.col("bin")),
        names(users.labels, "user", 5, F.concat(F.lit("avg_rating_"), parse.underscore_spaces(genre)), genre),
        names(slots, "user", 4 + 2 * F.col("slot"), F.concat_ws("_", F.lit("top_genre"), "slot", "genre"), genre),
        fixed("user", {7: "top_genre_1_unknown", 9: "top_genre_2_unknown", 11: "top_genre_3_unknown", 12: "user_bias"}),
        names(items.supported, "item", 10, F.concat(F.lit("genre_"), genre), genre),
        fixed("item", dict(enumerate((*ITEM_NUMERIC, "popular"))) | eras | {20 + len(eras): "item_bias"}),
    ]
    places = reduce(DataFrame.unionByName, parts).groupBy("side", "feature").agg(F.min("place").alias("place"))
    number = F.row_number().over(Window.partitionBy("side").orderBy("place")) - 1
    return places.select("side", "feature", number.cast("int").alias("feature_idx"))


def indexed_item_values(index: DataFrame, current: DataFrame, raw: DataFrame) -> DataFrame:
    """(movie_id, avg_rating, num_ratings) for every indexed movie id, 0 for ids outside the catalogue."""
    movies = index_of(index, "movie", "movie_id", "item_idx")
    catalogued = current.select("movie_id", F.lit(True).alias("in_catalogue"))
    joined = movies.join(catalogued, "movie_id", "left").join(raw, "movie_id", "left")
    return joined.select(
        "movie_id",
        *[
            F.when(F.col("in_catalogue"), F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)).alias(c)
            for c in ITEM_NUMERIC
        ],
    )


def packed_matrices(index: DataFrame, vocabulary: DataFrame, user_cells: DataFrame, item_features: DataFrame, scaled_items: DataFrame) -> DataFrame:
    """(side, row_idx, f, v): the non-zero float cells of both aligned matrices, one row per indexed user or movie.

    Users: ``user_cells`` at the user's index. Items: every indexed
    movie id; catalogued ids take their item cells (nulls as 0), uncatalogued ids
    none, and avg_rating and num_ratings come from ``scaled_items`` (min-max over
    all indexed ids). Catalogued but unrated movies have no row.
    """
    users = user_cells.join(index_of(index, "user", "user_id", "row_idx"), "user_id").select(
        F.lit("user").alias("side"), "row_idx", "f", F.col("v").cast("array<float>").alias("v"))
    item_rows = item_features.where(~F.col("feature").isin(list(ITEM_NUMERIC))).unionByName(
        scaled_items.select("movie_id", "feature", "value")
    )
    columns = vocabulary.where("side = 'item'").select("feature", "feature_idx")
    item_cells = item_rows.join(columns, "feature").join(index_of(index, "movie", "movie_id", "row_idx"), "movie_id").select(
        F.lit("item").alias("side"),
        "row_idx",
        "feature_idx",
        F.coalesce(F.col("value"), F.lit(0.0)).cast("float").alias("value"),
    )
    return users.unionByName(packed_cells(item_cells.where(F.col("value") != 0)))


def feature_cells(matrices: DataFrame) -> DataFrame:
    """(side, row_idx, feature_idx, value): one row per non-zero cell of the packed matrices; single cells stay as they are."""
    if "f" not in matrices.columns:
        return matrices
    return matrices.select("side", "row_idx", F.inline(F.arrays_zip(F.col("f").alias("feature_idx"), F.col("v").alias("value")))).where("value != 0")


def packed_cells(matrices: DataFrame) -> DataFrame:
    """(side, row_idx, f, v): the features of each matrix row, in their order, and their values; packed rows stay as they are."""
    if "f" in matrices.columns:
        return matrices
    packed = matrices.groupBy("side", "row_idx").agg(F.array_sort(F.collect_list(F.struct("feature_idx", "value"))).alias("cells"))
    return packed.select("side", "row_idx", F.col("cells.feature_idx").alias("f"), F.col("cells.value").alias("v"))


def unrated_items(current: DataFrame, index: DataFrame) -> DataFrame:
    """(kind, id, idx) of the catalogued movies that no rating names, numbered from 0 in order of their ids' hashes."""
    rated = index_of(index, "movie", "movie_id", "idx")
    keyed = current.join(rated, "movie_id", "left_anti").select("movie_id", F.xxhash64("movie_id").alias("key"))
    return add_positions(keyed, "key", "idx").select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "idx")


def unrated_item_cells(unrated: DataFrame, item_features: DataFrame, indexed_values: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Feature cells, as in :func:`feature_matrices`, of unrated movies.

    Their mean rating and number of ratings count as 0 and are scaled with the range of
    the indexed movies, so they may be negative.
    """
    limits = indexed_values.agg(*[f(c) for c in ITEM_NUMERIC for f in (F.min, F.max)]).first()
    scaled = {c: -low / (high - low) if low is not None and high > low else 0.0
              for c, low, high in zip(ITEM_NUMERIC, limits[::2], limits[1::2])}
    numeric = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(v).alias("value")) for c, v in scaled.items()]))
    movies = index_of(unrated, "movie", "movie_id", "row_idx")
    others = item_features.where(~F.col("feature").isin(list(ITEM_NUMERIC))).join(movies, "movie_id").select("row_idx", "feature", "value")
    cells = others.unionByName(movies.select("row_idx", numeric)).where("value != 0")
    return cells.join(vocabulary.where("side = 'item'"), "feature").select("side", "row_idx", "feature_idx", F.col("value").cast("float").alias("value"))


# Reference SQL: feature tables, vocabulary and matrices.
FEATURE_CTES = f"""{TRANSFORM_CTES}, {INDEX_ONLY_CTES},
user_features AS (
  SELECT * FROM (
    SELECT user_id, feature, value FROM bin_one_hot
    UNION ALL SELECT user_id, feature, value FROM genre_z
    UNION ALL SELECT user_id, feature, value FROM top_genre_one_hot
    UNION ALL SELECT user_id, 'user_bias', CAST(1.0 AS DOUBLE) FROM user_stats) WHERE value <> 0),
item_numeric AS (
  SELECT c.movie_id, z.avg_rating_z AS avg_rating, p.log_num_ratings AS num_ratings, CAST(p.popular AS DOUBLE) AS popular
  FROM current_movies c LEFT JOIN movie_z z ON z.movie_id = c.movie_id LEFT JOIN popular p ON p.movie_id = c.movie_id),
item_features AS (
  SELECT * FROM (
    SELECT movie_id, 'avg_rating' AS feature, avg_rating AS value FROM item_numeric
    UNION ALL SELECT movie_id, 'num_ratings', num_ratings FROM item_numeric
    UNION ALL SELECT movie_id, 'popular', popular FROM item_numeric) WHERE value IS NULL OR value <> 0
  UNION ALL SELECT movie_id, feature, value FROM genre_multi_hot
  UNION ALL SELECT movie_id, 'year_bin_' || era, CAST(1.0 AS DOUBLE)
    FROM (SELECT movie_id, {parse.ERA_SQL} AS era FROM current_movies) WHERE era IS NOT NULL
  UNION ALL SELECT movie_id, 'item_bias', CAST(1.0 AS DOUBLE) FROM current_movies),
user_vocab AS (
  SELECT DISTINCT 'bin_' || b.column_name || '_' || CAST(b.bin AS VARCHAR) AS feature,
         CASE b.column_name WHEN 'num_ratings' THEN 0 WHEN 'mean_rating' THEN 1 WHEN 'rating_var' THEN 2 ELSE 3 END AS grp,
         0 AS last, coalesce(l.genre, '') AS label, b.bin AS sub
  FROM quantile_bins b LEFT JOIN (SELECT DISTINCT genre, feature FROM user_genre_counts) l ON l.feature = b.column_name
  UNION ALL SELECT 'avg_rating_' || replace(genre, ' ', '_'), 4, 0, genre, 0 FROM labels
  UNION ALL SELECT DISTINCT 'top_genre_' || CAST(slot AS VARCHAR) || '_' || genre, 4 + slot, 0, genre, 0 FROM user_top_genres
  UNION ALL SELECT 'top_genre_' || CAST(s AS VARCHAR) || '_unknown', 4 + s, 1, '', 0 FROM (SELECT unnest([1, 2, 3]) AS s)
  UNION ALL SELECT 'user_bias', 8, 0, '', 0),
item_vocab AS (
  SELECT 'avg_rating' AS feature, 0 AS grp, '' AS label, 0 AS sub
  UNION ALL SELECT 'num_ratings', 1, '', 0
  UNION ALL SELECT 'popular', 2, '', 0
  UNION ALL SELECT 'genre_' || genre, 3, genre, 0 FROM movie_support
  UNION ALL SELECT 'year_bin_<1980', 4, '', 0 UNION ALL SELECT 'year_bin_1980-1989', 4, '', 1
  UNION ALL SELECT 'year_bin_1990-1999', 4, '', 2 UNION ALL SELECT 'year_bin_2000-2009', 4, '', 3
  UNION ALL SELECT 'year_bin_2010-2019', 4, '', 4 UNION ALL SELECT 'year_bin_>=2020', 4, '', 5
  UNION ALL SELECT 'item_bias', 5, '', 0),
vocab AS (
  SELECT 'user' AS side, feature, CAST(row_number() OVER (ORDER BY grp, last, label, sub) - 1 AS INTEGER) AS feature_idx FROM user_vocab
  UNION ALL
  SELECT 'item' AS side, feature, CAST(row_number() OVER (ORDER BY grp, label, sub) - 1 AS INTEGER) AS feature_idx FROM item_vocab),
matrices AS (
  SELECT * FROM (
    SELECT 'user' AS side, ui.idx AS row_idx, v.feature_idx, CAST(f.value AS FLOAT) AS value
    FROM user_features f JOIN user_index ui ON f.user_id = ui.id JOIN vocab v ON v.side = 'user' AND v.feature = f.feature
    UNION ALL
    SELECT 'item', mi.idx, v.feature_idx, CAST(coalesce(f.value, 0.0) AS FLOAT)
    FROM item_features f JOIN movie_index mi ON f.movie_id = mi.id JOIN vocab v ON v.side = 'item' AND v.feature = f.feature
    WHERE f.feature NOT IN ('avg_rating', 'num_ratings')
    UNION ALL
    SELECT 'item', mi.idx, v.feature_idx, CAST(s.value AS FLOAT)
    FROM minmax_scale s JOIN movie_index mi ON s.movie_id = mi.id JOIN vocab v ON v.side = 'item' AND v.feature = s.feature)
  WHERE value <> 0),
side_rows AS (SELECT 'user' AS side, idx AS row_idx FROM user_index UNION ALL SELECT 'item', idx FROM movie_index)"""

USER_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT user_id, feature, value FROM user_features"
ITEM_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT movie_id, feature, value FROM item_features"
FEATURE_VOCABULARY_SQL = f"WITH {FEATURE_CTES} SELECT side, feature, feature_idx FROM vocab"
FEATURE_MATRICES_SQL = f"WITH {FEATURE_CTES} SELECT side, row_idx, feature_idx, value FROM matrices"
