"""Shared intermediate tables of one ratings workload.

A :class:`Workload` reads the input tables from a base directory once and builds
each derived table on first use. Tables reused by several downstream steps are
persisted (memory and disk), so one job does not recompute the feed's validation
or the catalogue join for every consumer; a lost executor only costs recomputing
the lost blocks from lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import features, indexing, joins, scoring, stats, transforms, user_rows
from cinerank.sources import catalog, ratings, tables, viewers
from cinerank.sources.storage import stored


class Workload:
    """Lazily built tables over the inputs in ``base_dir``.

    ``ratings_filter`` optionally restricts the clean ratings (for example to the
    training part of a split); everything derived from ratings then uses it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, ratings_override: DataFrame | None = None,
                 min_genre_users: int = 50, min_genre_movies: int = 20, approximate: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self._ratings_override = ratings_override
        self.min_genre_users = min_genre_users
        self.min_genre_movies = min_genre_movies
        self.approximate = approximate

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    # ------------------------------------------------------------ inputs
    @cached_property
    def movie_rows(self) -> DataFrame:
        return tables.read_movie_rows(self.spark, self.base_dir)

    @cached_property
    def rating_rows(self) -> DataFrame:
        return tables.read_rating_rows(self.spark, self.base_dir)

    @cached_property
    def viewer_rows(self) -> DataFrame:
        return tables.read_viewers(self.spark, self.base_dir)

    @cached_property
    def model(self) -> DataFrame:
        return tables.read_model(self.spark, self.base_dir)

    # ------------------------------------------------------- clean tables
    @cached_property
    def ratings(self) -> DataFrame:
        if self._ratings_override is not None:
            return self._ratings_override
        lines = stored(ratings.load_ratings(self.rating_rows).drop("review_id"), "clean-ratings")
        return ratings.layout(lines.withColumnRenamed("rating", "value"))

    @cached_property
    def movies(self) -> DataFrame:
        return self._keep(catalog.load_catalog(self.movie_rows))

    @cached_property
    def current(self) -> DataFrame:
        return self._keep(catalog.catalog_current(self.movie_rows))

    @cached_property
    def users(self) -> DataFrame:
        return viewers.load_viewers(self.spark, self.viewer_rows if tables.has_table(self.spark, self.base_dir, "viewers") else None)

    # ------------------------------------------------------------ joins
    @cached_property
    def genres(self) -> DataFrame:
        return joins.genre_ratings(self.ratings, self.movies)

    # ------------------------------------------------------------ stats
    @cached_property
    def user_stats(self) -> DataFrame:
        return self._keep(stats.user_stats(self.ratings))

    @cached_property
    def user_genre_stats(self) -> DataFrame:
        return self._keep(stats.user_genre_stats(self.genres))

    @cached_property
    def genre_labels(self) -> DataFrame:
        return stored(self.user_genre_stats.select("genre").distinct(), "genre-labels")

    @cached_property
    def movie_stats(self) -> DataFrame:
        return self._keep(stats.movie_stats(self.ratings))

    @cached_property
    def supported_user_genres(self) -> DataFrame:
        return stored(stats.genre_user_support(self.user_genre_stats, self.min_genre_users).select("genre"), "user-genres")

    @cached_property
    def supported_movie_genres(self) -> DataFrame:
        return stored(stats.genre_movie_support(self.current, self.min_genre_movies).select("genre"), "movie-genres")

    @cached_property
    def user_genre_counts(self) -> DataFrame:
        return stats.user_genre_counts(self.user_stats, self.user_genre_stats, self.genre_labels)

    @cached_property
    def user_genre_means(self) -> DataFrame:
        return stats.user_genre_means(self.user_genre_stats, self.genre_labels)

    @cached_property
    def binned_values(self) -> DataFrame:
        return self._keep(transforms.user_stat_columns(self.user_stats, self.user_genre_counts))

    # ---------------------------------------------------------- features
    @cached_property
    def label_places(self) -> DataFrame:
        return stored(user_rows.placed_labels(self.genre_labels), "label-places")

    @cached_property
    def coded_users(self) -> DataFrame:
        """Every user's rated labels, quantile bins and top genres."""
        sources = self.user_stats, self.user_genre_stats, self.label_places
        edges = transforms.approx_quantile_edges(self.binned_values) if self.approximate else transforms.exact_quantile_edges(user_rows.listed_values(*sources))
        return stored(user_rows.coded_users(user_rows.user_profiles(*sources), self.label_places, edges, self.supported_user_genres), "coded-users")

    @cached_property
    def bins(self) -> DataFrame:
        return user_rows.bins_of(self.coded_users, self.label_places)

    @cached_property
    def user_cells(self) -> DataFrame:
        moments = user_rows.genre_moments(self.user_genre_stats, self.label_places)
        return user_rows.user_cells(self.coded_users, user_rows.user_columns(self.vocabulary, self.label_places, moments))

    @cached_property
    def user_feature_set(self) -> features.UserFeatureSet:
        return features.UserFeatureSet(features.user_features(self.user_cells, self.vocabulary), self.bins, user_rows.top_of(self.coded_users, self.label_places))

    @cached_property
    def seen_features(self) -> features.SeenFeatures:
        coded, places = self.coded_users, self.label_places
        return features.SeenFeatures(user_rows.seen_bins(coded, places), user_rows.seen_top(coded, places), self.genre_labels)

    @cached_property
    def item_feature_set(self) -> features.ItemFeatureSet:
        return features.assemble_item_features(self.current, self.item_raw, self.supported_movie_genres)

    @cached_property
    def item_raw(self) -> DataFrame:
        return self._keep(features.item_raw_statistics(self.movie_stats, self.approximate))

    @cached_property
    def index(self) -> DataFrame:
        return self._keep(indexing.id_index(self.ratings))

    @cached_property
    def interactions(self) -> DataFrame:
        return self._keep(indexing.interactions(self.ratings, self.index))

    @cached_property
    def indexed_item_values(self) -> DataFrame:
        return features.indexed_item_values(self.index, self.current, self.item_raw)

    @cached_property
    def scaled_items(self) -> DataFrame:
        return transforms.minmax_scale(self.indexed_item_values)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return stored(features.feature_vocabulary(self.spark, self.seen_features, self.item_feature_set), "vocabulary")

    @cached_property
    def representations(self) -> DataFrame:
        return self._keep(scoring.representations(self.packed, self.vocabulary, self.model, self.index))

    @cached_property
    def packed(self) -> DataFrame:
        """The feature matrices with one row per user or movie."""
        return stored(features.packed_matrices(self.index, self.vocabulary, self.user_cells, self.item_feature_set.features, self.scaled_items), "feature-rows")

    @cached_property
    def matrices(self) -> DataFrame:
        return features.feature_cells(self.packed)
