"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each statement reads views named movie_rows, rating_rows, viewers and
ranker_weights. The statements live beside the code of each query; this module
only gathers them by query name.
"""
from cinerank.operators import diagnostics
from cinerank.operators import features
from cinerank.operators import indexing
from cinerank.operators import joins
from cinerank.operators import reports
from cinerank.operators import stats
from cinerank.operators import transforms
from cinerank.sources import catalog
from cinerank.sources import quarantine
from cinerank.sources import ratings
from cinerank.sources import viewers

ORACLE_SQL: dict[str, str] = {
    "feature_density": diagnostics.FEATURE_DENSITY_SQL,
    "feature_preview": diagnostics.FEATURE_PREVIEW_SQL,
    "distinct_feature_rows": diagnostics.DISTINCT_FEATURE_ROWS_SQL,
    "feature_column_stats": diagnostics.FEATURE_COLUMN_STATS_SQL,
    "feature_column_sums": diagnostics.FEATURE_COLUMN_SUMS_SQL,
    "feature_correlation": diagnostics.FEATURE_CORRELATION_SQL,
    "user_features": features.USER_FEATURES_SQL,
    "item_features": features.ITEM_FEATURES_SQL,
    "feature_vocabulary": features.FEATURE_VOCABULARY_SQL,
    "feature_matrices": features.FEATURE_MATRICES_SQL,
    "id_index": indexing.ID_INDEX_SQL,
    "interactions": indexing.INTERACTIONS_SQL,
    "first_valid_rows": indexing.FIRST_VALID_ROWS_SQL,
    "ratings_with_movies": joins.RATINGS_WITH_MOVIES_SQL,
    "ratings_with_users": joins.RATINGS_WITH_USERS_SQL,
    "rating_genres": joins.RATING_GENRES_SQL,
    "ratings_in_top_genres": joins.RATINGS_IN_TOP_GENRES_SQL,
    "catalog_with_stats": joins.CATALOG_WITH_STATS_SQL,
    "dataset_profile": reports.DATASET_PROFILE_SQL,
    "rating_distribution": reports.RATING_DISTRIBUTION_SQL,
    "top_titles": reports.TOP_TITLES_SQL,
    "top_genres": reports.TOP_GENRES_SQL,
    "top_genre_ratings": reports.TOP_GENRE_RATINGS_SQL,
    "rating_by_year": reports.RATING_BY_YEAR_SQL,
    "duplicate_ratings": reports.DUPLICATE_RATINGS_SQL,
    "eda_report": reports.EDA_REPORT_SQL,
    "rating_time_profile": reports.RATING_TIME_PROFILE_SQL,
    "user_stats": stats.USER_STATS_SQL,
    "user_genre_stats": stats.USER_GENRE_STATS_SQL,
    "user_genre_counts": stats.USER_GENRE_COUNTS_SQL,
    "user_genre_means": stats.USER_GENRE_MEANS_SQL,
    "genre_user_support": stats.GENRE_USER_SUPPORT_SQL,
    "genre_movie_support": stats.GENRE_MOVIE_SUPPORT_SQL,
    "movie_stats": stats.MOVIE_STATS_SQL,
    "quantile_bins": transforms.QUANTILE_BINS_SQL,
    "bin_one_hot": transforms.BIN_ONE_HOT_SQL,
    "user_genre_zscore": transforms.USER_GENRE_ZSCORE_SQL,
    "user_top_genres": transforms.USER_TOP_GENRES_SQL,
    "top_genre_one_hot": transforms.TOP_GENRE_ONE_HOT_SQL,
    "genre_multi_hot": transforms.GENRE_MULTI_HOT_SQL,
    "movie_rating_zscore": transforms.MOVIE_RATING_ZSCORE_SQL,
    "popular_movies": transforms.POPULAR_MOVIES_SQL,
    "minmax_scale": transforms.MINMAX_SCALE_SQL,
    "movie_ages": transforms.MOVIE_AGES_SQL,
    "movie_eras": transforms.MOVIE_ERAS_SQL,
    "load_catalog": catalog.LOAD_CATALOG_SQL,
    "catalog_current": catalog.CATALOG_CURRENT_SQL,
    "rejected_rows": quarantine.REJECTED_ROWS_SQL,
    "load_ratings": ratings.LOAD_RATINGS_SQL,
    "latest_ratings": ratings.LATEST_RATINGS_SQL,
    "load_viewers": viewers.LOAD_VIEWERS_SQL,
}
