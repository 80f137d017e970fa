"""Streaming jobs over the ratings feed of a base directory, run until the feed is consumed.

The feed table may be one file or a folder of part files. Each job keeps its output and its
checkpoint below ``work_dir``; called again with the same folder it goes on where it
stopped. Without one it starts afresh under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.storage import shared_path
from cinerank.streaming import feed


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    # A pattern, unlike a plain path, may match a single file as well as a folder.
    return feed.rating_feed(spark, f"{base_dir.rstrip('/')}/rating_rows.parque[t]")


def ratings_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingests the feed as a stream; returns the appended clean rows with their arrival times."""
    work = work_dir or shared_path(spark, "ratings-ingest")
    feed.ingest_ratings(_feed(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return feed.read_ingested(spark, f"{work}/out", "ratings")


def streaming_movie_stats(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-movie statistics kept current over the streamed feed; returns the table once consumed."""
    work = work_dir or shared_path(spark, "movie-stats")
    feed.stream_movie_stats(_feed(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return feed.current_statistics(spark, f"{work}/out", "movie_id")


def streaming_user_stats(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-user statistics kept current over the streamed feed; returns the table once consumed."""
    work = work_dir or shared_path(spark, "user-stats")
    feed.stream_user_stats(_feed(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    return feed.current_statistics(spark, f"{work}/out", "user_id")
