"""Structured Streaming over the ratings feed.

The feed is a folder of Parquet files in the ``rating_rows`` layout, read in the
order the files arrive. Every query:

* drops redelivered lines with streaming deduplication on ``line_no``. Every line number
  seen is remembered, without a lateness cutoff, so the state is kept in RocksDB on the
  executors' disks rather than in their memory;
* keeps its progress and state in a checkpoint folder, so a stop at any point
  followed by a restart neither loses nor repeats rows;
* writes each micro-batch as a numbered version, of which one complete copy counts, so
  a micro-batch replayed after a failure adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.ratings import classify_lines, clean_layout
from cinerank.sources.storage import add_version, read_all_versions, read_latest
from cinerank.sources.tables import RATING_ROWS_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

INGESTED = {
    "ratings": "line_no long, review_id string, user_id string, movie_id string, rating double, arrived_at timestamp",
    "quarantine": "source string, line_no long, reason string",
}
STATISTICS = {
    "movie_id": "movie_id string, avg_rating double, num_ratings long",
    "user_id": "user_id string, num_ratings long, mean_rating double, rating_var double",
}


def rating_feed(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over a folder of feed files, or over one file given as a glob pattern."""
    reader = spark.readStream.schema(RATING_ROWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path)


def distinct_feed_lines(feed: DataFrame) -> DataFrame:
    """Classified feed lines, each line number once across all micro-batches."""
    return classify_lines(feed.dropDuplicates(["line_no"]), "arrived_at")


def _run(query_builder, checkpoint: str, available_now: bool, spark: SparkSession):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        query.awaitTermination()
    return query


def ingest_ratings(feed: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Appends accepted lines to ``<output_dir>/ratings`` and rejected lines to ``<output_dir>/quarantine``."""
    lines = distinct_feed_lines(feed)
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejected = batch.where(F.col("reason").isNotNull()).select(F.lit("ratings").alias("source"), "line_no", "reason")
        add_version(clean_layout(batch, "arrived_at"), f"{out}/ratings", batch_id)
        add_version(rejected, f"{out}/quarantine", batch_id)
        batch.unpersist()

    return _run(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now, feed.sparkSession)


def read_ingested(spark: SparkSession, output_dir: str, part: str = "ratings") -> DataFrame:
    """The rows appended so far to one output of :func:`ingest_ratings` ('ratings' or 'quarantine')."""
    return read_all_versions(spark, f"{output_dir.rstrip('/')}/{part}", INGESTED[part])


def _stats_stream(feed: DataFrame, key: str, aggregates: list) -> DataFrame:
    accepted = clean_layout(distinct_feed_lines(feed))
    return accepted.groupBy(key).agg(*aggregates)


def _keep_current(stats: DataFrame, key: str, output_dir: str, checkpoint: str, available_now: bool):
    """Merges the statistics that each micro-batch changed into the current table, as its next version."""
    out = output_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        current = read_latest(batch.sparkSession, out, STATISTICS[key], before=batch_id)
        add_version(current.join(changed, key, "left_anti").unionByName(changed), out, batch_id)
        changed.unpersist()

    return _run(stats.writeStream.outputMode("update").foreachBatch(merge), checkpoint, available_now, stats.sparkSession)


def current_statistics(spark: SparkSession, output_dir: str, key: str) -> DataFrame:
    """The current statistics table, one row per key ('movie_id' or 'user_id')."""
    return read_latest(spark, output_dir.rstrip("/"), STATISTICS[key])


def movie_aggregates() -> list:
    return [F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("num_ratings")]


def user_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.coalesce(F.var_samp("rating"), F.lit(0.0)).alias("rating_var"),
    ]


def stream_movie_stats(feed: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Keeps per-movie rating count and mean current as the feed streams in."""
    return _keep_current(_stats_stream(feed, "movie_id", movie_aggregates()), "movie_id", output_dir, checkpoint, available_now)


def stream_user_stats(feed: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Keeps per-user rating count, mean and sample variance current as the feed streams in."""
    return _keep_current(_stats_stream(feed, "user_id", user_aggregates()), "user_id", output_dir, checkpoint, available_now)
