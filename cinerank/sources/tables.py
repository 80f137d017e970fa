"""Readers for the raw input tables, each with a fixed schema.

A base directory holds one Parquet table per input: ``movie_rows``, ``rating_rows``,
``viewers`` and ``ranker_weights``. Reading with an explicit schema skips schema
inference and keeps column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerank.sources.storage import path_exists

MOVIE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("extra_fields", T.StringType()),
    ]
)

RATING_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("rated_at", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

VIEWERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "movie_rows": MOVIE_ROWS_SCHEMA,
    "rating_rows": RATING_ROWS_SCHEMA,
    "viewers": VIEWERS_SCHEMA,
    "ranker_weights": MODEL_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether ``base_dir`` holds an optional input table."""
    return path_exists(spark, table_path(base_dir, name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one input table from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_movie_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_rows")


def read_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_rows")


def read_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "viewers")


def read_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ranker_weights")
