"""The optional user profiles, conformed to the fixed five-column users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.tables import VIEWERS_SCHEMA

USER_COLUMNS = [f.name for f in VIEWERS_SCHEMA.fields]


def load_viewers(spark: SparkSession, viewers: DataFrame | None = None) -> DataFrame:
    """Profiles as given (no trimming, folding or deduplication); missing attributes are null.

    Without profiles the result is an empty table with the same five columns.
    """
    empty = spark.createDataFrame([], VIEWERS_SCHEMA)
    if viewers is None:
        return empty
    conformed = empty.unionByName(viewers, allowMissingColumns=True)
    return conformed.select(*[conformed[c].cast(f.dataType).alias(c) for c, f in zip(USER_COLUMNS, VIEWERS_SCHEMA.fields)])


# Reference SQL: profiles as given.
LOAD_VIEWERS_SQL = "SELECT user_id, age, gender, occupation, zip_code FROM viewers"
