"""Tables written to storage that every executor can read.

Jobs that read an intermediate result more than once write it as Parquet under the
session's checkpoint folder (``spark.checkpoint.dir``) and read it back. Unlike a
cache, such a table survives the loss of any executor.

Tables that jobs keep current are folders of numbered versions. A new version is written
beside the old ones and counts once it is complete, so readers never see half a table and
a write that failed can simply be repeated. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerank.operators.ordering import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new shared path and returns it as read back."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The complete versions of a table by number; of repeated writes of a number one is chosen."""
    if not path_exists(spark, path):
        return {}
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(where)
    names = sorted((str(f.getPath().getName()) for f in found), reverse=True)
    return {int(n.split("-")[1]): f"{path}/{n}" for n in names if n.startswith("version-") and path_exists(spark, f"{path}/{n}/_SUCCESS")}


def add_version(df: DataFrame, path: str, number: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` as a new version of the table at ``path``, partitioned ``by`` columns, and returns it as read back."""
    spark = df.sparkSession
    if number is None:
        number = max(complete_versions(spark, path), default=-1) + 1
    folder = f"{path}/version-{number:012d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_latest(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The newest complete version of a table, or an empty table; optionally the newest before a number."""
    versions = {n: p for n, p in complete_versions(spark, path).items() if before is None or n < before}
    return spark.read.schema(schema).parquet(versions[max(versions)]) if versions else spark.createDataFrame([], schema)


def read_all_versions(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all complete versions together, for tables whose versions are batches of new rows."""
    versions = complete_versions(spark, path)
    return spark.read.schema(schema).parquet(*versions.values()) if versions else spark.createDataFrame([], schema)
