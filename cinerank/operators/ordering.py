"""The session's checkpoint folder, and numbering rows without a single-task sort.

An unpartitioned window would send every row through one task. :func:`add_positions`
instead range-partitions the rows, sorts within each partition and adds the number of
rows in the partitions before. Only one count per partition reaches the driver.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    ``spark.checkpoint.dir`` (or a folder set on the context) is used as is. Only a
    local-mode session without one gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; lineage cuts are written there")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes the DataFrame to the checkpoint folder and reads it back (reliable, eager)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def add_positions(df: DataFrame, order: str, out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row in ascending order of a unique bigint column.

    Rows are range-partitioned and sorted within partitions, the result is written
    to the checkpoint folder so every pass sees the same partitions, and the
    position is the partition's offset plus the row's index inside it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(order)).sortWithinPartitions(order))
    counts = {
        r["pid"]: r["n"]
        for r in ranged.groupBy(F.spark_partition_id().alias("pid")).agg(F.count("*").alias("n")).collect()
    }
    parts = ranged.rdd.getNumPartitions()
    offsets, total = [], 0
    for p in range(parts):
        offsets.append(total)
        total += counts.get(p, 0)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    return ranged.withColumn(out, offset + local)
