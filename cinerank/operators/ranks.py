"""Keys at exact ranks of large groups, without sorting the groups.

Quantile bins, the popularity threshold, the seeded split and the first n lines all need
the key at a known rank. A sketch first cuts each group just before and after the wanted
ranks. An exact count per part then tells which part holds which rank, and only the keys
of those narrow parts are counted and put in order. The sketch decides how much is sorted,
never what is found. Of a key that most rows of a group may have, such as the zeros that fill
a sparse column, only the number is taken.

Where many rows share few keys, they are counted first (:func:`keys_of_counts`). Nothing then
looks at single rows any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.sources.storage import stored

# Evenly spaced points of the sketch, and its accuracy: a point is off by at most 1 / ACCURACY of a group.
POINTS = 500
ACCURACY = 2500


def keys_at_ranks(rows: DataFrame, ranks: Column, smallest: int | None = None) -> DataFrame:
    """(g, n, keys): the size of each group of ``rows`` (g, k) and a map from rank to key.

    ``ranks`` is an array of 0-based ranks, written in terms of the size ``n``. If no key is below
    ``smallest``, rows with that key are only counted, and neither their ranks nor groups of
    nothing else are in the result. One such row may stand for many, as its column ``size`` says.
    """
    searched = F.lit(True) if smallest is None else F.col("k") > smallest
    sketch = F.percentile_approx(F.when(searched, F.col("k")), [i / POINTS for i in range(POINTS + 1)], ACCURACY)
    size = F.col("size") if "size" in rows.columns else F.lit(1)
    sizes = rows.groupBy("g").agg(F.sum(size).alias("n"), F.sum(F.when(~searched, size).otherwise(0)).alias("skipped"), sketch.alias("points"))
    place = lambda r: F.least(F.greatest((r - F.col("skipped")) / (F.col("n") - F.col("skipped")), F.lit(0.0)), F.lit(1.0)) * POINTS
    near = F.flatten(F.transform(ranks, lambda r: F.array(F.greatest(F.floor(place(r)) - 1, F.lit(0)), F.least(F.ceil(place(r)) + 1, F.lit(POINTS)))))
    cuts = stored(sizes.where("skipped < n").select("g", "n", "skipped", F.transform(F.array_distinct(near), lambda i: F.get("points", i.cast("int"))).alias("cuts")), "rank-cuts")
    placed = rows.where(searched).join(cuts.select("g", "cuts"), "g").select("g", "k", F.size(F.filter("cuts", lambda cut: cut < F.col("k"))).alias("part"))

    # A group has at most two parts more than twice the ranks, so this window is small.
    before = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("g", "part").agg(F.count(F.lit(1)).alias("size")).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    wanted = parts.join(cuts.select("g", "n", "skipped"), "g").withColumn("before", F.col("before") + F.col("skipped")).select(
        "g", "part", "n", "before",
        F.filter(F.array_distinct(ranks), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size"))).alias("ranks"))
    wanted = stored(wanted.where(F.size("ranks") > 0), "rank-parts")

    return _found(placed.join(wanted, ["g", "part"]).groupBy("g", "part", "n", "before", "ranks", "k").agg(F.count(F.lit(1)).alias("size")))


def _found(counted: DataFrame) -> DataFrame:
    """(g, n, keys) from the counted keys of each part (g, part, n, before, ranks, k, size) that holds a wanted rank."""
    end = F.col("before") + F.sum("size").over(Window.partitionBy("g", "part").orderBy("k"))
    here = F.filter("ranks", lambda r: (r >= F.col("end") - F.col("size")) & (r < F.col("end")))
    found = counted.withColumn("end", end).select("g", "n", "k", F.explode(here).alias("rank"))
    return found.groupBy("g", "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "k"))).alias("keys"))


def keys_of_counts(counted: DataFrame, ranks: Column) -> DataFrame:
    """(g, n, keys) as in :func:`keys_at_ranks`, from the distinct keys of each group and their numbers (g, k, size).

    The keys are dealt by ranges. The sizes of the ranges tell which of them hold the wanted ranks,
    and only the keys there are put in order.
    """
    partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(counted.repartitionByRange(partitions, "g", "k").withColumn("part", F.spark_partition_id()), "counted-keys")
    group = Window.partitionBy("g")
    before = F.sum("held").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ranged.groupBy("g", "part").agg(F.sum("size").alias("held")).withColumns({"n": F.sum("held").over(group), "before": F.coalesce(before, F.lit(0))})
    here = F.filter(F.array_distinct(ranks), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("held")))
    wanted = parts.select("g", "part", "n", "before", here.alias("ranks")).where(F.size("ranks") > 0)
    return _found(ranged.join(F.broadcast(wanted), ["g", "part"]))


def key_at_rank(df: DataFrame, key: str, rank: int) -> int:
    """The key at a 0-based rank of all rows."""
    rows = df.select(F.lit(0).alias("g"), F.col(key).alias("k"))
    return keys_at_ranks(rows, F.array(F.lit(rank).cast("long"))).first()["keys"][rank]
