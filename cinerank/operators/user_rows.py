"""The feature row of every user, built from the genres the user has rated.

A user's features cover every genre label, rated or not. Only what a user has rated is stored and
shuffled; the gaps are filled in while a task computes the rows. Statistics over all users are
fitted from the listed values and the number of gaps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import parse
from cinerank.operators import transforms

TOP_SLOTS = 3
# Values that a task holds at once for the users it works on.
VALUES_AT_ONCE = 1_000_000


def placed_labels(labels: DataFrame) -> DataFrame:
    """(place, genre, column_name): the labels numbered from 0 in code-point order, and the column of their counts."""
    listed = labels.agg(F.array_sort(F.collect_set("genre")).alias("genres")).select(F.posexplode("genres").alias("place", "genre"))
    return listed.withColumn("column_name", F.concat(F.lit("count_"), parse.underscore_spaces(F.col("genre"))))


def user_profiles(user_stats: DataFrame, genre_stats: DataFrame, places: DataFrame) -> DataFrame:
    """(user_id, statistics, places, counts, means): one row per user, with the rated labels only (null if there are none)."""
    own = genre_stats.join(places, "genre").groupBy("user_id").agg(F.collect_list(F.struct("place", "count", "avg_rating")).alias("own"))
    return user_stats.join(own, "user_id", "left").select(
        "user_id", F.array(*transforms.rounded_statistics()).alias("statistics"),
        F.col("own.place").alias("places"), F.col("own.count").alias("counts"), F.col("own.avg_rating").alias("means"))


def listed_values(user_stats: DataFrame, genre_stats: DataFrame, places: DataFrame) -> DataFrame:
    """(column_name, value, size): the binned values of all users, all zeros of a count column in one row."""
    names = F.array(*map(F.lit, transforms.STAT_COLUMNS))
    statistics = user_stats.select(F.inline(F.arrays_zip(names.alias("column_name"), F.array(*transforms.rounded_statistics()).alias("value"))))
    counts = genre_stats.join(places, "genre").select("column_name", F.col("count").cast("double").alias("value"))
    rated = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("rated"))
    cells = places.groupBy("column_name").agg(F.count(F.lit(1)).alias("labels")).crossJoin(user_stats.agg(F.count(F.lit(1)).alias("users")))
    gaps = cells.join(rated, "column_name").select("column_name", F.lit(0.0).alias("value"), (F.col("labels") * F.col("users") - F.col("rated")).alias("size"))
    return statistics.unionByName(counts).withColumn("size", F.lit(1).cast("long")).unionByName(gaps.where("size > 0"))


def genre_moments(genre_stats: DataFrame, places: DataFrame) -> DataFrame:
    """(feature, m, s): mean and deviation of each label's mean ratings over all users with a rated label, gaps as 0."""
    feature = F.concat(F.lit("avg_rating_"), parse.underscore_spaces(F.col("genre"))).alias("feature")
    listed = genre_stats.groupBy(feature).agg(F.count(F.lit(1)).alias("k"), F.avg("avg_rating").alias("a"), F.var_pop("avg_rating").alias("v"))
    cells = places.groupBy(feature).agg(F.count(F.lit(1)).alias("labels")).crossJoin(genre_stats.agg(F.count_distinct("user_id").alias("users")))
    share = F.col("k") / (F.col("labels") * F.col("users"))
    return listed.join(cells, "feature").select("feature", (F.col("a") * share).alias("m"),
                                                F.sqrt(share * F.col("v") + share * (1 - share) * F.col("a") * F.col("a")).alias("s"))


def _lists(values: np.ndarray, kept: np.ndarray) -> pa.ListArray:
    """The kept values of each row of a matrix as one list."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32), values[kept])


def _filled(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """One value per user and label, 0 where the user has rated none of the label's movies."""
    out = np.zeros((len(batch), width))
    rows = np.repeat(np.arange(len(batch)), np.asarray(batch.column("places").value_lengths().fill_null(0)))
    out[rows, np.asarray(batch.column("places").flatten())] = np.asarray(batch.column(name).flatten())
    return out


def _in_steps(kernel: Callable, width: int) -> Callable:
    def run(batches):
        step = max(1, VALUES_AT_ONCE // max(1, width))
        for batch in batches:
            for start in range(0, len(batch), step):
                yield kernel(batch.slice(start, step))

    return run


def coded_users(profiles: DataFrame, places: DataFrame, edges: DataFrame, supported: DataFrame) -> DataFrame:
    """Adds ``bins``, the quantile bin in every statistic and label count (-1 in a column with one edge), and ``top``.

    ``top`` has the places of the user's most-rated supported labels, ties in label order and -1 for an
    empty slot; it is empty for a user without rated labels.
    """
    labels = places.join(supported.select("genre", F.lit(True).alias("supported")), "genre", "left").orderBy("place").collect()
    found = {r["column_name"]: r["edges"] for r in edges.collect()}
    columns = [found.get(c, []) for c in (*transforms.STAT_COLUMNS, *(r["column_name"] for r in labels))]
    limits = np.full((max(map(len, columns)), len(columns)), np.inf)
    for i, own in enumerate(columns):
        limits[:len(own), i] = own
    binned = np.array([len(own) > 1 for own in columns])
    candidates = np.array([r["place"] for r in labels if r["supported"]], np.int32)

    def code(users):
        counts = _filled(users, "counts", len(labels))
        values = np.hstack([np.asarray(users.column("statistics").flatten()).reshape(len(users), -1), counts])
        bins = np.maximum(sum(((row < values).astype(np.int32) for row in limits), np.zeros(values.shape, np.int32)) - 1, 0)
        bins[:, ~binned] = -1
        top = np.full((len(users), TOP_SLOTS), -1, np.int32)
        best = candidates[np.argsort(-counts[:, candidates], axis=1, kind="stable")[:, :TOP_SLOTS]]
        top[:, :best.shape[1]] = best
        rated = np.asarray(users.column("places").value_lengths().fill_null(0)) > 0
        kept = {name: users.column(name) for name in ("user_id", "places", "means")}
        return pa.RecordBatch.from_pydict(kept | {"bins": _lists(bins, np.ones(bins.shape, bool)), "top": _lists(top, np.repeat(rated[:, None], TOP_SLOTS, axis=1))})

    return profiles.mapInArrow(_in_steps(code, len(columns)), "user_id string, places array<int>, means array<double>, bins array<int>, top array<int>")


def binned_columns(places: DataFrame) -> DataFrame:
    """(at, column_name): which column each entry of ``bins`` belongs to."""
    statistics = places.sparkSession.createDataFrame(list(enumerate(transforms.STAT_COLUMNS)), "at int, column_name string")
    return statistics.unionByName(places.select((F.col("place") + len(transforms.STAT_COLUMNS)).alias("at"), "column_name"))


def bins_of(coded: DataFrame, places: DataFrame) -> DataFrame:
    """(user_id, column_name, bin) as in :func:`cinerank.operators.transforms.quantile_bins`."""
    bins = coded.select("user_id", F.posexplode("bins").alias("at", "bin")).where("bin >= 0")
    return bins.join(F.broadcast(binned_columns(places)), "at").select("user_id", "column_name", "bin")


def top_of(coded: DataFrame, places: DataFrame) -> DataFrame:
    """(user_id, slot, genre) as in :func:`cinerank.operators.transforms.user_top_genres`."""
    top = coded.select("user_id", F.posexplode("top").alias("at", "place")).where("place >= 0")
    return top.join(F.broadcast(places), "place").select("user_id", (F.col("at") + 1).alias("slot"), "genre")


def seen_bins(coded: DataFrame, places: DataFrame) -> DataFrame:
    """(column_name, bin) of every bin that holds a user."""
    seen = coded.select(F.posexplode("bins").alias("at", "bin")).where("bin >= 0").distinct()
    return seen.join(binned_columns(places), "at").select("column_name", "bin")


def seen_top(coded: DataFrame, places: DataFrame) -> DataFrame:
    """(slot, genre) of every label that is in a user's top slot."""
    seen = coded.select(F.posexplode("top").alias("at", "place")).where("place >= 0").distinct()
    return seen.join(places, "place").select((F.col("at") + 1).alias("slot"), "genre")


@dataclass(frozen=True)
class Columns:
    """The numbers of the user features by what they stand for, -1 for a feature that no user has."""

    bins: np.ndarray  # one row per binned column
    means: np.ndarray  # of each label, with the fitted mean and deviation
    middle: np.ndarray
    deviation: np.ndarray
    top: np.ndarray  # one row per slot, the number for an empty slot last
    bias: int


def user_columns(vocabulary: DataFrame, places: DataFrame, moments: DataFrame) -> Columns:
    number = {r["feature"]: r["feature_idx"] for r in vocabulary.where("side = 'user'").collect()}
    labels, fitted = places.orderBy("place").collect(), {r["feature"]: r for r in moments.collect()}
    names = [*transforms.STAT_COLUMNS, *(r["column_name"] for r in labels)]
    means = ["avg_rating_" + r["genre"].replace(" ", "_") for r in labels]
    numbers = lambda rows: np.array([[number.get(name, -1) for name in row] for row in rows], np.int32)
    return Columns(
        numbers([f"bin_{name}_{i}" for i in range(len(transforms.QUINTILES))] for name in names), numbers([means])[0],
        np.array([fitted[f]["m"] for f in means]), np.array([fitted[f]["s"] for f in means]),
        numbers([f"top_genre_{slot + 1}_{genre}" for genre in (*(r["genre"] for r in labels), "unknown")] for slot in range(TOP_SLOTS)), number["user_bias"])


def user_cells(coded: DataFrame, columns: Columns) -> DataFrame:
    """(user_id, f, v): every user's non-zero features in their order, and their values."""
    labels, binned = len(columns.means), len(columns.bins)

    def cells(users):
        n, rated = len(users), np.asarray(users.column("top").value_lengths()) > 0
        bins = np.asarray(users.column("bins").flatten()).reshape(n, binned)
        spread = np.where(columns.deviation == 0, 1.0, columns.deviation)
        scores = np.where(columns.deviation == 0, 0.0, (_filled(users, "means", labels) - columns.middle) / spread)
        top = np.zeros((n, TOP_SLOTS), np.int32)
        top[rated] = np.asarray(users.column("top").flatten()).reshape(-1, TOP_SLOTS)
        ones = lambda width: np.ones((n, width))
        feature = np.hstack([columns.bins[np.arange(binned), bins], np.tile(columns.means, (n, 1)), columns.top[np.arange(TOP_SLOTS), top], np.full((n, 1), columns.bias, np.int32)])
        value = np.hstack([(bins >= 0) * 1.0, scores * rated[:, None], ones(TOP_SLOTS) * rated[:, None], ones(1)])
        order = np.argsort(feature, axis=1, kind="stable")
        feature, value = (np.take_along_axis(m, order, axis=1) for m in (feature, value))
        return pa.RecordBatch.from_pydict({"user_id": users.column("user_id"), "f": _lists(feature, value != 0), "v": _lists(value, value != 0)})

    return coded.mapInArrow(_in_steps(cells, 2 * (labels + binned)), "user_id string, f array<int>, v array<double>")
