"""Scoring with a feature-based ranking model, ranking, recommendations and ranking metrics.

A model has one bias and one embedding per feature. An entity's latent vector and
bias are the feature-weighted sums of its features' parameters:

    p_u = sum_f x_uf e_f    b_u = sum_f x_uf b_f    score(u, i) = p_u . q_i + b_u + b_i

The parameters are sent to the entities' packed feature cells, so no shuffle carries
embeddings of single cells. Where only the best movies count, they are searched for
(:mod:`cinerank.operators.best_scores`). Where every score counts, users stream past one broadcast
block of movies at a time, each block leaves a bounded result per user (how many movies score at
least as high as the rated ones), and Spark merges the blocks.
So memory does not depend on the size of the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.best_scores import SCORE_DECIMALS, SEARCH_ITEMS, best_movies, matrix_of
from cinerank.operators.diagnostics import side_of_kind
from cinerank.operators.features import packed_cells
from cinerank.sources.storage import stored

EMBEDDING_DIM = 50
# Features whose parameters are sent out at a time, and cells multiplied with them at once.
BLOCK_FEATURES = 100_000
CELLS_AT_ONCE = 50_000
# Movies scored at a time, scores held at once by a task, and scores a task computes in all.
BLOCK_ITEMS = 50_000
SCORES_AT_ONCE = 2_000_000
SCORES_PER_TASK = 20_000_000
# Movies ranked in one window.
BAND_ITEMS = 50_000


def representations(matrices: DataFrame, vocabulary: DataFrame, model: DataFrame, index: DataFrame,
                    dim: int = EMBEDDING_DIM, block_features: int = BLOCK_FEATURES) -> DataFrame:
    """(side, id, idx, bias, embedding) of every indexed user and movie.

    Cells are summed in feature order, so rows with equal features get bit-equal
    vectors; a row without matching cells gets zeros.
    """
    spark = matrices.sparkSession
    params = vocabulary.join(model, ["side", "feature"]).select("side", "feature_idx", "bias", "embedding")
    ids = index.select(side_of_kind().alias("side"), "id", F.col("idx").alias("row_idx"))
    rows = ids.join(packed_cells(matrices), ["side", "row_idx"], "left").withColumn("total", F.array_repeat(F.lit(0.0), dim + 1))
    last = vocabulary.agg(F.max("feature_idx")).first()[0]
    for first in range(0, (-1 if last is None else last) + 1, block_features):
        block = params.where(F.col("feature_idx").between(first, first + block_features - 1)).toArrow()
        table = np.zeros((2, min(block_features, last + 1 - first), dim + 1))
        if len(block):
            place = np.asarray(block["side"]) == "item", np.asarray(block["feature_idx"]) - first
            table[place[0].astype(int), place[1], 0] = np.asarray(block["bias"])
            table[place[0].astype(int), place[1], 1:] = matrix_of(block["embedding"].combine_chunks())
        rows = rows.mapInArrow(_adding(spark.sparkContext.broadcast(table), first), rows.schema)
    return rows.select("side", "id", F.col("row_idx").alias("idx"), F.element_at("total", 1).alias("bias"), F.slice("total", 2, dim).alias("embedding"))


def _adding(shared, first: int) -> Callable:
    """Adds to ``total`` each row's cells times the shared parameters, of the features from number ``first`` on."""
    def run(batches):
        table = shared.value
        for batch in batches:
            counts = np.asarray(batch.column("f").value_lengths().fill_null(0))
            feature, value = np.asarray(batch.column("f").flatten()) - first, np.asarray(batch.column("v").flatten(), np.float64)
            row = np.repeat(np.arange(len(batch)), counts)
            here = (feature >= 0) & (feature < table.shape[1])
            feature, value, row = feature[here], value[here], row[here]
            side = (np.asarray(batch.column("side").to_pylist(), object) == "item").astype(int)
            total = matrix_of(batch.column("total")).copy()
            # Whole rows at a time, each summed from its first cell to its last.
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, int)
            cut = 0
            while cut < len(starts):
                after = max(cut + 1, int(np.searchsorted(starts, starts[cut] + CELLS_AT_ONCE)))
                own = slice(starts[cut], starts[after] if after < len(starts) else len(row))
                terms = table[side[row[own]], feature[own]] * value[own, None]
                total[row[starts[cut:after]]] += np.add.reduceat(terms, starts[cut:after] - starts[cut], axis=0)
                cut = after
            sums = pa.ListArray.from_arrays(np.arange(0, total.size + 1, total.shape[1], dtype=np.int32), total.ravel())
            yield batch.set_column(batch.schema.get_field_index("total"), "total", sums)

    return run


@dataclass(frozen=True)
class Block:
    """A block of movies in the order of their index numbers."""

    numbers: np.ndarray
    ids: np.ndarray
    order: np.ndarray  # place of each id among the sorted ids
    vectors: np.ndarray  # one column per movie

    def rated(self, users: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Row of the user and place in the block for every rated movie that belongs to it."""
        rows = np.repeat(np.arange(len(users)), np.asarray(users.column("items").value_lengths().fill_null(0)))
        wanted = np.asarray(users.column("items").flatten(), np.int64)
        places = np.minimum(np.searchsorted(self.numbers, wanted), len(self.numbers) - 1)
        here = self.numbers[places] == wanted
        return rows[here], places[here]


def per_row(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    """One list for each of ``n`` rows from values in the order of their rows."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32), values)


def score_blocks(reps: DataFrame, users: DataFrame, kernel: Callable, schema: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Runs ``kernel`` on every user for one block of movies after another and unites the results.

    ``kernel(users, vectors, block)`` gets a few users, their vectors and the block; a score is the
    product of a user's and a movie's vector, rounded. It returns the columns of ``schema``. Each
    block's result is written before the next block is sent out.
    """
    spark = reps.sparkSession
    sizes = {r["side"]: r["n"] for r in reps.groupBy("side").agg((F.max("idx") + 1).alias("n")).collect()}
    count = sizes.get("item", 0)
    # Few users mean much work here, so the number of tasks follows the scores and not the bytes.
    users = users.repartition(1 + sizes.get("user", 0) * min(count, block_items) // SCORES_PER_TASK)
    names, result = [f.name for f in T._parse_datatype_string(schema).fields], None
    for first in range(0, count, block_items):
        movies = reps.where((F.col("side") == "item") & F.col("idx").between(first, first + block_items - 1)).select("id", "idx", "bias", "embedding")
        table = movies.toArrow().sort_by("idx").combine_chunks()
        if not len(table):
            continue
        ids, bias = np.array(table["id"].to_pylist(), object), np.asarray(table["bias"])[:, None]
        vectors = np.hstack([matrix_of(table["embedding"].combine_chunks()), bias, np.ones_like(bias)]).T.copy()
        shared = spark.sparkContext.broadcast(Block(np.asarray(table["idx"], np.int64), ids, np.argsort(np.argsort(ids)), vectors))

        def run(batches, shared=shared):
            block = shared.value
            step = max(1, SCORES_AT_ONCE // len(block.ids))
            for batch in batches:
                for start in range(0, len(batch), step):
                    part = batch.slice(start, step)
                    bias = np.asarray(part.column("bias"))[:, None]
                    own = np.hstack([matrix_of(part.column("embedding")), np.ones_like(bias), bias])
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in kernel(part, own, block)], names=names)

        scored = users.mapInArrow(run, schema)
        if count > block_items:
            scored = stored(scored, "scored-block")
            shared.unpersist()
        result = scored if result is None else result.unionByName(scored)
    return spark.createDataFrame([], schema) if result is None else result


def all_scores(own: np.ndarray, block: Block) -> np.ndarray:
    return np.round(own @ block.vectors, SCORE_DECIMALS)


def users_of(reps: DataFrame) -> DataFrame:
    return reps.where(F.col("side") == "user").select("id", F.col("idx").alias("user_idx"), "bias", "embedding")


def rank_items(reps: DataFrame, block_items: int = BLOCK_ITEMS, band_items: int = BAND_ITEMS) -> DataFrame:
    """Score and rank every indexed movie for every indexed user: (user_id, movie_id, score, rank).

    rank is the number of other movies that score at least as high. Each user's scores fall into
    bands, cut at scores of the first block; movies are ranked within their band, and the sizes of
    the higher bands are added.
    """
    def cuts_of(users, own, block):
        scores = np.sort(all_scores(own, block), axis=1)
        cuts = scores[:, np.linspace(0, scores.shape[1] - 1, bands + 1).astype(int)[1:-1]]
        return users.column("id"), per_row(cuts.ravel(), np.repeat(np.arange(len(own)), bands - 1), len(own))

    def banded(users, own, block):
        scores = all_scores(own, block)
        cuts = np.asarray(users.column("cuts").flatten()).reshape(len(own), bands - 1)
        band = np.concatenate([np.searchsorted(c, s, side="left") for c, s in zip(cuts, scores)]).astype(np.int32)
        return users.column("id").take(pa.array(np.repeat(np.arange(len(own)), scores.shape[1]))), np.tile(block.ids, len(own)), scores.ravel(), band

    users, movies = users_of(reps), reps.where(F.col("side") == "item")
    bands = -(-movies.count() // band_items) or 1
    if bands > 1:
        cuts = score_blocks(reps.where((F.col("side") == "user") | (F.col("idx") < block_items)), users, cuts_of, "id string, cuts array<double>", block_items)
        users = users.join(cuts, "id")
    else:
        users = users.withColumn("cuts", F.array().cast("array<double>"))
    scored = score_blocks(reps, users, banded, "user_id string, movie_id string, score double, band int", block_items)
    at_least = Window.partitionBy("user_id", "band").orderBy(F.col("score").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = scored.withColumn("rank", F.count(F.lit(1)).over(at_least) - 1)
    if bands > 1:
        higher = Window.partitionBy("user_id").orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
        sizes = scored.groupBy("user_id", "band").agg(F.count(F.lit(1)).alias("size"))
        ranked = ranked.join(sizes.withColumn("above", F.coalesce(F.sum("size").over(higher), F.lit(0))), ["user_id", "band"]).withColumn("rank", F.col("rank") + F.col("above"))
    return ranked.select("user_id", "movie_id", "score", "rank")


def positives(interactions: DataFrame) -> DataFrame:
    """(user_idx, items): the distinct movies each user has a rating line for."""
    pairs = interactions.select("user_idx", "item_idx").distinct()
    return pairs.groupBy("user_idx").agg(F.collect_list("item_idx").alias("items"))


def recommend_top_k(reps: DataFrame, interactions: DataFrame, k: int = 10, block_items: int = SEARCH_ITEMS) -> DataFrame:
    """The k highest-scoring movies each user has not rated (ties by movie id), numbered from 1."""
    with_rated = users_of(reps).join(positives(interactions), "user_idx", "left")
    return best_movies(reps, with_rated, k, block_items).select(F.col("id").alias("user_id"), "position", "movie_id", "score")


def flag_held_out(recommended: DataFrame, test_ratings: DataFrame) -> DataFrame:
    """Adds ``held_out``: whether the user rated the recommended movie in the test part.

    Only users with a line in the test part stay.
    """
    rated = test_ratings.select("user_id", "movie_id", F.lit(True).alias("rated")).distinct()
    tested = recommended.join(test_ratings.select("user_id").distinct(), "user_id", "left_semi")
    return tested.join(rated, ["user_id", "movie_id"], "left").select(
        "user_id", "position", "movie_id", "score", F.coalesce("rated", F.lit(False)).alias("held_out"))


def similar_movies(reps: DataFrame, current: DataFrame, k: int = 10, block_items: int = SEARCH_ITEMS) -> DataFrame:
    """For every catalogued movie the k others whose embeddings have the highest cosine (ties by movie id).

    Movies with an embedding of zeros resemble nothing and are left out. Movies search
    among the same movies, as users do in :func:`recommend_top_k`.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, e: total + e * e))
    movies = reps.where(F.col("side") == "item").join(current.select(F.col("movie_id").alias("id")), "id", "left_semi")
    units = stored(movies.withColumn("length", length).where("length > 0").select(
        "side", "id", "idx", F.lit(0.0).alias("bias"), F.transform("embedding", lambda e: e / F.col("length")).alias("embedding")), "directions")
    itself = units.select(F.col("idx").alias("user_idx"), F.col("idx").alias("item_idx"))
    queries = units.withColumn("side", F.lit("user"))
    near = recommend_top_k(queries.unionByName(units), itself, k, block_items)
    return near.select(F.col("user_id").alias("movie_id"), "position", F.col("movie_id").alias("similar_movie_id"),
                       F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"))


def precision_per_user(reps: DataFrame, interactions: DataFrame, k: int = 5, block_items: int = SEARCH_ITEMS) -> DataFrame:
    """(user_idx, positives, precision): precision at k, always divided by k, of every user with a rated movie.

    Ties count against a movie, so those ranked among the first k are the ones that beat the
    (k + 1)-th score of all.
    """
    rated = positives(interactions)
    users = users_of(reps).join(rated, "user_idx").withColumn("items", F.lit(None).cast("array<long>"))
    best = best_movies(reps, users, k + 1, block_items).groupBy("user_idx").agg(
        F.max(F.when(F.col("position") == k + 1, F.col("score"))).alias("beaten"), F.collect_list(F.struct("item_idx", "score")).alias("best"))
    first = F.filter("best", lambda m: F.col("beaten").isNull() | (m["score"] > F.col("beaten")))
    hits = F.size(F.array_intersect(F.transform(first, lambda m: m["item_idx"]), "items"))
    return rated.join(best, "user_idx").select("user_idx", F.size("items").cast("long").alias("positives"), (hits / k).alias("precision"))


def auc_per_user(reps: DataFrame, interactions: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(user_idx, positives, auc): ROC AUC of every user with a rated movie, null if no movie is left unrated.

    First only the rated movies are scored. One pass over the catalogue then adds up, over a user's
    rated movies, how many movies score at least as high.
    """
    def scores_of_rated(users, own, block):
        rows, places = block.rated(users)
        found = np.concatenate([np.einsum("ij,ji->i", own[rows[i:i + CELLS_AT_ONCE]], block.vectors[:, places[i:i + CELLS_AT_ONCE]])
                                for i in range(0, max(len(rows), 1), CELLS_AT_ONCE)])
        return users.column("user_idx"), per_row(np.round(found, SCORE_DECIMALS), rows, len(own))

    def counts_at_least(users, own, block):
        scores = all_scores(own, block)
        scores.sort(axis=1)
        counts = [len(row) * len(rated) - int(np.searchsorted(row, rated).sum()) for row, rated in zip(scores, rated_scores(users))]
        return users.column("user_idx"), np.array(counts, np.int64)

    def rated_scores(users):
        lists = users.column("rated")
        return np.split(np.asarray(lists.flatten()), np.cumsum(np.asarray(lists.value_lengths()))[:-1])

    users = users_of(reps)
    first = score_blocks(reps, users.join(positives(interactions), "user_idx"), scores_of_rated, "user_idx long, rated array<double>", block_items)
    rated = stored(first.groupBy("user_idx").agg(F.flatten(F.collect_list("rated")).alias("rated")).where(F.size("rated") > 0), "rated-scores")
    second = score_blocks(reps, users.join(rated, "user_idx"), counts_at_least, "user_idx long, at_least long", block_items)

    movies = reps.where(F.col("side") == "item").count()
    p = F.col("positives")
    # A movie scores as high as itself, which its rank does not count.
    area = 1 - (F.col("at_least") - p - p * (p - 1) / 2) / (p * (movies - p))
    counted = second.groupBy("user_idx").agg(F.sum("at_least").alias("at_least")).join(rated.select("user_idx", F.size("rated").cast("long").alias("positives")), "user_idx")
    return counted.select("user_idx", "positives", F.when(p < movies, F.greatest(F.lit(0.0), F.least(F.lit(1.0), area))).alias("auc"))


def precision_at_k(per_user: DataFrame) -> DataFrame:
    """(users, precision_at_k): unweighted mean over users with at least one positive."""
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("precision").alias("precision_at_k"))


def auc(per_user: DataFrame) -> DataFrame:
    """(users, auc): unweighted mean over users with positives and negatives."""
    return per_user.where(F.col("auc").isNotNull()).agg(F.count(F.lit(1)).alias("users"), F.avg("auc").alias("auc"))


def top_embedding_features(vocabulary: DataFrame, model: DataFrame, top_n: int = 15) -> DataFrame:
    """Per side, the top_n vocabulary features by absolute mean of their embedding (sign kept).

    Features without parameters have mean 0. Ties go to the feature name in code-point order.
    """
    mean = F.round(F.try_divide(F.aggregate("embedding", F.lit(0.0), lambda a, e: a + e), F.size("embedding")), 9)
    joined = vocabulary.join(model, ["side", "feature"], "left").select("side", "feature", F.coalesce(mean, F.lit(0.0)).alias("mean_embedding"))
    order = Window.partitionBy("side").orderBy(F.abs("mean_embedding").desc(), "feature")
    numbered = joined.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= top_n)
    return numbered.select("side", "position", "feature", "mean_embedding")


def top_feature_weights(vocabulary: DataFrame, model: DataFrame, top_n: int = 15) -> DataFrame:
    """Per side, the top_n vocabulary features by absolute bias (sign kept), with their mean embedding.

    Features without parameters weigh 0. Ties go to the feature name in code-point order.
    """
    joined = vocabulary.join(model, ["side", "feature"], "left").select(
        "side",
        "feature",
        F.coalesce("bias", F.lit(0.0)).alias("weight"),
        F.coalesce(
            F.try_divide(F.aggregate("embedding", F.lit(0.0), lambda a, e: a + e), F.size("embedding")), F.lit(0.0)
        ).alias("mean_embedding"),
    )
    w = Window.partitionBy("side").orderBy(F.abs("weight").desc(), F.col("feature").asc())
    return (
        joined.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= top_n)
        .select("side", "position", "feature", "weight", "mean_embedding")
    )
