"""Exact search for the vectors with the highest inner products.

Vectors are stored in blocks, longest first within each part of the table. Queries stream past them
a bounded number at a time. Each query has a score to beat: the k-th best it has met so far.

* Length: |q| |v| bounds every inner product, so a query skips all blocks whose longest vector
  is too short for it.
* Partial sums: after a rotation most of each vector's length lies in its leading dimensions.
  The inner product over those plus the product of the lengths of what is left bounds the whole
  (Cauchy-Schwarz). That bound is itself an inner product with one more dimension, so a block is
  tested against all queries in one matrix product.
* Only pairs that pass both are computed in full, in 64-bit integers.

Every 32nd block is searched first. The scores found there let all other tasks drop
nearly everything that is not a result, so few rows are merged however many tasks there are.
The rotation comes from the singular vectors of a single block; it decides the speed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.vectors import PACKED_ROWS, as_matrix, exact_dots, integer_vectors
from cinerank.sources.storage import shared_path, stored

# Queries searched at a time, and pairs computed in full at a time.
QUERIES_AT_ONCE = 16_384
PAIRS_AT_ONCE = 1 << 17
# One block of this many is searched first.
FIRST_LOOK = 32
# Share of the squared length that the leading dimensions hold.
LEADING_SHARE = 0.8

BLOCKS = "number long, width long, ids binary, block binary, first boolean"
FOUND = "query long, query_id long, id long, score long"


def sorted_blocks(vectors: DataFrame, k: int) -> DataFrame:
    """Vectors packed in blocks (first, number, width, ids, block), longest first within a partition of ``vectors``.

    Of equal vectors in a block only the k + 1 smallest ids stay: ties go to smaller ids and one may be
    the query itself, so no other copy can be a result.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max((len(x) for x in batch.column("x").to_pylist()), default=0) // 8
            x = as_matrix(batch.column("x"), width).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.einsum("ij,ij->i", x, x))], names=["id", "x", "squared"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for start in range(0, len(batch), PACKED_ROWS):
                part = batch.slice(start, PACKED_ROWS)
                width = max(len(x) for x in part.column("x").to_pylist()) // 8
                x, ids = as_matrix(part.column("x"), width), np.asarray(part.column("id"))
                new = np.append(True, (x[1:] != x[:-1]).any(axis=1))
                copies = np.arange(len(x)) - np.maximum.accumulate(np.where(new, np.arange(len(x)), 0))
                x, ids = x[copies <= k], ids[copies <= k]
                yield pa.RecordBatch.from_pydict({"first": [number % FIRST_LOOK == 0], "number": pa.array([number], pa.int64()), "width": pa.array([width], pa.int64()),
                                                  "ids": [ids.tobytes()], "block": [x.tobytes()]})
                number += 1

    measured = vectors.mapInArrow(measure, "id long, x binary, squared double")
    ordered = measured.sortWithinPartitions(F.col("squared").desc(), "x", "id")
    return ordered.mapInArrow(pack, "first boolean, number long, width long, ids binary, block binary").sortWithinPartitions("first", "number")


def fit_rotation(blocks: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """An orthogonal matrix fitted to one block, and how many of its dimensions hold most of a vector's length."""
    own, ids, block = blocks.where("first").select("width", "ids", "block").first()
    sample = np.frombuffer(block, np.int64).reshape(len(ids) // 8, own).astype(np.float64)
    _, sizes, rotation = np.linalg.svd(np.pad(sample, ((0, 0), (0, width - own))), full_matrices=True)
    share = np.cumsum(sizes**2) / max(float(sizes @ sizes), 1e-300)
    return rotation.T, min(int(np.searchsorted(share, LEADING_SHARE)) + 1, width)


def bounding(x: np.ndarray, rotation: np.ndarray, leading: int) -> np.ndarray:
    """Vectors whose inner products bound those of ``x``: leading rotated dimensions and the length of the rest."""
    turned = x.astype(np.float64) @ rotation
    return np.hstack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)[:, None]]).astype(np.float32)


class Best:
    """The results of all queries so far, at most k each, and the score each query's next result has to reach."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.to_beat = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(c) for c in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.to_beat[query[last]] = np.maximum(self.to_beat[query[last]], score[last])
        kept = place < self.k
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]


def search(blocks: DataFrame, shared: Broadcast, width: int, k: int) -> DataFrame:
    """The k best vectors for each of the shared queries in every partition of ``blocks``, as far as they can be results."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, queries, rotation, leading, to_beat = shared.value
        best, bounds = Best(len(own_ids), k), bounding(queries, rotation, leading)
        best.to_beat = to_beat.copy()
        lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        for batch in batches:
            for own, ids, block in zip(*(batch.column(c).to_pylist() for c in ("width", "ids", "block"))):
                ids = np.frombuffer(ids, np.int64)
                x = np.pad(np.frombuffer(block, np.int64).reshape(len(ids), own), ((0, 0), (0, width - own)))
                longest = float(np.linalg.norm(x[0].astype(np.float64)))
                slack = (2e-7 * (width + 2) * longest + 1e-9) * lengths
                open_ = np.flatnonzero(lengths * longest + slack >= best.to_beat)
                candidates = bounding(x, rotation, leading)
                step = max(1, (PAIRS_AT_ONCE * 16) // len(ids))
                for some in (open_[i:i + step] for i in range(0, len(open_), step)):
                    compare(best, some, own_ids, queries, ids, x, bounds[some] @ candidates.T + slack[some, None].astype(np.float32))
        yield pa.RecordBatch.from_pydict({"query": best.query, "query_id": own_ids[best.query], "id": best.id, "score": best.score})

    def compare(best, some, own_ids, queries, ids, x, bound):
        unset = np.flatnonzero(np.isinf(best.to_beat[some]))
        if len(unset) and len(ids) > k + 1:
            # The best bounds of a query without any result yet give it a first score to beat.
            likely = np.argpartition(bound[unset], len(ids) - k - 1, axis=1)[:, len(ids) - k - 1:]
            settle(best, np.repeat(some[unset], k + 1), likely.ravel(), own_ids, queries, ids, x)
            bound[unset[:, None], likely] = -np.inf
        query, candidate = np.nonzero(bound >= best.to_beat[some, None])
        for start in range(0, len(query), PAIRS_AT_ONCE):
            part = slice(start, start + PAIRS_AT_ONCE)
            settle(best, some[query[part]], candidate[part], own_ids, queries, ids, x)

    def settle(best, query, candidate, own_ids, queries, ids, x):
        scores = exact_dots(queries[query], x[candidate]).astype(np.int64)
        kept = (own_ids[query] != ids[candidate]) & (scores >= best.to_beat[query])
        best.add(query[kept], ids[candidate[kept]], scores[kept])

    return blocks.select("width", "ids", "block").mapInArrow(run, FOUND)


def top_inner_products(df: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding",
                       queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """(query_id, rank, id, score): for every row where ``is_query`` holds, the k other vectors with the highest
    inner product over integer components, ties to smaller ids.

    Rows with the query's id are never its results. Rows without an id cannot be named and take no part, nor do
    unusable vectors. Repeated rows are one query, but a candidate each.
    """
    spark = df.sparkSession
    named = df.where(F.col(id_column).isNotNull())
    vectors, asked = (integer_vectors(rows.select(F.col(id_column).cast("long").alias("id"), vector), "id", vector) for rows in (named, named.where(is_query)))
    path = shared_path(spark, "vector-blocks")
    sorted_blocks(vectors, k).write.partitionBy("first").parquet(path)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = -(-named.where(is_query).count() // queries_at_once)
    queries = stored(asked.distinct().withColumn("part", F.pmod(F.xxhash64("id", "x"), F.lit(max(parts, 1)))), "vector-queries")
    width = blocks.agg(F.max("width")).first()[0]
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    result = None
    if width:
        rotation, leading = fit_rotation(blocks, width)
    for part in range(parts if width else 0):
        own = queries.where(F.col("part") == part).select("id", "x").toArrow().combine_chunks()
        ids, x = np.asarray(own["id"]), as_matrix(own["x"].combine_chunks(), width)
        shared = spark.sparkContext.broadcast((ids, x, rotation, leading, np.full(len(ids), -np.inf)))
        first = stored(search(blocks.where("first"), shared, width, k), "first-results")
        found = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("query", "score").toPandas()
        to_beat = np.full(len(ids), -np.inf)
        to_beat[found["query"]] = found["score"]
        tighter = spark.sparkContext.broadcast((ids, x, rotation, leading, to_beat))
        merged = first.unionByName(search(blocks.where("not first"), tighter, width, k))
        ranked = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
        if parts > 1:
            ranked = stored(ranked, "search-results")
            tighter.unpersist()
        shared.unpersist()
        result = ranked if result is None else result.unionByName(ranked)
    return spark.createDataFrame([], "query_id long, rank int, id long, score long") if result is None else result


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
