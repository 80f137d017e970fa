"""Whitening and inner product search against NumPy on whole small tables, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import inner_products, whitening


def usable(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = [r for r in rows if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    return np.array([r["vec_id"] for r in rows]), np.floor(256 * np.array([r["embedding"] for r in rows], float)).astype(np.int64)


def best_products(ids, x, queries, k=5):
    found = set()
    for q in queries:
        scores = x @ x[q]
        others = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:k]
        found |= {(int(ids[q]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(others, 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_table(spark, data_root, folder):
    found = whitening.whitened_embeddings(spark, f"{data_root}/{folder}").toPandas()
    ids, x = usable(spark, f"{data_root}/{folder}")
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    assert len(found) == 4 * len(ids) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-12
    for component, rows in found.groupby("component"):
        rows = rows.set_index("vec_id").loc[ids]
        expected = (x - sums / n) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        assert np.allclose(rows["whitened"] * np.sign(rows["whitened"].to_numpy() @ expected), expected, atol=1e-9)
        assert (rows["deviation"].to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()
        assert np.allclose(rows["explained"], values[component - 1] / np.trace(covariance), rtol=1e-9)


@pytest.mark.parametrize("width, rank", [(1, 1), (40, 3), (300, 300)])
def test_eigenpairs_from_products_alone(width, rank):
    a = np.random.default_rng(width).standard_normal((width, rank))
    matrix = a @ a.T
    values, vectors = whitening.leading_eigenpairs(lambda b: matrix @ b, width, min(4, width))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:len(values)], atol=1e-11 * values[0])
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * values[0])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_of_a_table(spark, data_root, folder):
    ids, x = usable(spark, f"{data_root}/{folder}")
    found = inner_products.nearest_embeddings(spark, f"{data_root}/{folder}")
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert set(map(tuple, found.collect())) == best_products(ids, x, np.flatnonzero(ids % 50 == 0))


def test_search_with_ties_and_vectors_of_very_different_length(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-30, 30, (3000, 6)) * (2 ** draw.integers(0, 8, 3000))[:, None]
    x[1000:2000] = x[7]
    rows = spark.createDataFrame([(i, [float(c) / 256 for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = inner_products.top_inner_products(rows, F.col("vec_id") % 100 == 7, k=3, queries_at_once=10)
    assert set(map(tuple, found.collect())) == best_products(np.arange(3000), x, range(7, 3000, 100), 3)


def test_odd_vectors(spark):
    """Unusable ones take no part, short ones end in zeros, and columns may have any name."""
    rows = [(1, [1.0, 2.0], 0), (2, [1.0], 0), (2, [1.0], 0), (3, None, 0), (4, [1.0, None], 0), (5, [float("nan"), 1.0], 0), (6, [], 0), (None, [0.5, 0.5], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = inner_products.top_inner_products(table, F.col("vec_id") < 3, k=2)
    assert set(map(tuple, found.collect())) == {(1, 1, 2, 65536), (1, 2, 2, 65536), (2, 1, 1, 65536), (2, 2, 6, 0)}
    fitted = whitening.fit_whitening(table)
    white = whitening.whiten(table, fitted).collect()
    assert fitted.n == 4 and fitted.identity_error < 1e-12
    assert sorted((r["vec_id"] or 0, r["component"]) for r in white) == sorted((i, c) for i in (0, 1, 2, 2, 6) for c in (1, 2))


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert inner_products.top_inner_products(table, F.col("vec_id") == 0).count() == 0
    assert whitening.whiten(table, whitening.fit_whitening(table)).count() == 0
    alone = spark.createDataFrame([(1, [0.5])], table.schema)
    assert inner_products.top_inner_products(alone, F.col("vec_id") == 1).count() == 0
    assert whitening.whiten(alone, whitening.fit_whitening(alone)).count() == 0
