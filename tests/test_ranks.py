"""Keys at exact ranks against sorted lists."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinerank.operators.ranks import keys_at_ranks, keys_of_counts
from cinerank.operators.transforms import exact_quantile_edges


@pytest.mark.parametrize("smallest", [None, 0])
def test_ranks_of_sparse_dense_and_tied_groups(spark, smallest):
    draw = random.Random(1)
    groups = {"sparse": [0] * 9000 + [draw.randrange(1, 10**12) for _ in range(1000)], "dense": [draw.randrange(10**6) for _ in range(5000)],
              "tied": [draw.choice([0, 3, 3, 3, 8]) for _ in range(3000)], "one": [5], "zeros": [0] * 40}
    rows = spark.createDataFrame([(g, k) for g, keys in groups.items() for k in keys], "g string, k long").repartition(5)
    wanted = F.transform(F.array(*map(F.lit, (0.0, 0.5, 0.9, 0.95, 1.0))), lambda p: F.floor(p * (F.col("n") - 1)))
    found = {r["g"]: r for r in keys_at_ranks(rows, wanted, smallest).collect()}
    for name, keys in groups.items():
        ranks = {int(p * (len(keys) - 1)) for p in (0.0, 0.5, 0.9, 0.95, 1.0)}
        expected = {r: sorted(keys)[r] for r in ranks if smallest is None or sorted(keys)[r] > smallest}
        assert (found[name]["keys"] if expected else found.get(name)) == (expected or None)
        assert not expected or found[name]["n"] == len(keys)


def test_edges_between_filled_in_zeros_and_other_values(spark):
    values = spark.createDataFrame([("a", 0.0)] * 3 + [("a", 1.0), ("a", 4.0)] + [("b", 0.0)] * 5, "column_name string, value double")
    found = {r["column_name"]: r["edges"] for r in exact_quantile_edges(values, (0.0, 0.6, 1.0)).collect()}
    assert found == {"a": [0.0, pytest.approx(0.4), 4.0]}


def test_counted_keys_have_the_ranks_of_their_rows(spark):
    draw = random.Random(2)
    groups = {"few": [draw.choice([0, 0, 0, 2, 7]) for _ in range(4000)], "many": [draw.randrange(10**9) for _ in range(4000)], "zeros": [0] * 9}
    rows = spark.createDataFrame([(g, k) for g, keys in groups.items() for k in keys], "g string, k long")
    wanted = F.transform(F.array(*map(F.lit, (0.0, 0.3, 0.9, 1.0))), lambda p: F.floor(p * (F.col("n") - 1)))
    found = keys_of_counts(rows.groupBy("g", "k").agg(F.count(F.lit(1)).alias("size")), wanted).collect()
    expected = {g: (len(keys), {r: sorted(keys)[r] for r in (int(p * (len(keys) - 1)) for p in (0.0, 0.3, 0.9, 1.0))}) for g, keys in groups.items()}
    assert {r["g"]: (r["n"], r["keys"]) for r in found} == expected
