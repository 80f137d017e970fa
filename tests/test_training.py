"""Training, checked by its held-out ranking quality and the shape of the fitted model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import indexing
from cinerank.plans import model


@pytest.fixture(scope="module")
def metrics(spark, tiny):
    rows = model.train_and_evaluate(spark, tiny, epochs=8).collect()
    return {(r["split"], r["metric"]): r for r in rows}


def test_held_out_auc_beats_chance(metrics):
    assert metrics[("test", "auc")]["value"] > 0.6
    assert metrics[("train", "auc")]["value"] > 0.6


def test_precision_in_range(metrics):
    for split in ("train", "test"):
        r = metrics[(split, "precision_at_5")]
        assert 0.0 <= r["value"] <= 1.0 and r["users"] > 0


def test_newest_lines_by_time_then_number(spark):
    rows = [(i, t) for i, t in enumerate([50, None, 20, 50, 50, None, 70, 10, 50, 30])]
    lines = spark.createDataFrame(rows, "line_no long, seconds long").withColumn("rated_at", F.timestamp_seconds("seconds"))
    expected = sorted(rows, key=lambda r: (r[1] or -1, r[0]), reverse=True)
    for share, k in ((0.0, 0), (0.25, 3), (0.5, 5), (0.9, 9), (1.0, 10)):
        newest = lines.where(indexing.in_newest_part(lines, share)).collect()
        assert {r["line_no"] for r in newest} == {r[0] for r in expected[:k]}


def test_backtest_on_the_newest_ratings(spark, tiny):
    found = {r["metric"]: r for r in model.backtest_by_time(spark, tiny, epochs=8).collect()}
    assert set(found) == {"precision_at_5", "auc"} and all(r["users"] > 0 for r in found.values())
    assert found["auc"]["ranker"] > 0.5 and found["auc"]["popularity"] > 0.5


def test_the_penalty_that_orders_unseen_ratings_best_is_kept(spark, tiny, tmp_path):
    found = model.tune_ranker(spark, tiny, str(tmp_path / "tuned"), epochs=4).collect()
    assert [r["l2_penalty"] for r in found] == [0.6, 0.01, 0.0001] and len({r["users"] for r in found}) == 1
    best = [r for r in found if r["chosen"]]
    assert len(best) == 1 and best[0]["auc"] == max(r["auc"] for r in found) > 0.5
    assert spark.read.parquet(str(tmp_path / "tuned")).count() > 0
