"""Training, evaluation and feature-diagnostics jobs.

``train_and_evaluate`` follows the training entry point of the workload: split the
ratings 80/20 by a seeded hash, index and build features from the training part
only, fit the ranking model, and report precision at 5 and AUC on both parts. Test
lines are scored with the training index; lines whose user or movie the training
part never saw are dropped and counted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions import parse
from cinerank.operators import diagnostics, indexing, scoring, training
from cinerank.operators.ordering import ensure_checkpoint_dir
from cinerank.plans.workload import Workload
from cinerank.sources import ratings, tables
from cinerank.sources.storage import stored

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("users", T.LongType()),
    ]
)


def _output_dir(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def save_model(model: DataFrame, path: str) -> DataFrame:
    """Writes model parameters as a Parquet table and returns the table as read back."""
    model.write.mode("overwrite").parquet(path)
    return model.sparkSession.read.parquet(path)


def train_ranker(spark: SparkSession, base_dir: str, output_dir: str | None = None, epochs: int = 35) -> DataFrame:
    """Trains on all accepted ratings and persists the parameters as a table."""
    w = Workload(spark, base_dir)
    model = training.train_ranker(w.interactions, w.packed, w.vocabulary, epochs=epochs)
    return save_model(model, output_dir or _output_dir(spark, "ranker"))


def train_epoch_loss(spark: SparkSession, base_dir: str, epochs: int = 35, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Mean ranking loss and violation rate of every epoch, trained on the training part of the split."""
    full = Workload(spark, base_dir)
    train = full.ratings.where(~indexing.in_test_part(full.ratings, test_size, seed))
    w = Workload(spark, base_dir, ratings_override=stored(train, "training-part"))
    _, history = training.fit_ranker(w.interactions, w.packed, w.vocabulary, epochs=epochs, seed=seed)
    return spark.createDataFrame(history, "epoch int, positives long, mean_loss double, violation_rate double")


def evaluate(reps: DataFrame, interactions: DataFrame, split: str, k: int = 5) -> list:
    p = scoring.precision_at_k(scoring.precision_per_user(reps, interactions, k)).first()
    a = scoring.auc(scoring.auc_per_user(reps, interactions)).first()
    return [
        (split, f"precision_at_{k}", float(p["precision_at_k"] or 0.0), int(p["users"])),
        (split, "auc", float(a["auc"] or 0.0), int(a["users"])),
    ]


def train_and_evaluate(
    spark: SparkSession,
    base_dir: str,
    output_dir: str | None = None,
    epochs: int = 35,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Split, index, build features, fit, evaluate on both parts and write model and top weights.

    Returns (split, metric, value, users) rows: precision_at_5 and auc for 'train'
    and 'test', and ('test', 'dropped_lines') with the number of unscorable test lines.
    """
    out = output_dir or _output_dir(spark, "training")
    full = Workload(spark, base_dir)
    in_test = indexing.in_test_part(full.ratings, test_size, seed)
    train_ratings, test_ratings = (stored(full.ratings.where(part), "split-part") for part in (~in_test, in_test))

    w = Workload(spark, base_dir, ratings_override=train_ratings)
    model = save_model(training.train_ranker(w.interactions, w.packed, w.vocabulary, epochs=epochs, seed=seed), f"{out}/model")
    scoring.top_feature_weights(w.vocabulary, model).write.mode("overwrite").parquet(f"{out}/top_feature_weights")
    reps = scoring.representations(w.packed, w.vocabulary, model, w.index).persist()

    test_interactions = indexing.interactions(test_ratings, w.index).persist()
    dropped = test_ratings.count() - test_interactions.count()
    rows = evaluate(reps, w.interactions, "train") + evaluate(reps, test_interactions, "test")
    rows.append(("test", "dropped_lines", float(dropped), None))
    result = spark.createDataFrame(rows, METRICS_SCHEMA)
    result.write.mode("overwrite").parquet(f"{out}/metrics")
    return result


def _timed_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accepted ratings with their event time."""
    lines = ratings.accepted_lines(tables.read_rating_rows(spark, base_dir), "rated_at")
    return stored(lines.withColumn("rated_at", parse.event_time(F.col("rated_at"))), "timed-ratings")


def backtest_by_time(spark: SparkSession, base_dir: str, epochs: int = 35, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Trains on the older ratings and compares the ranker on the newest ones with plain popularity.

    Returns (metric, users, popularity, ranker) for precision_at_5 and auc; popularity ranks
    movies by their number of training lines. Both are null when no test line can be scored.
    """
    lines = _timed_ratings(spark, base_dir)
    newest = indexing.in_newest_part(lines, test_size)
    w = Workload(spark, base_dir, ratings_override=stored(lines.where(~newest).drop("rated_at"), "older-ratings"))
    fitted = training.train_ranker(w.interactions, w.packed, w.vocabulary, epochs=epochs, seed=seed)
    ranker = stored(scoring.representations(w.packed, w.vocabulary, fitted, w.index), "representations")
    counts = w.interactions.groupBy(F.lit("item").alias("side"), F.col("item_idx").alias("idx")).agg(F.count(F.lit(1)).alias("lines"))
    popularity = ranker.select("side", "id", "idx").join(counts, ["side", "idx"], "left").select(
        "side", "id", "idx", F.coalesce("lines", F.lit(0)).cast("double").alias("bias"), F.array(F.lit(0.0)).alias("embedding"))
    test = stored(indexing.interactions(lines.where(newest), w.index), "newest-interactions")

    found = []
    for reps in (popularity, ranker):
        found.append((scoring.precision_at_k(scoring.precision_per_user(reps, test)).first(), scoring.auc(scoring.auc_per_user(reps, test)).first()))
    rows = [(name, plain["users"], plain[column], trained[column])
            for name, column, plain, trained in zip(("precision_at_5", "auc"), ("precision_at_k", "auc"), *found)]
    return spark.createDataFrame(rows, "metric string, users long, popularity double, ranker double")


def tune_ranker(spark: SparkSession, base_dir: str, output_dir: str | None = None, penalties: tuple[float, ...] = (0.6, 0.01, 0.0001),
                epochs: int = 35, share: float = 0.2, seed: int = 42) -> DataFrame:
    """Trains the ranker once per L2 penalty and keeps the model that orders unseen ratings best.

    The newest ratings are left for :func:`backtest_by_time`; the newest of the rest validate, and
    index, features and models come from what is older still. Returns (l2_penalty, users, auc,
    chosen). The highest AUC is chosen, ties and missing ones going to the larger penalty. The
    parameters of the chosen model are written to ``output_dir``.
    """
    lines = _timed_ratings(spark, base_dir)
    known = stored(lines.where(~indexing.in_newest_part(lines, share)), "known-ratings")
    newest = indexing.in_newest_part(known, share)
    w = Workload(spark, base_dir, ratings_override=stored(known.where(~newest).drop("rated_at"), "older-ratings"))
    validation = stored(indexing.interactions(known.where(newest), w.index), "validation-interactions")
    tried = []
    for penalty in sorted(penalties, reverse=True):
        fitted = stored(training.train_ranker(w.interactions, w.packed, w.vocabulary, epochs=epochs, alpha=penalty, seed=seed), "tried-ranker")
        reps = stored(scoring.representations(w.packed, w.vocabulary, fitted, w.index), "representations")
        measured = scoring.auc(scoring.auc_per_user(reps, validation)).first()
        tried.append((penalty, measured["users"], measured["auc"], fitted))
    best = max(tried, key=lambda t: -1.0 if t[2] is None else t[2])
    save_model(best[3], output_dir or _output_dir(spark, "tuned-ranker"))
    return spark.createDataFrame([(*t[:3], t is best) for t in tried], "l2_penalty double, users long, auc double, chosen boolean")


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def feature_report(spark: SparkSession, base_dir: str, show: bool = False) -> DataFrame:
    """Feature diagnostics over all ratings in long form (section, side, label, value).

    Sections: density (rows, cols, nonzeros, density), distinct rows, leading
    column statistics, column sums and correlations of the first ten columns.
    With ``show`` the sections are also printed.
    """
    w = Workload(spark, base_dir)
    m, v, idx = w.matrices, w.vocabulary, w.index
    density = diagnostics.feature_density(m, v, idx)
    parts = [
        density.select(
            F.lit("density").alias("section"), "side",
            F.inline(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in ("rows", "cols", "nonzeros", "density")])),
        ),
        diagnostics.distinct_feature_rows(w.packed, idx).select(
            F.lit("distinct_rows").alias("section"), "side", F.lit("distinct").alias("label"), F.col("distinct").cast("double").alias("value")
        ),
        diagnostics.feature_column_stats(m, v, idx).select(
            F.lit("column_stats").alias("section"), "side",
            F.inline(F.array(*[F.struct(F.concat(F.col("feature"), F.lit(f":{c}")).alias("label"), F.col(c).alias("value")) for c in ("mean", "std", "min", "max")])),
        ),
        diagnostics.feature_column_sums(m, v).select(
            F.lit("column_sums").alias("section"), "side", F.col("feature").alias("label"), F.col("total").alias("value")
        ),
        diagnostics.feature_correlation(w.packed, v, idx).select(
            F.lit("correlation").alias("section"), "side", F.concat_ws(",", F.col("i").cast("string"), F.col("j").cast("string")).alias("label"), F.col("corr").alias("value")
        ),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    if show:
        for section in ("density", "distinct_rows", "column_stats", "column_sums", "correlation"):
            report.where(F.col("section") == section).show(50, truncate=False)
    return report
