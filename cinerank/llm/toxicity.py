"""Toxicity scores from a small convolutional network trained in NumPy.

Words are hashed into buckets; buckets seen in training texts have an embedding, all
others the zero vector. Filters one, two and three words wide run over the whole text,
the strongest response of each is kept, and a logistic layer weighs them. Thresholds
differ by language: the language is judged from the text's own words, and the score is
shifted so that 0.7 is the best cut for held-back training texts of that language.

Null and empty texts get the score of a text in which no filter responds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.language_id import held_out
from cinerank.llm.text import blocks, by_text, find_words, flat, hash_spans, map_text

WORD_BITS = 22
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
CUT = 0.7


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every word and the offsets of each text's words."""
    start, end, at = find_words(data, offsets)
    return (hash_spans(data, start, end) >> np.uint64(64 - WORD_BITS)).astype(np.int32), at


@dataclass
class ToxicityModel:
    """``rows`` maps word buckets to embeddings; row 0 is zero. ``filters[w][k]`` weighs word k of width w."""

    buckets: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    by_language: np.ndarray
    cuts: np.ndarray

    def __post_init__(self):
        self.rows = None

    def __getstate__(self):
        return self.__dict__ | {"rows": None}

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """The embedding row of each word bucket."""
        if self.rows is None:
            self.rows = np.zeros(1 << WORD_BITS, np.int32)
            self.rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return self.rows[words]

    def responses(self, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text, at least 0."""
        out = np.zeros((len(at) - 1, len(WIDTHS) * FILTERS), np.float32)
        counts = np.diff(at)
        for w, filters in enumerate(self.filters):
            padded = np.concatenate([rows, np.zeros(len(filters), rows.dtype)])
            total = np.zeros((len(rows), FILTERS), np.float32)
            for k, part in enumerate(filters):
                own = padded[k:k + len(rows)]
                if k:
                    own = own.copy()
                    for back in range(1, k + 1):
                        own[(at[1:] - back)[counts >= back]] = 0
                total += (self.embedding @ part)[own]
            for f in range(FILTERS):
                out[:, w * FILTERS + f] = np.maximum(by_text(np.maximum, total[:, f], at, -np.inf) + self.bias[w, f], 0)
        return out

    def margins(self, rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of being toxic before calibration, and the index of the likeliest language."""
        votes = np.stack([by_text(np.add, column[rows], at, 0) for column in self.by_language], axis=1)
        return self.responses(rows, at) @ self.weights + self.offset, votes.argmax(axis=1)

    def score(self, column: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of whole texts; CUT separates toxic ones."""
        data, offsets = flat(column)
        out = np.zeros(len(column))
        for first, last in blocks(offsets):
            at = offsets[first:last + 1]
            words, of_text = word_buckets(data[at[0]:at[-1]], at - at[0])
            margin, language = self.margins(self.look_up(words), of_text)
            out[first:last] = 1 / (1 + np.exp(-np.clip(margin - self.cuts[language], -30, 30)) * (1 - CUT) / CUT)
        return out


def _train(texts: list[np.ndarray], labels: np.ndarray, embedding: np.ndarray, epochs: int, rate: float, seed: int) -> ToxicityModel:
    """Stochastic gradient descent with Adagrad on the logistic loss; both classes weigh the same."""
    random = np.random.default_rng(seed)
    model = ToxicityModel(np.zeros(0, np.int64), embedding, [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                          np.zeros((len(WIDTHS), FILTERS), np.float32), np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -1.0, np.zeros((1, len(embedding))), np.zeros(1))
    for filters in model.filters:
        filters[0, 0] += 0.5
    squares = [np.full_like(f, 0.1) for f in model.filters] + [np.full_like(model.bias, 0.1), np.full_like(model.weights, 0.1), np.full_like(embedding, 0.1)]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            rows = texts[i]
            if not len(rows):
                continue
            padded = np.concatenate([rows, np.zeros(max(WIDTHS), rows.dtype)])
            best, responses = [], np.zeros(len(model.weights), np.float32)
            for w, filters in enumerate(model.filters):
                total = sum(embedding[padded[k:k + len(rows)]] @ filters[k] for k in range(len(filters)))
                best.append(total.argmax(axis=0))
                responses[w * FILTERS:(w + 1) * FILTERS] = total[best[-1], np.arange(FILTERS)] + model.bias[w]
            active = np.maximum(responses, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.offset, -30, 30))) - labels[i]
            error *= 0.5 / (share if labels[i] else 1 - share)
            back = error * model.weights * (responses > 0)
            step = error * active + 1e-4 * model.weights
            squares[-2] += step * step
            model.weights -= rate * step / np.sqrt(squares[-2])
            model.offset -= rate * 0.2 * error
            for w, filters in enumerate(model.filters):
                own = back[w * FILTERS:(w + 1) * FILTERS]
                squares[-3][w] += own * own
                model.bias[w] -= rate * own / np.sqrt(squares[-3][w])
                for k in range(len(filters)):
                    at = padded[best[w] + k]
                    to_filter, to_words = embedding[at].T * own, filters[k].T * own[:, None]
                    squares[w][k] += to_filter * to_filter
                    filters[k] -= rate * to_filter / np.sqrt(squares[w][k])
                    np.add.at(squares[-1], at, to_words * to_words)
                    np.subtract.at(embedding, at, rate * to_words / np.sqrt(squares[-1][at]))
                    embedding[0] = 0
    return model


def _best_cut(margins: np.ndarray, labels: np.ndarray, default: float) -> float:
    """The margin between two texts that separates the labels with the fewest errors, per class; near ``default`` on ties."""
    if labels.sum() < 5 or (labels == 0).sum() < 5:
        return default
    order = np.argsort(margins)
    ranked, sorted_labels = margins[order], labels[order]
    cuts = np.concatenate([[ranked[0] - 1], (ranked[1:] + ranked[:-1]) / 2, [ranked[-1] + 1]])
    missed = np.concatenate([[0], np.cumsum(sorted_labels)]) / labels.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - sorted_labels)]) / (1 - labels).sum()
    cost = missed + alarms
    good = cuts[cost <= cost.min() + 1e-9]
    return float((good.min() + good.max()) / 2)


def fit_toxicity(rows: DataFrame, per_class: int = 2000, epochs: int = 6, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Learns from the columns doc_id, text, lang and toxic (0 or 1) of ``rows``.

    At most about ``per_class`` texts of either label are used, chosen by a hash of
    doc_id. Their words reach the driver as hash buckets. A quarter of them is held back
    to choose the cuts.
    """
    labelled = rows.where("toxic in (0, 1)").select("text", F.coalesce("lang", F.lit("")).alias("lang"), F.col("toxic").cast("int").alias("toxic"),
                                                    F.xxhash64("doc_id").alias("pick"))
    counts = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    within = F.lit(False)
    for label, n in counts.items():
        within = within | ((F.col("toxic") == label) & (F.pmod("pick", F.lit(1 << 20)) < int(min(1, per_class / n) * (1 << 20))))

    def words(column: pa.Array) -> list[pa.Array]:
        data, offsets = flat(column)
        found, at = word_buckets(data, offsets)
        return [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found))]

    sample = map_text(labelled.where(within), words, [T.StructField("words", T.ArrayType(T.IntegerType()))]).toArrow().sort_by("pick")
    texts = [np.asarray(w.values, np.int32) for w in sample["words"]]
    unique = [np.unique(t) for t in texts]
    # Copies share their smallest hashes; one of each group is enough, or its words would look telling.
    first = np.sort([i for i in {u[:3].tobytes(): i for i, u in reversed(list(enumerate(unique)))}.values()]).astype(int)
    texts, unique, sample = [texts[i] for i in first], [unique[i] for i in first], sample.take(pa.array(first))
    labels, langs = sample["toxic"].to_numpy().astype(float), np.array(sample["lang"].to_pylist(), object)

    seen, where = np.unique(np.concatenate([*unique, np.zeros(0, np.int32)]), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(u) for u in unique])
    toxic, clean = (np.bincount(where, labels[owner] == k, minlength=len(seen)) for k in (1, 0))
    often = toxic + clean > 1
    buckets, toxic, clean = seen[often].astype(np.int64), toxic[often], clean[often]
    weight = np.log((toxic + 0.1) / (labels.sum() + 1)) - np.log((clean + 1) / ((1 - labels).sum() + 1))
    support = np.minimum(1, toxic / max(3.0, 0.02 * labels.sum()))
    embedding = np.random.default_rng(seed).normal(0, 0.01, (len(buckets) + 1, SIZE)).astype(np.float32)
    embedding[1:, 0] = np.clip(weight, 0, 4) * support
    embedding[0] = 0

    names = sorted({*langs}) or [""]
    language_counts = np.stack([np.bincount(where, langs[owner] == name, minlength=len(seen))[often] + 0.5 for name in names])
    by_language = np.log(language_counts / language_counts.sum(axis=1, keepdims=True))
    by_language -= by_language.mean(axis=0)

    rows_of = np.zeros(1 << WORD_BITS, np.int32)
    rows_of[buckets] = np.arange(1, len(buckets) + 1)
    texts = [rows_of[t] for t in texts]
    held = np.arange(len(texts)) % 4 == 0
    model = _train([t for t, h in zip(texts, held) if not h], labels[~held], embedding, epochs, rate, seed)
    model.buckets, model.by_language = buckets, np.concatenate([np.zeros((len(names), 1)), by_language], axis=1)

    at = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    margin, language = model.margins(np.concatenate([*texts, np.zeros(0, np.int32)]), at)
    overall = _best_cut(margin[held], labels[held], _best_cut(margin, labels, 0.0))
    model.cuts = np.array([_best_cut(margin[held & (language == k)], labels[held & (language == k)], overall) for k in range(len(names))])
    return model


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every document, learning from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    known = labels.where("toxic is not null").where(~held_out(1, 3))
    shared = spark.sparkContext.broadcast(fit_toxicity(docs.join(known, "doc_id")))
    scored = map_text(docs.select("doc_id", held_out(1, 3).alias("held_out"), "text"), lambda column: [pa.array(shared.value.score(column))],
                      [T.StructField("score", T.DoubleType())])
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
