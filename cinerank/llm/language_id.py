"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case letters with every run of other characters as one space.
All n-grams of one to three characters of the whole text are hashed into a fixed
number of buckets. The model is the matrix of log probabilities, bucket by language;
its size depends on the number of buckets and languages only, so it can be broadcast.

Texts that are null or have no letter get ``und`` and score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.text import blocks, by_text, flat, fresh_name, map_text

UNKNOWN = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
PIECE_BYTES = 1 << 19

_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    if not _LETTERS:
        codes = np.zeros(0x110000, np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                codes[i] = ord(low) if len(low) == 1 else i
        _LETTERS.append(codes)
    return _LETTERS[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets that also cut long texts every PIECE_BYTES, between characters, and the row of each piece."""
    cuts = [np.arange(a + PIECE_BYTES, b, PIECE_BYTES) for a, b in zip(offsets[:-1], offsets[1:]) if b - a > PIECE_BYTES]
    inner = np.concatenate(cuts) if cuts else np.zeros(0, np.int64)
    for _ in range(3):
        inner = inner - ((data[inner] & 0xC0) == 0x80)
    starts = np.concatenate([offsets[:-1], inner])
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, inner, "right") - 1])
    order = np.lexsort((starts, rows))
    return np.append(starts[order], offsets[-1]), rows[order]


def ngram_buckets(data: np.ndarray, offsets: np.ndarray):
    """Yields the n-gram buckets of the texts for each order, with the offsets of each text's n-grams."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    at = firsts[offsets]
    letters = _letter_table()[codes]
    stay = letters != 0
    spaces = ~stay
    spaces[1:] &= stay[:-1]
    stay |= spaces
    kept = np.concatenate([[0], np.cumsum(stay)])
    at, letters = kept[at], letters[stay].astype(np.uint64)
    counts = np.diff(at)
    hashed = np.zeros(len(letters), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        hashed = hashed[:len(letters) - n + 1] * np.uint64(0x100000001B3) + letters[n - 1:] + np.uint64(n)
        if n not in ORDERS or not len(hashed):
            continue
        fits = np.ones(len(letters), bool)
        for back in range(1, n):
            fits[(at[1:] - back)[counts >= back]] = False
        of_text = np.concatenate([[0], np.cumsum(np.maximum(counts - n + 1, 0))])
        buckets = (hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        yield buckets[fits[:len(buckets)]].astype(np.int64), of_text


@dataclass
class LanguageModel:
    """``log_prob[l, b]``: log probability of n-gram bucket b in language l."""

    languages: list[str]
    log_prob: np.ndarray
    independent: int = 60

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text (-1: no letter) and its posterior probability.

        Overlapping n-grams repeat each other's evidence, so a text counts as at most
        ``independent`` n-grams; the probability then still tells mixed texts from clear ones.
        """
        data, offsets = flat(column)
        pieces, rows = _pieces(data, offsets)
        total = np.zeros((len(self.languages), len(column)))
        grams, letters = np.zeros(len(column)), np.zeros(len(column), bool)
        for first, last in blocks(pieces):
            at = pieces[first:last + 1]
            for buckets, of_text in ngram_buckets(data[at[0]:at[-1]], at - at[0]):
                np.add.at(grams, rows[first:last], np.diff(of_text))
                for k, known in enumerate(self.log_prob):
                    np.add.at(total[k], rows[first:last], by_text(np.add, known[buckets], of_text, 0))
            np.logical_or.at(letters, rows[first:last], has_letter(data[at[0]:at[-1]], at - at[0]))
        if not self.languages:
            return np.full(len(column), -1), np.zeros(len(column))
        total *= np.minimum(1, self.independent / np.maximum(grams, 1))
        odds = np.exp(total - total.max(axis=0))
        best = total.argmax(axis=0)
        return np.where(letters, best, -1), np.where(letters, odds.max(axis=0) / odds.sum(axis=0), 0.0)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return by_text(np.logical_or, _letter_table()[codes] != 0, at, False)


def fit_languages(rows: DataFrame, per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Learns from the columns text, lang and doc_id of ``rows``; rows without a language are left out.

    At most about ``per_language`` texts of each language are used, chosen by a hash
    of doc_id. Their n-grams are counted on the executors; only the counts, one per
    bucket and language, reach the driver.
    """
    labelled = rows.where(F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("doc_id").alias("pick"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    within = F.lit(False)
    for lang, n in sizes.items():
        within = within | ((F.col("lang") == lang) & (F.pmod("pick", F.lit(1 << 20)) < int(min(1, per_language / n) * (1 << 20))))

    def count(batches):
        sums = {}
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, last in blocks(offsets):
                at = offsets[first:last + 1]
                for buckets, of_text in ngram_buckets(data[at[0]:at[-1]], at - at[0]):
                    for lang in set(names[first:last]):
                        own = np.repeat(names[first:last] == lang, np.diff(of_text))
                        sums[lang] = sums.get(lang, 0) + np.bincount(buckets[own], minlength=BUCKETS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])],
                                             names=["lang", "bucket", "n"])

    counted = (labelled.where(within).select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    matrix = np.zeros((len(languages), BUCKETS))
    names = np.searchsorted(languages, counted["lang"].to_pylist()) if len(counted) else np.zeros(0, int)
    matrix[names, counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    matrix += smoothing
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def detect_languages(docs: DataFrame, model: LanguageModel, pred: str = "lang_pred", score: str = "score",
                     keep_text: bool = False) -> DataFrame:
    """Adds the predicted language and its probability to every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        best, sure = shared.value.score(column)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        return [pa.array(names[best], pa.string()), pa.array(sure)]

    fields = [T.StructField(pred, T.StringType()), T.StructField(score, T.DoubleType())]
    return map_text(docs, compute, fields, keep_text=keep_text)


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id, as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicts the language of every document, learning from the documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(0, 5)))
    found = detect_languages(docs.select("doc_id", held_out(0, 5).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """Drops documents without letters or whose likeliest language has a probability below ``least``.

    The model learns from the documents' own language labels; without any label only
    documents without letters go.
    """
    model = fit_languages(docs)
    if not model.languages:
        model = LanguageModel(["any"], np.zeros((1, BUCKETS), np.float32))
    pred, score = fresh_name(docs, "lang_pred"), fresh_name(docs, "lang_score")
    found = detect_languages(docs, model, pred, score, keep_text=True)
    return found.where((F.col(pred) != UNKNOWN) & (F.col(score) >= least)).select(*docs.columns)
