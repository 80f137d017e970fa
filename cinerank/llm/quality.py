"""Text quality by weak supervision: simple rules vote, and a model of their accuracy decides.

Each rule votes that a text is good, bad, or abstains. Expectation-maximisation over the
vote patterns of the whole corpus estimates how accurate each rule is without labels;
every text then gets the posterior probability of being good. The corpus is only counted
per pattern, and their number depends on the number of rules alone, so the model is fitted
on the driver and joined back as a small table.

Words are runs of characters other than ASCII white space. Null and empty texts have no
words; they fail the base rules, as do all texts under 50 words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.text import ODD, blocks, by_text, find_words, flat, hash_spans, map_text, mix
from cinerank.sources.storage import stored

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[0x20] = NOT_SPACE[0x09:0x0E] = False
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
LOWER = np.isin(np.arange(256), np.arange(0x61, 0x7B))
DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
CASED = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower", "n_digits", "n_lines")

#: Rule: (a share of the text, good up to, bad from). Between the two it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / n_words", 0.15, 0.4),
    "repeated_lines": ("n_dup_lines / if(n_lines >= 8, n_lines, null)", 0.1, 0.3),
    "capitals": ("n_upper / (n_upper + n_lower + 1)", 0.2, 0.5),
    "digits": ("n_digits / (word_chars + 1)", 0.1, 0.3),
    "long_words": ("word_chars / n_words", 12.0, 20.0),
    "short_words": ("n_words / (word_chars + 1)", 0.4, 0.6),
}


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)


def _in_repeated_windows(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each word whether it lies in a window of three words that its text has twice or more."""
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at)).astype(np.uint64)
    inside = np.zeros(len(hashes), bool)
    if len(hashes) < 3:
        return inside
    windows = mix((hashes[:-2] * ODD + hashes[1:-1]) * ODD + hashes[2:] + mix(rows[:-2]))
    whole = np.flatnonzero(rows[:-2] == rows[2:])
    order = whole[np.argsort(windows[whole])]
    same = windows[order[1:]] == windows[order[:-1]]
    for first in (order[1:][same], order[:-1][same]):
        for k in range(3):
            inside[first + k] = True
    return inside


def _measure(column: pa.Array) -> list[pa.Array]:
    data, offsets = flat(column)
    out = np.zeros((len(MEASURES), len(column)), np.int64)
    for first, last in blocks(offsets):
        at = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        start, end, words = find_words(part, at, NOT_SPACE)
        repeated = _in_repeated_windows(hash_spans(part, start, end, CASED), words)
        count = lambda table: by_text(np.add, table[part].astype(np.int64), at, 0)
        characters = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)
        lines = [_repeated_lines(part[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
        out[:, first:last] = [np.diff(words), count(characters), count(SYMBOLS), [x[0] for x in lines],
                              by_text(np.add, repeated.astype(np.int64), words, 0), count(UPPER), count(LOWER), count(DIGIT), [x[1] for x in lines]]
    return [pa.array(row) for row in out]


def measure_texts(docs: DataFrame) -> DataFrame:
    """Adds the counts MEASURES of every whole text and drops the text."""
    return map_text(docs, _measure, [T.StructField(m, T.LongType()) for m in MEASURES])


def rule_votes() -> dict:
    """One column per rule: 1 good, -1 bad, 0 abstains. Texts without words get no votes."""
    votes = {}
    for name, (share, good, bad) in RULES.items():
        value = F.expr(share.replace("/ n_words", "/ nullif(n_words, 0)"))
        votes[name] = F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)
    return votes


def fit_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over vote patterns.

    Returns for each rule the probability of a good vote on good texts and of a bad vote
    on bad texts, given that it votes, and the share of good texts. Estimates stay within
    what is known about such rules: good texts hardly ever break one, and each sees only
    one fault, so bad texts keep most of them. Without these bounds the commonest fault
    would define what is bad, and texts with other faults would count as good.
    """
    on_good, on_bad, good = np.full(votes.shape[1], 0.997), np.full(votes.shape[1], 0.2), 0.8
    for _ in range(rounds):
        p = posterior(votes, on_good, on_bad, good) * counts
        q = counts - p
        good = float(np.clip(p.sum() / max(counts.sum(), 1), 0.5, 0.8))
        on_good = np.clip((p @ (votes > 0) + 1) / (p @ (votes != 0) + 1), 0.995, 0.999)
        on_bad = np.clip((q @ (votes < 0) + 0.2) / (q @ (votes != 0) + 1), 0.15, 0.4)
    return on_good, on_bad, good


def posterior(votes: np.ndarray, on_good: np.ndarray, on_bad: np.ndarray, good: float) -> np.ndarray:
    """Probability that a text with each vote pattern is good."""
    odds = np.log(good / (1 - good)) + (votes > 0) @ np.log(on_good / (1 - on_bad)) + (votes < 0) @ np.log((1 - on_good) / on_bad)
    return 1 / (1 + np.exp(-odds))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Adds ``quality``, the posterior probability of being good, to texts with the columns MEASURES."""
    voted = measured.withColumn("votes", F.array(*rule_votes().values()))
    patterns = voted.where("n_words > 0").groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    votes = np.array([r["votes"] for r in patterns], int).reshape(-1, len(RULES))
    counts = np.array([r["n"] for r in patterns], float)
    scores = posterior(votes, *fit_accuracies(votes, counts)) if len(patterns) else []
    table = measured.sparkSession.createDataFrame(
        [(list(map(int, v)), float(s)) for v, s in zip(votes, scores)], "votes array<int>, quality double")
    return voted.join(F.broadcast(table), "votes", "left").withColumn("quality", F.coalesce("quality", F.lit(0.0))).drop("votes")


def quality_report(spark: SparkSession, base_dir: str, least: float = 0.5) -> DataFrame:
    """The measures of every document, whether it fails the base rules, and whether to keep it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(stored(measure_texts(docs), "text-measures"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= least)).alias("kept"), "quality")
