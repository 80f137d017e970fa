"""Spelling variants: words that differ from a far more frequent word by one letter.

Two words differ by one inserted, deleted or replaced letter exactly if their common prefix and
common suffix together reach the longer word's length minus one. One of the two then covers half
of that length, so both words agree in their first or in their last half. Words are dealt by such
halves, and words with the same half are compared in tiles: two blocks of words as padded matrices
of letters, whose prefixes and suffixes are measured for all pairs at once. A half that very many
words share gives many tiles, one for each pair of its blocks, so no task gets them all.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.storage import stored

#: Runs of Latin letters, after A-Z became a-z. All of them fit in one byte of Latin-1.
LETTERS = re.compile("[a-z\\u00c0-\\u00ff]+")
MIN_LETTERS = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
# One in so many distinct words of a text loses a letter.
ERROR_RATE = 31

# Words counted before a task passes its counts on, letters in a block of a tile, and words compared at once.
COUNTED_WORDS = 200_000
BLOCK_LETTERS = 1 << 16
COMPARED_WORDS = 512
# Words of the input for each task that compares.
WORDS_PER_TASK = 20_000


def count_words(docs: DataFrame, id_column: str = "doc_id", text: str = "text", error_rate: int = ERROR_RATE) -> DataFrame:
    """(word, n): every word of at least MIN_LETTERS letters and how often it occurs.

    One in ``error_rate`` distinct words of a text loses a letter at a place drawn from a hash of the
    document's id and the word. A null text has no words; a null id counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not value.is_valid:
                    continue
                start = zlib.crc32(f"{'' if key is None else key}:".encode())
                words = LETTERS.findall(value.as_buffer().to_pybytes().lower().decode("utf-8", "replace"))
                for word, n in Counter(w for w in words if len(w) >= MIN_LETTERS).items():
                    drawn = zlib.crc32(word.encode(), start)
                    if drawn % error_rate == 0:
                        place = drawn % len(word)
                        word = word[:place] + word[place + 1:]
                        if len(word) < MIN_LETTERS:
                            continue
                    counts[word] += n
                if len(counts) >= COUNTED_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    counted = docs.select(id_column, F.col(text).cast("binary")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def tiles(words: DataFrame, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """(longer, half, i, j, block, word, n): words dealt to the tiles that compare them.

    ``longer`` is the length of the longer word of the pairs a tile looks for, ``half`` the prefix (<) or
    suffix (>) that they share. The tile (i, j) holds the blocks i and j of the words with that half.
    """
    length = F.length("word")
    size = lambda longer: F.floor(longer / 2).cast("int")
    halves = F.array(*[F.struct(longer.alias("longer"), half(size(longer)).alias("half")) for longer in (length, length + 1) for half in (
        lambda n: F.concat(F.lit("<"), F.substring("word", F.lit(1), n)), lambda n: F.concat(F.lit(">"), F.substring("word", -n, n)))])
    dealt = words.select("word", "n", F.inline(halves))
    crowded = dealt.groupBy("longer", "half").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > 1)
    many = crowded.select("longer", "half", F.ceil(F.col("words") * F.col("longer") / block_letters).cast("int").alias("blocks"))
    numbered = dealt.join(many, ["longer", "half"]).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = numbered.select("longer", "half", "word", "n", "block", other)
    return met.select("longer", "half", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "word", "n")


def letters(words: list[str], width: int, padding: int, backwards: bool = False) -> np.ndarray:
    """One row of Latin-1 codes per word, padded after its last letter (or before its first, mirrored)."""
    return np.frombuffer("".join((w[::-1] if backwards else w).ljust(width, chr(padding)) for w in words).encode("latin-1"), np.uint8).reshape(-1, width)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal leading codes for all pairs of rows."""
    equal, total = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T):
        equal &= x[:, None] == y
        if not equal.any():
            break
        total += equal
    return total


def one_edit(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For all pairs of words: whether they differ by one edit, and the length of their common prefix."""
    size_a, size_b = (np.array([len(w) for w in words], np.int32) for words in (a, b))
    width = int(max(size_a.max(), size_b.max()))
    prefix = common(letters(a, width, 0), letters(b, width, 1))
    suffix = common(letters(a, width, 0, True), letters(b, width, 1, True))
    longer, shorter = np.maximum(size_a[:, None], size_b), np.minimum(size_a[:, None], size_b)
    return (prefix + suffix >= longer - 1) & (prefix < longer) & (longer - shorter <= 1), prefix


def near_pairs(dealt: DataFrame, tasks: int) -> DataFrame:
    """(word, near, near_n): every pair of words in the tiles that differ by one edit, in both directions."""
    tile = ["longer", "half", "i", "j"]

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        words, counts = rows["word"].to_numpy(object), rows["n"].to_numpy()
        numbers = rows.groupby(tile, sort=False).ngroup().to_numpy()
        longer, block, alone = rows["longer"].to_numpy(), rows["block"].to_numpy(), (rows["i"] == rows["j"]).to_numpy()
        by_suffix = rows["half"].str.startswith(">").to_numpy()
        size = np.array([len(w) for w in words])
        slices = [slice(k, k + COMPARED_WORDS) for k in range(0, len(rows), COMPARED_WORDS)]
        for k, a in enumerate(slices):
            for b in slices[k:]:
                if numbers[b][0] > numbers[a][-1]:
                    break
                near, prefix = one_edit(words[a], words[b])
                near &= (numbers[a][:, None] == numbers[b]) & (alone[a][:, None] | (block[a][:, None] != block[b]))
                near &= np.maximum(size[a][:, None], size[b]) == longer[b]
                # A pair that shares its first half is found there.
                near &= ~by_suffix[b] | (prefix < longer[b] // 2)
                left, right = np.nonzero(np.triu(near) if a == b else near)
                left, right = left + a.start, right + b.start
                yield pd.DataFrame({"word": np.concatenate([words[left], words[right]]), "near": np.concatenate([words[right], words[left]]),
                                    "near_n": np.concatenate([counts[right], counts[left]])})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            if len(rows):
                last = (rows[tile] == rows[tile].iloc[-1]).all(axis=1).to_numpy().argmax()
                waiting = rows.iloc[last:]
                yield from compare(rows.iloc[:last])
        if waiting is not None:
            yield from compare(waiting)

    return dealt.repartition(tasks, *tile).sortWithinPartitions(*tile).mapInPandas(run, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from ``word`` through (word, form); each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of distinct words and their counts.

    ``form`` is the most frequent word one edit away (ties: the first in code-point order) if it is
    ``form_ratio`` times as frequent, ``root`` where a chain of forms ends. Words hold the letters of LETTERS.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    tasks = words.count() // WORDS_PER_TASK + 1
    near = near_pairs(tiles(words, block_letters), tasks).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= form_ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = follow_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among all words of ``documents`` that occur at least twice."""
    counted = count_words(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return spelling_variants(stored(counted.where(F.col("n") >= MIN_COUNT), "words"))
