"""Benchmark decontamination with an Aho-Corasick automaton.

Benchmark questions and answers are lower-cased and split into words; every run of
ten consecutive words is a pattern (a shorter item is one pattern). Each document is
normalised the same way and scanned once by an automaton over all patterns. Matches
are mapped back to word positions and, for callers that edit texts, to character
offsets in the original.

Benchmark texts are read in blocks of at most ``BLOCK_PATTERNS`` patterns, one automaton
each, so the memory of a task is bounded however large the benchmark is. Documents
that are null or have no words are never contaminated; nor do items without words count.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.text import WORD, flat, fresh_name, map_text

WINDOW = 10
BLOCK_PATTERNS = 200_000
NORMAL = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if WORD[b] else 0x20 for b in range(256))
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

Patterns = dict[str, list[str]]


def normal_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower case."""
    return text.translate(NORMAL).split()


def window_patterns(text: str) -> set[str]:
    """The windows of an item, as they stand in a normalised text: words between single spaces."""
    words = normal_words(text.encode())
    runs = [words[i:i + WINDOW] for i in range(max(1, len(words) - WINDOW + 1))] if words else []
    return {f" {b' '.join(run).decode('latin-1')} " for run in runs}


def pattern_blocks(benchmark: DataFrame, limit: int = BLOCK_PATTERNS) -> Iterator[Patterns]:
    """Patterns with the ids of the items they come from, streamed from ``benchmark`` (item_id, text) in blocks."""
    block: Patterns = {}
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for pattern in window_patterns(row["text"]):
            block.setdefault(pattern, []).append(row["item_id"])
        if len(block) >= limit:
            yield block
            block = {}
    if block:
        yield block


@lru_cache(maxsize=1)
def _automaton(shared) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, items in shared.value.items():
        found.add_word(pattern, (len(pattern), pattern.count(" ") - 1, items))
    found.make_automaton()
    return found


def _scan(text: bytes, automaton: ahocorasick.Automaton | None) -> tuple[int, list[int], list[str]]:
    """Number of words, and the matches as [first word, word after the last, ...] with their item ids."""
    words = normal_words(text)
    if automaton is None or not words:
        return len(words), [], []
    normal = b" " + b" ".join(words) + b" "
    spans, items, spaces = [], set(), None
    for last, (length, count, ids) in automaton.iter(normal.decode("latin-1")):
        if spaces is None:
            spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 0x20)
        first = int(np.searchsorted(spaces, last - length + 1))
        spans += [first, first + count]
        items.update(i for i in ids if i is not None)
    return len(words), spans, sorted(items)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep_text: bool = False,
                            block_patterns: int = BLOCK_PATTERNS) -> tuple[DataFrame, list[str]]:
    """Adds to each document its word count, matched word spans and matched item ids; returns their names too."""
    names = [fresh_name(docs, n) for n in ("word_count", "word_spans", "item_ids")]
    fields = [T.StructField(names[0], T.LongType()), T.StructField(names[1], T.ArrayType(T.IntegerType())),
              T.StructField(names[2], T.ArrayType(T.StringType()))]
    sc = docs.sparkSession.sparkContext
    shared = [sc.broadcast(block) for block in pattern_blocks(benchmark, block_patterns)]

    def compute(column: pa.Array) -> list[pa.Array]:
        data, at = flat(column)
        rows = [(0, [], [])] * len(column)
        for block in shared or [None]:
            automaton = _automaton(block) if block else None
            for i in range(len(column)):
                count, spans, items = _scan(data[at[i]:at[i + 1]].tobytes(), automaton)
                rows[i] = (count, rows[i][1] + spans, rows[i][2] + items)
        return [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                pa.array([sorted(set(r[2])) for r in rows], pa.list_(pa.string()))]

    return map_text(docs, compute, fields, keep_text=keep_text), names


def hit_words(spans: list[int]) -> int:
    """Number of words in the union of word spans."""
    covered, reach = 0, 0
    for first, end in sorted(zip(spans[::2], spans[1::2])):
        covered += max(0, end - max(first, reach))
        reach = max(reach, end)
    return covered


def original_spans(text: str, spans: list[int]) -> list[tuple[int, int]]:
    """Word spans as character offsets in the original text."""
    words = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in sorted(zip(spans[::2], spans[1::2]))]


def contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats ten-word windows of the benchmark."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found, _ = find_benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    schema = "doc_id {}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean".format(
        found.schema["doc_id"].dataType.simpleString())

    def summarise(batches):
        for batch in batches:
            hits = [hit_words(s) for s in batch.column("word_spans").to_pylist()]
            items = batch.column("item_ids").to_pylist()
            digests = [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("word_count"), pa.array(hits, pa.int64()),
                 pa.array([len(i) for i in items], pa.int64()), pa.array(digests), pa.array([h > 0 for h in hits])],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return found.mapInArrow(summarise, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drops documents that contain any benchmark window."""
    found, names = find_benchmark_passages(docs, benchmark, keep_text=True)
    return found.where(F.size(names[1]) == 0).select(*docs.columns)
