"""Arrow text columns as flat NumPy arrays, and the hashing the text operators share.

A batch of texts is one byte array plus the offset of each text, so scanning,
splitting into words and hashing run over millions of characters at once instead of
row by row. Nulls read as empty texts throughout.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
BATCH_BYTES = 1 << 22
ODD = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of a word: digits, letters and every byte of a non-ASCII character.
WORD = np.zeros(256, bool)
WORD[0x30:0x3A] = WORD[0x41:0x5B] = WORD[0x61:0x7B] = WORD[0x80:] = True

_letters = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_letters[0x41:0x5B] = _letters[0x61:0x7B]


def document_key(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> Column:
    """The document id as a long; a document without an id gets a negative one made from its text."""
    own = -F.shiftright(F.xxhash64(text).bitwiseAND(F.lit(2**63 - 1)), 1) - 1
    return F.coalesce(F.col(id_column).cast("long"), own)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def possibly_in(docs: DataFrame, wanted: DataFrame, key: str = "id", buckets: int = 1 << 20) -> DataFrame:
    """Rows of ``docs`` whose key may be among those of ``wanted``: all that are, and few others.

    The keys are reduced to at most ``buckets`` hash buckets, so the broadcast table is
    bounded. It keeps most texts that a following join would drop out of its shuffle.
    """
    bucket, own = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"), fresh_name(docs, "bucket")
    marked = wanted.select(bucket.alias(own)).distinct()
    return docs.withColumn(own, bucket).join(F.broadcast(marked), own, "left_semi").drop(own)


def give_memory_back() -> None:
    """Returns freed memory to the system. Spark keeps Python workers for later stages, which would otherwise add up."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_text(df: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], fields: list[T.StructField],
             text: str = "text", keep_text: bool = False) -> DataFrame:
    """Adds the columns ``fields`` that ``compute`` makes from the text column, a few megabytes at a time."""
    columns = [f for f in df.schema.fields if keep_text or f.name != text]
    schema = T.StructType(columns + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in blocks(flat(batch.column(text))[1], BATCH_BYTES):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in columns] + compute(part.column(text)), names=[f.name for f in schema.fields])
        batch = part = None
        give_memory_back()

    return df.mapInArrow(run, schema)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the offsets of the texts in them."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... (counts[0] numbers), then the same for the next start."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def by_text(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` reduced over each text's values; ``empty`` for a text without any."""
    out = np.full(len(offsets) - 1, empty, values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = ufunc.reduceat(values, offsets[:-1][full])
    return out


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in ``data``, and the offsets of each text's words among them."""
    inside = table[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    opens[offsets[:-1][full]] = inside[offsets[:-1][full]]
    closes[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return start, end, np.searchsorted(start, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = int(ODD), pow(int(ODD), -1, 2**64)
    grown = [np.full(n + 1, b, np.uint64) for b in (base, inverse)]
    for factors in grown:
        factors[0] = 1
    return np.multiply.accumulate(grown[0]), np.multiply.accumulate(grown[1])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray = _letters) -> np.ndarray:
    """64-bit hashes of data[start:end] for every span; by default A-Z and a-z hash alike."""
    up, down = _powers(BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column: row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
