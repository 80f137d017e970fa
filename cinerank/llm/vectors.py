"""Embedding vectors as integers, in columns that NumPy reads without copying.

A component c becomes floor(256 c), so sums and inner products are exact. Vectors that are
null or hold a null or non-finite component take no part. A vector shorter than the longest
of its table is read as if zeros followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cinerank.llm.text import by_text, flat, ragged

SCALE = 256
# Vectors in one row of a packed table.
PACKED_ROWS = 4096


def scaled(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors take part, and the offsets and integer components of those."""
    lists = column.cast(pa.large_list(pa.float64()))
    counts = np.asarray(lists.value_lengths().fill_null(0))
    values = np.asarray(lists.flatten().fill_null(np.nan), np.float64)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    usable = by_text(np.logical_and, np.isfinite(values), offsets, True) & np.asarray(lists.is_valid())
    whole = values if usable.all() else values[ragged(offsets[:-1][usable], counts[usable])]
    components = np.clip(np.floor(SCALE * whole), -2.0**63, 2.0**63 - 1024).astype(np.int64)
    return usable, np.concatenate([[0], np.cumsum(counts[usable])]), components


def binary_rows(offsets: np.ndarray, components: np.ndarray) -> pa.Array:
    """A binary column: row i holds components[offsets[i]:offsets[i + 1]]."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64) * 8), pa.py_buffer(components)]).cast(pa.binary())


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` integers per value of such a binary column."""
    data, offsets = flat(column)
    components, counts = data.view(np.int64), np.diff(offsets) // 8
    if (counts == width).all():
        return components.reshape(len(column), width)
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < counts[:, None]] = components
    return matrix


def exact_dots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x`` with ``y`` or with its rows, as Python integers of any size."""
    largest = [max(int(a.max(initial=0)), -int(a.min(initial=0))) for a in (x, y)]
    kind = np.int64 if largest[0] * largest[1] * x.shape[1] < 2**63 else object
    return (x.astype(kind) * y.astype(kind)).sum(axis=1).astype(object)


def integer_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, x): the vectors that take part, as binary columns of 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, offsets, components = scaled(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), binary_rows(offsets, components)], names=["id", "x"])

    schema = T.StructType([T.StructField("id", df.schema[id_column].dataType), T.StructField("x", T.BinaryType())])
    return df.select(id_column, vector).mapInArrow(run, schema)
