"""Exact removal of text that repeats anywhere in a corpus, by suffix order.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts anywhere else,
in the same text or another. Matches never cross texts.

1. Every string of LENGTH bytes is filed under an anchor, the smallest hash of the short
   strings inside it. Equal strings have equal anchors, and neighbouring strings mostly
   share theirs, so a text becomes a few pieces with one anchor each.
2. Anchors that occur once have no repeats. If all pieces of an anchor are equal, they
   repeat entirely. Both are decided by aggregates of hashes, without moving text.
3. The distinct pieces of other anchors are gathered in bounded buckets. Each bucket is
   sorted into a Burrows-Wheeler transform, and intervals of suffixes are extended
   backward breadth first. The extension of length k separates suffixes whose common
   prefix is k - 1 long; suffixes not separated when it stops at LENGTH are repeats.
   An anchor with too many distinct pieces for a bucket is resolved by grouping the
   hashes of its strings instead, so no bucket depends on the commonest passage.

Null and empty texts have no bytes. All offsets count UTF-8 bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import ODD, blocks, document_key, flat, hash_spans, mix, ragged
from cinerank.sources.storage import stored

LENGTH = 400
GRAM = 64
BUCKET_BYTES = 1 << 20

_TABLES = np.random.default_rng(13).integers(1, 2**63, (2, 256), dtype=np.uint64)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every start of LENGTH bytes the smallest hash of the GRAM-byte strings inside, and whether the first has it."""
    hashes, size, factor = _TABLES[0][data], 1, int(ODD)
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = size * 2, factor * factor % 2**64
    hashes = mix(hashes)
    least, size, width = hashes, 1, LENGTH - GRAM + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    return least, hashes[:len(least)] == least


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, number of strings and anchor of each run of strings with one anchor at one place.

    A run ends where its anchor leaves the string, even if the next string has an equal
    one, so no string repeats inside a run.
    """
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not counts.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = ragged(offsets[:-1], counts)
    keys, leaves = (x[at] for x in anchors(data))
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1) | leaves[:-1]
    first = np.flatnonzero(new)
    rows = np.searchsorted(offsets, at[first], "right") - 1
    return rows, at[first], np.diff(np.append(first, len(at))), keys[first]


def text_pieces(texts: DataFrame) -> DataFrame:
    """(key, version, at, strings, anchor, content) for each piece of the texts (key, version, text)."""

    def cut(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for first, last in blocks(offsets):
                part = data[offsets[first]:offsets[last]]
                rows, at, strings, keys = _pieces(part, offsets[first:last + 1] - offsets[first])
                whole = memoryview(np.ascontiguousarray(part))
                content = [xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(at.tolist(), (at + strings + LENGTH - 1).tolist())]
                own = pa.array(rows + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(own), batch.column("version").take(own), pa.array((at - (offsets[rows + first] - offsets[first])).astype(np.int64)),
                     pa.array(strings.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(np.array(content, np.uint64).view(np.int64))],
                    names=["key", "version", "at", "strings", "anchor", "content"])

    return texts.mapInArrow(cut, "key long, version long, at long, strings int, anchor long, content long")


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` (below 512) ordered by the suffixes that start there, compared to at least ``depth`` codes."""
    n, size = len(codes), 7
    padded = np.concatenate([codes.astype(np.uint64), np.zeros(size, np.uint64)])
    packed = np.zeros(n, np.uint64)
    for k in range(size):
        packed = packed << np.uint64(9) | padded[k:n + k]
    while True:
        order = np.argsort(packed)
        new = np.ones(n, np.int64)
        ranked = packed[order]
        new[1:] = ranked[1:] != ranked[:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if size >= depth or rank[order[-1]] == n:
            return order
        later = np.zeros(n, np.int64)
        later[:max(n - size, 0)] = rank[size:]
        packed, size = (rank * (n + 1) + later).astype(np.uint64), size * 2


def repeated_starts(codes: np.ndarray, length: int) -> np.ndarray:
    """Positions where a string of ``length`` codes starts that also starts elsewhere in ``codes``."""
    codes = np.append(codes + 1, 0).astype(np.uint16)
    n = len(codes)
    order = suffix_order(codes, length + 1)
    before = codes[order - 1]
    by_code = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)
    extended[by_code] = np.arange(n)
    same = before[by_code[1:]] == before[by_code[:-1]]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_code[1:][same]] = by_code[:-1][same]
    following[by_code[:-1][same]] = by_code[1:][same]

    apart = np.zeros(n + 1, bool)
    apart[0] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length + 1):
        new = ~apart[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        apart[high] = True
        sizes = high - low
        rows = ragged(low, sizes)
        firsts = rows[previous[rows] < np.repeat(low, sizes)]
        lasts = rows[following[rows] >= np.repeat(high, sizes)]
        low, high = np.sort(extended[firsts]), np.sort(extended[lasts]) + 1
    return np.sort(order[~apart[:-1] | ~apart[1:]])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(values) != 1)
    return values[np.concatenate([[0], cut + 1])], values[np.append(cut, len(values) - 1)]


def _repeats_in_bucket(bucket: pa.Table) -> pa.Table:
    """The runs of repeated strings of each piece in a bucket: (anchor, content, first, last)."""
    data, offsets = flat(bucket["piece"].combine_chunks().cast(pa.binary()))
    codes = np.zeros(len(data) + len(bucket), np.uint16)
    rows = np.repeat(np.arange(len(bucket)), np.diff(offsets))
    codes[np.arange(len(data)) + rows] = data.astype(np.uint16) + 1
    starts = offsets[:-1] + np.arange(len(bucket))
    found = repeated_starts(codes, LENGTH)
    row = np.searchsorted(starts, found, "right") - 1
    found = found[found - starts[row] <= np.diff(offsets)[row] - LENGTH]
    first, last = _runs(found) if len(found) else (found, found)
    row = np.searchsorted(starts, first, "right") - 1
    return pa.table({"anchor": bucket["anchor"].take(pa.array(row)), "content": bucket["content"].take(pa.array(row)),
                     "first": pa.array((first - starts[row]).astype(np.int32)), "last": pa.array((last - starts[row]).astype(np.int32))})


def _hashed_strings(batches):
    """(anchor, content, at, high, low): a 128-bit hash of every string of LENGTH bytes."""
    for batch in batches:
        data, offsets = flat(batch.column("piece"))
        strings = np.diff(offsets) - LENGTH + 1
        start = ragged(offsets[:-1], strings)
        rows = pa.array(np.repeat(np.arange(len(batch)), strings))
        yield pa.RecordBatch.from_arrays(
            [batch.column("anchor").take(rows), batch.column("content").take(rows), pa.array((start - np.repeat(offsets[:-1], strings)).astype(np.int32)),
             *(pa.array(hash_spans(data, start, start + LENGTH, table).view(np.int64)) for table in _TABLES)],
            names=["anchor", "content", "at", "high", "low"])


def _partly_repeated(texts: DataFrame, pieces: DataFrame, bucket_bytes: int) -> DataFrame:
    """(anchor, content, first, last): repeated strings of the pieces whose anchor has different contents."""
    distinct = pieces.groupBy("anchor", "content").agg(F.min(F.struct("key", "version", "at", "strings")).alias("at"))
    sizes = distinct.groupBy("anchor").agg(F.sum(F.col("at.strings") + LENGTH - 1).alias("bytes"))
    chosen = stored(distinct.join(sizes, "anchor").select("anchor", "content", "bytes", "at.*"), "distinct-pieces")
    wanted = chosen.groupBy("key", "version").agg(F.collect_list(F.struct("at", "strings", "anchor", "content", "bytes")).alias("wanted"))

    def cut(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for i, pieces_ in enumerate(batch.column("wanted").to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[c] for p in pieces_], pa.int64()) for c in ("anchor", "content", "bytes")]
                    + [pa.array([own[p["at"]:p["at"] + p["strings"] + LENGTH - 1].tobytes() for p in pieces_], pa.binary())],
                    names=["anchor", "content", "bytes", "piece"])

    once = texts.join(wanted, ["key", "version"]).dropDuplicates(["key", "version"])
    cuts = once.select("text", "wanted").mapInArrow(cut, "anchor long, content long, bytes long, piece binary")
    total = chosen.where(F.col("bytes") <= bucket_bytes).agg(F.sum(F.col("strings") + LENGTH - 1)).first()[0] or 0
    cuts = stored(cuts, "piece-texts")
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(int(total // bucket_bytes) + 1))
    result = "anchor long, content long, first int, last int"
    in_buckets = cuts.where(F.col("bytes") <= bucket_bytes).groupBy(bucket.alias("bucket")).applyInArrow(_repeats_in_bucket, result)
    strings = stored(cuts.where(F.col("bytes") > bucket_bytes).mapInArrow(_hashed_strings, "anchor long, content long, at int, high long, low long"), "string-hashes")
    twice = strings.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    by_hash = strings.join(twice, ["high", "low"]).select("anchor", "content", F.col("at").alias("first"), F.col("at").alias("last"))
    return in_buckets.unionByName(by_hash)


def repeated_spans(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(key, version, spans) for the documents (doc_id, text) with repeats: byte spans [start, end], not merged."""
    texts = docs.select(document_key(docs).alias("key"), F.xxhash64("text").alias("version"), "text")
    pieces = stored(text_pieces(texts), "text-pieces")
    shared = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
    shared = stored(shared.where("n > 1").select("anchor", (F.col("least") == F.col("most")).alias("equal")), "shared-anchors")
    repeated = stored(pieces.join(shared, "anchor"), "shared-pieces")
    several = repeated.where("not equal")
    copies = several.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.max("strings").alias("strings")).where("n > 1")
    ranges = _partly_repeated(texts, several, bucket_bytes).unionByName(
        copies.select("anchor", "content", F.lit(0).alias("first"), (F.col("strings") - 1).alias("last")))
    whole = repeated.where("equal").select("key", "version", F.col("at").alias("start"), (F.col("at") + F.col("strings") + LENGTH - 1).alias("end"))
    partly = several.join(ranges, ["anchor", "content"]).select(
        "key", "version", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + LENGTH).alias("end"))
    return whole.union(partly).groupBy("key", "version").agg(F.collect_set(F.array("start", "end")).alias("spans"))


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans with touching and overlapping ones joined."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without its repeated bytes, as counts and a digest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    keyed = docs.select("doc_id", document_key(docs).alias("key"), F.xxhash64("text").alias("version"), "text")
    joined = keyed.join(repeated_spans(docs), ["key", "version"], "left").select("doc_id", "text", "spans")
    kind = joined.schema["doc_id"].dataType.simpleString()

    def report(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            rows = []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                text, merged, digest, free = data[offsets[i]:offsets[i + 1]], merge_spans(spans or []), hashlib.sha256(), 0
                for start, end in merged + [[len(text), len(text)]]:
                    digest.update(text[free:start].tobytes())
                    free = end
                rows.append((len(text), sum(b - a for a, b in merged), len(merged), digest.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)), pa.array([r[3] for r in rows], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(report, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
