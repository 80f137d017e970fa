"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles (fewer words: one shingle), case and
punctuation ignored. Shingles that occur again in the same document are labelled with
their occurrence number. Two documents are linked when a banded alignment of their
shingles matches, in order, at least 0.8 of all shingles that either has; classes are
the connected components of the links.

Steps:

1. Documents with the same words collapse to the one with the smallest id.
2. Every sketch entry is the pair of smallest labelled shingles under one hash, in
   text order. Documents that share an entry form a bucket.
3. Each member of a bucket is aligned with the bucket's shortest text, its hub, and linked
   if they match. If some do not, the members are dealt into smaller buckets by shingles
   drawn from those that the hub lacks, and so on until no bucket holds an unmatched member.
   A text is in at most SKETCHES * DRAWS buckets at a time, so no round lists all pairs.
4. Links are merged into components by repeated joins.

Of two near copies, at least one of which does not match a hub that is no longer than
either, both have a shingle that the hub lacks. So what many texts share cannot hide them,
and each bucket they share is another chance to draw the same shingle for both.

Documents without words (null, empty, punctuation only) are alone in their class,
unless the same non-empty text occurs again. Repeated ids count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.components import connected_components
from cinerank.llm.text import ODD, blocks, by_text, document_key, find_words, flat, fresh_name, give_memory_back, hash_spans, list_array, map_text, mix, possibly_in, ragged
from cinerank.sources.storage import stored

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
#: New buckets for each bucket of a text when its members are dealt out for the first time; later one each.
DRAWS = 4
SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * ODD)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts and the offsets of each text's shingles."""
    start, end, at = find_words(data, offsets)
    words = np.diff(at)
    padded = np.zeros(len(start) + SHINGLE * len(words), np.uint64)
    rows = np.repeat(np.arange(len(words)), words)
    padded[np.arange(len(start)) + SHINGLE * rows] = hash_spans(data, start, end)
    rolled = np.zeros(len(padded), np.uint64)
    for k in range(SHINGLE):
        rolled[:len(padded) - k] = (rolled * ODD)[:len(padded) - k] + padded[k:]
    counts = np.where(words, np.maximum(words - SHINGLE + 1, 1), 0)
    firsts = at[:-1] + SHINGLE * np.arange(len(words))
    return mix(rolled[ragged(firsts, counts)]), np.concatenate([[0], np.cumsum(counts)])


def _label_repeats(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Makes the second, third, ... occurrence of a shingle in a text differ from the first."""
    own = mix(hashes + rows.astype(np.uint64) * ODD)
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.ones(len(own), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    places = np.arange(len(own))
    nth = np.empty(len(own), np.uint64)
    nth[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mix(hashes ^ (nth * ODD))


def order_sketches(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Order MinHash sketches, one row per text: for each seed the two smallest labelled shingles, in text order."""
    none = np.uint64(2**64 - 1)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    labelled = _label_repeats(hashes, rows)
    out = np.zeros((len(at) - 1, SKETCHES), np.int64)
    for k, seed in enumerate(SEEDS):
        drawn = (labelled ^ seed) * ODD
        drawn ^= drawn >> np.uint64(29)
        least = by_text(np.minimum, drawn, at, none)
        second = by_text(np.minimum, np.where(drawn == least[rows], none, drawn), at, none)
        second = np.where(second == none, least, second)
        chosen = np.flatnonzero(drawn <= second[rows])
        later = np.ones(len(chosen), bool)
        later[:1] = False
        later[1:] = rows[chosen[1:]] == rows[chosen[:-1]]
        value = np.where(later, labelled[chosen] * ODD, labelled[chosen])
        bounds = np.searchsorted(rows[chosen], np.arange(len(at)))
        out[:, k] = mix(by_text(np.add, value, bounds, np.uint64(0))).view(np.int64)
    return out


def _fingerprints(column: pa.Array) -> list[pa.Array]:
    """Per text: a 128-bit hash of its words in order (null: nothing to compare), its shingle count and its sketch."""
    data, offsets = flat(column)
    high, low = np.zeros(len(column), np.uint64), np.zeros(len(column), np.uint64)
    counts, sketches = np.zeros(len(column), np.int64), np.zeros((len(column), SKETCHES), np.int64)
    for first, last in blocks(offsets):
        at = offsets[first:last + 1]
        hashes, of_text = shingles(data[at[0]:at[-1]], at - at[0])
        counts[first:last] = np.diff(of_text)
        place = (np.arange(len(hashes)) - np.repeat(of_text[:-1], np.diff(of_text))).astype(np.uint64)
        high[first:last] = by_text(np.add, mix(hashes ^ (place * ODD)), of_text, np.uint64(0))
        low[first:last] = by_text(np.add, mix(hashes + mix(place + np.uint64(1))), of_text, np.uint64(0))
        sketches[first:last] = order_sketches(hashes, of_text)
    for i in np.flatnonzero((counts == 0) & (np.diff(offsets) > 0)):
        digest = xxhash.xxh3_128_intdigest(data[offsets[i]:offsets[i + 1]].tobytes())
        high[i], low[i] = digest >> 64, digest & (2**64 - 1)
    nothing = np.diff(offsets) == 0
    return [pa.array(high.view(np.int64), mask=nothing), pa.array(low.view(np.int64), mask=nothing), pa.array(counts),
            list_array(sketches.ravel(), np.arange(len(column) + 1) * SKETCHES)]


def matched_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of a and b that stays within ``band`` of the diagonal.

    One bit per column of the band holds where the alignment score rises, so a row of
    the alignment is a few operations on one integer.
    """
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(a[len(a) - (n - head):][::-1] != b[len(b) - (n - head):][::-1])
    tail = int(differ[0]) if len(differ) else n - head
    columns, lines = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    if not columns or not lines:
        return head + tail
    places: dict[int, list[int]] = {}
    for i, value in enumerate(columns):
        places.setdefault(value, []).append(i)
    full = (1 << (2 * band + 1)) - 1
    level, passed = full, 0
    for j, value in enumerate(lines):
        low = j - band
        if j:
            passed += not level & 1
            level = level >> 1 | 1 << (2 * band)
        hits = 0
        for i in places.get(value, ()):
            if low <= i <= j + band:
                hits |= 1 << (i - low)
        if hits:
            met = level & hits
            level = ((level + met) | (level - met)) & full
    return head + tail + passed + (2 * band + 1 - level.bit_count())


def _compare(first: pa.Array, second: pa.Array, buckets: pa.Array, draws: int) -> list[pa.Array]:
    """Per pair of texts: the first one's shingle count, whether they match, and the first one's next buckets.

    Each of the pair's buckets leads to ``draws`` new ones, named by the smallest shingle
    under a hash of their own among those that only the first text has.
    """
    sides = []
    for column in (first, second):
        data, offsets = flat(column)
        parts = [shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in blocks(offsets)]
        sides.append([h[at[i]:at[i + 1]] for h, at in parts for i in range(len(at) - 1)])
    same, dealt = np.zeros(len(first), bool), []
    for i, (a, b) in enumerate(zip(*sides)):
        total = len(a) + len(b)
        needed = SIMILARITY / (1 + SIMILARITY) * total - 1e-9
        rows = np.repeat([0, 1], [len(a), len(b)])
        labelled = _label_repeats(np.concatenate([a, b]), rows)
        lacking = np.setdiff1d(labelled[:len(a)], labelled[len(a):])
        if len(a) - len(lacking) >= needed:
            same[i] = matched_in_order(a, b, int(total - 2 * needed) + 1) >= needed
            # The same shingles in another order differ in their sketches.
            own, other = order_sketches(np.concatenate([a, b]), np.array([0, len(a), total])).view(np.uint64)
            lacking = np.concatenate([lacking, np.setdiff1d(own, other)])
        seeds = mix(np.add.outer(buckets[i].values.to_numpy().view(np.uint64), np.arange(draws, dtype=np.uint64) * ODD).ravel())
        dealt.append(np.array([mix(lacking ^ seed).min() ^ seed for seed in seeds if len(lacking)], np.uint64))
    ends = np.cumsum([0, *map(len, dealt)])
    return [pa.array([len(a) for a in sides[0]], pa.int32()), pa.array(same),
            list_array(np.concatenate([np.zeros(0, np.uint64), *dealt]).view(np.int64), ends)]


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """Pairs (id, hub, buckets) of the members (bucket, id, shingles, same) of a bucket with its shortest text, unless all are linked already."""
    hubs = (members.groupBy("bucket").agg(F.min(F.struct("shingles", "id")).alias("least"), F.count(F.lit(1)).alias("n"), F.bool_and("same").alias("linked"))
            .where("n > 1 and not linked").select("bucket", F.col("least.id").alias("hub")))
    return members.join(hubs, "bucket").where("id != hub").groupBy("id", "hub").agg(F.collect_set("bucket").alias("buckets"))


def _links(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Links (id, hub), hub < id, between near copies among ``firsts``."""

    def compare(draws):
        def run(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("hub"), *_compare(*(batch.column(n) for n in ("text", "other", "buckets")), draws)],
                    names=["id", "hub", "shingles", "same", "dealt"])
            batch = None
            give_memory_back()
        return run

    members = firsts.where("shingles > 0").select(F.explode("sketch").alias("bucket"), "id", F.col("shingles").cast("int").alias("shingles"), F.lit(False).alias("same"))
    pairs, links, draws = stored(_pairs_with_hubs(members), "candidates"), None, DRAWS
    while links is None or not pairs.isEmpty():
        # Members of later buckets are among those of earlier ones.
        texts = stored(possibly_in(texts, pairs.select("id").union(pairs.select("hub"))), "paired-texts")
        left = pairs.join(texts, "id").select("id", "hub", "buckets", "text")
        both = left.join(texts.select(F.col("id").alias("hub"), F.col("text").alias("other")), "hub")
        compared = stored(both.select("id", "hub", "buckets", "text", "other").mapInArrow(
            compare(draws), "id long, hub long, shingles int, same boolean, dealt array<long>"), "compared")
        found = compared.where("same").select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub"))
        links, draws = found if links is None else links.union(found), 1
        pairs = stored(_pairs_with_hubs(compared.select(F.explode("dealt").alias("bucket"), "id", "shingles", "same")), "candidates")
    return links.distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document id of ``docs`` (doc_id, text): doc_id and class_id, the smallest id of its class."""
    texts = docs.select(document_key(docs).alias("id"), "text")
    fields = [T.StructField("high", T.LongType()), T.StructField("low", T.LongType()),
              T.StructField("shingles", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType()))]
    prints = stored(map_text(texts, _fingerprints, fields), "fingerprints")
    copies = prints.where("high is not null").groupBy("high", "low").agg(F.min("id").alias("first"))
    firsts = prints.join(copies, ["high", "low"]).where("id = first").dropDuplicates(["id"])
    merged = connected_components(_links(texts, firsts))
    classes = stored(copies.join(merged, copies["first"] == merged["node"], "left").select(
        "high", "low", F.coalesce("component", "first").alias("class_id")), "classes")
    known = prints.select("id", "high", "low").join(classes, ["high", "low"], "left")
    return known.groupBy(F.col("id").alias("doc_id")).agg(F.min(F.coalesce("class_id", "id")).alias("class_id"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class, once."""
    key, keep = fresh_name(docs, "key"), fresh_name(docs, "keep")
    first = near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias(keep))
    kept = docs.withColumn(key, document_key(docs)).join(first, F.col(key) == F.col(keep), "left_semi")
    return kept.dropDuplicates([key]).select(*docs.columns)
