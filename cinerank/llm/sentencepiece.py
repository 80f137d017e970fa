"""Encoding texts as SentencePiece ids, and decoding them again, with a relational lattice.

A text is cut into units that no piece of the vocabulary crosses: white space followed
by letters, or by other characters. Spark counts the units of the whole corpus. The
frequent ones are encoded relationally: every substring of bounded length is joined to
the piece table, the matches are grouped by unit as the edges of its lattice, and a
higher-order fold picks the path. The resulting table has at most ``TABLE_UNITS`` rows,
so it can be broadcast, and every document is encoded from it in one pass. Units outside
the table (rare ones, or longer than ``UNIT_CHARACTERS``) are folded where they stand, by
the same rule.

Two folds exist. ``merges`` joins the best-ranked adjacent pair until none is left, which
is how byte-pair vocabularies are defined; ``viterbi`` takes the path with the highest
total score, for unigram vocabularies. Characters without a piece become byte pieces.

Null and empty texts have no ids and decode to an empty text. U+2581, the character that
stands for a space in pieces, decodes to a space.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.text import fresh_name, map_text
from cinerank.sources.storage import stored

SPACE = "▁"
TABLE_UNITS = 300_000
UNIT_CHARACTERS = 32
MODEL_FILE = "piece_bpe_32k.model"

#: Letters, apart from the superscript two, which byte-pair vocabularies join to punctuation.
_LETTER = r"[^\W\d_²]"
UNIT = re.compile(rf"{SPACE}*(?:{_LETTER}+|(?:(?!{_LETTER})[^{SPACE}])+)|{SPACE}+")


PART = re.compile(" +[^ ]*")
MEMORY = 120_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``first_byte`` is the id of the piece for byte 0."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int
    plain: tuple[bool, ...]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Reads a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = tuple(not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids)
        return cls(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), model.piece_to_id("<0x00>"), plain)

    def __post_init__(self):
        crossing = [p for p, plain in zip(self.pieces, self.plain) if plain and len(p) > 1 and not UNIT.fullmatch(p)]
        if crossing:
            raise ValueError(f"pieces that join letters to other characters are not supported: {crossing[:5]}")

    @cached_property
    def ids(self) -> dict[str, int]:
        """Id of each piece that stands for text."""
        return {p: i for i, (p, plain) in enumerate(zip(self.pieces, self.plain)) if plain}

    @cached_property
    def ranks(self) -> dict[str, float]:
        """Order in which pieces are merged: the lowest first."""
        return {p: -self.scores[i] for p, i in self.ids.items()}

    @cached_property
    def contents(self) -> list[bytes]:
        """What each id decodes to."""
        out = [p.replace(SPACE, " ").encode() if plain else b"" for p, plain in zip(self.pieces, self.plain)]
        out[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return out


def parts(text: str) -> list[str]:
    """The text cut before every run of spaces, each part without the first space of its run."""
    if not text:
        return []
    return [p[1:] for p in PART.findall(f" {text}")] if text[0] == " " or "  " in text else text.split(" ")


def units(part: str) -> list[str]:
    """The units of one part, with the space before it."""
    return UNIT.findall(SPACE + part.replace(" ", SPACE))


def merge_unit(unit: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of one unit: the best-ranked adjacent pair is merged, leftmost first, until no pair is a piece."""
    tokens = _merge_by_scan(unit, vocabulary.ranks) if len(unit) <= 200 else _merge_by_queue(unit, vocabulary.ranks)
    ids, out = vocabulary.ids, []
    for token in tokens:
        known = ids.get(token)
        out += [known] if known is not None else [vocabulary.first_byte + b for b in token.encode()]
    return out


def _merge_by_scan(unit: str, ranks: dict[str, float]) -> list[str]:
    """Merges with a list of the ranks of all adjacent pairs: fastest for words."""
    never = float("inf")
    tokens = list(unit)
    pairs = [ranks.get(a + b, never) for a, b in zip(tokens, tokens[1:])]
    while pairs and (best := min(pairs)) < never:
        i = pairs.index(best)
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(tokens[i - 1] + tokens[i], never)
        if i < len(pairs):
            pairs[i] = ranks.get(tokens[i] + tokens[i + 1], never)
    return tokens


def _merge_by_queue(unit: str, ranks: dict[str, float]) -> list[str]:
    """Merges with a priority queue: for long runs, as in scripts without spaces."""
    ends, before, after = list(range(1, len(unit) + 1)), list(range(-1, len(unit) - 1)), list(range(1, len(unit) + 1))
    queue: list[tuple[float, int, int]] = []

    def offer(left: int) -> None:
        right = after[left]
        if right < len(unit) and (rank := ranks.get(unit[left:ends[right]])) is not None:
            heapq.heappush(queue, (rank, left, ends[right]))

    for i in range(len(unit) - 1):
        offer(i)
    while queue:
        _, left, end = heapq.heappop(queue)
        right = after[left] if ends[left] else len(unit)
        if right >= len(unit) or ends[right] != end:
            continue
        ends[left], after[left], ends[right] = end, after[right], 0
        if after[left] < len(unit):
            before[after[left]] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [unit[start:end] for start, end in enumerate(ends) if end]


def count_units(docs: DataFrame) -> DataFrame:
    """(unit, n) over all texts; units longer than UNIT_CHARACTERS are left out."""

    def table(seen: Counter[str]) -> pa.RecordBatch:
        counts: Counter[str] = Counter()
        for part, n in seen.items():
            for unit in units(part):
                counts[unit] += n
        short = {u: n for u, n in counts.items() if len(u) <= UNIT_CHARACTERS}
        return pa.RecordBatch.from_arrays([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())], names=["unit", "n"])

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(parts(text.as_py()))
                if len(seen) > 2 * MEMORY:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    return docs.select("text").mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def frequent_units(counts: DataFrame, most: int = TABLE_UNITS) -> DataFrame:
    """The units above the lowest count that leaves at most ``most`` of them."""
    level = F.least(F.col("n"), F.lit(100_000))
    histogram = sorted(((r["level"], r["units"]) for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("units")).collect()), reverse=True)
    total, least = 0, None
    for value, here in histogram:
        total += here
        if total > most:
            break
        least = value
    return counts.where(F.lit(least is not None) & (F.col("n") >= (least or 0))).select("unit")


def _merges(spans: Column, length: Column) -> Column:
    """Ends and starts of the tokens of a unit after all merges; ``spans`` maps 64 * start + end to (score, id)."""

    def merge(cuts: Column, _: Column) -> Column:
        score = lambda i: spans[F.get(cuts, i - 1) * 64 + F.get(cuts, i + 1)]["score"]
        pairs = F.transform(cuts, lambda cut, i: F.struct(score(i).alias("score"), (-i).alias("at")))
        best = F.array_max(F.filter(pairs, lambda p: p["score"].isNotNull()))
        return F.when(best.isNull(), cuts).otherwise(F.filter(cuts, lambda cut, i: i != -best["at"]))

    return F.aggregate(F.sequence(F.lit(1), length), F.sequence(F.lit(0), length), merge)


def _viterbi(spans: Column, length: Column) -> Column:
    """Cuts of the path with the highest total score; a character without a piece costs more than any piece."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("cuts")))

    def extend(best: Column, end: Column) -> Column:
        def path(from_: Column) -> Column:
            own = spans[from_ * 64 + end]["score"]
            unknown = F.when(from_ == end - 1, F.lit(-1e6))
            last = F.get(best, from_)
            return F.struct((last["score"] + F.coalesce(own, unknown)).alias("score"), F.concat(last["cuts"], F.array(end)).alias("cuts"))

        paths = F.filter(F.transform(F.sequence(F.lit(0), end - 1), path), lambda p: p["score"].isNotNull())
        return F.concat(best, F.array(F.array_max(paths)))

    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), start, extend), -1)["cuts"]


def encode_units(words: DataFrame, vocabulary: Vocabulary, fold: str = "merges") -> DataFrame:
    """(unit, ids) for distinct units of at most UNIT_CHARACTERS characters."""
    spark = words.sparkSession
    rows = pa.table({"piece": list(vocabulary.ids), "id": pa.array(vocabulary.ids.values(), pa.int32()),
                     "score": [vocabulary.scores[i] for i in vocabulary.ids.values()]})
    pieces = spark.createDataFrame(rows)
    longest = max(map(len, vocabulary.ids), default=1)
    spread = words.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "unit")
    starts = spread.select("unit", F.length("unit").alias("length"), F.explode(F.sequence(F.lit(0), F.length("unit") - 1)).alias("start"))
    parts = starts.select("unit", "start", F.explode(F.sequence(F.col("start") + 1, F.least("length", F.col("start") + longest))).alias("end"))
    parts = parts.withColumn("piece", F.expr("substring(unit, start + 1, end - start)"))
    edges = parts.join(F.broadcast(pieces), "piece", "left").where("id is not null or end = start + 1")
    lattice = edges.groupBy("unit").agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("start") * 64 + F.col("end"), F.struct("score", "id")))).alias("spans"))
    cuts = {"merges": _merges, "viterbi": _viterbi}[fold](F.col("spans"), F.length("unit"))
    path = lattice.select("unit", "spans", cuts.alias("cuts"))

    def token(start: Column, i: Column) -> Column:
        end = F.get("cuts", i + 1)
        code = F.hex(F.substr("unit", start + 1, F.lit(1)))
        as_bytes = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)),
                               lambda at: F.conv(F.substr(code, at, F.lit(2)), 16, 10).cast("int") + vocabulary.first_byte)
        known = F.col("spans")[start * 64 + end]["id"]
        return F.when(end.isNull(), F.array().cast("array<int>")).when(known.isNotNull(), F.array(known)).otherwise(as_bytes)

    return path.select("unit", F.flatten(F.transform("cuts", token)).alias("ids"))


@lru_cache(maxsize=1)
def _unit_table(shared) -> tuple[dict[str, bytes], Vocabulary]:
    """The broadcast unit table as a dictionary from unit to its ids as bytes."""
    names, offsets, ids, vocabulary = shared.value
    known = {u: ids[a:b].tobytes() for u, a, b in zip(names.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())}
    return known, vocabulary


def _encoder(docs: DataFrame, vocabulary: Vocabulary, table_units: int):
    """A function from a text to its ids as bytes, for use in tasks."""
    counts = stored(count_units(docs), "unit-counts")
    table = encode_units(frequent_units(counts, table_units), vocabulary).toArrow()
    lists = pa.concat_arrays(table["ids"].chunks) if len(table) else pa.array([], pa.list_(pa.int32()))
    names = pa.concat_arrays(table["unit"].chunks) if len(table) else pa.array([], pa.string())
    shared = docs.sparkSession.sparkContext.broadcast(
        (names, np.asarray(lists.offsets), np.asarray(lists.values, np.int32), vocabulary))
    recent: dict[str, bytes] = {}

    def encode_text(text: str | None) -> bytes:
        known, pieces = _unit_table(shared)
        if len(recent) > MEMORY:
            recent.clear()
        out = []
        for part in parts(text or ""):
            ids = recent.get(part)
            if ids is None:
                ids = recent[part] = b"".join([known.get(u) or np.array(merge_unit(u, pieces), np.int32).tobytes() for u in units(part)])
            out.append(ids)
        return b"".join(out)

    return encode_text


def _id_lists(texts: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), np.int32)))


def encode(docs: DataFrame, vocabulary: Vocabulary, name: str = "token_ids", keep_text: bool = False,
           table_units: int = TABLE_UNITS) -> DataFrame:
    """Adds the ids of every whole text of ``docs`` as an array column."""
    encode_text = _encoder(docs, vocabulary, table_units)
    return map_text(docs, lambda column: [_id_lists([encode_text(t.as_py()) for t in column])],
                    [T.StructField(name, T.ArrayType(T.IntegerType()))], keep_text=keep_text)


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that a sequence of ids stands for."""
    contents = vocabulary.contents
    return b"".join([contents[i] for i in ids.tolist()]).decode(errors="replace")[1:]


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Adds the text that the ids of each row stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())])

    def run(batches):
        for batch in batches:
            texts = [decode_ids(np.asarray(row.values if row.is_valid else [], int), shared.value) for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def default_vocabulary() -> Vocabulary:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every row of ``docs`` with its ids, their number, and whether they decode to the text (null: empty)."""
    encode_text, shared = _encoder(docs, vocabulary, TABLE_UNITS), docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(column: pa.Array) -> list[pa.Array]:
        encoded, same = [], []
        for value in column:
            text = value.as_py() or ""
            encoded.append(encode_text(text))
            same.append(decode_ids(np.frombuffer(encoded[-1], np.int32), shared.value) == text)
        return [_id_lists(encoded), pa.array([len(e) // 4 for e in encoded], pa.int64()), pa.array(same)]

    names = [fresh_name(docs, n) for n in ("token_ids", "n_tokens", "round_trip")]
    kinds = [T.ArrayType(T.IntegerType()), T.LongType(), T.BooleanType()]
    return map_text(docs, compute, [T.StructField(n, k) for n, k in zip(names, kinds)], keep_text=True)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_vocabulary()).drop("text")
