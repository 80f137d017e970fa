"""Personal data: known forms, and identifiers found by the contexts they stand in.

E-mail and IP addresses, payment cards and phone numbers are found by their form. They
and long random-looking keys are the seeds of a bootstrap: a seed that follows a label
such as ``"token": "`` or words such as ``number is`` supports them as a pattern. Spark scores
the graph of patterns and values in rounds: a pattern is trusted as far as its values are,
a value as far as the other patterns it was seen with, so that no pattern vouches for itself.
Other values with digits that follow a trusted pattern are then personal data too.

Null and empty texts have no spans. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.text import document_key, fresh_name, give_memory_back, map_text
from cinerank.sources.storage import stored

#: Kinds in the order in which spans are listed; the last is found by context only.
KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGITS = re.compile(r"[0-9]+")
VALUE_TAIL = re.compile(r"[A-Za-z0-9_./+-]*+")
VALUE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_./+-"
#: A word and a sign, as in JSON or settings, or else the last two words before a value.
LABEL = re.compile(r"([^\W\d_]+)[\"']?[ \t]*([:=#]+)[ \t]*[\"'(]?$|((?:[^\W\d_]+ )?[^\W\d_]+) $")

ROUNDS = 3
ROWS_AT_ONCE = 500
TRUST = 0.7
SUPPORT = 5
# A shorter value identifies nobody, whatever it follows.
MIN_VALUE = 5


def luhn(digits: str) -> bool:
    """Whether the payment card checksum holds."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, found from each @ outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, domain.end()))
        at = text.find("@", free)
    return found


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that is personal data by its form."""
    spans = [(0, *s) for s in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def labelled_values(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str, str]]:
    """(kind or -1, start, end, pattern, value) of each value with digits that follows a label."""
    kinds = {start: (kind, end) for kind, start, end in spans}
    found, free = [], 0
    for m in DIGITS.finditer(text):
        if m.start() < free:
            continue
        near = text[free:m.start()]
        start = m.start() - len(near) + len(near.rstrip(VALUE))
        free = VALUE_TAIL.match(text, m.end()).end()
        label = LABEL.search(text[max(0, start - 80):start])
        if not label:
            continue
        kind, free = kinds.get(start, (-1, free))
        value = text[start:free]
        if kind < 0 and len(value) >= 24 and sum(map(str.isdigit, value)) >= 6 <= sum(map(str.isalpha, value)):
            kind = 4
        found.append((kind, start, free, label[1].lower() + label[2] if label[1] else label[3].lower(), value))
    return found


_SPANS = T.ArrayType(T.ArrayType(T.IntegerType()))
_VALUES = T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()),
                                    T.StructField("end", T.IntegerType()), T.StructField("pattern", T.StringType()),
                                    T.StructField("value", T.StringType())]))
_VALUE_NAMES = ["kind", "start", "end", "pattern", "value"]


def _extract(column: pa.Array) -> list[pa.Array]:
    spans, values = [], []
    for text in column.to_pylist():
        own = known_forms(text or "")
        spans.append(own)
        values.append([dict(zip(_VALUE_NAMES, v)) for v in labelled_values(text or "", own)])
    item = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string())])
    return [pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(values, pa.list_(item))]


def trusted_patterns(values: DataFrame) -> DataFrame:
    """Patterns (pattern, kind) worth trusting, from the labelled values (pattern, value, kind).

    Only one row per pattern and value is kept, so repeated documents add no weight. A
    pattern needs the support of SUPPORT different seeds of its commonest kind.
    """
    graph = stored(values.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-graph")
    votes = graph.where("kind >= 0").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    kinds = votes.groupBy("pattern").agg(F.max(F.struct("seeds", "kind")).alias("top")).where(F.col("top.seeds") >= SUPPORT)
    scored = graph.join(kinds, "pattern").select("pattern", "value", F.col("top.kind").alias("label"), "kind",
                                                 (F.col("kind") >= 0).cast("double").alias("trust"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("trust").alias("confidence"))
        judged = scored.join(patterns, "pattern")
        everywhere = judged.groupBy("value").agg(F.sum("confidence").alias("total"), F.count(F.lit(1)).alias("n"))
        others = F.coalesce(F.try_divide(F.col("total") - F.col("confidence"), F.col("n") - 1), F.lit(0.0))
        scored = stored(judged.join(everywhere, "value").select(
            "pattern", "value", "label", "kind", F.when(F.col("kind") >= 0, 1.0).otherwise(others).alias("trust")), "pattern-scores")
    return scored.groupBy("pattern").agg(F.max("label").alias("label"), F.avg("trust").alias("confidence")).where(F.col("confidence") >= TRUST).select("pattern", "label")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(key, version, known, found) for the documents (doc_id, text): spans by form and by context.

    ``version`` is a hash of the text, so that documents sharing an id stay apart.
    """
    texts = docs.select(document_key(docs).alias("key"), F.xxhash64("text").alias("version"), "text")
    read = stored(map_text(texts, _extract, [T.StructField("known", _SPANS), T.StructField("values", _VALUES)]), "personal-data")
    values = read.select("key", "version", F.inline("values"))
    unknown = values.where(f"(kind < 0 or kind = 4) and length(value) >= {MIN_VALUE}").join(trusted_patterns(values.select("pattern", "value", "kind")), "pattern")
    found = unknown.groupBy("key", "version").agg(F.collect_set(F.array("label", "start", "end")).alias("found"))
    return read.select("key", "version", "known").join(found, ["key", "version"], "left")


def _listed(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(map(tuple, spans)))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """All personal data of every document, with counts and a digest of what is known by form."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")

    def report(batches):
        for batch in batches:
            known = batch.column("known").to_pylist()
            found = batch.column("found").to_pylist()
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in known], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in known]
            everything = [_listed({*map(tuple, spans), *map(tuple, more or [])}) for spans, more in zip(known, found)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *counts, pa.array(digests, pa.string()), pa.array(everything, pa.string())],
                                             names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find_personal_data(docs).mapInArrow(
        report, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask(text: str | None, spans) -> str | None:
    """The text with each span replaced by its kind, as in ``<email>``; of overlapping spans the first counts."""
    if not text or not spans:
        return text
    out, free = [], 0
    for start, end, kind in sorted((s[1], s[2], s[0]) for s in spans):
        if start >= free:
            out += [text[free:start], f"<{KINDS[kind]}>"]
        free = max(free, end)
    return "".join(out) + text[free:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replaces all personal data in the text of every document; rows and other columns stay."""
    key, version, own, found = (fresh_name(docs, n) for n in ("key", "version", "key_of_spans", "found"))
    spans = find_personal_data(docs).where("found is not null or size(known) > 0").dropDuplicates(["key", "version"]).select(
        F.col("key").alias(own), F.col("version").alias(f"{version}_of_spans"),
        F.concat("known", F.coalesce("found", F.array().cast(_SPANS))).alias(found))
    joined = docs.withColumns({key: document_key(docs), version: F.xxhash64("text")}).join(
        spans, (F.col(key) == F.col(own)) & (F.col(version) == F.col(f"{version}_of_spans")), "left").select(*docs.columns, found)
    schema = docs.schema

    def replace(batches):
        for whole in batches:
            for batch in (whole.slice(start, ROWS_AT_ONCE) for start in range(0, len(whole), ROWS_AT_ONCE)):
                texts = [mask(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column(found).to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if f.name == "text" else batch.column(f.name) for f in schema.fields],
                                                 names=schema.names)
        whole = batch = texts = None
        give_memory_back()

    return joined.mapInArrow(replace, schema)
