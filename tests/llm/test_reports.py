"""Every column of the reports on whole documents, against plain Python over the same tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from cinerank.llm import decontamination, language_id, licences, near_duplicates, personal_data, quality, repeated_text, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_document(report, texts):
    found = report.collect()
    rows = {r["doc_id"]: r for r in found}
    assert len(rows) == len(found) and set(rows) == set(texts)
    return rows


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_languages(spark, folder, texts):
    learned = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang").distinct().collect()} - {None}
    for key, row in by_document(language_id.language_predictions(spark, folder), texts).items():
        assert row["held_out"] == (zlib.crc32(str(key).encode()) % 5 == 0) and 0 <= row["score"] <= 1
        assert row["lang_pred"] in learned if any(c.isalpha() for c in texts[key]) else row["lang_pred"] == "und"


def test_toxicity(spark, folder, texts):
    for key, row in by_document(toxicity.toxicity_scores(spark, folder), texts).items():
        assert row["held_out"] == (zlib.crc32(str(key).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)


def test_removed_bytes(spark, folder, texts):
    raw = {key: text.encode() for key, text in texts.items()}
    seen = Counter(hash(t[i:i + 400]) for t in raw.values() for i in range(len(t) - 399))
    for key, row in by_document(repeated_text.remove_repeats(spark, folder), texts).items():
        text, spans = raw[key], []
        for i in range(len(text) - 399):
            if seen[hash(text[i:i + 400])] > 1:
                spans[-1:] = [(spans[-1][0], i + 400)] if spans and spans[-1][1] >= i else [*spans[-1:], (i, i + 400)]
        kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)]))
        expected = (len(text), len(text) - len(kept), len(spans), sha256(kept).hexdigest())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == expected


def test_benchmark_passages(spark, folder, texts):
    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORD.findall(lowered(item["text"] or ""))
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item["item_id"]))
    lengths = {len(w) for w in windows}
    for key, row in by_document(decontamination.contamination_report(spark, folder), texts).items():
        words, hit, items = WORD.findall(lowered(texts[key])), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected = (len(words), len(hit), len(items), digest(sorted(items)), bool(hit))
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == expected


def test_personal_data(spark, folder, texts):
    kinds = ("email", "ip", "card", "phone")
    for key, row in by_document(personal_data.personal_data_spans(spark, folder), texts).items():
        # The forms themselves are compared with their plain patterns elsewhere.
        found = [f"{kinds[k]}:{start}:{end}" for k, start, end in personal_data.known_forms(texts[key])]
        assert row["base_sha256"] == digest(found) and set(found) <= set(row["spans"].split(","))
        counts = Counter(f.split(":")[0] for f in found)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]


def test_quality_measures(spark, folder, texts):
    for key, row in by_document(quality.quality_report(spark, folder), texts).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key])
        lines = [line for line in texts[key].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[key])), len(lines) - len(set(lines)), repeated)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (row["base_failed"] and row["kept"])


PHRASES = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by", ("mit", "license"): "mit"}


def test_licence_phrases(spark, folder, texts):
    for key, row in by_document(licences.licence_report(spark, folder), texts).items():
        words = WORD.findall(lowered(texts[key]))
        found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        starts, labels = [f[0] for f in found], {f[1] for f in found}
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_equal_texts_share_a_class(spark, folder, texts):
    rows, classes = by_document(near_duplicates.document_classes(spark, folder), texts), {}
    for key, row in rows.items():
        assert row["class_id"] <= key and rows[row["class_id"]]["class_id"] == row["class_id"]
        if texts[key]:
            assert classes.setdefault(texts[key], row["class_id"]) == row["class_id"]
