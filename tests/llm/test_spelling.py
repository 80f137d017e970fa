"""Spelling variants against plain Python over all pairs of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

from cinerank.llm import spelling


def damaged_words(rows):
    counts = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            drawn = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if drawn % 31 == 0:
                place = drawn % len(word)
                word = word[:place] + word[place + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def variants(counts):
    def one_letter_less(w):
        return {w[:i] + w[i + 1:] for i in range(len(w))}

    shorter, near = {}, {w: set() for w in counts}
    for word in counts:
        for rest in one_letter_less(word) | {word}:
            shorter.setdefault(rest, []).append(word)
    for group in shorter.values():
        for a in group:
            near[a] |= {b for b in group if a != b and (len(a) != len(b) or sum(x != y for x, y in zip(a, b)) == 1)}
    best = {w: min(near[w], key=lambda b: (-counts[b], b), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    found = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_words_of_a_table(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    found = spelling.document_spellings(spark, f"{data_root}/{folder}")
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, found.collect())) == variants(damaged_words(rows))


@pytest.mark.parametrize("block_letters", [40, 1 << 16])
def test_chains_ties_and_crowded_halves(spark, block_letters):
    """Made-up words: many share a half, some are very long, and a variant of a variant leads to the last form."""
    counts = {"letters" + a + b: 2 for a in "abcdefgh" for b in "ijklmnop"} | {"lettersai": 20, "lettersa": 300, "letter" + "é" * 9: 4, "x" * 5000: 50, "x" * 4999: 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = set(map(tuple, spelling.spelling_variants(words, block_letters=block_letters).collect()))
    assert found == variants(counts)
    assert ("lettersbi", "lettersai", "lettersa", 2, 14, 20) in found


def test_odd_texts(spark):
    rows = [(1, None), (1, ""), (None, "Strange strange STRANGE"), (2, "sträng×÷ß " * 2), (3, "y" * 100_000), (3, "y" * 100_000), (4, "1234567 !?")]
    docs = spark.createDataFrame([(*r, 0, "w") for r in rows], "doc_id long, text string, n int, word string")
    counted = {r["word"]: r["n"] for r in spelling.count_words(docs).where(f"n >= {spelling.MIN_COUNT}").collect()}
    assert counted == damaged_words(rows)
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
