"""The text operators against brute force, exact round trips and held-out rows, on small made-up documents."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library

from cinerank.llm import (decontamination, html_extraction, language_id, licences, near_duplicates, personal_data, quality, repeated_text,
                          sentencepiece, toxicity)
from llm_prose import prose


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_languages_of_new_texts(spark):
    words = {"aa": ["thing", "other", "weather", "north"], "bb": ["quelle", "aussi", "beau", "loin"]}
    choose = random.Random(1)
    rows = [(i, " ".join(choose.choices(words[lang], k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language_id.detect_languages(documents(spark, ["Northern weathers, others!", "AUSSI LOIN QUELLE", "12 !", None]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["aa", "bb", "und", "und"]
    assert found[0]["score"] > 0.9 and found[3]["score"] == 0


def longest_common(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in itertools.product(range(len(a)), range(len(b))):
        table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def test_banded_alignment_is_exact_in_a_wide_band():
    random_ = np.random.default_rng(2)
    for _ in range(60):
        a, b = random_.integers(0, 6, random_.integers(0, 25)), random_.integers(0, 6, random_.integers(0, 25))
        assert near_duplicates.matched_in_order(a, b, 30) == longest_common(a, b)
        assert near_duplicates.matched_in_order(a, b, 2) <= longest_common(a, b)


def test_near_copies_share_a_class_and_others_do_not(spark):
    text = prose(3, 300)
    near = [re.sub(r"^(\S+ ){%d}\S+" % k, lambda m: m[0] + " changed", text, count=1) for k in (5, 60, 130)]
    shared = [f"{prose(40 + k, 150)} {prose(5, 60)}" for k in range(6)]
    texts = [text, *near, text.upper(), *shared, *[prose(6, 80)] * 40]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [classes[i] for i in range(5)] == [0] * 5
    assert [classes[i] for i in range(5, 11)] == list(range(5, 11))
    assert {classes[i] for i in range(11, 51)} == {11}


def test_near_copies_are_found_among_texts_that_share_a_long_passage(spark):
    """Made-up words: every text of a group has the group's passage, but only the last two are near copies."""
    def words(name, n):
        return [f"{name}w{i}" for i in range(n)]

    texts, pairs = [], []
    for group in range(20):
        passage = words(f"g{group}", 176)
        texts += [" ".join(passage + words(f"g{group}t{i}", 28)) for i in range(100)]
        texts += [" ".join(passage + words(f"g{group}pair", 14) + words(f"g{group}{end}", 14)) for end in ("left", "right")]
        pairs.append((len(texts) - 2, len(texts) - 1))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [p for p in pairs if classes[p[0]] != classes[p[1]]] == []
    assert len(set(classes.values())) == len(texts) - len(pairs)


@pytest.mark.parametrize("block", [1, 100_000])
def test_benchmark_windows(spark, block):
    items = spark.createDataFrame([(7, "The quick one, two three four five six seven eight nine ten"), (8, "Only three words")], "item_id long, text string")
    docs = documents(spark, ["x THE quick one two three four five six seven eight y", "the quick one two three", "so only THREE words; only three words", None])
    found, names = decontamination.find_benchmark_passages(docs, items, keep_text=True, block_patterns=block)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i][names[2]] for i in range(4)] == [["7"], [], ["8"], []]
    assert decontamination.hit_words(rows[0][names[1]]) == 10 and decontamination.hit_words(rows[2][names[1]]) == 6
    start, end = decontamination.original_spans(rows[2]["text"], rows[2][names[1]])[0]
    assert rows[2]["text"][start:end] == "only THREE words"


FORMS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_known_forms_match_their_plain_patterns():
    choose = random.Random(4)
    digits = lambda m: re.sub(r"\D", "", m[0])
    good = (lambda m: True, lambda m: all(int(p) < 256 for p in m[0].split(".")),
            lambda m: 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15)
    for _ in range(5000):
        text = "".join(choose.choices("a1@.-_+ 23(é", k=40))
        expected = [(k, *m.span()) for k, form in enumerate(FORMS) for m in re.finditer(form, text) if good[k](m)]
        assert personal_data.known_forms(text) == expected


def test_contexts_reveal_unseen_identifiers(spark):
    # Invented contact lines: the label is learned from addresses that are complete.
    texts = [f"{prose(k, 20)} host: 10.0.{k}.{k} and" for k in range(12)] + ["see host: 10-77-3x today", "version 10-77-3x", None]
    masked = [r["text"] for r in personal_data.mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0].endswith("host: <ip> and")
    assert masked[12:] == ["see host: <ip> today", "version 10-77-3x", None]


def test_long_identifiers_are_masked_whole(spark):
    # Made-up keys, not real credentials.
    keys = [f"{k}abcdef" * 5 for k in range(10, 22)] + ["7" + "x" * 603, "y" * 300 + "7" + "z" * 300]
    masked = personal_data.mask_personal_data(documents(spark, [f'token = "{key}" end' for key in keys])).collect()
    assert {r["text"] for r in masked} == {'token = "<secret>" end'}


def test_contexts_are_trusted_by_outside_evidence_only(spark):
    # Made-up keys and numbers, not real credentials.
    keys = [f"{k}abcdefg" * 4 for k in range(10, 40)]
    texts = [f'{{"token": "{key}"}} The passport number is {key}. entry id: {key} done' for key in keys]
    others = ['{"token": "a77b12c"}', "my passport number is X012345 today", *[f"entry id: {k * 1117} done" for k in range(100)], "the number is 12"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents(spark, texts + others)).collect()}
    assert masked[30] == '{"token": "<secret>"}' and masked[31] == "my passport number is <secret> today"
    assert [masked[k] for k in range(32, 133)] == others[2:]


def test_tokens_equal_the_reference_encoder(spark):
    vocabulary = sentencepiece.default_vocabulary()
    reference = library.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece.MODEL_FILE))
    choose = random.Random(5)
    texts = ["".join(choose.choices(["th", "e", " ", "  ", "in", "12", ".", "\n", "é", "漢", "😀", "ing", "(", "The", "\t"], k=12)) for _ in range(300)]
    for units in (1, 100_000):
        encoded = sentencepiece.encode(documents(spark, texts), vocabulary, table_units=units)
        for row in sentencepiece.decode(encoded, vocabulary).collect():
            assert row["token_ids"] == reference.encode(texts[row["doc_id"]]) and row["decoded"] == texts[row["doc_id"]]


def test_viterbi_finds_the_best_path(spark):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -2.2, "aba": -6.5, "▁a": -2.6, "bab": -4.0}
    vocabulary = sentencepiece.Vocabulary(tuple(pieces), tuple(pieces.values()), 100, (True,) * len(pieces))
    units = ["▁" + "".join(p) for n in (1, 3, 5) for p in itertools.product("ab", repeat=n)]

    def best(unit):
        return max(((pieces[unit[:k]] + best(unit[k:])) for k in range(1, len(unit) + 1) if unit[:k] in pieces), default=-1e9) if unit else 0.0

    for row in sentencepiece.encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), vocabulary, "viterbi").collect():
        names = [vocabulary.pieces[i] for i in row["ids"]]
        assert "".join(names) == row["unit"] and sum(pieces[n] for n in names) == pytest.approx(best(row["unit"]))


@pytest.mark.parametrize("bucket", [1, 1 << 20])
def test_repeated_bytes(spark, bucket):
    passage, other = prose(7, 90), prose(8, 80)
    texts = [prose(9, 50) + passage, passage + prose(10, 70), "é" + passage[3:] + other, other[:450] + prose(11, 9), "ab" * 400, prose(12, 200), None, "short"]
    raw = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - 399):
            starts[text[i:i + 400]] = starts.get(text[i:i + 400], 0) + 1
    expected = {k: {j for i in range(len(t) - 399) if starts[t[i:i + 400]] > 1 for j in range(i, i + 400)} for k, t in enumerate(raw)}
    found = {r["key"]: r["spans"] for r in repeated_text.repeated_spans(documents(spark, texts), bucket).collect()}
    for k, bytes_ in expected.items():
        assert {j for a, b in found.get(k, []) for j in range(a, b)} == bytes_


def test_toxic_words_are_learned(spark):
    choose = random.Random(6)
    rows = [(i, f"{prose(100 + i, 40)} {choose.choice(['nasty', 'horrid']) if i % 3 == 0 else ''} {prose(900 + i, 10)}", "en", int(i % 3 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:180], "doc_id long, text string, lang string, toxic int"))
    scores = model.score(pa.array([r[1] for r in rows[180:]] + ["", None]))
    right = (scores[:60] >= toxicity.CUT) == np.array([r[3] == 1 for r in rows[180:]])
    assert right.mean() > 0.9 and (scores[60:] < toxicity.CUT).all()


def test_site_templates_and_menus_go(spark):
    page = "<title>t</title><nav>menu</nav><div id=x><span>Site motto</span></div><div><h2>Head &amp; {0}</h2><p>One<br>two {0}<p>Three</div><div class='side sidebar'>s</div>"
    rows = [(k, f"https://Site.example/{k}", page.format(k)) for k in range(12)] + [(12, "https://other.example/", page.format(12)), (13, None, None),
            (14, "x", "<div>out</div><article><header>T</header>in &lt;b&gt;</article><script>var a='</p>'</script>")]
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head & 3\nOne two 3\nThree"
    assert found[12] == "Site motto\nHead & 12\nOne two 12\nThree"
    assert found[13] == "" and found[14] == "T\nin <b>"


def test_boxes_on_few_of_many_pages_go(spark):
    """Made-up pages: a box on a quarter of them, a passage that articles quote, and one article at many addresses."""
    def page(k):
        box = "<div>Our <b>new</b> app</div>" if k % 4 == 0 else ""
        return f"<article><div><p>Own <i>text</i> of {k % 97}<p>A quoted passage</div>{box}</article>"

    rows = [(k, f"https://big.example/{k}", page(k)) for k in range(120)] + [(k, f"https://big.example/{k}", page(5)) for k in range(120, 160)]
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Own text of {(k if k < 120 else 5) % 97}\nA quoted passage" for k in range(160)}


def test_template_audit_lists_the_outermost_elements(spark):
    page = "<body><div><b>Site</b> <ul class={0}><li>Home</li><li>News</li></ul></div><div><h1>Title {0}</h1><p>Text {0}</p></div><div><h3>Read next</h3><a>{0}</a></div></body>"
    rows = [(f"http://A.example:80/{k}", page.format(k)) for k in range(20)] + [("http://b.example/", page.format(1)), (None, page.format(2)), ("http://a.example/", None)]
    found = html_extraction.template_audit(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(map(tuple, found)) == [("a.example", "div", "Site HomeNews", 20, 20), ("a.example", "h3", "Read next", 20, 20)]
    assert html_extraction.template_audit(spark.createDataFrame([], "url string, html string")).count() == 0


def test_quality_needs_no_labels(spark):
    texts = [prose(k, 100) for k in range(40)] + [re.sub(r"(\S)(\s)", r"\1 ## $$\2", prose(50, 100)), "again and again " * 40, prose(51, 100).upper()]
    judged = quality.judge_quality(quality.measure_texts(documents(spark, texts))).orderBy("doc_id").collect()
    assert all(r["quality"] > 0.5 for r in judged[:40]) and all(r["quality"] < 0.5 for r in judged[40:])
    assert judged[41]["n_words"] == judged[41]["n_repeat_words"] == 120


def test_licence_phrases_and_notices(spark):
    long_notice = dict(licences.NOTICES)["bsd"].replace("source and", "source, or in any")
    docs = documents(spark, ["Under the MIT  License; the mit-license.", f"x {long_notice} y", "Apache. Licenses", "CC BY-NC", None])
    found = sorted((r["key"], r["label"], r["exact"], r["first"]) for r in licences.licence_spans(docs).collect())
    assert found[:2] == [(0, "mit", True, 2), (0, "mit", True, 5)]
    assert [f[:3] for f in found[2:]] == [(1, "bsd", False), (3, "cc-by", True), (3, "cc-by-nc", False)]


def test_odd_pages(spark):
    rows = [(None, None, "old", 1), ("http://a/", "", "x", 2), ("x", "<div>" * 3000 + "deep</div>", "x", 3), ("http://a/", "<p>a &amp b</x><table><td>1<td>2", "x", 4)] * 2
    pages = spark.createDataFrame(rows, "url string, html string, text string, page int")
    found = html_extraction.extract_text(pages)
    assert found.columns == ["url", "page", "text"]
    assert sorted((r["page"], r["text"]) for r in found.collect()) == [(p, t) for p, t in enumerate(["", "", "deep", "a & b\n1\n2"], 1) for _ in range(2)]
    assert html_extraction.extract_text(pages.limit(0)).count() == 0
