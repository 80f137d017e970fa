"""Every operator on odd rows and on an empty table, and the stages that keep the columns of their input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cinerank.llm import decontamination, language_id, licences, near_duplicates, personal_data, quality, repeated_text, sentencepiece


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "one two three"), (2, None), (None, "!"), (3, "a b c d e f g h i j k l")], "item_id int, text string")


def stages(benchmark):
    vocabulary = sentencepiece.default_vocabulary()
    return {
        "language": language_id.keep_identified,
        "near_duplicates": near_duplicates.keep_one_per_class,
        "decontamination": lambda docs: decontamination.drop_contaminated(docs, benchmark),
        "personal_data": personal_data.mask_personal_data,
        "tokens": lambda docs: sentencepiece.encode_documents(docs, vocabulary),
    }


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows_and_none(spark, odd_docs, no_docs, benchmark, name):
    stage = stages(benchmark)[name]
    kept = stage(odd_docs)
    assert kept.columns[:len(odd_docs.columns)] == odd_docs.columns
    rows = kept.collect()
    expected = {"language": 6, "near_duplicates": 10, "decontamination": 11, "personal_data": 11, "tokens": 11}
    assert len(rows) == expected[name]
    if name == "tokens":
        assert all(r["round_trip"] for r in rows)
    assert stage(no_docs).count() == 0


def test_reports_on_odd_rows_and_none(odd_docs, no_docs):
    for report in (near_duplicates.near_duplicate_classes, repeated_text.repeated_spans, licences.licence_spans,
                   personal_data.find_personal_data, lambda docs: quality.judge_quality(quality.measure_texts(docs.select("doc_id", "text")))):
        report(odd_docs).collect()
        assert report(no_docs).count() == 0
