"""Licence notices in texts, found by diagonal voting.

Templates are short licence phrases and the opening sentences of common licences. All
rolling pairs of words of every document are hashed and joined to the pairs of the
templates. A pair at word i of the text and word j of a template votes for the diagonal
i - j; a full vote means that the template stands there word for word. Longer templates
may differ from the text: votes of neighbouring diagonals are merged, and the merged
span is accepted if it covers most of the template.

Only Spark's own functions run here. The templates are constants, so their table is small
whatever the data. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.text import document_key
from cinerank.sources.storage import stored

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Label and phrase; the phrase must stand in the text word for word.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Further labels and notices, of which COVERED must stand in the text.
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl", "mozilla public license"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
)
COVERED = 0.75
SHIFT = 3


def words_of(text: str) -> Column:
    """The words of a text column in lower case; null for a null text."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def template_pairs(spark: SparkSession) -> DataFrame:
    """(pair, template, label, exact, pairs, place) for every rolling pair of words of the templates."""
    rows = []
    for number, (label, phrase) in enumerate(PHRASES + NOTICES):
        words = phrase.split()
        rows += [(a, b, number, label, number < len(PHRASES), len(words) - 1, i) for i, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "a string, b string, template int, label string, exact boolean, pairs int, place int")
    return table.select(_pair(F.col("a"), F.col("b")).alias("pair"), "template", "label", "exact", "pairs", "place")


def licence_spans(docs: DataFrame) -> DataFrame:
    """(key, version, label, exact, first, covered): notices found in the documents (doc_id, text).

    ``first`` is the word where the notice starts, counted from 0, and ``covered`` the share of
    the template's pairs found.
    """
    texts = docs.select(document_key(docs).alias("key"), F.xxhash64("text").alias("version"), words_of("text").alias("words"))
    pairs = texts.select("key", "version", F.posexplode(F.transform("words", lambda w, i: _pair(w, F.get("words", i + 1)))).alias("at", "pair"))
    votes = stored(pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair").groupBy(
        "key", "version", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places")), "licence-votes")
    whole = votes.where(F.col("exact") & (F.size("places") == F.col("pairs"))).select(
        "key", "version", "label", "exact", F.col("diagonal").alias("first"), F.lit(1.0).alias("covered"))

    template = ["key", "version", "template", "label", "exact", "pairs"]
    along = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True))
    merged = (votes.where("not exact").withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
              .groupBy(*template, "span").agg(F.min("diagonal").alias("first"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found")))
    near = merged.withColumn("covered", F.col("found") / F.col("pairs")).where(F.col("covered") >= COVERED)
    return whole.unionByName(near.select("key", "version", "label", "exact", "first", "covered"))


def licence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every document, and where the exact phrases stand."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    exact = F.when(F.col("exact"), F.col("first"))
    label = F.when(F.col("exact"), F.col("label"))
    found = licence_spans(docs).groupBy("key", "version").agg(
        F.count(exact).alias("n_base"), F.min(exact).cast("long").alias("first_word"), F.max(exact).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(label)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("covered").alias("score"))
    counted = docs.select("doc_id", document_key(docs).alias("key"), F.xxhash64("text").alias("version"),
                          F.coalesce(F.size(words_of("text")), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, ["key", "version"], "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
