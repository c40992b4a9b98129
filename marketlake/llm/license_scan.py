"""Finding licenses in texts by diagonal voting.

Every run of ``GRAM_WORDS`` words of a document is joined by its hash to the places where it
stands in license templates. A match votes for the diagonal, the offset between its place in the
document and in the template. A passage that follows a template puts its votes on one diagonal;
added or missing words move the votes to neighbouring ones, which are merged before the span is
verified. A short phrase must match whole, on one diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta

GRAM_WORDS = 3
MERGE_WORDS = 8
MIN_COVERED = 0.6


class Template(NamedTuple):
    """``phrase`` templates must stand word for word; of others ``MIN_COVERED`` of the text is enough."""

    label: str
    text: str
    phrase: bool = False


#: Phrases by which texts name their license.
PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)

#: Opening passages of common licenses and usual notices.
PASSAGES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                         "license at http www apache org licenses license 2 0"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _grams(texts: ta.Texts) -> tuple[ta.Words, np.ndarray, np.ndarray]:
    """Words of a chunk, its hashed runs, and how many of them each text has."""
    data = ta.LOWER[texts.data]
    words = ta.find_words(data, texts.offsets, ta.LETTER_OR_DIGIT)
    grams = ta.hash_grams(ta.hash_words(data, words), GRAM_WORDS)[ta.starts_in_text(words, GRAM_WORDS)]
    return words, grams, np.maximum(np.diff(words.of_text) - GRAM_WORDS + 1, 0)


def _template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(gram, template, label, phrase, n_grams, at), and the mark that every document carries."""
    rows = [(0, -1, "", False, 0, 0)]
    for number, t in enumerate(templates):
        raw = np.frombuffer(t.text.encode(), np.uint8)
        _, grams, n = _grams(ta.Texts(0, 1, raw, np.array([0, len(raw)])))
        rows += [(g, number, t.label, t.phrase, int(n[0]), at) for at, g in enumerate(grams.view(np.int64).tolist())]
    return spark.createDataFrame(rows, "gram long, template int, label string, phrase boolean, n_grams int, at int")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + PASSAGES, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Per document (doc_id, n_words, found): its words and the license spans in it.

    ``found`` lists (first_word, last_word, label, phrase, covered), words counted from 0 and
    ``covered`` the part of the template that matched. Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case. Null and wordless texts have no words and no spans;
    every row counts on its own, repeated or not. The template table is as small as the list of
    templates and is broadcast; only matches are shuffled, with one mark for each document, which
    keeps documents without a match.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_chunks(batch, "text"):
                words, grams, counts = _grams(texts)
                first = np.concatenate(([0], np.cumsum(counts)))
                marked = np.insert(grams, first[:-1], np.uint64(0))
                lists = pa.ListArray.from_arrays(pa.array((first + np.arange(len(first))).astype(np.int32)), ta.as_long(marked))
                rows = slice(texts.first, texts.last)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(np.diff(words.of_text).astype(np.int64)), lists],
                    ["row", "doc_id", "n_words", "grams"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                         F.col(text_column).alias("text"))
    every = source.mapInArrow(run, "row long, doc_id long, n_words long, grams array<long>").select(
        "row", "doc_id", "n_words", F.posexplode("grams").alias("place", "gram"))
    document = ["row", "doc_id", "n_words"]
    template = ["template", "label", "phrase", "n_grams"]
    votes = every.join(F.broadcast(_template_grams(docs.sparkSession, templates)), "gram").withColumn(
        "diagonal", F.when(F.col("template") >= 0, F.col("place") - 1 - F.col("at")).otherwise(0))
    diagonals = votes.groupBy(*document, *template, "diagonal").agg(
        F.count_distinct("at").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MERGE_WORDS, F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(along)).groupBy(
        *document, *template, "band").agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"))
    covered = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    verified = (F.when(F.col("phrase"), F.col("votes") == F.col("n_grams"))
                .otherwise((covered >= MIN_COVERED) & (F.col("high") - F.col("low") <= 2 * F.col("n_grams"))))
    span = F.struct((F.col("low") - 1).cast("long").alias("first_word"),
                    (F.col("high") + GRAM_WORDS - 2).cast("long").alias("last_word"), "label", "phrase", covered.alias("covered"))
    return merged.groupBy(*document).agg(
        F.sort_array(F.collect_list(F.when((F.col("template") >= 0) & verified, span))).alias("found")).drop("row")
