"""From raw documents to training files: language, near-duplicates, benchmarks, mix, tokens.

``STAGES`` lists the stages in order. A stage takes (spark, docs, data_dir) and returns the documents
it keeps, with the same columns; the last returns the index of the token records it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.benchmark_overlap import find_benchmark_overlap
from marketlake.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from marketlake.llm.simhash_groups import first_of_each_group
from marketlake.llm.source_mix import mixed_documents
from marketlake.llm.tables import joinable_id, let_tasks_import, plain_id, write_once
from marketlake.llm.text_arrays import whole_row
from marketlake.llm.token_records import write_token_records
from marketlake.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as texts without a letter."""
    found = identify_language(docs, learn_profiles(docs), with_document=True)
    return found.where(found.lang_pred != UNDETERMINED).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicates keep one row, that with the smallest id.

    Rows are told apart by a stored number, so different texts under one id each count, and a group
    without any id keeps a row too.
    """
    numbered = write_once(docs.select(F.monotonically_increasing_id().alias("row"), *whole_row(docs, True)), "numbered-documents")
    first = first_of_each_group(numbered.select("row", "document.doc_id", "document.text"), shingle_words=3, max_bits=2)
    return numbered.join(first.hint("merge"), "row", "left_semi").select("document.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_overlap(docs, items, span_words=10, with_document=True)
    return found.where("n_hit = 0").select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document has a row for each time it is used."""
    return mixed_documents(docs, weights=(5, 2, 1), max_repeats=3)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mix into token record files and return their index.

    A document without an id has the smallest long as its id in the files, and null in the index.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_records(docs.withColumn("doc_id", joinable_id("doc_id")), run_folder(spark, "training-tokens"), tokenizer, end_id=1)
    return index.select(plain_id("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length")


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_by_source),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each stage's result is stored for the next."""
    let_tasks_import(spark)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
