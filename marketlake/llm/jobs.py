"""Each corpus operator applied to the whole ``documents`` table of a folder.

Every job takes (spark, data_dir) and returns one row per document. The operators keep their own
parameters and fuller results; a job fixes production parameters and derives its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.benchmark_overlap import find_benchmark_overlap
from marketlake.llm.language_id import identify_language, learn_profiles
from marketlake.llm.license_scan import scan_licenses
from marketlake.llm.personal_data import find_personal_data, learn_tagger
from marketlake.llm.quality_model import fit_discriminant, score_quality, text_statistics
from marketlake.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, apply_policy, rule_ledger
from marketlake.llm.repeated_passages import remove_repeated_passages
from marketlake.llm.shard_slots import shard_documents
from marketlake.llm.simhash_groups import near_duplicate_groups
from marketlake.llm.source_mix import mix_sources
from marketlake.llm.tables import let_tasks_import, write_once
from marketlake.llm.token_records import write_token_records
from marketlake.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    let_tasks_import(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder, for operators that run Python code in tasks too."""
    return _table(spark, data_dir, "documents")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fifth of the documents, by their ids alone, is never learned from."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by profiles learned from the labelled ones that are not held out."""
    docs = read_documents(spark, data_dir)
    found = identify_language(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in 10 consecutive words of a benchmark item, and those items."""
    found = find_benchmark_overlap(read_documents(spark, data_dir), _table(spark, data_dir, "benchmark"), span_words=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of 3 words, at most 2 bits apart."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens written to record files and read back: place, length and checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_records(read_documents(spark, data_dir), run_folder(spark, "token-records"), tokenizer, end_id=1)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, with the target of its source."""
    mix = mix_sources(read_documents(spark, data_dir), weights=(5, 2, 1), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements of every document, and whether it passes the base and the current policy."""
    ledger = rule_ledger(read_documents(spark, data_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~apply_policy(BASE_POLICY)).alias("base_failed"), apply_policy(CURRENT_POLICY).alias("kept"),
                         "failed_rules")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    statistics = write_once(text_statistics(read_documents(spark, data_dir)), "text-statistics")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(statistics, fit_discriminant(statistics.where(~held_out()).join(labels, "doc_id")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases in every document, where they stand, and all licenses found in it."""
    found = scan_licenses(read_documents(spark, data_dir))
    phrases = F.filter("found", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["first_word"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["covered"])), F.lit(0.0)).alias("score"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand anywhere else."""
    found = remove_repeated_passages(read_documents(spark, data_dir), window_words=35)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the rules' spans, and all spans as text."""
    docs = read_documents(spark, data_dir)
    found = find_personal_data(docs, learn_tagger(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), F.size(F.filter("spans", lambda s: s["kind"] == "secret")).cast("long").alias("n_secret"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 8 that hold about equally many bytes, and its place there."""
    placed = shard_documents(read_documents(spark, data_dir), 8, run_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
