"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams in order. A text is compared with
every profile by the out-of-place distance: for each of the text's own most frequent n-grams, how
far its rank lies from the rank in the profile, or the profile's length if it isn't there. The
closest profile names the language. N-grams are taken over the bytes of the letters, with one
space between words, so accented letters count without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta

PROFILE_LENGTH = 300
UNDETERMINED = "und"
_LETTERS = np.array([0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
_MERGE_AT = 1 << 20


class Profiles(NamedTuple):
    """ranks[g, l] is the rank of grams[g] in the profile of languages[l], or the profile length."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _gram_keys(texts: ta.Texts, group: np.ndarray) -> np.ndarray:
    """group << 32 | n-gram for every 1- to 3-gram of every text; group has a value per text."""
    data = ta.LOWER[texts.data]
    letter = _LETTERS[data]
    data[~letter] = 0x20
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    offsets = np.concatenate(([0], np.cumsum(keep)))[texts.offsets]
    data = data[keep].astype(np.uint64)
    of_byte = np.repeat(group.astype(np.uint64) << np.uint64(32), np.diff(offsets))
    end = np.repeat(offsets[1:], np.diff(offsets))
    keys, grams = [], np.zeros(len(data), np.uint64)
    for n in range(1, 4):
        grams = (grams[:max(len(data) - n + 1, 0)] << np.uint64(8)) | data[n - 1:]
        inside = np.arange(n, n + len(grams)) <= end[:len(grams)]
        if n == 1:
            inside &= data != 0x20
        keys.append((of_byte[:len(grams)] | grams)[inside])
    return np.concatenate(keys)


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, weights = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.concatenate(([True], joined[1:] != joined[:-1])))
    return joined[first], np.add.reduceat(weights[order], first)


def learn_profiles(docs: DataFrame, language_column: str = "lang", text_column: str = "text",
                   length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of all languages in ``language_column``, counted over every row that has one.

    Each task sums its n-grams before the shuffle. Only the profiles themselves, ``length``
    n-grams a language, come to the driver. No labelled text gives no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, counts, held = [], [], 0
        for batch in batches:
            group = np.array([names.setdefault(x, len(names)) for x in batch.column(0).to_pylist()])
            for texts in ta.text_chunks(batch, "text"):
                key, count = np.unique(_gram_keys(texts, group[texts.first:texts.last]), return_counts=True)
                keys.append(key)
                counts.append(count)
                held += len(key)
                if held > _MERGE_AT:
                    key, count = _sum_by_key(keys, counts)
                    keys, counts, held = [key], [count], 0
        if held or keys:
            key, count = _sum_by_key(keys, counts)
            of_index = pa.array(list(names), pa.string())
            yield pa.RecordBatch.from_arrays(
                [of_index.take(pa.array((key >> np.uint64(32)).astype(np.int64))),
                 pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(count.astype(np.int64))],
                ["lang", "gram", "n"])

    labelled = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null")
    totals = labelled.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= length).select("lang", "gram", "rank").collect()
    languages = sorted({r.lang for r in top})
    grams = np.array(sorted({r.gram for r in top}), np.uint64)
    ranks = np.full((len(grams), len(languages)), length, np.int32)
    for r in top:
        ranks[np.searchsorted(grams, np.uint64(r.gram)), languages.index(r.lang)] = r.rank - 1
    return Profiles(languages, grams, ranks)


def _distances(texts: ta.Texts, profiles: Profiles, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(texts x languages) out-of-place distances, and how many n-grams of each text were ranked."""
    n = len(texts.offsets) - 1
    keys, counts = np.unique(_gram_keys(texts, np.arange(n)), return_counts=True)
    order = np.lexsort((keys, -counts, keys >> np.uint64(32)))
    keys = keys[order]
    text = (keys >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(text, np.arange(n + 1))
    rank = np.arange(len(keys)) - first[text]
    top = rank < length
    text, rank, grams = text[top], rank[top], keys[top] & np.uint64(0xFFFFFFFF)
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    there = profiles.ranks[at]
    missing = (profiles.grams[at] != grams)[:, None] | (there == length)
    apart = np.where(missing, length, np.abs(there - rank[:, None]))
    sums = np.concatenate((np.zeros((1, apart.shape[1]), np.int64), np.cumsum(apart, axis=0, dtype=np.int64)))
    edges = np.searchsorted(text, np.arange(n + 1))
    return sums[edges[1:]] - sums[edges[:-1]], np.diff(edges)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text",
                      length: int = PROFILE_LENGTH, with_document: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; score is 1 at the profile itself and 0 if nothing matches.

    A null text, a text without a letter, or profiles without a language give ``und`` and 0.
    Equal distances go to the language that sorts first. ``with_document`` adds the whole input row as
    the struct ``document``, which saves joining it back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*profiles.languages, UNDETERMINED], pa.string())
        for batch in batches:
            known = np.array(batch.column(2).to_pylist(), bool)
            best = np.full(len(known), len(profiles.languages))
            score = np.zeros(len(known))
            for texts in ta.text_chunks(batch, "text") if profiles.languages else ():
                apart, ranked = _distances(texts, profiles, length)
                rows = slice(texts.first, texts.last)
                near = apart.argmin(axis=1)
                best[rows] = np.where(known[rows], near, best[rows])
                worst = np.maximum(ranked, 1) * length
                score[rows] = np.where(known[rows], 1 - apart.min(axis=1) / worst, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(best)), pa.array(score), *batch.columns[3:]],
                ["doc_id", "lang_pred", "score", *batch.schema.names[3:]])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                         has_letter(F.col(text_column)).alias("known"), *ta.whole_row(docs, with_document))
    return source.mapInArrow(run, ta.schema_with("doc_id long, lang_pred string, score double", source, with_document))
