"""Document quality by a regularised quadratic discriminant.

A document is described by a few statistics of its text, transformed so that each class is
roughly normal. Each class has its own mean and covariance, shrunk towards its diagonal and by a
floor, so that a class with few documents still has a sound inverse. A score compares the two
log densities, whose Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta

STATISTICS = ("words", "word_length", "symbols", "capitals", "marks", "distinct_words", "stutter", "non_ascii")
#: Each text's rates are averaged with those of so many words of ordinary prose, so that chance in
#: a few words does not look like a trait: letters, symbols, capitals and marks per word.
PRIOR_WORDS = 30
PROSE_RATES = {"letters": 6.0, "symbols": 0.0, "capitals": 0.1, "marks": 0.15}
SHRINKAGE = 0.1
FLOOR = 1e-4

_SYMBOL = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_CAPITAL = np.array([0x41 <= b <= 0x5A for b in range(256)])
_MARK = np.array([chr(b) in ".,;:!?()'\"-" for b in range(256)])
_HIGH = np.arange(256) >= 0x80


class Discriminant(NamedTuple):
    """Per class: log prior, mean, inverse Cholesky factor of the covariance, and its log determinant."""

    log_prior: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    log_det: np.ndarray


def _statistics(texts: ta.Texts) -> np.ndarray:
    """(texts x statistics). A text without words has those of ordinary prose, at length 0."""
    words = ta.find_words(texts.data, texts.offsets, ta.NOT_SPACE)
    n = np.diff(words.of_text)

    def per_word(found: np.ndarray, usual: float) -> np.ndarray:
        return (found + PRIOR_WORDS * usual) / (n + PRIOR_WORDS)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[texts.data])))[texts.offsets])

    def count_words(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[np.minimum(words.of_text, len(flags))])

    hashes, text = ta.hash_words(texts.data, words), ta.text_of_word(words)
    stutter = count_words(np.concatenate((hashes[1:] == hashes[:-1], [False])) if len(hashes) else np.zeros(0, bool))
    keyed = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = count_words(np.concatenate(([True], keyed[1:] != keyed[:-1])) if len(keyed) else np.zeros(0, bool))
    letters = np.diff(np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.of_text])
    return np.stack([np.log1p(n), np.log(per_word(letters, PROSE_RATES["letters"])),
                     np.sqrt(per_word(count(_SYMBOL), PROSE_RATES["symbols"])),
                     np.sqrt(per_word(count(_CAPITAL), PROSE_RATES["capitals"])),
                     np.sqrt(per_word(count(_MARK), PROSE_RATES["marks"])),
                     np.log(per_word(distinct, 1.0)), np.sqrt(per_word(stutter, 0.0)),
                     np.sqrt(per_word(count(_HIGH), 0.0))], axis=1)


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, statistics) of every document's whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_chunks(batch, "text"):
                found = _statistics(texts)
                edges = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first:texts.last], pa.ListArray.from_arrays(pa.array(edges), pa.array(found.ravel()))],
                    ["doc_id", "statistics"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, statistics array<double>")


def fit_discriminant(labelled: DataFrame, label_column: str = "label", shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on every row of (statistics, label), label 0 or 1; other labels are ignored.

    Each task sums its rows' moments, so only those few numbers are shuffled and come to the
    driver. Without rows of both classes there is nothing to tell apart and the result is None.
    """
    d = len(STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            label = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.ones((len(label), d + 1))
            x[:, 1:] = batch.column(1).flatten().to_numpy().reshape(-1, d)
            for c in (0, 1):
                sums[c] += x[label == c].T @ x[label == c]
        cell = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel())], ["cell", "moment"])

    moments = labelled.select(F.col(label_column).cast("int").alias("label"), "statistics").where(
        "label in (0, 1)").mapInArrow(run, "cell long, moment double").groupBy("cell").agg(F.sum("moment").alias("moment"))
    sums = np.zeros(2 * (d + 1) ** 2)
    for r in moments.collect():
        sums[r.cell] = r.moment
    sums = sums.reshape(2, d + 1, d + 1)
    counts = sums[:, 0, 0]
    if not counts.all():
        return None
    means = sums[:, 0, 1:] / counts[:, None]
    covariances = sums[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    diagonals = np.stack([np.diag(np.diag(c)) for c in covariances])
    factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * diagonals + FLOOR * np.eye(d))
    return Discriminant(np.log(counts / counts.sum()), means, np.linalg.inv(factors),
                        2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1))


def score_quality(statistics: DataFrame, model: Discriminant | None) -> DataFrame:
    """(doc_id, score) of every row: the probability of label 1, or 0.5 without a model."""
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            density = [model.log_prior[c] - 0.5 * (model.log_det[c] + (((x - model.means[c]) @ model.whiten[c].T) ** 2).sum(axis=1))
                       for c in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))))], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")
