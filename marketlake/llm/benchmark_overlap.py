"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest hash of ``GRAM_WORDS`` consecutive words in every window of
consecutive hashes. Two texts that share a span as long as the window therefore share a
fingerprint, and only a fraction of all hashes has to be stored and joined. Every hit is then
extended word by word, and counts only if the common span is long enough. A benchmark item
shorter than a window is one span of its own length and is found by a hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta
from marketlake.llm.tables import joinable_id, plain_id, write_once

SPAN_WORDS = 10
GRAM_WORDS = 5


def winnow(grams: np.ndarray, complete: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest gram (the last of equals) of every window of ``window`` grams.

    ``complete`` tells for each gram that starts a window whether that window lies in one text.
    """
    n = len(complete)
    if not n:
        return np.zeros(0, np.int64)
    best, at = grams[:n].copy(), np.arange(n)
    for i in range(1, window):
        later = grams[i:i + n]
        lower = later <= best
        best[lower] = later[lower]
        at[lower] = np.flatnonzero(lower) + i
    return np.unique(at[complete])


def _fingerprints(hashes: np.ndarray, words: ta.Words, size: int, span_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(word positions, fingerprints) for spans of ``size`` words; below ``span_words`` every gram counts."""
    gram = min(GRAM_WORDS, span_words) if size == span_words else size
    grams = ta.hash_grams(hashes, gram)
    at = winnow(grams, ta.starts_in_text(words, size), size - gram + 1)
    return at, ta.mix(grams[at] + np.uint64(size))


def _words_of(texts: ta.Texts) -> tuple[ta.Words, np.ndarray]:
    data = ta.LOWER[texts.data]
    words = ta.find_words(data, texts.offsets, ta.LETTER_OR_DIGIT)
    return words, ta.hash_words(data, words)


def _item_fingerprints(items: DataFrame, span_words: int) -> DataFrame:
    """(fp, item, size, at, around): each fingerprint of an item with the words a shared span can reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for texts in ta.text_chunks(batch, "text"):
                words, hashes = _words_of(texts)
                for i, (low, high) in enumerate(zip(words.of_text[:-1], words.of_text[1:])):
                    if low == high:
                        continue
                    own = hashes[low:high]
                    size = min(span_words, len(own))
                    alone = ta.Words(own, own, np.array([0, len(own)]))
                    for at, fp in zip(*_fingerprints(own, alone, size, span_words)):
                        begin = max(0, at - size + 1)
                        rows.append((int(fp.view(np.int64)), batch.column(0)[texts.first + i].as_py(), size,
                                     int(at - begin), own[begin:at + size].view(np.int64).tolist()))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["fp", "item", "size", "at", "around"])

    return items.mapInArrow(run, "fp long, item string, size int, at int, around array<long>")


def _document_fingerprints(docs: DataFrame, sizes: list[int], span_words: int) -> DataFrame:
    """(doc_id, place, fp) of every document's fingerprints for spans of the given sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in ta.text_chunks(batch, "text"):
                words, hashes = _words_of(texts)
                text = ta.text_of_word(words)
                for size in sizes:
                    at, fp = _fingerprints(hashes, words, size, span_words)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[texts.first + text[at]]), pa.array((at - words.of_text[text[at]]).astype(np.int32)),
                         ta.as_long(fp)], ["doc_id", "place", "fp"])

    return docs.mapInArrow(run, "doc_id long, place int, fp long")


def _extended(own: np.ndarray, hits: list[dict]) -> tuple[np.ndarray, set[str]]:
    """Which words of a document lie in a shared span, and the items that share one."""
    hit, items = np.zeros(len(own) + 1, np.int64), set()
    for h in hits:
        around, at, place, size = np.array(h["around"]), h["at"], h["place"], h["size"]
        first, last = max(0, place - at), min(len(own), place - at + len(around))
        same = own[first:last] == around[first - place + at:last - place + at]
        centre = place - first
        if not (0 <= centre < len(same) and same[centre]):
            continue
        apart = np.flatnonzero(~same)
        low = apart[apart < centre].max(initial=-1) + 1
        high = apart[apart > centre].min(initial=len(same))
        if high - low >= size:
            hit[first + low] += 1
            hit[first + high] -= 1
            items.add(h["item"])
    return np.cumsum(hit[:-1]) > 0, items - {None}


def find_benchmark_overlap(docs: DataFrame, items: DataFrame, span_words: int = SPAN_WORDS, id_column: str = "doc_id",
                           text_column: str = "text", item_id_column: str = "item_id",
                           item_text_column: str = "text", with_document: bool = False) -> DataFrame:
    """Per document (doc_id, n_words, n_hit, items): its words, those in a shared span, and the items found.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A shared span
    is ``span_words`` consecutive words of an item, or all words of a shorter item. ``items``
    are the distinct ids as text, sorted; an item without an id counts in ``n_hit`` but has none to list. Null or wordless texts and items have no spans; an
    empty table on either side gives no hits. Spark joins on the fingerprints alone and broadcasts
    them only where the stored table is known to be small. ``with_document`` adds the whole input row
    as the struct ``document``.
    """
    benchmark = write_once(_item_fingerprints(items.select(
        F.col(item_id_column).cast("string").alias("item"), F.col(item_text_column).alias("text")),
        span_words), "benchmark-fingerprints")
    sizes = sorted(r.size for r in benchmark.select(F.col("size")).distinct().collect())
    texts = docs.select(joinable_id(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    known = write_once(benchmark.select("fp").distinct(), "benchmark-keys")
    met = _document_fingerprints(texts, sizes, span_words).join(known, "fp", "left_semi").join(benchmark, "fp")
    hits = write_once(met.groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "item", "size", "at", "around")).alias("hits")), "benchmark-hits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, found = [], [], []
            for chunk in ta.text_chunks(batch, "text"):
                words = ta.find_words(chunk.data, chunk.offsets, ta.LETTER_OR_DIGIT)
                n_words.append(np.diff(words.of_text))
                for row in range(chunk.first, chunk.last):
                    candidates = batch.column(2)[row].as_py()
                    if not candidates:
                        n_hit.append(0)
                        found.append([])
                        continue
                    low, high = chunk.offsets[row - chunk.first:row - chunk.first + 2]
                    alone = ta.Texts(0, 1, chunk.data[low:high], np.array([0, high - low]))
                    marked, own = _extended(_words_of(alone)[1].view(np.int64), candidates)
                    n_hit.append(int(marked.sum()))
                    found.append(sorted(own))
            if n_words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(n_words).astype(np.int64)), pa.array(n_hit, pa.int64()),
                     pa.array(found, pa.list_(pa.string())), *batch.columns[3:]],
                    ["doc_id", "n_words", "n_hit", "items", *batch.schema.names[3:]])

    # Hits grow with the corpus, so they are never broadcast, however few a small corpus has.
    rows = docs.select(joinable_id(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       *ta.whole_row(docs, with_document))
    joined = rows.join(hits.hint("merge"), "doc_id", "left").select(
        plain_id("doc_id"), "text", "hits", *rows.columns[2:])
    return joined.mapInArrow(run, ta.schema_with("doc_id long, n_words long, n_hit long, items array<string>", rows, with_document))
