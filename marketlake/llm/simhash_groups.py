"""Near-duplicate groups by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits, so that similar texts differ in few
bits. Fingerprints within ``max_bits`` of each other are linked, and documents that are linked
directly or through others form a group.

Links are found with an inverted index over byte positions. A pair within ``max_bits`` bits
differs in at most ``max_bits`` of its eight bytes, so at least 8 - ``max_bits`` positional bytes
match: the guaranteed minimum. A posting per single byte would hold a large part of all
fingerprints, so postings are kept for every set of that many positions at once. Fingerprints
meet only where they share a whole set, matching positions are counted per pair, and the pairs
that reach the minimum are verified by their differing bits. In one posting at most
``max_bits`` bytes are free, which bounds its length whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta
from marketlake.llm.components import connected_components
from marketlake.llm.tables import write_once

HASH_SEED = 42
_LANES = np.uint64(0x0001000100010001)
_LANE_ROWS = 60_000


def _shingle_hashes(texts: ta.Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of all shingles of a chunk, and where each text's shingles begin (n + 1 values)."""
    data = ta.LOWER[texts.data]
    words = ta.find_words(data, texts.offsets, ta.NOT_SPACE)
    joined, begin, end = ta.joined_by_spaces(data, words)
    counts = np.diff(words.of_text)
    shingles = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(shingles)))
    word = np.arange(first[-1]) - np.repeat(first[:-1] - words.of_text[:-1], shingles)
    last = word + np.repeat(np.minimum(counts, shingle_words), shingles) - 1
    spans = zip(begin[word].tolist(), end[last].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[b:e], HASH_SEED) for b, e in spans), np.uint64, first[-1]), first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the 64 bits that are set in over half of its hashes; no hashes give 0.

    Bits are summed four at a time in 16-bit lanes of one integer, over runs short enough
    for a lane, and the runs of a text are then added up.
    """
    out = np.zeros(len(first) - 1, np.uint64)
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    runs = -(-counts[full] // _LANE_ROWS)
    first_run = np.concatenate(([0], np.cumsum(runs)[:-1]))
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    at = np.repeat(first[full], runs) + within * _LANE_ROWS
    for shift in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, at)
        for lane in range(4):
            ones = np.add.reduceat((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF), first_run)
            out[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(16 * lane + shift)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit integer.

    ``row_column`` names a column of row numbers to add as ``row``.

    Words are runs of anything but white space, with A-Z in lower case. A text with fewer words
    than a shingle has one shingle of all its words; a null or wordless text has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(*_shingle_hashes(texts, shingle_words)) for texts in ta.text_chunks(batch, "text")]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), ta.as_long(np.concatenate(found)), *batch.columns[2:]],
                                                 ["doc_id", "fingerprint", *batch.schema.names[2:]])

    row = [F.col(row_column).cast("long").alias("row")] if row_column else []
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *row)
    return source.mapInArrow(run, "doc_id long, fingerprint long" + ", row long" * len(row))


def _matching_bytes(a: str, b: str) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    return sum((F.when(differing.bitwiseAND(F.lit(0xFF << (8 * i) if i < 7 else -(1 << 56))) == 0, 1).otherwise(0)
                for i in range(8)), F.lit(0))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct ``fingerprint`` values with at most ``max_bits`` differing bits."""
    minimum = 8 - max_bits
    masks = [sum(0xFF << (8 * p) for p in kept) for kept in combinations(range(8), minimum)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    posting = F.explode(F.array(*[
        F.struct(F.lit(i).cast("byte").alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)]))
    postings = prints.select("fingerprint", posting.alias("p")).select("p.*", "fingerprint")
    # Postings are many times the fingerprints that Spark judges their size by, so they are never broadcast.
    met = postings.withColumnRenamed("fingerprint", "a").hint("merge").join(
        postings.withColumnRenamed("fingerprint", "b"), ["positions", "shared"]).where("a < b")
    counted = met.select("a", "b").distinct().withColumn("matches", _matching_bytes("a", "b"))
    return (counted.where(F.col("matches") >= minimum)
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))


def _with_component(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` fingerprints with ``component``, which is equal for all that are linked."""
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_bits)).select(
        F.col("node").alias("fingerprint"), "component")
    return distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                        text_column: str = "text", row_column: str = "row") -> DataFrame:
    """(row) of one row of each group: the smallest id, then the smallest row number; rows without an id come last.

    Row numbers must be unique and stored, since ids may be null or repeated.
    """
    prints = write_once(fingerprints(docs, shingle_words, id_column, text_column, row_column), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    return _with_component(distinct, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first.row")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest id of its group.

    Equal fingerprints are reduced to one before links are sought, so thousands of copies cost
    as much as one text. Repeated ids keep their rows; rows without an id belong to groups but don't name them. An empty table gives an empty table.
    """
    prints = write_once(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = _with_component(distinct, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
