"""Words of many texts at once, as numpy arrays.

An Arrow string column keeps its texts in one byte buffer. The functions here find the words of
all texts of a batch in that buffer and hash them without a Python loop over words. Batches are
taken in chunks of a few hundred kilobytes, so memory stays bounded however long the texts are in sum;
a single text is never cut. Word classes are sets of bytes: bytes from 0x80 belong to characters
outside ASCII, so a class that treats them alike works on UTF-8 without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 18

#: Word characters: everything but white space; or letters and digits (all of non-ASCII included).
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
LETTER_OR_DIGIT = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


class Texts(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word i is data[starts[i]:ends[i]]; text t has the words of_text[t] to of_text[t + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray


def text_chunks(batch: pa.RecordBatch, column: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a batch (null counts as empty) in chunks of about ``chunk_bytes``."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        low, high = int(offsets[first]), int(offsets[last])
        yield Texts(first, last, data[low:high], offsets[first:last + 1] - low)
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
               cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of ``word_bytes``, never across two texts; ``cuts`` are positions that split a run."""
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    after[:-1] = inside[1:]
    if len(data):
        after[-1] = False
    before[offsets] = False
    ends_of_texts = offsets[1:][offsets[1:] > 0] - 1
    after[ends_of_texts] = False
    if cuts is not None:
        before[cuts] = False
        after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes in every task and run."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def hash_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each word on; the last n - 1 words of the chunk start none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for i in range(1, n):
        out *= _GRAM_BASE
        out += hashes[i:last + i]
    return mix(out)


def starts_in_text(words: Words, n: int) -> np.ndarray:
    """For each gram of ``hash_grams``: whether its n words belong to one text."""
    counts = np.diff(words.of_text)
    total = int(words.of_text[-1])
    if total < n:
        return np.zeros(0, bool)
    end = np.repeat(words.of_text[1:], counts)
    return np.arange(n, total + 1) <= end[:total - n + 1]


def text_of_word(words: Words) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(words.of_text) - 1), np.diff(words.of_text))


def joined_by_spaces(data: np.ndarray, words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts with one space for whatever stood between two words, and each word's place there."""
    data = data.copy()
    keep = np.zeros(len(data) + 1, np.int32)
    np.add.at(keep, words.starts, 1)
    np.add.at(keep, words.ends, -1)
    keep = np.cumsum(keep[:-1]) > 0
    gaps = words.ends[words.ends < len(data)]
    gaps = gaps[~keep[gaps]]
    data[gaps] = 0x20
    keep[gaps] = True
    place = np.cumsum(keep) - 1
    return data[keep].tobytes(), place[words.starts], place[words.ends - 1] + 1


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's signed longs, bit for bit."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def whole_row(docs: DataFrame, wanted: bool = True) -> list[Column]:
    """The column ``document``, a struct of all columns of ``docs``, if it is wanted."""
    return [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")] if wanted else []


def schema_with(ddl: str, source: DataFrame, wanted: bool = True) -> StructType:
    """The schema ``ddl``, with the column ``document`` of ``source`` if it is wanted."""
    schema = StructType.fromDDL(ddl)
    return schema.add(source.schema["document"]) if wanted else schema
