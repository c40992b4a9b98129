"""Removing passages that stand more than once in a corpus, with suffix automata.

A window is a number of consecutive words. Every word in a window that also starts anywhere
else, in another document or the same one, is removed.

The reference texts are the corpus itself, so an automaton of all of it would neither fit nor stay
small. Windows are therefore dealt out by content: a window's key is the smallest hash of its
word runs, which equal windows share wherever they stand. Consecutive windows with one key form
a segment. Keys that occur once can't hold a repeated window and end there. The segments of
every other key are one shard of the reference: a suffix automaton of the shard's distinct
segments tells, while each segment is streamed through it, how often the longest match that
ends at a word occurs. Spans whose matches reach the window length and occur twice are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta
from marketlake.llm.tables import joinable_id, plain_id, write_once

WINDOW_WORDS = 35
RUN_WORDS = 8
AUTOMATON_WORDS = 200_000


class SuffixAutomaton:
    """All word sequences of some texts, with the number of places where each ends."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, after: dict[int, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from ``state``, cloned if it also holds longer sequences."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def count_ends(self, texts: list[tuple[list[int], int]]) -> None:
        """Count where sequences end, over texts that were added, each standing in so many places."""
        for words, times in texts:
            state = 0
            for word in words:
                state = self.next[state][word]
                self.count[state] += times
        for state in self._by_length()[::-1]:
            self.count[self.link[state]] += self.count[state]

    def _by_length(self) -> list[int]:
        return sorted(range(1, len(self.next)), key=self.length.__getitem__)

    def count_runs(self, size: int) -> list[int]:
        """For each state, in how many places the last ``size`` words of its sequences end.

        That is the count of its shortest ancestor of at least that length; a state's link comes before it.
        """
        ends = list(self.count)
        for state in self._by_length():
            if self.length[self.link[state]] >= size:
                ends[state] = ends[self.link[state]]
        return ends

    def repeated(self, words: list[int], size: int, ends: list[int]) -> list[int]:
        """Starts of the runs of ``size`` words of an added text that end in two places or more, by ``count_runs``."""
        found, state = [], 0
        for at, word in enumerate(words):
            state = self.next[state][word]
            if at + 1 >= size and ends[state] > 1:
                found.append(at + 1 - size)
        return found


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive values from each on, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def _segments(words: ta.Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Of all segments: key, first word, number of windows, whether the key occurs again inside; and segments per text."""
    inside = ta.starts_in_text(words, size)
    run = min(RUN_WORDS, size)
    width = size - run + 1
    grams = ta.hash_grams(hashes, run)
    start = np.flatnonzero(inside)
    key = _smallest_in_window(grams, width)[start] if len(start) else hashes[:0]
    text = ta.text_of_word(words)[start]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key))[:len(first)] - 1
    key = key[first]
    across = np.arange(width)
    earliest = start[first] + (grams[start[first][:, None] + across] == key[:, None]).argmax(axis=1)
    latest = start[last] + width - 1 - (grams[start[last][:, None] + across[::-1]] == key[:, None]).argmax(axis=1)
    return key, start[first] - words.of_text[text[first]], last - first + 1, earliest != latest, np.bincount(text[first], minlength=len(words.of_text) - 1)


def _documents_keyed(docs: DataFrame, size: int) -> DataFrame:
    """Per document its number of words, the checksum of its words, and its segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_chunks(batch, "text"):
                words = ta.find_words(texts.data, texts.offsets, ta.NOT_SPACE)
                joined, begin, end = ta.joined_by_spaces(texts.data, words)
                keys, firsts, windows, again, per_text = _segments(words, ta.hash_words(texts.data, words), size)
                edges = pa.array(np.concatenate(([0], np.cumsum(per_text))).astype(np.int32))
                checks = [hashlib.sha256(joined[begin[a]:end[b - 1]] if b > a else b"").hexdigest()
                          for a, b in zip(words.of_text[:-1], words.of_text[1:])]
                rows = slice(texts.first, texts.last)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(np.diff(words.of_text).astype(np.int64)),
                     pa.array(checks), pa.ListArray.from_arrays(edges, ta.as_long(keys)),
                     pa.ListArray.from_arrays(edges, pa.array(firsts.astype(np.int32))),
                     pa.ListArray.from_arrays(edges, pa.array(windows.astype(np.int32))),
                     pa.ListArray.from_arrays(edges, pa.array(again))],
                    ["doc_id", "version", "n_words", "checksum", "keys", "firsts", "windows", "again"])

    return docs.select("doc_id", "version", "text").mapInArrow(
        run, "doc_id long, version long, n_words long, checksum string, keys array<long>, firsts array<int>, "
             "windows array<int>, again array<boolean>")


def _segment_texts(candidates: DataFrame, size: int) -> DataFrame:
    """The words of the candidates' segments: (doc_id, version, first, key, many, n, digest, segment), n being their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_chunks(batch, "text"):
                words = ta.find_words(texts.data, texts.offsets, ta.NOT_SPACE)
                joined, begin, end = ta.joined_by_spaces(texts.data, words)
                segments = batch.column(3)[texts.first:texts.last]
                row = np.repeat(np.arange(len(segments)), np.diff(segments.offsets.to_numpy()))
                flat = segments.flatten()
                first, windows = flat.field("first").to_numpy(), flat.field("windows").to_numpy()
                low = words.of_text[row] + first
                spans = zip(begin[low].tolist(), end[low + windows + size - 2].tolist())
                cut = [joined[b:e] for b, e in spans]
                at = pa.array(row + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), flat.field("first"), flat.field("key"),
                     flat.field("many"), pa.array((windows + size - 1).astype(np.int64)), ta.as_long(np.array([xxhash.xxh64_intdigest(c) for c in cut], np.uint64)),
                     pa.array(cut, pa.binary())],
                    ["doc_id", "version", "first", "key", "many", "n", "digest", "segment"])

    return candidates.select("doc_id", "version", "text", "segments").mapInArrow(
        run, "doc_id long, version long, first int, key long, many boolean, n long, digest long, segment binary")


def _match_in_shards(distinct: DataFrame, size: int) -> DataFrame:
    """(key, digest, starts): the repeated windows of each distinct segment, by its key's automaton."""
    def match(shard: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, list[int]]]:
        if len(shard) == 1 and shard[0][1] > 1:
            yield shard[0][0], list(range(shard[0][2].count(b" ") + 2 - size))
            return
        number: dict[bytes, int] = {}
        texts = [([number.setdefault(w, len(number)) for w in segment.split(b" ")], times) for _, times, segment in shard]
        automaton = SuffixAutomaton()
        for words, _ in texts:
            automaton.add(words)
        automaton.count_ends(texts)
        ends = automaton.count_runs(size)
        for (digest, _, _), (words, _) in zip(shard, texts):
            yield digest, automaton.repeated(words, size, ends)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            found = list(match(shard))
            return pa.RecordBatch.from_arrays(
                [pa.array([held] * len(found), pa.int64()), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.list_(pa.int32()))], ["key", "digest", "starts"])

        held, shard, ready = None, [], []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != held:
                    if shard:
                        ready.append(done())
                    held, shard = key, []
                shard.append(row)
                if len(ready) >= 2_000:
                    yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
                    ready = []
        if shard:
            ready.append(done())
        if ready:
            yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]

    return (distinct.select("key", "digest", "times", "segment").repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, digest long, starts array<int>"))


def _match_by_window(distinct: DataFrame, size: int) -> DataFrame:
    """The same for keys with too many segments for one automaton: every window is counted by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_chunks(batch, "segment"):
                words = ta.find_words(texts.data, texts.offsets, ta.NOT_SPACE)
                inside = ta.starts_in_text(words, size)
                window = ta.hash_grams(ta.hash_words(texts.data, words), size)[inside]
                start = np.flatnonzero(inside)
                text = ta.text_of_word(words)[start]
                at = pa.array(text + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(at) for c in range(3)), pa.array((start - words.of_text[text]).astype(np.int32)),
                     ta.as_long(window)], ["key", "digest", "times", "start", "window"])

    windows = distinct.select("key", "digest", "times", F.col("segment").cast("string").alias("segment")).mapInArrow(
        run, "key long, digest long, times long, start int, window long")
    repeated = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    return windows.join(repeated.hint("merge"), "window").groupBy("key", "digest").agg(F.collect_list("start").alias("starts"))


def _without_repeats(found: DataFrame, size: int) -> DataFrame:
    """Remove the covered words of each document: (doc_id, version, n_removed, kept)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for texts in ta.text_chunks(batch, "text"):
                words = ta.find_words(texts.data, texts.offsets, ta.NOT_SPACE)
                joined, begin, end = ta.joined_by_spaces(texts.data, words)
                starts = batch.column(3)[texts.first:texts.last]
                at = np.repeat(words.of_text[:-1], np.diff(starts.offsets.to_numpy())) + starts.flatten().to_numpy()
                edge = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + size, -1)
                covered = np.cumsum(edge[:-1]) > 0
                for low, high in zip(words.of_text[:-1], words.of_text[1:]):
                    stay = np.concatenate(([False], ~covered[low:high], [False]))
                    turns = np.flatnonzero(stay[1:] != stay[:-1]) + low
                    removed.append(int(covered[low:high].sum()))
                    kept.append(b" ".join([joined[begin[a]:end[b - 1]] for a, b in zip(turns[::2], turns[1::2])]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array([k.decode() for k in kept], pa.string())],
                ["doc_id", "version", "n_removed", "kept"])

    return found.select("doc_id", "version", "text", "starts").mapInArrow(
        run, "doc_id long, version long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, id_column: str = "doc_id",
                             text_column: str = "text", automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, kept_sha256) of every row.

    ``kept`` is the text without its repeated words, one space between words, and null where
    nothing was removed; ``kept_sha256`` is the checksum of the kept words in either case. All
    copies of a passage go, and windows are judged on the input, not on what is left. Null, empty
    and short texts have no window and stay as they are. Repeated rows count as further places.
    A key whose distinct segments have more than ``automaton_words`` words goes by window hashes
    instead of one automaton, so that no task has to hold it; copies of a segment don't count. An empty table gives an empty one.
    """
    size = window_words
    texts = docs.select(joinable_id(id_column).alias("doc_id"), F.col(text_column).alias("text")).withColumn(
        "version", F.xxhash64("text"))
    keyed = write_once(_documents_keyed(texts, size), "passage-keys")
    document = ["doc_id", "version"]
    repeated = (keyed.select(F.explode(F.arrays_zip("keys", "again", "windows")).alias("s"))
                .groupBy(F.col("s.keys").alias("key")).agg(F.sum(F.when(F.col("s.again"), 2).otherwise(1)).alias("seen"),
                                                           (F.sum(F.col("s.windows") + size - 1) > automaton_words).alias("many"))
                .where("seen > 1").drop("seen"))
    candidates = (keyed.select(*document, F.explode(F.arrays_zip("keys", "firsts", "windows")).alias("s"))
                  .select(*document, F.col("s.keys").alias("key"), F.col("s.firsts").alias("first"), F.col("s.windows").alias("windows"))
                  .join(repeated.hint("merge"), "key").groupBy(*document)
                  .agg(F.collect_set(F.struct("first", "windows", "key", "many")).alias("segments")))
    with_text = write_once(texts.join(candidates.hint("merge"), document), "passage-candidates")
    segments = write_once(_segment_texts(with_text, size), "passage-segments")
    distinct = segments.groupBy("key", "many", "n", "digest").agg(F.count("*").alias("times"), F.first("segment").alias("segment"))
    # most words of the keys seen most often are copies; what is left without them tells whether an automaton can hold a key
    most_seen = write_once(distinct.where("many"), "passage-most-seen")
    too_large = most_seen.groupBy("key").agg(F.sum("n").alias("words")).where(F.col("words") > automaton_words).select("key").hint("merge")
    shards = distinct.where("not many").unionByName(most_seen.join(too_large, "key", "left_anti"))
    starts = _match_in_shards(shards, size).unionByName(_match_by_window(most_seen.join(too_large, "key", "left_semi"), size))
    places = (segments.select(*document, "first", "key", "digest").join(starts.where(F.size("starts") > 0).hint("merge"), ["key", "digest"])
              .select(*document, F.transform("starts", lambda s: s + F.col("first")).alias("starts"))
              .groupBy(*document).agg(F.flatten(F.collect_set("starts")).alias("starts")))
    removed = _without_repeats(with_text.select(*document, "text").dropDuplicates(document).join(places.hint("merge"), document), size)
    return keyed.join(removed.hint("merge"), document, "left").select(
        plain_id("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "kept",
        F.coalesce(F.sha2(F.col("kept").cast("binary"), 256), "checksum").alias("kept_sha256"))
