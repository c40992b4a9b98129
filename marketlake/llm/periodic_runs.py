"""Finding word sequences that repeat over and over in a text, with an enhanced suffix array.

A run is a stretch of words in which every word equals the one a period before, which can't be
extended, and whose period is the smallest. Where a run ends, its last two periods form a square
whose halves are followed by different words. Both halves then start with the same ``depth``
words and no more, so they are suffixes in one LCP interval of that depth, on two sides of it. It is enough
to take each suffix of the smaller side and to look up, in the inverse suffix array, whether the suffix
``depth`` words before or after it lies on the other side. Each square found is rotated to
the left as far as the words allow, which gives the whole run, and squares of one run are merged.

The arrays hold many short texts at once, or one long text. Sorting takes steps in proportion to the logarithm
of the longest repeat, so a text of one repeated word costs little more than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import text_arrays as ta

MIN_WORDS, MIN_PERIODS = 24, 3
_LOOKED_UP_AT_ONCE = 1 << 20


class Runs(NamedTuple):
    """Run i covers the words start[i] to end[i] (exclusive) with period[i]; ordered by start, then period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def sort_suffixes(words: np.ndarray, text_end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of several texts, and the ranks of all suffixes by their first 1, 2, 4, ... words.

    ``words`` are numbers that also differ between texts, and ``text_end`` says for each word where its text ends.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ranks, width, key = [], 1, words
    while True:
        new = np.ones(n, np.int32)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(new, dtype=np.int32) - 1
        ranks.append(rank)
        if n == 0 or rank[order[-1]] == n - 1:
            return order, ranks
        after = np.arange(width, n + width)
        follows = np.zeros(n, np.int64)
        inside = after < text_end
        follows[inside] = rank[after[inside]] + 1
        key = rank * np.int64(n + 1) + follows
        order = np.argsort(key, kind="stable")
        width *= 2


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, where a < b; or how many before them do."""
    n, total = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        width = 1 << level
        left, right = (a - total - width, b - total - width) if back else (a + total, b + total)
        fits = left >= 0 if back else np.maximum(left, right) < n
        same = np.zeros(len(a), bool)
        same[fits] = ranks[level][left[fits]] == ranks[level][right[fits]]
        total[same] += width
    return total


def lcp_sides(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the suffix array, the interval around it whose suffixes share at least lcp[place] words.

    The place separates the interval's two sides. Of equally deep places the first takes the whole interval.
    """
    n = len(lcp)
    low, high = [0] * n, [n] * n
    depth, open_places = lcp.tolist(), []
    for at, own in enumerate(depth):
        while open_places and depth[open_places[-1]] > own:
            high[open_places.pop()] = at
        low[at] = open_places[-1] if open_places else 0
        open_places.append(at)
    return np.array(low, np.int64), np.array(high, np.int64)


def find_runs(words: np.ndarray, text_end: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Runs:
    """All runs of at least ``min_words`` words and ``min_periods`` periods (2 or more) in texts laid end to end."""
    order, ranks = sort_suffixes(words, text_end)
    place = ranks[-1].astype(np.int64)
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = common_words(ranks, order[:-1], order[1:])
    low, high = lcp_sides(lcp)
    at = np.flatnonzero(lcp)
    left_smaller = at - low[at] <= high[at] - at
    first, last = np.where(left_smaller, low[at], at), np.where(left_smaller, at, high[at])
    other_first, other_last = np.where(left_smaller, at, low[at]), np.where(left_smaller, high[at], at)
    found, sizes = [np.zeros((0, 3), np.int64)], np.cumsum(last - first)
    cut = 0
    while cut < len(at):
        done = int(np.searchsorted(sizes, (sizes[cut - 1] if cut else 0) + _LOOKED_UP_AT_ONCE, "right"))
        part = slice(cut, max(done, cut + 1))
        cut = part.stop
        count = (last - first)[part]
        which = np.repeat(np.arange(part.start, part.stop), count)
        suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]]
        depth = lcp[at[which]]
        for step in (depth, -depth):
            partner = suffix + step
            inside = (partner >= 0) & (partner < len(order))
            near = np.flatnonzero(inside)
            where = place[partner[near]]
            near = near[(where >= other_first[which[near]]) & (where < other_last[which[near]])]
            start, period = np.minimum(suffix[near], partner[near]), depth[near]
            end = start + 2 * period
            start = start - common_words(ranks, start, start + period, back=True)
            long = (end - start >= min_words) & (end - start >= min_periods * period)
            found.append(np.stack([start[long], end[long], period[long]], axis=1))
    squares = np.concatenate(found)
    squares = squares[np.lexsort((squares[:, 2], squares[:, 1], squares[:, 0]))]
    smallest = np.ones(len(squares), bool)
    smallest[1:] = (squares[1:, :2] != squares[:-1, :2]).any(axis=1)
    runs = squares[smallest]
    return Runs(*runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _may_have_runs(words: ta.Words, hashes: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Texts in which some words occur twice that every run has to repeat.

    A run's first ``size`` words stand again one period on: with a period of up to min_words / min_periods at
    least that much of the run follows, and with a longer one min_periods - 1 whole periods do.
    """
    size = max(1, min_words * (min_periods - 1) // min_periods)
    inside = ta.starts_in_text(words, size)
    grams, text = ta.hash_grams(hashes, size)[inside], ta.text_of_word(words)[:len(inside)][inside]
    order = np.lexsort((grams, text))
    again = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.unique(text[order][1:][again])


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, kept, kept_sha256) of every row.

    ``runs`` lists (start, length, period) by start, then period, in words from 0. ``kept`` is the text with only the first
    period of each run, one space between words, and null where no run was found; ``kept_sha256`` is the
    checksum of the kept words in either case. Words are runs of anything but white space. Null, empty and short texts have no runs.
    Rows don't affect each other, so repeated rows have equal results and an empty table gives an empty one.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.text_chunks(batch, "text"):
                words = ta.find_words(texts.data, texts.offsets, ta.NOT_SPACE)
                joined, begin, end = ta.joined_by_spaces(texts.data, words)
                low, high = words.of_text[:-1], words.of_text[1:]
                found: list[list[dict]] = [[] for _ in low]
                kept: list[str | None] = [None] * len(low)
                checks = [hashlib.sha256(joined[begin[a]:end[b - 1]] if b > a else b"").hexdigest() for a, b in zip(low, high)]
                likely = _may_have_runs(words, ta.hash_words(texts.data, words), min_words, min_periods)
                if len(likely):
                    own = [joined[begin[low[t]]:end[high[t] - 1]].split(b" ") for t in likely]
                    sizes = np.array([len(w) for w in own])
                    first = np.cumsum(sizes) - sizes
                    number = pa.array([w for ws in own for w in ws], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                    text = np.repeat(np.arange(len(own)), sizes)
                    runs = find_runs(text * (int(number.max()) + 1) + number, (first + sizes)[text], min_words, min_periods)
                    edge = np.zeros(len(number) + 1, np.int64)
                    np.add.at(edge, runs.start + runs.period, 1)
                    np.add.at(edge, runs.end, -1)
                    stays = np.cumsum(edge[:-1]) == 0
                    for s, e, p in zip(*(c.tolist() for c in runs)):
                        found[likely[text[s]]].append({"start": s - int(first[text[s]]), "length": e - s, "period": p})
                    for i, t in enumerate(likely):
                        if found[t]:
                            left = b" ".join([own[i][j] for j in np.flatnonzero(stays[first[i]:first[i] + sizes[i]])])
                            kept[t], checks[t] = left.decode("utf-8", "replace"), hashlib.sha256(left).hexdigest()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[texts.first:texts.last], pa.array((high - low).astype(np.int64)), pa.array(found, run_type),
                     pa.array(kept, pa.string()), pa.array(checks)], ["doc_id", "n_words", "runs", "kept", "kept_sha256"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                "kept string, kept_sha256 string")
