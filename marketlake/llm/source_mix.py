"""Mixing sources to target weights.

The words of each source, document after document, are packed into blocks of fixed length. The
mix is a sequence of slots, one block each, cut into output shards. Every shard draws how many of
its slots each source fills; a source's n-th slot takes the n-th block of a pseudorandom
permutation of its blocks, and a new permutation once all have been taken. Slots and blocks are
then joined by block number. No source is ever shuffled as a whole, and any shard can be made
again on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import write_once

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 32
SHARD_SLOTS = 1 << 16
SLOTS_PER_TASK = 1 << 22
ROWS_PER_GROUP = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                 max_repeats: float = 3) -> dict[str | None, float]:
    """Words each source gives: the sum of all sizes shared by weight, at most ``max_repeats`` times its size.

    Sources take the weights in turn, by code point, null last. What a source can't give is
    shared among the others, again by weight, until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    limit = {s: max_repeats * sizes[s] for s in names}
    full: set[str | None] = set()
    while True:
        rest = sum(sizes.values()) - sum(limit[s] for s in full)
        share = rest / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and share * weight[s] > limit[s]}
        if not over:
            return {s: float(limit[s]) if s in full else share * weight[s] for s in names}
        full |= over


def permuted(index: np.ndarray, n: int, key: Sequence[int]) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to n - 1, named by ``key``, sends each index.

    Four Feistel rounds permute the next power of four; an index that lands outside is sent on
    until it lands inside, which keeps the map one to one without storing it.
    """
    half = max(1, math.ceil(math.log2(max(n, 2)) / 2))
    low = np.uint64((1 << half) - 1)
    rounds = np.random.default_rng(list(key)).integers(1, 1 << 63, 4, np.uint64)
    out = np.asarray(index, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for r in rounds:
            h = (right + r) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((h >> np.uint64(32)) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def shard_counts(expected: np.ndarray, shard: int, slots: int, seed: int) -> np.ndarray:
    """How many of a shard's ``slots`` each source fills, in proportion to ``expected``.

    The whole slots of each share are given out, and only what is left is drawn from a
    multinomial, which keeps the mix close to its targets even over few shards.
    """
    share = expected / expected.sum() * slots
    sure = np.floor(share).astype(np.int64)
    left = slots - int(sure.sum())
    return sure + np.random.default_rng([seed, shard]).multinomial(left, (share - sure) / max((share - sure).sum(), 1e-300)) \
        if left else sure


def _with_word_offsets(sized: DataFrame) -> DataFrame:
    """``sized`` with ``begin``: the words of the same source before this row, in order of a hash of the ids.

    Rows are spread over groups by that hash, so one large source is summed up by many tasks.
    """
    groups = sized.count() // ROWS_PER_GROUP + 1
    grouped = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = F.sum("size").over(before.partitionBy("source", "part").orderBy("doc_id", "size", "row")) - F.col("size")
    totals = grouped.groupBy("source", "part").agg(F.sum("size").alias("n"))
    first = totals.select(F.col("source").alias("s"), F.col("part").alias("p"),
                          (F.sum("n").over(before.partitionBy("source").orderBy("part")) - F.col("n")).alias("first"))
    placed = grouped.withColumn("inside", inside)
    return placed.join(first, placed.source.eqNullSafe(F.col("s")) & (placed.part == F.col("p"))).withColumn(
        "begin", F.col("first") + F.col("inside")).drop("part", "s", "p", "first", "inside")


def source_goals(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                 max_repeats: float = 3) -> dict[str | None, tuple[int, float]]:
    """Size and target of every source, also of those without words, which take their turn in the weights."""
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    return {s: (sizes[s], target) for s, target in target_sizes(sizes, weights, max_repeats).items()}


def draw_blocks(sized: DataFrame, goals: dict[str | None, tuple[int, float]], max_repeats: int = 3,
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 42) -> DataFrame:
    """For each row and block that the mix takes: (row, pass, from, words, times).

    ``sized`` has row (unique), doc_id, source and size; ``goals`` are its ``source_goals``. ``from`` and ``words`` are the row's
    words in the block, ``pass`` counts how often the source's blocks had all been taken before.
    A source that has given every block
    ``max_repeats`` times gives no more, so no document is repeated more often.
    """
    spark = sized.sparkSession
    names = [s for s, (size, _) in goals.items() if size]
    blocks = np.array([-(-goals[s][0] // block_words) for s in names], np.int64)
    expected = np.array([goals[s][1] / goals[s][0] for s in names]) * blocks
    total = int(round(expected.sum()))
    shards = -(-total // shard_slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                n = shard_counts(expected, shard, min(shard_slots, total - shard * shard_slots), seed)
                yield pa.RecordBatch.from_arrays([pa.array([shard] * len(n), pa.int64()), pa.array(np.arange(len(n))),
                                                  pa.array(n)], ["shard", "number", "n"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, first, n in zip(*(c.to_pylist() for c in batch.columns)):
                index = np.arange(first, min(first + n, max_repeats * int(blocks[number])))
                passes = index // blocks[number]
                for p in np.unique(passes):
                    block = permuted(index[passes == p] % blocks[number], int(blocks[number]), (seed, number, int(p)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(block), number)), pa.array(block), pa.array(np.full(len(block), p))],
                        ["number", "block", "pass"])

    # few rows say how many slots there are, so they are dealt to as many tasks as the slots need
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // SLOTS_PER_TASK))
    counts = spark.range(shards).select("id").mapInArrow(count, "shard long, number long, n long")
    running = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = counts.select("number", (F.sum("n").over(running) - F.col("n")).alias("first"), "n").where("n > 0").repartition(tasks, "number", "first").mapInArrow(
        fill, "number long, block long, pass long")

    numbers = F.broadcast(spark.createDataFrame(list(enumerate(names)), "number long, name string"))
    placed = _with_word_offsets(sized).where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("name")))
    last = F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    pieces = placed.select("row", "number", "begin", "size", F.explode(
        F.sequence(F.floor(F.col("begin") / block_words), last)).alias("block"))
    start = F.greatest(F.col("block") * block_words, "begin")
    end = F.least((F.col("block") + 1) * block_words, F.col("begin") + F.col("size"))
    pieces = pieces.select("row", "number", "block", (start - F.col("begin")).alias("from"), (end - start).alias("words"))
    # Slots are made from a few numbers, so Spark takes them for a small table, but they grow with the corpus.
    return pieces.join(slots.hint("merge"), ["number", "block"]).select("row", "pass", "from", "words")


def _numbered(docs: DataFrame, id_column: str, source_column: str, text_column: str, *more: Column) -> DataFrame:
    """A stored copy with a row number, so that rows with equal ids stay apart and numbers never change."""
    return write_once(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"), count_words(F.col(text_column)).alias("size"), *more), "mix")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                weights: Sequence[float] = WEIGHTS, max_repeats: int = 3, **options) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every row: what the mix takes of it, in words.

    Repeats count in ``taken``. Null sources form a source of their own, null and empty texts
    have size 0 and give nothing. ``options`` are those of ``draw_blocks``. Equal input gives an
    equal mix. An empty table gives an empty table.
    """
    sized = _numbered(docs, id_column, source_column, text_column)
    goals = source_goals(sized, weights, max_repeats)
    taken = draw_blocks(sized, goals, max_repeats, **options).groupBy("row").agg(F.sum("words").alias("taken"))
    per_source = docs.sparkSession.createDataFrame(
        [(s, *goal) for s, goal in goals.items()], "name string, source_size long, target double")
    return (sized.join(taken.hint("merge"), "row", "left").join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                    text_column: str = "text", weights: Sequence[float] = WEIGHTS, max_repeats: int = 3,
                    **options) -> DataFrame:
    """The mix as documents: the columns of ``docs``, a row for each pass that takes words of a document.

    A pass that takes all of a text keeps it as it is; otherwise the text is the taken words, one
    space between them. Documents that the mix leaves out have no row.
    """
    stored = _numbered(docs, id_column, source_column, text_column, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    sized = stored.select("row", "doc_id", "source", "size")
    taken = draw_blocks(sized, source_goals(sized, weights, max_repeats), max_repeats, **options).groupBy("row", "pass").agg(
        F.sum("words").alias("n"), F.sort_array(F.collect_list(F.struct("from", "words"))).alias("parts"))
    words = F.expr(rf"filter(split(doc.`{text_column}`, '[\\x20\\x09-\\x0D]+'), w -> w <> '')")
    # as the one element of an array, the words are split once and not again for every part
    cut = F.transform(F.array(words), lambda all_words: F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        all_words, (p["from"] + 1).cast("int"), p["words"].cast("int")))), " "))[0]
    whole = F.col("n") == F.col("size")
    return taken.hint("merge").join(stored, "row").select(*[
        F.when(whole, F.col("doc")[c]).otherwise(cut).alias(c) if c == text_column else F.col("doc")[c].alias(c)
        for c in docs.columns])
