"""Shards through slots, periodic runs and the manifest of hashes, held against plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from marketlake.llm.merkle_manifest import changed_rows, merkle_manifest, path_digest, root_from, row_digest
from marketlake.llm.periodic_runs import find_periodic_runs, find_runs
from marketlake.llm.shard_slots import edit_slots, read_slot_map, shard_documents, store_slot_map
from tests.llm.texts import SPACED, odd_rows, table


def shard_weights(slot_map, slot_bytes, shards):
    load = [0.0] * shards
    for slot, parts in slot_map.items():
        for shard in parts:
            load[shard] += slot_bytes.get(slot, 0) / len(parts)
    return load


def test_slot_edits_balance_and_move_little():
    rng = random.Random(3)
    slot_bytes = {slot: rng.randint(1, 10_000) for slot in range(4096)} | {17: 9_000_000}
    first = edit_slots(slot_bytes, 8)
    load = shard_weights(first, slot_bytes, 8)
    assert max(load) - min(load) <= 0.01 * sum(load) / 8 and len(set(first[17])) > 1
    assert edit_slots(slot_bytes, 8, first) == first
    grown = edit_slots(slot_bytes, 9, first)
    moved = [(slot, a, b) for slot in first for a, b in zip(first[slot], grown[slot]) if a != b]
    load = shard_weights(grown, slot_bytes, 9)
    assert max(load) - min(load) <= 0.01 * sum(load) / 9
    assert sum(b == 8 for _, _, b in moved) > 0.9 * len(moved) and len(moved) < 0.25 * 4096
    shrunk = edit_slots(slot_bytes, 7, first)
    assert {s for parts in shrunk.values() for s in parts} == set(range(7))
    empty = edit_slots({}, 8)
    assert {len([1 for parts in empty.values() if parts == [s]]) for s in range(8)} == {512}


def test_documents_in_shards(spark, scratch_dir):
    copies = [(i, "the same words in very many rows") for i in range(9_000, 9_400)]
    rows = odd_rows(4, longest=200)[:-4] + copies + [(7, None), (7, None)]
    placed = shard_documents(table(spark, rows), 4, f"{scratch_dir}/map", slots=256).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in placed) == sorted((i or 0, size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    assert all(sorted(r.position for r in s) == list(range(len(s))) for s in shards.values())
    assert len({(r.slot, r.shard) for r in placed if r.doc_id and 9_000 <= r.doc_id}) > 1  # too many copies for one shard
    weight = [sum(r.size for r in s) for s in shards.values()]
    assert len(weight) == 4 and max(weight) < 1.1 * min(weight)
    again = shard_documents(table(spark, rows), 4, f"{scratch_dir}/map", slots=256)
    assert sorted(again.collect(), key=repr) == sorted(placed, key=repr)
    assert shard_documents(table(spark, []), 4, f"{scratch_dir}/none", slots=256).count() == 0


def test_slot_maps_are_kept_by_version(spark, scratch_dir):
    assert read_slot_map(spark, f"{scratch_dir}/map") is None
    for shard in (0, 0, 1):
        store_slot_map(spark, {0: [shard], 1: [1]}, f"{scratch_dir}/map")
    held = lambda version=None: {r.slot: r.shards for r in read_slot_map(spark, f"{scratch_dir}/map", version).collect()}
    assert held() == held(2) == {0: [1], 1: [1]} and held(1) == {0: [0], 1: [1]}
    assert read_slot_map(spark, f"{scratch_dir}/map", 3).count() == 0


def plain_runs(words, min_words, min_periods):
    """All runs as (start, length, period), by comparing every word with that one period on."""
    number, found = {}, {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    for period in range(1, len(words) // min_periods + 1):
        same = np.concatenate(([False], ids[:-period] == ids[period:], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = edges[1::2] - edges[::2] + period >= max(min_words, min_periods * period)
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            found.setdefault((start, end + period), period)
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("min_words, min_periods", [(1, 2), (6, 3), (9, 2)])
def test_periodic_runs(spark, min_words, min_periods):
    rng = random.Random(min_words)
    pieces = lambda: [rng.choice("ab") for _ in range(rng.randint(1, 6))] * rng.randint(1, 6)
    rows = odd_rows(9, n=60, alphabet="ab")[:-4] + [(i, " ".join(pieces() + pieces() + pieces())) for i in range(1_000, 1_150)]
    rows += [(2_000, "ä ö\t" * 40), (2_000, "ä ö " * 40), (None, "x " * 50)]
    expected = []
    for doc_id, text in rows:
        words = SPACED.findall(text or "")
        runs = plain_runs(words, min_words, min_periods)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), runs, hashlib.sha256(kept.encode()).hexdigest(), kept if runs else None))
    got = find_periodic_runs(table(spark, rows), min_words, min_periods).collect()
    assert sorted([(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.kept_sha256, r.kept) for r in got], key=repr) == sorted(expected, key=repr)
    assert find_periodic_runs(table(spark, [])).count() == 0


def test_runs_of_a_very_long_text():
    n = 300_000
    for period in (1, 7, 90_000):
        runs = find_runs(np.arange(n) % period, np.full(n, n))
        assert [tuple(map(int, r)) for r in zip(*runs)] == [(0, n, period)]


COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's list of (digests before, digests after) for every level."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        for i, inside in enumerate(members):
            pair = nodes[i - i % 2:i - i % 2 + 2]
            for leaf in inside:
                paths[leaf].append(("".join(pair[:i % 2]), "".join(pair[i % 2 + 1:])))
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


def plain_manifest(rows):
    """{row number: (leaf, subroot, root, path)} for rows of (doc_id, source, lang, n_chars, text)."""
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = [sha("".join(map(part, r))) for r in rows]
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[r[2]].append(i)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf[i]))
    trees = [plain_tree([leaf[i] for i in groups[g]]) for g in names]
    root, tops = plain_tree([t[0] for t in trees])
    return {i: (leaf[i], tree[0], root, own + top) for g, tree, top in zip(names, trees, tops) for i, own in zip(groups[g], tree[1])}


@pytest.mark.parametrize("sizes", [[1], [2], [3, 1], [700, 256, 257, 1, 5], [66_000]])
def test_manifest_is_the_plain_tree(spark, sizes):
    rows = [(i * 7 % 100_003, None if i % 3 else "s", g, i, None if i % 11 == 0 else f"é{i}")
            for g, n in zip([None, "", "de", "é", "z"], sizes) for i in range(n)]
    rows += [rows[0], (None, None, rows[0][2], None, "")] if len(sizes) > 2 else []
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = merkle_manifest(docs.withColumn("leaf_now", row_digest(*COLUMNS)), COLUMNS, keep=["leaf_now"])
    got = got.withColumn("again", root_from("leaf_now", "path")).withColumn("all_steps", path_digest("path")).collect()
    expected = sorted((leaf, sub, root, sha("".join(a + b for a, b in path))) for leaf, sub, root, path in plain_manifest(rows).values())
    assert sorted((r.leaf, r.subroot, r.root, r.all_steps) for r in got) == expected
    assert {r.again for r in got} == {expected[0][2]}


def test_changed_rows_are_found(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    before = [(i, "s", "en" if i % 3 else None, i, f"text {i}") for i in range(40)]
    after = before[:10] + [(10, "s", "en", 10, "another text")] + before[11:30] + [(99, None, None, None, None)]
    manifest = merkle_manifest(spark.createDataFrame(before, schema))
    got = {r.doc_id: r.change for r in changed_rows(spark.createDataFrame(after, schema), manifest).collect()}
    assert got == {10: "changed", 99: "added"} | {i: "removed" for i in range(30, 40)}
    assert changed_rows(spark.createDataFrame(before, schema), manifest).count() == 0
    assert merkle_manifest(spark.createDataFrame([], schema)).count() == 0
