"""Operators with exact results, held against plain Python over small tables with odd rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from marketlake.llm.benchmark_overlap import find_benchmark_overlap
from marketlake.llm.components import connected_components
from marketlake.llm.license_scan import PHRASES, scan_licenses
from marketlake.llm.quality_rules import RULES, apply_policy, policy_ablation, rule_ledger
from marketlake.llm.repeated_passages import SuffixAutomaton, remove_repeated_passages
from marketlake.llm.simhash_groups import close_pairs, majority_bits, near_duplicate_groups
from tests.llm.texts import ALNUM, LOWER, SPACED, odd_rows, table


def sortable(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("window, automaton_words", [(6, 200_000), (12, 1), (3, 400), (5, 60)])
def test_repeated_passages(spark, window, automaton_words):
    rows = odd_rows(window) + [(i, "a b " * (i % 40) + "c " * (i % 50)) for i in range(7_000, 7_060)]
    words = [SPACED.findall(t or "") for _, t in rows]
    places = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    expected = []
    for (doc_id, _), w in zip(rows, words):
        covered = {j for i in range(len(w) - window + 1) if places[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in covered)
        expected.append((doc_id, len(w), len(covered), hashlib.sha256(kept.encode()).hexdigest()))
    got = remove_repeated_passages(table(spark, rows), window, automaton_words=automaton_words).drop("kept")
    assert sortable(got.collect()) == sortable(expected)


def test_a_run_of_one_word_repeats_itself(spark):
    rows = [(1, "x y " + "and " * 41), (2, "and " * 34)]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(table(spark, rows), 35).collect()}
    assert got == {1: 41, 2: 0}


def test_passages_of_a_very_long_repetitive_text(spark):
    n = 1_000_000
    rows = [(1, "0 " * n), (2, "0 1 " * 150 + "and so on")]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(table(spark, rows), 35).collect()}
    assert got == {1: (n, n), 2: (303, 300)}
    for words in ([0] * 100_000, [0, 1] * 50_000):
        automaton = SuffixAutomaton()
        automaton.add(words)
        automaton.count_ends([(words, 1)])
        assert len(automaton.repeated(words, 35, automaton.count_runs(35))) == len(words) - 34


def test_benchmark_overlap(spark):
    rows = odd_rows(5)
    items = [(1, "b a d"), (2, None), (3, " , "), (30, rows[30][1]), (31, rows[40][1]), (32, rows[40][1]), (33, "c-C;a'b a.c a b c d e A"), (None, rows[50][1]), (None, "e e d")]
    spans: dict[tuple, set[str]] = {}
    for item, text in items:
        w = ALNUM.findall((text or "").translate(LOWER))
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            spans.setdefault(tuple(w[i:i + size]), set()).add(str(item or ""))
    expected = []
    for doc_id, text in rows:
        w = ALNUM.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(s) for s in spans}:
            for i in range(len(w) - size + 1):
                if own := spans.get(tuple(w[i:i + size])):
                    found |= own
                    hit |= set(range(i, i + size))
        expected.append((doc_id, len(w), len(hit), sorted(found - {""})))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = find_benchmark_overlap(table(spark, rows), benchmark)
    assert sortable(got.collect()) == sortable(expected)
    assert find_benchmark_overlap(table(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0


def fingerprint(text: str | None) -> int:
    w = SPACED.findall((text or "").translate(LOWER))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [2, 3])
def test_near_duplicate_groups(spark, max_bits):
    rows = odd_rows(9, n=60)[:-4]
    rows += [(100 + i, " ".join([f"w{j}" for j in range(300)] + ["x"] * (i % 4))) for i in range(40)]
    prints = [fingerprint(t) for _, t in rows]
    group = {p: p for p in prints}
    for _ in prints:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {g: min(i for (i, _), p in zip(rows, prints) if i is not None and group[p] == g) for g in
                {group[p] for (i, _), p in zip(rows, prints) if i is not None}}
    expected = [(i, np.uint64(p).view(np.int64).item(), smallest.get(group[p])) for (i, _), p in zip(rows, prints)]
    got = near_duplicate_groups(table(spark, rows), 3, max_bits)
    assert sortable(got.collect()) == sortable(expected)


def test_close_pairs_loses_none(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-(1 << 62), 1 << 62, 30)
    prints = sorted({int(b ^ (np.int64(1) << np.int64(i)) ^ (np.int64(1) << np.int64(j))) for b in base for i, j in rng.integers(0, 63, (12, 2))})
    expected = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    got = close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2)
    assert sortable(got.collect()) == sortable(expected) and expected


def test_majority_over_more_hashes_than_a_lane_holds():
    hashes = np.full(130_001, 0b101, np.uint64)
    hashes[:65_001] = 0b001
    assert majority_bits(hashes, np.array([0, 0, len(hashes)])).tolist() == [0, 0b001]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (5, 5), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 300: 300, 301: 300}


def test_quality_rules(spark):
    rows = odd_rows(2) + [(9_000, "same line here\n" * 9 + "# $ last"), (9_001, "A B! " * 30)]
    expected = []
    for doc_id, text in rows:
        text = text or ""
        w = SPACED.findall(text)
        windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeats = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        expected.append((doc_id, len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
                         len(repeats), not (len(w) < 20 or 100 * len(repeats) > 30 * len(w))))
    ledger = rule_ledger(table(spark, rows)).cache()
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", apply_policy("base-1").alias("ok"))
    assert sortable(got.collect()) == sortable(expected)
    passing = {r.rule: r for r in policy_ablation(ledger).collect()}
    assert set(passing) == set(RULES)
    for rule in RULES:
        without = ledger.where(apply_policy("full-1", without=rule)).count()
        assert passing[rule].kept_without == without
        assert passing[rule].lost_to_it_alone == without - ledger.where(apply_policy("full-1")).count()


def test_license_phrases_and_passages(spark):
    rows = [(1, "Licensed under the MIT License. CC-BY-NC, cc by nc"), (2, None), (3, ""), (4, "Apache License, Version 2.0"),
            (5, "foo Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and "
                "associated documentation files (the Software), to deal in the Software without restriction"),
            (6, "permission is granted to deal"), (7, "under the mit"), (1, "under the mit license"), (1, "under the mit license")]
    expected = []
    for doc_id, text in rows:
        w = ALNUM.findall((text or "").translate(LOWER))
        for phrase in PHRASES:
            p = phrase.text.split()
            expected += [(doc_id, len(w), i, phrase.label) for i in range(len(w) - len(p) + 1) if w[i:i + len(p)] == p]
    found = scan_licenses(table(spark, rows)).collect()
    assert len(found) == len(rows)
    got = [(r.doc_id, r.n_words, f.first_word, f.label) for r in found for f in r.found if f.phrase]
    assert sortable(got) == sortable(expected)
    assert {r.doc_id: {f.label for f in r.found} for r in found if r.doc_id > 1} == {2: set(), 3: set(), 4: {"apache-2"}, 5: {"mit"}, 6: set(), 7: set()}
