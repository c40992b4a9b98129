"""Each corpus job's columns over a whole table with odd rows, held against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash

from marketlake.llm import jobs
from marketlake.llm.personal_data import passes_luhn
from tests.llm.texts import ALNUM, LOWER, SPACED


@pytest.fixture(scope="module")
def texts():
    def read(folder, table, columns):
        return duckdb.sql(f"SELECT {columns} FROM '{folder}/{table}.parquet'").fetchall()
    return read


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def same(job, expected, columns):
    got = sorted((tuple(r[c] for c in columns) for r in job.collect()), key=repr)
    assert got == sorted(expected, key=repr)


def windows(words, size):
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def test_personal_data(spark, odd_dir, texts):
    card = lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and passes_luhn(re.sub("[ -]", "", m))
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", card), "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15)}
    expected = []
    for doc_id, text in texts(odd_dir, "documents", "doc_id, text"):
        spans = {kind: [m.span() for m in re.finditer(rule, text or "", re.ASCII) if passes(m[0])] for kind, (rule, passes) in rules.items()}
        expected.append((doc_id, *map(len, spans.values()), sha(",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found))))
    found = jobs.personal_data_spans(spark, odd_dir).cache()
    same(found, expected, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"])
    listed = {r.doc_id: r for r in found.collect()}
    assert all(sum(s.startswith("secret:") for s in r.spans.split(",")) == r.n_secret for r in listed.values())


def test_quality_rules(spark, odd_dir, texts):
    expected = []
    for doc_id, text in texts(odd_dir, "documents", "doc_id, text"):
        words = SPACED.findall(text or "")
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        often = Counter(windows(words, 8))
        again = {j for i, w in enumerate(windows(words, 8)) if often[w] > 1 for j in range(i, i + 8)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again),
                         len(words) < 20 or 100 * len(again) > 30 * len(words)))
    found = jobs.quality_rule_verdicts(spark, odd_dir)
    same(found, expected, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert not any(r.base_failed and r.kept for r in found.collect())


def test_repeated_passages(spark, odd_dir, texts):
    rows = [(i, SPACED.findall(t or "")) for i, t in texts(odd_dir, "documents", "doc_id, text")]
    places, expected = Counter(w for _, words in rows for w in windows(words, 35)), []
    for doc_id, words in rows:
        gone = {j for i, w in enumerate(windows(words, 35)) if places[w] > 1 for j in range(i, i + 35)}
        expected.append((doc_id, len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone))))
    same(jobs.without_repeated_passages(spark, odd_dir), expected, ["doc_id", "n_words", "n_removed", "kept_sha256"])


def test_benchmark_contamination(spark, odd_dir, texts):
    lowered = lambda t: ALNUM.findall((t or "").translate(LOWER))
    items = defaultdict(set)
    for item, text in texts(odd_dir, "benchmark", "item_id, text"):
        words = lowered(text)
        for w in windows(words, min(10, len(words))) if words else []:
            items[w].add(item)
    sizes, expected = sorted({len(w) for w in items}), []
    for doc_id, text in texts(odd_dir, "documents", "doc_id, text"):
        words = lowered(text)
        met = [(i, w) for size in sizes for i, w in enumerate(windows(words, size)) if w in items]
        hit, found = {j for i, w in met for j in range(i, i + len(w))}, {str(x) for _, w in met for x in items[w] if x is not None}
        expected.append((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    same(jobs.benchmark_contamination(spark, odd_dir), expected, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_near_duplicates(spark, odd_dir, texts):
    ids, prints = [], []
    for doc_id, text in texts(odd_dir, "documents", "doc_id, text"):
        words = SPACED.findall((text or "").translate(LOWER))
        hashes = np.array([xxhash.xxh64_intdigest(" ".join(w).encode(), 42) for w in windows(words, min(3, len(words)))], np.uint64) if words else np.zeros(0, np.uint64)
        ones = ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).sum(axis=0)
        ids.append(doc_id)
        prints.append(sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(hashes)))
    prints, group = np.array(prints, np.uint64), np.array(ids)
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 2) for p in prints]
    while True:
        smaller = np.array([group[n].min() for n in near])
        if (smaller == group).all():
            break
        group = smaller
    expected = [(i, f"{int(p):016x}", int(g)) for i, p, g in zip(ids, prints, group)]
    same(jobs.simhash_near_duplicates(spark, odd_dir), expected, ["doc_id", "fingerprint", "component_id"])


def test_shards(spark, odd_dir, texts):
    found = jobs.document_shards(spark, odd_dir).collect()
    size = lambda t: len((t or "").encode()) + 1
    expected = [(i, size(t), zlib.crc32((t or "").encode()), "bytes", None) for i, t in texts(odd_dir, "documents", "doc_id, text")]
    assert sorted((r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in found) == sorted(expected)
    load = [sum(r["size"] for r in found if r.shard == s) for s in range(8)]
    assert max(load) < 1.05 * min(load)
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found))) for s in range(8))
