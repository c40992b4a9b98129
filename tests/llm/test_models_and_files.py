"""Learned operators by held-out accuracy, files by round trips, the mix by its targets."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import char_tagger, personal_data
from marketlake.llm.language_id import identify_language, learn_profiles
from marketlake.llm.personal_data import KINDS, all_spans, find_personal_data, labelled_examples, learn_tagger, passes_luhn
from marketlake.llm.quality_model import fit_discriminant, score_quality, text_statistics
from marketlake.llm.source_mix import mix_sources, mixed_documents, permuted, target_sizes
from marketlake.llm.token_records import read_token_records, records_in, write_token_records
from tests.llm.texts import odd_rows, table


def test_language_profiles_tell_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"en": "the th ing and er", "fr": "le eux que é on", "de": "der sch ung ein ü"}
    rows = [(i, " ".join(rng.choice(p.split()) + rng.choice(p.split()) for _ in range(rng.randint(3, 80))), lang)
            for i, (lang, p) in enumerate(list(parts.items()) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs.where("doc_id < 120"))
    truth = {i: lang for i, _, lang in rows}
    found = identify_language(docs.where("doc_id >= 120"), profiles).collect()
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found]) > 0.95
    odd = [(1, None, "x"), (2, "", None), (3, "12 — ...", "en"), (4, "Ж", None)]
    got = {r.doc_id: (r.lang_pred == "und", 0 <= r.score <= 1) for r in identify_language(
        spark.createDataFrame(odd, "doc_id long, text string, score string"), profiles, with_document=True).collect()}
    assert got == {1: (True, True), 2: (True, True), 3: (True, True), 4: (False, True)}
    assert [r.lang_pred for r in identify_language(docs.limit(1), learn_profiles(docs.limit(0))).collect()] == ["und"]


def test_discriminant_tells_prose_from_noise(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(1, 30)))
    noise = lambda: " ".join(word() + rng.choice(("$$$", "| ")) for _ in range(rng.randint(5, 300)))
    rows = [(i, prose() if i % 3 else noise(), int(i % 3 > 0)) for i in range(400)] + [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    statistics = text_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    scores = {r.doc_id: r.score for r in score_quality(statistics, fit_discriminant(statistics.where("doc_id < 250"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == (label == 1) for i, _, label in rows[250:400]]) > 0.97
    assert 0 <= scores[900] <= 1 and len(scores) == len(rows)
    assert fit_discriminant(statistics.where("label = 1")) is None
    assert {r.score for r in score_quality(statistics, None).collect()} == {0.5}


@pytest.fixture(scope="module")
def tagger(spark):
    return learn_tagger(spark.createDataFrame([(1, "some words of a text without any such data " * 4)], "doc_id long, text string"))


def test_tagger_on_held_out_windows(tagger):
    symbols, tags = labelled_examples([], 600, seed=77)
    found = char_tagger.best_tags(tagger, symbols)
    assert (found == tags).mean() > 0.97 and (found == tags)[tags > 0].mean() > 0.8


def test_tagger_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = char_tagger.new_tagger(5, 3, 4, rng)
    model = model._replace(weights={k: v.astype(np.float64) for k, v in model.weights.items()})
    symbols, tags = rng.integers(0, 5, (6, 3)), rng.integers(0, 3, (6, 3))

    def loss() -> float:
        w = model.weights
        both = np.concatenate([char_tagger._read(symbols, w["f_in"], w["f_state"])[0],
                               char_tagger._read(symbols[::-1], w["b_in"], w["b_state"])[0][::-1]], axis=2)
        emit = both @ w["emit"] + w["emit_bias"]
        alpha = emit[0] + w["first"]
        gold = w["first"][tags[0]] + emit[np.arange(6)[:, None], np.arange(3), tags].sum(axis=0) + w["step"][tags[:-1], tags[1:]].sum(axis=0)
        for t in range(1, 6):
            alpha = char_tagger._log_sum(alpha[:, :, None] + w["step"], 1) + emit[t]
        return float((char_tagger._log_sum(alpha, 1) - gold).mean())

    gradients = char_tagger._gradients(model, symbols, tags)
    for name, weight in model.weights.items():
        place = tuple(rng.integers(0, s) for s in weight.shape)
        before, ways = weight[place], []
        for step in (1e-3, -1e-3):
            weight[place] = before + step
            ways.append(loss())
        weight[place] = before
        assert abs((ways[0] - ways[1]) / 2e-3 - gradients[name][place]) < 2e-3, name


def test_personal_data_spans(spark, tagger):
    # All addresses and numbers are made up for the test.
    text = "é a.b@c.example, x@y then +1 (277) 555-1865; 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111 1111 1111 1112"
    rows = [(1, text), (2, None), (3, ""), (4, "no data"), (1, text), (5, "long " * 50_000 + "me@home.example")]
    found = find_personal_data(table(spark, rows), tagger).collect()
    base = {r.doc_id: [(text[s.start:s.end] if r.doc_id == 1 else s.start, s.kind) for s in r.base] for r in found}
    assert len(found) == len(rows) and base[5] == [(250_000, "email")] and not base[2] + base[3] + base[4]
    assert base[1] == [("a.b@c.example", "email"), ("10.0.0.25", "ip"), ("+1 (277) 555-1865", "phone")] or \
        base[1] == [("a.b@c.example", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (277) 555-1865", "phone")]
    assert all({tuple(s) for s in r.base} <= {tuple(s) for s in r.spans} for r in found)
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    (_, more), = all_spans(["call (277) 555-1865 now"], tagger)
    assert {s.kind for s in more} <= set(KINDS)


@pytest.mark.parametrize("address", ["jane.doe @ mail.university-hospital.org", "maria_lopez @ department . example.com"])
def test_long_spaced_addresses_are_found_whole_at_any_place(tagger, address):
    # The addresses are made up for the test.
    texts = [("some words of a text " * 9)[:64 + shift] + f" {address} and more words of it. Then the end" for shift in range(32)]
    assert [[text[s.start:s.end] for s in spans] for text, (_, spans) in zip(texts, all_spans(texts, tagger))] == [[address]] * 32


def test_tagger_finds_what_rules_do_not(tagger):
    # All numbers, addresses and secrets are made up for the test; the words were not learned from.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("bdefghilmnoprstu") for _ in range(rng.randint(2, 9)))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    make = {"phone": lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", "email": lambda: f"{word()}.{word()} @ {word()}s.com",
            "secret": lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))}
    lead = {"secret": ['token = "', "api_key: "], "phone": ["", "call "], "email": ["", "write to "]}
    wanted, texts = [], []
    for i in range(300):
        kind = rng.choice([*make, None])
        before = " ".join(word() for _ in range(rng.randint(5, 40))) + " "
        span = make[kind]() if kind else rng.choice([f"{digits(4)}-{digits(2)}-{digits(2)}", f"v{digits(1)}.{digits(2)}", f"{digits(3)} {word()}"])
        before += rng.choice(lead[kind]) if kind else ""
        texts.append(f"{before}{span} {' '.join(word() for _ in range(20))}")
        wanted.append({(kind, len(before), len(before) + len(span))} if kind else set())
    found = [{tuple(s) for s in spans} for _, spans in all_spans(texts, tagger)]
    right = sum(len(a & b) for a, b in zip(wanted, found))
    assert right >= 0.9 * sum(map(len, wanted)) and right >= 0.95 * sum(map(len, found))


def test_reading_near_digits_finds_what_reading_everything_does(tagger, monkeypatch):
    # The spans are made up for the test.
    texts = [("plain words and more of them " * (i % 9)) + "(277) 555-1865 and then ann @ example . org " + "a word " * i for i in range(60)]
    near = all_spans(texts, tagger)
    monkeypatch.setattr(personal_data, "_address_strides", lambda text: list(range(len(text) // personal_data.STRIDE + 1)))
    assert all_spans(texts, tagger) == near


def test_long_runs_of_digits_and_many_spans(tagger):
    # The addresses are made up for the test.
    text = "0" * 5_000 + "1.1.1.1 " + "9" * 6_000 + ".1.1.1 " + "a@b.example 10.0.0.1 " * 20_000
    (base, spans), = all_spans([text], tagger)
    assert len(base) == len(spans) == 40_001


def test_targets_stop_at_the_limit_and_share_the_rest():
    goals = target_sizes({"a": 10, "b": 1000, None: 500, "c": 300})
    assert goals["a"] == 30 and abs(sum(goals.values()) - 1810) < 1e-6
    assert all(goals[s] <= 3 * n for s, n in {"a": 10, "b": 1000, None: 500, "c": 300}.items())
    assert target_sizes({"a": 0}) == {"a": 0.0} and target_sizes({}) == {}


def test_permutations_are_one_to_one():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(n), n, (1, 2)).tolist()) == list(range(n))


def test_mix_meets_its_targets(spark):
    docs = table(spark, odd_rows(3, n=300, longest=400))
    mix = mix_sources(docs, shard_slots=512)
    rows = mix.collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.05 * own[0].target + 200
    assert sorted(map(repr, rows)) == sorted(map(repr, mix_sources(docs, shard_slots=512).collect()))
    out = mixed_documents(docs, shard_slots=512)
    assert out.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in out.collect()) == sum(r.taken for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_a_source_without_words_keeps_its_turn_in_the_weights(spark):
    rows = [(i, source, text) for i in range(40) for source, text in (("a", None), ("b", "word " * 500), ("c", "word " * 500))]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for source in "abc":
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target + 64, source


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_records_round_trip(spark, scratch_dir, name):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(1)
    letters = "abzAZ'09.,!<|>=-_̸́éÉßİı²½—– 　\x00\x85 \n\t日本١’ΣςKﬁ😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["<|endoftext|> a", "don't we'll 'sab ('re) x's.", None, "", "word " * 30_000]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    index = write_token_records(table(spark, [*rows, (None, "no id")]), scratch_dir + "/tokens", path, end_id=1, file_bytes=20_000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in index.collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)
        start += len(ids)
    files = index.groupBy("file").agg(F.sum(F.col("length") + 0).alias("bytes"), F.max("length").alias("longest")).collect()
    assert len(files) > 8 and all(f.bytes < 20_000 + f.longest for f in files)
    some = index.where(F.col("doc_id") % 97 == 0)
    for r in read_token_records(spark, scratch_dir + "/tokens", some).collect():
        assert r.ids == [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
    empty = write_token_records(table(spark, []), scratch_dir + "/none", path, end_id=1)
    assert empty.count() == 0


def test_damaged_records_are_noticed():
    from marketlake.llm.token_records import frame

    good = frame(7, np.array([5, 6], np.uint32), 2) + b"\n"
    assert [(r[2], r[3].tolist()) for r in records_in(good + good)] == [(7, [5, 6])] * 2
    for at in range(len(good)):  # every byte of a record is covered, here deliberately corrupted
        damaged = bytearray(good)
        damaged[at] ^= 0x10
        with pytest.raises(ValueError):
            list(records_in(bytes(damaged)))
