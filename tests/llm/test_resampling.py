"""Importance resampling and its table of n-grams against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash

from thermocline.llm import ngram_table, resampling

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " -- ", "é", "One", "one-TWO", "x" * 70_000 + " end " + "x" * 70_000, "a b " * 3000, "日本 語 😀", None]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def texts(seed, count):
    rng = random.Random(seed)
    words = [f"w{k}" * (1 + k % 9) for k in range(60)] + ["Ünder", "STRASSE"]
    made = [", ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(count)]
    return made + made[:3]


def test_hashes_of_slices_match_the_libraries():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 4000).astype(np.uint8)
    starts, sizes = rng.integers(0, 3900, 2000), rng.integers(0, 90, 2000)
    parts = [data[a : a + n].tobytes() for a, n in zip(starts, sizes)]
    assert ngram_table.hash_slices(data, starts, sizes).tolist() == [xxhash.xxh64_intdigest(p) for p in parts]
    assert ngram_table.crc_of_slices(data, starts, sizes).tolist() == [zlib.crc32(p) for p in parts]


def test_slices_with_one_hash_stay_apart(monkeypatch):
    # All keys collide, so only the comparison of bytes tells them apart.
    monkeypatch.setattr(ngram_table, "hash_slices", lambda data, starts, sizes: np.full(len(starts), 5, np.uint64))
    data = np.frombuffer(b"ab ab abc b " + b"z" * 40 + b" " + b"z" * 40 + b" " * 8, np.uint8).copy()
    starts, sizes = np.array([0, 3, 6, 10, 12, 53, 6]), np.array([2, 2, 3, 1, 40, 40, 2])
    number, owner = ngram_table.intern_slices(data, starts, sizes)
    assert [number[0] == n for n in number] == [True, True, False, False, False, False, True]
    assert number[4] == number[5] and len(owner) == 4


def test_ngrams_of_odd_texts():
    found = ngram_table.find_ngrams(pa.array(ODD), 2, 97)
    ones = found.per_text(np.ones(len(found.bucket), np.int64))
    assert ones.tolist() == [len(runs(t)[1]) for t in ODD]
    assert found.per_text(found.bucket).tolist() == [sum(zlib.crc32(f.encode()) % 97 for f in runs(t)[1]) for t in ODD]


def test_sample_matches_a_plain_version(spark):
    corpus, target = ODD + texts(3, 150), texts(4, 10) + [None]
    rows = [(i, t, "old") for i, t in enumerate(corpus)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string").repartition(5)
    model = resampling.fit_importance(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {
        r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank)
        for r in resampling.draw(model.weigh(docs), share_percent=30).collect()
    }

    def counts(collection):
        out = [0] * 10_000
        for text in collection:
            for run in runs(text)[1]:
                out[zlib.crc32(run.encode()) % 10_000] += 1
        return out

    s, t = counts(corpus), counts(target)
    all_s, all_t = sum(s) + 10_000, sum(t) + 10_000
    gains = [math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)]
    want, enough = {}, []
    for i, text in enumerate(corpus):
        words, found = runs(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10_000] for f in found) // len(found) if found else 0
        number = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32)))
        want[i] = [len(words), len(found), weight, score, None]
        if len(words) >= 20:
            enough.append((-score, i))
    for place, (_, i) in enumerate(sorted(enough)[: 30 * len(enough) // 100]):
        want[i][4] = place + 1
    assert got == {i: tuple(v) for i, v in want.items()}


def test_empty_tables_give_an_empty_sample(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = resampling.fit_importance(nothing, nothing)
    assert not model.gains.any()
    assert resampling.draw(model.weigh(nothing)).columns[-2:] == ["score", "rank"]
    assert resampling.draw(model.weigh(nothing)).collect() == []
