"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from thermocline.llm import phrases

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, reported):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(v for p, v in count.items() if len(p) == 1)
        often = {p: v for p, v in count.items() if len(p) > 1 and v >= least}
        within = {
            p[i : i + size]
            for p, v in often.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if v >= often[p[i : i + size]]
        }
        rows = []
        for p, a in often.items():
            if p not in within:
                score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:reported], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def documents(seed, count):
    rng = random.Random(seed)
    words = ["New", "york", "of", "the", "É", "a\x01b", "日本", "\xa0x", "it's", "x" * 40, *"bcdefgh"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "! "]
    rows = [
        ("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(1, 80))), rng.choice(["en", None, "und", "de"]))
        for _ in range(count)
    ]
    return rows + [(None, "en"), ("", None), (" ", "fr"), ("same words here again now and so on " * 400, "en"), ("a. " * 50, "a b")]


@pytest.mark.parametrize("least, reported", [(3, 40), (60, 2000)])
def test_phrases_match_a_plain_count(spark, least, reported):
    rows = documents(least, 200)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    got = phrases.mine_phrases(docs, least=least, reported=reported).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, least, reported)


def test_trie_loses_nothing_when_it_bursts_and_spills():
    rng = random.Random(2)
    trie = phrases.BurstTrie(room=60, burst=4)
    want, got = Counter(), Counter()
    for _ in range(5000):
        phrase = b" ".join(rng.choice([b"a", b"b", b"c", b"d", b"\xc3\xa9"]) for _ in range(rng.randint(1, 3)))
        trie.add("en", phrase, 2)
        want["en", phrase.decode()] += 2
        if trie.size > trie.room:
            runs = list(trie.spill(30))
            assert trie.size <= 30
            for run in runs:
                got.update({(r["lang"], r["phrase"]): r["n"] for r in run.to_pylist()})
    for run in trie.spill(0):
        for r in run.to_pylist():
            got[r["lang"], r["phrase"]] += r["n"]
    assert got == want and trie.size == 0


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
