"""License rules on short notices, and plain names against a search word by word."""

from __future__ import annotations

import random
import re

import pytest

from thermocline.llm import licenses

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return {r.doc_id: r for r in licenses.find_licenses(docs).collect()}


@pytest.mark.parametrize(
    "notice, labels",
    [
        ("Released under the MIT License.", {"mit"}),
        ("Licensed under the Apache License, Version 2.0 (the License)", {"apache", "apache-2.0"}),
        ("GNU General Public License, version 3 or later", {"gpl", "gpl-3.0-or-later"}),
        ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
        ("SPDX-License-Identifier: GPL-2.0-only", {"gpl-2.0-only"}),
        ("https://creativecommons.org/licenses/by-sa/4.0/", {"cc-by-sa-4.0"}),
        ("CC BY-NC-SA 4.0", {"cc-by", "cc-by-nc-sa-4.0"}),
        ("This is free and unencumbered software released into the public domain.", {"unlicense"}),
        ("To the extent possible under law, A. Nobody has waived all copyright and related or neighboring rights", {"cc0-1.0"}),
        ("distributed under the GPLv3", {"gpl-3.0"}),
        ("permitted by mit licenses of all sorts", set()),
        ("acc by", set()),
    ],
)
def test_notices(notice, labels):
    rules = licenses.read_rules()
    lowered = notice.translate(FOLD).encode()
    hits = [(*m.span(), r) for r in rules for m in r.pattern.finditer(lowered)]
    assert {r.label for _, _, r in licenses.settle(hits)} == labels


def test_every_match_holds_the_words_that_gate_its_rule():
    assert licenses.needed_words("bsd(?: style)? licen[cs]e") == ["bsd"]
    assert licenses.needed_words("(?:v|version )?2 beer ?ware share") == ["share"]
    rules = licenses.read_rules()
    assert len(rules) > 200 and all(r.needs for r in rules)


def test_plain_names_match_a_search_by_words(spark):
    rng = random.Random(5)
    words = "GNU general Public license apache cc BY mit , - . the\x00 é version 2.0".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [None, "", "CC-BY", "MIT\n\nLicense", "MIT License " * 5000, "émit license", "mit license2"]
    for i, row in found_in(spark, texts).items():
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[i] or "").translate(FOLD))
        want = sorted(
            (k, k + n - 1, label)
            for name, label in NAMES.items()
            for n in [len(name.split())]
            for k in range(len(plain))
            if plain[k : k + n] == name.split()
        )
        assert row.n_words == len(plain)
        assert [(d.first_word, d.last_word, d.label) for d in row.licenses if d.mention] == want
