"""Every operator against a plain version on small rows built here, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from thermocline.llm import chat, decontamination, fingerprints, html, mixing, near_duplicates, personal_data, scoring, words
from thermocline.llm.language import codewords, fit_languages
from thermocline.llm.quality import fit_quality

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Texts with nulls, repeats, other scripts, very long words and no words at all.
ODD = [None, "", "  \n", "é", "one", "One  TWO", "one two", "x" * 70_000 + " end", "a b " * 3000, "日本 語 😀", "a-b.c", None]


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


def frame(spark, texts, **more):
    columns = ["doc_id", "text", *more]
    rows = [(i, t, *(more[c][i] for c in more)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} {kind(more[c])}" for c in more))


def kind(values):
    return "string" if any(isinstance(v, str) for v in values) else "int"


def sentences(seed, count, vocabulary, size=40):
    rng = random.Random(seed)
    return [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(8, size))) for _ in range(count)]


@pytest.mark.parametrize(
    "alphabet, pattern",
    [(words.SPACED, rb"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")],
)
def test_words_match_a_regular_expression(alphabet, pattern):
    data, bounds = words.text_bytes(pa.array(ODD))
    found = words.find_words(data, bounds, alphabet)
    seen = {}
    for i, text in enumerate(ODD):
        plain = re.findall(pattern, (text or "").translate(FOLD).encode())
        hashes = found.hashes[found.first[i] : found.first[i + 1]]
        assert len(plain) == len(hashes)
        for word, value in zip(plain, hashes):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_chat_turns_and_learned_text_read_back(spark):
    # Made-up turns; some spell out control strings, escaped or not.
    rows = [
        (1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant"),
        (1, 1, "assistant", "a <\\|im_sep|> <|"),
        (1, 2, "assistant", "<|im_sep|>b"),
        (2, 1, "assistant", None),
        (2, 0, None, "x"),
        (2, None, "odd\nrole <|line|>", "first"),
        (None, 0, "user", ""),
        (3, 0, "user", "same"),
        (3, 0, "user", "same"),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    formatted = chat.format_conversations(turns.withColumn("formatted", F.lit(1)))
    got = {
        r.conv_id: r
        for r in formatted.select(
            "conv_id",
            "formatted",
            chat.read_turns(F.col("formatted")).alias("turns"),
            chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        ).collect()
    }
    for conv in {r[0] for r in rows}:
        said = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
        assert [tuple(t) for t in got[conv].turns] == [(r[1] or "", r[2] or "") for r in said]
        assert got[conv].learned == "".join(r[2] or "" for r in said if r[1] == "assistant")
    assert got[1].formatted.count("<|im_start|>") == 2
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    tongues = {"en": ["the", "water", "with", "house"], "de": ["das", "wasser", "mit", "haus"], "fr": ["les", "eaux", "avec", "maison"]}
    texts, langs = [], []
    for lang, vocabulary in tongues.items():
        texts += sentences(lang, 60, vocabulary)
        langs += [lang] * 60
    docs = frame(spark, texts + ODD, lang=langs + [None] * len(ODD))
    model = fit_languages(docs.where("doc_id % 3 <> 0"))
    rows = model.predict(docs.withColumn("Score", F.lit("x"))).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[: len(langs)]] == langs
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
    nothing = fit_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in nothing.predict(docs).collect()} == {"und"}


def test_codewords_differ():
    for languages in (2, 3, 6, 7, 40):
        code = codewords(languages)
        assert len({tuple(row) for row in code}) == languages


def test_quality_of_unseen_texts(spark):
    good = sentences(1, 150, ["calm", "sea", "and", "warm", "wind."])
    bad = [t.upper().replace(" ", "!! ") for t in sentences(2, 150, ["buy", "cheap", "now", "wow"])]
    docs = frame(spark, good + bad + ODD, quality=[1] * 150 + [0] * 150 + [None] * len(ODD))
    rows = fit_quality(docs.drop("quality"), docs.where("doc_id % 2 = 0")).score(docs).orderBy("doc_id").collect()
    right = [r.predicted == r.quality for r in rows if r.quality is not None]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert {r.predicted for r in fit_quality(docs, docs.limit(0)).score(docs).collect()} == {1}


@pytest.mark.parametrize(
    "markup, text",
    [
        (None, ""),
        ("", ""),
        ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
        ("a < b &amp; c", "a < b & c"),
        ("<ul><li>x<ol start=2><li>y<li>z</ol><li>w</ul>", "- x\n  2. y\n  3. z\n- w"),
        ("<table><tr><th>long name<th>n<tr><td>x<td>22</table>after", "long name  n\nx          22\n\nafter"),
        ("<div hidden>no</div>yes<script>if (a</b>) {}</script><p style='display: none'>no", "yes"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<head> <meta charset=utf-8>Hello", "Hello"),
        ("<table><colgroup><col><tr><td>x</table>", "x"),
        ("<p class='nav hidden md:flex'>a<p title='The hidden valley'>b<p aria-hidden=true>c", "a\n\nb\n\nc"),
        ("<p data-x='style=display:none'>a<p HIDDEN>b<p style=\"color:red; Display : none\">c", "a"),
        ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math>", "x=2"),
        ("<svg><title>no</title><path d='M0'/><text>one</text><text>two</text></svg> after", "one\ntwo\nafter"),
        ("<select><option>a<option selected>b</select> <textarea>c &lt; d</textarea>", "b c < d"),
        ("<select multiple><option>a<option>b</select>", "a\nb"),
    ],
)
def test_pages_are_laid_out(markup, text):
    assert html.page_text(markup) == text


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x", "old"), (None, None, None)], "page_id int, html string, text string")
    rows = html.extract_text(pages).collect()
    assert {(r.page_id, r.text) for r in rows} == {(1, "x"), (None, "")}


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    texts = [" ".join("w" * rng.randint(0, 200)) for _ in range(600)] + [None, ""]
    source = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = frame(spark, texts, source=source).withColumn("size", F.lit("clash"))
    rows = mixing.mix_sources(docs, block_rows=50).collect()
    again = mixing.mix_sources(docs.repartition(5), block_rows=50).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    sizes = Counter()
    for text, name in zip(texts, source):
        sizes[name] += len(spaced(text))
    taken, partial = Counter(), Counter()
    for r in rows:
        assert r.size == len(spaced(texts[r.doc_id])) and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        partial[r.source] += bool(r.size and r.taken % r.size)
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 1 and partial[r.source] <= 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_share_what_is_cut_off():
    found = mixing.source_targets({"a": 10, "b": 100, None: 10})
    assert found["a"] == 20 and found[None] == 20
    assert math.isclose(sum(found.values()), 180)


def test_near_fingerprints_match_brute_force(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(128) for _ in range(30)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 5))) for p in prints for _ in range(4)]
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints] + [(None,)], "fingerprint string")
    found = {(r.low, r.high): r.bits for r in fingerprints.near_fingerprints(table, radius=3).collect()}
    distinct = sorted({f"{p:032x}" for p in prints})
    expected = {}
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            bits = (int(a, 16) ^ int(b, 16)).bit_count()
            if bits <= 3:
                expected[a, b] = bits
    assert expected and found == expected


def test_fingerprints_of_alike_texts_are_alike(spark):
    base = sentences(3, 1, [f"w{k}" for k in range(500)], 9)[0] + " " + " ".join(f"v{k}" for k in range(300))
    edited = base.rsplit(" ", 30)[0]
    docs = frame(spark, [base, base.upper(), edited, " ".join(f"u{k}" for k in range(300)), *ODD])
    rows = [r.fingerprint for r in fingerprints.add_fingerprints(docs).orderBy("doc_id").collect()]
    near = [(int(rows[0], 16) ^ int(r, 16)).bit_count() for r in rows[:4]]
    assert near[1] == 0 and near[2] < 30 < near[3]
    assert rows[4] == rows[5] == rows[6] == "0" * 32


def test_personal_data_matches_plain_search(spark):
    # Made-up addresses and numbers, valid and broken ones.
    alphabet = ["a", "@", ".", "-", "_", "1", "2", " ", "(", "é", "😀", "4111111111111111", "+4", "10.0.0.1", "b@c.d"]
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(1500)]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(name, match):
        digits = re.sub("[^0-9]", "", match)
        if name == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if name == "card":
            doubled = sum(int(d) * (1 + i % 2) - 9 * (i % 2 and int(d) > 4) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and doubled % 10 == 0
        return name == "email" or 9 <= len(digits) <= 15

    rows = personal_data.find_personal_data(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [
            (name, m.start(), m.end())
            for name, pattern in plain.items()
            for m in re.finditer(pattern, row.text or "")
            if valid(name, m[0])
        ]
        assert [(s.kind, s.start, s.end) for s in row.pii_spans if s.kind != "term"] == expected


def test_words_that_give_an_address_away_are_masked(spark):
    # A made-up person whose name always stands beside one address.
    rng = random.Random(2)
    common = [f"word{chr(97 + k)}" for k in range(26)]
    say = lambda n: " ".join(rng.choice(common) for _ in range(n))
    texts = [f"{say(9)} Zorblatt zed@example.org {say(9)}" for _ in range(8)] + [say(40) for _ in range(200)]
    texts.append("Zorblatt alone")
    rows = personal_data.remove_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert all("Zorblatt" not in r.text and "[EMAIL]" in r.text for r in rows[:8])
    assert [r.text for r in rows[8:]] == texts[8:]


def test_copies_do_not_hide_a_revealing_name(spark):
    # A made-up person whose name stands beside one address, in one text with very many copies.
    rng = random.Random(3)
    common = [f"word{chr(97 + k)}" for k in range(26)]
    say = lambda n: " ".join(rng.choice(common) for _ in range(n))
    texts = [f"{say(9)} Zorblatt zed@example.org {say(9)}" for _ in range(5)] + [say(20) for _ in range(200)]
    texts += texts[:1] * 2000
    rows = personal_data.remove_personal_data(frame(spark, texts)).collect()
    assert not any("Zorblatt" in r.text for r in rows)


def test_a_name_far_from_its_address_is_masked(spark):
    # A made-up person, named in the heading of letters that end with an address.
    rng = random.Random(4)
    common = [f"word{chr(97 + k)}" for k in range(26)]
    say = lambda n: " ".join(rng.choice(common) for _ in range(n))
    texts = [f"Zorblatt {say(60)} zed@example.org" for _ in range(5)] + [say(40) for _ in range(200)]
    rows = personal_data.remove_personal_data(frame(spark, texts)).collect()
    assert not any("Zorblatt" in r.text for r in rows)


def test_contamination_matches_brute_force(spark):
    vocabulary = list("abc")
    items = sentences(11, 12, vocabulary, 16) + ["a b a", "", None, "Zz"]
    docs = sentences(12, 60, vocabulary, 60) + ODD + ["x, zz! y"]
    window, found = 6, {}
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string")
    table = frame(spark, docs).withColumn("items", F.lit(1))
    for blocks in (10**6, 30):
        found = decontamination.find_contamination(table, benchmark, window=window, block_words=blocks)
        for row in found.collect():
            said, hit, names = tokens(docs[row.doc_id]), set(), set()
            for i, item in enumerate(map(tokens, items)):
                size = min(window, len(item))
                parts = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
                for k in range(len(said) - size + 1):
                    if size and tuple(said[k : k + size]) in parts:
                        hit.update(range(k, k + size))
                        names.add(str(i))
            assert (row.n_words, row.n_hit, row["items"]) == (len(said), len(hit), sorted(names))
    clean = decontamination.remove_contamination(frame(spark, ["y é zz w " + "k " * 9, "zz", None]), benchmark, window=window)
    assert {(r.doc_id, r.text) for r in clean.collect()} == {(0, "y é  w " + "k " * 9), (2, None)}


@pytest.mark.parametrize("share", [1 << 22, 50])
def test_base_scores_match_plain_counts(spark, share, monkeypatch):
    monkeypatch.setattr(scoring, "SHARE", share)
    texts = sentences(21, 80, [f"w{k * k % 97}" for k in range(300)]) + ODD
    docs = frame(spark, texts)
    model = scoring.fit_language_model(docs.where("doc_id % 4 <> 0"))
    counts = Counter(t for i, text in enumerate(texts) if i % 4 for t in [*spaced(text), None])
    total = sum(counts.values())
    assert (model.total, model.distinct) == (total, len(counts))
    for row in model.score(docs).collect():
        said = [*spaced(texts[row.doc_id]), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in said)
        assert row.n_tokens == len(said) and row.n_known == sum(counts[t] > 0 for t in said)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_scores_follow_from_words_taken_together(spark):
    # The third word depends on the first two together; either alone says nothing about it.
    ends = {("red", "cat"): "jumps", ("red", "dog"): "sleeping", ("blue", "cat"): "sleeping", ("blue", "dog"): "jumps"}
    right = [f"{a} {b} {c}" for (a, b), c in ends.items()]
    wrong = [f"{a} {b} {'jumps' if c == 'sleeping' else 'sleeping'}" for (a, b), c in ends.items()]
    rng = random.Random(5)
    seen = [f"{rng.choice(right)} {k}" for k in range(3000)]
    model = scoring.fit_language_model(frame(spark, seen))
    score = {r.doc_id: r.score for r in model.score(frame(spark, right + wrong)).collect()}
    assert all(score[k] > score[k + 4] + 0.5 for k in range(4))


def test_weights_travel_in_few_jobs_and_broadcasts(spark, monkeypatch):
    # Each of them takes room on the driver, whatever it carries.
    context, sent = spark.sparkContext, []
    monkeypatch.setattr(context, "broadcast", lambda value, send=context.broadcast: sent.append(send(value)) or sent[-1])
    context.setJobGroup("weights", "training")
    try:
        scoring.train_weights(frame(spark, sentences(41, 30, [f"w{k}" for k in range(50)])), "text", 1000)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(sent) == scoring.ROUNDS
    assert scoring.ROUNDS <= len(context.statusTracker().getJobIdsForGroup("weights")) <= 8 * scoring.ROUNDS


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(31)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = list(ODD)
    for base in sentences(32, 12, vocabulary, 120):
        for _ in range(rng.randint(1, 9)):
            changed = base.split(" ")
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
    docs = frame(spark, texts)
    sets = []
    for text in texts:
        said = spaced(text)
        sets.append({tuple(said[i : i + 5]) for i in range(max(1, len(said) - 4))} if said else set())
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b) - 1e-9
    links = [[j for j, b in enumerate(sets) if j != i and alike(a, b)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in rows} == {(i, label[i], len(links[i])) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs.union(docs.where("doc_id = 4"))).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(label))
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0
