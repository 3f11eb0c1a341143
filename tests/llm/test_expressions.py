"""Expressions over long arrays and texts, and the operators that need them, on very long rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from thermocline.llm import chat, near_duplicates, personal_data
from thermocline.llm.expressions import BLOCK, replace_ranges, running
from thermocline.llm.language import fit_languages


def test_running_values(spark):
    rng = random.Random(1)
    rows = [[rng.randrange(100) for _ in range(n)] for n in (0, 1, 5, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 3)]
    frame = spark.createDataFrame([(r,) for r in rows], "numbers array<int>")
    found = frame.select(
        "numbers",
        running(F.col("numbers"), lambda a, b: a + b).alias("sums"),
        running(F.col("numbers"), F.greatest).alias("highest"),
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.sums == [sum(row.numbers[:k]) for k in range(len(row.numbers))]
        assert row.highest == [max(row.numbers[:k], default=0) for k in range(len(row.numbers))]


def test_ranges_are_replaced(spark):
    rng = random.Random(2)
    rows = []
    for size in (0, 1, 30, 1023, 1024, 1025, 5000):
        text = "".join(rng.choice("ab\n é😀") for _ in range(size))
        starts = [rng.randrange(size) for _ in range(min(size, 12))]
        rows.append((text, [(s, rng.randint(s + 1, size)) if k % 3 else (s, s + 1) for k, s in enumerate(starts)]))
    frame = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>")
    label = lambda s, reach: F.when(s["start"] < reach, "").otherwise("#")
    for row in frame.select("*", replace_ranges(F.col("text"), F.col("spans"), label).alias("out")).collect():
        expected, at = "", 0
        for start, end in sorted(row.spans):
            expected += row.text[at:start] + ("#" if start >= at else "")
            at = max(at, end)
        assert row.out == expected + row.text[at:]


def test_contact_lists_are_masked_whole(spark):
    # Made-up people, each named beside an address, in lists that grow from one text to the next.
    people = [f"{a}{b}{c}or{d}{e}ky" for a in "bdfgk" for b in "aeiou" for c in "lmnrt" for d in "bdfgk" for e in "aeo"]
    line = "{0} {0}@example.org, office\n"
    lists = ["".join(line.format(p) for p in people[: len(people) - k]) for k in range(4)]
    others = [f"office note {chr(97 + k % 26)}{chr(97 + k // 26)} on the weather" for k in range(300)]
    texts = [*lists, *others, "".join(f"u{k}@example.net\n" for k in range(100_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = [r.text for r in personal_data.remove_personal_data(docs).orderBy("doc_id").collect()]
    # The last person but two stands in two lists only, too few to tell.
    assert clean[3] == " [EMAIL], office\n" * (len(people) - 3)
    assert clean[4:-1] == others
    assert clean[-1] == "[EMAIL]\n" * 100_000


def test_long_conversation_reads_back(spark):
    turns = spark.range(50_000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("said "), F.col("id").cast("string")).alias("text"),
    )
    row = chat.format_conversations(turns).select(
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.size(chat.read_turns(F.col("formatted"))).alias("n"),
    ).first()
    assert row.n == 50_000
    assert row.learned == "".join(f"said {k}" for k in range(1, 50_000, 2))


def test_columns_of_any_name_come_back(spark):
    # Made-up address.
    rows = [(k, "write to zed@example.org", "x", k, "y", "z", 5) for k in (1, 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, terms string, row_hash int, base string, `a.b` string, text_hash int")
    found = personal_data.find_personal_data(docs)
    assert found.columns == [*docs.columns, "pii_spans"]
    assert sorted(r[:7] for r in found.collect()) == sorted(rows)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == rows[:1]


def test_number_signs_are_no_letters(spark):
    rows = [(1, "the house and the sea", "en"), (2, "das Haus und das Meer", "de"), (3, "½ ² ① _ 7", None), (4, "ж", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in fit_languages(docs).predict(docs, keep=["doc_id"]).collect()}
    assert found[3] == "und" and found[4] != "und"
