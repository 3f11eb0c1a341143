"""Finding and removing personal data, with built-in Spark SQL functions only.

Addresses and numbers that identify someone (e-mail, IP, payment card, phone)
are found by pattern. They are the protected entities. Other words of a text can
give them away even after they are masked: a name that always occurs with one
address, for example, wherever in the text it stands. How strongly a word reveals an entity is estimated
from the whole corpus as pointwise mutual information::

    disclosure = log(p(word | entity) / p(word)) / log(1 / p(entity))

which is 1 for a word that occurs with the entity only, and 0 for one that
occurs with it as often as by chance. In documents that mention the entity,
words at or above one threshold are generalised, and at or above a second one
removed. All probabilities are shares of the different texts, so copies count
once. A word must occur with the entity in several different texts, and in more
than chance would explain, to count at all.

Defined results: a null text is empty and has no spans; spans of one kind never
overlap, spans of different kinds may, and are masked together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.expressions import let, replace_ranges, running
from thermocline.operators.joins import broadcast_if_small
from thermocline.session import materialize

# Possessive repeats and the conditions on what stands before keep the search linear in very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
# A character that every match has, to pass over most texts quickly.
SIGNS = {"email": "@", "phone": "+"}
SPANS = "array<struct<start:int,end:int,rank:int,value:string>>"
# A letter that no word holds; it stands for addresses while revealing words are looked for.
FILLER = "\u3164"

# Different texts in which a word must occur with the entity.
MIN_TEXTS = 3
# A word of which so many occurrences would fall on the entity's texts by chance with a higher probability is none.
CHANCE = 1e-4
GENERALISE_AT = 0.7
REMOVE_AT = 0.9


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is one: byte ranges, number of digits, checksum."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.lit(True)


def passes_luhn(digits: Column) -> Column:
    """Checksum of card numbers: every second digit from the right counts double, less 9 from 10 up."""

    def total(numbers: Column) -> Column:
        return F.aggregate(F.split(numbers, ""), F.lit(0), lambda acc, d: acc + F.coalesce(d.try_cast("int"), F.lit(0)))

    backwards = F.reverse(digits)
    single = F.regexp_replace(backwards, r"([0-9])[0-9]?", "$1")
    double = F.translate(F.regexp_replace(backwards, r"[0-9]([0-9]?)", "$1"), "0123456789", "0246813579")
    return (total(single) + total(double)) % 10 == 0


def matches(text: Column, pattern: Column | str, rank: int, valid=lambda found: F.lit(True)) -> Column:
    """All valid matches of a pattern, with their positions (code points from 0, end exclusive)."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    # The text between matches tells where they are.
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), F.length(found).alias("size"), found.alias("found")),
    )

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0)))

        def span(part: Column, before: Column) -> Column:
            start = before + part["gap"]
            end = start + part["size"]
            return F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), part["found"].alias("value"))

        return F.zip_with(parts, running(sizes, lambda a, b: a + b), span)

    found = F.filter(let(parts, placed), lambda s: s["value"].isNotNull() & valid(s["value"]))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """Spans of all pattern kinds, by kind, then position."""
    parts = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found = matches(text, pattern, rank, lambda value, kind=kind: is_valid(kind, value))
        if kind in SIGNS:
            found = F.when(F.contains(text, F.lit(SIGNS[kind])), found).otherwise(F.array().cast(SPANS))
        parts.append(found)
    return F.concat(*parts)


def words_of(text: Column) -> Column:
    """Different lower-cased words of a text, of two letters or more."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]++")), lambda w: F.length(w) > 1)


def disclosures(mentions: DataFrame, texts: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """How strongly words give away an entity of their text: (text_hash, term, disclosure).

    ``mentions`` has the ``text_hash``, ``entities`` and words (``terms``) of every
    text with entities; ``texts`` is the corpus (``text``), in which words are counted.
    A word that belongs to several entities of a text has the highest of its values.
    """
    texts = texts.select(F.xxhash64("text").alias("text_hash"), "text")
    copies = materialize(texts.groupBy("text_hash").agg(F.count("*").alias("n_copies")))
    size = max(copies.count(), 1)
    repeated = broadcast_if_small(copies.where("n_copies > 1"))

    def weighed(rows: DataFrame) -> DataFrame:
        """Every copy counts in part, all copies of a text together once."""
        return rows.join(repeated, "text_hash", "left").withColumn("weight", 1 / F.coalesce("n_copies", F.lit(1)))

    number = F.round(F.sum("weight"))
    # Entities that stand in the same texts, as those of a contact list do, are reckoned as one group.
    each = materialize(mentions.select("text_hash", F.explode("entities").alias("entity")).distinct())
    same_texts = F.sum(F.xxhash64("text_hash").cast("decimal(20,0)")).alias("group")
    of_entity = each.groupBy("entity").agg(F.count("*").cast("double").alias("n_entity"), same_texts)
    of_entity = broadcast_if_small(of_entity.where(F.col("n_entity") >= min_texts))
    groups = materialize(each.join(of_entity, "entity").select("text_hash", "group", "n_entity").distinct())
    of_text = groups.groupBy("text_hash").agg(F.collect_list(F.struct("group", "n_entity")).alias("groups"))
    near = weighed(mentions.select("text_hash", "terms").join(broadcast_if_small(of_text), "text_hash"))
    pairs = near.select("weight", F.explode("groups").alias("of"), "terms").select("weight", "of.*", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("group", "n_entity", "term").agg(number.alias("n_both")).where(F.col("n_both") >= min_texts)
    rarity = F.log(size / F.col("n_entity"))
    pairs = materialize(pairs.where(F.col("n_both") * rarity >= -math.log(CHANCE)))
    known = broadcast_if_small(pairs.select("term").distinct())
    words = weighed(texts.select("text_hash", words_of(F.col("text")).alias("terms")))
    words = words.select("weight", F.explode("terms").alias("term")).join(known, "term")
    joined = pairs.join(words.groupBy("term").agg(number.alias("n_term")), "term")
    information = F.log(F.col("n_both") * size / (F.col("n_entity") * F.col("n_term")))
    revealing = joined.select("group", "n_entity", "term", (information / rarity).alias("disclosure"))
    found = groups.join(revealing, ["group", "n_entity"])
    return found.groupBy("text_hash", "term").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame, text: str = "text", generalise_at: float = GENERALISE_AT) -> DataFrame:
    """Add ``pii_spans``, all personal data of each text, to the input columns.

    A span has its ``kind`` (those of the patterns, then ``term`` for revealing
    words), ``start`` and ``end`` (code points, end exclusive) and
    ``disclosure`` (1 for patterns). Spans are sorted by kind, then start. An
    input column named ``pii_spans`` is replaced; all others come back as they are.
    """
    names = docs.columns
    place = [c.lower() for c in names].index(text.lower())
    numbered = docs.toDF(*[f"__{k}" for k in range(len(names))])
    value = F.coalesce(F.col(f"__{place}").cast("string"), F.lit(""))
    texts = numbered.select(value.alias("text"))
    sources = texts.withColumn("spans", base_spans(F.col("text")))
    mentions = sources.where(F.size("spans") > 0).select(
        F.xxhash64("text").alias("text_hash"),
        F.array_distinct(
            F.transform("spans", lambda s: F.concat(s["rank"].cast("string"), F.lit(":"), s["value"]))
        ).alias("entities"),
        words_of(F.col("text")).alias("terms"),
    )
    mentions = materialize(mentions)
    by_text = disclosures(mentions, texts).where(F.col("disclosure") >= generalise_at)
    by_text = by_text.groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms"))

    rows = numbered.withColumns({"body": value, "text_hash": F.xxhash64(value)})
    rows = rows.join(broadcast_if_small(by_text), "text_hash", "left").withColumn("base", base_spans(F.col("body")))
    terms, base = F.col("terms"), F.col("base")
    listed = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.map_keys(terms), "|"), F.lit(r")(?!\p{L})"))

    def covered(span: Column, reach: Column) -> Column:
        return F.repeat(F.lit(FILLER), F.greatest(span["end"] - F.greatest(span["start"], reach), F.lit(0)))

    # Words inside an address are masked with it.
    outside = replace_ranges(F.col("body"), base, covered)
    found = F.when(terms.isNotNull(), let(outside, lambda body: matches(body, listed, KINDS.index("term"))))

    def described(span: Column) -> Column:
        strength = F.when(span["rank"] == KINDS.index("term"), F.element_at(terms, F.lower(span["value"]))).otherwise(1.0)
        kind = F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)
        return F.struct(kind.alias("kind"), span["start"], span["end"], strength.alias("disclosure"))

    spans = F.transform(F.concat(base, F.coalesce(found, F.array().cast(SPANS))), described)
    kept = [k for k, c in enumerate(names) if c.lower() != "pii_spans"]
    found = rows.select(*[f"__{k}" for k in kept], spans.alias("pii_spans"))
    return found.toDF(*[names[k] for k in kept], "pii_spans")


def mask(text: Column, spans: Column, remove_at: float = REMOVE_AT) -> Column:
    """The text with every span replaced by its kind in brackets, and the most revealing words removed."""

    def label(span: Column, reach: Column) -> Column:
        gone = (span["kind"] == "term") & (span["disclosure"] >= remove_at)
        # A span that begins inside the one before only extends it.
        return F.when(gone | (span["start"] < reach), "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))

    ordered = F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["disclosure"]))
    return replace_ranges(text, ordered, label)


def remove_personal_data(docs: DataFrame, text: str = "text", remove_at: float = REMOVE_AT, **options) -> DataFrame:
    """The input rows with personal data masked in their text."""
    names = docs.columns
    rows = docs.toDF(*[f"__{k}" for k in range(len(names))])
    column = f"__{names.index(text)}"
    found = find_personal_data(rows, column, **options)
    clean = mask(F.col(column), F.col("pii_spans"), remove_at)
    return found.withColumn(column, clean).drop("pii_spans").toDF(*names)
