"""Licenses that texts carry or name, found by ordered rules.

Each rule is a regular expression that is only tried on texts holding all whole
words it cannot do without; those are looked up for all texts of a batch at once.
Where detections overlap, the rule of the stronger section wins, then the longer
detection. Plain mentions of a license's name stay, whatever they stand in.

Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
lower-cased. Defined results: null and empty texts have no words and no
detections; repeated rows are searched each on their own; input columns named
like an added one are replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from thermocline.llm.license_rules import SECTIONS
from thermocline.llm.ngram_table import LOWER
from thermocline.llm.words import ALPHANUMERIC, find_words, map_texts, text_bytes

BETWEEN = rb"(?:[\x00-/:-`{-\x7f]+)"
LETTER = rb"[0-9a-z\x80-\xff]"


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern[bytes]
    needs: list[str]
    priority: int
    strength: float
    mention: bool


def needed_words(pattern: str) -> list[str]:
    """Whole words that every match of a pattern holds."""
    whole = re.sub(r"\(\?: [^()]*\)\??", " # ", pattern)
    whole = re.sub(r"\([^()]*\)", "#", whole).replace(" ?", "#")
    return sorted({w for w in whole.split(" ") if re.fullmatch("[a-z0-9]+", w)})


def read_rules(sections: Sequence[tuple[str, float, bool]] = SECTIONS) -> list[Rule]:
    """Rules of all sections, the first section having priority 0."""
    rules = []
    for priority, (lines, strength, mention) in enumerate(sections):
        for line in lines.strip().splitlines():
            label, pattern = line.split(None, 1)
            found = re.compile(
                b"(?<!%s)(?:%s)(?!%s)" % (LETTER, pattern.encode().replace(b" ", BETWEEN), LETTER), re.DOTALL
            )
            needs = needed_words(pattern)
            if not needs:
                raise ValueError(f"no whole word gates the rule {line!r}")
            rules.append(Rule(label, found, needs, priority, strength, mention))
    return rules


class Gate:
    """Tells which rules can match in which texts, by the words the texts hold."""

    def __init__(self, rules: Sequence[Rule]):
        words = sorted({w for r in rules for w in r.needs})
        spelled = " ".join(words).encode()
        hashes = find_words(np.frombuffer(spelled, np.uint8), np.array([0, len(spelled)]), ALPHANUMERIC).hashes
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        place = {w: k for k, w in enumerate(words)}
        self.needs = [[place[w] for w in r.needs] for r in rules]

    def open(self, hashes: np.ndarray, first: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
        """Numbers of rules and of the texts that hold all words of the rule."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        holds = np.zeros((len(self.hashes), len(first) - 1), dtype=bool)
        holds[self.order[at[known]], np.searchsorted(first, known, "right") - 1] = True
        for rule, needs in enumerate(self.needs):
            texts = np.flatnonzero(holds[needs].all(axis=0))
            if len(texts):
                yield rule, texts


def settle(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop detections that overlap a stronger one; plain mentions neither drop nor are dropped."""
    starts: list[int] = []
    ends: list[int] = []
    kept = [d for d in found if d[2].mention]
    for start, end, rule in sorted(found, key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label)):
        at = bisect_left(starts, end)
        if rule.mention or at and ends[at - 1] > start:
            continue
        starts.insert(at, start)
        ends.insert(at, end)
        kept.append((start, end, rule))
    return sorted(kept, key=lambda d: (d[0], d[1], d[2].label))


DETECTION = StructType(
    [
        StructField("label", StringType()),
        StructField("first_word", LongType()),
        StructField("last_word", LongType()),
        StructField("strength", DoubleType()),
        StructField("mention", BooleanType()),
    ]
)


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] | None = None,
    sections: Sequence[tuple[str, float, bool]] = SECTIONS,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the detections in the order of the text.

    Words are counted from 0; ``mention`` marks plain names.
    """
    made: list[tuple[list[Rule], Gate]] = []

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not made:
            rules = read_rules(sections)
            made.append((rules, Gate(rules)))
        rules, gate = made[0]
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds, ALPHANUMERIC)
        found: dict[int, list[tuple[int, int, Rule]]] = {}
        lowered: dict[int, bytes] = {}
        for k, places in gate.open(words.hashes, words.first):
            for i in places.tolist():
                if i not in lowered:
                    lowered[i] = LOWER[data[bounds[i] : bounds[i + 1]]].tobytes()
                hits = [(*m.span(), rules[k]) for m in rules[k].pattern.finditer(lowered[i])]
                if hits:
                    found.setdefault(i, []).extend(hits)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, hits in found.items():
            starts = words.starts[words.first[i] : words.first[i + 1]] - bounds[i]
            kept = settle(hits)
            first = np.searchsorted(starts, [d[0] for d in kept]).tolist()
            last = (np.searchsorted(starts, [d[1] for d in kept]) - 1).tolist()
            out[i] = [
                {"label": r.label, "first_word": a, "last_word": b, "strength": r.strength, "mention": r.mention}
                for a, b, (_, _, r) in zip(first, last, kept, strict=True)
            ]
        kind = pa.struct(
            [
                ("label", pa.string()),
                ("first_word", pa.int64()),
                ("last_word", pa.int64()),
                ("strength", pa.float64()),
                ("mention", pa.bool_()),
            ]
        )
        return [pa.array(np.diff(words.first)), pa.array(out, pa.list_(kind))]

    added = [StructField("n_words", LongType()), StructField("licenses", ArrayType(DETECTION))]
    return map_texts(docs, compute, added, text=text, keep=keep)
