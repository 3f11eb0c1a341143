"""Benchmark decontamination with a generalised suffix automaton.

The words of all benchmark items are put into one suffix automaton: walking it
with the words of a document gives, at each word, the longest run of words
ending there that some item contains. Wherever that run reaches the window
length, the document repeats a window of an item, and those words are hit. An
item shorter than the window is looked for as a whole.

Items are compiled in blocks of a bounded number of words, so the automaton
sent to the executors has a bounded size; the documents pass through the
blocks one after another in the same scan.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z
lower-cased. Defined results: null texts have no words; items without words are
never found; items that share an id count once, and one without an id counts
for hit words only; a document without hits keeps its text unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from thermocline.llm.words import ALPHANUMERIC, find_words, map_texts, text_bytes

WINDOW = 10
# Words of benchmark items in one automaton.
BLOCK_WORDS = 200_000
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


class SuffixAutomaton:
    """All runs of words of the given items, with the items they come from."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.ids = sorted({name for name, _ in items if name is not None})
        place = {name: k for k, name in enumerate(self.ids)}
        distinct = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.vocabulary = distinct
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        coded = [(place.get(name), np.searchsorted(distinct, w).tolist()) for name, w in items if len(w)]
        for _, word in coded:
            last = 0
            for w in word:
                last = self._extend(last, w)
            self.shortest = min(self.shortest, len(word))
        # By state: the items whose window, or whole short text, ends a match there.
        self.found: dict[int, list[tuple[int, int | None]]] = {}
        for item, word in coded:
            size = min(window, len(word))
            state = matched = 0
            for w in word:
                state, matched = self._step(state, matched, w)
                if matched >= size:
                    state, matched = self._shorten(state, size)
                    here = self.found.setdefault(state, [])
                    if (size, item) not in here:
                        here.append((size, item))

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the run that ``state`` and ``word`` make."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Longest match after one more word."""
        while word not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return self.next[state][word], matched + 1

    def _shorten(self, state: int, size: int) -> tuple[int, int]:
        """The state of the last ``size`` matched words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state, size

    def scan(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit ranges of word positions, which may overlap, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        if not len(self.vocabulary):
            return spans, items
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        # Only runs of benchmark words that are long enough can hold a match.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        runs = edges.reshape(-1, 2)
        for a, b in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            state = matched = 0
            for at, word in enumerate(place[a:b].tolist(), a + 1):
                state, matched = self._step(state, matched, word)
                if matched < self.shortest:
                    continue
                if matched > self.window:
                    state, matched = self._shorten(state, self.window)
                shorter = state
                while shorter > 0:
                    for size, item in self.found.get(shorter, ()):
                        if size <= matched:
                            if item is not None:
                                items.add(item)
                            spans.append((at - size, at))
                    shorter = self.link[shorter]
        return spans, items


def item_blocks(items: DataFrame, text: str, item_id: str, block_words: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Distinct items with their word hashes, in blocks of a bounded size."""
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).where(F.col(text).isNotNull())
    for name, value in rows.distinct().toLocalIterator():
        words = find_words(*text_bytes(pa.array([value])), ALPHANUMERIC).hashes
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    if block:
        yield block


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW,
    keep: list[str] | None = None,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add what each document repeats of the items.

    Added columns: ``n_words``; ``hits``, the ranges of repeated text as code
    points (``end`` exclusive); ``n_hit``, the number of words in them; and
    ``items``, the sorted ids (as strings) of the items found. Columns of the
    input with these names are replaced.
    """
    added = [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("hits", ArrayType(SPAN)),
        StructField("items", ArrayType(StringType())),
    ]
    automata = [SuffixAutomaton(block, window) for block in item_blocks(items, item_text, item_id, block_words)]
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(automaton) for automaton in automata]

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, bounds = text_bytes(texts)
        words = find_words(data, bounds, ALPHANUMERIC)
        n_hit, hits, found = [], [], []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            hit = np.zeros(b - a, dtype=bool)
            names: set[str] = set()
            for automaton in (s.value for s in shared):
                spans, items_here = automaton.scan(words.hashes[a:b])
                names.update(automaton.ids[k] for k in items_here)
                for start, end in spans:
                    hit[start:end] = True
            n_hit.append(int(hit.sum()))
            found.append(sorted(names))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
            ranges = []
            if len(edges):
                # Code points before a byte: bytes that do not continue a character.
                before = np.concatenate([[0], np.cumsum((data[bounds[i] : bounds[i + 1]] & 0xC0) != 0x80)])
                starts = before[words.starts[a + edges[::2]] - bounds[i]].tolist()
                ends = before[words.ends[a + edges[1::2] - 1] - bounds[i]].tolist()
                ranges = [{"start": s, "end": e} for s, e in zip(starts, ends, strict=True)]
            hits.append(ranges)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [
            pa.array(np.diff(words.first)),
            pa.array(n_hit, pa.int64()),
            pa.array(hits, kind),
            pa.array(found, pa.list_(pa.string())),
        ]

    return map_texts(docs, compute, added, text=text, keep=keep)


def remove_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, max_coverage: float = 0.5, **options
) -> DataFrame:
    """Cut repeated passages out of the texts; drop documents that consist mostly of them.

    A document of whose words more than ``max_coverage`` are hit is dropped.
    Returns the input columns.
    """
    names = docs.columns
    # Neutral names keep the input's columns apart from the added ones.
    rows = docs.toDF(*[f"__{k}" for k in range(len(names))])
    value = F.col(f"__{names.index(text)}")
    marked = find_contamination(rows, items, f"__{names.index(text)}", window=window, **options)
    # The text before, between and after the hits.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("hits.end"))
    ends = F.concat(F.col("hits.start"), F.array(F.length(value).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(value, (a + 1).cast("int"), (b - a).cast("int")))
    clean = F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(value)
    kept = marked.where(F.col("n_hit") <= F.col("n_words") * max_coverage)
    return kept.select(*[(clean if c == text else F.col(f"__{k}")).alias(c) for k, c in enumerate(names)])
