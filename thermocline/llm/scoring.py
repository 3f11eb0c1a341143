"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is factored: a softmax over 16 groups of classes, a
softmax over the 16 classes of the group, both given hashed features of the
words before, and the word's share of its class. The features are the last
word, the last two and the last three words together, and the classes of single
words further back. The class of a word depends on its spelling alone, its
share on counts over all training texts.

Training is distributed and goes in rounds, each over another part of the texts:
every task makes gradient steps from the weights of the round before, and a
row's changes are averaged by how much each task learned about it. So what only
one task saw is kept in full.

Word counts are exact and cover the whole corpus. Words that make up at least
one in ``SHARE`` of all tokens, so at most ``SHARE`` of them, travel to the
tasks; the counts of all others are joined by a shuffle. So a frequent word is
never a hot key, and what is sent to every task is bounded.

Tokens are runs without white space, A-Z lower-cased, and one end per text.
Defined results: null and empty texts consist of their end; without training
texts every token has probability 1 under the base model and the model falls
back to equal classes; repeated rows are scored each on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from thermocline.llm.words import SPACED, by_size, find_words, map_texts, mix, quoted, text_bytes
from thermocline.session import materialize

CLASSES = 256
# Classes are told apart in two steps, each among so many.
WIDTH = 16
# Words before a token that features join (one, two and three together), and whose classes count alone.
JOINED = 3
SKIPPED = (2, 3, 4)
KINDS = JOINED + len(SKIPPED)
# Rows of weights. Every feature has one for the groups and one for each group's classes. Joined words, of
# which there are many more than words, have a half of their own.
ROWS = 1 << 21
# Rows that travel together when tasks merge what they learned.
BLOCK = 1 << 11
ROUNDS = 3
# Parts in which merged changes reach the driver, all in one job. Each is well below a megabyte, as the
# driver's heap grows with every large array, however soon it is dropped.
PARTS = 128
# Rows that are packed together for sending.
SLICE = 1 << 17
# Tokens that one task learns from in all rounds: enough to outweigh the size of the weights it sends.
TASK_TOKENS = 1 << 24
END_TOKEN = np.uint64(0x5EED)
# Words more frequent than one in so many tokens are counted on every task.
SHARE = 1 << 22
# Tokens that a task holds at most before it adds up their counts.
ROOM = 1 << 21
# Choices per gradient step or scoring step.
BATCH = 16384
RATE = 0.15


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token of the texts, ends included, and the bounds of the texts."""
    data, bounds = text_bytes(texts)
    words = find_words(data, bounds, SPACED)
    count = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(count + 1)])
    hashes = np.full(first[-1], END_TOKEN)
    classes = np.zeros(first[-1], dtype=np.uint8)
    place = np.arange(len(words.hashes)) + np.repeat(np.arange(len(count)), count)
    hashes[place] = words.hashes
    # A word's class comes from its last letters, without punctuation.
    last = words.ends - 1
    last -= (PUNCTUATION[data[last]]) & (last > words.starts) if len(last) else last
    tail = [SPELLING[data[np.maximum(last - k, words.starts)]] for k in range(3)]
    spelling = mix(tail[0] | tail[1] << np.uint64(8) | tail[2] << np.uint64(16) | np.uint64(1 << 24))
    classes[place] = 1 + (spelling >> np.uint64(32)) % np.uint64(CLASSES - 1)
    return hashes, classes, first


PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True
SPELLING = np.arange(256, dtype=np.uint64)
SPELLING[65:91] += np.uint64(32)


def features(hashes: np.ndarray, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both choices for every token: rows of weights (a column per feature kind) and the right answer.

    All choices of a group come first, then all choices of a class in its group.
    """
    n = len(hashes)
    begin = np.repeat(first[:-1], np.diff(first))
    at = np.arange(n)

    def back(values: np.ndarray, k: int) -> np.ndarray:
        """The value ``k`` tokens before in the same text, else 0, the class of ends."""
        out = np.zeros(n, dtype=np.uint64)
        out[k:] = values[: n - k]
        out[at - begin < k] = 0
        return out

    keys = [back(hashes, 1)]
    for k in range(2, JOINED + 1):
        keys.append(mix(keys[-1]) + back(hashes, k))
    keys += [back(classes, k) for k in SKIPPED]
    rows = np.column_stack([(mix(k + np.uint64(j)) >> np.uint64(32)).astype(np.uint32) for j, k in enumerate(keys)])
    group, member = np.divmod(classes, np.uint8(WIDTH))
    inner = rows + (group[:, None].astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    rows = np.concatenate([rows, inner]) & np.uint32(ROWS // 2 - 1)
    rows[:, 1:JOINED] += np.uint32(ROWS // 2)
    return rows, np.concatenate([group, member])


def odds_of(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all answers (columns) for each choice."""
    odds = np.take(weights, rows[:, 0], axis=0)
    for k in range(1, KINDS):
        odds += np.take(weights, rows[:, k], axis=0)
    np.exp(np.minimum(odds, 60, out=odds), out=odds)
    odds /= (odds @ np.ones(WIDTH, dtype=np.float32))[:, None]
    return odds


def sum_by_row(slope: np.ndarray, row: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the sum of the slopes of each. ``owner`` is room for a place in the batch per row."""
    place = np.arange(len(row), dtype=owner.dtype)
    owner[row] = place
    first = np.take(owner, row)
    own = np.flatnonzero(first == place)
    total = np.take(slope, own, axis=0)
    more = np.flatnonzero(first != place)
    if len(more):
        more = more[np.argsort(first[more], kind="stable")]
        new = np.flatnonzero(np.diff(first[more], prepend=owner.dtype.type(BATCH)))
        total[np.searchsorted(own, first[more[new]])] += np.add.reduceat(np.take(slope, more, axis=0), new, axis=0)
    return row[own], total


def learn(weights: np.ndarray, seen: np.ndarray, owner: np.ndarray, rows: np.ndarray, answers: np.ndarray) -> None:
    """One gradient step on a batch of choices, with a step size that falls per row."""
    slope = odds_of(weights, rows)
    slope[np.arange(len(answers)), answers] -= 1
    for k in range(KINDS):
        here, total = sum_by_row(slope, rows[:, k].astype(np.int64), owner)
        size = np.take(seen, here) + np.einsum("ij,ij->i", total, total) / np.float32(WIDTH)
        seen[here] = size
        total *= (np.float32(RATE) / np.sqrt(size))[:, None]
        weights[here] = np.take(weights, here, axis=0) - total


def pack(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows as whole numbers of one byte and the step they count in, for sending."""
    step = (np.abs(rows).max(axis=1) / 127).astype(np.float16)
    step[step == 0] = 1
    return np.clip(np.rint(rows / step[:, None]), -127, 127).astype(np.int8), step


def unpack(numbers: np.ndarray, step: np.ndarray) -> np.ndarray:
    return numbers * step.astype(np.float32)[:, None]


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """Occurrences of every token: (token, class, n), summed per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            token, kind, n = (np.concatenate(c) for c in zip(*held, strict=True))
            order = np.argsort(token, kind="stable")
            token, kind, n = token[order], kind[order], n[order]
            new = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            return token[new], kind[new], np.add.reduceat(n, new)

        def rows(part: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(part[0].view(np.int64)), pa.array(part[1].astype(np.int32)), pa.array(part[2])],
                names=["token", "class", "n"],
            )

        for batch in batches:
            for part in by_size(batch):
                hashes, classes, _ = tokens(part.column(0))
                held.append((hashes, classes, np.ones(len(hashes), np.int64)))
                if sum(len(part[0]) for part in held) > ROOM:
                    held = [merged()]
                    if len(held[0][0]) > ROOM // 2:
                        yield rows(held.pop())
        if held:
            yield rows(merged())

    counted = docs.select(F.col(quoted(text)).cast("string")).mapInArrow(run, "token long, class int, n long")
    return counted.groupBy("token", "class").agg(F.sum("n").alias("n"))


def merge_blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average what tasks learned about one block of rows, by how much each learned about a row."""
    change = np.zeros((BLOCK, WIDTH), dtype=np.float32)
    square, total = np.zeros(BLOCK, dtype=np.float32), np.full(BLOCK, 1e-12, dtype=np.float32)
    block = None
    for part in parts:
        for block, *sent in zip(*(c.to_pylist() for c in part.columns), strict=True):
            moved, gain = read_block(*sent)
            change += moved * gain[:, None]
            square += gain**2
            total += gain
    yield block_row(block, change / total[:, None], square / total)


def block_row(block: int, moved: np.ndarray, gained: np.ndarray) -> pa.RecordBatch:
    numbers, step = pack(moved)
    # The root of a sum of squares fits into two bytes.
    columns = [[block], [numbers.tobytes()], [step.tobytes()], [np.sqrt(gained).astype(np.float16).tobytes()]]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "moved", "step", "gained"]
    )


def read_block(moved: bytes, step: bytes, gained: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(moved, np.int8).reshape(BLOCK, WIDTH)
    return unpack(numbers, np.frombuffer(step, np.float16)), np.frombuffer(gained, np.float16).astype(np.float32) ** 2


class Weights:
    """Weights and what was learned so far about each row, cut into slices.

    Slices are packed one by one, so that the driver never holds a second copy of all at full width.
    They travel as one broadcast, because each broadcast takes room for a whole block of its own.
    """

    def __init__(self) -> None:
        self.slices = [
            (np.zeros((SLICE, WIDTH), dtype=np.float16), np.ones(SLICE, dtype=np.float32)) for _ in range(ROWS // SLICE)
        ]

    def add(self, block: int, moved: np.ndarray, gained: np.ndarray) -> None:
        """Apply what tasks learned about one block of rows."""
        weights, seen = self.slices[block * BLOCK // SLICE]
        here = slice(block * BLOCK % SLICE, block * BLOCK % SLICE + BLOCK)
        weights[here] += moved
        seen[here] += gained

    def share(self, context: SparkContext) -> Broadcast:
        return context.broadcast(
            [(*pack(weights.astype(np.float32)), np.sqrt(seen).astype(np.float16)) for weights, seen in self.slices]
        )


def gather(shared: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """All weights, wide enough to work with, and what was learned about each row."""
    weights, seen = np.empty((ROWS, WIDTH), dtype=np.float32), np.empty(ROWS, dtype=np.float32)
    for k, part in enumerate(shared.value):
        here = slice(k * SLICE, (k + 1) * SLICE)
        weights[here], seen[here] = read_slice(part, slice(None))
    return weights, seen


def read_slice(part: tuple[np.ndarray, ...], here: slice) -> tuple[np.ndarray, np.ndarray]:
    numbers, step, root = (p[here] for p in part)
    return unpack(numbers, step), root.astype(np.float32) ** 2


def train_weights(docs: DataFrame, text: str, total: int) -> Weights:
    """Feature weights learned from all texts, which have ``total`` tokens."""
    source = docs.select(F.col(quoted(text)).cast("string").alias("text"))
    learned = Weights()
    for k in range(ROUNDS):
        shared = learned.share(docs.sparkSession.sparkContext)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            weights, seen = gather(shared)
            owner = np.empty(ROWS, dtype=np.uint16)
            for batch in batches:
                for part in by_size(batch):
                    hashes, classes, first = tokens(part.column(0))
                    rows, answers = features(hashes, classes, first)
                    for at in range(0, len(answers), BATCH):
                        learn(weights, seen, owner, rows[at : at + BATCH], answers[at : at + BATCH])
            for at in range(0, ROWS, BLOCK):
                before, seen_before = read_slice(shared.value[at // SLICE], slice(at % SLICE, at % SLICE + BLOCK))
                gained = seen[at : at + BLOCK] - seen_before
                if gained.any():
                    yield block_row(at // BLOCK, weights[at : at + BLOCK] - before, gained)

        kinds = "block int, moved binary, step binary, gained binary"
        part = source.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k).coalesce(math.ceil(max(total, 1) / TASK_TOKENS))
        found = part.mapInArrow(run, kinds).repartition(PARTS, "block").groupBy("block").applyInArrow(merge_blocks, kinds)
        for batch in found.toArrow().to_batches():
            for block, *sent in zip(*batch.columns):
                learned.add(block.as_py(), *read_block(*(s.as_buffer() for s in sent)))
        shared.destroy()
    return learned


@dataclass
class LanguageModel:
    """Counts of all tokens (a table) and the bounded parts that every task needs."""

    counts: DataFrame
    total: int
    distinct: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    class_size: np.ndarray
    weights: Weights

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Score each text; returns the input columns without the text, and

        ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (log10 probability from smoothed counts alone) and ``score`` (log10
        probability under the model). Input columns with these names are replaced.
        """
        context = docs.sparkSession.sparkContext
        shared = context.broadcast((self.frequent, self.frequent_counts, np.log10(self.class_size)))
        learned = self.weights.share(context)
        numbers = [0]
        wide: list[np.ndarray] = []

        def compute(texts: pa.Array) -> list[pa.Array]:
            frequent, frequent_counts, class_size = shared.value
            if not wide:
                wide.append(gather(learned)[0])
            weights = wide[0]
            hashes, classes, first = tokens(texts)
            rows, answers = features(hashes, classes, first)
            right = np.empty(len(answers))
            for at in range(0, len(answers), BATCH):
                here = answers[at : at + BATCH]
                right[at : at + BATCH] = odds_of(weights, rows[at : at + BATCH])[np.arange(len(here)), here]
            right = np.log10(np.maximum(right, 1e-30))
            model = right[: len(classes)] + right[len(classes) :] - class_size[classes]
            place = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            common = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), dtype=bool)
            share = np.where(common, np.log10(frequent_counts[place] + 1.0), 0.0) if len(frequent) else np.zeros(len(hashes))
            rare = np.concatenate([[0], np.cumsum(~common)])[first].astype(np.int32)
            # A number for each row that is unique over all tasks.
            task = TaskContext.get().partitionId()
            row = (task << 40) + numbers[0] + np.arange(len(texts))
            numbers[0] += len(texts)
            return [
                pa.array(row),
                pa.array(np.diff(first)),
                pa.array(np.add.reduceat(common.astype(np.int64), first[:-1])),
                pa.array(np.add.reduceat(share, first[:-1])),
                pa.array(np.add.reduceat(model, first[:-1])),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~common].view(np.int64))),
            ]

        added = ["n_tokens", "n_known", "base_score", "score"]
        kept = [c for c in docs.columns if c != text and c.lower() not in added]
        fields = [
            StructField("__row", LongType()),
            StructField("n_tokens", LongType()),
            StructField("__common", LongType()),
            StructField("__share", DoubleType()),
            StructField("__model", DoubleType()),
            StructField("__rare", ArrayType(LongType())),
        ]
        scored = materialize(map_texts(docs, compute, fields, text=text, keep=kept))
        rare = scored.select("__row", F.explode("__rare").alias("token"))
        found = rare.join(self.counts, "token").groupBy("__row").agg(
            F.count("*").alias("__found"), F.sum(F.log10(F.col("n") + 1.0)).alias("__more")
        )
        share = F.col("__share") + F.coalesce("__more", F.lit(0.0))
        return scored.join(found, "__row", "left").select(
            *[F.col(quoted(c)) for c in kept],
            "n_tokens",
            (F.col("__common") + F.coalesce("__found", F.lit(0))).alias("n_known"),
            (share - F.col("n_tokens") * float(np.log10(self.total + self.distinct + 1))).alias("base_score"),
            (share + F.col("__model")).alias("score"),
        )


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count and learn from all texts of ``docs``."""
    counts = materialize(count_tokens(docs, text))
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    total, distinct = sum(r["n"] for r in by_class), sum(r["words"] for r in by_class)
    # One more for all words that training never saw.
    class_size = np.ones(CLASSES)
    for r in by_class:
        class_size[r["class"]] += r["n"] + r["words"]
    frequent = counts.where(F.col("n") >= max(total / SHARE, 1)).select("token", "n").toArrow()
    token, n = (frequent.column(c).to_numpy() for c in ("token", "n"))
    order = np.argsort(token.view(np.uint64))
    rare = counts.where(F.col("n") < max(total / SHARE, 1)).select("token", "n")
    return LanguageModel(
        rare, total, distinct, token.view(np.uint64)[order], n[order], class_size, train_weights(docs, text, total)
    )
