"""Near-duplicate documents: an n-gram Jaccard join with a MinHash LSH forest.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least the threshold. Documents with equal sets are one *text*
from the start, so copies never meet each other.

1. Each text gets a MinHash signature, cut into trees. The texts sorted by a
   tree's part of the signature form a prefix trie; texts that share a prefix
   are candidates. Starting from full depth, the prefix is shortened until a
   pair at the threshold shares one in some tree with the target probability.
2. Within a prefix, texts are compared with pivots by their signatures. A text
   leaves when a pivot is close; until then it meets the next pivots too. As
   Jaccard distance is a metric, two linked texts end up tied to a common
   pivot, without all pairs being compared. Large prefixes are cut into blocks
   whose pivots are compared in turn.
3. Texts tied together form candidate groups. Inside them the similarity is
   computed exactly from the full shingle sets, in pairs of bounded blocks.
   Links are counted there, never listed.

Defined results: texts of fewer words than a shingle have one shingle of all
their words; null texts and texts without words have the same empty set and
count as copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField

from thermocline.llm.words import SPACED, find_words, map_texts, mix, quoted, shingles, text_bytes
from thermocline.operators.components import connected_components
from thermocline.operators.joins import broadcast_if_small
from thermocline.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 32
DEPTH = 8
# Chance that a pair of exactly the threshold's similarity shares a prefix in some tree.
RECALL = 0.999
# Texts of one prefix compared in one task, and limits of a block in the exact comparison.
PREFIX_ROWS = 2000
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 500_000

_RANDOM = mix(np.arange(2 * TREES * DEPTH, dtype=np.uint64) + np.uint64(99))
FACTORS = (_RANDOM[: TREES * DEPTH] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (_RANDOM[TREES * DEPTH :] >> np.uint64(32)).astype(np.uint32)


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest prefix at which the forest still reaches the target recall."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text behind one another, and their bounds."""
    hashes, first = shingles(find_words(*text_bytes(texts), SPACED), size)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_ids(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each shingle set; 0 for the empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(7)))])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    filled = first[:-1][np.diff(first) > 0]
    out = np.empty((len(filled), TREES * DEPTH), dtype=np.uint32)
    short = (sets >> np.uint64(32)).astype(np.uint32)
    if len(filled):
        for k in range(TREES * DEPTH):
            out[:, k] = np.minimum.reduceat(short * FACTORS[k] + SHIFTS[k], filled)
    return out


def describe(docs: DataFrame, text: str, keep: list[str], length: int, size: int) -> DataFrame:
    """Set id, number of shingles, prefixes of all trees and short signature of each document."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sets, first = shingle_sets(texts, size)
        values = signatures(sets, first)
        prefixes = np.arange(TREES, dtype=np.uint64)[None, :].repeat(len(values), axis=0)
        for k in range(length):
            prefixes = mix(prefixes * np.uint64(31) + values[:, k::DEPTH].astype(np.uint64))
        short = mix(values.astype(np.uint64)).astype(np.uint8)
        filled = np.diff(first) > 0
        bounds = np.concatenate([[0], np.cumsum(np.where(filled, TREES, 0))]).astype(np.int32)
        signature = np.full(len(filled), None, dtype=object)
        signature[filled] = [row.tobytes() for row in short]
        return [
            pa.array(set_ids(sets, first)),
            pa.array(np.diff(first).astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(bounds), pa.array(prefixes.reshape(-1).view(np.int64))),
            pa.array(signature, pa.binary()),
        ]

    added = [
        StructField("__set", LongType()),
        StructField("__size", IntegerType()),
        StructField("__prefixes", ArrayType(LongType())),
        StructField("__signature", BinaryType()),
    ]
    return map_texts(docs, compute, added, text=text, keep=keep)


def tie_to_pivots(close: float, near: float) -> Callable[[pa.Table], pa.Table]:
    """Tie the texts of one prefix block to each other through pivots among them."""

    def run(block: pa.Table) -> pa.Table:
        sets = block.column("set").to_numpy()
        rows = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint8).reshape(len(sets), -1)
        pool = np.argsort(sets)
        # Texts tied together, even through several pivots, share a label.
        label, leads = np.arange(len(sets)), np.zeros(len(sets), dtype=bool)
        while len(pool):
            same = (rows[pool] == rows[pool[0]]).mean(axis=1)
            # A byte of two different values is equal by chance now and then.
            alike = (same - 1 / 256) / (1 - 1 / 256)
            joined = np.unique(label[pool[alike >= near]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
            leads[pool[0]] = True
            pool = pool[1:][alike[1:] < close]
        return block.append_column("root", pa.array(sets[label])).append_column("leads", pa.array(leads))

    return run


def candidate_ties(texts: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that connect every pair of texts which share a prefix and are linked."""
    keyed = texts.select("set", F.explode("prefixes").alias("prefix"))
    shared = broadcast_if_small(keyed.groupBy("prefix").agg(F.count("*").alias("rows")).where("rows > 1"))
    rows = keyed.join(shared, "prefix").join(texts.select("set", "signature"), "set")
    rows = rows.select("prefix", "set", "signature", F.ceil(F.col("rows") / PREFIX_ROWS).cast("int").alias("blocks"))
    most = shared.agg(F.max("rows")).first()[0] or 0
    # A text may leave the pool of a pivot within half the allowed distance of error;
    # then every text linked to it is within twice the threshold's distance of the pivot.
    slack = 1 - threshold
    close, near = 1 - 0.75 * slack, 1 - 2.5 * slack
    ties, level, width = None, 0, PREFIX_ROWS
    schema = "prefix long, set long, signature binary, blocks int, block long, root long, leads boolean"
    while True:
        block = F.pmod(F.xxhash64("set", F.lit(level)), F.col("blocks")).alias("block")
        found = rows.select("*", block).groupBy("prefix", "block").applyInArrow(tie_to_pivots(close, near), schema)
        last = most <= width
        if not last:
            found = materialize(found)
        edges = found.where("set <> root").select(F.col("root").alias("a"), F.col("set").alias("b"))
        ties = edges if ties is None else ties.union(edges)
        if last:
            return ties.distinct()
        # Pivots of different blocks can be further apart and still stand for linked texts.
        pivots = found.where("leads and blocks > 1").select("prefix", "set", "signature")
        left = materialize(pivots.groupBy("prefix").agg(F.count("*").alias("rows")))
        fewer = left.agg(F.max("rows")).first()[0] or 0
        # Pivots that hardly get fewer are unlike each other: compare them all at once.
        width = PREFIX_ROWS if fewer < 0.9 * most else fewer
        near, most, level = max(0.1, near - 0.5 * slack), fewer, level + 1
        blocks = F.ceil(F.col("rows") / width).cast("int").alias("blocks")
        rows = pivots.join(left, "prefix").select("prefix", "set", "signature", blocks)


def compare_blocks(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Exact links between the texts of two blocks (or within one)."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set").to_numpy()
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        lists = table.column("shingles").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), size)
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        new = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(values) else np.zeros(0, np.int64)
        count = np.diff(np.append(new, len(values)))
        holders = owner[order]
        # For every shingle of every text: where the list of its holders begins and how long it is.
        begin, many = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
        begin[order], many[order] = np.repeat(new, count), np.repeat(count, count)
        first = np.concatenate([[0], np.cumsum(size)])
        within = table.column("one").to_numpy()[0] == table.column("two").to_numpy()[0]
        label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i in range(len(ids)):
            a, b = first[i], first[i + 1]
            shared = a + np.flatnonzero(many[a:b] > 1)
            if not len(shared):
                continue
            n = many[shared]
            at = np.arange(n.sum()) + np.repeat(begin[shared] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            common = np.bincount(holders[at], minlength=len(ids))
            linked = common >= threshold * (size + size[i] - common) - 1e-9
            linked[i] = False
            if not within:
                linked &= block != block[i]
            links[i] = copies[linked].sum()
            joined = np.unique(label[linked])
            if len(joined) and (len(joined) > 1 or joined[0] != label[i]):
                label[np.isin(label, joined) | (label == label[i])] = min(joined[0], label[i])
        return pa.table({"set": ids, "root": ids[label], "links": links})

    return run


def exact_links(docs: DataFrame, text: str, size: int, groups: DataFrame, threshold: float) -> DataFrame:
    """Linked documents of each text (``links``) and a text it is connected with (``root``).

    ``groups`` has (set, group, copies, text_hash) of all candidate texts.
    """
    wanted = broadcast_if_small(groups.select("text_hash"))
    value = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    chosen = docs.select(value.alias("text"), F.xxhash64(value).alias("text_hash")).join(wanted, "text_hash")
    chosen = chosen.groupBy("text_hash").agg(F.first("text").alias("text"))

    def compute(texts: pa.Array) -> list[pa.Array]:
        sets, first = shingle_sets(texts, size)
        return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))]

    shingled = map_texts(chosen, compute, [StructField("shingles", ArrayType(LongType()))], keep=["text_hash"])
    rows = shingled.join(groups, "text_hash")
    extent = groups.groupBy("group").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    rows = rows.join(extent, "group").withColumn("block", F.pmod("set", "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = rows.select("set", "copies", "shingles", "group", "block", other.alias("other"))
    pairs = pairs.withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    return pairs.groupBy("group", "one", "two").applyInArrow(compare_blocks(threshold), "set long, root long, links long")


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """The class and the number of links of every document.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` connected with it
    by links, its own if there is none), ``n_links`` (other documents at least
    as similar as the threshold, copies included), ``class``, which tells classes
    apart even without ids, and ``row_hash``, which identifies the row by its id
    and text.
    """
    length = prefix_length(threshold, recall=recall)
    value = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    source = docs.select(
        F.col(quoted(doc_id)).alias("doc_id"),
        value.alias("text"),
        F.xxhash64(value).alias("text_hash"),
        F.xxhash64(F.col(quoted(doc_id)), value).alias("row_hash"),
    )
    described = materialize(describe(source, "text", ["doc_id", "text_hash", "row_hash"], length, shingle_words))
    texts = materialize(
        described.groupBy(F.col("__set").alias("set")).agg(
            F.count("*").alias("copies"),
            F.first("__size").alias("size"),
            F.min("text_hash").alias("text_hash"),
            F.first("__prefixes").alias("prefixes"),
            F.first("__signature").alias("signature"),
        )
    )
    groups = connected_components(candidate_ties(texts.where("size > 0"), threshold))
    groups = materialize(
        groups.select(F.col("node").alias("set"), F.col("component").alias("group")).join(
            texts.select("set", "copies", "size", "text_hash"), "set"
        )
    )
    verified = materialize(exact_links(source, "text", shingle_words, groups, threshold))
    classes = connected_components(verified.where("set <> root").select(F.col("set").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("set").agg(F.sum("links").alias("links"))
    members = (
        texts.select("set", "copies")
        .join(links, "set", "left")
        .join(classes.select(F.col("node").alias("set"), "component"), "set", "left")
        .select("set", F.coalesce("component", "set").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    rows = materialize(described.select("doc_id", "row_hash", F.col("__set").alias("set")).join(members, "set"))
    smallest = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(smallest, "class").select("doc_id", "class_id", "n_links", "class", "row_hash")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each class stays."""
    found = materialize(near_duplicates(docs, text, doc_id, **options))
    # Only members of larger classes can go.
    twins = found.where("n_links > 0")
    stays = twins.groupBy("class").agg(F.min(F.struct("doc_id", "row_hash"))["row_hash"].alias("stays"))
    twins = twins.groupBy("class", "row_hash").agg(F.count("*").alias("rows")).join(stays, "class")
    gone = broadcast_if_small(twins.where("row_hash <> stays").select("row_hash").distinct())
    repeated = broadcast_if_small(twins.where("row_hash = stays and rows > 1").select("row_hash").distinct())
    names = docs.columns
    rows = docs.toDF(*[f"__{k}" for k in range(len(names))])
    value = F.coalesce(F.col(f"__{names.index(text)}").cast("string"), F.lit(""))
    marked = rows.withColumn("row_hash", F.xxhash64(F.col(f"__{names.index(doc_id)}"), value))
    left = marked.join(gone, "row_hash", "left_anti")
    if not repeated.isEmpty():
        # Rows that repeat both id and text: one of them stays.
        once = left.join(repeated, "row_hash", "left_semi").dropDuplicates(["row_hash"])
        left = left.join(repeated, "row_hash", "left_anti").union(once)
    return left.select(*rows.columns).toDF(*names)
