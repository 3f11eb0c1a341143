"""Mixing sources to target weights by balanced sampling (the cube method).

Every source has a target number of words. The copies a document gets are the
ratio of target to available words: its whole part is taken for sure, and its
fraction is the document's inclusion probability. The cube method turns the
fractions into zeros and ones while the number of words and the number of
documents of the source stay what the fractions promise: it takes three
undecided documents at a time and moves their probabilities along the one
direction that changes neither total, until one of them is decided.

Documents of a source are dealt into blocks that are balanced in parallel; the
two or so left undecided in each block are dealt into fewer blocks, and so on
until one block is left per source. Its last undecided documents are the
landing problem: the count is given up first, and the very last document is
taken in part, so that the source meets its target to the word.

Random choices depend on the document alone, so reruns agree.

Defined results: a null text has size 0; a document of size 0 counts for the
number of documents and takes 0 words; a null source is a source of its own;
repeated rows are separate documents; no rows give no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from thermocline.llm.words import quoted
from thermocline.operators.joins import broadcast_if_small
from thermocline.session import materialize

# Undecided documents balanced in one task.
BLOCK_ROWS = 5_000
EDGE = 1e-9


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get ``weights`` in turn. They share
    ``share`` times all words by weight; none gets more than ``most`` times its
    own words, and what is cut off is shared again among the others.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: float(weights[k % len(weights)]) for k, s in enumerate(names)}
    target: dict[str | None, float] = {}
    rest, left = share * sum(sizes.values()), list(names)
    while left:
        unit = rest / sum(weight[s] for s in left)
        full = [s for s in left if weight[s] * unit > most * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in left}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
            left.remove(s)
    return target


def move(p: list[float], direction: tuple[float, ...], chance: float) -> list[float]:
    """Move probabilities along a direction, either way, until one is 0 or 1.

    The way is picked so that each probability stays the same on average.
    """
    ahead = min(((1 - x) / u if u > 0 else -x / u) for x, u in zip(p, direction) if u)
    back = min((x / u if u > 0 else (x - 1) / u) for x, u in zip(p, direction) if u)
    step = ahead if chance * (ahead + back) < back else -back
    return [min(1.0, max(0.0, x + step * u)) for x, u in zip(p, direction)]


def balance(size: np.ndarray, p: np.ndarray, chance: np.ndarray, last: bool) -> np.ndarray:
    """Decide all but two of the documents; with ``last``, all but one."""
    out = p.copy()
    open_rows: list[int] = []
    todo = iter(np.flatnonzero((p > EDGE) & (p < 1 - EDGE)).tolist())
    sizes, values, chances = size.tolist(), p.tolist(), chance.tolist()
    kept = 3
    while True:
        while len(open_rows) < kept and (row := next(todo, None)) is not None:
            open_rows.append(row)
        if len(open_rows) < kept:
            if not last or kept == 2:
                break
            kept = 2
            continue
        if kept == 3:
            a, b, c = (sizes[r] for r in open_rows)
            direction = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        else:
            a, b = (sizes[r] for r in open_rows)
            direction = (b, -a) if a or b else (1.0, -1.0)
        top = max(map(abs, direction))
        moved = move([values[r] for r in open_rows], tuple(d / top for d in direction), chances[open_rows[0]])
        still = []
        for row, value in zip(open_rows, moved):
            value = 0.0 if value < EDGE else 1.0 if value > 1 - EDGE else value
            values[row] = out[row] = value
            if 0 < value < 1:
                still.append(row)
            else:
                chances[row] = 0.0
        # The next choice is another one.
        for row in still:
            chances[row] = (chances[row] * 1_000_003.0 + 0.5) % 1.0
        open_rows = still
    return out


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns the input columns without the text, and ``size`` (words of the
    document), ``source_size``, ``target`` (both of its source) and ``taken``.
    Input columns with these names are replaced. ``taken`` is 0, 1 or more
    times ``size``, but for one document per source that is taken in part.
    """
    added = ["size", "source_size", "target", "taken"]
    kept = [c for c in docs.columns if c != text and c.lower() not in added]
    plain = [F.col(quoted(c)) for c in kept if isinstance(docs.schema[c].dataType, AtomicType)]
    sized = docs.select(
        *[F.col(quoted(c)) for c in kept],
        F.coalesce(F.regexp_count(F.col(quoted(text)).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long")
        .alias("size"),
        F.col(quoted(source)).cast("string").alias("__source"),
        F.xxhash64(*plain, F.col(quoted(text)).cast("string")).alias("__draw"),
    )
    sized = materialize(sized)
    totals = {r["__source"]: (r["words"], r["rows"]) for r in sized.groupBy("__source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    targets = source_targets({s: words for s, (words, _) in totals.items()}, weights, share, most)
    table = docs.sparkSession.createDataFrame(
        [(s, words, float(targets[s]), targets[s] / words if words else 0.0, math.ceil(rows / block_rows)) for s, (words, rows) in totals.items()],
        "__name string, source_size long, target double, __ratio double, __blocks int",
    )
    rows = sized.join(F.broadcast(table), F.col("__source").eqNullSafe(F.col("__name"))).drop("__name")
    rows = rows.withColumn("__p", F.col("__ratio") - F.floor("__ratio"))
    blocks = max((math.ceil(n / block_rows) for _, n in totals.values()), default=1)
    schema = rows.schema
    decided = []
    level = 0
    while True:
        last = blocks == 1
        step = rows.withColumn("__block", F.pmod(F.xxhash64("__draw", F.lit(level)), F.col("__blocks")))
        step = step.groupBy("__source", "__block").applyInArrow(balancer(last, level), schema)
        if last:
            decided.append(step)
            break
        step = materialize(step)
        still_open = (F.col("__p") > 0) & (F.col("__p") < 1)
        decided.append(step.where(~still_open))
        # About two documents of each block go on.
        rows = step.where(still_open).withColumn("__blocks", F.ceil(F.col("__blocks") * 3 / block_rows).cast("int"))
        blocks = math.ceil(blocks * 3 / block_rows)
        level += 1
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    taken = F.col("size") * F.floor("__ratio") + F.round(F.col("size") * F.col("__p")).cast("long")
    return result.withColumn("taken", taken.cast("long")).select(*kept, *added)


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents that a mix takes, with how much of each it takes.

    Returns the input columns, ``copies`` (how often the whole text is used)
    and ``extra_words`` (words used once more from the beginning; 0 but for one
    document per source). Input columns with these names are replaced.
    """
    value = F.coalesce(F.col(quoted(text)).cast("string"), F.lit(""))
    columns = [c for c in docs.columns if c.lower() not in ("copies", "extra_words")]
    plain = [F.col(quoted(c)) for c in columns if c != text and isinstance(docs.schema[c].dataType, AtomicType)]
    key = F.xxhash64(*plain, value)
    mixed = mix_sources(docs.select(key.alias("key"), F.col(quoted(text)).alias("text"), F.col(quoted(source)).alias("source")), **options)
    # Equal rows share a key: what is taken of them is dealt out evenly.
    taken = mixed.groupBy("key").agg(F.sum("taken").alias("taken"), F.max("size").alias("size"), F.count("*").alias("rows"))
    each = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("rows"))).otherwise(0)
    used = taken.where("taken > 0").select(
        F.col("key").alias("__key"),
        F.floor(each / F.col("size")).alias("copies"),
        (each % F.col("size")).alias("extra_words"),
    )
    marked = docs.select(*[F.col(quoted(c)) for c in columns], key.alias("__of"))
    joined = marked.join(broadcast_if_small(used), F.col("__of") == F.col("__key"))
    return joined.select(*[F.col(quoted(c)) for c in columns], "copies", "extra_words")


def balancer(last: bool, level: int):
    def run(block: pa.Table) -> pa.Table:
        size, draw, p = (block.column(c).to_numpy() for c in ("size", "__draw", "__p"))
        # Large documents first: the ones left for the end are small.
        order = np.lexsort((draw, -size))
        spread = np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        chance = (draw.astype(np.uint64) * spread >> np.uint64(11)) / 2.0**53
        found = np.empty(len(p))
        found[order] = balance(size[order].astype(float), p[order], chance[order], last)
        block = block.drop_columns(["__block"])
        return block.set_column(block.column_names.index("__p"), "__p", pa.array(found))

    return run
