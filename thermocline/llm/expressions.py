"""Spark SQL expressions over long arrays and long texts, at a cost in proportion to their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers added up at a time: every number appended to an array copies the array.
BLOCK = 256
# A text is cut into pieces of 2 ** PIECE_BITS characters, so that a place in it is found without reading on from its start.
PIECE_BITS = 10


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression that uses ``value`` several times but works it out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all numbers before it combined, from 0.

    ``combine`` has to be associative, as a sum or a maximum is.
    """

    def totals(part: Column) -> Column:
        """The values before each number of a part, and after its last."""
        zero = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(part, zero, lambda acc, n: F.array_append(acc, combine(F.element_at(acc, -1), n)))

    def blocks(whole: Column) -> Column:
        last = F.floor(F.size(whole) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: totals(F.slice(whole, k * BLOCK + 1, F.lit(BLOCK))))

    def joined(parts: Column) -> Column:
        before = F.slice(totals(F.transform(parts, lambda p: F.element_at(p, -1))), F.lit(1), F.size(parts))
        return F.flatten(
            F.zip_with(
                parts,
                before,
                lambda p, earlier: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), lambda n: combine(earlier, n)),
            )
        )

    return let(numbers, lambda whole: let(blocks(whole), joined))


def pieces_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << PIECE_BITS}}}+"), F.lit(0))


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` (from 0) up to ``end`` (exclusive) of a text given in pieces."""
    first = F.shiftright(start, PIECE_BITS)
    count = F.shiftright(end - 1, PIECE_BITS) - first + 1
    near = F.array_join(F.slice(pieces, first + 1, count), "")
    return F.when(end > start, F.substring(near, start % (1 << PIECE_BITS) + 1, end - start)).otherwise("")


def ranges_of(text: Column, ranges: Column) -> Column:
    """The parts of a text at ranges of ``start`` (from 1) and ``length``."""
    return let(
        pieces_of(text),
        lambda pieces: F.transform(ranges, lambda r: between(pieces, r["start"] - 1, r["start"] - 1 + r["length"])),
    )


def replace_ranges(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """The text with ``label(span, reach)`` in place of every span.

    Spans have ``start`` and ``end`` (characters from 0, end exclusive) as their first
    fields. They may overlap: ``reach`` is where the spans before a span end.
    """

    def rebuilt(pieces: Column, ordered: Column) -> Column:
        reach = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        parts = F.zip_with(ordered, reach, lambda s, r: F.concat(between(pieces, r, s["start"]), label(s, r)))
        rest = between(pieces, F.array_max(F.transform(ordered, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    changed = let(pieces_of(text), lambda pieces: let(F.array_sort(spans), lambda ordered: rebuilt(pieces, ordered)))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
