"""Locating pattern matches in a text and replacing them, with built-in functions alone.

A span has a ``kind``, ``start`` and ``end`` in code points (the end exclusive), and the same two
in UTF-8 bytes, by which a text can be cut without counting its characters again for every span.
The work on a text with ``n`` matches grows as its length plus ``n log n``.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import (
    ColumnOrName,
    column,
    has_column,
    fill_null,
    bucket_index,
    get_column_type,
)
from lakeferry.workspace import unique_name

SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, start_byte: int, end_byte: int>>"
)

# More than fit into one row.
_MAX_SPANS = 2**26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def spans_or_empty(spans: ColumnOrName) -> Column:
    """``spans``, with null as none."""
    return F.coalesce(column(spans), F.array())


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """The leftmost non-overlapping matches of a Java ``pattern`` that never matches nothing.

    A match whose text ``accept`` refuses is dropped, and no shorter one is tried in its place.
    """

    def locate_any(matches: Column) -> Column:
        located = let(
            F.split(text, pattern),
            lambda gaps: _build_spans(kind, matches, gaps, accept),
        )
        return spans_or_empty(F.when(F.size(matches) > 0, located))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_any)


def pick_spans(text: Column, kind: str, pattern: str, numbers: Column) -> Column:
    """Those spans of :func:`find_spans` that have the ascending ``numbers``, counted from 0.

    All that lies between two of them is measured in one piece, so other matches cost little.
    """

    def locate(matches: Column, gaps: Column) -> Column:
        def passed_over(number: Column, index: Column) -> Column:
            done = fill_null(F.get(numbers, index - 1) + 1, 0)
            others = F.slice(matches, done + 1, number - done)
            return F.array_join(
                F.concat(others, F.slice(gaps, done + 1, number - done + 1)), ""
            )

        def place(picked: Column) -> Column:
            return let(
                F.transform(numbers, passed_over),
                lambda rest: _build_spans(kind, picked, rest),
            )

        return let(F.transform(numbers, lambda number: matches[number]), place)

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    located = let(
        matches, lambda found: let(gaps, lambda around: locate(found, around))
    )
    return spans_or_empty(F.when(F.size(numbers) > 0, located))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """``spans`` by their start, and then by the place of their kind in ``kinds``."""

    def keyed(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, keyed))["span"]


def filter_by_kind(spans: ColumnOrName, *kinds: str) -> Column:
    """The spans that have one of ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def drop_overlapping(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, which come by their start."""

    def sift(starts: Column, reach: Column) -> Column:
        def is_apart(span: Column) -> Column:
            begun = bucket_index(span["end"], starts, _MAX_SPANS)
            return fill_null(F.get(reach, begun - 1), 0) <= span["start"]

        return F.filter(spans, is_apart)

    furthest_ends = _prefix_scan(others["end"], F.greatest)
    return let(
        others["start"], lambda starts: let(furthest_ends, lambda r: sift(starts, r))
    )


def format_spans(spans: ColumnOrName) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def span_texts(text: Column, spans: Column) -> Column:
    """What each span covers."""
    return let(
        text.cast("binary"),
        lambda data: F.transform(
            spans, lambda s: _slice_bytes(data, s["start_byte"], s["end_byte"])
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """``text`` with the ``replacement`` of each span in its place; spans come by their start.

    Spans that overlap are replaced together, by the replacement of the first. A text without
    spans stays as it is, also if it is null.
    """

    def rebuild(data: Column, reach: Column) -> Column:
        def piece(span: Column, index: Column) -> Column:
            done = fill_null(F.get(reach, index - 1), 0)
            kept = _slice_bytes(data, done, span["start_byte"])
            return F.when(span["start_byte"] >= done, F.concat(kept, replacement(span)))

        rest = _slice_bytes(data, F.element_at(reach, -1), F.length(data))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    furthest_ends = _prefix_scan(spans["end_byte"], F.greatest)
    rebuilt = let(
        text.cast("binary"), lambda data: let(furthest_ends, lambda r: rebuild(data, r))
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def placeholder(span: Column) -> Column:
    """The span's kind in capitals and brackets, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text; where that changes it, a column ``n_chars`` is brought up to date."""
    new = unique_name("text")
    rows = docs.withColumn(new, text)
    if has_column(docs, "n_chars"):
        length = F.when(F.col(new) != F.col("text"), F.length(new)).cast(
            get_column_type(docs, "n_chars")
        )
        rows = rows.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return rows.withColumn("text", F.col(new)).drop(new)


def _build_spans(
    kind: str,
    matches: Column,
    gaps: Column,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """The spans of ``matches``, given the ``gaps`` that precede each of them."""

    def ends(size: Callable[[Column], Column]) -> Column:
        return _prefix_scan(
            F.transform(matches, lambda match, i: size(gaps[i]) + size(match)), add
        )

    def span(match: Column, end: Column, end_byte: Column) -> Column:
        start = end - F.length(match)
        start_byte = end_byte - F.octet_length(match)
        found = F.struct(F.lit(kind), start, end, start_byte, end_byte)
        return F.when(accept(match), found) if accept else found

    both = F.arrays_zip(
        ends(F.length).alias("chars"), ends(F.octet_length).alias("bytes")
    )
    spans = F.transform(
        both, lambda end, i: span(matches[i], end["chars"], end["bytes"])
    )
    return F.array_compact(spans).cast(SPANS_TYPE)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return data.substr(start + 1, end - start).cast("string")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of a non-empty array of natural numbers.

    Each pass doubles the stretch that an element covers. Appending to a result one element at a
    time would copy it for every element.
    """

    def widen(so_far: Column, level: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            so_far, lambda x, i: combine(x, fill_null(F.get(so_far, i - step), 0))
        )

    def scan(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(start)).cast("int")), start, widen
        )

    return let(values.cast("array<int>"), scan)
