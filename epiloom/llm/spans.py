"""Column expressions for finding and replacing text spans. Offsets are in code points, with exclusive ends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from epiloom.llm.frames import let, array_if, record


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a Java regex as ``start``, ``end`` and ``value`` structs.

    Offsets are computed by splitting the text on the pattern and taking a cumulative sum of gap and match lengths.
    """

    def build_span(value: Column, end: Column) -> Column:
        return record(start=end - length(value), end=end, value=value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return array_if(size(matches) > 0, zip_with(matches, ends, build_span))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def cumulative_sum(numbers: Column) -> Column:
    return _prefix_scan(numbers, lambda acc, x: coalesce(acc, lit(0)) + x)


def cumulative_max(numbers: Column) -> Column:
    return _prefix_scan(numbers, greatest)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan by stride doubling. Appending to an array would take quadratic time."""

    def scan_step(acc: Column, power: Column) -> Column:
        return transform(
            acc,
            lambda item, i: combine(get(acc, i - F.pow(2, power).cast("int")), item),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(numbers, scan)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that ``slice_code_points`` can index it without scanning from the start."""
    return encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the output of ``to_code_points`` from ``start`` to ``end``, clamped to the bounds of the text."""
    start = greatest(start, lit(0))
    # Prepend a byte order mark so that the decoder does not consume one from the text itself.
    return decode(
        concat(
            lit(b"\0\0\xfe\xff"),
            substring(code_points, 4 * start + 1, 4 * (end - start)),
        ),
        "UTF-32",
    )


def map_spans(
    text: Column, spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, code_points)`` to each span. The text is encoded once, and only if there are spans."""

    def apply_to_spans(span_array: Column) -> Column:
        mapped = let(
            to_code_points(text),
            lambda code_points: transform(
                span_array, lambda span: func(span, code_points)
            ),
        )
        return array_if(size(span_array) > 0, mapped)

    return let(spans, apply_to_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text.

    Spans must be sorted by ``start``. Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(code_points: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(
                    slice_code_points(code_points, prev_end, span["start"]),
                    replacement(span),
                ),
            )

        suffix = slice_code_points(code_points, array_max(max_ends), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends_expr = cumulative_max(spans["end"])
    replaced = let(
        to_code_points(text),
        lambda code_points: let(
            max_ends_expr, lambda max_ends: rebuild_text(code_points, max_ends)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
