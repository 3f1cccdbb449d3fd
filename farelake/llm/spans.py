"""Find, format and redact text spans using built-in Spark functions.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based and measured in code
points, and `end` is exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from farelake.llm.columns import between, encode_fixed_width, let, prefix_scan


def span(kind: str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def find_matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost non-overlapping match of `pattern`.

    Spark returns matched strings without their offsets, so offsets are computed as a cumulative
    sum of match and gap lengths. The pattern must not match the empty string.
    """

    def make_match(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(values, prefix_scan(lengths, operator.add), make_match)
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def find_pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of the matches that satisfy `predicate`.

    A rejected match is not retried at a shorter length.
    """
    matches = find_matches(text, pattern)
    if predicate:
        matches = F.filter(matches, lambda match: predicate(match["value"]))
    return transform(matches, lambda match: span(kind, match["start"], match["end"]))


def sort_spans(spans: Column, key: Callable[[Column], Column]) -> Column:
    """Sort spans by `key`, preserving the input order of ties."""
    keyed_spans = transform(
        spans,
        lambda one, i: struct(key(one).alias("key"), i.alias("at"), one.alias("span")),
    )
    return sort_array(keyed_spans)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(
            spans, lambda one: concat_ws(":", one["kind"], one["start"], one["end"])
        ),
        ",",
    )


def placeholder(one: Column) -> Column:
    """Return the span's kind in uppercase and square brackets, such as `[EMAIL]`."""
    return concat(lit("["), upper(one["kind"]), lit("]"))


def redact_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """Replace each span in `text`. Overlapping spans are merged and use the first's replacement."""

    def rebuild_text(
        code_points: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(one: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = between(code_points, prev_end, one["start"])
            return when(one["start"] >= prev_end, concat(prefix, replacement(one)))

        suffix = between(code_points, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_spans(sorted_spans: Column) -> Column:
        def encode_and_rebuild(max_ends: Column) -> Column:
            return let(
                encode_fixed_width(text),
                lambda code_points: rebuild_text(code_points, sorted_spans, max_ends),
            )

        return let(prefix_scan(sorted_spans["end"], greatest), encode_and_rebuild)

    spans_by_start = sort_spans(spans, lambda one: one["start"])
    return when(size(spans) > 0, let(spans_by_start, replace_spans)).otherwise(text)
