"""Remove byte spans from text. Spans are sorted arrays of zero-based, half-open ``(start, end)`` intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from parcelhouse.llm.runtime import let

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def joined(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. No span may be strictly contained in another."""

    def merge_sorted(ordered: Column) -> Column:
        def can_merge(left: Column, right: Column) -> Column:
            return coalesce(left["end"] >= right["start"], lit(False))

        opening = F.filter(
            ordered, lambda span, index: ~can_merge(get(ordered, index - 1), span)
        )
        closing = F.filter(
            ordered, lambda span, index: ~can_merge(span, get(ordered, index + 1))
        )
        return zip_with(
            opening,
            closing,
            lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
        )

    return let(sort_array(spans), merge_sorted)


def covered_bytes(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remaining_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which may split a character. Null gives empty bytes."""
    return coalesce(
        _remove_spans(text, spans, lambda data, place, step: place), lit("")
    ).cast("binary")


def remaining_text(text: Column, spans: Column) -> Column:
    """Return ``text`` without the characters that overlap a span. Nulls are preserved."""
    return _remove_spans(text, spans, _nearest_char_boundary)


def _nearest_char_boundary(data: Column, place: Column, step: int) -> Column:
    """Find the nearest UTF-8 character boundary, searching from byte offset ``place`` in direction ``step``."""
    candidates = []
    for distance in range(4):
        byte = substring(data, place + step * distance + 1, 1)
        candidates.append(
            when(~byte.between(lit(b"\x80"), lit(b"\xbf")), place + step * distance)
        )
    return coalesce(*candidates, place)


def _remove_spans(text: Column, spans: Column, find_boundary) -> Column:
    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = find_boundary(data, start.cast("int"), 1)
            end = find_boundary(data, end.cast("int"), -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return concat_ws("", zip_with(starts, ends, extract_gap))

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(text)
