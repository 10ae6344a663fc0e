"""Find and replace regex matches within a row using built-in Spark functions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive). Run time is roughly
linear in the text length, regardless of the number of matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of an integer array, with an initial value of 0.

    Appending to an array one element at a time is quadratic, so this scans within blocks and then across blocks.
    """

    def scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 1, F.size(block) - 1), lambda item: combine(carry, item)
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return let(let(values, scan_blocks), merge_blocks)


def _extract_matches(text: Column, pattern: str) -> Column:
    """Return a struct of the matched ``values`` and the ``gaps`` around them, or null if there is no match."""

    def with_gaps(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def _matches_to_spans(matches: Column) -> Column:
    """Convert matches to spans, deriving offsets from the lengths of the preceding values and gaps."""
    values, gaps = matches["values"], matches["gaps"]

    def build_span(prev_end: Column, index: Column) -> Column:
        start = prev_end + F.length(gaps[index])
        return F.struct(
            start.alias("start"),
            (start + F.length(values[index])).alias("end"),
            values[index].alias("value"),
        )

    lengths = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return F.when(
        matches.isNotNull(),
        F.transform(exclusive_scan(lengths, operator.add), build_span),
    ).otherwise(F.array())


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a ``value`` field.

    The pattern must not match the empty string.
    """
    return let(_extract_matches(text, pattern), _matches_to_spans)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of span.

    ``accepts`` optionally validates matches. ``needles`` is an optional substring prefilter: every match must contain
    at least one of them.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    needles: tuple[str, ...] = ()

    def search(self, text: Column) -> Column:
        """Return the matches in a text, skipping the regex if the text fails the ``needles`` prefilter."""
        matches = _extract_matches(text, self.pattern)
        return (
            F.when(reduce(operator.or_, map(text.contains, self.needles)), matches)
            if self.needles
            else matches
        )

    def accepted(self, spans: Column) -> Column:
        """Return the spans that pass validation, with a ``kind`` field added."""
        valid_spans = (
            F.filter(spans, lambda span: self.accepts(span["value"]))
            if self.accepts
            else spans
        )
        return F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(self.kind))
        )


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detected spans, ordered by detector and then start. Spans from different detectors may overlap."""
    matches = let(
        text, lambda bound: F.array(*(detector.search(bound) for detector in detectors))
    )
    candidates = F.transform(matches, _matches_to_spans)
    return let(
        candidates,
        lambda spans: F.concat(
            *(detector.accepted(spans[i]) for i, detector in enumerate(detectors))
        ),
    )


def sort_spans(spans: Column) -> Column:
    """Stable-sort spans by start, then longest first, and add ``reach``: the maximum end of the preceding spans."""

    def with_max_end(sorted_spans: Column) -> Column:
        max_ends = exclusive_scan(sorted_spans["end"], F.greatest)
        return F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField("reach", max_end),
        )

    return let(sort_by(spans, lambda span: (span["start"], -span["end"])), with_max_end)


def sort_by(items: Column, key_fn: Callable[[Column], Sequence[Column]]) -> Column:
    """Stable-sort an array by the keys that ``key_fn`` returns."""

    def with_sort_keys(item: Column, index: Column) -> Column:
        return F.struct(
            *(key.alias(f"key{n}") for n, key in enumerate([*key_fn(item), index])),
            item.alias("item"),
        )

    return F.transform(
        F.sort_array(F.transform(items, with_sort_keys)), lambda entry: entry["item"]
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace every span in the text. Overlapping spans are merged and use the first span's replacement."""

    def rewrite(sorted_spans: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width (four bytes per character), so slicing does not scan the preceding text.
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column) -> Column:
            segment = F.concat(
                slice_text(span["reach"], span["start"]), replacement(span)
            )
            return F.when(span["start"] >= span["reach"], segment)

        suffix = slice_text(F.array_max(sorted_spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_replacements(bound_spans: Column) -> Column:
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        rewritten = let(
            sort_spans(bound_spans),
            lambda ordered: let(utf32, lambda bound: rewrite(ordered, bound)),
        )
        return F.when(F.size(bound_spans) > 0, rewritten).otherwise(text)

    return let(spans, apply_replacements)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
