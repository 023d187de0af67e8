"""Regex matches with their offsets, using only built-in column functions.

Offsets are zero-based and count code points. A span's end is exclusive.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.binding import let


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost, non-overlapping matches as an array of (value, start, end, before, after).

    ``before`` and ``after`` hold the text up to the neighbouring matches. Spark does not report
    match offsets, so they are computed from the cumulative lengths of the matches and the gaps.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            _prefix_scan(operator.add, lengths),
            lambda end, i: F.struct(
                F.get(values, i).alias("value"),
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(gaps, i).alias("before"),
                F.get(gaps, i + 1).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def _prefix_scan(
    combine: Callable[[Column, Column], Column], numbers: Column
) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative numbers.

    Doubling the stride takes O(n log n) steps, whereas appending one by one would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, _zero_if_null(F.get(acc, i - stride)))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(exponents, values, scan_step)

    return let(numbers, scan)


def _zero_if_null(number: Column) -> Column:
    return F.coalesce(number, F.lit(0))


def sort_spans(spans: Column, kinds: Sequence[str], by: Sequence[str]) -> Column:
    """Sort spans by the fields in ``by``, ordering ``kind`` by its position in ``kinds``."""

    def with_sort_keys(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        sort_keys = [
            (kind_rank if name == "kind" else span[name]).alias(name) for name in by
        ]
        return F.struct(*sort_keys, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def mask_spans(text: Column, spans: Column, mask: str = "[removed]") -> Column:
    """Replace each span in the text with ``mask``, merging overlapping spans."""

    def apply_mask(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(context.characters, start + 1, end - start), "")

        def build_masked_segment(start: Column, i: Column) -> Column:
            prev_end = _zero_if_null(F.get(context.reached, i - 1))
            return F.when(
                start >= prev_end, F.concat(slice_text(prev_end, start), F.lit(mask))
            )

        suffix = slice_text(F.array_max(context.reached), F.size(context.characters))
        return F.concat(
            F.array_join(F.transform(context.starts, build_masked_segment), ""), suffix
        )

    offsets = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(span.start.alias("start"), span.end.alias("end")),
        )
    )
    context = F.struct(
        F.split(text, "").alias("characters"),
        offsets.start.alias("starts"),
        _prefix_scan(F.greatest, offsets.end).alias("reached"),
    )
    return F.when(F.size(spans) > 0, let(context, apply_mask)).otherwise(text)
