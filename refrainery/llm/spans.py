"""Column expressions for text spans, evaluated in the JVM. Offsets are zero-based code points, end-exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prepended before decoding so that a leading U+FEFF in the text is not stripped as a BOM.
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark otherwise re-evaluates it per use in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(bound_values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(bound_values) + 1).cast("int")),
            bound_values,
            scan_step,
        )

    return bind(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches as (start, end, value). ``pattern`` must not produce empty matches."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.zip_with(
            ends,
            matches,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset preceding each of ``spans`` (sorted by start), followed by the overall maximum."""
    return prefix_scan(
        F.array_prepend(F.transform(spans, lambda span: span["end"]), 0), F.greatest
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` (sorted by start) in ``text``. Overlapping spans use the first span's replacement.

    The text is sliced in a fixed-width encoding to avoid a cost of O(text length * number of spans).
    """

    def rebuild(encoded: Column, spans: Column, preceding_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, preceding_end: Column) -> Column:
            replaced = F.concat(
                decode_slice(preceding_end, span["start"]), replacement(span)
            )
            suffix = decode_slice(preceding_end, F.shiftright(F.length(encoded), 2))
            return F.when(span.isNull(), suffix).when(
                span["start"] >= preceding_end, replaced
            )

        return F.array_join(F.zip_with(spans, preceding_ends, build_segment), "")

    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    rebuilt = bind(
        encoded,
        lambda encoded: bind(
            spans, lambda spans: rebuild(encoded, spans, max_preceding_ends(spans))
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
