"""Column expressions for text spans, using only built-in functions.

A span is a struct of zero-based code point offsets ``start`` and ``end`` (exclusive). All
operations avoid O(text length * number of spans) running time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# A fixed-width encoding gives a code point's byte offset without scanning the text.
_FIXED_WIDTH, _BYTES_PER_POINT = "UTF-32", 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in chunks of size sqrt(n).
    """

    def prefix_sums(values: Column, base: Column) -> Column:
        return aggregate(
            values,
            array(base),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_size = ceil(sqrt(size(values))).cast("int")
        starts = sequence(lit(1), size(values), chunk_size)
        return transform(starts, lambda start: F.slice(values, start, chunk_size))

    def accumulate_chunks(chunks: Column) -> Column:
        leading_chunks = F.slice(chunks, 1, size(chunks) - 1)
        totals = transform(
            leading_chunks, lambda c: aggregate(c, lit(0), lambda a, b: a + b)
        )
        return flatten(
            zip_with(
                chunks,
                prefix_sums(totals, lit(0)),
                lambda chunk, base: F.slice(prefix_sums(chunk, base), 2, size(chunk)),
            )
        )

    return let(let(numbers, split_into_chunks), accumulate_chunks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost, non-overlapping match.

    ``pattern`` must not produce empty matches.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = cumulative_sums(
            zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted separately, a start beyond the previous end marks a gap.
        new_starts = F.filter(
            starts, lambda x, i: coalesce(x > get(ends, i - 1), lit(True))
        )
        new_ends = F.filter(
            ends, lambda x, i: coalesce(x < get(starts, i + 1), lit(True))
        )
        return zip_with(new_starts, new_ends, _span)

    sorted_bounds = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))


def span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        start = span["start"]
        length = span["end"] - span["start"]
        span_bytes = substring(
            encoded, start * _BYTES_PER_POINT + 1, length * _BYTES_PER_POINT
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), _FIXED_WIDTH)

    return let(
        encode(text, _FIXED_WIDTH),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``. Expects spans as returned by ``merge_spans``."""

    def find_gaps(sorted_spans: Column) -> Column:
        starts = array_prepend(sorted_spans["end"], 0)
        return zip_with(
            starts, array_append(sorted_spans["start"], F.length(text)), _span
        )

    return array_join(span_texts(text, let(spans, find_gaps)), replacement)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
