"""Column expressions for text spans: structs with `start` and exclusive `end` code point offsets, plus other fields."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES_TYPE = "array<struct<start:int,end:int,kind:string,value:string>>"

# A fixed-width encoding allows constant-time character access, whereas UTF-8 must be scanned from the start.
FIXED_WIDTH_ENCODING = "UTF-32"
CHARACTER_BYTES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_step
        ),
    )


def find_match_spans(
    text: Column, pattern: str, kind: str, should_scan: Column | None = None
) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex `pattern`, which must not match an empty string.

    Null text has no matches. If `should_scan` is given, rows where it is false or null are skipped.
    """

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(end - F.length(value), end, F.lit(kind), value),
        )

    spans = let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans).cast(
        MATCHES_TYPE
    )
    has_match = (
        text.rlike(pattern)
        if should_scan is None
        else F.coalesce(should_scan, F.lit(False)) & text.rlike(pattern)
    )
    return F.when(has_match, spans).otherwise(F.array().cast(MATCHES_TYPE))


def fixed_width_substring(encoded_text: Column, start: Column, end: Column) -> Column:
    """Return the characters in [`start`, `end`) of a text encoded with `FIXED_WIDTH_ENCODING`."""
    byte_slice = F.substring(
        encoded_text, start * CHARACTER_BYTES + 1, (end - start) * CHARACTER_BYTES
    )
    # The decoder strips one leading byte-order mark, so prepend one to preserve any BOM in the text itself.
    return F.decode(
        F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), FIXED_WIDTH_ENCODING
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Remove `spans` from `text` and insert `replacement(span)` at the start of each. Spans may overlap."""

    def rebuild_text(
        encoded_text: Column, sorted_spans: Column, ends: Column
    ) -> Column:
        # With starts and ends sorted independently, no span covers the text between an end and the next start.
        def concat_gap_and_replacement(span: Column, index: Column) -> Column:
            return F.concat(
                fixed_width_substring(encoded_text, ends[index], span["start"]),
                replacement(span),
            )

        suffix = fixed_width_substring(
            encoded_text, F.element_at(ends, -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, concat_gap_and_replacement), ""),
            suffix,
        )

    ends = F.array_prepend(
        F.sort_array(F.transform(spans, lambda span: span["end"])), 0
    )
    inputs = F.struct(
        F.encode(text, FIXED_WIDTH_ENCODING).alias("text"),
        F.sort_array(spans).alias("spans"),
        ends.alias("ends"),
    )
    replaced = let(
        inputs, lambda bound: rebuild_text(bound["text"], bound["spans"], bound["ends"])
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
