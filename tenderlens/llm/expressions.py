"""Column expressions for text processing. All run in subquadratic time in the text length."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: exactly the whitespace characters used by Java's \s and Python's bytes.split().
WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    """Split the text into whitespace-delimited tokens."""
    return find_matches(text, r"\S+")


def remove_chars(text: Column, characters: str) -> Column:
    """Remove ``characters`` from the text. ``replace`` works on bytes, avoiding the decoding a regex would need."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)), characters, text
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan with ``combine`` in log2(n) passes, doubling the offset on each pass."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= offset, combine(acc[i - offset], value)
            ).otherwise(value),
        )

    passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(
        F.transform(passes, lambda power: F.pow(F.lit(2), power).cast("int")),
        values,
        scan_step,
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the results of :func:`find_matches` as ``(start, end, value)`` structs.

    Offsets are zero-based and measured in code points. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_offsets = let(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            running,
        )
        spans = F.zip_with(
            end_offsets,
            matches,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_matches(text, pattern), build_spans)
