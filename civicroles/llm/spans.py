"""Finding and replacing stretches of a text with built-in functions, in time close to its length.

Positions count code points from 0, and an ``end`` is the position after the last.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from civicroles.functions.expressions import let


def find_spans(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of the leftmost matches that do not overlap. None may be empty."""

    def with_positions(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            cumulative_aggregate(steps, add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_positions)


def cumulative_aggregate(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """The running sum or maximum of non-negative numbers. Appending to an array would take quadratic time."""

    def doubled(so_far: Column, step: Column) -> Column:
        back = F.pow(2, step).cast("int")
        return transform(
            so_far,
            lambda number, place: combine(number, _get_or_zero(so_far, place - back)),
        )

    def scanned(own: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(own) + 1).cast("int")), own, doubled
        )

    return let(numbers, scanned)


def with_max_previous_end(spans: Column) -> Column:
    """The spans by start, the longer first, each with the furthest end that those before it have ``reached``."""

    def reaching(ordered: Column) -> Column:
        earlier_ends = F.slice(array_prepend(ordered["end"], 0), 1, size(ordered))
        return zip_with(
            ordered,
            cumulative_aggregate(earlier_ends, greatest),
            lambda span, end: span.withField("reached", end),
        )

    keyed = transform(
        spans,
        lambda span: struct(
            span.start, (-span.end).alias("shortness"), span.alias("span")
        ),
    )
    return let(sort_array(keyed)["span"], reaching)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span's ``replacement`` in its place. A span that lies within earlier ones leaves none."""

    def spliced(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        outer = F.filter(
            with_max_previous_end(spans), lambda span: span["end"] > span["reached"]
        )
        pieces = transform(
            outer,
            lambda span: concat(
                between(span["reached"], span["start"]), span["replacement"]
            ),
        )
        return concat(
            array_join(pieces, ""), between(array_max(spans["end"]), size(characters))
        )

    return when(size(spans) > 0, let(split(text, ""), spliced)).otherwise(text)


def _get_or_zero(numbers: Column, place: Column) -> Column:
    return coalesce(get(numbers, place), lit(0))
