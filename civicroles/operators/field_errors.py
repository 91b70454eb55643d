"""Field-level data loss in readable items: values that convert to null, and fields missing from the schema.

Ingestion parses with a declared schema, which hides any extra fields. This module parses JSON payloads
as VARIANT and traverses them against the same schema, in a single projection without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    inline_outer,
    lit,
    map_keys,
    min_by,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from civicroles.functions.dates import parse_feed_date
from civicroles.functions.expressions import first_match, let
from civicroles.functions.payloads import extract_child_names, is_json_object, parse_xml
from civicroles.functions.text import trim
from civicroles.sources.feeds import Feed

# Required to parse items with duplicate keys as VARIANT. The last value is kept, as it is during ingestion.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_ERRORS_SCHEMA = "array<struct<field: string, problem: string, raw_value: string>>"
_DECIMAL_PATTERN = r"\A[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)?\z"

# Maps each value type converted from text to its error code and a predicate that matches invalid input.
_CONVERSION_CHECKS = {
    "date": ("bad_date", lambda text: parse_feed_date(text).isNull()),
    "number": ("bad_amount", lambda text: ~trim(text).rlike(_DECIMAL_PATTERN)),
    "pay": ("bad_amount", lambda text: ~text.rlike("[0-9]")),
}


def with_field_errors(items: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``_errors``, an array of distinct (``field``, ``problem``, ``raw_value``); null for unreadable items.

    A field is identified by its dotted JSON path without array indices, or by its RSS element's local
    name. Children of an undeclared field are not reported. A declared field that is missing, null, empty
    or of a different type is not an error.
    """
    errors = (
        (
            col("source") == feed.name,
            (_rss_errors if feed.is_rss else _json_errors)(feed),
        )
        for feed in feeds
    )
    return items.withColumn("_errors", array_distinct(first_match(errors)))


def list_errors(items: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per item, field and problem, deduplicated across repeated deliveries."""
    errors = with_field_errors(items, feeds).select("*", inline_outer("_errors"))
    # With a plain inline, Spark would compute the errors a second time to drop the items without any.
    return (
        errors.filter("problem is not null")
        .select("item_id", "field", "problem", "source", "run_date", "raw_value")
        .distinct()
    )


def count_errors(errors: DataFrame) -> DataFrame:
    """Count affected items per feed, run, field and problem, with the first item's raw value as an example."""
    return errors.groupBy("source", "run_date", "field", "problem").agg(
        count("*").alias("items"), min_by("raw_value", "item_id").alias("example")
    )


def _json_errors(feed: Feed) -> Column:
    payload = col("payload")

    def find_errors(item: Column) -> Column:
        def extract_string(path: str) -> Column:
            value = try_variant_get(item, f"$.{path}", "variant")
            return when(schema_of_variant(value) == "STRING", value.cast("string"))

        conversion_errors = (
            _conversion_errors(path, value_type, extract_string(path))
            for path, value_type in feed.converted.items()
        )
        return when(
            item.isNotNull(),
            _concat_errors(
                [
                    *conversion_errors,
                    *_undeclared_field_errors(
                        item, StructType.fromDDL(feed.schema), "", feed
                    ),
                ]
            ),
        )

    return let(when(is_json_object(payload), try_parse_json(payload)), find_errors)


def _undeclared_field_errors(
    value: Column, declared_type: DataType, path: str, feed: Feed
) -> Iterator[Column]:
    """Recursively yield undeclared-field errors for a VARIANT declared as a struct or an array of structs."""
    if isinstance(declared_type, ArrayType) and isinstance(
        declared_type.elementType, StructType
    ):
        yield flatten(
            transform(
                value.try_cast("array<variant>"),
                lambda element: _concat_errors(
                    _undeclared_field_errors(
                        element, declared_type.elementType, path, feed
                    )
                ),
            )
        )
    if isinstance(declared_type, StructType):
        yield _undeclared_name_errors(
            map_keys(value.try_cast("map<string, variant>")), declared_type.names, path
        )
        for field in declared_type:
            field_type = (
                DataType.fromDDL(feed.shapes[field.name])
                if field.name in feed.shapes
                else field.dataType
            )
            child = try_variant_get(value, f"$.{field.name}", "variant")
            yield from _undeclared_field_errors(
                child, field_type, f"{path}{field.name}.", feed
            )


def _rss_errors(feed: Feed) -> Column:
    declared_names = [
        name.rpartition(":")[2]
        for name in StructType.fromDDL(feed.schema).names
        if name[0] != "_"
    ]

    def find_errors(item: Column) -> Column:
        names = transform(
            extract_child_names(col("payload")),
            lambda name: substring_index(name, ":", -1),
        )
        conversion_errors = (
            _conversion_errors(element, value_type, get(item[element], 0))
            for element, value_type in feed.converted.items()
        )
        return when(
            item.isNotNull(),
            _concat_errors(
                [*conversion_errors, _undeclared_name_errors(names, declared_names, "")]
            ),
        )

    return let(parse_xml(col("payload"), "item", feed.schema), find_errors)


def _conversion_errors(path: str, value_type: str, value: Column) -> Column:
    problem, is_invalid = _CONVERSION_CHECKS[value_type]
    field = lit(path.replace("[0]", ""))
    return let(
        value,
        lambda text: when(
            (text != "") & is_invalid(text), array(_error_struct(field, problem, text))
        ),
    )


def _undeclared_name_errors(
    names: Column, declared_names: list[str], path: str
) -> Column:
    undeclared_names = array_except(names, lit(declared_names))
    return transform(
        undeclared_names,
        lambda name: _error_struct(concat(lit(path), name), "undeclared", lit(None)),
    )


def _error_struct(field: Column, problem: str, raw_value: Column) -> Column:
    return struct(
        field.alias("field"),
        lit(problem).alias("problem"),
        raw_value.cast("string").alias("raw_value"),
    )


def _concat_errors(error_arrays: Iterable[Column]) -> Column:
    return concat(
        *(coalesce(errors, array().cast(_ERRORS_SCHEMA)) for errors in error_arrays)
    )
