"""Strict JSON and XML parsing.

Spark's parsers stop after the first value and ignore trailing content. Wrapping the payload
in an outer document that ends with a required sentinel forces them to validate the entire input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    concat_ws,
    expr,
    from_json,
    from_xml,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from civicroles.functions.expressions import let

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_damaged",
}

# Spark stores text outside child elements in _VALUE and undeclared elements in xs_any, and
# populates _damaged (the corrupt record column) on a parse error.
_XML_VALIDATION_FIELDS = (
    "_end_of_text string, _VALUE array<string>, xs_any array<string>, _damaged string"
)

_XML_DECLARATION = (
    r"""<\?xml\s+version\s*=\s*(["'])1\.\d+\1"""
    r"""(?:\s+encoding\s*=\s*(["'])[\w.-]+\2)?(?:\s+standalone\s*=\s*(["'])(?:yes|no)\3)?\s*\?>"""
)
_XML_PROLOG = rf"\A\ufeff?(?:{_XML_DECLARATION})?(?:\s*+<!DOCTYPE\s[^<>\[]++>)?"

_XML_NON_ELEMENT_MARKUP = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_XML_ATTRIBUTES = r"""(?:\s++[^\s=/>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+"""
_XML_ELEMENT = rf"<([^\s/>]++){_XML_ATTRIBUTES}(?:/>|>(?:[^<]++|{_XML_NON_ELEMENT_MARKUP}|<(?!/\2\s*+>))*+</\2\s*+>)"

START_TAG_PATTERN = rf"\A<[^\s/>]++{_XML_ATTRIBUTES}/?>"
# Applied to an element's XML, group 1 captures each child and group 2 its name. Other matches leave both empty.
CHILD_ELEMENT_PATTERN = (
    rf"(?s){START_TAG_PATTERN}|{_XML_NON_ELEMENT_MARKUP}|({_XML_ELEMENT})"
)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null."""
    wrapped = concat(lit("["), text, lit(',{"_end_of_text":true}]'))
    values = from_json(wrapped, "array<struct<_end_of_text boolean>>", JSON_OPTIONS)
    # Only an object parses to a struct with null fields; JSON null and other values do not.
    expected = (
        "array(named_struct('_end_of_text', null), named_struct('_end_of_text', true))"
    )
    return values.eqNullSafe(expr(expected))


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value of any type. Never returns null."""
    values = from_json(
        concat(lit("["), text, lit(',"_end_of_text"]')), "array<string>", JSON_OPTIONS
    )
    return F.slice(values, 2, 2).eqNullSafe(array(lit("_end_of_text")))


def parse_json(text: Column, schema: str) -> Column:
    """Parse a JSON object with the given schema. Fields with mismatched types become null."""
    return from_json(text, schema, JSON_OPTIONS)


def nested_type(path: str, data_type: str) -> str:
    """Build the DDL for a nested struct with a ``data_type`` field at the given dotted path."""
    for field_name in reversed(path.split(".")):
        data_type = f"struct<{field_name}: {data_type}>"
    return data_type


def parse_xml(text: Column, root_tag: str, schema: str) -> Column:
    """Parse XML with the given schema. Return null unless it is exactly one well-formed ``root_tag`` element."""
    body = regexp_replace(text, _XML_PROLOG, "")
    wrapped = concat(lit("<_outer>"), body, lit("<_end_of_text/></_outer>"))

    def extract_valid_root(parsed: Column) -> Column:
        has_extra_content = (
            concat_ws("", parsed["_VALUE"]).rlike(r"\S") | parsed["xs_any"].isNotNull()
        )
        is_fully_parsed = (
            parsed["_end_of_text"].isNotNull() & parsed["_damaged"].isNull()
        )
        return when(
            is_fully_parsed & ~has_extra_content & (size(parsed[root_tag]) == 1),
            parsed[root_tag][0],
        )

    return let(
        from_xml(
            wrapped,
            f"{root_tag} array<struct<{schema}>>, {_XML_VALIDATION_FIELDS}",
            XML_OPTIONS,
        ),
        extract_valid_root,
    )


def extract_child_names(text: Column) -> Column:
    """Extract the root's child element names from well-formed XML, preserving case (Spark's parser ignores it)."""
    root_xml = regexp_replace(
        text, rf"(?s){_XML_PROLOG}(?:\s++|{_XML_NON_ELEMENT_MARKUP})*+", ""
    )
    return array_remove(regexp_extract_all(root_xml, lit(CHILD_ELEMENT_PATTERN), 2), "")


def normalize_namespace_prefix(text: Column, namespace: str, element: str) -> Column:
    """Rename a namespaced XML element to ``_<element>``, regardless of its original prefix."""
    prefix = regexp_extract(
        text, rf"""xmlns:([\w.-]+)\s*=\s*["']{re.escape(namespace)}["']""", 1
    )
    tag_pattern = concat(lit(r"(</?)\Q"), prefix, lit(rf"\E:{element}(?=[\s/>])"))
    return regexp_replace(text, tag_pattern, f"$1_{element}")
