"""Location parsing, state normalization and foreign location detection."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    concat_ws,
    get,
    lower,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from civicroles.functions.expressions import ColumnOrName, constant
from civicroles.functions.matching import contains_any
from civicroles.functions.text import (
    fold,
    is_null_or_empty,
    null_if_empty,
    or_empty,
    trim,
)

States = Mapping[str, str]
"""Mapping of two-letter state codes to state names."""

# Uppercase country names that are treated as domestic.
DOMESTIC_COUNTRIES = ("US", "USA", "UNITED STATES", "UNITED STATES OF AMERICA")

# Cities that mark a posting without a state as foreign.
FOREIGN_CITIES = (
    "london",
    "manchester",
    "birmingham",
    "edinburgh",
    "glasgow",
    "toronto",
    "vancouver",
    "montreal",
    "ottawa",
    "calgary",
    "sydney",
    "melbourne",
    "brisbane",
    "berlin",
    "paris",
    "amsterdam",
    "dublin",
)


def state_code(text: ColumnOrName, states: States) -> Column:
    """Resolve a state name or code to its code, ignoring case and surrounding whitespace; null if unknown."""
    code_by_alias = {
        alias.lower(): code for code, name in states.items() for alias in (code, name)
    }
    return try_element_at(constant(code_by_alias, "map<string,string>"), fold(text))


def state_spellings(text: ColumnOrName, states: States) -> Column:
    """Resolve a state to ``[code, name]``, ignoring case and surrounding whitespace; null if unknown."""
    state_by_alias = {
        alias.lower(): code_and_name
        for code_and_name in states.items()
        for alias in code_and_name
    }
    return try_element_at(
        constant(state_by_alias, "map<string,array<string>>"), fold(text)
    )


def exact_state_code(text: ColumnOrName, states: States) -> Column:
    """Resolve a state name or code to its code by exact match; null if unknown."""
    code_by_alias = {
        alias: code for code, name in states.items() for alias in (code, name)
    }
    return try_element_at(constant(code_by_alias, "map<string,string>"), text)


def find_state_code_after_first(parts: Column, states: States) -> Column:
    """Return the code of the first state found in ``parts[1:]``, or null if there is none."""
    codes = transform(
        F.slice(parts, 2, size(parts)), lambda part: state_code(part, states)
    )
    return get(array_compact(codes), 0)


def place_city(location: ColumnOrName) -> Column:
    """Return the trimmed first part of a comma-separated location, or '' if the location is missing."""
    return trim(substring_index(or_empty(location), ",", 1))


def extract_state(location: ColumnOrName, states: States) -> Column:
    """Extract the state code by matching whole comma-separated parts after the city; null if none match."""
    return find_state_code_after_first(split(location, ","), states)


def foreign_reason(
    country: ColumnOrName, state: ColumnOrName, city: ColumnOrName
) -> Column:
    """Return the field that marks a posting as foreign ('country' or 'city'), or null if it is domestic."""
    return when(
        ~upper(null_if_empty(country)).isin(*DOMESTIC_COUNTRIES), "country"
    ).when(is_null_or_empty(state) & contains_any(lower(city), FOREIGN_CITIES), "city")


def format_location(city: Column, state: Column, states: States) -> Column:
    """Format a city and state, e.g. 'Varwick, IL', omitting null or empty parts."""
    is_code = array_contains(constant(list(states), "array<string>"), upper(state))
    return concat_ws(
        ", ",
        null_if_empty(city),
        when(is_code, upper(state)).otherwise(null_if_empty(state)),
    )
