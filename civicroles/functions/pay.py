"""Salary parsing, annualization and formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    concat,
    format_number,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    translate,
    try_element_at,
    when,
)

from civicroles.functions.expressions import constant, first_match

# Salary text keywords mapped to pay periods, in order of precedence.
PAY_PERIODS = {"hour": "hourly", "month": "monthly"}
PAY_PERIODS_WITH_WEEKS = {**PAY_PERIODS, "week": "weekly"}

# Pay periods per year, by salary basis.
PERIODS_PER_YEAR = {
    "annual": 1,
    "Per Year": 1,
    "monthly": 12,
    "weekly": 52,
    "hourly": 2080,
    "Per Hour": 2080,
}


def finite_or_null(amount: Column) -> Column:
    """Replace infinite and NaN amounts with null."""
    return when(F.abs(amount) < float("inf"), amount)


def extract_pay_amounts(text: Column) -> Column:
    """Extract the numbers from salary text. Signs and suffixes are ignored, so '$55k' yields 55."""
    matches = regexp_extract_all(text, lit(r"[0123456789,]+\.?[0-9]*"), 0)
    return array_compact(
        transform(matches, lambda number: translate(number, ",", "").try_cast("double"))
    )


def parse_pay_range(
    text: Column, amounts: Column, periods: Mapping[str, str] = PAY_PERIODS
) -> dict[str, Column]:
    """Derive the salary columns from text and its ``extract_pay_amounts`` result; all null if it has no amounts."""
    period = first_match(
        ((lower(text).contains(keyword), name) for keyword, name in periods.items()),
        "annual",
    )
    return {
        "salary_min": array_min(amounts),
        "salary_max": array_max(amounts),
        "salary_basis": when(size(amounts) > 0, period),
    }


def yearly_pay(amount: Column, basis: Column) -> Column:
    """Convert an amount to annual pay. Return null for an unknown basis."""
    return amount * try_element_at(constant(PERIODS_PER_YEAR, "map<string,int>"), basis)


def format_pay_range(min_pay: Column, max_pay: Column) -> Column:
    """Format a pay range, e.g. '$52,000 - $61,500'. Return '' if either bound is null or zero."""
    min_text, max_text = (
        format_number(amount - amount % 1, 0) for amount in (min_pay, max_pay)
    )
    formatted = concat(lit("$"), min_text, lit(" - $"), max_text)
    return when((min_pay != 0) & (max_pay != 0), formatted).otherwise("")
