"""Apply ordered rules to classify or deactivate postings with an unknown employer type.

Every outcome removes a posting from the unclassified set, so applying the rules sequentially is
equivalent to applying the first match. The whole rule set can therefore run as a single projection.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lower,
    posexplode,
    size,
    try_element_at,
    when,
)

from civicroles.functions.expressions import all_of, any_of, constant, first_match
from civicroles.functions.matching import like_any
from civicroles.functions.status import is_unknown
from civicroles.functions.text import is_null_or_empty
from civicroles.operators.deactivation import deactivate, build_audit_column
from civicroles.operators.frames import prevent_filter_pushdown, create_literal_df

RULE_FIELDS = ("title", "organization", "description")
DEACTIVATE = "deactivate"


def apply_rules(jobs: DataFrame, rules: Sequence[Row], step: str = "rule") -> DataFrame:
    """Apply the first matching rule to each active, unclassified posting.

    Adds the matching ``rule_no`` and records ``step`` in ``typed_by`` or ``deactivated_by``.
    """
    rule_no = when(
        is_unknown(), first_match((_matches_rule(rule), rule.rule_no) for rule in rules)
    )
    matched = _with_lowercase_fields(jobs).withColumn("rule_no", rule_no.cast("bigint"))
    return apply_outcomes(
        matched.drop(*map(_lowercase_column_name, RULE_FIELDS)), rules, step
    )


def apply_outcomes(
    jobs: DataFrame, rules: Sequence[Row], step: str = "rule"
) -> DataFrame:
    """Apply outcomes to rows that already have a ``rule_no``, skipping the expensive matching in ``apply_rules``."""
    outcomes = constant(
        {rule.rule_no: rule.outcome for rule in rules}, "map<string,string>"
    )
    outcome = col("_outcome")
    classified = jobs.withColumn(
        "_outcome", try_element_at(outcomes, col("rule_no").cast("string"))
    ).withColumns(
        {
            "typed_by": build_audit_column(
                jobs, "typed_by", outcome != DEACTIVATE, step
            ),
            "organization_type": when(outcome != DEACTIVATE, outcome).otherwise(
                col("organization_type")
            ),
        }
    )
    return deactivate(classified, outcome == DEACTIVATE, step).drop("_outcome")


def count_rule_hits(jobs: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Dry-run the rules on unclassified postings, counting total, first and exclusive matches per rule."""
    matching_rules = array_compact(
        array(*(when(_matches_rule(rule), rule.rule_no) for rule in rules))
    )
    unclassified = _with_lowercase_fields(jobs.filter(is_unknown()))
    hits = prevent_filter_pushdown(
        unclassified.select(matching_rules.cast("array<bigint>").alias("fitting"))
    ).select(
        size("fitting").alias("rules"), posexplode("fitting").alias("place", "rule_no")
    )
    counts = hits.groupBy("rule_no").agg(
        count("*").alias("fitted"),
        count_if(col("place") == 0).alias("decided"),
        count_if(col("rules") == 1).alias("sole"),
    )
    rules_df = create_literal_df(
        jobs.sparkSession,
        map(Row.asDict, rules),
        "rule_no bigint, pass_no int, outcome string",
    )
    return rules_df.join(counts, "rule_no", "left").fillna(0)


def _lowercase_column_name(field: str) -> str:
    return f"_lower_{field}"


def _with_lowercase_fields(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns(
        {
            _lowercase_column_name(field): when(is_unknown(), lower(field))
            for field in RULE_FIELDS
        }
    )


def _matches_rule(rule: Row) -> Column:
    """Build the rule's predicate, cheapest conditions first. True if all are met; otherwise false or null."""
    conditions = []
    if rule.sources:
        conditions.append(col("source").isin(rule.sources))
    if rule.org_names:
        conditions.append(col("organization").isin(rule.org_names))
    if rule.no_location:
        conditions.append(
            is_null_or_empty("location_city")
            & is_null_or_empty("location_state")
            & ~col("is_remote")
        )
    if rule.any_of:
        matches_with_exclusions = [
            _matches_any_pattern([entry])
            & ~like_any(col(_lowercase_column_name(entry.field)), entry.unless)
            for entry in rule.any_of
            if entry.unless
        ]
        conditions.append(
            any_of(
                [
                    _matches_any_pattern(
                        entry for entry in rule.any_of if not entry.unless
                    ),
                    *matches_with_exclusions,
                ]
            )
        )
    if rule.none_of:
        # A null field evaluates to null here, so missing text never causes a posting to be dropped.
        conditions.append(~_matches_any_pattern(rule.none_of))
    return all_of(conditions)


def _matches_any_pattern(entries: Iterable[Row]) -> Column:
    patterns_by_field = {field: [] for field in RULE_FIELDS}
    for entry in entries:
        if entry.field not in RULE_FIELDS:
            raise ValueError(
                f"pattern {entry.pattern!r} is on {entry.field!r}; rules can use {', '.join(RULE_FIELDS)}"
            )
        patterns_by_field[entry.field].append(entry.pattern)
    return any_of(
        like_any(col(_lowercase_column_name(field)), patterns)
        for field, patterns in patterns_by_field.items()
        if patterns
    )
