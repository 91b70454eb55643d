"""Single-pass, multi-term text matching that runs entirely in the JVM.

A term list is compiled into one trie-based regex, with a lookahead that rejects most
positions early. On posting descriptions this is twice as fast as one ``contains`` per
term and six times as fast as a plain alternation.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    try_element_at,
)

from civicroles.functions.expressions import any_of, constant, first_match

LOOK_AHEAD = 6


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any term as a literal substring, ignoring word boundaries."""
    terms = sorted(set(terms))
    if len(terms) > 1:
        return text.rlike(_build_terms_pattern(terms))
    return text.contains(terms[0]) if terms else lit(False)


def first_matching_label(
    text: Column, terms_by_label: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label, in mapping order, with a term that occurs in the text."""
    return first_match(
        ((contains_any(text, terms), label) for label, terms in terms_by_label.items()),
        default,
    )


def find_terms(text: Column, terms: Iterable[str]) -> Column:
    """Return the distinct terms found in the text, including overlapping and nested matches."""
    term_set = set(terms)
    # The regex captures only the longest term at each position, so add the terms that are prefixes of it.
    prefixes_by_term = {
        term: [term[:end] for end in range(1, len(term)) if term[:end] in term_set]
        for term in sorted(term_set)
    }
    prefix_map = constant(
        {term: prefixes for term, prefixes in prefixes_by_term.items() if prefixes},
        "map<string,array<string>>",
    )
    longest_matches = array_distinct(
        regexp_extract_all(text, lit(_build_terms_pattern(sorted(term_set - {""}))), 1)
    )
    matches = flatten(
        transform(
            longest_matches,
            lambda term: array_append(
                coalesce(try_element_at(prefix_map, term), array()), term
            ),
        )
    )
    return array_distinct(array_append(matches, "") if "" in term_set else matches)


def like_any(lower_text: Column, patterns: Iterable[str]) -> Column:
    """Check whether lowercased text fully matches any LIKE pattern. ``%`` is the only special character."""
    substrings, conditions = [], []
    for pattern in map(str.lower, patterns):
        literals = [literal for literal in pattern.split("%") if literal]
        if len(literals) == 1 and pattern[0] == pattern[-1] == "%":
            substrings.append(literals[0])
            continue
        condition = lower_text.like(re.sub(r"[\\_]", r"\\\g<0>", pattern))
        # An inner wildcard causes backtracking, so prefilter with a cheap substring check.
        conditions.append(
            lower_text.contains(max(literals, key=len)) & condition
            if len(literals) > 1
            else condition
        )
    return any_of([contains_any(lower_text, substrings), *conditions])


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check for a regex match, where ``.`` matches line breaks and ``$`` matches only the end of the input."""
    flat_alternation = re.fullmatch(r"\((?!\?)([^()\[\\]*)\)", pattern)
    branches = flat_alternation[1].split("|") if flat_alternation else [pattern]
    literals = [branch for branch in branches if re.fullmatch(r"[\w -]*", branch)]
    remaining_regex = "|".join(branch for branch in branches if branch not in literals)
    has_literal = contains_any(text, literals)
    return (
        has_literal | text.rlike("(?s)" + re.sub(r"(?<!\\)\$", r"\\z", remaining_regex))
        if remaining_regex
        else has_literal
    )


def _build_terms_pattern(terms: Sequence[str]) -> str:
    """Build a zero-width regex from sorted, distinct terms. Group 1 captures the longest term at each position."""
    if not terms:
        return "(?!)()"
    depth = min(LOOK_AHEAD, *map(len, terms))
    char_classes = (
        "".join(sorted({term[index] for term in terms})) for index in range(depth)
    )
    look_ahead = "".join(f"[{re.escape(chars)}]" for chars in char_classes)
    return f"(?={look_ahead})(?=({_build_trie_pattern(terms)}))"


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a regex alternation from sorted, distinct terms, factoring out common prefixes."""
    prefix = commonprefix(terms)
    if len(terms) == 1:
        return re.escape(prefix)
    suffixes = (term[len(prefix) :] for term in terms if term != prefix)
    branches = (
        _build_trie_pattern(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    )
    return (
        f"{re.escape(prefix)}(?:{'|'.join(branches)}){'?' if prefix in terms else ''}"
    )
