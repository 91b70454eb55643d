"""Entity resolution of active postings into openings: the same role, employer and location, regardless of spelling.

Postings are blocked on city and the first words of the title and employer; one of the three may be missing.
Match weights are learned from the table itself; see ``linkage``. URLs, source ids and raw data are not used
for matching, so shared URLs provide an independent measure of linkage quality.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    xxhash64,
)

from civicroles.functions.expressions import constant
from civicroles.functions.keys import dedup_sort_key
from civicroles.functions.pay import yearly_pay
from civicroles.functions.places import States, state_code
from civicroles.functions.status import is_active
from civicroles.functions.text import fold, null_if_empty, strip_markup, words
from civicroles.operators.frames import create_literal_df
from civicroles.operators.linkage import RecordLinker, AgreementPattern
from civicroles.operators.skew import (
    lowest,
    adaptive_join,
    count_aggregate,
    salted_join,
    with_group_aggregates,
)
from civicroles.session import checkpoint
from civicroles.sources.schemas import POSTING_KEY

MIN_MATCH_PROBABILITY = 0.5
# Feeds truncate descriptions and append footers, so only the leading words are compared.
OPENING_WORDS = 16

# Common abbreviations in titles and employer names.
ABBREVIATIONS = {
    "admin": "administration",
    "assn": "association",
    "assoc": "associate",
    "asst": "assistant",
    "coord": "coordinator",
    "ctr": "center",
    "dept": "department",
    "dir": "director",
    "div": "division",
    "govt": "government",
    "intl": "international",
    "jr": "junior",
    "mgr": "manager",
    "natl": "national",
    "sr": "senior",
    "svc": "service",
    "svcs": "services",
    "univ": "university",
}
# Articles, connectives and legal suffixes, which are used inconsistently in names.
NAME_STOP_WORDS = (
    "the",
    "and",
    "of",
    "inc",
    "incorporated",
    "llc",
    "ltd",
    "corp",
    "corporation",
    "co",
    "company",
)

LINKER = RecordLinker(
    ("title", "employer", "text", "pay", "state"),
    ("employer_lead", "title_lead", "city"),
)

_NAME_FIELDS = {"title", "employer"}
_REFERENCE_NUMBER_PATTERN = r"#\s*\d+|\b\d{5,}\b"


class LinkageResult(NamedTuple):
    """Postings with their assigned openings, and the fitted model weights."""

    postings: DataFrame
    """One row per active ``id``, with source, source id, ``opening_id``, ``opening_size`` and ``kept_id``."""
    weights: DataFrame
    """Agreement rates of matches and non-matches, per ``field`` and missing blocking field (``lacking``)."""


def link_openings(
    jobs: DataFrame, states: States, min_probability: float = MIN_MATCH_PROBABILITY
) -> LinkageResult:
    """Cluster active postings into openings.

    ``opening_id`` is the lowest id in the cluster; ``kept_id`` is its oldest posting from the highest-priority source.
    An unmatched posting, such as one missing two of title, employer and city, forms a singleton cluster.
    No cluster spans two cities. The result is independent of letter case, row order and partitioning.
    """
    active = jobs.filter(is_active())
    records = checkpoint(hash_comparison_fields(active, states))
    weights = LINKER.fit(LINKER.count_patterns(records))
    threshold = math.log(min_probability / (1 - min_probability))
    matches = {
        pattern: score
        for pattern, score in LINKER.log_odds(weights).items()
        if is_match(pattern, score >= threshold)
    }
    grouped = active.select("id", *POSTING_KEY, "created_at").join(
        LINKER.group(records, matches).hint("merge"), "id"
    )
    aggregates = {
        "opening_id": lowest("id"),
        "opening_size": count_aggregate(),
        "kept_id": lowest(dedup_sort_key(), "id"),
    }
    postings = with_group_aggregates(
        checkpoint(grouped), ["group"], aggregates, "id"
    ).drop("group", "created_at")
    weight_rows = (
        {
            "lacking": "".join(set(LINKER.anchors) - LINKER.names(block)),
            "field": field,
            "match_share": block_weights.match_share,
            "matches_agree": m_prob,
            "others_agree": u_prob,
        }
        for block, block_weights in weights.items()
        for field, m_prob, u_prob in zip(
            LINKER.evidence, block_weights.matches_agree, block_weights.others_agree
        )
    )
    schema = "lacking string, field string, match_share double, matches_agree double, others_agree double"
    return LinkageResult(
        checkpoint(postings), create_literal_df(jobs.sparkSession, weight_rows, schema)
    )


def is_match(pattern: AgreementPattern, meets_threshold: bool) -> bool:
    """Decide whether a pattern is a match, applying rule-based overrides to the model's prediction.

    Equal title, employer and location always match. Different titles or employers also require equal text.
    """
    agreeing = LINKER.names(pattern.agreeing)
    differing = LINKER.names(pattern.shared ^ pattern.agreeing)
    if differing & _NAME_FIELDS:
        return meets_threshold and "text" in agreeing
    return (
        meets_threshold
        or agreeing >= {*_NAME_FIELDS, "city"}
        and "state" not in differing
    )


def hash_comparison_fields(jobs: DataFrame, states: States) -> DataFrame:
    """Normalize and hash the linker's fields for each ``id``, leaving missing values null."""
    title_tokens = _tokenize_name(
        regexp_replace("title", _REFERENCE_NUMBER_PATTERN, " ")
    )
    tokenized = jobs.withColumns(
        {"title": title_tokens, "employer": _tokenize_name(col("organization"))}
    )
    max_pay = nullif("salary_max", lit(0))
    normalized = checkpoint(
        tokenized.select(
            "id",
            "employer",
            _hash_or_null(concat_ws(" ", "title")).alias("title"),
            _hash_or_null(get("title", 0)).alias("title_lead"),
            _hash_or_null(get("employer", 0)).alias("employer_lead"),
            _hash_or_null(
                concat_ws(
                    " ",
                    F.slice(
                        _tokenize_unicode(strip_markup("description")), 1, OPENING_WORDS
                    ),
                )
            ).alias("text"),
            _hash_or_null(
                F.round(coalesce(yearly_pay(max_pay, col("salary_basis")), max_pay), -2)
            ).alias("pay"),
            _hash_or_null(state_code("location_state", states)).alias("state"),
            _hash_or_null(fold("location_city")).alias("city"),
        )
    )
    joined = adaptive_join(
        normalized,
        _find_shortest_employer_names(normalized),
        ["title", "employer"],
        "id",
        "left",
    )
    employer = concat_ws(" ", coalesce("shortest", "employer"))
    return joined.withColumn("employer", _hash_or_null(employer)).drop("shortest")


def measure_linkage_quality(jobs: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row with the recall on pairs sharing a URL and the share of non-singleton clusters that are mixed.

    A cluster is mixed if two of its titles, or two of its employers, have non-empty but disjoint sets of words.
    """
    joined = checkpoint(
        postings.join(
            jobs.select(
                "id",
                "application_url",
                array(words("title"), words("organization")).alias("names"),
            ),
            "id",
        )
    )
    pair_count_sql = "sum(count) * (sum(count) - 1) div 2"
    per_url = (
        joined.filter("application_url != ''")
        .groupBy("application_url", "opening_id")
        .count()
        .groupBy("application_url")
        .agg(
            expr(f"{pair_count_sql} as link_pairs"),
            expr("sum(count * (count - 1) div 2) as link_pairs_joined"),
        )
    )
    groups = joined.filter("opening_size > 1 and id = opening_id").select(
        "opening_id", lit(1).alias("groups")
    )
    flagged = groups.join(
        _find_mixed_groups(joined).withColumn("mixed_groups", lit(1)),
        "opening_id",
        "left",
    )
    count_cols = ("link_pairs", "link_pairs_joined", "groups", "mixed_groups")
    totals = per_url.unionByName(flagged, allowMissingColumns=True).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return totals.fillna(0).selectExpr(
        "*",
        "try_divide(link_pairs_joined, link_pairs) as link_recall",
        "try_divide(mixed_groups, groups) as mixed_share",
    )


def _find_mixed_groups(df: DataFrame) -> DataFrame:
    """Return the ids of clusters in which two titles, or two employers, have no word in common.

    Names containing the cluster's most frequent word already overlap, so only the few without it are
    compared with the rest.
    """
    keys = ["opening_id", "pos"]
    names = (
        df.filter("opening_size > 1")
        .select("opening_id", posexplode("names"))
        .filter("size(col) > 0")
        .distinct()
    )
    word_counts = (
        names.select(*keys, explode(array_distinct("col")).alias("word"))
        .groupBy(*keys, "word")
        .count()
    )
    top_words = word_counts.groupBy(keys).agg(
        F.max(struct("count", "word"))["word"].alias("word")
    )
    outliers = salted_join(names, top_words, keys, "col").filter(
        "not array_contains(col, word)"
    )
    pairs = adaptive_join(
        names, outliers.select(*keys, col("col").alias("stray")), keys, "col"
    )
    return (
        pairs.filter("not arrays_overlap(col, stray)").select("opening_id").distinct()
    )


def _find_shortest_employer_names(df: DataFrame) -> DataFrame:
    """Map each employer name to its ``shortest`` token prefix that appears as an employer for the same title.

    This strips branch numbers and similar suffixes without needing a list of them.
    """
    names = (
        df.filter("title is not null and size(employer) > 0")
        .select("title", "employer")
        .distinct()
    )
    prefixes = names.withColumn(
        "shortest",
        expr("explode(transform(employer, (_, n) -> slice(employer, 1, n)))"),
    )
    matched = salted_join(
        prefixes,
        names.withColumnRenamed("employer", "shortest"),
        ["title", "shortest"],
        "employer",
    )
    return matched.groupBy("title", "employer").agg(F.min("shortest").alias("shortest"))


def _tokenize_name(name: Column) -> Column:
    abbreviation_map = constant(ABBREVIATIONS, "map<string,string>")
    tokens = transform(
        _tokenize_unicode(translate(name, ".'’", "")), lambda word: lower(word)
    )
    filtered_tokens = F.filter(tokens, lambda word: ~word.isin(*NAME_STOP_WORDS))
    return transform(
        filtered_tokens,
        lambda word: coalesce(try_element_at(abbreviation_map, word), word),
    )


def _tokenize_unicode(text: Column) -> Column:
    """Split text in any script into uppercase tokens. Unlike lowercasing, this makes 'ß' and 'SS' equal."""
    return regexp_extract_all(upper(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _hash_or_null(value: Column) -> Column:
    return nullif(xxhash64(null_if_empty(value.cast("string"))), xxhash64(lit(None)))
