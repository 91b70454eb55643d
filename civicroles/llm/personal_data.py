"""Removing personal data, and the words that would give it away (Sánchez and Batet, "C-sanitized", 2016).

Fixed rules find the protected entities: e-mail and IP addresses, card and phone numbers. An entity that
``n`` of ``N`` documents hold carries log(N / n) of information, and a term discloses as much of that as
their pointwise mutual information in the corpus. Where a text loses an entity, each of its terms that
discloses too large a share is generalised, or removed if the generalisation discloses too much as well.

Only built-in functions are used, so executors run no Python.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    forall,
    inline,
    isnotnull,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from civicroles.functions.expressions import let
from civicroles.llm.corpus import select_texts
from civicroles.llm.spans import find_spans, replace_spans, with_max_previous_end
from civicroles.operators.frames import prevent_filter_pushdown
from civicroles.operators.skew import adaptive_join
from civicroles.session import checkpoint

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
UNMASKED_LETTERS = 2

_WORD_PATTERN = r"[\p{L}\p{M}]++"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


class Rule(NamedTuple):
    """A match of ``pattern`` counts if it ``is_valid``. Only texts that match the cheap ``sign`` are searched."""

    pattern: str
    sign: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]
    """What all spellings of one entity have in common."""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return when(doubled > 9, doubled - 9).otherwise(doubled)

    def passes_luhn(digits: Column) -> Column:
        total = aggregate(transform(split(reverse(digits), ""), weighted), lit(0), add)
        return when(length(digits).between(13, 19), total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


# Look-behinds and possessive repeats change no match. They keep a long run of letters or digits from
# taking quadratic time or overflowing the stack.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
        lower,
    ),
    "ip": Rule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ip_address,
        lambda value: value,
    ),
    "card": Rule(
        r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    "phone": Rule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
}
_PREFILTER_PATTERN = "[0-9@]"


def first_letters(term: Column) -> Column:
    """The generalisation of a term to all that begin like it, as 'ab*'; null if that would hide too little."""
    return when(
        length(term) >= 2 * UNMASKED_LETTERS,
        concat(left(term, lit(UNMASKED_LETTERS)), lit("*")),
    )


@dataclass(frozen=True)
class Policy:
    """When a term counts as revealing, and what may stand in for it."""

    max_disclosure: float = 0.9
    """The share of an entity's information, between 0 and 1, from which a term reveals it."""
    min_texts: int = 3
    """In how many different texts the two must meet. Any rare word seems to reveal all of its one text."""
    generalise: Callable[[Column], Column] = first_letters
    """The broader term for a lower-case term, or null; a lookup in a taxonomy, for instance."""


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Per row: ``doc_id``, its ``spans`` (``kind``, ``start``, ``end``, ``replacement``) and the ``text`` without them.

    Spans are ordered by kind, those of ``RULES`` before ``TERM``, and then by start. Those of different
    kinds may overlap, but a term that lies within an entity has none. A text without an entity is
    left as it is. Null texts count as empty and long ones are searched whole. Every row is counted and
    answered, repeated or not, whatever its id and other columns; no rows give no rows.
    """
    marked = _with_entities(docs)
    exposed = marked.filter(size("entities") > 0).withColumn("digest", _text_digest())
    texts = _deduplicate_texts(marked)
    term_spans = _find_term_spans(
        texts, _find_revealing_terms(docs, texts, policy), policy
    )
    with_terms = adaptive_join(exposed, term_spans, ["digest"], "doc_id", "left").drop(
        "digest"
    )
    rows = with_terms.unionByName(
        marked.filter(size("entities") == 0), allowMissingColumns=True
    )
    spans = concat(
        _entities_to_spans("entities"), coalesce("terms", array().cast(_SPANS_TYPE))
    )
    return rows.select("doc_id", "text", spans.alias("spans")).select(
        "doc_id", "spans", replace_spans(col("text"), col("spans")).alias("text")
    )


def compute_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Each revealing ``term`` with its highest ``disclosure`` and the number of different ``texts`` that lose it."""
    uses = _find_revealing_terms(docs, _deduplicate_texts(_with_entities(docs)), policy)
    return uses.groupBy("term").agg(
        F.max("disclosure").alias("disclosure"), count("*").alias("texts")
    )


def _with_entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and its ``entities``: the spans of the rules, each with its ``identity``."""
    text = col("text")

    def found_by(kind: str, rule: Rule) -> Column:
        def described(match: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(f"[{kind.upper()}]").alias("replacement"),
                concat(lit(f"{kind}:"), rule.identity(match["value"])).alias(
                    "identity"
                ),
            )

        valid = F.filter(
            find_spans(text, rule.pattern), lambda match: rule.is_valid(match["value"])
        )
        return when(text.rlike(rule.sign), transform(valid, described)).otherwise(
            array()
        )

    found = when(
        text.rlike(_PREFILTER_PATTERN),
        concat(*(found_by(*item) for item in RULES.items())),
    ).otherwise(array())
    return prevent_filter_pushdown(select_texts(docs).withColumn("entities", found))


def _deduplicate_texts(marked: DataFrame) -> DataFrame:
    """Each text with an entity once: its ``digest``, its number of ``copies``, its ``text`` and ``entities``."""
    return checkpoint(
        marked.filter(size("entities") > 0)
        .groupBy(_text_digest().alias("digest"))
        .agg(
            count("*").alias("copies"),
            first("text").alias("text"),
            first("entities").alias("entities"),
        )
    )


def _find_entity_mentions(texts: DataFrame, min_texts: int) -> DataFrame:
    """For the entities of enough texts: each text's ``digest``, the ``entity`` and its ``entity_docs``.

    Entities that occur in just the same texts are revealed by the same terms. One stands for them all,
    which spares a much-quoted list of addresses from being paired with every word around it.
    """
    mentions = texts.select(
        "digest", "copies", explode(array_distinct("entities.identity")).alias("entity")
    )
    set_of_texts = bit_xor(xxhash64("digest"))
    standing = (
        mentions.groupBy("entity")
        .agg(
            count("*").alias("texts"),
            F.sum("copies").alias("entity_docs"),
            set_of_texts.alias("set"),
        )
        .filter(col("texts") >= min_texts)
        .groupBy("set", "texts", "entity_docs")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "entity_docs")
    )
    return checkpoint(
        adaptive_join(mentions.drop("copies"), standing, ["entity"], "digest")
    )


def _find_revealing_terms(
    docs: DataFrame, texts: DataFrame, policy: Policy
) -> DataFrame:
    """Each ``term`` that reveals an entity of the text with that ``digest``, and its highest ``disclosure`` there."""
    if not 0 < policy.max_disclosure <= 1:
        raise ValueError("max_disclosure must lie in (0, 1]")
    corpus = max(docs.count(), 1)
    term = explode(_extract_terms(col("text"), policy)).alias("term")
    mentions = _find_entity_mentions(texts, policy.min_texts)
    uses = adaptive_join(
        texts, mentions.select("digest").distinct(), ["digest"]
    ).select("digest", "copies", term)

    # Even to reveal the rarest entity, a term must stand beside one in this share of its documents.
    least_share = (policy.min_texts / corpus) ** (1 - policy.max_disclosure) * (
        1 - 1e-9
    )
    tallies = uses.select(
        "term", lit(1).alias("texts"), "copies", lit(0).alias("docs")
    ).union(select_texts(docs).select(term).select("term", lit(0), lit(0), lit(1)))
    suspects = (
        tallies.groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum("copies").alias("beside"),
            F.sum("docs").alias("term_docs"),
        )
        .filter(
            (col("texts") >= policy.min_texts)
            & (col("beside") >= least_share * col("term_docs"))
        )
        .select("term", "term_docs")
    )
    meetings = checkpoint(adaptive_join(uses, suspects, ["term"], "digest")).join(
        mentions.hint("merge"), "digest"
    )

    information = log(corpus / col("entity_docs"))
    still_unknown = log(col("term_docs") / F.sum("copies"))
    revealing = (
        meetings.groupBy("term", "entity", "term_docs", "entity_docs")
        .agg(
            count("*").alias("texts"),
            (1 - try_divide(still_unknown, information)).alias("disclosure"),
        )
        .filter(
            (col("texts") >= policy.min_texts)
            & (col("disclosure") >= policy.max_disclosure)
        )
        .select("term", "entity", "disclosure")
    )
    judged = adaptive_join(
        meetings.select("digest", "term", "entity"),
        revealing,
        ["term", "entity"],
        "digest",
    )
    return checkpoint(
        judged.groupBy("digest", "term").agg(F.max("disclosure").alias("disclosure"))
    )


def _find_term_spans(texts: DataFrame, uses: DataFrame, policy: Policy) -> DataFrame:
    """Per ``digest``, the spans of its revealing ``terms`` that do not lie within an entity."""
    concerned = adaptive_join(texts, uses.select("digest").distinct(), ["digest"])
    words = concerned.select(
        "digest", inline(find_spans(col("text"), _WORD_PATTERN))
    ).withColumn("term", lower("value"))
    hidden = adaptive_join(words, uses.drop("disclosure"), ["digest", "term"])
    judged = adaptive_join(
        hidden.withColumn("term", policy.generalise(col("term"))),
        uses,
        ["digest", "term"],
        how="left",
    )
    replacement = coalesce(
        when(col("disclosure").isNull(), col("term")), lit(REDACTION_PLACEHOLDER)
    ).alias("replacement")
    terms = judged.select(
        "digest",
        struct(lit(TERM_KIND).alias("kind"), "start", "end", replacement).alias("span"),
    )
    spans = terms.union(
        concerned.select("digest", explode(_entities_to_spans("entities")))
    )
    outside = F.filter(
        with_max_previous_end(col("spans")),
        lambda span: (span.kind == TERM_KIND) & (span.end > span.reached),
    )
    return (
        spans.groupBy("digest")
        .agg(collect_list("span").alias("spans"))
        .select(
            "digest",
            transform(outside, lambda span: span.dropFields("reached")).alias("terms"),
        )
    )


def _extract_terms(text: Column, policy: Policy) -> Column:
    """A text's distinct lower-case words and their generalisations."""
    words = transform(
        array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0)),
        lambda word: lower(word),
    )

    def with_broader(own: Column) -> Column:
        return array_union(
            own, array_compact(transform(own, lambda word: policy.generalise(word)))
        )

    return let(words, with_broader)


def _entities_to_spans(entities: str) -> Column:
    return transform(entities, lambda entity: entity.dropFields("identity"))


def _text_digest() -> Column:
    return unhex(sha2("text", 256))
