"""Text helpers for null handling, Unicode trimming, HTML cleanup and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
)

from civicroles.functions.expressions import ColumnOrName

# Characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Listed explicitly because a regex character class that mixes ranges with single characters
# runs ten times slower in the JVM when all cores use it concurrently.
ALPHANUMERIC = string.ascii_lowercase + string.digits

SNIPPET_LENGTH = 120

# Escape the opening brace so values cannot inject placeholders into the email tool's templates.
HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#39;",
    "{": "&#123;",
}


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. Never returns null."""
    return or_empty(text) == ""


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return lower(trim(text))


def build_search_text(*cols: ColumnOrName) -> Column:
    """Join columns with single spaces and lowercase the result, treating nulls as ''."""
    return lower(concat_ws(" ", *map(or_empty, cols)))


def snippet(text: ColumnOrName) -> Column:
    """Truncate text to ``SNIPPET_LENGTH`` characters for display."""
    return substring(text, 1, SNIPPET_LENGTH)


def strip_markup(html: ColumnOrName) -> Column:
    """Strip HTML tags and trim the result. Entities are not decoded and null becomes ''."""
    # The second alternative consumes and restores a trailing unclosed tag, which keeps matching linear-time.
    return trim(regexp_replace(or_empty(html), r"<[^>]++>|(<[^>]*+\z)", "$1"))


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use in HTML element content and quoted attributes."""
    for character, entity in HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def safe_link(url: Column) -> Column:
    """Return the URL, or '' if its scheme can execute scripts. URLs come from untrusted external feeds."""
    has_unsafe_scheme = regexp_replace(url, r"[\x00-\x20]", "").rlike(
        r"(?i)\A(javascript|vbscript|data):"
    )
    return when(has_unsafe_scheme, "").otherwise(url)


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and tokenize it into maximal runs of a-z and 0-9, preserving order."""
    return regexp_extract_all(lower(text), lit(f"[{ALPHANUMERIC}]+"), 0)


def word_ngrams(tokens: Column, n: int) -> Column:
    """Return the n-grams of a token array as space-separated strings."""
    ngram_count = greatest(size(tokens) - (n - 1), lit(0))
    return transform(
        F.slice(tokens, 1, ngram_count),
        lambda _, index: array_join(F.slice(tokens, index + 1, n), " "),
    )
