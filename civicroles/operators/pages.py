"""Parse raw provider responses into one row per item."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    format_string,
    lit,
    overlay,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rlike,
    size,
    transform,
    when,
)

from civicroles.functions.expressions import first_match
from civicroles.functions.payloads import (
    CHILD_ELEMENT_PATTERN,
    START_TAG_PATTERN,
    is_valid_json,
    nested_type,
    parse_json,
    parse_xml,
)
from civicroles.functions.text import is_null_or_empty, or_empty
from civicroles.operators.frames import prevent_filter_pushdown
from civicroles.operators.ingest import parse_items
from civicroles.sources.feeds import Feed

RESPONSE_COLUMNS = (
    "response_id",
    "source",
    "run_date",
    "query_no",
    "page",
    "fetched_at",
)

_XMLNS_PATTERN = r"""\sxmlns:[^\s=]++\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""


def open_responses(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Deduplicate and parse responses, adding their ``items`` or a failure ``reason``.

    The ``body`` is retained only for failed responses.
    """
    source = col("source")
    is_http_ok = col("http_status").eqNullSafe(200)
    reason = first_match(
        [
            (col("http_status").isNull(), "no answer"),
            (~is_http_ok, format_string("status %s", "http_status")),
            (~source.isin([feed.name for feed in feeds]), "unknown feed"),
            (is_null_or_empty("body"), "blank body"),
            (col("items").isNull(), "malformed body"),
        ]
    )
    responses = (
        pages.dropDuplicates(["response_id"])
        .withColumn("items", _extract_items(feeds))
        .withColumn("reason", reason)
    )
    return responses.withColumn("body", when(col("reason").isNotNull(), col("body")))


def open_files(parsed: DataFrame) -> DataFrame:
    """Like ``open_responses``, but for ``raw_files`` rows. A file with any corrupt record yields no items."""
    is_well_formed = (count("body") == 0) & (
        count("items") == size(collect_set("file"))
    )
    return parsed.groupBy(*RESPONSE_COLUMNS[:-1]).agg(
        F.min("fetched_at").alias("fetched_at"),
        F.max("body").alias("body"),
        when(is_well_formed, F.max("items")).alias("items"),
        when(~is_well_formed, "malformed body").alias("reason"),
    )


def summarize_responses(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return distinct responses with their ``item_count`` (null on failure) and the search's ``reported_total``."""
    json_feeds = [feed for feed in feeds if not feed.is_rss]
    total = _extract_by_feed_path(
        json_feeds,
        lambda feed: feed.total_at,
        lambda path: _extract_json_value(path, "bigint"),
    )
    summaries = pages.select(
        *RESPONSE_COLUMNS,
        array_size(_extract_items(feeds)).alias("item_count"),
        total.alias("reported_total"),
    )
    return prevent_filter_pushdown(summaries).distinct()


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the failed responses to quarantine."""
    return responses.filter(col("reason").isNotNull()).drop("items")


def explode_items_with_titles(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per item with its position in the response, title and ``payload``."""
    items = parse_items(explode_items(responses), feeds, ["title"])
    return items.select(
        *RESPONSE_COLUMNS, "pos", or_empty("title").alias("title"), "payload"
    )


def explode_items(responses: DataFrame) -> DataFrame:
    """Like ``explode_items_with_titles``, but without parsing titles."""
    return responses.select(
        *RESPONSE_COLUMNS, posexplode("items").alias("pos", "payload")
    ).withColumn("pos", col("pos") + 1)


def _extract_items(feeds: Sequence[Feed]) -> Column:
    """Extract raw item strings; null unless the response is successful, well-formed and from one of ``feeds``."""
    items = _extract_by_feed_path(
        feeds,
        lambda feed: feed.items_at,
        lambda path: _extract_json_items(path) if path else _extract_rss_items(),
    )
    return when(col("http_status") == 200, items)


def _extract_by_feed_path(
    feeds: Sequence[Feed],
    get_path: Callable[[Feed], str | None],
    extract: Callable[[str], Column],
) -> Column:
    """Apply ``extract`` to the path configured for each row's feed. Feeds with the same path share an expression."""
    sources_by_path = {
        get_path(feed): [
            other.name for other in feeds if get_path(other) == get_path(feed)
        ]
        for feed in feeds
    }
    return first_match(
        (col("source").isin(names), extract(path))
        for path, names in sources_by_path.items()
    )


def _extract_json_value(path: str, data_type: str) -> Column:
    """Extract the value at a dotted path in the JSON body; null on a type mismatch."""
    value = parse_json(col("body"), nested_type(path, data_type))
    for key in path.split("."):
        value = value[key]
    return value


def _extract_json_items(path: str) -> Column:
    """Extract the array elements at ``path`` as JSON strings; null if the body is malformed."""
    body = col("body")
    items = _extract_json_value(path, "array<string>")
    return when(is_valid_json(body), coalesce(items, array()))


def _extract_rss_items() -> Column:
    """Extract rss/channel/item elements as XML strings; null if the body is not well-formed RSS (e.g. an error page)."""
    body = col("body")
    elements = array(concat(lit("<_>"), body))
    for tag in ("rss", "channel", "item"):
        elements = flatten(
            transform(elements, lambda parent: _extract_xml_children(parent, tag))
        )
    envelope = parse_xml(
        body, "rss", "channel array<struct<item array<struct<title array<string>>>>>"
    )
    return when(envelope.isNotNull(), elements)


def _extract_xml_children(parent: Column, tag: str) -> Column:
    """Extract child elements named ``tag`` as XML strings, adding inherited namespace declarations."""
    # Extract items as raw text to preserve elements that no schema declares.
    children = regexp_extract_all(parent, lit(CHILD_ELEMENT_PATTERN), 1)
    namespaces = regexp_extract_all(
        regexp_extract(parent, START_TAG_PATTERN, 0), lit(_XMLNS_PATTERN), 0
    )

    def add_namespace(elements: Column, namespace: Column) -> Column:
        prefix = concat(regexp_extract(namespace, r"xmlns:[^\s=]+", 0), lit(r"\s*="))
        return transform(
            elements,
            lambda child: when(
                rlike(regexp_extract(child, START_TAG_PATTERN, 0), prefix), child
            ).otherwise(overlay(child, namespace, len(tag) + 2, 0)),
        )

    return aggregate(
        namespaces,
        F.filter(children, lambda child: child.rlike(rf"\A<{tag}[\s/>]")),
        add_namespace,
    )
