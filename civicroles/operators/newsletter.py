"""The weekly HTML newsletter: compute the values of its ``{{PLACEHOLDERS}}`` and render the template."""

import re
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    map_from_entries,
    startswith,
    struct,
    transform,
    try_element_at,
    when,
)

from civicroles.functions.dates import format_long_date, to_utc_week_start, short_date
from civicroles.functions.expressions import ColumnOrName, constant
from civicroles.functions.places import States
from civicroles.functions.status import is_active
from civicroles.functions.text import escape_html, or_empty, safe_link, snippet
from civicroles.operators.digest import (
    FEDERAL,
    STATE_LOCAL,
    select_radar_postings,
    top_picks,
    with_display_columns,
)
from civicroles.operators.picks import get_latest_unsent_picks
from civicroles.operators.rendering import DIGEST_NAME
from civicroles.session import checkpoint

# Slots per prefix: federal postings, state and local postings, network picks, radar.
SLOT_COUNTS = {"S1_F": 2, "S1_L": 2, "S2_": 3, "S3_": 2}

# The only placeholder that the mailing tool fills per recipient.
UNSUBSCRIBE_PLACEHOLDER = "UNSUBSCRIBE_URL"

_POSTING_LINES_TEMPLATE = "{{#_AGENCY}}, {{#_LOCATION}}<br/>{{#_SNIPPET}}<br/>{{#_SALARY}} <i>{{#_DEADLINE}}</i>"


def _build_card_templates(prefix: str, body: str) -> str:
    card = (
        '<!--slot #--><p><a href="{{#_URL}}">{{#_TITLE}}</a><br/>'
        + body
        + "</p><!--/slot-->"
    )
    return "\n".join(
        card.replace("#", f"{prefix}{number}")
        for number in range(1, SLOT_COUNTS[prefix] + 1)
    )


DEFAULT_TEMPLATE = "\n".join(
    [
        '<!DOCTYPE html>\n<html lang="en">\n<head><meta charset="utf-8"/>',
        f"<title>{DIGEST_NAME}</title></head>\n<body>\n<h1>{DIGEST_NAME}</h1>",
        "<p>Week of {{WEEK_OF}}: {{S1_TOTAL_COUNT}} new postings, {{S1_COUNT}} picked for you.</p>",
        "<h2>Federal</h2>",
        _build_card_templates("S1_F", "<b>{{#_GRADE}}</b> " + _POSTING_LINES_TEMPLATE),
        "<h2>State &amp; Local</h2>",
        _build_card_templates("S1_L", "<b>{{#_LEVEL}}</b> " + _POSTING_LINES_TEMPLATE),
        "<h2>From the network</h2>",
        _build_card_templates(
            "S2_",
            "{{#_ORG}}, {{#_LOCATION}}<br/>{{#_SNIPPET}}<br/><i>{{#_SOURCE_NOTE}}</i>",
        ),
        "<h2>On the radar</h2>",
        _build_card_templates("S3_", "{{#_ORG}}<br/>{{#_BODY}}"),
        '<p><a href="{{UNSUBSCRIBE_URL}}">Unsubscribe</a></p>\n</body>\n</html>\n',
    ]
)


def build_slot_values(
    jobs: DataFrame, picks: DataFrame, states: States, now: datetime
) -> DataFrame:
    """Return one row per ``placeholder`` with its unescaped ``slot_value``. Unfilled slots produce no rows."""
    radar_postings = checkpoint(select_radar_postings(jobs, now))
    prefix = when(col("segment") == FEDERAL.name, "S1_F").otherwise("S1_L")
    selected = _assign_slots(
        top_picks(jobs, now, radar_postings, [FEDERAL, STATE_LOCAL]), prefix
    ).unionByName(_assign_slots(radar_postings, lit("S3_")), allowMissingColumns=True)
    # Join descriptions to the six selected postings only, to avoid carrying them through the ranking.
    with_descriptions = jobs.select("id", "description").join(broadcast(selected), "id")
    postings = checkpoint(with_display_columns(with_descriptions, states))
    link_fields = {"TITLE": "title", "URL": "application_url"}
    common_fields = {
        **link_fields,
        "AGENCY": "organization",
        "SNIPPET": snippet("description"),
        "LOCATION": "location_text",
        "SALARY": "salary_text",
        "DEADLINE": short_date("closing_date"),
    }
    posting_fields = {
        "S1_F": {**common_fields, "GRADE": "pay_grade"},
        "S1_L": {**common_fields, "LEVEL": "organization_type"},
        "S3_": {**link_fields, "ORG": "organization", "BODY": snippet("description")},
    }
    pick_fields = {
        "TITLE": "title",
        "URL": "url",
        "ORG": "agency_org",
        "LOCATION": "location",
        "SNIPPET": "notes",
        "SOURCE_NOTE": "source_note",
    }
    recent_jobs = jobs.filter(
        is_active() & col("posted_date").between(now - timedelta(days=7), now)
    )
    summary = postings.agg(
        count_if(col("slot").startswith("S1")).cast("string").alias("S1_COUNT")
    ).withColumns(
        {
            "S1_TOTAL_COUNT": recent_jobs.agg(count("*").cast("string")).scalar(),
            "WEEK_OF": lit(format_long_date(to_utc_week_start(now))),
        }
    )
    return (
        _unpivot_placeholders(postings, posting_fields)
        .unionByName(
            _unpivot_placeholders(
                _assign_slots(get_latest_unsent_picks(picks), lit("S2_")),
                {"S2_": pick_fields},
            )
        )
        .unionByName(summary.unpivot([], None, "placeholder", "slot_value"))
    )


def fill_template(
    slot_values: DataFrame, template: str = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render the template to a single ``html`` row, leaving only the unsubscribe placeholder unfilled.

    Text between ``<!--slot NAME-->`` and ``<!--/slot-->`` is dropped if that slot is unfilled.
    """
    value = col("slot_value")
    escaped = escape_html(
        when(col("placeholder").endswith("_URL"), safe_link(value)).otherwise(value)
    )
    lookup = slot_values.agg(
        map_from_entries(collect_list(struct("placeholder", escaped))).alias("lookup")
    )
    fragments = constant(
        _pieces(template),
        "array<struct<needs string, text string, placeholder string>>",
    )
    get_value = partial(try_element_at, "lookup")
    visible = F.filter(
        fragments,
        lambda fragment: fragment.needs.isNull()
        | get_value(fragment.needs).isNotNull(),
    )
    rendered = transform(
        visible,
        lambda fragment: concat_ws("", fragment.text, get_value(fragment.placeholder)),
    )
    return lookup.select(array_join(rendered, "").alias("html"))


def _pieces(template: str) -> list[dict]:
    """Split the template into text fragments, each with its trailing placeholder and the key required to render it."""
    matches = re.finditer(
        rf"<!--slot (\w+)-->|<!--/slot-->|\{{\{{(?!{UNSUBSCRIBE_PLACEHOLDER})(\w+)\}}\}}|\Z",
        template,
    )
    fragments, start, required_key = [], 0, None
    for match in matches:
        slot, placeholder = match.groups()
        fragments.append(
            {
                "needs": required_key,
                "text": template[start : match.start()],
                "placeholder": placeholder,
            }
        )
        start = match.end()
        if not placeholder:
            required_key = slot and f"{slot}_TITLE"
    return fragments


def _assign_slots(ranked: DataFrame, prefix: Column) -> DataFrame:
    within_limit = col("pos") <= try_element_at(
        constant(SLOT_COUNTS, "map<string,int>"), prefix
    )
    return ranked.filter(within_limit).withColumn(
        "slot", concat(prefix, col("pos").cast("string"))
    )


def _unpivot_placeholders(
    slots_df: DataFrame, fields_by_prefix: Mapping[str, Mapping[str, ColumnOrName]]
) -> DataFrame:
    values = (
        struct(
            lit(prefix).alias("prefix"),
            lit(field).alias("field"),
            or_empty(value).alias("slot_value"),
        )
        for prefix, fields in fields_by_prefix.items()
        for field, value in fields.items()
    )
    return (
        slots_df.select("slot", inline(array(*values)))
        .filter(startswith("slot", "prefix"))
        .select(concat_ws("_", "slot", "field").alias("placeholder"), "slot_value")
    )
