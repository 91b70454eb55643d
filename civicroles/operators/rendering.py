"""Render digest entries as one plain-text or HTML document per segment."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from civicroles.functions.dates import to_utc_date, format_long_date
from civicroles.functions.text import escape_html, or_empty, safe_link
from civicroles.operators.digest import Segment
from civicroles.operators.frames import create_literal_df

DIGEST_NAME = "Weekly Public Service Roles"

# Each section's title and the notice shown when it is empty.
SECTIONS = {
    "top_picks": ("Top picks", "No open posting fits this edition at the moment."),
    "network": (
        "From the network",
        "Nobody has passed on a role since the last digest.",
    ),
    "radar": ("On the radar", "No fellowship or internship is about to close."),
}


@dataclass(frozen=True)
class Layout:
    """Format strings and escape function for an output format."""

    extension: str
    escape: Callable[[Column], Column]
    document: str
    """Format arguments: digest name, date, segment label, sections."""
    section: str
    """Format arguments: title, then the entries or empty-section notice."""
    notice: str
    heading: str
    entry: str
    """Format arguments: title, link, detail line, optional lines."""
    optional_lines: Sequence[tuple[str, str]]
    """(column name, format string) pairs. A line is omitted when its column is empty."""


TEXT_LAYOUT = Layout(
    extension="txt",
    escape=or_empty,
    document="%s, %s\n%s\n%s",
    section="\n== %s ==\n%s",
    notice="\n%s\n",
    heading="\n[%s]\n",
    entry="\n* %1$s\n  %3$s\n%4$s",
    optional_lines=[
        ("source_note", "  Shared by %s\n"),
        ("notes", "  %s\n"),
        ("url", "  %s\n"),
    ],
)

HTML_LAYOUT = Layout(
    extension="html",
    escape=escape_html,
    document=(
        '<!DOCTYPE html>\n<html lang="en">\n<head><meta charset="utf-8"/><title>%1$s: %3$s</title></head>\n'
        "<body>\n<h1>%1$s</h1>\n<p>%3$s, %2$s</p>\n%4$s</body>\n</html>\n"
    ),
    section="<h2>%s</h2>\n%s",
    notice="<p><em>%s</em></p>\n",
    heading="<h3>%s</h3>\n",
    entry='<p><a href="%2$s">%1$s</a><br/>%3$s%4$s</p>\n',
    optional_lines=[("source_note", "<br/>Shared by %s"), ("notes", "<br/>%s")],
)

LAYOUTS = {"text": TEXT_LAYOUT, "html": HTML_LAYOUT}


def render_digests(
    entries: DataFrame, segments: Sequence[Segment], now: datetime, layout: Layout
) -> DataFrame:
    """Return one row per segment with its rendered ``document``, ``links`` and per-section entry counts."""
    escaped_columns = {
        name: layout.escape(col(name))
        for name in ("heading", "title", "detail", "source_note", "notes")
    }
    escaped_entries = entries.withColumns(
        {
            **escaped_columns,
            "link": col("url"),
            "url": layout.escape(safe_link(col("url"))),
        }
    )
    segment_window = Window.partitionBy("segment").orderBy("section_name", "pos")
    is_new_heading = (col("heading") != "") & (
        col("heading") != lag("heading", 1, "").over(segment_window)
    )
    optional_lines = (
        when(col(name) != "", format_string(template, name))
        for name, template in layout.optional_lines
    )
    text = concat_ws(
        "",
        when(is_new_heading, format_string(layout.heading, "heading")),
        format_string(
            layout.entry, "title", "url", "detail", concat_ws("", *optional_lines)
        ),
    )
    sections = (
        escaped_entries.withColumn("text", text)
        .groupBy("segment")
        .agg(
            *(
                sort_array(
                    collect_list(
                        when(col("section_name") == name, struct("pos", "link", "text"))
                    )
                ).alias(name)
                for name in SECTIONS
            )
        )
    )
    segment_rows = (
        {"segment": segment.name, "label": segment.label} for segment in segments
    )
    segment_sections = (
        create_literal_df(
            entries.sparkSession, segment_rows, "segment string, label string"
        )
        .join(sections, "segment", "left")
        .withColumns({name: coalesce(name, array()) for name in SECTIONS})
    )
    body = concat(*(_render_section(name, layout) for name in SECTIONS))
    header = (
        lit(DIGEST_NAME),
        lit(format_long_date(to_utc_date(now))),
        layout.escape(col("label")),
    )
    return segment_sections.select(
        "segment",
        "label",
        size("top_picks").alias("top_count"),
        size("network").alias("network_count"),
        size("radar").alias("radar_count"),
        concat(*(f"{name}.link" for name in SECTIONS)).alias("links"),
        format_string(layout.document, *header, body).alias("document"),
    )


def _render_section(name: str, layout: Layout) -> Column:
    title, notice = SECTIONS[name]
    body = when(size(name) > 0, array_join(f"{name}.text", "")).otherwise(
        layout.notice % notice
    )
    return format_string(layout.section, lit(title), body)
