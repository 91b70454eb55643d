"""Test digest rendering, the templated newsletter, and marking picks as sent."""

import re
from pathlib import Path
from xml.etree import ElementTree

import pytest

from civicroles.operators import digest, rendering
from civicroles.plans import mailing
from civicroles.queries import digest_sql
from civicroles.queries import digest as queries
from tests.support import (
    NOW,
    offset_from_now,
    day,
    create_df,
    job,
    index_by_key,
    make_warehouse,
    records,
    run_sql,
)

# Synthetic XSS payloads: markup and a script URL that a malicious feed might send.
XSS_TITLE = '<script>"R&D" {{WEEK_OF}} %s $1'
XSS_LINK = "javascript:alert(1)"


def make_digest_pick(pick_id, **columns):
    return {
        "id": pick_id,
        "title": pick_id,
        "agency_org": "Agency",
        "digest_week": day(16),
        "included": False,
        **columns,
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(
        spark,
        tmp_path,
        jobs=[
            job(
                "f",
                title=XSS_TITLE,
                organization_type="federal",
                is_remote=True,
                application_url=XSS_LINK,
            ),
            job(
                "o",
                title="Aide",
                organization="Trust",
                location_city="Varwick",
                location_state="IL",
                salary_min=1000.0,
                salary_max=2000.0,
                closing_date=offset_from_now(days=18),
                application_url="https://a.example/?a&b",
            ),
        ],
        network_picks=[
            make_digest_pick("Analyst", source_note="a friend", notes="Worth a look")
        ],
    )


def test_writes_text_digest(warehouse):
    output_dir = Path(mailing.write_digest(warehouse, NOW, "text", "all").path)
    assert [file.name for file in output_dir.glob("*.txt")] == ["2026-03-18-all.txt"]
    assert [
        line
        for line in (output_dir / "2026-03-18-all.txt").read_text("utf-8").splitlines()
        if line
    ] == [
        f"{rendering.DIGEST_NAME}, March 18, 2026",
        "All Government Levels",
        "== Top picks ==",
        "[Federal]",
        f"* {XSS_TITLE}",
        "   — ",
        "[Other]",
        "* Aide",
        "  Trust — Varwick, IL | $1,000 - $2,000 | Closes Apr 05",
        "  https://a.example/?a&b",
        "== From the network ==",
        "* Analyst",
        "  Agency",
        "  Shared by a friend",
        "  Worth a look",
        "== On the radar ==",
        rendering.SECTIONS["radar"][1],
    ]


def test_html_digest_sanitizes_untrusted_values(warehouse):
    result = mailing.write_digest(warehouse, NOW, "html")
    documents = index_by_key(result.rows, "segment", "document")
    links = ElementTree.fromstring(documents["all"]).iter("a")
    assert [(link.text, link.get("href")) for link in links] == [
        (XSS_TITLE, ""),
        ("Aide", "https://a.example/?a&b"),
        ("Analyst", ""),
    ]
    assert rendering.SECTIONS["top_picks"][1] in documents["state_local"]
    assert {
        segment: Path(result.path, f"2026-03-18-{segment}.html").read_text("utf-8")
        for segment in documents
    } == documents


def test_empty_input_renders_document_for_each_segment(spark, tmp_path):
    documents = records(
        queries.weekly_digest_html(spark, make_warehouse(spark, tmp_path))
    )
    contents = [
        (row["top_count"], row["network_count"], row["radar_count"], row["links"])
        for row in documents
    ]
    assert contents == [(0, 0, 0, [])] * 3
    assert all(
        empty_message in row["html"]
        for row in documents
        for _, empty_message in rendering.SECTIONS.values()
    )


def test_html_digest_renders_entries_in_order(spark, data_dir):
    sections = list(rendering.SECTIONS)
    entries = run_sql(data_dir, digest_sql.DIGEST_ENTRIES).to_pylist()
    entries.sort(
        key=lambda entry: (sections.index(entry["section_name"]), entry["pos"])
    )
    for row in records(queries.weekly_digest_html(spark, data_dir)):
        segment_entries = [
            entry for entry in entries if entry["segment"] == row["segment"]
        ]
        root = ElementTree.fromstring(row["html"])
        assert [(link.text or "", link.get("href")) for link in root.iter("a")] == [
            (e["title"], e["url"]) for e in segment_entries
        ]
        assert row["links"] == [entry["url"] for entry in segment_entries]
        assert [row["top_count"], row["network_count"], row["radar_count"]] == [
            sum(entry["section_name"] == section for entry in segment_entries)
            for section in sections
        ]
        assert all(
            entry["detail"] in "".join(root.itertext()) for entry in segment_entries
        )


def test_top_picks_exclude_radar_postings_without_refilling_slots(spark):
    jobs_df = create_df(
        spark,
        "jobs",
        [
            job(
                "program",
                title="Fellow",
                is_remote=True,
                closing_date=offset_from_now(days=1),
            ),
            job(
                "too far",
                title="Fellow",
                is_remote=True,
                closing_date=offset_from_now(days=60),
                application_url="far",
            ),
            job("no link", is_remote=True, closing_date=offset_from_now(days=50)),
            *(
                job(
                    f"p{n}",
                    title="Intern",
                    is_remote=True,
                    closing_date=offset_from_now(days=40 - n),
                    application_url="p",
                )
                for n in range(9)
            ),
        ],
    )
    radar_df = digest.select_radar_postings(jobs_df, NOW)
    assert list(index_by_key(radar_df)) == ["program"]
    assert index_by_key(digest.top_picks(jobs_df, NOW, radar_df), "pos", "id") == dict(
        enumerate(["too far", *(f"p{n}" for n in range(8))], 1)
    )


def test_newsletter_fills_all_placeholders_except_unsubscribe_url(warehouse):
    [html_path] = Path(mailing.write_newsletter(warehouse, NOW).path).glob("*.html")
    html = html_path.read_text("utf-8")
    assert re.findall(r"\{\{.*?}}", html) == ["{{UNSUBSCRIBE_URL}}"]
    assert [link.text for link in ElementTree.fromstring(html).iter("a")] == [
        XSS_TITLE,
        "Analyst",
        "Unsubscribe",
    ]


def test_newsletter_accepts_custom_template(warehouse):
    template = (
        "{{WEEK_OF}}|{{S1_COUNT}}|{{S3_1_TITLE}}|"
        "<!--slot S2_1-->{{S2_1_ORG}}!<!--/slot--><!--slot S2_2-->?<!--/slot-->."
    )
    [html_path] = Path(mailing.write_newsletter(warehouse, NOW, template).path).glob(
        "*.html"
    )
    assert html_path.read_text("utf-8") == "March 16, 2026|1||Agency!."


def test_mark_picks_sent_is_idempotent_for_repeated_send(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        network_picks=[make_digest_pick(pick_id) for pick_id in "abcdefg"],
    )

    def mark_and_get_ids(now):
        return "".join(
            sorted(
                index_by_key(
                    mailing.mark_picks_sent(warehouse, now).rows.filter("marked")
                )
            )
        )

    assert [mark_and_get_ids(NOW), mark_and_get_ids(offset_from_now(hours=1))] == [
        "abcde",
        "abcde",
    ]
    assert warehouse.read("network_picks").filter("included").count() == 5
    assert mark_and_get_ids(offset_from_now(days=7)) == "fg"


@pytest.mark.parametrize(
    "rows",
    [
        [make_digest_pick("a"), make_digest_pick("a")],
        [make_digest_pick("a", agency_org=None)],
    ],
)
def test_mark_picks_sent_rejects_invalid_picks(spark, tmp_path, rows):
    warehouse = make_warehouse(spark, tmp_path, network_picks=rows)
    with pytest.raises(ValueError, match="network pick a"):
        mailing.mark_picks_sent(warehouse, NOW)
    assert not warehouse.table("network_picks").latest()


def test_rejects_unknown_segment(warehouse):
    with pytest.raises(ValueError, match="unknown segment"):
        mailing.write_digest(warehouse, NOW, segment="county")


def test_marking_by_id_leaves_later_picks_pending(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        network_picks=[make_digest_pick("mailed"), make_digest_pick("entered later")],
    )
    assert index_by_key(
        mailing.mark_picks_sent(warehouse, NOW, ["mailed"]).rows, column="included"
    ) == {
        "mailed": True,
        "entered later": False,
    }
    assert mailing.mark_picks_sent(warehouse, NOW, ["mailed"]).metrics == {"marked": 0}
    with pytest.raises(ValueError, match="no network pick has the id typo"):
        mailing.mark_picks_sent(warehouse, NOW, ["typo"])
