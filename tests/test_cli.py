"""End-to-end tests that run CLI commands against a temporary warehouse."""

import pytest

from civicroles import cli


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    def run_command(line: str) -> str:
        common_args = [
            "--data",
            str(data_root / "sf0.001"),
            "--warehouse",
            str(tmp_path),
            "--now",
            "2026-03-18T12:00",
        ]
        cli.main([*common_args, *line.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_state_persists_across_commands(run):
    assert "expired: 0\n" not in run("sync --expire")
    assert "expired: 0\n" in run("maintain expire")
    assert "failed_feeds: []" in run("sync --source careerjet")
    assert "careerjet" in next(
        line for line in run("sync --stats").splitlines() if "last_sync" in line
    )


@pytest.mark.parametrize(
    "line, shown",
    [
        ("land", "feed_items/version="),
        ("ingest --source jobicy", "postings/jobicy"),
        ("sync --legacy --source jooble --since 2026-03-17", "job_stats"),
        ("field-errors", "bad_date"),
        ("sql SELECT(state_code('Texas'))", "TX"),
        ("maintain rebucket", "buckets: "),
        ("outages", "unanswered_searches"),
        ("tracker", "application_tracker"),
        ("upsert", "jobs/version="),
        ("stream level_top_picks", "organization_type"),
        ("stream first_fetches --files-per-batch 1", "row_no"),
        ("maintain cleanup_final_pass", "target_met: True"),
        ("report rule_hits", "decided"),
        ("export", "public/postings"),
        ("history", "posting_history"),
        ("train salary", "mean_absolute_error"),
        (
            "search --state VA --org-type federal --org-type state --text nurse --sort salary --page 2",
            "Staff Nurse",
        ),
        ("search --closing-soon --facets", "facet_value"),
        ("digest --segment federal --html", "digest_html"),
        ("digest --stats", "func_area"),
        ("newsletter", "documents/newsletter"),
        ("shortlist --gov-level federal --state VA", "closing_date"),
        ("lists", "subscriber_lists"),
        ("fits", "subscriber_fits"),
        ("picks", "agency_org"),
        ("mark-sent", "marked: "),
    ],
)
def test_command_prints_expected_output(run, line, shown):
    assert shown in run(line)


@pytest.mark.parametrize(
    "line", ["sync --source x", "sync --stats --expire", "digest --segment x", "report"]
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


@pytest.mark.parametrize(
    "line, message",
    [
        ("search --page 0", "start at 1"),
        ("search --pattern (unclosed", "(unclosed"),
        ("sync --legacy --source jobicy", "unknown feed 'jobicy'"),
        ("mark-sent --id nothing", "no network pick has the id nothing"),
        ("score sector", "no sector model"),
    ],
)
def test_failed_command_exits_with_error_message(run, capsys, line, message):
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err


def test_failed_feed_exits_with_partial_success_code(run, tmp_path):
    endpoints_path = tmp_path / "endpoints.json"
    endpoints_path.write_text(
        '{"adzuna": {"url": "https://provider.example/$NO_SUCH_KEY"}}'
    )
    with pytest.raises(SystemExit) as exc_info:
        run(f"harvest --endpoints {endpoints_path}")
    assert exc_info.value.code == cli.EXIT_PARTIAL_SUCCESS
