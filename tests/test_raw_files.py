"""Raw JSON and XML response files yield the same items as responses stored as rows. Malformed files are synthetic."""

import json
from pathlib import Path
from xml.etree import ElementTree

import pytest

from civicroles.plans import landing
from civicroles.queries import feeds
from civicroles.sources.warehouse import Warehouse
from civicroles.streaming import sync
from civicroles.streaming.runner import Intake
from tests.support import (
    assert_same_rows,
    day,
    index_by_key,
    make_warehouse,
    records,
    read_parquet_rows,
    to_tuple_set,
)


def save(
    raw_dir: Path,
    response_id: int,
    source: str,
    body: str,
    run_date=day(14),
    query_no=1,
    page=1,
) -> None:
    extension = "xml" if source in ("jobicy", "idealist") else "json"
    path = (
        raw_dir
        / f"source={source}/run_date={run_date}/response={response_id}-{query_no}-{page}.{extension}"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode())


def normalize_payloads(items_df) -> list[dict]:
    """Collect the items with canonicalized payloads, so comparisons ignore formatting and field order."""

    def canonicalize(payload: str) -> str:
        if payload.startswith("<"):
            return repr(
                sorted(
                    (child.tag, child.text or "")
                    for child in ElementTree.fromstring(payload)
                )
            )
        return json.dumps(json.loads(payload), sort_keys=True)

    rows = records(
        items_df.select(
            "response_id", "pos", "source", "run_date", "query_no", "page", "payload"
        )
    )
    return [row | {"payload": canonicalize(row["payload"])} for row in rows]


def test_raw_files_and_stored_responses_yield_same_items(spark, data_dir, tmp_path):
    for row in read_parquet_rows(data_dir, "feed_pages"):
        if row["http_status"] == 200 and row["body"]:
            save(
                tmp_path,
                *map(
                    row.get,
                    ("response_id", "source", "body", "run_date", "query_no", "page"),
                ),
            )
    row_warehouse = Warehouse(spark, data_dir)
    file_warehouse = Warehouse(spark, data_dir)
    landed_df = landing.land_files(file_warehouse, tmp_path).rows
    assert_same_rows(
        normalize_payloads(landed_df),
        normalize_payloads(feeds.unpack_feed_pages(spark, row_warehouse)),
    )
    assert index_by_key(
        file_warehouse.read("quarantined_pages"), "response_id", "reason"
    ) == index_by_key(
        row_warehouse.read("quarantined_pages").filter("reason = 'malformed body'"),
        "response_id",
        "reason",
    )


def test_malformed_files_are_fully_quarantined_and_landing_is_idempotent(
    spark, tmp_path
):
    responses = [
        ("jooble", '{"jobs": [{"id": 9223372036854775807}, {}]}'),
        ("jooble", '{"jobs": [{"title": "whole"}, {"title": "cut'),
        ("jooble", "<html>Busy</html>"),
        ("usajobs", '{"SearchResult": null}'),
        (
            "jobicy",
            "<rss><channel><item><title><![CDATA[ A & <B> ]]></title><link/></item></channel></rss>",
        ),
        ("jobicy", "<rss><channel><item><title>whole</title></item><item>"),
        ("jobicy", "<rss><channel><item/></channel></rss> and more"),
        ("idealist", "<html><body>Busy</body></html>"),
    ]
    warehouse = make_warehouse(spark, tmp_path)
    raw_dir = tmp_path / "raw"
    with pytest.raises(FileNotFoundError, match="source=<feed>"):
        landing.land_files(warehouse, raw_dir)
    for response_id, (source, body) in enumerate(responses):
        save(raw_dir, response_id, source, body)
    (raw_dir / "source=jooble" / "notes.txt").write_text("not a response")

    assert [
        landing.land_files(warehouse, raw_dir).metrics["items"] for _ in range(2)
    ] == [3, 0]
    assert to_tuple_set(
        warehouse.read("feed_items").select("response_id", "pos", "payload")
    ) == {
        (0, 1, '{"id": 9223372036854775807}'),
        (0, 2, "{}"),
        (4, 1, "<item><title> A &amp; &lt;B&gt; </title><link></link></item>"),
    }
    quarantined = index_by_key(
        warehouse.read("quarantined_pages"), "response_id", "body"
    )
    assert quarantined == {
        **{response_id: responses[response_id][1] for response_id in (1, 2, 5, 6)},
        7: None,
    }


def test_streaming_sync_ingests_raw_files_incrementally(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    config = Intake(tmp_path / "raw", raw=True)
    save(
        config.folder,
        5,
        "adzuna",
        '{"results": [{"id": "a", "title": "Later"}, {"id": "b", "title": "Only"}]}',
    )
    save(config.folder, 6, "adzuna", '{"results": [{"id": "c"')
    sync.stream_sync(warehouse, config)
    location_xml = "<job:location>Varwick, IL</job:location>"
    channel_xml = f"<channel><item><title>Civic</title><link>l</link>{location_xml}</item></channel>"
    save(
        config.folder,
        7,
        "idealist",
        f"<rss xmlns:job='http://feeds.example/ns/'>{channel_xml}</rss>",
    )
    save(config.folder, 1, "adzuna", '{"results": [{"id": "a", "title": "First"}]}')

    jobs_df = sync.stream_sync(warehouse, config)
    assert index_by_key(jobs_df, "title", "location_state") == {
        "First": "",
        "Only": "",
        "Civic": "IL",
    }
    assert list(index_by_key(warehouse.read("quarantined_pages"), "response_id")) == [6]
    assert index_by_key(warehouse.read("sync_log"), "source", "jobs_new") == {
        "adzuna": 2,
        "idealist": 1,
    }


def test_files_are_listed_in_batches_and_packed_into_few_partitions(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    batch_stats = []
    for response_id in range(70 * cores + 2):
        save(
            tmp_path / "raw",
            response_id,
            "jooble",
            '{"jobs": [{}]}',
            day(14 + min(response_id, 2)),
        )

    def read_files_spy(*args, original=landing.read_files):
        for batch_df in original(*args):
            batch_stats.append(
                (len(batch_df.inputFiles()), batch_df.rdd.getNumPartitions())
            )
            yield batch_df

    monkeypatch.setattr("civicroles.sources.raw_files.FILES_PER_PORTION", 2)
    monkeypatch.setattr(landing, "read_files", read_files_spy)
    landed_df = landing.land_files(
        make_warehouse(spark, tmp_path), tmp_path / "raw"
    ).rows
    assert set(index_by_key(landed_df, "response_id")) == set(range(70 * cores + 2))
    assert [num_files for num_files, _ in batch_stats] == [2, 70 * cores]
    assert all(num_partitions <= 2 * (cores + 1) for _, num_partitions in batch_stats)
