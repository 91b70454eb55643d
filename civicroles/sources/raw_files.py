"""Batch and streaming readers for raw responses that a fetcher has saved as JSON and XML files.

Each response is stored at ``source=<feed>/run_date=<day>/response=<number>-<query_no>-<page>``, as a file with
any extension or a directory with one file. Response numbers are unique, have at most 11 digits and increase in
fetch order. The file's modification time is used as the fetch time. Files with other names are ignored.

Files are parsed on read by Spark's built-in JSON and XML readers. The XML reader returns only elements declared
in the schema, so RSS items retain only those, with their usual prefixes. The source files are never modified.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    replace,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from civicroles.functions.payloads import JSON_OPTIONS, XML_OPTIONS, nested_type
from civicroles.sources.feeds import Feed
from civicroles.sources.files import Files

FILES_PER_PORTION = 50_000

_CORRUPT_RECORD_COLUMN = XML_OPTIONS["columnNameOfCorruptRecord"]
_PATH_PATTERN = r"/source=([^/]+)/run_date=([-\d]+)/response=(\d{1,11})-(\d+)-(\d+)(?:\.\w+|/[^/]+)?\z"
_PATH_COLUMNS = {
    "source": "string",
    "run_date": "date",
    "response_id": "bigint",
    "query_no": "bigint",
    "page": "int",
}
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for ``read_files``. By default Spark runs a listing task per directory and a read task per 32 files."""
    return {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def read_files(
    spark: SparkSession, folder: str, feeds: Sequence[Feed]
) -> Iterator[DataFrame]:
    """Read the feeds' files into rows with the ``file`` path, response metadata, and ``items`` or a corrupt ``body``.

    Each file also gets a placeholder row with neither, so files with no records, such as error pages, still appear.
    A DataFrame keeps its file listing on the driver, so rows are yielded in batches. Stage each before reading the next.
    """
    fs = Files(spark, folder)
    source_dirs = fs.names(folder)
    if not (
        available_feeds := {
            feed.name: feed for feed in feeds if f"source={feed.name}" in source_dirs
        }
    ):
        raise FileNotFoundError(f"no feed has a folder source=<feed> in {folder}")
    for batch in _plan_read_batches(fs, folder, list(available_feeds)):
        binary_reader = spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = binary_reader.load(
            [f"{folder}/source={name}{run_glob}" for name, run_glob in batch.items()]
        )
        parsed_dfs = (
            _parse_feed_files(spark.read, folder, available_feeds[name], run_glob)
            for name, run_glob in batch.items()
        )
        yield reduce(
            DataFrame.union,
            [*parsed_dfs, _with_path_columns(files_df, lit(None), lit(None))],
        )


def stream_files(
    spark: SparkSession, folder: str, feeds: Sequence[Feed], files_per_batch: int | None
) -> DataFrame:
    """Stream new files like ``read_files``, without placeholder rows. ``files_per_batch`` is a per-feed limit."""
    limit_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return reduce(
        DataFrame.union,
        (
            _parse_feed_files(spark.readStream.options(**limit_options), folder, feed)
            for feed in feeds
        ),
    )


def _plan_read_batches(
    fs: Files, folder: str, feed_names: Sequence[str]
) -> list[Mapping[str, str]]:
    """Return a mapping of feed name to run directory glob for each batch. A feed's run never spans batches."""
    batches, batch_size = [{}], 0
    for name in feed_names:
        for run_dir in filter(
            re.compile(r"run_date=[-\d]+").fullmatch,
            fs.names(f"{folder}/source={name}"),
        ):
            response_count = fs.count(f"{folder}/source={name}/{run_dir}")
            if batch_size and batch_size + response_count > FILES_PER_PORTION:
                batches, batch_size = [*batches, {}], 0
            batches[-1].setdefault(name, []).append(run_dir)
            batch_size += response_count
    if len(batches) == 1:
        return [dict.fromkeys(feed_names, "")]
    return [
        {name: f"/{{{','.join(run_dirs)}}}" for name, run_dirs in batch.items()}
        for batch in batches
    ]


def _parse_feed_files(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    feed: Feed,
    run_glob: str = "",
) -> DataFrame:
    # Use a glob so that a stream can start before its directory exists.
    path = f"{folder}/source={{{feed.name}}}{run_glob}"
    reader = reader.options(
        recursiveFileLookup=True,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    if feed.is_rss:
        response_schema = f"channel array<struct<item array<struct<{feed.schema}>>>>, {_CORRUPT_RECORD_COLUMN} string"
        df = (
            reader.format("xml")
            .schema(response_schema)
            .options(rowTag="rss", **XML_OPTIONS)
            .load(path)
        )
        items = transform(
            flatten(array_compact("channel.item")),
            lambda item: _item_to_xml(item, feed),
        )
    else:
        response_schema = StructType.fromDDL(
            nested_type(feed.items_at, "array<string>")
        ).add(_CORRUPT_RECORD_COLUMN, "string")
        df = (
            reader.format("json")
            .schema(response_schema)
            .options(multiLine=True, **JSON_OPTIONS)
            .load(path)
        )
        items = col(feed.items_at)
    return _with_path_columns(
        df,
        when(col(_CORRUPT_RECORD_COLUMN).isNull(), coalesce(items, array())),
        col(_CORRUPT_RECORD_COLUMN),
    )


def _with_path_columns(df: DataFrame, items: Column, body: Column) -> DataFrame:
    file_path = col("_metadata.file_path")
    path_columns = (
        regexp_extract(file_path, _PATH_PATTERN, group).try_cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(_PATH_COLUMNS.items(), 1)
    )
    fetched_at = col("_metadata.file_modification_time").alias("fetched_at")
    responses = df.select(
        *path_columns,
        fetched_at,
        file_path.alias("file"),
        items.alias("items"),
        body.alias("body"),
    )
    return responses.dropna(subset=list(_PATH_COLUMNS))


def _item_to_xml(item: Column, feed: Feed) -> Column:
    """Serialize an item as a standalone XML payload. Spark's ``to_xml`` would drop empty elements and namespaces."""

    def serialize_elements(name: str) -> Column:
        prefix, _, local_name = name.rpartition(":")
        start_tag = (
            f'<{name} xmlns:{prefix}="{feed.namespaced[local_name]}">'
            if prefix
            else f"<{name}>"
        )
        return transform(
            item[name],
            lambda text: concat(lit(start_tag), _escape_xml(text), lit(f"</{name}>")),
        )

    return concat_ws(
        "",
        lit("<item>"),
        *map(serialize_elements, StructType.fromDDL(feed.schema).names),
        lit("</item>"),
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text
