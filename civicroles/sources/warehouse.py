"""Access to the tables of a single job board."""

import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from civicroles.session import has_shared_folder, get_shared_dir
from civicroles.sources.files import Files
from civicroles.sources.schemas import (
    BUCKET_KEYS,
    INPUT_SCHEMAS,
    PARTITION_COLUMNS,
    SCHEMAS,
)
from civicroles.sources.tables import Table, Written
from civicroles.sources.vocabulary import BLOCKLIST, Keywords, collect_vocabulary


class Warehouse:
    """Tables seeded from ``<data_dir>/<name>.parquet`` and written under ``root``.

    ``data_dir`` is read-only. Without a ``root``, writes go to a new directory inside the session's
    shared directory, which makes any job a dry run. Reads do not require a shared directory.
    With ``published``, searches, reports and digests see ``jobs`` as last published by the continuous sync.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        published: bool = False,
    ):
        self.spark, self.published = spark, published
        self.data_dir = str(data_dir).rstrip("/")
        if not root and has_shared_folder(spark):
            root = f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        self.root = root and str(root).rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Warehouse":
        """Return ``data`` if it is already a warehouse, otherwise open a dry-run warehouse on that directory."""
        return data if isinstance(data, cls) else cls(spark, data)

    def table(self, name: str) -> Table:
        """Return the named table with its declared schema, partitioning and bucketing, if any."""
        seed_path = f"{self.data_dir}/{name}.parquet" if name in INPUT_SCHEMAS else None
        layout = PARTITION_COLUMNS.get(name, ()), BUCKET_KEYS.get(name, ())
        return Table(
            self.spark,
            self.root and f"{self.root}/{name}",
            SCHEMAS.get(name),
            seed_path,
            *layout,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self._source(name).read()

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing; see ``tables.repartition_small_input``."""
        return self._source(name).required().read_spread()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if no job has created it yet."""
        return self.table(name).read_or_empty()

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as a new version of ``reports/<name>`` and return the written rows."""
        return self.table(f"reports/{name}").replace(df).rows

    def with_reports(self, write_result: Written, **reports: DataFrame) -> Written:
        """Write the given reports and attach them to a job's result."""
        write_result.reports.update(
            {name: self.report(name, df) for name, df in reports.items()}
        )
        return write_result

    def save_documents(self, name: str, documents: Mapping[str, str]) -> str:
        """Write text files as a new version of ``documents/<name>`` and return their directory."""

        def write_documents(output_dir: str) -> None:
            for file_name, text in documents.items():
                Files(self.spark, output_dir).create(f"{output_dir}/{file_name}", text)

        return self.table(f"documents/{name}").save(write_documents)

    @cached_property
    def states(self) -> dict[str, str]:
        """State names by code. Cached per ``Warehouse`` instance, like the other vocabularies."""
        return {
            row.code: row.state_name
            for row in collect_vocabulary(self.read("us_states"))
        }

    @cached_property
    def keywords(self) -> Keywords:
        """The keyword lists matched against text during ingestion."""
        return Keywords(
            collect_vocabulary(
                self.read("keyword_terms").filter(col("list_name") != BLOCKLIST)
            )
        )

    @cached_property
    def blocklist(self) -> DataFrame:
        """The ``term`` of each blocked employer. It is joined rather than collected, so it has no size limit."""
        return (
            self.read("keyword_terms")
            .filter(col("list_name") == BLOCKLIST)
            .select("term")
            .distinct()
        )

    @cached_property
    def sector_rules(self) -> list[Row]:
        """The sector patterns, in priority order."""
        return collect_vocabulary(self.read("sector_rules"))

    @cached_property
    def cleanup_rules(self) -> list[Row]:
        """The rules for postings with an unknown organization type, in priority order."""
        return collect_vocabulary(self.read("cleanup_rules"))

    def _source(self, name: str) -> Table:
        return self.table(
            "published_jobs" if self.published and name == "jobs" else name
        )


DataLocation = str | Warehouse
"""A directory of input tables, or an existing ``Warehouse``."""
