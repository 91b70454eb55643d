"""Versioned Parquet tables that are never modified in place.

Spark writes each new snapshot, or only the partitions affected by a merge, to a new directory. A pointer
file, written last, commits the version by listing the directories that readers should scan.
This behaves like an overwrite but deletes nothing: a failed write leaves the table unchanged, and one
job can keep reading while another writes.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_set, inline, lit
from pyspark.sql.types import StructType

from civicroles.sources.buckets import BUCKET_COLUMN, COMPRESSION, Buckets
from civicroles.sources.files import Files
from civicroles.sources.schemas import AUDIT_COLUMNS
from civicroles.sources.scratch import Stage

log = logging.getLogger(__name__)

POINTER_FILE = "_CURRENT.json"
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_REPARTITION_BYTES = 1024 * 1024
# Up to this many buckets, writing one file per task per bucket is cheaper than a shuffle.
MAX_UNSHUFFLED_BUCKETS = 128

_VERSION_DIR_PATTERN = re.compile(r"version=(\d{9})-([\w.-]*)")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DataCheck = Callable[[DataFrame], None]
"""Validates written rows before they are committed, and raises to reject them."""


def repartition_small_input(
    rows: DataFrame, file_sizes: Iterable[int], key: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``key``, or by the first column (an id), if the input files are too small to use all cores.

    Large input keeps the partitioning of the scan, as does input too small to justify a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    sizes = list(islice(file_sizes, num_cores))
    leaves_cores_idle = (
        len(sizes) < num_cores
        and MIN_REPARTITION_BYTES < sum(sizes) < num_cores * ROW_GROUP_BYTES
    )
    return (
        rows.repartition(num_cores, *(key or rows.columns[:1]))
        if leaves_cores_idle
        else rows
    )


class StaleWriteError(ValueError):
    """Raised when a commit would overwrite another job's concurrent write. Retry the job."""


class TableVersion(NamedTuple):
    """The directory of one write. ``tag`` identifies the writer, so a restarted job can find its own output."""

    number: int
    tag: str
    path: str


@dataclass
class Written:
    """A job's output: the rows read back from storage, the metrics observed during the write, and any reports."""

    rows: DataFrame
    path: str
    metrics: dict[str, object] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


class _VersionPointer(NamedTuple):
    number: int
    folders: list[str]
    with_seed: bool
    buckets: int | None = None
    metrics: dict | None = None


@dataclass
class Table:
    """A table stored as versions under ``path``, which extend or replace an optional read-only ``seed``.

    An instance is pinned to the snapshot it first read and rejects writes if another job has written since,
    so use the same instance to read and write back. Without a ``path`` the table is read-only.
    """

    spark: SparkSession
    path: str | None
    schema: str | None = None
    seed: str | None = None
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    _dealt_seed: DataFrame | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def latest(self, tag: str | None = None) -> TableVersion | None:
        """Return the latest committed version, optionally filtered by ``tag``."""
        candidates = (
            version
            for version in reversed(self._attempts())
            if tag in (None, version.tag)
        )
        return next(
            (
                version
                for version in candidates
                if self._files.exists(f"{version.path}/{POINTER_FILE}")
            ),
            None,
        )

    def written(self, tag: str) -> Written | None:
        """Return the result of the committed write with this tag, or None if there is none."""
        version = self.latest(tag)
        return version and Written(
            self.spark.read.parquet(version.path),
            version.path,
            self._load(version).metrics,
        )

    def exists(self) -> bool:
        """Return whether the table has a seed or a committed version."""
        return bool(self._current.number or self._current.with_seed)

    def required(self) -> "Table":
        """Return this table, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table at {' or '.join(filter(None, [self.seed, self.path]))}"
            )
        return self

    @cached_property
    def buckets(self) -> Buckets | None:
        """The bucket layout of a table with ``bucket_by``: the stored one, or initially one based on its size."""
        if self._current.buckets:
            return Buckets(self.bucket_by, self._current.buckets)
        return self._sized_buckets() if self.bucket_by else None

    def with_all_columns(self) -> "Table":
        """Return the table with its files' undeclared columns added to the schema, so a rewrite preserves them."""
        if not (self.schema and self._paths()):
            return self
        known_columns = {*StructType.fromDDL(self.schema).names, *AUDIT_COLUMNS}
        extra_schema = StructType(
            [
                field
                for field in self.newest_files().schema
                if field.name not in known_columns
            ]
        )
        return replace(
            self, schema=", ".join(filter(None, [self.schema, extra_schema.toDDL()]))
        )

    def with_dealt_seed(self, stage: Stage) -> "Table":
        """Switch any seed to a staged, bucketed copy so that joins do not shuffle it, and return this table."""
        if self._current.with_seed:
            seed_df = self._scan([], self.schema, True)
            if self.buckets.count <= MAX_UNSHUFFLED_BUCKETS:
                seed_df = self.buckets.portioned(
                    seed_df, Files(self.spark, self.seed).size(self.seed)
                )
            else:
                seed_df = self.buckets.align(seed_df)
            self._dealt_seed = stage(seed_df, self.buckets)
        return self

    def newest_files(self) -> DataFrame:
        """Read the most recently written directory with the schema inferred from its files."""
        return (
            self.spark.read.parquet(self._paths()[-1]) if self._paths() else self.read()
        )

    def read(self) -> DataFrame:
        """Read all rows. The table must exist."""
        return self.required().read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with the declared schema if the table does not exist yet."""
        return self._scan(self._current.folders, self.schema, self._current.with_seed)

    def read_spread(self) -> DataFrame:
        """Like ``read_or_empty``, but apply ``repartition_small_input`` for expensive per-row processing."""
        if self._dealt_seed is not None:
            return self.read_or_empty()
        sizes = (
            size
            for path in self._paths()
            for size in Files(self.spark, path).data_sizes(path)
        )
        return repartition_small_input(self.read_or_empty(), sizes, self.bucket_by)

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """Read only the stored partitions that ``rows`` map to. Other directories are pruned without being listed."""
        return self._scan(self._folders_of(rows), self.schema, self._current.with_seed)

    def share_touched_by(self, rows: DataFrame) -> float:
        """Return the fraction of stored partitions that ``rows`` map to."""
        return len(self._folders_of(rows)) / max(len(self._current.folders), 1)

    def replace(
        self,
        rows: DataFrame,
        tag: str = "",
        metrics: Mapping[str, Column] | None = None,
        check: DataCheck | None = None,
    ) -> Written:
        """Overwrite the table with ``rows``. ``metrics`` are aggregates observed during the write."""
        return self._write(self._aligned(rows), [], False, tag, metrics, check)

    def append(
        self,
        rows: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        tag: str = "",
    ) -> Written:
        """Append rows to a non-bucketed table."""
        if self.bucket_by:
            raise ValueError(f"{self.path} has a key: use merge")
        return self._write(
            rows, self._current.folders, self._current.with_seed, tag, metrics
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str = "",
        check: DataCheck | None = None,
    ) -> Written:
        """Rewrite the partitions affected by ``updates_df``, and any seed, as ``merge_fn(existing_df, updates_df)``.

        In a bucketed table both inputs are co-partitioned, so a join on the key shuffles only the updates.
        """
        affected_dirs = self._folders_of(updates_df)
        existing_df = self._scan(affected_dirs, self.schema, self._current.with_seed)
        merged_df = merge_fn(self._aligned(existing_df), self._aligned(updates_df))
        return self._write(
            merged_df,
            sorted(set(self._current.folders) - set(affected_dirs)),
            False,
            tag,
            check=check,
        )

    def rebucket(self) -> Written:
        """Rewrite a bucketed table with a bucket count suited to its current size. Requires one shuffle."""
        df, self.buckets = self.read(), self._sized_buckets()
        return self.replace(df, "rebucket", {"buckets": lit(self.buckets.count)})

    def save(self, write_fn: Callable[[str], None]) -> str:
        """Commit a non-tabular artifact, such as documents or a model. ``write_fn`` populates the version directory."""
        version = self._next_version("")
        write_fn(version.path)
        self._publish(version, _VersionPointer(version.number, [], False))
        return version.path

    def _write(
        self,
        rows: DataFrame,
        retained_dirs: list[str],
        with_seed: bool,
        tag: str,
        metrics: Mapping[str, Column] | None = None,
        check: DataCheck | None = None,
    ) -> Written:
        version = self._next_version(tag)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(value.alias(name) for name, value in metrics.items())
            )
        if self.buckets:
            self.buckets.write(rows, self._files.absolute(version.path))
        else:
            rows.write.partitionBy(*self.partition_by).parquet(
                version.path, compression=COMPRESSION
            )
        new_dirs = [version.path.rpartition("/")[2]]
        if self.buckets or self.partition_by:
            new_dirs = [
                f"{new_dirs[0]}/{name}"
                for name in self._files.names(version.path)
                if "=" in name
            ]
        result = Written(
            self._scan(new_dirs, rows.schema.toNullable().toDDL()), version.path
        )
        if metrics:
            result.metrics = observation.get
        if check:
            check(result.rows)
        num_buckets = self.buckets and self.buckets.count
        self._publish(
            version,
            _VersionPointer(
                version.number,
                retained_dirs + new_dirs,
                with_seed,
                num_buckets,
                result.metrics,
            ),
        )
        return result

    def _publish(self, version: TableVersion, pointer: _VersionPointer) -> None:
        """Commit a version by writing its pointer file. Of two concurrent writes, the one that started first fails."""
        snapshot = vars(self).pop("_current", None)
        latest = self.latest()
        vars(self).pop("buckets", None)
        if snapshot and (
            snapshot.number != (latest.number if latest else 0)
            or self._attempts()[-1] != version
        ):
            raise StaleWriteError(
                f"another job has written {self.path} since this one read it"
            )
        self._files.create(
            f"{version.path}/{POINTER_FILE}", json.dumps(pointer._asdict(), default=str)
        )
        log.info("published %s %s", version.path, pointer.metrics)

    def _scan(
        self, dirs: Sequence[str], schema: str | None, with_seed: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        dfs = []
        if with_seed:
            dfs.append(
                reader.parquet(self.seed)
                if self._dealt_seed is None
                else self._dealt_seed
            )
        if dirs and self.buckets:
            glob_pattern = f"{self._files.absolute(self.path)}/{{{','.join(dirs)}}}"
            dfs.append(self.buckets.read(self.spark, glob_pattern, schema))
        elif dirs:
            paths = (f"{self.path}/{directory}" for directory in dirs)
            df = reader.option("basePath", self.path).parquet(*paths)
            dfs.append(
                df.to(StructType.fromDDL(schema))
                if schema and self.partition_by
                else df.drop("version")
            )
        if not dfs:
            return (
                self.spark.range(0)
                .select(inline(array().cast(f"array<struct<{schema}>>")))
                .limit(0)
            )
        return reduce(DataFrame.unionByName, dfs)

    def _folders_of(self, rows: DataFrame) -> list[str]:
        if not self._current.folders:
            return []
        partition_col = BUCKET_COLUMN if self.buckets else self.partition_by[0]
        partition_expr = self.buckets.number() if self.buckets else col(partition_col)
        values = rows.agg(
            collect_set(coalesce(partition_expr.cast("string"), lit(_NULL_PARTITION)))
        ).first()[0]
        partitions = {f"{partition_col}={value}" for value in values}
        return [
            directory
            for directory in self._current.folders
            if unquote(directory.partition("/")[2]) in partitions
        ]

    def _aligned(self, rows: DataFrame) -> DataFrame:
        return self.buckets.align(rows) if self.buckets else rows

    def _sized_buckets(self) -> Buckets:
        total_bytes = sum(Files(self.spark, path).size(path) for path in self._paths())
        return Buckets.sized(self.spark, self.bucket_by, total_bytes)

    def _paths(self) -> list[str]:
        return [self.seed] * self._current.with_seed + [
            f"{self.path}/{directory}" for directory in self._current.folders
        ]

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark, self.path)

    @cached_property
    def _current(self) -> _VersionPointer:
        if version := self.latest():
            return self._load(version)
        return _VersionPointer(
            0, [], bool(self.seed) and Files(self.spark, self.seed).exists(self.seed)
        )

    def _load(self, version: TableVersion) -> _VersionPointer:
        return _VersionPointer(
            **json.loads(self._files.read(f"{version.path}/{POINTER_FILE}"))
        )

    def _attempts(self) -> list[TableVersion]:
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                self._files.names(self.path) if self.path else [],
            ),
        )
        return [
            TableVersion(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _next_version(self, tag: str) -> TableVersion:
        if not self.path:
            raise ValueError(
                "to write, name a warehouse folder or set spark.checkpoint.dir"
            )
        number = max((version.number for version in self._attempts()), default=0) + 1
        if not _VERSION_DIR_PATTERN.fullmatch(
            dir_name := f"version={number:09d}-{tag}"
        ):
            raise ValueError(f"a tag must fit in a folder name: {tag!r}")
        return TableVersion(number, tag, f"{self.path}/{dir_name}")
