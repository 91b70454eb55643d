"""Cross-document line deduplication, with an index that supports incremental inserts and deletes.

A line's key is the SHA-256 of the line after trimming ASCII whitespace and lowercasing A-Z.
The index has three tables:

* ``references``: the line numbers at which each key occurs in each document.
* ``counts``: the exact document frequency and maximum document id of each key.
* ``filters``: one cuckoo filter per shard, containing the keys that meet the document frequency threshold.

Lines are prefiltered with the cuckoo filters, so only a few candidates are joined to the exact counts.
Inserting or deleting documents recounts only the affected keys, and keys that cross the threshold are
added to or removed from their filter. Texts are never modified in place, so deleting a document
restores the lines that were dropped because of it.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from civicroles.functions.expressions import let
from civicroles.llm.corpus import (
    KEY_TYPE,
    WHITE_SPACE,
    Columns,
    document_key,
    map_batches,
    sanitize_text,
)
from civicroles.llm.cuckoo import CuckooFilter
from civicroles.llm.ragged import Ragged
from civicroles.operators.skew import adaptive_join, salted_join
from civicroles.session import checkpoint

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
LINES_PER_TASK = 500_000

_TABLES = ("references", "counts", "filters")
_SETTING_NAMES = ("shards", "min_length", "min_documents")
_FILTER_SCHEMA = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    """An index of corpus lines with at least ``min_length`` code points after trimming. Updates return a new index.

    Texts are split on line feeds; a null or empty text is one empty line, and long texts are not
    truncated. Rows with the same id and text are one document; rows that share only an id are separate
    documents. A null id sorts lowest. Other columns are ignored.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_length: int
    min_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_length: int = MIN_LENGTH,
        min_documents: int = MIN_DOCUMENTS,
    ) -> "LineIndex":
        """Index a corpus."""
        references = checkpoint(_build_line_references(docs, min_length))
        counts = checkpoint(_count_documents_per_line(references))
        n_shards = _choose_num_shards(references)
        filters = checkpoint(_build_filters(counts, n_shards, min_documents))
        return cls(references, counts, filters, n_shards, min_length, min_documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load a saved index from a directory."""
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES), **settings
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial index cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = (lit(getattr(self, name)).alias(name) for name in _SETTING_NAMES)
        self.counts.sparkSession.range(1, numPartitions=1).select(
            *settings
        ).write.parquet(f"{path}/settings")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents, skipping those that are already indexed."""
        incoming_refs = checkpoint(_build_line_references(docs, self.min_length))
        existing_refs = adaptive_join(
            self.references, incoming_refs.select("doc").distinct(), ["doc"]
        )
        new_refs = checkpoint(
            incoming_refs.join(existing_refs.hint("merge"), "doc", "left_anti")
        )
        count_deltas = _count_documents_per_line(new_refs)
        old_counts = checkpoint(
            adaptive_join(self.counts, count_deltas.select("key"), ["key"])
        )
        new_counts = (
            old_counts.unionByName(count_deltas)
            .groupBy("key")
            .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
        )
        return self._recounted(
            self.references.unionByName(new_refs), old_counts, checkpoint(new_counts)
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Remove the documents listed in the ``doc_id`` column; unknown and null ids are ignored."""
        deleted_ids = doc_ids.select("doc_id", lit(True).alias("leaves")).distinct()
        with_ids = self.references.withColumn("doc_id", col("doc.doc_id"))
        flagged_refs = adaptive_join(with_ids, deleted_ids, ["doc_id"], how="left")
        affected_keys = checkpoint(
            flagged_refs.filter("leaves").select("key").distinct()
        )
        remaining_refs = checkpoint(
            flagged_refs.filter("leaves is null").select(self.references.columns)
        )
        old_counts = checkpoint(adaptive_join(self.counts, affected_keys, ["key"]))
        new_counts = checkpoint(
            _count_documents_per_line(
                adaptive_join(remaining_refs, affected_keys, ["key"], "doc")
            )
        )
        return self._recounted(remaining_refs, old_counts, new_counts)

    def dropped_lines(self) -> DataFrame:
        """Return each ``doc`` that has lines to remove, with their zero-based line numbers in ``dropped``."""
        repeated_keys = self.counts.filter(
            col("documents") >= self.min_documents
        ).select("key", "keeper")
        confirmed = salted_join(
            checkpoint(self._suspects()), repeated_keys, ["key"], "doc"
        )
        duplicates = confirmed.filter(~col("doc.doc_id").eqNullSafe(col("keeper")))
        return duplicates.groupBy("doc").agg(
            flatten(collect_list("lines")).alias("dropped")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove each repeated line from all indexed documents containing it except the one with the largest id.

        Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` (before removal),
        ``n_dropped`` and the full input ``row``. No lines are removed from rows that are not in the index.
        """
        keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
        joined = adaptive_join(keyed_docs, self.dropped_lines(), ["doc"], how="left")
        text = sanitize_text("row.text")

        def drop_lines(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), "dropped"
            )
            return array_join(
                transform(retained_indices, lambda index: lines[index]), "\n"
            )

        return joined.select(
            "doc.doc_id",
            when(col("dropped").isNull(), text)
            .otherwise(let(split(text, "\n"), drop_lines))
            .alias("text"),
            size(split(text, "\n")).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
            "row",
        )

    def _suspects(self) -> DataFrame:
        """Return the candidate references that pass their shard's filter. Skewed shards are salted by ``lane``."""
        sharded = self.references.withColumn("shard", _shard_id(self.shards))
        rows_per_salt = min(
            LINES_PER_TASK, 2 * math.ceil(self.references.count() / self.shards)
        )
        salt_counts = sharded.groupBy("shard").agg(
            ceil(count("*") / rows_per_salt).cast("int").alias("lanes")
        )
        filters = checkpoint(self.filters.join(salt_counts, "shard"))
        probes = adaptive_join(
            sharded, filters.select("shard", "lanes"), ["shard"], "doc"
        ).select(
            "shard",
            pmod(F.hash("doc"), "lanes").alias("lane"),
            *self.references.columns,
        )
        replicas = filters.select(
            "shard", explode(sequence(lit(0), col("lanes") - 1)).alias("lane"), "filter"
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filter, self.references.schema)

    def _recounted(
        self, references: DataFrame, old_counts: DataFrame, new_counts: DataFrame
    ) -> "LineIndex":
        """Return a new index with ``old_counts`` replaced by ``new_counts`` and the filters updated to match."""
        stale_keys = old_counts.select("key", lit(True).alias("stale"))
        unchanged = (
            adaptive_join(self.counts, stale_keys, ["key"], how="left")
            .filter("stale is null")
            .drop("stale")
        )
        counts = checkpoint(unchanged.unionByName(new_counts))
        n_shards = _choose_num_shards(references)
        if n_shards > 2 * self.shards:
            filters = _build_filters(counts, n_shards, self.min_documents)
        else:
            filters = self._updated_filters(counts, old_counts, new_counts)
            n_shards = self.shards
        return replace(
            self,
            references=references,
            counts=counts,
            filters=checkpoint(filters),
            shards=n_shards,
        )

    def _updated_filters(
        self, counts: DataFrame, old_counts: DataFrame, new_counts: DataFrame
    ) -> DataFrame:
        def to_deltas(key_counts: DataFrame, delta: int) -> DataFrame:
            return key_counts.filter(col("documents") >= self.min_documents).select(
                "key", lit(delta).alias("step")
            )

        deltas = (
            to_deltas(old_counts, -1)
            .union(to_deltas(new_counts, 1))
            .groupBy("key")
            .agg(F.sum("step").alias("step"))
        )
        crossings = deltas.filter("step != 0").withColumn(
            "shard", _shard_id(self.shards)
        )
        cogrouped = crossings.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        updated = checkpoint(cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA))
        to_rebuild = updated.filter("filter is null").select("shard")
        rebuild_counts = adaptive_join(
            counts.withColumn("shard", _shard_id(self.shards)),
            to_rebuild,
            ["shard"],
            "key",
        )
        return updated.filter("filter is not null").union(
            _build_filters(rebuild_counts, self.shards, self.min_documents)
        )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Index ``docs`` and remove their repeated lines; see ``LineIndex`` and ``LineIndex.apply``."""
    return LineIndex.build(docs, min_length, min_documents).apply(docs)


def _build_line_references(docs: DataFrame, min_length: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim(lines.values, WHITE_SPACE)
            line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
            row_indices = lines.value_parent_indices().to_numpy()[line_indices]
            yield {
                "key": [
                    hashlib.sha256(key).digest()
                    for key in keys.take(line_indices).cast(pa.binary()).to_pylist()
                ],
                "doc": batch["doc"].take(row_indices),
                "line": line_indices - lines.offsets.to_numpy()[row_indices],
            }

    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    lines = map_batches(texts, hash_lines, f"key binary, doc {KEY_TYPE}, line int")
    return lines.groupBy("key", "doc").agg(
        sort_array(collect_set("line")).alias("lines")
    )


def _count_documents_per_line(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count("*").alias("documents"), F.max("doc.doc_id").alias("keeper")
    )


def _choose_num_shards(references: DataFrame) -> int:
    shuffle_partitions = int(
        references.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil(references.count() / LINES_PER_TASK))


def _shard_id(n_shards: int) -> Column:
    return pmod(F.hash("key"), lit(n_shards))


def _key_hashes(keys: pa.ChunkedArray) -> np.ndarray:
    """Return the first 64 bits of each key."""
    return Ragged.of_bytes(keys.combine_chunks()).values.view("<u8")[::4]


def _build_filters(counts: DataFrame, n_shards: int, min_documents: int) -> DataFrame:
    def build_shard_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
        return _build_filter_row(
            shard, CuckooFilter.of(np.sort(_key_hashes(keys["key"])))
        )

    repeated_keys = counts.filter(col("documents") >= min_documents).select(
        _shard_id(n_shards).alias("shard"), "key"
    )
    return repeated_keys.groupBy("shard").applyInArrow(
        build_shard_filter, _FILTER_SCHEMA
    )


def _update_filter(
    shard: tuple[pa.Scalar], crossings: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply key deletes and inserts to a shard's filter; return a null filter if it must be rebuilt from the counts."""
    if not stored.num_rows:
        return _build_filter_row(shard, None)
    cuckoo_filter = CuckooFilter(stored["filter"][0].as_py())
    hashes = _key_hashes(crossings["key"])
    is_insert = crossings["step"].to_numpy() > 0
    cuckoo_filter.remove(hashes[~is_insert])
    return _build_filter_row(
        shard, cuckoo_filter if cuckoo_filter.add(np.sort(hashes[is_insert])) else None
    )


def _probe_filter(references: pa.Table, stored: pa.Table) -> pa.Table:
    is_candidate = CuckooFilter(stored["filter"][0].as_py()).holds(
        _key_hashes(references["key"])
    )
    return references.drop_columns(["shard", "lane"]).filter(is_candidate)


def _build_filter_row(
    shard: tuple[pa.Scalar], cuckoo_filter: CuckooFilter | None
) -> pa.Table:
    filter_bytes = None if cuckoo_filter is None else bytes(cuckoo_filter)
    return pa.table(
        {"shard": pa.array(shard), "filter": pa.array([filter_bytes], pa.binary())}
    )
