"""Utilities for reading a corpus and processing its texts in size-bounded Arrow batches."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicroles.llm.ragged import Ragged
from civicroles.sources.files import Files
from civicroles.sources.tables import repartition_small_input

# Intermediate arrays take about 40x the size of a batch's text, and larger batches are barely faster.
BATCH_BYTES = 1024 * 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY_TYPE = "struct<doc_id: long, variant: long>"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning it if it has too few files to use all cores."""
    path = f"{folder}/{name}.parquet"
    return repartition_small_input(
        spark.read.parquet(path), Files(spark, path).data_sizes(path)
    )


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitised, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def document_key() -> Column:
    """Build a join key of ``KEY_TYPE`` that works even if ids are null or shared by different texts."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text()).alias("variant"),
    )


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hashing their unique ``key``, so the result is independent of row order.

    Rows are prefiltered to about twice the limit, so the final task's input does not grow with the dataset.
    """
    hash_bucket = pmod(xxhash64(key), lit(max(rows.count(), 1)))
    return (
        rows.where(hash_bucket < 2 * limit + 100).orderBy(hash_bucket, key).limit(limit)
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``BATCH_BYTES`` of ``text``, excluding its last row."""
    for batch in batches:
        slice_ids = Ragged.of_bytes(batch["text"]).offsets[:-1] // BATCH_BYTES
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts.tolist(), sizes.tolist())


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Call ``func`` once per partition, on the batches produced by ``split_batches_by_size``."""
    _set_default_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(output_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches_by_size(batches)):
            yield pa.record_batch(
                [_to_arrow(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )
        _release_unused_memory()

    return rows.mapInArrow(process_partition, output_schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``func`` derives from its text."""

    def apply_with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ({"doc_id": batch["doc_id"], **func(batch["text"])} for batch in batches)

    return map_batches(select_texts(docs), apply_with_ids, f"doc_id long, {schema}")


def map_texts_with_rows(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Like ``map_texts``, but keep the full input row in a ``row`` struct. Only the text is sent to Python."""
    _set_default_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def to_struct_array(columns: Columns) -> pa.Array:
        arrays = [_to_arrow(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(output_schema)
    def transform_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_size(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield to_struct_array(func(batch["text"]))
        _release_unused_memory()

    return docs.select(
        struct("*").alias("row"), inline(array(transform_udf(sanitize_text())))
    )


def aggregate_counts(
    docs: DataFrame, count: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Apply ``count`` to each batch of texts and sum the resulting arrays of ``num_bins`` counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(
            (count(batch["text"]).astype(np.int64) for batch in batches),
            np.zeros(num_bins, np.int64),
        )
        yield {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}

    totals = (
        map_batches(select_texts(docs), count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    dense_counts = np.zeros(num_bins, np.int64)
    dense_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return dense_counts


def split_distinct_chunks(
    texts: pa.Array, find_starts: Callable[[Ragged], np.ndarray]
) -> tuple[pa.Array, Ragged]:
    """Split texts before the bytes ``find_starts`` marks; return the distinct chunks and each text's chunk indices.

    Words repeat, so processing each distinct chunk once is much cheaper than processing every text.
    """
    text_bytes = Ragged.of_bytes(texts)
    chunks, offsets = text_bytes.cut(find_starts(text_bytes))
    encoded_chunks = chunks.to_strings().dictionary_encode()
    return encoded_chunks.dictionary, Ragged(encoded_chunks.indices.to_numpy(), offsets)


def is_white_space(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are in ``WHITE_SPACE``."""
    return (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))


class BoundedCache(dict):
    """Caches a function's results by argument. The whole cache is cleared when it reaches ``max_size``."""

    def __init__(self, func: Callable, max_size: int = 300_000):
        super().__init__()
        self._compute = func
        self._limit = max_size
        self._held = 0

    def __missing__(self, key):
        if self._held >= self._limit:
            self.clear()
            self._held = 0
        # A long string counts as several entries, so that the limit bounds memory.
        self._held += 1 + (len(key) >> 4 if isinstance(key, str) else 0)
        value = self[key] = self._compute(key)
        return value


def _set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it, because Spark buffers batches off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def _release_unused_memory() -> None:
    """Free a finished task's models and array memory, which a reused Python worker would otherwise retain."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # The system pool is the C heap, where NumPy allocates its arrays.
    pa.system_memory_pool().release_unused()


def _to_arrow(
    values: pa.Array | np.ndarray | Sequence, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
