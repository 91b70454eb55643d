"""Select publishable data and check it for personally identifiable information (PII)."""

import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from civicroles.functions.status import is_active
from civicroles.functions.text import fold
from civicroles.operators.frames import create_literal_df
from civicroles.operators.skew import salted_join
from civicroles.session import checkpoint

# The documented columns of a published posting.
PUBLIC_COLUMNS = (
    "id",
    "title",
    "organization",
    "organization_type",
    "sector",
    "location_city",
    "location_state",
    "employment_type",
    "experience_level",
    "is_entry_level",
    "is_remote",
    "is_active",
    "salary_min",
    "salary_max",
    "pay_grade",
    "closing_date",
    "posted_date",
    "application_url",
    "description",
)
PRIVATE_COLUMNS = ("email", "source_note")
AUDITED_COLUMNS = (
    "title",
    "organization",
    "description",
    "qualifications",
    "application_url",
    "raw_data",
)

# Anchor each match to the start of a run of local-part characters or the end of the previous
# match, so a long run containing no address is scanned only once.
_EMAIL_LOCAL_CHARS = f"[{string.ascii_letters}{string.digits}._%+-]"
_EMAIL_DOMAIN_CHARS = f"[{string.ascii_letters}{string.digits}.-]"
EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@{_EMAIL_DOMAIN_CHARS}+\.[A-Za-z]{{2,}}"


class PrivateDataError(ValueError):
    """Raised when a table to be written or returned contains a private column."""


def check_no_private_columns(df: DataFrame) -> DataFrame:
    """Return ``df``, or raise if any column or nested field name contains a private column name."""
    private_fields = [
        name
        for name in _field_names(df.schema)
        if any(part in name.lower() for part in PRIVATE_COLUMNS)
    ]
    if private_fields:
        raise PrivateDataError(f"private columns: {', '.join(private_fields)}")
    return df


def select_public_postings(jobs: DataFrame) -> DataFrame:
    """Return active postings with only the documented public columns."""
    return jobs.filter(is_active()).select(*PUBLIC_COLUMNS)


def drop_private_columns(df: DataFrame) -> DataFrame:
    """Drop the columns holding subscriber email addresses and the names of pick contributors."""
    return df.drop(*PRIVATE_COLUMNS)


def audit_email_exposure(jobs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """For each audited column, count postings that expose any email address and those that expose a subscriber's."""
    texts = jobs.unpivot("id", list(AUDITED_COLUMNS), "column_name", "text").filter(
        col("text").contains("@")
    )
    emails = texts.select(
        "id", "column_name", explode(regexp_extract_all("text", lit(EMAIL_PATTERN), 0))
    )
    # Hash addresses before checkpointing so none are left in plaintext in the shared directory.
    exposed_hashes = checkpoint(
        emails.select("id", "column_name", sha2(lower("col"), 256).alias("address"))
    )
    subscriber_hashes = subscribers.select(
        sha2(fold("email"), 256).alias("address"), lit(True).alias("subscribed")
    )
    counts = (
        salted_join(
            exposed_hashes, subscriber_hashes.distinct(), ["address"], "id", "left"
        )
        .groupBy("column_name")
        .agg(
            count_distinct("id").alias("rows_with_address"),
            count_distinct("address").alias("distinct_addresses"),
            count_distinct(when(col("subscribed"), col("id"))).alias(
                "rows_with_subscriber"
            ),
        )
    )
    columns_df = create_literal_df(
        jobs.sparkSession,
        ({"column_name": name} for name in AUDITED_COLUMNS),
        "column_name string",
    )
    return columns_df.join(counts, "column_name", "left").fillna(0)


def _field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from _field_names(field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _field_names(data_type.elementType)
    elif isinstance(data_type, MapType):
        yield from _field_names(data_type.valueType)
