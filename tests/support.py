"""Helpers for building small test tables and comparing results. All test data is synthetic."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicroles.sources.schemas import INPUT_SCHEMAS, SCHEMAS
from civicroles.sources.warehouse import Warehouse

NOW = datetime(2026, 3, 18, 12, tzinfo=timezone.utc)

STATES = {
    "IL": "Illinois",
    "VA": "Virginia",
    "DC": "District of Columbia",
    "TX": "Texas",
}

TERMS = [
    ("public", None, "city of "),
    ("public", None, "civic"),
    ("blocklist", None, "acme staffing"),
    ("org_type", "local", "city of"),
    ("org_type", "federal", "federal"),
    ("org_type", None, "clerk"),
    ("org_type_old", "state", "civic"),
    ("sector", "legal", "attorney"),
    ("sector", "technology", "developer"),
]


def offset_from_now(**offset) -> datetime:
    return NOW + timedelta(**offset)


def day(day_of_month: int) -> date:
    return date(2026, 3, day_of_month)


def job(name: str, **overrides) -> dict:
    return {
        "id": name,
        "source": "jooble",
        "source_id": name,
        "is_active": True,
        **overrides,
    }


def make_incoming_row(
    row_no: int, run: int, source_id: str | None, **overrides
) -> dict:
    metadata = {
        "row_no": row_no,
        "run_date": day(run),
        "fetched_at": offset_from_now(days=run - 18, seconds=row_no),
    }
    return {**metadata, "source": "jooble", "source_id": source_id, **overrides}


def make_feed_item(
    item_id: int, source: str, payload: str | None, run: int = 14, **overrides
) -> dict:
    metadata = {"run_date": day(run), "query_no": 1, "page": 1, "pos": item_id}
    fetched_at = offset_from_now(days=run - 18, seconds=item_id)
    return {
        "item_id": item_id,
        "source": source,
        **metadata,
        "fetched_at": fetched_at,
        "payload": payload,
        **overrides,
    }


def make_rule(rule_no: int, outcome: str, **conditions) -> dict:
    defaults = {
        "sources": [],
        "org_names": [],
        "any_of": [],
        "none_of": [],
        "no_location": False,
    }
    return {
        "rule_no": rule_no,
        "pass_no": 1,
        "outcome": outcome,
        **defaults,
        **conditions,
    }


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or the name of a known table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def evaluate_expression(spark, expression, values, data_type: str = "string") -> list:
    """Evaluate ``expression(column)`` for each value and return the results in input order."""
    df = create_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).repartition(1)
    results = records(df.select("place", expression(df["value"]).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]


def make_warehouse(spark, folder: Path, **tables) -> Warehouse:
    """Create a warehouse with the given tables and small default lookup tables. All other tables are empty."""
    lookup_tables = {
        "us_states": STATES.items(),
        "keyword_terms": [(i, *term) for i, term in enumerate(TERMS)],
        "sector_rules": [(1, "finance", "title", "(budget|tax$)")],
    }
    (folder / "data").mkdir(parents=True)
    for name in INPUT_SCHEMAS:
        if (rows := tables.get(name, lookup_tables.get(name, []))) is not None:
            pq.write_table(
                create_arrow_table(name, rows), folder / "data" / f"{name}.parquet"
            )
    return Warehouse(spark, folder / "data", folder / "warehouse")


def records(rows) -> list[dict]:
    return rows.toArrow().to_pylist()


def index_by_key(rows, key: str = "id", column: str | None = None) -> dict:
    """Map each key to its row, or to the value of ``column`` if given, asserting that keys are unique."""
    row_dicts = records(rows)
    by_key = {row[key]: row[column] if column else row for row in row_dicts}
    assert len(by_key) == len(row_dicts), f"{key} repeats"
    return by_key


def to_tuple_set(rows) -> set[tuple]:
    """Collect rows as a set of tuples, asserting there are no duplicates. List values are converted to tuples."""
    row_tuples = [
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in records(rows)
    ]
    assert len(set(row_tuples)) == len(row_tuples), "a row repeats"
    return set(row_tuples)


def get_query_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``. Any ``tables`` override those of the same name."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS.keys() - tables.keys():
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    for name, table in tables.items():
        connection.from_arrow(table).create(name)
    return pa.table(connection.sql(sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match exactly, including duplicate counts, ignoring row and column order."""

    def to_multiset(rows):
        return Counter(
            tuple(
                (name, tuple(value) if isinstance(value, list) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, like {sorted(extra, key=repr)[:1]}; "
        f"{missing.total()} missing rows, like {sorted(missing, key=repr)[:1]}"
    )
