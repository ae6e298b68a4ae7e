"""Helpers for building test inputs and comparing results."""

import csv
import io
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from milekeeper.definitions import load_sql_definitions
from milekeeper.sources.tables import INPUT_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# Default string attributes for a synthetic member.
_MEMBER_TEXT_DEFAULTS = {
    "country": "Farland",
    "province": "North",
    "city": "Alton",
    "postal_code": "007",
    "gender": "Female",
    "education": "College",
    "marital_status": "Single",
    "loyalty_card": "Blue",
    "enrollment_type": "Regular",
}


def make_member(member_id, **overrides):
    """Build a loaded member row."""
    row = {
        "loyalty_number": member_id,
        **_MEMBER_TEXT_DEFAULTS,
        "salary": 50000,
        "clv": 1000,
    }
    row |= {"enrollment_date": date(2020, 1, 1), "cancellation_date": None, **overrides}
    return row | {column: Decimal(row[column]) for column in ("salary", "clv")}


def month(
    member_id, activity_date, flights=1, distance=100, earned=10, redeemed=0, cost=0
):
    """Build a loaded activity row."""
    values = (
        member_id,
        activity_date,
        flights,
        distance,
        Decimal(earned),
        redeemed,
        Decimal(cost),
    )
    return dict(zip(INPUT_TYPES["loaded_activity"], values))


def make_raw_member(row_id, member_id, **overrides):
    """Build a raw member row that equals `make_member(member_id)` after cleaning."""
    row = {"row_id": row_id, "loyalty_number": str(member_id), **_MEMBER_TEXT_DEFAULTS}
    row |= {
        "salary": "50000",
        "clv": "1000",
        "enrollment_year": "2020",
        "enrollment_month": "1",
    }
    return row | overrides


def make_raw_activity(
    row_id, member_id, year, month, flights=1, distance=100, earned=10, **overrides
):
    """Build a raw activity row."""
    values = map(str, (member_id, year, month, flights, distance, earned, 0, 0))
    return dict(zip(INPUT_TYPES["raw_activity"], (row_id, *values))) | overrides


def parse_raw_rows(table_name, csv_text):
    """Parse headerless CSV text into raw rows with sequential row IDs."""
    records = csv.reader(io.StringIO(csv_text.strip()))
    return [
        dict(zip(INPUT_TYPES[table_name], (i, *values)))
        for i, values in enumerate(records, 1)
    ]


def create_arrow_table(table_name, rows):
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in INPUT_TYPES[table_name].items()
    ]
    if table_name == "raw_activity":
        fields.append(("delivered_at", pa.timestamp("us")))
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_input_df(spark, table_name, rows):
    """Create a multi-partition DataFrame with the input table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows)).repartition(3)


def add_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write each table's rows round-robin to Parquet files. Omitted tables are written empty."""
    for table_name in INPUT_TYPES:
        rows = tables.get(table_name, [])
        for start in range(3 if rows else 1):
            add_parquet_file(data_dir, table_name, rows[start::3])
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a SQL statement in DuckDB against the input tables in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in INPUT_TYPES:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.execute(sql)


def get_expected_rows(data_dir, job_name):
    """Compute a job's expected result by running its SQL definition in DuckDB."""
    return run_duckdb_query(data_dir, statements()[job_name])


@cache
def statements():
    return load_sql_definitions()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def to_multiset(rows):
    """Count rows for order-independent comparison, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def assert_declared_types(job_name, dtypes):
    """A job's column types are those that its users rely on, if `result_types.txt` lists it."""
    entries = Path(__file__).with_name("result_types.txt").read_text().split("\n\n")
    declared_schemas = dict(" ".join(entry.split()).split(": ") for entry in entries)
    actual = ", ".join(f"{column} {dtype}" for column, dtype in dtypes)
    assert actual == declared_schemas.get(job_name, actual)
