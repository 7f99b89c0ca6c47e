"""Helpers for building small test tables and comparing results regardless of row order."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dropgate.sources.tables import SCHEMAS

HEADER = "Name,Address,Type,Bedroom Limit,Guest Limit,Expiration Date,Location,X,Y"
RECORD = 'oak inn,1 elm st,hotel,2,4,25/12/2025,"(29.9, -90.1)",3680000,530000'
GOOD_FILE = f"{HEADER}\n{RECORD}\n"

DAY = date(2026, 2, 1)
NOON = datetime(2026, 2, 1, 12, tzinfo=UTC)
LISTING = {
    "batch_date": DAY,
    "file_name": "good.csv",
    "landed_at": NOON,
    "name": "oak inn",
    "address": "1 elm st",
    "type": "hotel",
    "bedroom_limit": "2",
    "guest_limit": "4",
    "expiration_date": "25/12/2025",
    "location": "(29.9, -90.1)",
    "x": "3680000",
    "y": "530000",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    types = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in types.items()})
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_listings(
    spark: SparkSession, *overrides: Mapping, first_id: int = 0
) -> DataFrame:
    """Build one raw row per mapping in `overrides`, using a valid listing for the defaults."""
    rows = [
        {**LISTING, "row_id": n, **override}
        for n, override in enumerate(overrides, first_id)
    ]
    return make_dataframe(spark, "raw_listings", rows)


def make_landing_zone(
    spark: SparkSession, bodies: Mapping[str, str | bytes]
) -> DataFrame:
    rows = [(key, NOON, as_bytes(body)) for key, body in bodies.items()]
    return make_dataframe(spark, "drop_files", rows)


def as_bytes(body: str | bytes) -> bytes:
    return body.encode() if isinstance(body, str) else body


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping | tuple]]) -> str:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, keyed by its tuple of normalized values."""
    columns = _as_arrow(table).columns
    return Counter(
        zip(*[map(_normalize_value, column.to_pylist()) for column in columns])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"Not expected: {unexpected}. Not found: {missing}."


def read_data_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of all part files under `folder`, keyed by relative path."""
    paths = [path for path in folder.rglob("part-*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def get_physical_plan(df: DataFrame) -> str:
    output = io.StringIO()
    with redirect_stdout(output):
        df.explain()
    return output.getvalue().removeprefix("== Physical Plan ==").strip()
