"""Shared test helpers."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spanledger.operators.skew import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from spanledger.sources.datasets import SCHEMAS

# Force small inputs through the large-scale code paths: slicing, salting and non-broadcast joins.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS: "2",
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,8)": pa.decimal128(10, 8),
    "decimal(11,8)": pa.decimal128(11, 8),
}


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    names, dtypes = zip(*(field.split(" ") for field in schema.split(", ")))
    columns = [
        pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, dtype in enumerate(dtypes)
    ]
    return pa.table(columns, names=names)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, schema: str, rows: list[tuple]) -> None:
    """Atomically write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def connect_duckdb(data_dir: str | Path):
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return conn


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset that ignores order and counts duplicates."""
    return Counter(rows_of(df))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(result: DataFrame | pa.Table, conn, sql: str) -> None:
    """Assert that columns and rows match the SQL output, ignoring row order and float rounding."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = conn.sql(sql)
    assert table.column_names == list(expected.columns)
    actual_rows = Counter(rows_of(table))
    expected_rows = Counter(expected.fetchall())
    extra = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    within_tolerance = len(extra) == len(missing) and all(
        all(map(_values_match, left, right)) for left, right in zip(extra, missing)
    )
    assert (
        within_tolerance
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
