"""Helpers for building small test tables and comparing results as plain Python values."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.schemas import INPUT_TABLES, VECTOR_DIM


def at(text):
    """Parse a naive UTC timestamp, as used in collected results. The date defaults to 2024-01-20."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-20 {text}")


def to_arrow_table(rows, schema):
    """Convert dicts or tuples to an Arrow table. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def stored_posts(spark, rows):
    """Build a stored posts DataFrame from dicts, defaulting to sequential IDs and label ``war``."""
    return create_df(spark, make_post_records(rows), "stored_posts")


def make_post_records(rows, first_id=0):
    defaults = {"processing_time": at("12:00"), "crisis_type": "war"}
    return [
        {"record_id": record_id, **defaults, **row}
        for record_id, row in enumerate(rows, first_id)
    ]


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def add_stream_file(source_dir, rows, schema):
    """Atomically add one Parquet file to a streaming source directory."""
    Path(source_dir).mkdir(exist_ok=True)
    file_index = len(list(Path(source_dir).iterdir()))
    pq.write_table(to_arrow_table(rows, schema), f"{source_dir}/_{file_index}.parquet")
    Path(source_dir, f"_{file_index}.parquet").rename(
        f"{source_dir}/{file_index}.parquet"
    )


def records(data):
    """Convert a DataFrame or Arrow table to a list of dicts with naive UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        {name: _to_naive(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_table_records(data_dir, name):
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_reference_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return records(pa.table(connection.sql(sql)))


def values(df, *columns):
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column."""
    tuples = [tuple(row.values()) for row in records(df.select(*columns or "*"))]
    return [row[0] if len(row) == 1 else row for row in sorted(tuples, key=_sort_key)]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, checking column order and allowing float tolerance."""
    assert len(actual) == len(expected)
    sorted_inputs = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_inputs):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def padded_vector(*leading_values):
    """Return ``leading_values`` as a float vector, zero-padded to ``VECTOR_DIM``."""
    return [*map(float, leading_values)] + [0.0] * (VECTOR_DIM - len(leading_values))


def normalize_valid_vectors(rows, column="vector"):
    """Return the rows with a valid nonzero vector and a matrix of their L2-normalized vectors."""

    def is_valid(vector):
        is_finite = all(value is not None and math.isfinite(value) for value in vector)
        return len(vector) == VECTOR_DIM and is_finite and any(vector)

    valid_rows = [row for row in rows if is_valid(row[column] or [])]
    matrix = np.array([row[column] for row in valid_rows], float).reshape(
        -1, VECTOR_DIM
    )
    return valid_rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def _to_naive(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, list)]


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        arrays = np.array(got, float), np.array(wanted, float)
        return len(got) == len(wanted) and np.allclose(
            *arrays, rtol=0, atol=1e-7, equal_nan=True
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
