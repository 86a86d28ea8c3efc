"""Helpers for building inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fourfold.sources.sensor_layout import FEATURES, FIELDS

NAN, INF = math.nan, math.inf


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_files(output_dir: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def make_sensor_line(activity: object, values=None, **overrides: object) -> str:
    """Build a synthetic sensor log line. Unused fields contain "junk", which parsers must ignore."""
    features = dict(
        zip(FEATURES, range(len(FEATURES)) if values is None else values, strict=True)
    )
    record = {"activity": activity, **features, **overrides}
    return " ".join(str(record.get(field, "junk")) for field in FIELDS)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result.

    Row order is ignored. Doubles are compared with absolute and relative tolerances of 1e-9.
    """
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if pa.types.is_floating(expected.type):
        assert actual.is_null().equals(expected.is_null()), name
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.equals(expected), name
