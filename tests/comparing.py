"""Compare job output with a DuckDB query result or another DataFrame."""

from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadloom.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with dates and timestamps as strings, sorted by all columns with nulls first."""
    rows = (
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in df.collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_folder_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in a folder, in filename order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def snapshot_mtimes(folder: Path, pattern: str = "**/*") -> dict[Path, int]:
    """Map the files under a folder to their modification times, for checking that a job did not modify them."""
    return {
        path: path.stat().st_mtime_ns for path in folder.glob(pattern) if path.is_file()
    }


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
