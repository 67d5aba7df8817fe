"""Build small test DataFrames and input tables. Timestamps may be strings, and omitted trailing columns are null."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadloom.sources.tables import SCHEMAS, Weather

READING_SCHEMA = "sensor_id bigint, ts timestamp_ntz, registration int, velocity double, received_at timestamp_ntz"


def timestamp_at(minutes: float, microseconds: int = 0) -> str:
    """Return the timestamp string at the given offset from Monday, 2014-10-20 00:00."""
    return str(
        datetime(2014, 10, 20) + timedelta(minutes=minutes, microseconds=microseconds)
    )


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or mappings keyed by column name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    timestamp_columns = {
        field.name for field in arrow_schema if pa.types.is_timestamp(field.type)
    }

    def parse_row(row: tuple | Mapping) -> dict:
        items = (
            row.items() if isinstance(row, Mapping) else zip(arrow_schema.names, row)
        )
        return {
            k: (
                datetime.fromisoformat(v)
                if k in timestamp_columns and isinstance(v, str)
                else v
            )
            for k, v in items
        }

    return pa.Table.from_pylist([parse_row(row) for row in rows], arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a readings DataFrame from (sensor ID, timestamp, count, speed, arrival time) tuples."""
    return make_df(spark, READING_SCHEMA, rows)


def positions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, SCHEMAS["sensor_positions"], rows)


def weather(
    spark: SparkSession,
    temperature: Iterable[tuple] = (),
    rainfall: Iterable[tuple] = (),
) -> Weather:
    return Weather(
        *(
            make_df(spark, SCHEMAS["temperature_series"], rows)
            for rows in (temperature, rainfall)
        )
    )


def make_reading(*values) -> dict:
    """Build a row for either readings table from sensor ID, timestamp, count, speed and arrival time."""
    return dict(
        zip(("sensor_id", "ts", "registration", "velocity", "received_at"), values)
    )


def write_table(path: Path, table_name: str, rows: Iterable[tuple | Mapping]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(
    folder: Path, without: str | None = None, **tables: Iterable[tuple | Mapping]
) -> str:
    """Write every input table except ``without`` to ``folder``. Tables not provided are written empty."""
    for name in SCHEMAS.keys() - {without}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)
