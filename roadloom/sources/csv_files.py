"""Readers for the source CSV files. A path may be a file, a folder or a glob pattern.

Schemas are declared rather than inferred, which saves a pass over the data. Use ``roadloom.ingest`` when malformed
lines must be tracked individually.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from roadloom.domain import normalize_sensor_type
from roadloom.sources.tables import Weather, with_sensor_type

# The schemas of the headerless files, in column order, and the two required header columns of a weather file.
READING_FIELDS = (
    "sensor_id bigint, ts timestamp_ntz, registration int, field_3 string, field_4 string, field_5 string, "
    "velocity double"
)
POSITION_FIELDS = {"sensor_id": "bigint", "latitude": "double", "longitude": "double"}
TIME_HEADER = "Datum"
VALUE_HEADER = "Wert"

INPUTS = ("readings", "positions", "weather")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options.

    A malformed value becomes null, or fails the job if ``strict`` is set. ``multiline`` lists the ``INPUTS`` whose
    quoted fields may contain line breaks. Multiline files are not splittable, so by default it lists only the
    positions, which are small and contain free text.
    """

    strict: bool = False
    multiline: Collection[str] = ("positions",)

    def reader(self, spark: SparkSession, input_name: str) -> DataFrameReader:
        """Return a Spark reader configured for one of the ``INPUTS``."""
        mode = "FAILFAST" if self.strict else "PERMISSIVE"
        return spark.read.options(
            escape='"', multiLine=input_name in self.multiline, mode=mode
        )


def report_malformed_readings(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> None:
    """Log a warning for records split by a line break, or raise ``ValueError`` in ``strict`` mode.

    The affected lines have an odd number of quotes, which is much faster to check than parsing the files.
    """
    if "readings" in options.multiline:
        return
    quote_count = octet_length("value") - octet_length(F.replace("value", lit('"')))
    malformed = spark.read.text(path).filter(
        col("value").contains('"') & (quote_count % 2 == 1)
    )
    count, file = (
        malformed.select("_metadata.file_path")
        .agg(F.count("*"), F.min("file_path"))
        .first()
    )
    if count:
        message = f"{count} lines, first in {file}, have an unclosed quote; are these multiline readings?"
        if options.strict:
            raise ValueError(message)
        log.warning(message)


def read_readings(
    spark: SparkSession, path: str, sensor_type: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read one type's readings as ``sensor_type``, ``sensor_id``, ``ts``, ``registration`` and ``velocity``."""
    sensor_type = normalize_sensor_type(sensor_type)
    df = options.reader(spark, "readings").csv(path, schema=READING_FIELDS)
    return with_sensor_type(
        df.select("sensor_id", "ts", "registration", "velocity"), sensor_type
    )


def read_positions(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read positions as ``sensor_id``, ``latitude`` and ``longitude``; extra fields are optional and ignored."""
    # Spark's FAILFAST mode would reject a multiline file's rows for having more or fewer fields than the schema.
    reader = replace(options, strict=False).reader(spark, "positions")
    df = reader.csv(
        path, schema=", ".join(f"{name} string" for name in POSITION_FIELDS)
    )

    def cast_column(name: str, data_type: str) -> Column:
        cast_error = raise_error(concat(lit(f"malformed {name} in {path}: "), name))
        return coalesce(
            col(name).try_cast(data_type),
            when(col(name).isNotNull() & options.strict, cast_error),
        )

    return df.withColumns(
        {
            name: cast_column(name, data_type)
            for name, data_type in POSITION_FIELDS.items()
        }
    )


def read_weather_series(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read one weather series as ``datum`` and ``wert``, locating the columns by header name.

    All files under the path must have the same column order; otherwise the read fails instead of misaligning columns.
    """
    types = {TIME_HEADER: TimestampNTZType(), VALUE_HEADER: DoubleType()}
    header = options.reader(spark, "weather").csv(path, header=True).columns
    missing = [name for name in types if name not in header]
    if missing:
        raise ValueError(f"the header of {path} lacks {' and '.join(missing)}")
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    df = options.reader(spark, "weather").csv(
        path, schema=schema, header=True, enforceSchema=False
    )
    return df.select(col(TIME_HEADER).alias("datum"), col(VALUE_HEADER).alias("wert"))


def read_weather(
    spark: SparkSession,
    temperature_path: str,
    rainfall_path: str,
    options: CsvOptions = CsvOptions(),
) -> Weather:
    """Read both weather series."""
    return Weather(
        *(
            read_weather_series(spark, path, options)
            for path in (temperature_path, rainfall_path)
        )
    )
