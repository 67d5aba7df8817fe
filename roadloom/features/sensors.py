"""List sensors and filter readings by sensor id range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadloom.domain import SENSOR_ID_RANGE
from roadloom.operators.segments import READINGS_SQL
from roadloom.sources.tables import Tables


def list_sensors(readings_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``sensor_type`` and ``sensor_id`` pairs, ordered by id."""
    return (
        readings_df.select("sensor_type", "sensor_id")
        .dropna()
        .distinct()
        .orderBy("sensor_id", "sensor_type")
    )


def filter_sensor_range(
    readings_df: DataFrame, id_range: tuple[int, int] = SENSOR_ID_RANGE
) -> DataFrame:
    """Filter readings to an inclusive sensor id range, using a common schema for both sensor types."""
    return readings_df.filter(col("sensor_id").between(*id_range)).select(
        "sensor_type", "sensor_id", "ts", col("registration").cast("double"), "velocity"
    )


def sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sensors with at least one reading, as input for per-sensor runs."""
    return list_sensors(Tables(spark, data_dir).readings)


def valid_sensor_readings(
    spark: SparkSession, data_dir: str, id_range: tuple[int, int] = SENSOR_ID_RANGE
) -> DataFrame:
    """Return readings of both sensor types within ``id_range``, which defaults to the original network."""
    return filter_sensor_range(Tables(spark, data_dir).readings, id_range)


SENSOR_IDS_SQL = f"SELECT DISTINCT sensor_type, sensor_id FROM {READINGS_SQL} WHERE sensor_id IS NOT NULL"

VALID_SENSOR_READINGS_SQL = f"""
SELECT sensor_type, sensor_id, ts, registration::DOUBLE AS registration, velocity
FROM {READINGS_SQL} WHERE sensor_id BETWEEN 182 AND 1222
"""
