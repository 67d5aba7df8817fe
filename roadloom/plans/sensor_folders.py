"""Export one text folder per sensor for the whole network, equivalent to running the single-sensor job for each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from roadloom.domain import COUNTING_SENSOR_TYPE, SEGMENT_MINUTES, normalize_sensor_type
from roadloom.features.table import FEATURE_KEY, SEGMENT_FEATURES_SQL, build_features
from roadloom.operators.segments import filter_attributable
from roadloom.plans.feature_text import format_feature_line
from roadloom.sources.scratch import create_scratch_folder
from roadloom.sources.tables import Tables, Weather
from roadloom.sources.text_folders import TextFolders


def sensor_folder_name(sensor_type: str | Column) -> Column:
    """Build the folder name for a row's ``sensor_id``, such as ``sensor_PZS_182``."""
    return concat_ws(
        "_", lit("sensor"), lit(sensor_type), col("sensor_id").cast("string")
    )


def export_sensor_folders(
    readings: DataFrame,
    positions: DataFrame,
    weather: Weather,
    sensor_type: str,
    target: str,
    minutes: int = SEGMENT_MINUTES,
    stop_after: int | None = None,
) -> None:
    """Write features for each sensor that does not yet have a completed folder under ``target``.

    A rerun after a failure processes only the remaining sensors. ``stop_after`` limits the number of folders written,
    for a trial run or to fit the export into a maintenance window.
    """
    sensor_type = normalize_sensor_type(sensor_type)
    folders = TextFolders(readings.sparkSession, target)
    folder_name = sensor_folder_name(sensor_type)
    # Only sensors with a position get features, so filtering the positions is enough to skip completed sensors.
    pending_positions = folders.unfinished(positions.withColumn("folder", folder_name))
    if stop_after is not None:
        pending_sensors = (
            filter_attributable(readings)
            .select("sensor_id")
            .distinct()
            .join(pending_positions, "sensor_id", "left_semi")
        )
        selected_ids = [
            row.sensor_id
            for row in pending_sensors.orderBy("sensor_id").take(stop_after)
        ]
        readings = readings.filter(col("sensor_id").isin(selected_ids))
    features = build_features(readings, pending_positions, weather, minutes)
    folders.write(
        features.withColumns(
            {"folder": folder_name, "line": format_feature_line(sensor_type)}
        ),
        FEATURE_KEY,
    )


def sensor_folder_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trial_folders: int = 3,
    sensor_type: str = COUNTING_SENSOR_TYPE,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Export all sensors of a type: a trial run limited to ``trial_folders``, then a second run for the remainder.

    Returns ``folder`` and ``line`` as read back from all folders.
    """
    tables = Tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "sensor-folders")
    readings = tables.of_type(sensor_type)
    for stop_after in (trial_folders, None):
        export_sensor_folders(
            readings,
            tables.positions,
            tables.weather,
            sensor_type,
            output,
            minutes,
            stop_after,
        )
    return TextFolders(spark, output).read()


SENSOR_FOLDER_LINES_SQL = f"""
SELECT 'sensor_PZS_' || sensor_id AS folder,
       concat_ws(',', sensor_id, strftime(timestamp, '%Y-%m-%d %H:%M:%S.0'), coalesce(registration::VARCHAR, 'null'),
                 velocity, coalesce(rainfall::VARCHAR, 'null'), coalesce(temperature::VARCHAR, 'null'),
                 coalesce(latitude::VARCHAR, 'null'), coalesce(longitude::VARCHAR, 'null'), completeness) AS line
FROM ({SEGMENT_FEATURES_SQL})
"""
