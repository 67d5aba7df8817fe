"""The main job: read readings, positions and weather from CSV, and write features per time segment as text."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadloom.domain import validate_interval, validate_sensor_id, normalize_sensor_type
from roadloom.features.table import PREVIEW_ROWS, build_features, get_earliest_rows
from roadloom.plans.feature_text import read_feature_text, write_feature_text
from roadloom.sources.csv_files import (
    CsvOptions,
    read_positions,
    read_readings,
    read_weather,
    report_malformed_readings,
)
from roadloom.sources.files import Folder

log = logging.getLogger(__name__)


def output_name(sensor_type: str, sensor_id: int | None) -> str:
    """Return a run's output folder name: ``sensor_<TYPE>_<id>``, or ``network_<TYPE>`` for all sensors."""
    sensor_type = normalize_sensor_type(sensor_type)
    return (
        f"network_{sensor_type}"
        if sensor_id is None
        else f"sensor_{sensor_type}_{sensor_id}"
    )


def run_feature_job(
    spark: SparkSession,
    readings_path: str,
    sensor_type: str,
    target: str,
    interval_minutes: int,
    positions_path: str,
    temperature_path: str,
    rainfall_path: str,
    sensor_id: int | None = None,
    *,
    preview_rows: int = PREVIEW_ROWS,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Write features for one sensor, or all sensors if ``sensor_id`` is omitted, and return the written rows.

    Output goes to a new folder under ``target``, named by ``output_name``. The first ``preview_rows`` rows are printed
    from that folder to avoid reading the input again.

    Before any data is read, invalid arguments raise ``ValueError``, a missing input raises ``FileNotFoundError`` and
    an existing output folder raises ``FileExistsError``.
    """
    sensor_type = normalize_sensor_type(sensor_type)
    validate_interval(interval_minutes)
    if sensor_id is not None:
        validate_sensor_id(sensor_id)
    if not target:
        raise ValueError("a target folder is needed")
    for path in (readings_path, positions_path, temperature_path, rainfall_path):
        if not path or not Folder(spark, path).exists():
            raise FileNotFoundError(f"input does not exist: {path}")
    output_path = Folder(spark, target).path(output_name(sensor_type, sensor_id))
    if Folder(spark, output_path).exists():
        raise FileExistsError(f"output exists already: {output_path}")

    report_malformed_readings(spark, readings_path, csv)
    readings = read_readings(spark, readings_path, sensor_type, csv)
    if sensor_id is not None:
        readings = readings.filter(col("sensor_id") == sensor_id)
    positions = read_positions(spark, positions_path, csv)
    weather = read_weather(spark, temperature_path, rainfall_path, csv)
    features = build_features(
        readings, positions, weather, interval_minutes, by_time=True
    )
    write_feature_text(features, output_path, sensor_type)
    log.info("wrote %s", output_path)

    written_features = read_feature_text(spark, output_path, sensor_type)
    if preview_rows:
        get_earliest_rows(written_features, preview_rows).show(
            preview_rows, truncate=False
        )
    return written_features
