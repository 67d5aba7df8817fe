"""Export features as LIBSVM text with a traffic jam label, for training models outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from roadloom.domain import (
    COUNTING_SENSOR_TYPE,
    JAM_SPEED_THRESHOLD,
    SEGMENT_MINUTES,
    validate_jam_limit,
    normalize_sensor_type,
)
from roadloom.features.table import (
    FEATURE_COLUMNS,
    SEGMENT_FEATURES_SQL,
    segment_features,
)
from roadloom.functions.lines import format_libsvm_line
from roadloom.functions.measures import is_jammed
from roadloom.functions.time import epoch_millis
from roadloom.sources.scratch import create_scratch_folder

SUFFIX = ".libsvm"


def write_libsvm(
    features: DataFrame, path: str, jam_limit: float = JAM_SPEED_THRESHOLD
) -> str:
    """Write feature rows to a new folder whose name ends in ``.libsvm``, and return its path.

    The label is 1 for a jammed segment, else 0. Indexes 1 to 9 are the feature columns in their published order, with
    the timestamp in epoch milliseconds. Spark's built-in LIBSVM writer is unsuitable because it converts IDs to doubles
    and does not support nulls.
    """
    validate_jam_limit(jam_limit)
    folder = path.rstrip("/").removesuffix(SUFFIX) + SUFFIX
    overrides = {
        "timestamp": epoch_millis("timestamp"),
        "registration": col("registration").cast("double"),
    }
    line = format_libsvm_line(
        is_jammed("velocity", jam_limit).cast("int"),
        [overrides.get(c, c) for c in FEATURE_COLUMNS],
    )
    features.select(line).write.mode("errorifexists").text(folder)
    return folder


def read_libsvm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported ``line`` and extract its ``sensor_id`` and ``label``."""
    return spark.read.text(folder).select(
        substring_index(substring_index("value", " ", 2), ":", -1)
        .cast("long")
        .alias("sensor_id"),
        substring_index("value", " ", 1).cast("int").alias("label"),
        col("value").alias("line"),
    )


def libsvm_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    jam_limit: float = JAM_SPEED_THRESHOLD,
    sensor_type: str = COUNTING_SENSOR_TYPE,
    minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Export the features of all sensors of a type as LIBSVM text and return the written lines."""
    path = f"{output or create_scratch_folder(spark, 'libsvm')}/network_{normalize_sensor_type(sensor_type)}"
    features = segment_features(spark, data_dir, sensor_type, minutes)
    return read_libsvm_lines(spark, write_libsvm(features, path, jam_limit))


LIBSVM_LINES_SQL = f"""
SELECT sensor_id, (velocity > 0 AND velocity < 30)::INTEGER AS label,
       concat_ws(' ', label, '1:' || sensor_id, '2:' || epoch_ms(timestamp), '3:' || registration::DOUBLE,
                 '4:' || velocity, '5:' || rainfall, '6:' || temperature, '7:' || latitude, '8:' || longitude,
                 '9:' || completeness) AS line
FROM ({SEGMENT_FEATURES_SQL})
"""
