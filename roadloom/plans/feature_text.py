"""Read and write feature rows as comma-separated text with no header or quoting, for example:

182,2014-01-01 00:15:00.0,8,55.5,null,null,52.5,13.4,20
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_csv, lit, when

from roadloom.domain import COUNTING_SENSOR_TYPE, SPEED_ONLY_SENSOR_TYPE
from roadloom.features.table import FEATURE_COLUMNS, FEATURE_KEY
from roadloom.functions.columns import ColumnOrName
from roadloom.functions.lines import NULL_TEXT, format_delimited_line, format_timestamp

# Output type of the vehicle count: integers for counting sensors, the constant 0.0 for speed-only sensors.
COUNT_TYPES = {COUNTING_SENSOR_TYPE: "bigint", SPEED_ONLY_SENSOR_TYPE: "double"}

_SCHEMA = (
    "sensor_id bigint, timestamp timestamp_ntz, registration {count_type}, velocity double, rainfall double, "
    "temperature double, latitude double, longitude double, completeness bigint"
)
_READ_OPTIONS = {"nullValue": NULL_TEXT, "mode": "FAILFAST"}


def format_feature_line(sensor_type: str | Column) -> Column:
    """Format a feature row as a comma-separated line."""
    count_exprs = (
        when(
            lit(sensor_type) == name,
            col("registration").cast(count_type).cast("string"),
        )
        for name, count_type in COUNT_TYPES.items()
    )
    overrides = {
        "timestamp": format_timestamp("timestamp"),
        "registration": coalesce(*count_exprs),
    }
    return format_delimited_line(
        [overrides.get(name, name) for name in FEATURE_COLUMNS]
    )


def parse_feature_line(line: ColumnOrName, count_type: str) -> Column:
    """Parse a line into a struct of the feature columns."""
    return from_csv(line, _SCHEMA.format(count_type=count_type), _READ_OPTIONS)


def write_feature_text(features: DataFrame, folder: str, sensor_type: str) -> None:
    """Write features to a new folder, globally sorted by time and sensor when the files are read in name order."""
    features.orderBy(*FEATURE_KEY).select(format_feature_line(sensor_type)).write.mode(
        "errorifexists"
    ).text(folder)


def read_feature_text(spark: SparkSession, folder: str, sensor_type: str) -> DataFrame:
    """Read an output folder as typed feature rows."""
    return spark.read.options(**_READ_OPTIONS).csv(
        folder, schema=_SCHEMA.format(count_type=COUNT_TYPES[sensor_type])
    )
