"""The input tables, each stored as a Parquet file or folder named ``<name>.parquet`` under a common root."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadloom.domain import (
    COUNTING_SENSOR_TYPE,
    SPEED_ONLY_SENSOR_TYPE,
    normalize_sensor_type,
)
from roadloom.sources.files import Folder

SCHEMAS = {
    "pzs_readings": (
        "sensor_id bigint, ts timestamp_ntz, registration int, field_3 int, field_4 int, field_5 string, "
        "velocity double, received_at timestamp_ntz"
    ),
    "aba_readings": (
        "sensor_id bigint, ts timestamp_ntz, field_2 int, field_3 int, field_4 int, field_5 string, "
        "velocity double, received_at timestamp_ntz"
    ),
    "sensor_positions": "sensor_id bigint, latitude double, longitude double, site_note string",
    "position_revisions": (
        "revision_id bigint, sensor_id bigint, latitude double, longitude double, survey_note string, "
        "received_at timestamp_ntz"
    ),
    "temperature_series": "datum timestamp_ntz, wert double, quality int",
    "rainfall_series": "datum timestamp_ntz, wert double, quality int",
    "reading_lines": (
        "line_id bigint, file_name string, line_no int, sensor_type string, raw_line string, received_at timestamp_ntz"
    ),
    "weather_lines": "line_id bigint, file_name string, line_no int, series string, raw_line string",
    "jam_labels": "label_id bigint, sensor_id bigint, ts timestamp_ntz, jam boolean",
    "run_requests": "request_id bigint, sensor_type string, target_path string, interval_minutes int, sensor_id bigint",
}


class Weather(NamedTuple):
    """The two weather series, each with the timestamp in ``datum`` and the value in ``wert``."""

    temperature: DataFrame
    rainfall: DataFrame


class Tables:
    """Loads the input tables from one folder. Schemas are explicit, so loading a table triggers no Spark job."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files: Mapping[str, Sequence[str]] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._files = files or {}

    def load(self, name: str) -> DataFrame:
        """Load a table without any transformations."""
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            *self._files.get(name, [self._path(name)])
        )

    def uri(self) -> str:
        """Return the folder's absolute URI."""
        return Folder(self._spark, self._folder).uri()

    def files(self, name: str) -> dict[str, str]:
        """Map each of a table's file paths to a fingerprint for change detection."""
        return Folder(self._spark, self._path(name)).stamps()

    def only(self, files: Mapping[str, Sequence[str]]) -> "Tables":
        """Return a copy in which each table named in ``files`` is restricted to the given files."""
        return Tables(self._spark, self._folder, files)

    def of_type(self, sensor_type: str) -> DataFrame:
        """Return the readings for one sensor type."""
        return (
            self.pzs
            if normalize_sensor_type(sensor_type) == COUNTING_SENSOR_TYPE
            else self.aba
        )

    @property
    def pzs(self) -> DataFrame:
        """The counting sensors' readings."""
        return with_sensor_type(self.load("pzs_readings"), COUNTING_SENSOR_TYPE)

    @property
    def aba(self) -> DataFrame:
        """The speed-only sensors' readings."""
        return with_sensor_type(self.load("aba_readings"), SPEED_ONLY_SENSOR_TYPE)

    @property
    def readings(self) -> DataFrame:
        """The readings of both sensor types."""
        return union_readings(self.load("pzs_readings"), self.load("aba_readings"))

    @property
    def positions(self) -> DataFrame:
        """The sensor positions."""
        return self.load("sensor_positions")

    @property
    def weather(self) -> Weather:
        """The temperature and rainfall series."""
        return Weather(self.load("temperature_series"), self.load("rainfall_series"))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def with_sensor_type(readings: DataFrame, sensor_type: str) -> DataFrame:
    """Add a ``sensor_type`` column. Speed-only sensors don't count vehicles, so their ``registration`` is 0."""
    if sensor_type == SPEED_ONLY_SENSOR_TYPE:
        readings = readings.withColumn("registration", lit(0))
    return readings.select(lit(sensor_type).alias("sensor_type"), "*")


def union_readings(pzs: DataFrame, aba: DataFrame) -> DataFrame:
    """Union the batch or streaming readings of both sensor types, adding a ``sensor_type`` column."""
    return with_sensor_type(pzs, COUNTING_SENSOR_TYPE).unionByName(
        with_sensor_type(aba, SPEED_ONLY_SENSOR_TYPE), allowMissingColumns=True
    )
