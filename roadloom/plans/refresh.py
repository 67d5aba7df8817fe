"""Incrementally refresh a stored feature table with corrected positions and late-arriving readings and weather."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from roadloom.domain import SEGMENT_MINUTES, validate_interval
from roadloom.features.table import FEATURE_COLUMNS, with_measures
from roadloom.functions.measures import TOTAL_COLUMNS, sum_agg_exprs
from roadloom.functions.time import MINUTES_PER_HOUR, floor_timestamp
from roadloom.operators.enrichment import Enrichment
from roadloom.operators.segments import aggregate_segment_totals
from roadloom.session import run_concurrently
from roadloom.sources.deliveries import filter_new_arrivals
from roadloom.sources.keyed_table import HourSet, KeyedTable
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables

_KEY = ("sensor_id", "timestamp")
_SCHEMA = (
    "sensor_id bigint, timestamp timestamp_ntz, registration bigint, velocity double, rainfall double, "
    "temperature double, latitude double, longitude double, completeness bigint, "
    "totals struct<readings: bigint, registration: bigint, speed_sum: double, speed_count: bigint>"
)
_POSITIONS_SCHEMA = (
    "sensor_id bigint, latitude double, longitude double, position_copies bigint"
)
_WEATHER_SCHEMA = (
    "hour timestamp_ntz, temperature double, rainfall double, weather_copies bigint"
)


class FeatureStore:
    """The feature table at ``path``, partitioned by day. It always matches a full recompute of all ingested readings.

    Each segment stores its raw totals alongside its features, even if the sensor has no position and therefore no
    features yet. Totals are merged before they are enriched with positions and weather, so any segment can be
    recomputed without its readings. All updates must use the same ``minutes``.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int = SEGMENT_MINUTES):
        validate_interval(minutes)
        self._spark = spark
        self._minutes = minutes
        settings = {"minutes": minutes}
        self.table = KeyedTable(spark, path, _SCHEMA, _KEY, settings)
        self._positions = StoredTable(
            spark,
            f"{path}/positions",
            _POSITIONS_SCHEMA,
            rebalance=False,
            settings=settings,
        )
        self._weather = StoredTable(
            spark,
            f"{path}/weather",
            _WEATHER_SCHEMA,
            rebalance=False,
            settings=settings,
        )
        self._in_use: Enrichment | None = None

    def add(
        self, readings: DataFrame, enrichment: Enrichment, delivery: Delivery
    ) -> None:
        """Merge a delivery unless it has already been committed. Only the affected segments are written."""
        self.enrich_with(enrichment)
        totals = aggregate_segment_totals(readings, self._minutes).withColumnRenamed(
            "segment_start", "timestamp"
        )
        self.table.update(totals, self._combine, delivery)

    def enrich_with(self, enrichment: Enrichment) -> None:
        """Set the position and weather lookups, and recompute the stored segments affected by any changes."""
        if enrichment is self._in_use:
            return
        if self.table.versions.partitions():
            self._renew(enrichment.materialized())
        else:
            initial_loads = [
                (self._positions, enrichment.positions),
                (self._weather, enrichment.weather),
            ]
            run_concurrently(
                self._spark,
                lambda table_and_df: StoredTable.replace(*table_and_df),
                initial_loads,
            )
        self._in_use = enrichment

    def features(self) -> DataFrame:
        """Return the current feature rows."""
        return (
            self.table.read()
            .filter(col("completeness").isNotNull())
            .select(*FEATURE_COLUMNS)
        )

    def _renew(self, enrichment: Enrichment) -> None:
        """Upsert affected segments before saving the new lookups, so a retry after a failure only repeats the upsert."""
        changed_sensors = _find_changed_keys(
            self._positions.read(), enrichment.positions, "sensor_id"
        )
        if not changed_sensors.isEmpty():
            affected_segments = self.table.read().join(
                changed_sensors, "sensor_id", "left_semi"
            )
            self.table.upsert(
                self._described(_extract_totals(affected_segments), enrichment)
            )
            self._positions.replace(enrichment.positions)
        changed_hours = _find_changed_keys(
            self._weather.read(), enrichment.weather, "hour"
        )
        if not changed_hours.isEmpty():
            candidates = self.table.read_hours(
                HourSet(changed_hours, "hour")
            ).withColumn("hour", floor_timestamp("timestamp", MINUTES_PER_HOUR))
            self.table.upsert(
                self._described(
                    _extract_totals(
                        candidates.join(changed_hours, "hour", "left_semi")
                    ),
                    enrichment,
                )
            )
            self._weather.replace(enrichment.weather)

    def _combine(self, stored: DataFrame, new_totals: DataFrame) -> DataFrame:
        totals = (
            _extract_totals(stored)
            .unionByName(new_totals)
            .groupBy(*_KEY)
            .agg(*sum_agg_exprs())
        )
        return self._described(
            totals, Enrichment(self._positions.read(), self._weather.read())
        )

    def _described(self, totals: DataFrame, enrichment: Enrichment) -> DataFrame:
        segments = totals.withColumn(
            "totals", struct(*TOTAL_COLUMNS)
        ).withColumnRenamed("timestamp", "segment_start")
        return with_measures(
            enrichment.attach(segments, keep_unplaced=True), self._minutes
        )


def _extract_totals(stored: DataFrame) -> DataFrame:
    return stored.select(*_KEY, "totals.*").distinct()


def _find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys of rows present in only one of the two inputs. Neither input may contain duplicate rows."""
    row_counts = before.unionByName(after).groupBy(before.columns).count()
    return materialize(row_counts.filter(col("count") == 1).select(key).distinct())


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[date] = (date(2014, 10, 27), date(2014, 11, 1)),
) -> DataFrame:
    """Merge the counting sensors' readings that arrived since the last run into the feature table, and return it.

    Readings are loaded in one batch up to each date in ``cuts``, plus one for the remainder. The job stops after the
    first batch and resumes from the stored table alone, just like a rerun with the same ``output`` and new readings.
    """
    tables = Tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "features")
    enrichment = Enrichment.of(tables.positions, tables.weather).materialized()
    batch_ends = [*sorted(cuts), None]
    for run_batch_ends in (batch_ends[:1], batch_ends):
        store = FeatureStore(spark, output)
        for batch_end in run_batch_ends:
            delivery, readings = filter_new_arrivals(
                store.table.versions, tables.pzs, batch_end
            )
            store.add(readings, enrichment, delivery)
    return FeatureStore(spark, output).features()
