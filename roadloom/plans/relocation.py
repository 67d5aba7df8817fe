"""Backfill corrected sensor positions into a published feature table without reprocessing the readings."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from roadloom.features.table import SEGMENT_FEATURES_SQL
from roadloom.functions.time import timestamp_literal
from roadloom.operators.enrichment import Enrichment
from roadloom.plans.refresh import FeatureStore
from roadloom.sources.scratch import materialize, create_scratch_folder
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables

_SCHEMA = "sensor_id bigint, revision_id bigint, latitude double, longitude double"
_POSITION = ("sensor_id", "latitude", "longitude")


class PositionCorrections:
    """Each sensor's latest valid revision, stored at ``path``. Handles duplicate and out-of-order revisions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, rebalance=False)

    def add(self, revisions: DataFrame) -> None:
        """Upsert revisions that have a sensor ID and valid coordinates, keeping the latest per sensor."""
        stored = self.table.read()
        has_valid_coords = col("latitude").between(-90, 90) & col("longitude").between(
            -180, 180
        )
        valid_revisions = revisions.filter(
            col("sensor_id").isNotNull() & has_valid_coords
        ).select(stored.columns)
        latest_expr = F.max(struct("revision_id", "latitude", "longitude")).alias(
            "newest"
        )
        latest = materialize(
            stored.union(valid_revisions)
            .groupBy("sensor_id")
            .agg(latest_expr)
            .select("sensor_id", "newest.*")
        )
        if not latest.subtract(stored).isEmpty():
            self.table.replace(latest)

    def applied_to(self, positions: DataFrame) -> DataFrame:
        """Apply the corrections to ``positions``. Each corrected sensor gets exactly one row, even if it had none."""
        corrected = self.table.read().select(*_POSITION)
        return (
            positions.select(*_POSITION)
            .join(corrected, "sensor_id", "left_anti")
            .unionByName(corrected)
        )


def position_revision_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[date] = (date(2014, 11, 17),),
) -> DataFrame:
    """Publish the counting sensors' features, apply the revised positions and return the table.

    Revisions are batched by arrival time: one batch up to each date in ``cuts``, plus one for the remainder. Only rows
    for sensors whose position changed are rewritten. A rerun with the same ``output`` skips the readings.
    """
    tables = Tables(spark, data_dir)
    output = output or create_scratch_folder(spark, "relocated-features")
    store = FeatureStore(spark, f"{output}/features")
    corrections = PositionCorrections(spark, f"{output}/corrections")
    base_enrichment = Enrichment.of(tables.positions, tables.weather).materialized()
    publication = Delivery("publication")
    if not store.table.versions.includes(publication):
        store.add(tables.pzs, base_enrichment, publication)
    received_at = col("received_at")
    for start, end in pairwise([date.min, *sorted(cuts), date.max]):
        corrections.add(
            tables.load("position_revisions").filter(
                (received_at >= timestamp_literal(start))
                & (received_at < timestamp_literal(end))
            )
        )
        store.enrich_with(
            base_enrichment.with_positions(corrections.applied_to(tables.positions))
        )
    return store.features()


RELOCATED_FEATURES_SQL = f"""
WITH latest AS (
    SELECT sensor_id, latitude, longitude FROM position_revisions
    WHERE sensor_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY revision_id DESC) = 1
), corrected AS (
    SELECT sensor_id, latitude, longitude FROM sensor_positions ANTI JOIN latest USING (sensor_id)
    UNION ALL FROM latest
)
{SEGMENT_FEATURES_SQL.replace("sensor_positions", "corrected")}
"""
