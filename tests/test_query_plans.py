"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest
from pyspark.sql.functions import array_repeat, col, least, lit, repeat

from roadloom.features import history, sensors, table
from roadloom.operators.skew import Lookup
from roadloom.quality import continuity
from roadloom.session import setting
from roadloom.sources.csv_files import read_readings
from roadloom.traffic import jams, volumes

AUTO_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        table.segment_features,
        table.multi_interval_features,
        history.next_segment_features,
        continuity.sensor_outages,
        jams.jam_episodes,
        volumes.traffic_rollup,
    ],
    ids=lambda job: job.__name__,
)
def test_readings_are_scanned_once_with_column_pruning_and_partial_aggregation(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("pzs_readings.parquet") == 1
    assert "field_5" not in plan and "received_at" not in plan
    assert "IsNotNull(sensor_id)" in plan
    operators = extract_operators(plan)
    assert "HashAggregate" in operators[: operators.index("Exchange")]
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", operator)
    ]


@pytest.mark.parametrize("adaptive", [True, False])
def test_segments_are_never_shuffled_by_hour(spark, small_dir, plan_of, adaptive):
    with setting(spark, "spark.sql.adaptive.enabled", adaptive), setting(
        spark, AUTO_BROADCAST_THRESHOLD_KEY, 0
    ):
        shuffle_keys = re.findall(
            r"hashpartitioning\((.*)\)",
            plan_of(table.segment_features(spark, small_dir)),
        )
    assert shuffle_keys and all(keys.startswith("sensor_id") for keys in shuffle_keys)


def test_lookup_table_with_few_large_rows_is_not_broadcast(spark, plan_of):
    lookup_df = spark.range(10).withColumn(
        "values", array_repeat(repeat(lit("x"), 1_000), 7_000)
    )
    with setting(spark, AUTO_BROADCAST_THRESHOLD_KEY, 0):
        assert "Broadcast" not in plan_of(
            Lookup(lookup_df, "id").join(spark.range(100))
        )


def test_enrichment_does_not_shuffle_readings(spark, small_dir, plan_of):
    assert "Exchange" not in extract_operators(
        plan_of(table.enriched_readings(spark, small_dir))
    )


def test_feature_preview_avoids_global_sort(spark, small_dir, plan_of):
    plan = plan_of(table.feature_preview(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_sensor_filters_are_pushed_down(spark, small_dir, csv_run, plan_of):
    assert "GreaterThanOrEqual(sensor_id,182)" in plan_of(
        sensors.valid_sensor_readings(spark, small_dir)
    )
    sensor_df = read_readings(spark, csv_run["readings_path"], "PZS").where(
        col("sensor_id") == 182
    )
    assert "EqualTo(sensor_id,182)" in plan_of(sensor_df)


def test_skewed_key_is_salted_when_lookup_table_exceeds_broadcast_limit(spark, plan_of):
    skewed_df = spark.range(100).select(least("id", lit(5)).alias("id"))
    lookup_df = spark.range(10)
    assert "salt" not in plan_of(
        Lookup(lookup_df, "id", broadcast_rows=10, group_rows=20).join(skewed_df)
    )
    assert "salt" in plan_of(
        Lookup(lookup_df, "id", broadcast_rows=9, group_rows=20).join(skewed_df)
    )
