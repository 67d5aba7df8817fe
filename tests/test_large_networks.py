"""Tests for the shuffles, sorts and writes of jobs whose tables exceed Spark's auto-broadcast threshold."""

from random import Random

import pytest

from roadloom.features import history, point_in_time, statistics
from roadloom.models import (
    horizons,
    intervals,
    next_segment,
    reconstruction,
    situations,
)
from roadloom.operators import instants, skew
from roadloom.plans import upsert
from roadloom.session import setting
from roadloom.sources.quarantine import ValidatedTable
from roadloom.sources.tables import Tables
from tests.building import (
    timestamp_at,
    make_df,
    positions,
    make_reading,
    readings,
    weather,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.watching import get_physical_plan, extract_shuffle_keys, capture_writes


@pytest.fixture
def writes(spark, monkeypatch):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield capture_writes(monkeypatch)


def test_all_horizons_share_one_pass_over_sensor_history(spark, odd_dir, writes):
    horizons.multi_horizon_speed_forecast(spark, odd_dir)
    assert len([write for write in writes if "Window" in write.plan]) == 1
    assert not [write for write in writes if "SortMergeJoin" in write.plan]


def test_area_means_aggregate_per_area_and_exclude_sensors_without_position(spark):
    speeds_by_sensor = {
        1: (40.0, 60.0),
        2: (80.0, 20.0),
        3: (10.0, 90.0),
        4: (30.0, 50.0),
        5: (70.0, 50.0),
    }
    rows = [
        (sensor, timestamp_at(15 * n), 1, speed)
        for sensor, speeds in speeds_by_sensor.items()
        for n, speed in enumerate(speeds)
    ]
    positions_df = positions(
        spark, [(1, 52.505, 13.405), (2, 52.506, 13.406), (3, 48.1, 11.5)]
    )
    samples_df = situations.build_samples(
        readings(spark, rows), positions_df, weather(spark)
    )
    latest_df = samples_df.filter("target_velocity IS NULL").select(
        "sensor_id", "to_mean", "area_to_mean"
    )
    assert collect_sorted_rows(latest_df) == [
        (1, -10.0, 10.0),
        (2, 30.0, 10.0),
        (3, -40.0, -40.0),
        (4, -10.0, 0.0),
        (5, 10.0, 0.0),
    ]


def test_partition_count_scales_with_row_count(spark):
    assert (
        skew.in_portions(
            spark.range(100), 30 * skew.PORTION_ROWS, "id"
        ).rdd.getNumPartitions()
        == 30
    )


def test_labels_are_joined_to_raw_readings_once(spark, tmp_path, monkeypatch):
    rng = Random(3)
    join_inputs = []
    original_join = skew.Lookup.join

    def spy_join(lookup, df, *args):
        join_inputs.append(df)
        return original_join(lookup, df, *args)

    def make_delayed_reading(minute: int) -> dict:
        received_at = timestamp_at(
            minute + rng.choice([-90, 0, 10, 60, 70, 120, 130, 400])
        )
        return make_reading(
            rng.randrange(12),
            timestamp_at(minute),
            1,
            rng.choice([None, 0.0, 30.0, 40.0, 50.0]),
            received_at,
        )

    monkeypatch.setattr(skew.Lookup, "join", spy_join)
    pzs_rows = [make_delayed_reading(rng.randrange(0, 900, 20)) for _ in range(300)]
    labels = [(n, n % 13, timestamp_at(10 * (n // 13)), True) for n in range(13 * 150)]
    input_dir = write_tables(tmp_path, pzs_readings=pzs_rows, jam_labels=labels)
    features_df = point_in_time.point_in_time_features(spark, input_dir)
    assert_same_rows(features_df, run_sql(point_in_time.KNOWN_AT_LABELS_SQL, input_dir))
    assert len(join_inputs) == 1


def test_labels_are_joined_to_segments_before_features_are_added(run, writes):
    start = 10 * 24 * 60
    pzs_rows = [(1, timestamp_at(start + minute), 1, 50.0) for minute in (0, 15, 60)]
    jam_flags = [
        (5, True),
        (16, False),
        (31, False),
        (32, True),
        (50, True),
        (80, None),
    ]
    labels = [
        (n, 1, timestamp_at(start + minute), is_jam)
        for n, (minute, is_jam) in enumerate(jam_flags)
    ]
    rows = run(next_segment.jam_forecast, pzs_rows, jam_labels=labels)
    assert [row[:3] for row in rows] == [
        (1, timestamp_at(start + 15), False),
        (1, timestamp_at(start + 30), True),
    ]
    join_writes = [write for write in writes if "SortMergeJoin" in write.plan]
    assert len(join_writes) == 1 and "area_to_mean" not in join_writes[0].columns


def test_calibration_and_intervals_do_not_rejoin_area_means(spark, odd_dir, writes):
    plan = get_physical_plan(intervals.speed_forecast_intervals(spark, odd_dir))
    (calibration_plan,) = (write.plan for write in writes if "errors" in write.columns)
    assert "Join" not in calibration_plan
    assert plan.count("Join") == 1 and not extract_shuffle_keys(plan)


def test_sensor_and_area_windows_share_one_shuffle(spark, odd_dir, writes):
    intervals.speed_forecast_intervals(spark, odd_dir)
    (samples_plan,) = (write.plan for write in writes if "Window" in write.plan)
    assert len(extract_shuffle_keys(samples_plan)) == 1


def test_skewed_area_is_split_across_partitions_without_changing_samples(
    spark, writes, monkeypatch
):
    rng = Random(5)
    timestamps = [
        timestamp_at(day * 24 * 60 + minute)
        for day in range(3)
        for minute in (0, 12, 15, 42, 75)
    ]
    readings_df = readings(
        spark,
        [
            (sensor, ts, 1, rng.randrange(1, 99))
            for sensor in range(7)
            for ts in timestamps
        ],
    )
    positions_df = positions(
        spark,
        [
            (0, 52.5, 13.4),
            (1, 52.5, 13.4),
            (2, 52.5, 13.4),
            (3, 48.1, 11.5),
            (4, 48.1, 11.5),
        ],
    )
    weather_data = weather(
        spark,
        [(timestamp_at(0), 8.0)],
        [(timestamp_at(0), 0.5), (timestamp_at(15), 2.0)],
    )
    expected_df = situations.build_samples(readings_df, positions_df, weather_data)
    monkeypatch.setattr(situations, "GROUP_ROWS", 30)
    actual_df = situations.build_samples(readings_df, positions_df, weather_data)
    assert ["district"] in extract_shuffle_keys(writes[-1].plan) and [
        "sensor_id"
    ] in extract_shuffle_keys(writes[-1].plan)
    assert actual_df.count() == 7 * 12
    assert_same_rows(actual_df, expected_df)


def test_speed_forecast_only_scans_materialized_samples(spark, odd_dir):
    plan = get_physical_plan(next_segment.speed_forecast(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_segment_shuffle_excludes_weather_columns(spark, odd_dir, writes, monkeypatch):
    shuffled_columns = []

    def spy_repartition(df, *args):
        shuffled_columns.append(df.columns)
        return skew.in_portions(df, *args)

    monkeypatch.setattr(situations, "in_portions", spy_repartition)
    next_segment.speed_forecast(spark, odd_dir)
    (columns,) = shuffled_columns
    assert not {"temperature", "rainfall"} & set(columns)
    (samples_plan,) = (
        write.plan
        for write in writes
        if {"sensor_id", "rainfall"} <= set(write.columns)
    )
    assert extract_shuffle_keys(samples_plan) == [["district"]]


def test_drift_repartitions_by_sensor_before_counting_values(spark, monkeypatch):
    monkeypatch.setattr(skew, "PORTION_ROWS", 4)
    rows = [
        (sensor, timestamp_at(15 * n), speed)
        for sensor in range(9)
        for n, speed in enumerate([1.0, 2.0, 2.0, 3.0])
    ]
    features_df = make_df(
        spark, "sensor_id bigint, timestamp timestamp_ntz, velocity double", rows
    )
    drift_df = statistics.measure_drift(features_df, timestamp_at(30), ["velocity"])
    plan = get_physical_plan(drift_df)
    assert (
        extract_shuffle_keys(plan)[-1] == ["sensor_id"]
        and ", 9), REPARTITION_BY_NUM" in plan
    )
    assert collect_sorted_rows(drift_df) == [
        (sensor, "velocity", 2, 2, 0.5) for sensor in range(9)
    ]


def test_load_and_merge_each_shuffle_readings_once(spark, odd_dir, writes):
    upsert.readings_upsert(spark, odd_dir)
    load_plan, merge_plan = (
        write.plan for write in writes if "origin" in write.columns
    )
    assert extract_shuffle_keys(load_plan) == [["stretch", "sensor_id"]]
    # The merge's other shuffle only involves the incoming reading lines.
    assert (
        len(extract_shuffle_keys(merge_plan)) == 2
        and merge_plan.count("rangepartitioning") == 1
    )


def test_colocating_days_preserves_latest_versions_with_skewed_days(spark, odd_dir):
    readings_df = Tables(spark, odd_dir).pzs
    assert_same_rows(
        instants.get_latest_versions(readings_df, 20, days_together=True),
        instants.get_latest_versions(readings_df),
    )


def test_smoothing_sorts_segments_only_twice(spark, odd_dir):
    assert (
        get_physical_plan(history.smoothed_speed(spark, odd_dir)).count("Sort [") == 2
    )


def test_gap_grid_is_shuffled_only_to_group_by_area(spark, odd_dir, writes):
    reconstruction.long_gap_reconstruction(spark, odd_dir)
    grid_plan, examples_plan = (
        write.plan for write in writes if "to_expected" in write.columns
    )
    assert all(keys == ["sensor_id"] for keys in extract_shuffle_keys(grid_plan))
    assert extract_shuffle_keys(examples_plan) == [
        ["segment_start", "area", "unplaced"]
    ]


def test_accepted_and_quarantined_rows_are_written_without_sort(spark, tmp_path):
    table = ValidatedTable(spark, str(tmp_path), "id bigint")
    table.append(
        spark.range(100).selectExpr("id", "if(id % 10 = 0, 'round', NULL) AS reason")
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert (table.accepted().count(), table.quarantined().count()) == (90, 10)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_unsorted_write_does_not_leak_config_to_other_threads(
    spark, tmp_path, monkeypatch
):
    conf_values = []
    original_write = type(spark.range(0).write).parquet

    def spy_write(writer, path):
        conf_values.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        original_write(writer, path)

    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", spy_write)
    ValidatedTable(spark, str(tmp_path), "id bigint").append(
        spark.range(3).selectExpr("id", "'odd' AS reason")
    )
    assert conf_values == ["0"]
