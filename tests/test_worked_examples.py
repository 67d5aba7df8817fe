"""Edge case tests for jobs, with hand-calculated expected results."""

from datetime import datetime

import pytest
from pytest import approx

from roadloom.features.clean import latest_weather_features
from roadloom.features.history import filled_segment_series, smoothed_speed
from roadloom.features.point_in_time import point_in_time_features
from roadloom.features.sensors import sensor_ids
from roadloom.features.statistics import compute_correlations, measure_drift
from roadloom.features.table import enriched_readings, feature_preview
from roadloom.operators.weather import build_weather_timeline
from roadloom.plans.libsvm import libsvm_export
from roadloom.plans.sensor_folders import sensor_folder_export
from roadloom.quality.continuity import sensor_outages
from roadloom.quality.deliveries import repeated_readings
from roadloom.quality.stuck import stuck_sensor_runs
from roadloom.traffic.volumes import daily_peak_hour
from tests.building import timestamp_at, make_df, make_reading, weather, write_tables
from tests.comparing import collect_sorted_rows


def test_outage_requires_gap_strictly_longer_than_thirty_minutes(run):
    timestamps = [
        timestamp_at(0),
        timestamp_at(30),
        timestamp_at(60, 1),
        timestamp_at(60, 1),
        timestamp_at(119),
        "2015-01-01",
    ]
    assert run(sensor_outages, [(1, ts) for ts in timestamps]) == [
        ("PZS", 1, timestamp_at(30), timestamp_at(60, 1), 1),
        ("PZS", 1, timestamp_at(60, 1), timestamp_at(119), 2),
    ]


def test_stuck_run_requires_ten_distinct_timestamps_at_most_fifteen_minutes_apart(run):
    duplicated_short_run = [(1, timestamp_at(n), 0, 50.0) for n in range(9)] * 2
    stuck_run = [
        *((2, timestamp_at(15 * n), 0, 50.0) for n in range(10)),
        (2, timestamp_at(30), 0, 20.0),
    ]
    run_with_gap = [(3, timestamp_at(15 * n, n // 5), 0, 50.0) for n in range(10)]
    run_with_null = [
        (4, timestamp_at(n), 0, None if n == 5 else 50.0) for n in range(15)
    ]
    assert run(
        stuck_sensor_runs,
        duplicated_short_run + stuck_run + run_with_gap + run_with_null,
    ) == [("PZS", 2, timestamp_at(0), timestamp_at(135), 50.0, 10)]


def test_interpolates_gaps_of_at_most_eight_segments(run):
    rows = [
        (1, timestamp_at(-60), 0, 10.0),
        (1, timestamp_at(75), 0, 100.0),
        (1, timestamp_at(150), 0, 0.0),
        (1, timestamp_at(225), 0, 40.0),
    ]
    interpolated_rows = [
        (1, timestamp_at(15 * n - 60), approx(10.0 + 10 * n), 0 < n < 9)
        for n in range(10)
    ]
    assert run(filled_segment_series, rows) == [
        *interpolated_rows,
        (1, timestamp_at(225), 40.0, False),
    ]


def test_weather_as_of_join_looks_back_three_hours_from_segment_start(run):
    rows = [(1, timestamp_at(194), 0, 50.0), (1, timestamp_at(195), 0, -1.0)]
    temperature = [
        (timestamp_at(0), 4.0),
        (timestamp_at(0), 5.0),
        (timestamp_at(60), None),
    ]
    rainfall = [(timestamp_at(180, 1), 0.3)]
    assert run(
        latest_weather_features,
        rows,
        temperature_series=temperature,
        rainfall_series=rainfall,
    ) == [
        (1, timestamp_at(180), 50.0, 5.0, timestamp_at(0), None, None),
        (1, timestamp_at(195), 0.0, None, None, 0.3, timestamp_at(180, 1)),
    ]


def test_peak_hour_tie_selects_earliest_window_even_if_first_segment_is_empty(run):
    rows = [
        (1, timestamp_at(600), 6),
        (1, timestamp_at(615), 2),
        (1, timestamp_at(900), 8),
        (1, timestamp_at(901), -1),
        (2, timestamp_at(10), 3),
        (3, timestamp_at(1439), 5),
    ]
    assert run(daily_peak_hour, rows) == [
        (1, "2014-10-20", timestamp_at(570), 8, 16, approx(1 / 3)),
        (2, "2014-10-20", timestamp_at(0), 3, 3, 0.25),
        (3, "2014-10-20", timestamp_at(1380), 5, 5, 0.25),
    ]


def test_classifies_duplicates_as_resent_corrected_or_ambiguous(run):
    resent = [
        (1, timestamp_at(0), None, 50.0, timestamp_at(10)),
        (1, timestamp_at(0), None, 50.0, timestamp_at(20)),
        (1, timestamp_at(0, 1), 1, 50.0, timestamp_at(10)),
    ]
    corrected = [
        (2, timestamp_at(0), 1, 50.0, timestamp_at(10)),
        (2, timestamp_at(0), 2, 50.0, timestamp_at(10)),
        (2, timestamp_at(0), 1, None, timestamp_at(20)),
    ]
    ambiguous = [
        (3, timestamp_at(0), 1, 50.0, timestamp_at(10)),
        (3, timestamp_at(0), 1, 50.0, timestamp_at(20)),
        (3, timestamp_at(0), 2, 50.0, timestamp_at(20)),
    ]
    assert run(repeated_readings, resent + corrected + ambiguous) == [
        ("PZS", 1, timestamp_at(0), 2, 1, timestamp_at(10), timestamp_at(20), "resent"),
        (
            "PZS",
            2,
            timestamp_at(0),
            3,
            3,
            timestamp_at(10),
            timestamp_at(20),
            "corrected",
        ),
        (
            "PZS",
            3,
            timestamp_at(0),
            3,
            2,
            timestamp_at(10),
            timestamp_at(20),
            "ambiguous",
        ),
    ]


def test_smoothing_resets_after_gap_longer_than_two_hours(run):
    rows = [
        (1, timestamp_at(-15), 0, 100.0),
        (1, timestamp_at(0), 0, 50.0),
        (1, timestamp_at(120), 0, 15.0),
        (1, timestamp_at(255), 0, 30.0),
    ]
    assert run(smoothed_speed, rows) == [
        (1, timestamp_at(-15), 100.0, None, 100.0),
        (1, timestamp_at(0), 50.0, approx(100.0), approx(85.0)),
        (1, timestamp_at(120), 15.0, approx(85.0), approx(64.0)),
        (1, timestamp_at(255), 30.0, None, approx(30.0)),
    ]


def test_point_in_time_features_use_only_readings_measured_before_and_received_by_label_time(
    run,
):
    rows = [
        (1, timestamp_at(30, -1), 100, 90.0, timestamp_at(31)),
        (1, timestamp_at(30), 1, 40.0, timestamp_at(90)),
        (1, timestamp_at(70), 2, 0.0, timestamp_at(71)),
        (1, timestamp_at(80), 4, 10.0, timestamp_at(90, 1)),
        (1, timestamp_at(90), 8, 20.0, timestamp_at(0)),
    ]
    labels = [
        (1, 1, timestamp_at(90), True),
        (2, 1, timestamp_at(90), None),
        (3, 1, timestamp_at(5000), False),
        (4, 2, timestamp_at(90), False),
    ]
    assert run(point_in_time_features, rows, jam_labels=labels) == [
        (1, 1, timestamp_at(90), True, timestamp_at(30), 40.0, 2, 3, 40.0, 1),
        (2, 1, timestamp_at(90), None, timestamp_at(30), 40.0, 2, 3, 40.0, 1),
        (3, 1, timestamp_at(5000), False, timestamp_at(90), 20.0, 0, None, 0.0, 0),
        (4, 2, timestamp_at(90), False, None, None, 0, None, 0.0, 0),
    ]


def test_correlation_ranks_use_pairwise_complete_rows(spark):
    df = make_df(
        spark,
        "a int, b int, c int",
        [(1, 1, 7), (2, None, 7), (3, 5, 7), (11, 5, 7), (None, 3, 7)],
    )
    assert collect_sorted_rows(compute_correlations(df, ["a", "b", "c"])) == [
        ("a", "b", 3, approx((3 / 7) ** 0.5), approx(0.75**0.5)),
        ("a", "c", 4, None, None),
        ("b", "c", 4, None, None),
    ]


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    rows = [
        *((1, timestamp_at(-1), n) for n in (1, 2, 2, 4, None)),
        (1, timestamp_at(0), 2),
        (1, timestamp_at(1), 5),
        (2, timestamp_at(0), 1),
    ]
    features_df = make_df(
        spark, "sensor_id bigint, timestamp timestamp_ntz, x int", rows
    )
    drift_df = measure_drift(features_df, datetime(2014, 10, 20), ["x"])
    assert collect_sorted_rows(drift_df) == [(1, "x", 4, 2, 0.5), (2, "x", 0, 1, None)]


def test_sensors_are_sorted_by_id_then_type(spark, tmp_path):
    pzs_rows, aba_rows = (
        [make_reading(sensor) for sensor in sensors]
        for sensors in ([2**40, 9, None, -1, 9], [30, 9])
    )
    result = sensor_ids(
        spark, write_tables(tmp_path, pzs_readings=pzs_rows, aba_readings=aba_rows)
    ).collect()
    assert list(map(tuple, result)) == [
        ("PZS", -1),
        ("ABA", 9),
        ("PZS", 9),
        ("ABA", 30),
        ("PZS", 2**40),
    ]


def test_weather_timeline_is_sorted_by_timestamp(spark):
    series = [(timestamp_at(60 * hour), float(hour)) for hour in (3, 0, 5, 1, 4, 2)]
    assert [
        row.temperature
        for row in build_weather_timeline(weather(spark, series, series)).collect()
    ] == list(range(6))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (feature_preview, (7, timestamp_at(5), 0, 20.0, None, None, 1.0, 2.0, 20)),
        (enriched_readings, (7, timestamp_at(5), 0, 20.0, -1, 1.0, 2.0, None, None)),
        (libsvm_export, (7, 1, "1 1:7 2:1413763500000 3:0.0 4:20.0 7:1.0 8:2.0 9:20")),
        (
            sensor_folder_export,
            ("sensor_ABA_7", f"7,{timestamp_at(5)}.0,0.0,20.0,null,null,1.0,2.0,20"),
        ),
    ],
)
def test_feature_jobs_accept_custom_sensor_type_and_segment_length(
    spark, tmp_path, job, expected
):
    data_dir = write_tables(
        tmp_path,
        aba_readings=[make_reading(7, timestamp_at(9), 0, 20.0)],
        sensor_positions=[(7, 1.0, 2.0)],
    )
    assert collect_sorted_rows(job(spark, data_dir, sensor_type="aba", minutes=5)) == [
        expected
    ]
