"""Edge case tests for feature tables, quality reports and traffic reports, with hand-calculated expected results."""

import math

from pytest import approx

from roadloom.features import clean, history, sensors, table, time_grid
from roadloom.ingest import file_reports, reading_lines
from roadloom.models import baselines
from roadloom.plans import requests
from roadloom.quality import continuity, deliveries, outliers, side_tables
from roadloom.spatial import map_cells, neighbour_speeds, spillback
from roadloom.traffic import congestion, jams, patterns, speeds, volumes
from tests.building import timestamp_at, make_reading

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Synthetic data: file a has two lines per case (valid, too few fields, bad ID, bad timestamp, bad value).
# File b has one valid line.
READING_LINES = [
    (1, "a", 1, "PZS", '182,2014-10-20 00:14:59.999999,3,,,"x,y",50.5'),
    (2, "a", 2, "PZS", "182,2014-10-20 00:00:00,,,,,,extra"),
    (3, "a", 3, "PZS", ""),
    (4, "a", 4, "PZS", '182,2014-10-20 00:00:00,3,,"x,y",50'),
    (5, "a", 5, "PZS", " 182,never,3,,,,50"),
    (6, "a", 6, "PZS", f"{2**63},2014-10-20 00:00:00,3,,,,50"),
    (7, "a", 7, "PZS", "182,2014-02-30 00:00:00,3,,,,fast"),
    (8, "a", 8, "PZS", "182,2014-10-20T00:00:00,3,,,,50"),
    (9, "a", 9, "PZS", f"182,2014-10-20 00:00:00,{2**31},,,,50"),
    (10, "a", 10, "PZS", "182,2014-10-20 00:00:00,3,,,,5e1"),
    (11, "b", 1, "ABA", f"{2**31},2014-10-20 00:15:00,many,{-(2**31)},{2**63},,-1.0"),
]


def make_single_vehicle_readings(
    sensor: int, speed_by_minute: dict[float, float]
) -> list[tuple]:
    """Return a single-vehicle reading for each (minute, speed) pair."""
    return [
        (sensor, timestamp_at(minute), 1, float(speed))
        for minute, speed in speed_by_minute.items()
    ]


def make_speed_readings(*rows: tuple) -> list[dict]:
    return [make_reading(*row) for row in rows]


def test_seven_minute_segments_round_down_before_1970_and_use_start_hour(run):
    rows = make_speed_readings(
        (None, "1969-12-31 23:59:59.999999"), (1, "1970-01-01 01:02"), (1, None)
    )
    assert run(time_grid.segment_assignment, [], aba_readings=rows) == [
        (
            None,
            "1969-12-31 23:59:59.999999",
            "1969-12-31 23:53:00",
            "1970-01-01 00:00:00",
            "1969-12-31 23",
            -1,
        ),
        (
            1,
            "1970-01-01 01:02:00",
            "1970-01-01 00:56:00",
            "1970-01-01 01:03:00",
            "1970-01-01 00",
            3_720_000,
        ),
    ]


def test_calendar_includes_boundary_segments_and_counts_distinct_ids_across_sensor_types(
    run,
):
    in_range = [
        (1, "2009-01-01"),
        (None, "2009-01-01 00:14:59"),
        (3, "2014-12-31 23:59:59.999999"),
    ]
    out_of_range = [(2, "2008-12-31 23:59:59"), (2, "2015-01-01"), (2, None)]
    calendar = run(
        time_grid.segment_calendar,
        in_range + out_of_range,
        aba_readings=make_speed_readings((1, "2009-01-01 00:01")),
    )
    assert len(calendar) == (6 * 365 + 1) * 96
    assert [row for row in calendar if row[2:] != (0, 0)] == [
        ("2009-01-01 00:00:00", "2009-01-01 00:15:00", 3, 1),
        ("2014-12-31 23:45:00", "2015-01-01 00:00:00", 1, 1),
    ]


def test_valid_sensor_id_range_is_inclusive(run):
    rows = [(181,), (182,), (182,), (1222, timestamp_at(0), 3, -1.0), (1223,), (None,)]
    assert run(
        sensors.valid_sensor_readings,
        rows,
        aba_readings=make_speed_readings((182, timestamp_at(0), 7, 50.0)),
    ) == [
        ("ABA", 182, timestamp_at(0), 0.0, 50.0),
        *[("PZS", 182, None, None, None)] * 2,
        ("PZS", 1222, timestamp_at(0), 3.0, -1.0),
    ]


def test_segment_crossing_hour_boundary_joins_weather_on_start_hour(run):
    rows = [(1, "1970-01-01 01:00", 1, 50.0)] * 23
    positions = [(1, 52.0, 13.0)]
    series = {
        "temperature_series": [("1970-01-01", 4.0)],
        "rainfall_series": [("1970-01-01", 0.5)],
    }
    assert run(
        table.multi_interval_features, rows, sensor_positions=positions, **series
    ) == [
        (7, 1, "1970-01-01 00:56:00", 23, 50.0, 0.5, 4.0, 52.0, 13.0, 329),
        (15, 1, "1970-01-01 01:00:00", 23, 50.0, None, None, 52.0, 13.0, 153),
        (40, 1, "1970-01-01 00:40:00", 23, 50.0, 0.5, 4.0, 52.0, 13.0, 57),
        (59, 1, "1970-01-01 00:59:00", 23, 50.0, 0.5, 4.0, 52.0, 13.0, 39),
    ]


def test_clean_features_use_latest_version_min_position_and_distinct_minutes(run):
    versions = [
        (1, timestamp_at(0), 9, 90.0, timestamp_at(5)),
        (1, timestamp_at(0), 2, 40.0, timestamp_at(6)),
        (1, timestamp_at(0), None, 99.0, timestamp_at(6)),
    ]
    rows = [
        *versions,
        (1, timestamp_at(0.5), 3, 60.0, timestamp_at(6)),
        (1, timestamp_at(1), 1, 0.0, timestamp_at(6)),
        (2, timestamp_at(0), 1, 50.0, timestamp_at(6)),
    ]
    positions = [(1, 50.0, 9.0), (1, 50.0, 8.0), (1, -91.0, 0.0), (2, None, 1.0)]
    temperature = [
        (timestamp_at(0), 4.0),
        (timestamp_at(30), 6.0),
        (timestamp_at(60), 9.0),
    ]
    assert run(
        clean.clean_segment_features,
        rows * 2,
        sensor_positions=positions * 2,
        temperature_series=temperature,
    ) == [(1, timestamp_at(0), 6, 50.0, None, 6.0, 50.0, 8.0, 13)]


def test_local_day_totals_account_for_dst(run):
    long_day_rows = [(1, "2014-10-25 22:00", 1, 40.0)] * 11 + [
        (1, "2014-10-26 22:59:59", 1, 60.0)
    ] * 11
    other_rows = [
        (1, "2014-03-30 12:00"),
        (1, "2014-10-25 21:59:59"),
        (1, "2014-10-26 23:00"),
    ]
    assert run(time_grid.local_day_totals, long_day_rows + other_rows) == [
        (1, "2014-03-30", 1380, 1, None, 0.0, 0),
        (1, "2014-10-25", 1440, 1, None, 0.0, 0),
        (1, "2014-10-26", 1500, 22, 22, 50.0, 1),
        (1, "2014-10-27", 1440, 1, None, 0.0, 0),
    ]


def test_lag_and_lead_features_are_null_for_missing_segments(run):
    rows = [
        *make_single_vehicle_readings(
            1, {-MINUTES_PER_WEEK: 10, -MINUTES_PER_DAY: 20, -60: 30, -30: 40, 0: 50}
        ),
        (1, timestamp_at(15), None, -1.0),
    ]
    assert run(history.next_segment_features, rows)[-2:] == [
        (1, timestamp_at(0), 1, 50.0, None, 30.0, 20.0, 10.0, 0.0, None),
        (1, timestamp_at(15), None, 0.0, 50.0, None, None, None, None, None),
    ]


def test_rolling_windows_end_at_segment_end_and_weight_readings_equally(run):
    earlier_rows = [
        (1, timestamp_at(0, -1), 100, 99.0),
        (1, timestamp_at(0), 1, 10.0),
        (1, timestamp_at(MINUTES_PER_DAY - 60, -1), 2, 0.0),
    ]
    last_hour_rows = [
        (1, timestamp_at(MINUTES_PER_DAY - 60), 4, 20.0),
        (1, timestamp_at(MINUTES_PER_DAY - 59), 8, 20.0),
        (1, timestamp_at(MINUTES_PER_DAY - 1), 16, 50.0),
    ]
    assert run(history.rolling_segment_stats, earlier_rows + last_hour_rows)[-1] == (
        1,
        timestamp_at(MINUTES_PER_DAY - 15),
        3,
        28,
        30.0,
        5,
        31,
        25.0,
    )


def test_position_audit_assigns_first_matching_status(run):
    faulty_positions = [
        (2, 90.5, 0.0),
        (2, None, 0.0),
        (3, 90.0, 180.0),
        (3, -90.0, -180.0),
        (4, 1.0, 1.0),
        (4,),
    ]
    positions = [*faulty_positions, (5, 1.0, 1.0), (6, 1.0, 1.0), (None, 1.0, 1.0)]
    assert run(
        side_tables.position_audit,
        [(1,), (None,)],
        aba_readings=make_speed_readings((6,)),
        sensor_positions=positions,
    ) == [
        (1, 0, 0, 1, 0, "missing"),
        (2, 2, 0, 0, 0, "unusable"),
        (3, 2, 2, 0, 0, "conflicting"),
        (4, 2, 1, 0, 0, "repeated"),
        (5, 1, 1, 0, 0, "unused"),
        (6, 1, 1, 0, 1, "ok"),
    ]


def test_join_loss_report_multiplies_position_and_weather_fan_out(run):
    rows = [
        (1, timestamp_at(0)),
        (1, timestamp_at(60)),
        (1, None),
        (2, timestamp_at(0)),
        (3, timestamp_at(60)),
    ]
    positions = [(1,), (1,), (3,)]
    series = {
        "temperature_series": [*[(timestamp_at(30), 4.0)] * 3, (timestamp_at(60), 4.0)],
        "rainfall_series": [(timestamp_at(30),), (timestamp_at(61),)],
    }
    assert run(
        side_tables.join_loss_report, rows, sensor_positions=positions, **series
    ) == [
        (1, 3, 1, 0, 1, 2, 8),
        (2, 1, 0, 1, 0, 0, 0),
        (3, 1, 0, 0, 1, 0, 1),
    ]


def test_weather_gap_ends_only_when_temperature_and_rainfall_timestamps_match(run):
    shared_rows = [("2009-01-01 02:30",), ("2014-12-31 22:00",)]
    temperature = [*shared_rows, ("2009-01-01 03:00", 1.0)]
    rainfall = [*shared_rows, ("2009-01-01 03:01", 1.0)]
    rows = [
        (None, "2009-01-01 01:59:59"),
        (1, "2009-01-01 02:00"),
        (1, timestamp_at(0)),
        (1, timestamp_at(0)),
        (1, "2015-01-01"),
    ]
    assert run(
        side_tables.weather_gaps,
        rows,
        temperature_series=temperature,
        rainfall_series=rainfall,
    ) == [
        ("2009-01-01 00:00:00", "2009-01-01 01:00:00", 2, 1),
        ("2009-01-01 03:00:00", "2014-12-31 21:00:00", (6 * 365 + 1) * 24 - 5, 2),
        ("2014-12-31 23:00:00", "2014-12-31 23:00:00", 1, 0),
    ]


def test_daily_completeness_includes_empty_day_only_if_another_sensor_reported(run):
    rows = [
        *((1, timestamp_at(minute)) for minute in range(29)),
        (1, timestamp_at(28, 1)),
    ]
    assert run(
        continuity.daily_completeness,
        rows,
        aba_readings=make_speed_readings((1, timestamp_at(2 * MINUTES_PER_DAY))),
    ) == [
        ("ABA", 1, "2014-10-20", 0, 0, 0, 0, 0.0),
        ("ABA", 1, "2014-10-22", 1, 1, 1, 0, approx(1 / MINUTES_PER_DAY)),
        ("PZS", 1, "2014-10-20", 30, 29, 2, 1, approx(29 / MINUTES_PER_DAY)),
        ("PZS", 1, "2014-10-22", 0, 0, 0, 0, 0.0),
    ]


def test_outlier_exceeds_six_median_absolute_deviations_with_at_least_ten_speeds(run):
    base_speeds = [50, 50, 49, 49, 49, 51, 51, 51, 44, 56.5]
    speeds_by_sensor = {1: base_speeds, 2: [0, *base_speeds[1:]], 3: [*[50] * 10, 200]}
    rows = [
        row
        for sensor, values in speeds_by_sensor.items()
        for row in make_single_vehicle_readings(sensor, dict(enumerate(values)))
    ]
    assert run(outliers.speed_outliers, rows) == [(1, timestamp_at(9), 56.5, 50.0, 1.0)]


def test_arrival_delays_are_rounded_down_before_classification(run):
    timestamps = [
        timestamp_at(120, 1),
        timestamp_at(120),
        timestamp_at(60, -999_999),
        timestamp_at(60, -1_000_000),
        None,
    ]
    rows = [(None, ts, 0, 0.0, timestamp_at(120)) for ts in timestamps]
    assert run(deliveries.arrival_delays, rows) == [
        ("PZS", "2014-10-20", 4, 1, 1, 0, 3601, 3601)
    ]


def test_typical_day_profile_weights_dates_equally(run):
    monday_rows = [
        (1, timestamp_at(MINUTES_PER_DAY - 15), 2, 10.0),
        (1, timestamp_at(MINUTES_PER_DAY - 14), 4, 30.0),
    ]
    rows = [
        *monday_rows,
        (1, timestamp_at(2 * MINUTES_PER_DAY - 1), 0, 50.0),
        (1, timestamp_at(5 * MINUTES_PER_DAY - 1), -1, 0.0),
        (1, timestamp_at(5 * MINUTES_PER_DAY)),
    ]
    assert run(patterns.typical_day_profile, rows) == [
        (1, "weekend", 0, 1, None, None),
        (1, "workday", 95, 3, 35.0, 1.5),
    ]


def test_slowdown_requires_speed_below_half_median_and_four_days_of_same_type(run):
    below_threshold, at_threshold = (
        {
            0: first_speed,
            MINUTES_PER_DAY: 40,
            2 * MINUTES_PER_DAY: 60,
            3 * MINUTES_PER_DAY: 80,
        }
        for first_speed in (24.5, 25)
    )
    with_saturday = {
        0: 1,
        MINUTES_PER_DAY: 40,
        2 * MINUTES_PER_DAY: 60,
        5 * MINUTES_PER_DAY: 80,
    }
    rows = make_speed_readings(
        *make_single_vehicle_readings(1, below_threshold),
        *make_single_vehicle_readings(2, at_threshold),
        *make_single_vehicle_readings(3, with_saturday),
    )
    assert run(patterns.unusual_slowdowns, [], aba_readings=rows) == [
        (1, timestamp_at(0), 24.5, 50.0, 4)
    ]


def test_baseline_forecasts_skip_segments_without_speed(run):
    rows = make_single_vehicle_readings(
        1,
        {
            0: 50,
            15: 53,
            30: 49,
            45: 0,
            60: 10,
            MINUTES_PER_DAY: 40,
            MINUTES_PER_WEEK + 60: 12,
        },
    )
    assert run(baselines.baseline_forecast_errors, rows) == [
        (1, "previous_day", 1, 10.0, 10.0),
        (1, "previous_segment", 2, 3.5, approx(12.5**0.5)),
        (1, "previous_week", 1, 2.0, 2.0),
    ]


def test_rollup_averages_readings_instead_of_group_means(run):
    rows = [
        (1, timestamp_at(0), 1, 10.0),
        (1, timestamp_at(1), 2, 20.0),
        (2, timestamp_at(60), None, 60.0),
        (None, timestamp_at(0), 5, 5.0),
    ]
    sensor_1_stats = (2, 1, 3, 15.0)
    sensor_2_stats = (1, 1, None, 60.0)
    network_stats = (3, 2, 3, 30.0)
    assert run(volumes.traffic_rollup, rows) == [
        ("network_day", None, timestamp_at(0), *network_stats),
        ("network_hour", None, timestamp_at(0), *sensor_1_stats),
        ("network_hour", None, timestamp_at(60), *sensor_2_stats),
        ("network_total", None, None, *network_stats),
        ("sensor_day", 1, timestamp_at(0), *sensor_1_stats),
        ("sensor_day", 2, timestamp_at(0), *sensor_2_stats),
        ("sensor_hour", 1, timestamp_at(0), *sensor_1_stats),
        ("sensor_hour", 2, timestamp_at(60), *sensor_2_stats),
        ("sensor_total", 1, None, *sensor_1_stats),
        ("sensor_total", 2, None, *sensor_2_stats),
    ]


def test_capacity_is_slowest_max_flow_band_with_at_least_ten_readings(run):
    rows = (
        [(1, None, 2, 40.0)] * 10
        + [(1, None, 2, 60.0)] * 10
        + [(1, None, 5, 200.0)] * 9
        + [(1, None, 0, 40.0)]
    )
    assert run(volumes.flow_speed_curve, rows) == [
        (1, 40, 10, 120.0, approx(3.0), True),
        (1, 60, 10, 120.0, approx(2.0), False),
        (1, 150, 9, 300.0, approx(1.5), False),
    ]


def test_sensor_types_are_compared_where_both_measured_a_speed(run):
    pzs_rows = [
        *make_single_vehicle_readings(1, {0: 40, 1: 60, 15: 20, 30: 70}),
        *make_single_vehicle_readings(2, {0: 50}),
        *make_single_vehicle_readings(3, {0: 50}),
    ]
    aba_rows = make_speed_readings(
        *make_single_vehicle_readings(1, {14: 44, 15: 30, 30: 0}),
        *make_single_vehicle_readings(2, {15: 50}),
    )
    assert run(speeds.sensor_type_agreement, pzs_rows, aba_readings=aba_rows) == [
        (1, 2, 1, 0, 35.0, 37.0, 8.0),
        (2, 0, 1, 1, None, None, None),
    ]


def test_speed_percentiles_are_not_interpolated(run):
    rows = [(1, None, 0, float(speed)) for speed in range(-1, 21)]
    assert run(speeds.speed_percentiles, rows) == [("PZS", 1, 20, 3.0, 10.0, 17.0)]


def test_hours_are_classified_by_max_rainfall(run):
    rainfall = [
        (timestamp_at(0), 0.0),
        (timestamp_at(60), 0.0),
        (timestamp_at(90), 2.4),
        (timestamp_at(120), 2.5),
        (timestamp_at(180), None),
    ]
    rows = make_single_vehicle_readings(
        1, {0: 100, 60: 80, 120: 50, 180: 25}
    ) + make_single_vehicle_readings(2, {60: 40})
    assert run(speeds.rain_speed_effect, rows, rainfall_series=rainfall) == [
        (1, "dry", 1, 100.0, 1.0),
        (1, "heavy", 1, 50.0, 0.5),
        (1, "light", 1, 80.0, 0.8),
        (1, "unknown", 1, 25.0, 0.25),
        (2, "light", 1, 40.0, None),
    ]


def test_jam_ends_at_speed_threshold_or_missing_speed_but_not_at_midnight(run):
    assert run(
        jams.jam_episodes,
        make_single_vehicle_readings(
            1, {-15: 10, 0: 20, 1: 38, 15: 30, 30: 5, 45: 0, 60: 7}
        ),
    ) == [
        (1, timestamp_at(-15), timestamp_at(15), 2, 10.0, 19.5),
        (1, timestamp_at(30), timestamp_at(45), 1, 5.0, 5.0),
        (1, timestamp_at(60), timestamp_at(75), 1, 7.0, 7.0),
    ]


def test_hotspot_ties_are_broken_by_fewest_segments_then_id(run):
    rows = [
        *((sensor, timestamp_at(0), 1, 10.0) for sensor in range(1, 13)),
        (1, timestamp_at(15), 1, 90.0),
    ]
    tables = {
        "aba_readings": make_speed_readings((12, timestamp_at(15), 0, 10.0)),
        "sensor_positions": [(12, 52.0, 13.0)],
    }
    assert run(jams.jam_hotspots, rows, **tables) == [
        ("2014-10-20", 1, 12, 2, 2, 52.0, 13.0),
        *(("2014-10-20", sensor, sensor, 1, 1, None, None) for sensor in range(2, 11)),
    ]


def test_segment_is_labelled_as_jam_if_any_label_is_true(run):
    is_jam_by_minute = {0: True, 14: False, 15: False, 30: None, 45: True}
    labels = [
        (minute, 1, timestamp_at(minute), is_jam)
        for minute, is_jam in is_jam_by_minute.items()
    ]
    assert run(
        jams.jam_limit_scores,
        make_single_vehicle_readings(1, {0: 10, 15: 20, 30: 5, 45: 0}),
        jam_labels=labels,
    ) == [
        *((threshold, 0, 0, 1, 1, 0.0) for threshold in (5, 10)),
        *((threshold, 1, 0, 0, 1, 1.0) for threshold in (15, 20)),
        *((threshold, 1, 1, 0, 0, approx(2 / 3)) for threshold in range(25, 85, 5)),
    ]


def test_map_cells_round_down_and_count_each_reading_once(run):
    positions = [
        (1, -0.001, 0.001),
        (1, -0.001, 0.001),
        (2, -0.009, 0.009),
        (2, 5.0, 5.0),
        (3, 0.0, 0.0),
    ]
    pzs_rows = [(1, timestamp_at(0), 3, 30.0), (4, timestamp_at(0), 9, 9.0)]
    aba_rows = make_speed_readings(
        (1, timestamp_at(59), 0, 60.0),
        (2, timestamp_at(1), 0, 0.0),
        (3, timestamp_at(60), 0, -1.0),
    )
    assert run(
        map_cells.map_cell_traffic,
        pzs_rows,
        aba_readings=aba_rows,
        sensor_positions=positions,
    ) == [
        (-1, 0, timestamp_at(0), 2, 3, 3, 45.0),
        (0, 0, timestamp_at(60), 1, 1, 0, 0.0),
    ]


def test_inverse_distance_weighting_clamps_zero_distance_to_one_metre(run):
    metres_east = {1: 0, 2: 0, 3: 4, 4: 1_005, 5: 2}
    positions = [
        (sensor, 0.0, math.degrees(metres / 6_371_000))
        for sensor, metres in metres_east.items()
    ]
    rows = [
        (1, timestamp_at(15), 1, 20.0),
        (2, timestamp_at(0), 1, 40.0),
        (3, timestamp_at(0), 1, 90.0),
        (4, timestamp_at(0), 1, 10.0),
        (5, timestamp_at(0), 1, 0.0),
    ]
    assert run(
        neighbour_speeds.neighbour_speed_fill, rows, sensor_positions=positions
    ) == [
        (1, timestamp_at(0), 2, approx(50.0)),
        (2, timestamp_at(15), 1, approx(20.0)),
        (3, timestamp_at(15), 1, approx(20.0)),
    ]


def test_lag_correlation_requires_twenty_pairs_and_nonzero_variance(run):
    positions = [(1, 0.0, 0.0), (2, -0.008, 0.0), (3, 0.008, 0.0)]
    alternating_rows = [
        (sensor, timestamp_at(15 * n), 1, 40.0 + (sensor + n) % 2)
        for sensor in (1, 2)
        for n in range(21)
    ]
    constant_rows = [(3, timestamp_at(15 * n), 1, 50.1) for n in range(20)]
    assert run(
        neighbour_speeds.neighbour_lag_correlation,
        alternating_rows + constant_rows,
        sensor_positions=positions,
    ) == [
        (1, 2, 0, 21, approx(-1.0)),
        (1, 2, 15, 20, approx(1.0)),
        (1, 3, 0, 20, None),
        (1, 3, 15, 20, None),
        (2, 1, 0, 21, approx(-1.0)),
        (2, 1, 15, 20, approx(1.0)),
        (3, 1, 0, 20, None),
    ]


def test_spillback_requires_jams_starting_within_thirty_minutes(run):
    rows = make_single_vehicle_readings(
        1, dict.fromkeys([0, 15, 120, 300], 10)
    ) + make_single_vehicle_readings(2, dict.fromkeys([30, 120, 345], 10))
    assert run(
        spillback.jam_spillback,
        rows,
        sensor_positions=[(1, 52.0, 13.0), (2, 52.0, 13.0)],
    ) == [
        (1, 2, 0.0, 3, 0, 1, 1),
        (2, 1, 0.0, 3, 1, 1, 0),
    ]


def test_peak_and_weekend_periods_use_local_time(run):
    rows = make_single_vehicle_readings(
        1, {225: 100, 240: 50, 465: 25, 480: 100, 5 * MINUTES_PER_DAY - 120: 100}
    )
    assert run(congestion.travel_time_reliability, rows) == [
        (1, "morning_peak", 100.0, 2, 3.0, approx(3.9), approx(0.3)),
        (1, "off_peak", 100.0, 2, 1.0, 1.0, 0.0),
        (1, "weekend", 100.0, 1, 1.0, 1.0, 0.0),
    ]


def test_congestion_delay_is_weighted_by_vehicle_count_estimated_from_mean_flow(run):
    free_flow_rows = [
        (1, timestamp_at(0), 2, 100.0),
        (1, timestamp_at(15), None, 100.0),
    ]
    congested_rows = [
        (1, timestamp_at(30), 4, 50.0),
        (1, timestamp_at(35), 0, 50.0),
        (1, timestamp_at(45), 4, 20.0),
    ]
    assert run(congestion.congestion_delay, free_flow_rows + congested_rows) == [
        (1, "2014-10-20", 3, 120.0, approx(2.7), approx(2.4))
    ]


def test_file_report_counts_only_first_validation_error_per_line(run):
    assert run(file_reports.delivery_file_report, [], reading_lines=READING_LINES) == [
        ("a", 2, 2, 2, 2, 2, timestamp_at(0), timestamp_at(15, -1)),
        ("b", 1, 0, 0, 0, 0, timestamp_at(15), timestamp_at(15)),
    ]


def test_infers_narrowest_type_that_fits_all_field_values(run):
    fields = run(file_reports.reading_field_types, [], reading_lines=READING_LINES)
    assert fields[:3] == [
        ("a", 0, "string", 8, 0),
        ("a", 1, "string", 8, 0),
        ("a", 2, "bigint", 7, 1),
    ]
    assert [row[2] for row in fields[7:]] == [
        "bigint",
        "timestamp",
        "string",
        "int",
        "double",
        "string",
        "double",
    ]


def test_only_valid_lines_are_aggregated_into_segments(run):
    assert run(
        reading_lines.raw_lines_to_segments, [], reading_lines=READING_LINES
    ) == [
        ("ABA", 2**31, timestamp_at(15), 0, 0.0, 7),
        ("PZS", 182, timestamp_at(0), 3, 50.5, 13),
    ]


def test_request_is_rejected_for_first_invalid_argument(run):
    valid_requests = [(1, "pzs", "", 59, 1222), (2, "aba", "out", 1, 182)]
    invalid_requests = [
        (3, " PZS", "a.b", 0, 0),
        (4, "ABA", "a.b", 0, 0),
        (5, "ABA", "out", 60, 0),
        (6, "ABA", "out", 1, None),
    ]
    rows = [
        (1222, timestamp_at(0)),
        (1222, timestamp_at(0)),
        (1222, None),
        (182, timestamp_at(0)),
    ]
    assert run(
        requests.run_request_check, rows, run_requests=valid_requests + invalid_requests
    ) == [
        (1, "ok", "sensor_PZS_1222", 2),
        (2, "ok", "sensor_ABA_182", 0),
        (3, "bad_type", None, None),
        (4, "bad_target", None, None),
        (5, "bad_interval", None, None),
        (6, "bad_sensor", None, None),
    ]
