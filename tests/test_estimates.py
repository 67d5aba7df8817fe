"""Tests comparing exponential smoothing and sketch estimates with exact results from Python and pandas."""

from datetime import datetime, timedelta
from random import Random

import pandas as pd
import pytest

from roadloom.features.history import smooth_exponentially
from roadloom.sources.tables import Tables
from roadloom.traffic import sketches
from tests.building import make_df
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_all_readings(spark, data_dir) -> pd.DataFrame:
    return Tables(spark, data_dir).readings.toArrow().to_pandas()


@pytest.mark.parametrize("alpha", [0.3, 0.95])
def test_smoothing_matches_recurrence_on_long_series_and_across_gaps(spark, alpha):
    rng, rows, expected = Random(4), [], []
    for sensor, steps in enumerate(
        [[1] * 2500, rng.choices([1, 1, 1, 8, 9], k=300), [1]]
    ):
        start, smoothed = datetime(1969, 12, 25), None
        for step in steps:
            start = start + timedelta(minutes=15 * step)
            speed = rng.uniform(0.5, 255)
            forecast = smoothed if step <= 8 else None
            smoothed = (
                speed if forecast is None else alpha * speed + (1 - alpha) * forecast
            )
            rows.append((sensor, start, speed))
            approx_values = (
                None if value is None else pytest.approx(value, rel=1e-11)
                for value in (forecast, smoothed)
            )
            expected.append((sensor, str(start), speed, *approx_values))
    speeds_df = make_df(
        spark,
        "sensor_id bigint, segment_start timestamp_ntz, velocity double",
        rows[::-1],
    )
    assert collect_sorted_rows(smooth_exponentially(speeds_df, alpha)) == expected


def test_speed_quantile_rank_error_is_within_one_percent(spark, data_dir):
    valid_pdf = (
        load_all_readings(spark, data_dir).dropna(subset="ts").query("velocity > 0")
    )
    groups = dict(
        list(valid_pdf.groupby(["sensor_type", valid_pdf.ts.dt.hour]).velocity)
    )
    estimates = sketches.approx_speed_quantiles(spark, data_dir).collect()
    assert {(row.sensor_type, row.hour_of_day) for row in estimates} == set(groups)
    for row in estimates:
        speeds = groups[row.sensor_type, row.hour_of_day]
        assert row.readings == len(speeds)
        for quantile, estimate in ((0.05, row.v05), (0.5, row.v50), (0.85, row.v85)):
            assert (speeds < estimate).mean() <= quantile + 0.01 and (
                speeds <= estimate
            ).mean() >= quantile - 0.01


def test_coverage_is_within_five_percent(spark, data_dir):
    readings_pdf = load_all_readings(spark, data_dir).dropna(subset=["sensor_id", "ts"])
    day = readings_pdf.ts.dt.normalize()
    periods = {
        "day": day.dt.date,
        "week": (day - pd.to_timedelta(day.dt.weekday, "D")).dt.date,
    }
    groups = {
        (level, start): group
        for level, starts in periods.items()
        for start, group in readings_pdf.groupby(starts)
    }
    groups["total", None] = readings_pdf
    estimates = sketches.approx_network_coverage(spark, data_dir).collect()
    assert {(row.level, row.period_start) for row in estimates} == set(groups)
    for row in estimates:
        group = groups[row.level, row.period_start]
        sensor_minutes = group.groupby(["sensor_id", group.ts.dt.floor("min")]).ngroups
        assert row.readings == len(group)
        assert (row.sensors, row.sensor_minutes) == pytest.approx(
            (group.sensor_id.nunique(), sensor_minutes), 0.05, 2
        )


def test_coverage_summaries_count_each_sensor_once_across_batches(
    spark, odd_dir, tmp_path
):
    summaries = sketches.CoverageSummaries(spark, str(tmp_path))
    readings_df = Tables(spark, odd_dir).readings
    summaries.add(readings_df)
    initial_coverage = collect_sorted_rows(summaries.coverage())
    summaries.add(readings_df)
    assert collect_sorted_rows(summaries.coverage()) == [
        (*row[:2], 2 * row[2], *row[3:]) for row in initial_coverage
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sensor_id_expr = "CASE WHEN id < 5000 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id % 17 = 0 THEN -3 ELSE id END AS sensor_id"
    readings_df = spark.range(0, 100_000, numPartitions=4).selectExpr(
        sensor_id_expr, "TIMESTAMP_NTZ '2014-10-20' AS received_at"
    )
    assert collect_sorted_rows(sketches.find_heavy_hitter_sensors(readings_df)) == [
        ("2014-10-20", -2, pytest.approx(31_667, abs=1000), 100_000),
        ("2014-10-20", -1, pytest.approx(5000, abs=1000), 100_000),
    ]


def test_finds_heavy_hitters_in_full_tables(spark, data_dir):
    readings_pdf = (
        load_all_readings(spark, data_dir)
        .query("sensor_type == 'PZS'")
        .dropna(subset="sensor_id")
    )
    shares = readings_pdf.groupby(
        readings_pdf.received_at.dt.date
    ).sensor_id.value_counts(normalize=True)
    heavy_hitters = {
        (row.received_day, row.sensor_id)
        for row in sketches.approx_flooding_sensors(spark, data_dir).collect()
    }
    assert (
        set(shares[shares >= 0.05].index)
        <= heavy_hitters
        <= set(shares[shares >= 0.04].index)
    )
