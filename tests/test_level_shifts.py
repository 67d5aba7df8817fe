"""Tests for level shift detection against a brute-force search and on a network with one injected shift."""

from datetime import date, datetime, time, timedelta
from random import Random

import numpy as np
import pytest

from roadloom.quality.shifts import find_level_shifts, speed_level_shifts
from tests.building import make_df, make_reading, write_tables
from tests.comparing import collect_sorted_rows

DAYS = [date(2014, 10, 20) + timedelta(days=offset) for offset in range(12)]


def find_best_split(levels: list[float]) -> tuple:
    def explained_variance(split: int) -> float:
        residual_ss = split * np.var(levels[:split]) + (len(levels) - split) * np.var(
            levels[split:]
        )
        return 1 - residual_ss / len(levels) / np.var(levels) if np.var(levels) else 0.0

    split = max(range(3, len(levels) - 2), key=explained_variance)
    ratio = np.exp(np.mean(levels[split:]) - np.mean(levels[:split]))
    return (
        str(DAYS[split]),
        split,
        len(levels) - split,
        pytest.approx(ratio),
        pytest.approx(explained_variance(split)),
    )


def test_shift_day_matches_brute_force_best_split(spark):
    rng = Random(8)
    series = [
        [rng.gauss(0, 0.1) for _ in range(num_days)]
        for num_days in (12, 12, 9, 6, 5, 1)
    ] + [[0.0] * 8]
    rows = [
        ("PZS", sensor, day, level)
        for sensor, levels in enumerate(series)
        for day, level in zip(DAYS, levels)
    ]
    shifts_df = find_level_shifts(
        make_df(
            spark, "sensor_type string, sensor_id bigint, day date, level double", rows
        )
    )
    expected = [
        (sensor, *find_best_split(levels))
        for sensor, levels in enumerate(series)
        if len(levels) >= 6
    ]
    assert collect_sorted_rows(shifts_df.drop("sensor_type", "suspicious")) == expected


@pytest.mark.parametrize(
    "later", [timedelta(0), timedelta(days=364)], ids=["this year", "next year"]
)
def test_detects_shift_despite_weather_jams_and_invalid_rows(spark, tmp_path, later):
    rng = Random(9)

    def simulate_speed(sensor: int, day: date, step: int) -> float:
        in_jam = sensor == 2 and step < 5
        in_rain = day >= DAYS[4]
        is_shifted = sensor == 1 and day >= DAYS[7]
        return (
            (15 if in_jam and in_rain else rng.gauss(40 + 10 * sensor, 1))
            * 0.85**in_rain
            * 1.2**is_shifted
        )

    rows = [
        (
            sensor,
            datetime.combine(day + later, time()) + timedelta(minutes=15 * step),
            1,
            simulate_speed(sensor, day, step),
        )
        for sensor in range(9)
        for day in DAYS
        for step in range(16)
    ]
    invalid_rows = [
        (None, "2014-10-20", 1, 50.0),
        (3, None, 1, 50.0),
        (3, "2038-01-19", 1, 9.0),
        (3, "2014-10-21", 1, -1.0),
    ]
    pzs_rows, aba_rows = (
        [
            make_reading(*row)
            for row in rows + invalid_rows
            if (row[0] or 0) % 2 == parity
        ]
        for parity in (0, 1)
    )
    shifts_df = speed_level_shifts(
        spark, write_tables(tmp_path, pzs_readings=pzs_rows, aba_readings=aba_rows)
    )
    assert shifts_df.count() == 9
    suspicious_df = shifts_df.filter("suspicious").select(
        "sensor_id", "shift_day", "speed_ratio"
    )
    assert collect_sorted_rows(suspicious_df) == [
        (1, str(DAYS[7] + later), pytest.approx(1.2, abs=0.02))
    ]
