"""Small input tables covering data quality issues in source feeds. All rows, including malformed lines, are synthetic."""

from datetime import datetime, timedelta
from random import Random

from tests.building import make_reading

_SENSOR_IDS = [182, 182, 182, 183, 184, 500, 1222, 1223, -7, 2**40]
_MORNING_TIMESTAMPS = [
    datetime(2014, 10, day, 7) for day in (20, 21, 22, 23, 25, 27, 30, 31)
]
# Midnight, both DST transitions in Berlin, and timestamps that faulty clocks jump to.
_BOUNDARY_TIMESTAMPS = [
    datetime(2014, 10, 20, 23, 10),
    datetime(2014, 3, 30, 1, 50),
    datetime(2014, 10, 25, 21, 30),
    datetime(2014, 10, 26, 0, 20),
    datetime(1969, 12, 31, 23, 20),
    datetime(2008, 12, 31, 23, 30),
    datetime(2014, 12, 31, 23, 30),
    datetime(2038, 1, 19, 3),
]

_POSITIONS = [
    (182, 52.5, 13.4),
    (182, 52.5, 13.4, 'by the "old" bridge,\nnorth side'),
    (183, 52.503, 13.4),
    (183, 52.9, 13.1),
    (184, None, 13.4),
    (184, 95.0, 13.4),
    (1222, 52.5, 13.4),
    (-7, 52.506, 13.401),
    (2**40, -33.87, -70.01),
    (900, 52.509, 13.402),
    (None, 52.5, 13.4),
]

_READING_LINES = [
    "182,2014-10-20 07:00:00,3,1,2,ok,55.5",
    "182,2014-10-20 07:00:00,4,1,2,ok,",
    '"183","2014-10-20 07:01:00.25",,1,2,"a,""b""",20,extra',
    "-7,1969-12-31 23:59:59.999999,-1,,,,-1",
    "9223372036854775807,2014-11-05 00:00:00,2147483647,,,,007.50",
    "9223372036854775808,2014-10-20 07:00:00,1,,,,1",
    "182,2014-10-20 07:02:00,2147483648,,,,1",
    "182,2014-02-30 07:00:00,1,,,,1",
    "182,2014-10-20 24:00:00,1,,,,1",
    "182,2014-10-20T07:00:00,1,,,,1",
    '182,2014-10-20 07:03:00,1,,,,"55,5"',
    "182,2014-10-20 07:04:00,1,,,,5e1",
    " 182,2014-10-20 07:00:00,1,,,,1",
    "﻿182,2014-10-20 07:00:00,1,,,,1",
    "१८२,2014-10-20 07:00:00,1,,,,1",
    "182;2014-10-20 07:00:00;1;;;;1",
    "182,2014-10-20 07:00",
    ",,,,,,",
    "",
]

_WEATHER_FILES = {
    "a": [
        "Datum,Wert",
        "2014-10-20 07:00:00,9.5",
        "2014-10-20 07:30:00,",
        "2014-10-21 07:00:00,x",
        "Datum,Wert",
        "",
    ],
    "b": [
        'Ort,"Wert",Datum,Wert',
        '"a,b",-1,2014-10-20 07:59:59,5',
        "c,2,2014-10-22 24:00:00",
        "c,2",
    ],
    "c": ["datum,Wert", "2014-10-20 07:00:00,99"],
    "d": [
        "Wert,Datum",
        "0,2014-10-23 08:00:00",
        "3,2014-10-23 08:00:00.5",
        "3,2014-06-01 00:00:00",
    ],
}

_REQUESTS = [
    ("PZS", "out", 15, 182),
    ("pzs", "", 15, 182),
    ("Aba", "out", 7, 1222),
    ("PZS", "out", 59, 183),
    ("PZS", "out", 1, 500),
    ("ABA", "out", 40, 901),
    (" PZS", "out", 15, 182),
    (None, "a.b", 0, 1),
    ("PZS", "../out", 15, 182),
    ("PZS", None, 15, 182),
    ("ABA", "out", 60, 182),
    ("ABA", "out", None, 182),
    ("PZS", "out", 15, 1223),
    ("PZS", "out", 15, None),
]


def generate_edge_case_tables() -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = Random(7)
    reading_lines = [
        (sensor_type, line)
        for sensor_type in ("PZS", "ABA", "aba")
        for line in _READING_LINES
    ]
    weather_lines = [
        (f"{series}-{name}", line_number, series, line)
        for series in ("temperature", "rainfall", "wind")
        for name, file_lines in _WEATHER_FILES.items()
        for line_number, line in enumerate(
            file_lines[: 3 if series == "rainfall" else None], 1
        )
    ]
    return {
        "pzs_readings": _generate_readings(rng),
        "aba_readings": _generate_readings(rng),
        "sensor_positions": _POSITIONS,
        "temperature_series": _generate_time_series(rng, [-2.5, 0.0, 7.1, 12.3, None]),
        "rainfall_series": _generate_time_series(rng, [0.0, 0.0, 0.1, 2.5, None]),
        "reading_lines": [
            (
                index,
                f"{sensor_type}-{index // 3}",
                index % 3 + 1,
                sensor_type,
                line,
                datetime(2014, 11, 5 + index % 2),
            )
            for index, (sensor_type, line) in enumerate(reading_lines)
        ],
        "weather_lines": [(index, *line) for index, line in enumerate(weather_lines)],
        "jam_labels": [
            (
                index,
                rng.choice(_SENSOR_IDS),
                _generate_timestamp(rng),
                rng.choice([True, False, None]),
            )
            for index in range(300)
        ],
        "run_requests": [
            (index - 1, *request) for index, request in enumerate(_REQUESTS)
        ],
        "position_revisions": _generate_revisions(rng),
    }


def _generate_timestamp(rng: Random) -> datetime:
    start = rng.choice(
        _MORNING_TIMESTAMPS if rng.random() < 0.8 else _BOUNDARY_TIMESTAMPS
    )
    return start + timedelta(
        minutes=rng.randrange(100), microseconds=rng.choice([0, 0, 0, 1, 59_999_999])
    )


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        ts = _generate_timestamp(rng)
        base_speed = 25 if ts.day == 22 or ts.minute < 15 else 70
        speed = rng.choice(
            [base_speed + rng.randrange(-8, 9) / 2] * 12 + [0.0, -1.0, 255.0, None]
        )
        count = rng.choice([rng.randrange(30)] * 6 + [0, -1, None])
        delay = timedelta(minutes=rng.choice([-3, 5, 30, 45, 61, 5000]))
        arrival_ts = (
            min(max(ts, _MORNING_TIMESTAMPS[0]), _MORNING_TIMESTAMPS[-1]) + delay
        )
        sensor_id, ts = rng.choice([*_SENSOR_IDS, None]), rng.choice([ts] * 30 + [None])
        rows.append(
            make_reading(sensor_id, ts, count, speed, arrival_ts)
            | {"field_5": rng.choice([None, "", 'ü, "x"'])}
        )
    stuck_sensor_timestamps = [
        datetime(2014, 10, 28, 23) + timedelta(minutes=5 * step) for step in range(30)
    ]
    rows += [make_reading(183, ts, 4, 42.0, ts) for ts in stuck_sensor_timestamps]
    return rows + rng.sample(rows, 200)


def _generate_revisions(rng: Random) -> list[tuple]:
    sensor_ids = [*_SENSOR_IDS[::2], 999_999, None]
    latitudes = [48.0, 49.0, 90.0, 90.5, None]
    return [
        (
            n,
            rng.choice(sensor_ids),
            rng.choice(latitudes),
            11.0 * n,
            None,
            f"2014-11-{rng.randrange(15, 20)}",
        )
        for n in range(20)
    ]


def _generate_time_series(rng: Random, values: list[float | None]) -> list[tuple]:
    hours = [
        start.replace(minute=0) + timedelta(hours=offset)
        for start in _MORNING_TIMESTAMPS + _BOUNDARY_TIMESTAMPS
        for offset in (0, 1)
    ]
    timestamps = [
        hour + timedelta(minutes=minute)
        for hour in hours
        for minute in (0, 0, 30)
        if rng.random() < 0.6
    ]
    return [(ts, rng.choice(values)) for ts in [*timestamps, None, None]]
