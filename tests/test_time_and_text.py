from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, hour, lit

from roadloom.features.time_grid import align_to_segment_bounds, build_segment_grid
from roadloom.functions import time
from roadloom.functions.csv_text import split_fields
from roadloom.functions.lines import (
    format_delimited_line,
    format_libsvm_line,
    format_timestamp,
)
from roadloom.functions.measures import completeness
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def evaluate_at_timestamp(spark, ts, *columns):
    return collect_sorted_rows(
        make_df(spark, "ts timestamp_ntz", [(ts,)]).select(*columns)
    )[0]


@pytest.mark.parametrize(
    "ts, minutes, start",
    [
        ("2009-01-01 00:00:00", 15, "2009-01-01 00:00:00"),
        ("2009-01-01 00:00:01", 15, "2009-01-01 00:00:00"),
        ("2009-01-01 00:14:59", 15, "2009-01-01 00:00:00"),
        ("2009-01-01 00:15:00", 15, "2009-01-01 00:15:00"),
        ("2014-12-31 23:59:59", 15, "2014-12-31 23:45:00"),
        ("2015-01-01 00:00:01", 15, "2015-01-01 00:00:00"),
        ("2009-01-01 00:14:59", 7, "2009-01-01 00:14:00"),
        ("2014-12-31 23:59:59", 7, "2014-12-31 23:53:00"),
        ("1969-12-31 23:59:59.999999", 15, "1969-12-31 23:45:00"),
        ("2014-03-30 02:31:00", 15, "2014-03-30 02:30:00"),
    ],
)
def test_segment_start_and_floor_timestamp_round_down(spark, ts, minutes, start):
    assert evaluate_at_timestamp(
        spark,
        ts,
        time.segment_start("ts", minutes),
        time.floor_timestamp("ts", minutes),
    ) == (start, start)


def test_next_segment_start_adds_one_interval(spark):
    assert evaluate_at_timestamp(
        spark, "2009-01-01 00:00:00", time.next_segment_start("ts", 15)
    ) == ("2009-01-01 00:15:00",)


def test_epoch_millis_rounds_down_before_1970(spark):
    assert evaluate_at_timestamp(
        spark, "1969-12-31 23:59:59.9995", time.epoch_millis("ts")
    ) == (-1,)


def test_hour_is_preserved_in_session_time_zone_dst_gap(spark):
    assert evaluate_at_timestamp(
        spark, "2014-03-30 02:30:00", time.hour_key("ts"), hour("ts")
    ) == ("2014-03-30 02", 2)


@pytest.mark.parametrize(
    "ts, day, minutes",
    [
        ("2014-10-25 21:59:59", "2014-10-25", 1440),
        ("2014-10-25 22:00:00", "2014-10-26", 1500),
        ("2014-03-30 12:00:00", "2014-03-30", 1380),
    ],
)
def test_local_day_length_accounts_for_dst(spark, ts, day, minutes):
    local_day = time.local_day("ts", "Europe/Berlin")
    assert evaluate_at_timestamp(
        spark, ts, local_day, time.local_day_minutes(local_day, "Europe/Berlin")
    ) == (day, minutes)


def test_grid_covers_period_with_whole_segments(spark):
    assert align_to_segment_bounds(15) == (datetime(2009, 1, 1), datetime(2015, 1, 1))
    grid_df = build_segment_grid(
        spark, 7, datetime(2009, 1, 1, 0, 10), datetime(2009, 1, 1, 0, 21)
    )
    assert collect_sorted_rows(grid_df) == [
        ("2009-01-01 00:07:00",),
        ("2009-01-01 00:14:00",),
    ]


def test_completeness_is_rounded_half_up_and_not_capped(spark):
    df = make_df(
        spark, "readings bigint, minutes int", [(0, 15), (1, 8), (23, 40), (30, 15)]
    )
    assert collect_sorted_rows(df.select(completeness("readings", col("minutes")))) == [
        (0,),
        (13,),
        (57,),
        (200,),
    ]


def test_csv_round_trip_preserves_fields(spark):
    rng = Random(10)

    def format_field(field: str) -> str:
        return (
            f'"{field}"'
            if "," in field or '"' in field or rng.random() < 0.3
            else field
        )

    fragments = ["", "1", "ü", " ", ",", '""', "x" * 3000]
    rows = [
        ["".join(rng.choices(fragments, k=2)) for _ in range(rng.randint(1, 8))]
        for _ in range(500)
    ]
    lines_df = make_df(
        spark,
        "row int, line string",
        enumerate(",".join(map(format_field, row)) for row in rows),
    )
    assert collect_sorted_rows(lines_df.select("row", split_fields("line"))) == list(
        enumerate(rows)
    )


def test_quotes_not_enclosing_a_whole_field_are_literal(spark):
    # Synthetic data: a line with misplaced quotes.
    assert evaluate_at_timestamp(spark, None, split_fields(lit('1"2,"3"4,"5,6'))) == (
        ['1"2', '"3"4', '"5', "6"],
    )


def test_delimited_lines_write_nulls_and_libsvm_lines_omit_them(spark):
    values = [lit(1), lit(None).cast("double"), lit(1e7), lit(0.0009)]
    lines = format_delimited_line(
        [format_timestamp("ts"), *values]
    ), format_libsvm_line(lit(0), values)
    assert evaluate_at_timestamp(spark, "2014-01-01 00:15:00", *lines) == (
        "2014-01-01 00:15:00.0,1,null,1.0E7,9.0E-4",
        "0 1:1 3:1.0E7 4:9.0E-4",
    )
