"""Streaming job tests that restart the job after each delivery, including one restart from an unfinished batch."""

from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from roadloom.features.table import build_features, segment_features
from roadloom.models.learning import TRAINING_END
from roadloom.models.live_speed import (
    LiveSpeedModel,
    aggregate_live_totals,
    train_live_model,
)
from roadloom.sources.stored_table import Delivery
from roadloom.sources.tables import Tables
from roadloom.streaming.alerts import SlowTrafficAlerts
from roadloom.streaming.forecast import LiveSpeedForecast
from roadloom.streaming.inbox import Inbox
from roadloom.streaming.job import StreamJob
from roadloom.streaming.readings import DistinctSpeeds, LineIngest
from roadloom.streaming.segments import LiveFeatures, OnTimeSegments, SlidingSpeed
from roadloom.streaming.status import SensorBoard
from roadloom.streaming.weather import LiveWeatherSegments
from tests.building import make_reading, readings, write_table, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables

DAY = "2014-10-20"


class Crash(Exception):
    pass


@pytest.fixture
def feed(spark, tmp_path: Path):
    """Provide a function that runs a job over deliveries (dicts of table name to rows) and returns the job."""

    def run_job(job_factory, crash: bool = False) -> StreamJob:
        job = job_factory(spark, str(tmp_path / "job"))
        add_batch = job.add_batch

        def add_batch_and_crash(batch, delivery: Delivery) -> None:
            add_batch(batch, delivery)
            raise Crash

        if crash:
            job.add_batch = add_batch_and_crash
        job.start(
            Inbox(spark, str(tmp_path / "inbox")), availableNow=True
        ).awaitTermination()
        return job

    def process_deliveries(job_factory, *deliveries: dict) -> StreamJob:
        for table in {table for delivery in deliveries for table in delivery}:
            (tmp_path / "inbox" / table).mkdir(parents=True)
        for index, delivery in enumerate(deliveries):
            for table, rows in delivery.items():
                write_table(
                    tmp_path / "inbox" / table / f"{index}.parquet", table, rows
                )
            if index == 1:
                with pytest.raises(Exception, match="Crash"):
                    run_job(job_factory, crash=True)
            job = run_job(job_factory)
        return job

    return process_deliveries


def split_into_interleaved_batches(table: str) -> list[dict]:
    rows = generate_edge_case_tables()[table]
    return [{table: rows[offset::2]} for offset in range(2)]


def test_live_features_match_batch_features(spark, odd_dir, feed):
    job = feed(
        partial(LiveFeatures, tables=Tables(spark, odd_dir)),
        *split_into_interleaved_batches("pzs_readings"),
    )
    assert_same_rows(job.result(), segment_features(spark, odd_dir))


def test_stored_features_include_weather_and_positions_arriving_between_batches(
    spark, tmp_path
):
    rows = [
        (1, f"{DAY} 08:00", 3, 40.0),
        (1, f"{DAY} 08:30", 1, 50.0),
        (2, DAY, 2, 60.0),
        (1, f"{DAY} 08:01", 4, 50.0),
    ]
    data_dir = write_tables(
        tmp_path,
        pzs_readings=[make_reading(*row) for row in rows],
        sensor_positions=[(1, 52.5, 13.4)],
    )
    job = LiveFeatures(spark, f"{tmp_path}/job", Tables(spark, data_dir))
    job.add_batch(readings(spark, rows[:-1]), Delivery("stream", 0))
    for name in ("temperature_series", "rainfall_series"):
        write_table(tmp_path / f"{name}.parquet", name, [(f"{DAY} 08:00", 0.5)])
    write_table(
        tmp_path / "sensor_positions.parquet",
        "sensor_positions",
        [(1, 52.5, 13.4), (2, 48.0, 11.0)],
    )
    job.add_batch(readings(spark, rows[-1:]), Delivery("stream", 1))
    assert collect_sorted_rows(job.result().select("registration", "rainfall")) == [
        (1, 0.5),
        (2, None),
        (7, 0.5),
    ]
    assert_same_rows(job.result(), segment_features(spark, data_dir))


def test_small_batches_are_written_incrementally_and_compacted(spark, tmp_path):
    segment_starts = list(map(str, pd.date_range(DAY, periods=140, freq="15min")))
    sensors = range(20)
    history = [
        (sensor, ts, 1, 50.0) for sensor in sensors for ts in segment_starts[:120]
    ]
    late_rows = [(n, segment_starts[n % 3], 2, 20.0) for n in sensors]
    batches = [
        [*((sensor, ts, 1, 60.0) for sensor in sensors), row]
        for ts, row in zip(segment_starts[120:], late_rows)
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables", sensor_positions=[(sensor,) for sensor in sensors]
        ),
    )
    job = LiveFeatures(spark, str(tmp_path), tables)
    for batch_id, batch in enumerate([history, *batches]):
        job.add_batch(readings(spark, batch), Delivery("stream", batch_id))

    changes = [row for batch in batches for row in batch]
    assert_same_rows(
        job.result(),
        build_features(
            readings(spark, history + changes), tables.positions, tables.weather
        ),
    )
    files_per_write = [
        list(write_dir.glob("*/*.parquet"))
        for write_dir in tmp_path.glob("features/data/*")
    ]
    row_counts = sorted(
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in files_per_write
    )
    assert row_counts[: len(batches)] == list(map(len, batches))
    assert sum(row_counts) < 2.5 * len(history + changes)
    assert len(job.store.table.versions.read().inputFiles()) <= 22


def test_each_line_is_ingested_or_quarantined_exactly_once(feed):
    # Synthetic data: a valid line delivered twice and a line with a malformed speed.
    valid_line = f"182,{DAY} 08:00:00,3,,,,50"
    invalid_line = f"182,{DAY} 08:01:00,3,,,,fast"
    job = feed(
        LineIngest,
        {"reading_lines": [(1, "a", 1, "PZS", valid_line)]},
        {
            "reading_lines": [
                (2, "b", 1, "ABA", valid_line),
                (3, "b", 2, "PZS", invalid_line),
            ]
        },
    )
    assert collect_sorted_rows(job.result()) == [
        (1, "readings", 182, f"{DAY} 08:00:00", 3, 50.0),
        (2, "readings", 182, f"{DAY} 08:00:00", 0, 50.0),
        (3, "quarantine", None, None, None, None),
    ]
    assert collect_sorted_rows(
        job.lines.quarantined().select("raw_line", "reason")
    ) == [(invalid_line, "bad_value")]


def test_late_readings_are_counted_and_routed_to_late_table(feed):
    late_reading = make_reading(
        1, f"{DAY} 08:01", 9, 90.0, f"{DAY} 08:45:00.000001"
    ) | {"field_5": "kept"}
    job = feed(
        OnTimeSegments,
        {
            "pzs_readings": [
                make_reading(1, f"{DAY} 08:00", 1, 40.0, f"{DAY} 08:15"),
                make_reading(2, "2038-01-19", 1, 1.0, DAY),
            ]
        },
        {
            "pzs_readings": [
                make_reading(1, f"{DAY} 08:14", 2, 50.0, f"{DAY} 08:45"),
                late_reading,
            ]
        },
    )
    assert collect_sorted_rows(job.result()) == [
        (1, f"{DAY} 08:00:00", 2, 1, 3, 45.0),
        (2, "2038-01-19 00:00:00", 1, 0, 1, 1.0),
    ]
    assert collect_sorted_rows(job.late.read().select("registration", "field_5")) == [
        (9, "kept")
    ]


def test_deduplicates_readings_regardless_of_arrival_delay(spark, odd_dir, feed):
    job = feed(DistinctSpeeds, *split_into_interleaved_batches("aba_readings"))
    speeds_df = Tables(spark, odd_dir).aba.select("sensor_id", "ts", "velocity")
    assert_same_rows(
        job.result(), speeds_df.dropna(subset=["sensor_id", "ts"]).distinct()
    )


def test_sliding_windows_include_late_readings_across_midnight(feed):
    job = feed(
        SlidingSpeed,
        {
            "aba_readings": [
                make_reading(1, "2014-10-21 00:15", 0, 0.0),
                make_reading(1, "2014-10-21 00:00", 0, 60.0),
            ]
        },
        {
            "aba_readings": [
                make_reading(1, f"{DAY} 23:59:59", 0, 30.0),
                make_reading(None, DAY, 0, 1.0),
            ]
        },
    )
    assert collect_sorted_rows(job.result().drop("sensor_id", "window_end")) == [
        (f"{DAY} 23:00:00", 1, 30.0, 30.0),
        (f"{DAY} 23:15:00", 2, 45.0, 30.0),
        (f"{DAY} 23:30:00", 3, 45.0, 30.0),
        (f"{DAY} 23:45:00", 3, 45.0, 30.0),
        ("2014-10-21 00:00:00", 2, 60.0, 60.0),
        ("2014-10-21 00:15:00", 1, 0.0, None),
    ]


def test_late_reading_merges_two_sessions_even_if_one_ends_days_later(feed):
    timestamps = pd.date_range(f"{DAY} 12:20", "2014-10-22 23:50", freq="10min")
    long_session = [make_reading(1, str(ts), 1, 20.0) for ts in timestamps]
    job = feed(
        SlowTrafficAlerts,
        {
            "pzs_readings": [
                make_reading(1, f"{DAY} 12:00", 1, 9.0),
                *long_session,
                make_reading(2, DAY, 1, 5.0),
            ]
        },
        {
            "pzs_readings": [
                make_reading(1, f"{DAY} 12:10", 1, 29.5),
                make_reading(1, f"{DAY} 11:55", 1, 30.0),
            ]
        },
    )
    assert collect_sorted_rows(job.result()) == [
        (1, f"{DAY} 12:00:00", "2014-10-22 23:50:00", len(long_session) + 2, 9.0)
    ]


def test_sensor_status_keeps_latest_plausible_reading(feed):
    arrival_ts = f"{DAY} 12:00"
    job = feed(
        SensorBoard,
        {
            "pzs_readings": [
                make_reading(1, f"{DAY} 10:00", 1, None, arrival_ts),
                make_reading(2, f"{DAY} 09:00", 1, 7.0, arrival_ts),
            ]
        },
        {
            "pzs_readings": [
                make_reading(1, f"{DAY} 08:00", 1, 50.0, arrival_ts),
                make_reading(2, "2038-01-19", 1, 8.0, arrival_ts),
            ],
            "aba_readings": [make_reading(1, f"{DAY} 08:59:59", 0, 60.0, arrival_ts)],
        },
    )
    assert collect_sorted_rows(job.result()) == [
        ("ABA", 1, 1, f"{DAY} 08:59:59", 60.0, True),
        ("PZS", 1, 2, f"{DAY} 10:00:00", None, False),
        ("PZS", 2, 1, f"{DAY} 09:00:00", 7.0, False),
    ]


def test_late_weather_is_joined_to_previously_stored_segments(feed):
    job = feed(
        LiveWeatherSegments,
        {
            "aba_readings": [
                make_reading(1, f"{DAY} 08:20", 0, 50.0),
                make_reading(1, f"{DAY} 09:00", 0, 0.0),
            ],
            "temperature_series": [
                (f"{DAY} 08:00", 5.0),
                (f"{DAY} 08:30", 99.0),
                (f"{DAY} 09:00", 6.0),
            ],
        },
        {
            "rainfall_series": [
                (f"{DAY} 08:00", 0.1),
                (f"{DAY} 08:00", 0.3),
                (None, 9.0),
            ]
        },
    )
    assert collect_sorted_rows(job.result()) == [
        (1, f"{DAY} 08:15:00", 1, 50.0, 5.0, 0.3),
        (1, f"{DAY} 09:00:00", 1, 0.0, None, None),
    ]


def test_live_forecasts_match_batch_forecasts(spark, odd_dir, feed, tmp_path):
    readings_df = Tables(spark, odd_dir).aba
    model_path = str(tmp_path / "model")
    train_live_model(readings_df, model_path, TRAINING_END)
    live_df = feed(
        partial(LiveSpeedForecast, model_path=model_path),
        *split_into_interleaved_batches("aba_readings"),
    ).result()
    batch_df = LiveSpeedModel(spark, model_path).forecast(
        aggregate_live_totals(readings_df.where("ts >= TIMESTAMP_NTZ '2014-10-30'"))
    )
    assert_same_rows(live_df, batch_df.select(live_df.columns))
