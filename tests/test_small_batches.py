"""Tests that streaming jobs keep write amplification low across twenty micro-batches, each with a late reading."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from roadloom.models.learning import TRAINING_END
from roadloom.models.live_speed import train_live_model
from roadloom.sources.stored_table import Delivery
from roadloom.sources.tables import SCHEMAS, Tables
from roadloom.streaming.alerts import SlowTrafficAlerts
from roadloom.streaming.forecast import LiveSpeedForecast
from roadloom.streaming.readings import DistinctSpeeds
from roadloom.streaming.segments import OnTimeSegments, SlidingSpeed
from roadloom.streaming.weather import LiveWeatherSegments
from tests.building import timestamp_at, make_df, make_reading
from tests.comparing import assert_same_rows
from tests.together import run_jobs_concurrently

SENSORS = range(20)
HISTORY = [
    make_reading(sensor, timestamp_at(15 * n), 1, 20.0, timestamp_at(15 * n))
    for sensor in SENSORS
    for n in range(120)
]
BATCHES = [
    [
        *(make_reading(sensor, batch_ts, 1, 25.0, batch_ts) for sensor in SENSORS),
        make_reading(n, timestamp_at(15 * n + 7), 2, 10.0, batch_ts),
    ]
    for n, batch_ts in enumerate(
        timestamp_at(15 * segment_index) for segment_index in range(120, 140)
    )
]
WEATHER = [(timestamp_at(60 * hour), float(hour)) for hour in range(35)]


def run_batches(
    spark: SparkSession, job_factory, root: Path, batches: list[list[dict]]
) -> DataFrame:
    """Run the job on each batch of readings and return its result. All weather data arrives in the first batch."""
    job = job_factory(spark, str(root))
    for batch_id, rows in enumerate(batches):
        rows_by_table = dict.fromkeys(["pzs_readings", "aba_readings"], rows)
        rows_by_table |= dict.fromkeys(
            ["temperature_series", "rainfall_series"], [] if batch_id else WEATHER
        )
        stub_source = SimpleNamespace(
            watch=lambda name: make_df(spark, SCHEMAS[name], rows_by_table[name])
        )
        job.add_batch(job.stream(stub_source), Delivery("stream", batch_id))
    return job.result()


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def jobs(spark, odd_dir, root) -> dict:
    """Return the job factories keyed by output table name."""
    train_live_model(Tables(spark, odd_dir).aba, f"{root}/model", TRAINING_END)
    return {
        "on_time/segments": OnTimeSegments,
        "weather/segments": LiveWeatherSegments,
        "alerts/spells": partial(SlowTrafficAlerts, min_readings=1),
        "sliding/quarters": SlidingSpeed,
        "distinct/readings": DistinctSpeeds,
        "forecast/forecasts": partial(
            LiveSpeedForecast, model_path=f"{root}/model", since=datetime(2014, 10, 20)
        ),
    }


@pytest.fixture(scope="module")
def trickled_results(request, spark, jobs, root) -> dict:
    def run_micro_batches(table: str) -> DataFrame:
        return run_batches(
            spark, jobs[table], (root / table).parent, [HISTORY, *BATCHES]
        )

    return run_jobs_concurrently(request, "table", run_micro_batches)


@pytest.mark.parametrize(
    "table",
    [
        "weather/segments",
        "alerts/spells",
        "on_time/segments",
        "sliding/quarters",
        "distinct/readings",
        "forecast/forecasts",
    ],
)
def test_micro_batches_match_single_batch_with_low_write_amplification(
    spark, jobs, trickled_results, root, tmp_path, table
):
    all_readings = [row for batch in (HISTORY, *BATCHES) for row in batch]
    assert_same_rows(
        trickled_results[table].result(),
        run_batches(spark, jobs[table], tmp_path, [all_readings]),
    )

    files_per_write = [
        list(folder.glob("*/*.parquet")) for folder in (root / table).glob("data/*")
    ]
    row_counts = sorted(
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in files_per_write
    )
    # A late reading that merges two slow-traffic episodes also writes a tombstone for each of them.
    assert all(
        len(batch) <= row_count <= len(batch) + 2
        for batch, row_count in zip(BATCHES, row_counts)
    )
    assert sum(row_counts) < 2.5 * len(all_readings)
    assert (
        len(jobs[table](spark, str((root / table).parent)).result().inputFiles()) <= 22
    )
