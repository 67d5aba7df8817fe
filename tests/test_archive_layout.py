"""Tests for partitioning the archive by day and for the counts in its manifest."""

from pathlib import Path

import pytest

from roadloom.plans.archive import ReadingsArchive
from roadloom.sources.tables import with_sensor_type
from tests.building import timestamp_at, readings
from tests.comparing import collect_sorted_rows
from tests.watching import get_physical_plan, extract_shuffle_keys, capture_writes


def write_csv_files(folder: Path, rows_per_file: list[list[tuple]]) -> str:
    """Write one CSV file per list of (sensor ID, day offset) pairs and return the folder path."""
    folder.mkdir()
    for index, rows in enumerate(rows_per_file):
        (folder / f"{index}.csv").write_text(
            "".join(
                f"{sensor},{timestamp_at(day * 1440)},1,,,,50\n" for sensor, day in rows
            )
        )
    return str(folder)


@pytest.fixture
def archive(spark, tmp_path) -> ReadingsArchive:
    return ReadingsArchive(spark, str(tmp_path / "archive"))


def test_daily_files_are_fully_archived_without_shuffle(archive, tmp_path, monkeypatch):
    writes = capture_writes(monkeypatch)
    daily_dir = write_csv_files(
        tmp_path / "by day", [[(1, day), (2, day)] for day in range(40)]
    )
    archive.store_csv(daily_dir, write_csv_files(tmp_path / "aba", [[(3, 0)]]))
    assert [row[2] for row in collect_sorted_rows(archive.manifest())] == [1] + [2] * 40
    archive.store_csv(
        write_csv_files(tmp_path / "again", [[(4, 0)]] * 3),
        write_csv_files(tmp_path / "none", []),
    )
    assert [row[2] for row in collect_sorted_rows(archive.manifest())] == [1, 3] + [
        2
    ] * 39
    assert len(writes) == 2 and not [
        write for write in writes if "Exchange" in write.plan
    ]


def test_multi_day_input_files_produce_one_file_per_day(archive, tmp_path):
    per_sensor_dir = write_csv_files(
        tmp_path / "by sensor",
        [[(sensor, day) for day in range(40)] for sensor in range(4)],
    )
    archive.store_csv(per_sensor_dir, write_csv_files(tmp_path / "none", []))
    assert [row[2:4] for row in collect_sorted_rows(archive.manifest())] == [
        (4, 4)
    ] * 40
    assert len(archive.table.read().inputFiles()) == 40


def test_distinct_sensor_count_is_exact_without_shuffle_on_sensor_id(spark, archive):
    sensors = [*range(-130, 130), 2**32, 2**63 - 1, -(2**63)]
    rows = [(sensor, timestamp_at(0)) for sensor in [*sensors, *sensors, None]] + [
        (None, None)
    ]
    archive.store(with_sensor_type(readings(spark, rows), "PZS"))
    assert [row[2:4] for row in collect_sorted_rows(archive.manifest())] == [
        (1, 0),
        (527, 263),
    ]
    assert not [
        keys
        for keys in extract_shuffle_keys(get_physical_plan(archive.manifest()))
        if "sensor_id" in keys
    ]
