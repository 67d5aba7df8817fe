"""Tests for incremental runs: a rerun with the same output processes only new data or fails with a clear error."""

from datetime import date

import pytest

from roadloom.features.table import segment_features
from roadloom.ingest.reading_lines import reading_lines_load
from roadloom.ingest.weather_lines import get_parsed_weather_table, weather_lines_load
from roadloom.plans.backfill import weather_revision_backfill
from roadloom.plans.refresh import incremental_feature_refresh
from roadloom.plans.relocation import position_revision_backfill
from roadloom.plans.retention import RetainedReadings
from roadloom.quality.validation import reading_validation
from roadloom.sources.tables import with_sensor_type
from roadloom.traffic.sketches import approx_network_coverage
from tests.building import make_reading, readings, write_table, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows, snapshot_mtimes

MONDAY = "2014-10-20 08:00:00"
TUESDAY = "2014-10-21 08:00:00"
READINGS = [
    make_reading(1, MONDAY, 1, 40.0, MONDAY),
    make_reading(1, TUESDAY, 2, 50.0, "2014-11-02"),
]
READING_LINES = [(n, "file", n, "PZS", f"{n},{MONDAY},1,,,,50", MONDAY) for n in (1, 2)]
WEATHER_LINES = [
    (n, "file", n, "rainfall", f"{MONDAY},{n}" if n > 1 else "Datum,Wert")
    for n in (1, 2, 3)
]


def test_refresh_merges_new_batch_and_rejects_backdated_batch(spark, tmp_path):
    def write_inputs(name: str, rows: list) -> str:
        return write_tables(
            tmp_path / name, pzs_readings=rows, sensor_positions=[(1, 52.5, 13.4)]
        )

    output_dir = str(tmp_path / "features")
    new_batch = [make_reading(1, TUESDAY, 4, 70.0, "2014-11-03")]
    incremental_feature_refresh(spark, write_inputs("first", READINGS), output_dir)
    monday_mtimes = snapshot_mtimes(tmp_path, "**/day=2014-10-20/*")
    full_input_dir = write_inputs("all", READINGS + new_batch)
    for input_dir in (write_inputs("fourth", new_batch), full_input_dir):
        refreshed_df = incremental_feature_refresh(
            spark, input_dir, output_dir, cuts=()
        )
        assert_same_rows(refreshed_df, segment_features(spark, full_input_dir))
    assert (
        monday_mtimes
        and snapshot_mtimes(tmp_path, "**/day=2014-10-20/*") == monday_mtimes
    )
    with pytest.raises(ValueError, match="not those that were merged"):
        incremental_feature_refresh(
            spark, write_inputs("backdated", [*READINGS, READINGS[0]]), output_dir
        )


@pytest.mark.parametrize(
    ("load", "table", "rows", "total"),
    [
        (reading_lines_load, "reading_lines", READING_LINES, "count(*)"),
        (weather_lines_load, "weather_lines", WEATHER_LINES, "count(*)"),
        (reading_validation, "pzs_readings", READINGS, "sum(readings)"),
        (approx_network_coverage, "aba_readings", READINGS, "max(readings)"),
    ],
)
def test_loader_ingests_each_file_exactly_once(
    spark, tmp_path, load, table, rows, total
):
    def load_and_count(path: str) -> int:
        return load(spark, path, str(tmp_path / "output")).selectExpr(total).first()[0]

    input_dir = write_tables(tmp_path / "in box", without=table)
    table_dir = tmp_path / "in box" / f"{table}.parquet"
    write_table(table_dir / "first.parquet", table, rows[:-1])
    assert load_and_count(input_dir) == load_and_count(f"{input_dir}/") == 1
    write_table(table_dir / "second.parquet", table, rows[-1:])
    assert load_and_count(f"file://{input_dir}/../in box") == 2
    write_table(table_dir / "first.parquet", table, rows)
    with pytest.raises(ValueError, match="first.parquet has changed"):
        load_and_count(input_dir)


def test_malformed_weather_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic data: one line per error type, plus a file whose header is missing the value column.
    lines = [
        "Wert,Datum",
        f"1.5,{MONDAY}",
        "1.5",
        "1.5,2014-02-30 08:00:00",
        f"wet,{MONDAY}",
    ]
    rows = [
        *((n, "a", n, "rainfall", line) for n, line in enumerate(lines, 1)),
        (6, "b", 1, "rainfall", "Datum"),
    ]
    weather_lines_load(
        spark, write_tables(tmp_path, weather_lines=rows), f"{tmp_path}/output"
    )
    quarantined_df = get_parsed_weather_table(spark, f"{tmp_path}/output").quarantined()
    assert collect_sorted_rows(
        quarantined_df.select("file_name", "line_no", "raw_line", "reason")
    ) == [
        ("a", 3, lines[2], "short_line"),
        ("a", 4, lines[3], "bad_time"),
        ("a", 5, lines[4], "bad_value"),
        ("b", 1, "Datum", "no_header"),
    ]


def test_weather_backfill_preserves_earlier_revisions(spark, tmp_path):
    def apply_revision(line_id: int, line: str) -> list[tuple]:
        weather_rows = [
            (line_id, line, 1, "rainfall", "Datum,Wert"),
            (line_id + 1, line, 2, "rainfall", line),
        ]
        input_dir = write_tables(
            tmp_path / str(line_id), pzs_readings=READINGS, weather_lines=weather_rows
        )
        segments_df = weather_revision_backfill(spark, input_dir, f"{tmp_path}/output")
        return collect_sorted_rows(segments_df.select("segment_start", "rainfall"))

    assert apply_revision(1, f"{MONDAY},0.4") == [(MONDAY, 0.4), (TUESDAY, None)]
    monday_mtimes = snapshot_mtimes(tmp_path, "**/day=2014-10-20/*")
    assert apply_revision(3, f"{TUESDAY},0.7") == [(MONDAY, 0.4), (TUESDAY, 0.7)]
    assert (
        monday_mtimes
        and snapshot_mtimes(tmp_path, "**/day=2014-10-20/*") == monday_mtimes
    )


def test_position_backfill_reruns_without_readings_and_preserves_unaffected_rows(
    spark, tmp_path
):
    def apply_revisions(name: str, pzs_rows: list, *revisions: tuple) -> list[tuple]:
        extra_tables = {
            "position_revisions": [
                (*revision, 0.0, None, MONDAY) for revision in revisions
            ]
        }
        input_dir = write_tables(
            tmp_path / name,
            pzs_readings=pzs_rows,
            sensor_positions=[(1, 1.0, 1.0)] * 2,
            **extra_tables,
        )
        features_df = position_revision_backfill(
            spark, input_dir, f"{tmp_path}/output", cuts=()
        )
        return collect_sorted_rows(
            features_df.select("sensor_id", "registration", "latitude")
        )

    pzs_rows = [make_reading(1, MONDAY, 3), make_reading(2, TUESDAY, 4)]
    assert apply_revisions("first", pzs_rows, (5, 1, 50.0), (6, 1, 91.0)) == [
        (1, 3, 50.0)
    ]
    monday_mtimes = snapshot_mtimes(tmp_path, "**/day=2014-10-20/*")
    later_revisions = [(4, 1, 40.0), (7, 2, 70.0)]
    assert apply_revisions("later", [], *later_revisions) == [
        (1, 3, 50.0),
        (2, 4, 70.0),
    ]
    assert snapshot_mtimes(tmp_path, "**/day=2014-10-20/*") == monday_mtimes
    mtimes_before = snapshot_mtimes(tmp_path / "output")
    apply_revisions("again", [], *later_revisions)
    assert snapshot_mtimes(tmp_path / "output") == mtimes_before


def test_rollup_merges_late_readings_and_is_idempotent(spark, tmp_path):
    store = RetainedReadings(spark, str(tmp_path))
    cutoff = date(2014, 10, 21)
    for rows in (
        [(1, MONDAY, 1, 40.0), (1, "2014-10-21", 2, -1.0), (1, None)],
        [(1, "2014-10-20 08:14", 4, 70.0)] * 2,
    ):
        store.add(with_sensor_type(readings(spark, rows), "PZS"))
        store.roll_up(cutoff)
    mtimes_before = snapshot_mtimes(tmp_path)
    store.roll_up(cutoff)
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(store.rows()) == [
        ("PZS", 1, None, False, 1, None, 0, None),
        ("PZS", 1, MONDAY, True, 3, 9, 3, 60.0),
        ("PZS", 1, "2014-10-21 00:00:00", False, 1, 2, 0, -1.0),
    ]
