"""Tests that jobs with persisted output are idempotent, resume after a failure and rewrite only affected data."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from roadloom.features.table import segment_features
from roadloom.operators.enrichment import Enrichment
from roadloom.plans.archive import ReadingsArchive
from roadloom.plans.backfill import PublishedSegments
from roadloom.plans.libsvm import write_libsvm
from roadloom.plans.refresh import FeatureStore, incremental_feature_refresh
from roadloom.plans.requests import RequestedRuns
from roadloom.plans.sensor_folders import export_sensor_folders
from roadloom.plans.upsert import CurrentReadings
from roadloom.quality.validation import reading_validation, validated_readings_table
from roadloom.sources.files import Folder
from roadloom.sources.stored_table import Delivery
from roadloom.sources.tables import SCHEMAS, Tables, with_sensor_type
from roadloom.sources.text_folders import TextFolders
from tests.building import make_df, positions, readings, weather
from tests.comparing import (
    assert_same_rows,
    read_folder_lines,
    collect_sorted_rows,
    snapshot_mtimes,
)

MONDAY = "2014-10-20 08:00:00"
TUESDAY = "2014-10-21 08:00:00"


def list_partition_files(table, *partition):
    return table.read({partition}).inputFiles()


def list_committed_dirs(spark, root) -> set[str]:
    names = {
        name
        for (name,) in collect_sorted_rows(TextFolders(spark, str(root)).finished())
    }
    assert names == {folder.name for folder in root.glob("[!_]*")}
    return names


def create_reading_lines_df(spark, *lines):
    rows = [
        (line_id, "file", line_id, "PZS", text, arrival_time)
        for line_id, arrival_time, text in lines
    ]
    return make_df(spark, SCHEMAS["reading_lines"], rows)


def test_rearchiving_a_day_overwrites_only_its_partition(spark, tmp_path):
    archive = ReadingsArchive(spark, str(tmp_path))
    archive.store(
        with_sensor_type(
            readings(spark, [(1, MONDAY, 1), (1, TUESDAY, 2), (None, None, None)]),
            "PZS",
        )
    )
    monday_files = list_partition_files(archive.table, "PZS", "2014-10-20")
    archive.store(
        with_sensor_type(readings(spark, [(1, TUESDAY, 5), (2, TUESDAY, 6)]), "PZS")
    )
    assert collect_sorted_rows(archive.manifest()) == [
        ("PZS", None, 1, 0, None, None, None),
        ("PZS", "2014-10-20", 1, 1, 1, MONDAY, MONDAY),
        ("PZS", "2014-10-21", 2, 2, 11, TUESDAY, TUESDAY),
    ]
    assert list_partition_files(archive.table, "PZS", "2014-10-20") == monday_files


def test_late_batch_is_merged_into_published_segment_exactly_once(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    enrichment = Enrichment.of(positions(spark, [(1,)]), weather(spark))
    store.add(
        readings(spark, [(1, MONDAY, 1, 40.0), (1, TUESDAY, 2, 50.0)]),
        enrichment,
        Delivery("first"),
    )
    monday_files = list_partition_files(store.table.versions, "2014-10-20")
    for _ in range(2):
        store.add(
            readings(spark, [(1, TUESDAY, 3, 80.0), (1, TUESDAY, 0, 80.0)]),
            enrichment,
            Delivery("late"),
        )
    assert collect_sorted_rows(
        store.features().select("timestamp", "registration", "velocity", "completeness")
    ) == [
        (MONDAY, 1, 40.0, 7),
        (TUESDAY, 5, 70.0, 20),
    ]
    assert list_partition_files(store.table.versions, "2014-10-20") == monday_files


def test_incremental_refresh_matches_full_recompute(spark, odd_dir):
    refreshed_df = incremental_feature_refresh(
        spark, odd_dir, cuts=[date(2000, 1, 1), date(2014, 10, 22)]
    )
    assert_same_rows(refreshed_df, segment_features(spark, odd_dir))


def test_feature_store_rejects_write_with_different_segment_length(spark, tmp_path):
    readings_df = readings(spark, [(1, MONDAY, 1, 40.0)])
    enrichment = Enrichment.of(positions(spark, [(1,)]), weather(spark))
    FeatureStore(spark, str(tmp_path), minutes=5).add(
        readings_df, enrichment, Delivery("first")
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    reopened_store = FeatureStore(spark, str(tmp_path), minutes=15)
    with pytest.raises(ValueError, match="was written with"):
        reopened_store.add(readings_df, enrichment, Delivery("second"))
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(reopened_store.features().select("completeness")) == [
        (20,)
    ]


def test_upsert_is_idempotent_and_handles_out_of_order_batches(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    current.load(
        readings(spark, [(1, MONDAY, 1, 10.0, MONDAY), (2, MONDAY, 2, 20.0, MONDAY)])
    )
    # Synthetic data: the last line of the newer batch is truncated.
    newer_lines_df = create_reading_lines_df(
        spark,
        (1, "2014-11-02", f"1,{MONDAY},,,,,"),
        (2, "2014-11-02", f"3,{TUESDAY},3,,,,30"),
        (3, "2014-11-02", "3,"),
    )
    for lines_df in (
        newer_lines_df,
        create_reading_lines_df(spark, (4, "2014-11-01", f"1,{MONDAY},9,,,,90")),
        newer_lines_df,
    ):
        current.merge_lines(lines_df)
        assert collect_sorted_rows(current.readings()) == [
            (1, MONDAY, None, None, "updated"),
            (2, MONDAY, 2, 20.0, "stored"),
            (3, TUESDAY, 3, 30.0, "inserted"),
        ]
    assert collect_sorted_rows(current.quarantine.read()) == [
        (3, "file", 3, "3,", "short_line")
    ]


def test_interrupted_merge_preserves_existing_rows(spark, tmp_path, monkeypatch):
    current = CurrentReadings(spark, str(tmp_path))
    original_publish_text = Folder.publish_text
    current.load(readings(spark, [(1, MONDAY, 1, 10.0, MONDAY)]))
    lines_df = create_reading_lines_df(spark, (1, "2014-11-02", f"1,{MONDAY},5,,,,50"))

    def fail_on_readings_commit(folder, name, text):
        if folder.path().endswith("readings"):
            raise ConnectionError
        original_publish_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "publish_text", fail_on_readings_commit)
        current.merge_lines(lines_df)
    assert collect_sorted_rows(current.readings()) == [(1, MONDAY, 1, 10.0, "stored")]
    current.merge_lines(lines_df)
    assert collect_sorted_rows(current.readings()) == [(1, MONDAY, 5, 50.0, "updated")]


def test_weather_backfill_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    published = PublishedSegments(spark, str(tmp_path))
    published.publish(
        readings(spark, [(1, MONDAY), (1, TUESDAY)]),
        weather(spark, [(MONDAY, 5.0), (TUESDAY, 6.0)]),
    )
    monday_files = list_partition_files(published.table, "2014-10-20")
    revision_lines = [
        (1, "f", 1, "rainfall", "Datum,Wert"),
        (2, "f", 2, "rainfall", "2014-10-21 08:30:00,0.4"),
    ]
    published.revise(make_df(spark, SCHEMAS["weather_lines"], revision_lines))
    assert collect_sorted_rows(published.segments()) == [
        (1, MONDAY, 1, 5.0, None, False),
        (1, TUESDAY, 1, 6.0, 0.4, True),
    ]
    assert list_partition_files(published.table, "2014-10-20") == monday_files

    mtimes_after_revision = snapshot_mtimes(tmp_path)
    published.revise(make_df(spark, SCHEMAS["weather_lines"], revision_lines))
    assert snapshot_mtimes(tmp_path) == mtimes_after_revision


def test_resumed_export_skips_committed_folders(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    export_args = tables.pzs, tables.positions, tables.weather, "PZS", str(tmp_path)
    export_sensor_folders(*export_args, stop_after=2)
    first_run_mtimes = snapshot_mtimes(tmp_path, "sensor_*/*")
    assert {path.parent.name for path in first_run_mtimes} == {
        "sensor_PZS_-7",
        "sensor_PZS_182",
    }

    export_sensor_folders(*export_args)
    assert first_run_mtimes.items() <= snapshot_mtimes(tmp_path, "sensor_*/*").items()
    assert len(list_committed_dirs(spark, tmp_path)) == 6
    timestamps = [
        line.split(",")[1] for line in read_folder_lines(tmp_path / "sensor_PZS_183")
    ]
    assert timestamps == sorted(timestamps)


def test_resumed_run_processes_only_pending_requests(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    runs = RequestedRuns(spark, str(tmp_path))
    requests_df = tables.load("run_requests")
    inputs = (tables.readings, tables.positions, tables.weather)
    runs.run(requests_df.filter("request_id IN (0, 5)"), *inputs)
    first_run_mtimes = snapshot_mtimes(tmp_path, "request_*/*")

    runs.run(requests_df, *inputs)
    assert first_run_mtimes.items() <= snapshot_mtimes(tmp_path, "request_*/*").items()
    assert list_committed_dirs(spark, tmp_path) == {
        f"request_{n}" for n in range(-1, 5)
    }
    assert (
        read_folder_lines(tmp_path / "request_-1")
        == read_folder_lines(tmp_path / "request_0")
        != []
    )
    assert collect_sorted_rows(runs.rejected.read().groupBy("verdict").count()) == [
        ("bad_interval", 2),
        ("bad_sensor", 2),
        ("bad_target", 2),
        ("bad_type", 2),
    ]


def test_validation_stores_each_row_unchanged_exactly_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        reading_validation(spark, odd_dir, str(tmp_path))
    table = validated_readings_table(spark, str(tmp_path))
    stored_df = (
        table.accepted()
        .unionByName(table.quarantined().drop("reason"))
        .filter(col("sensor_type") == "PZS")
    )
    source_df = Tables(spark, odd_dir).load("pzs_readings")
    assert collect_sorted_rows(
        stored_df.select(source_df.columns)
    ) == collect_sorted_rows(source_df)


def test_write_libsvm_rejects_invalid_jam_limit_and_existing_path(
    spark, odd_dir, tmp_path
):
    features_df = segment_features(spark, odd_dir)
    with pytest.raises(ValueError):
        write_libsvm(features_df, f"{tmp_path}/jams", jam_limit=0)
    assert write_libsvm(features_df, f"{tmp_path}/jams") == f"{tmp_path}/jams.libsvm"
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_libsvm(features_df, f"{tmp_path}/jams.libsvm")
    assert snapshot_mtimes(tmp_path) == mtimes_before
