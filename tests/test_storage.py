"""Tests for stored tables, text folders and scratch space, with a focus on recovery from interrupted jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from roadloom.session import setting
from roadloom.sources.files import Folder
from roadloom.sources.keyed_table import HourSet, KeyedTable
from roadloom.sources.scratch import materialize, scratch_scope
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.text_folders import TextFolders
from tests.building import make_df
from tests.comparing import read_folder_lines, collect_sorted_rows, snapshot_mtimes

SCHEMA = "part string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
    stored_table.append(make_df(spark, SCHEMA, [("a", 1), ("b/ =%", 2), (None, 3)]))
    return stored_table


def add_up(stored, new):
    return stored.unionByName(new).groupBy("part").agg(F.sum("amount").alias("amount"))


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path), SCHEMA, ["part"]).read()
    assert df.dtypes == [("part", "string"), ("amount", "bigint")]
    assert df.count() == 0


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read({("a",)}).inputFiles()
    table.merge(make_df(spark, SCHEMA, [("b/ =%", 10), (None, 20), ("c", 30)]), add_up)
    assert collect_sorted_rows(table.read()) == [
        (None, 23),
        ("a", 1),
        ("b/ =%", 12),
        ("c", 30),
    ]
    assert table.read({("a",)}).inputFiles() == unaffected_files


def test_batch_is_applied_exactly_once_across_restarts(spark, table, tmp_path):
    for batch_id in (0, 0, 1, 0):
        reopened_table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
        reopened_table.merge(
            make_df(spark, SCHEMA, [("a", 10)]), add_up, Delivery("feed", batch_id)
        )
    assert collect_sorted_rows(table.read({("a",)})) == [("a", 21)]


def test_open_table_sees_commits_from_other_writers(spark, table, tmp_path):
    for amount in (4, 5):
        StoredTable(spark, str(tmp_path), SCHEMA, ["part"]).append(
            make_df(spark, SCHEMA, [("a", amount)])
        )
    assert collect_sorted_rows(table.read({("a",)})) == [("a", 1), ("a", 4), ("a", 5)]


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = (
        make_df(spark, SCHEMA, [("a", 1)])
        .repartition(2)
        .withColumn("amount", raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df, Delivery("feed"))
    assert collect_sorted_rows(table.read()) == rows_before
    assert not table.includes(Delivery("feed"))


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read({("a",)})
    table.replace(make_df(spark, SCHEMA, [("a", 5)]), partitions={(None,)})
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b/ =%", 2)]
    assert len(table.obsolete_folders()) == 2


def test_compaction_preserves_rows_and_reduces_file_count(spark, table):
    table.append(make_df(spark, SCHEMA, [("a", 4)]))
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert collect_sorted_rows(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 3


def test_partition_is_fully_compacted_when_delta_rows_reach_base_row_count(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["part"])
    table.append(make_df(spark, SCHEMA, [("a", 0)] * 13 + [(None, 0)] * 12))
    base_files = set(table.read({("a",)}).inputFiles())
    delta_df = make_df(spark, SCHEMA, [("a", 1), (None, 1)])
    for _ in range(12):
        table.append(delta_df)
    assert len(table.read({(None,)}).inputFiles()) == 1
    files = set(table.read({("a",)}).inputFiles())
    assert base_files < files and len(files) == 2
    assert (
        collect_sorted_rows(table.read())
        == [(None, 0)] * 12 + [(None, 1)] * 12 + [("a", 0)] * 13 + [("a", 1)] * 12
    )


def test_committed_text_folders_are_preserved_and_uncommitted_ones_overwritten(
    spark, tmp_path
):
    folders = TextFolders(spark, str(tmp_path))
    rows = [("one", "b", 2), ("one", "a", 1), ("two", "c", 1)]
    lines_df = make_df(spark, "folder string, line string, position int", rows)
    folders.write(lines_df.filter("folder = 'one'"), ["position"])
    committed_mtimes = snapshot_mtimes(tmp_path / "one")
    (tmp_path / "two").mkdir()
    (tmp_path / "two/part-0").write_text("left by a run that stopped")
    assert collect_sorted_rows(folders.read()) == [("one", "a"), ("one", "b")]

    folders.write(
        folders.unfinished(lines_df),
        ["position"],
        even_if_empty=make_df(spark, "folder string", [("three",)]),
    )
    assert snapshot_mtimes(tmp_path / "one") == committed_mtimes
    assert [read_folder_lines(tmp_path / name) for name in ("one", "two", "three")] == [
        ["a", "b"],
        ["c"],
        [],
    ]
    assert (tmp_path / "three").is_dir()
    assert collect_sorted_rows(folders.finished()) == [("one",), ("three",), ("two",)]
    assert collect_sorted_rows(folders.read()) == [
        ("one", "a"),
        ("one", "b"),
        ("two", "c"),
    ]


@pytest.mark.parametrize(
    "obstacle",
    ["c", "c/part-complete.txt/file"],
    ids=["while writing", "while renaming"],
)
def test_retry_skips_text_folders_committed_before_failure(spark, tmp_path, obstacle):
    root = tmp_path / "export"
    folders = TextFolders(spark, str(root))
    lines_df = make_df(spark, "folder string, line string", zip("abcd", "1234"))
    (root / obstacle).parent.mkdir(parents=True)
    (root / obstacle).touch()
    with setting(spark, "spark.sql.shuffle.partitions", 1), pytest.raises(
        PySparkException
    ):
        folders.write(lines_df, ["line"])
    assert collect_sorted_rows(folders.finished()) == [("a",), ("b",)]
    committed_mtimes = snapshot_mtimes(root, "[ab]/*")

    (root / "c").rename(tmp_path / "repaired")
    assert folders.write(folders.unfinished(lines_df), ["line"]) == 2
    assert snapshot_mtimes(root, "[ab]/*") == committed_mtimes
    assert collect_sorted_rows(folders.read()) == collect_sorted_rows(lines_df)


def test_upsert_keeps_latest_rows_per_key_and_lookup_pushes_down_hour_filter(
    spark, tmp_path
):
    schema = "id bigint, ts timestamp_ntz, amount bigint"
    timestamps = ["2014-10-20 08:00:00", "2014-10-20 11:00:00"]
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id", "ts"])
    keyed_table.upsert(
        make_df(
            spark,
            schema,
            [
                (1, timestamps[0], 1),
                (1, timestamps[0], 2),
                (2, timestamps[0], 3),
                (1, timestamps[1], 4),
            ],
        )
    )
    keyed_table.upsert(
        make_df(spark, schema, [(1, timestamps[0], 5)]),
        removed=make_df(spark, schema, [(2, timestamps[0])]),
    )
    assert collect_sorted_rows(keyed_table.read()) == [
        (1, timestamps[0], 5),
        (1, timestamps[1], 4),
    ]
    result_df = keyed_table.read_hours(
        HourSet(make_df(spark, schema, [(9, "2014-10-20 08:59")]), "ts")
    )
    assert collect_sorted_rows(result_df) == [(1, timestamps[0], 5)]
    assert (
        "GreaterThanOrEqual(ts,"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_text_folder_committed_by_another_job_is_preserved(spark, tmp_path):
    make_df(spark, "line string", [("theirs",)]).write.text(str(tmp_path / "one"))
    folders = TextFolders(spark, str(tmp_path))
    folders.write(
        make_df(spark, "folder string, line string", [("one", "ours")]), ["line"]
    )
    assert collect_sorted_rows(folders.read()) == [("one", "theirs")]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(1))
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(1)).inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert outer_scope_df.count() == 1


def test_overlapping_config_overrides_restore_original_value(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    first_override = setting(spark, config_key, 11)
    second_override = setting(spark, config_key, 12)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "12"
    assert spark.conf.get(config_key) == original_value
