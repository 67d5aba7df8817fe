"""Tests for how the feature job sorts network-wide output."""

import re
from pathlib import Path

from pyspark.sql import DataFrameWriter

from roadloom.plans.feature_job import run_feature_job
from roadloom.session import setting
from tests.building import timestamp_at
from tests.comparing import read_folder_lines
from tests.watching import get_physical_plan


def test_sorts_rows_without_shuffling_position_and_weather_columns(
    spark, csv_run, monkeypatch
):
    plans, original_write = [], DataFrameWriter.text

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write)
    reading_lines = (
        f"{sensor},{timestamp_at(15 * n)},1,,,,50"
        for sensor in (30, 4, 200)
        for n in reversed(range(9))
    )
    position_lines = (
        f"{sensor},{latitude},13.4"
        for sensor in (30, 4, 200)
        for latitude in (52.6, 52.5)
    )
    Path(csv_run["readings_path"]).write_text("\n".join(reading_lines))
    Path(csv_run["positions_path"]).write_text("\n".join(position_lines))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        run_feature_job(spark, **csv_run | {"sensor_id": None}, preview_rows=0)

    (plan,) = plans
    operators = re.findall(r"\w+Join|Exchange \w+partitioning", plan)
    assert operators == [
        *["BroadcastHashJoin"] * 2,
        "Exchange rangepartitioning",
        "Exchange hashpartitioning",
    ]
    output_dir = Path(csv_run["target"], "network_PZS")
    assert len(list(output_dir.glob("part-*"))) > 1
    assert read_folder_lines(output_dir) == [
        f"{sensor},{timestamp_at(15 * n)}.0,1,50.0,null,null,{latitude},13.4,7"
        for n in range(9)
        for sensor in (4, 30, 200)
        for latitude in (52.5, 52.6)
    ]
