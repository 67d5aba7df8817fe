"""Helpers for capturing a job's writes and inspecting their physical plans."""

import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


class CapturedWrite(NamedTuple):
    columns: list[str]
    plan: str


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each shuffle in a plan, from the last shuffle to the first."""
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"Exchange (?:hash|range)partitioning(.*)", plan)
    ]


def capture_writes(monkeypatch: pytest.MonkeyPatch) -> list[CapturedWrite]:
    """Patch ``DataFrameWriter.parquet`` and return a list that records each subsequent Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        writes.append(CapturedWrite(writer._df.columns, get_physical_plan(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return writes
