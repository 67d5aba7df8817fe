"""Tests that the code paths for non-broadcastable tables and skewed keys return the same rows as the default paths."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from roadloom.operators.instants import get_latest_versions
from roadloom.operators.percentiles import (
    build_histogram,
    compute_medians,
    compute_percentiles,
)
from roadloom.operators.skew import Lookup, split_skewed_groups
from roadloom.quality.deliveries import DUPLICATE_READINGS_SQL, find_duplicates
from roadloom.quality.outliers import SPEED_OUTLIERS_SQL, find_speed_outliers
from roadloom.quality.stuck import STUCK_SENSOR_RUNS_SQL, find_stuck_runs
from roadloom.sources.tables import Tables
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("group_rows", [40, 1000], ids=["crowded", "even"])
def test_non_broadcast_lookup_join_matches_plain_join(spark, how, group_rows):
    join_key = (
        when(col("id") % 3 == 0, 0)
        .when(col("id") % 7 != 0, col("id") % 20)
        .alias("key")
    )
    df = spark.range(0, 600, numPartitions=6).select(
        join_key, (col("id") % 2).alias("value")
    )
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")],
    )
    joined_df = Lookup(lookup_df, "key", broadcast_rows=0, group_rows=group_rows).join(
        df, how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_null_is_detected_as_skewed_key(spark):
    regular_df, skewed_df = split_skewed_groups(
        make_df(spark, "key bigint", [(None,)] * 3 + [(1,)]), ["key"], group_rows=2
    )
    assert (collect_sorted_rows(regular_df), collect_sorted_rows(skewed_df)) == (
        [(1,)],
        [(None,)] * 3,
    )


def test_latest_versions_with_skewed_days(spark, odd_dir):
    readings_df = Tables(spark, odd_dir).pzs
    assert_same_rows(
        get_latest_versions(readings_df, group_rows=20),
        get_latest_versions(readings_df),
    )


def test_duplicates_with_skewed_days(spark, odd_dir):
    duplicates_df = find_duplicates(Tables(spark, odd_dir).readings, group_rows=20)
    assert_same_rows(duplicates_df, run_sql(DUPLICATE_READINGS_SQL, odd_dir))


def test_outliers_with_skewed_hours(spark, odd_dir):
    outliers_df = find_speed_outliers(Tables(spark, odd_dir).pzs, group_rows=12)
    assert_same_rows(outliers_df, run_sql(SPEED_OUTLIERS_SQL, odd_dir))


def test_stuck_runs_with_skewed_days(spark, small_dir):
    stuck_runs_df = find_stuck_runs(Tables(spark, small_dir).readings, group_rows=30)
    assert_same_rows(stuck_runs_df, run_sql(STUCK_SENSOR_RUNS_SQL, small_dir))


def test_percentiles_and_medians_are_exact(spark):
    rng = Random(2)
    samples = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "equal": [7.5] * 50,
        "close": [1 + rng.random() / 1e4 for _ in range(500)],
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-3, 12) for _ in range(501)
        ],
    }
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, values in samples.items() for x in values],
    )
    histogram_df = build_histogram(df, ["name"], "x")
    percentiles = {"p1": 1, "p50": 50, "p85": 85, "p100": 100}
    assert collect_sorted_rows(
        compute_percentiles(histogram_df, ["name"], percentiles)
    ) == [
        (
            name,
            len(values),
            *np.percentile(values, list(percentiles.values()), method="inverted_cdf"),
        )
        for name, values in sorted(samples.items())
    ]
    assert collect_sorted_rows(compute_medians(histogram_df, ["name"], "median")) == [
        (name, len(values), np.median(values))
        for name, values in sorted(samples.items())
    ]
