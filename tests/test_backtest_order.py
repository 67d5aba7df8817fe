"""Tests for which backtest fits may run concurrently and share executor memory."""

from datetime import datetime, timedelta

from roadloom.models import selection
from roadloom.models.situations import ALL_FEATURES
from tests.building import make_df


def test_tree_models_fit_sequentially_on_large_data_and_all_trials_are_scored(
    spark, monkeypatch
):
    days = [datetime(2014, 10, 20) + timedelta(days=day) for day in range(3)]
    schema = ", ".join(
        f"{name} double" for name in ("velocity", "target_velocity", *ALL_FEATURES)
    )
    rows = [
        (day, 50.0, 50.0 + n, *[float(n)] * len(ALL_FEATURES))
        for day in days
        for n in range(5)
    ]
    active_fits = []
    concurrency_levels = []
    original_train = selection.train_speed_model

    def spy_train(*args):
        active_fits.append(None)
        concurrency_levels.append(len(active_fits))
        model = original_train(*args)
        active_fits.pop()
        return model

    monkeypatch.setattr(selection, "train_speed_model", spy_train)
    monkeypatch.setattr(selection, "_CACHED_ROWS", len(rows))
    tree_candidates = [
        candidate for candidate in selection.CANDIDATES if candidate.model != "ridge"
    ]
    scores_df = selection.backtest(
        make_df(spark, f"target_start timestamp_ntz, {schema}", rows),
        tree_candidates,
        days[1:],
    )
    assert concurrency_levels == [1, 1, 1, 1]
    assert [row.forecasts for row in scores_df.collect()] == [5, 5, 5, 5]
