"""On a large corpus, lookup tables are too big to broadcast. The fallback joins must return the same rows."""

from collections import Counter

from corpus_pipeline import run
from roadloom.llm.decontamination import benchmark_contamination
from roadloom.llm.simhash import simhash_groups
from roadloom.llm.warc import warc_round_trip
from roadloom.operators import skew
from roadloom.session import setting, run_concurrently

JOBS = [run, simhash_groups, warc_round_trip, benchmark_contamination]


def test_shuffle_and_salted_joins_match_broadcast_joins(spark, small_dir, monkeypatch):
    def run_jobs() -> list[Counter]:
        return run_concurrently(
            spark, lambda job: Counter(job(spark, small_dir).collect()), JOBS
        )

    expected = run_jobs()
    monkeypatch.setattr(
        skew.Lookup.__init__, "__kwdefaults__", {"broadcast_rows": 0, "group_rows": 2}
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert run_jobs() == expected
    assert all(expected)
