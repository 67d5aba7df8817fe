import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col, spark_partition_id

from roadloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
)

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 9_000, "books": 1_000, None: 250, "spam": 500}


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [
            (n, "text", source)
            for n, source in enumerate(Counter(SOURCE_SIZES).elements())
        ],
        SCHEMA,
    )


def compute_reference_poisson_quantile(probability: float, mean: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
        if cdf > probability:
            return k


def test_poisson_quantile_matches_reference_across_means(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999)
        for mean in (0.0, 1e-6, 0.4, 1.0, 7.5, 2_000.0)
    ]
    quantiles_df = spark.createDataFrame(cases, "p double, mean double").select(
        poisson_quantile(col("p"), col("mean"))
    )
    assert [row[0] for row in quantiles_df.collect()] == [
        compute_reference_poisson_quantile(*case) for case in cases
    ]


def test_mixture_matches_weights_and_is_shuffled(corpus):
    weights = {"web": 5, "books": 3, None: 2, "absent": 10}
    mixture_df = mix_sources(corpus, weights, epochs=2)
    rows = mixture_df.collect()

    assert len(rows) == pytest.approx(2 * sum(SOURCE_SIZES.values()), rel=0.03)
    for sample in (rows, rows[:5_000], rows[-5_000:]):
        shares = {
            source: n / len(sample)
            for source, n in Counter(row.source for row in sample).items()
        }
        assert shares == pytest.approx({"web": 0.5, "books": 0.3, None: 0.2}, abs=0.025)
    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (n, copy) for n in copy_counts for copy in range(copy_counts[n])
    }
    assert sum(n not in copy_counts for n in range(9_000)) / 9_000 == pytest.approx(
        math.exp(-10_750 / 9_000), abs=0.02
    )
    assert preserves_extra_columns(rows)
    assert not any(
        keyword in mixture_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_mixture_depends_on_seed_but_not_partitioning(corpus):
    def collect_mixed_ids(docs_df, seed):
        return [
            row.doc_id
            for row in mix_sources(docs_df, seed=seed).select("doc_id").collect()
        ]

    assert (
        collect_mixed_ids(corpus, 1)
        == collect_mixed_ids(corpus.repartition(7), 1)
        != collect_mixed_ids(corpus, 2)
    )


def test_large_mixture_is_evenly_partitioned_and_globally_sorted(corpus):
    mixture_df = mix_sources(corpus, epochs=2, part_characters=9_000)
    shuffle_keys, partition_ids = zip(
        *mixture_df.select("shuffle_key", spark_partition_id()).collect()
    )
    assert list(shuffle_keys) == sorted(shuffle_keys)
    assert Counter(partition_ids) == pytest.approx(
        dict.fromkeys(range(10), len(shuffle_keys) / 10), rel=0.1
    )


def test_default_shares_are_proportional_to_sqrt_of_source_size(corpus):
    sqrt_sizes = {source: math.sqrt(size) for source, size in SOURCE_SIZES.items()}
    shares = {row.source: row.share for row in compute_sampling_rates(corpus).collect()}
    assert shares == pytest.approx(
        {
            source: weight / sum(sqrt_sizes.values())
            for source, weight in sqrt_sizes.items()
        }
    )


def test_mixture_includes_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "twice", "a"),
        (2, "twice", "a"),
        (3, generate_text("long", 50_000), "a"),
    ]
    mixture_df = mix_sources(
        create_documents_df(spark, rows, SCHEMA), temperature=1, epochs=20
    )
    copy_counts = Counter(row.doc_id for row in mixture_df.collect())
    assert copy_counts.keys() == {None, 1, 2, 3} and copy_counts[2] % 2 == 0
    assert mix_sources(create_documents_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"web": -1}}, {"weights": {"absent": 1}}, {"temperature": 0}],
)
def test_rejects_invalid_weights_and_temperature(corpus, settings):
    with pytest.raises(ValueError):
        mix_sources(corpus, **settings)
