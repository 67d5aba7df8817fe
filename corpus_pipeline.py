"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result is materialized in
the shared scratch directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from roadloom.llm.corpus import pack_rows, read_table, get_training_split, unpack_rows
from roadloom.llm.decontamination import drop_contaminated
from roadloom.llm.language_id import fit_language_model
from roadloom.llm.mixing import mix_sources
from roadloom.llm.phrase_automata import remove_repeated_phrases
from roadloom.llm.simhash import drop_near_duplicates
from roadloom.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    The filter ignores a document's own label, null or not. If no language can be learned, all rows are kept.
    """
    return fit_language_model(get_training_split(docs)).keep_recognised(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact copies, near duplicates and repeated rows, keeping the lowest id per group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 20-word sequences and drop documents that become empty.

    ``n_chars`` is recomputed for shortened documents. All others are unchanged, including null and empty texts.
    """
    deduped_df = remove_repeated_phrases(
        pack_rows(docs, col("doc_id"), col("text"), without="text")
    )
    is_unchanged = col("n_removed") == 0
    retained_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unpack_rows(retained_df, text="text", n_chars=n_chars)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) in proportion to the square root of its size and shuffle the result."""
    return mix_sources(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_substrings),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty mixture."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
