"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc_key",
    "text_key",
    "spans",
    "cut",
    "shard",
    "lane",
    "code",
    "seed",
    "lot",
    "rate",
    "best",
    "a.b",
)


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal column names.

    Each extra column holds its own name as its value.
    """
    return spark.createDataFrame(rows, schema).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_extra_columns(rows: list) -> bool:
    """Return whether the extra columns added by ``create_documents_df`` are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
