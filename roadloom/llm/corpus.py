"""Corpus table helpers and the row-handling conventions shared by all operators.

* Null text is treated as empty, and invalid UTF-8 bytes become the Unicode replacement character.
* A document is keyed by its id and text. Rows that match on both are the same document and each get a result; rows
  that share only the id are different documents. Documents with a null id sort last.
* Extra columns pass through unchanged, regardless of name, unless a result column of the same name overwrites them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from roadloom.functions.columns import ColumnOrName, as_column

DOCUMENT_KEY = ["doc_key", "text_key"]
DOCUMENT_KEY_SCHEMA = "doc_key long, text_key long"

_MAX_DOC_ID = 2**63 - 1
_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which are non-null and define a total order over documents."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [
        doc_key.alias("doc_key"),
        xxhash64(col("text").cast("string")).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitized ``text`` of each row."""
    return docs.select(*document_key_columns(), sanitize_text().alias("text"))


def pack_rows(df: DataFrame, *columns: Column, without: str | None = None) -> DataFrame:
    """Select ``columns`` and nest the full input row in a ``row`` struct to avoid column name collisions.

    The field named by ``without`` is blanked but keeps its position. Use it for a large column that will be replaced.
    """
    row = struct("*")
    return df.select(
        *columns, (row.withField(without, lit("")) if without else row).alias("row")
    )


def unpack_rows(packed: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Restore the rows nested by ``pack_rows``, adding ``results`` and overwriting columns of the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, as_column(value))
    return packed.select(row.alias("row")).select("row.*")


def is_held_out() -> Column:
    """Return true for the 20% of documents held out for evaluation: those whose id has a CRC-32 divisible by 5."""
    return _fold_id().eqNullSafe(0)


def get_training_split(df: DataFrame) -> DataFrame:
    """Return the training rows: those that have a non-null ``doc_id`` and are not held out."""
    return df.filter(_fold_id() != 0)


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS
