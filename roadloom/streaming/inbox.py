"""File source for the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from roadloom.sources.tables import SCHEMAS


class Inbox:
    """A landing directory for Parquet files, with one recursively scanned subdirectory per input table.

    ``max_files_per_batch`` limits the micro-batch size when a job has a large backlog.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ):
        self._spark = spark
        self._path = path
        self._limit = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

    def watch(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the incoming files for ``table``."""
        reader = self._spark.readStream.schema(SCHEMAS[table]).options(
            recursiveFileLookup=True, **self._limit
        )
        return reader.parquet(f"{self._path}/{table}")
