"""Text output folders under one root, each committed independently by the task that writes it.

Spark's own writer commits all folders at the end of the job, sequentially on the driver. There is no job-level commit
here, so a failure loses only the folders that were still being written.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index

from roadloom.session import setting, get_shuffle_partitions
from roadloom.sources.files import Folder
from roadloom.sources.folder_tasks import check_folders, list_folders, write_folders
from roadloom.sources.scratch import materialize


class TextFolders:
    """The folders under ``root``. A folder is finished and immutable once its file is renamed into place."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def finished(self) -> DataFrame:
        """Return a snapshot with the name of each finished ``folder``."""
        single_row = self._spark.range(1, numPartitions=1)
        uri = self._root.uri()
        folders = single_row.mapInArrow(partial(list_folders, uri), "folder string")
        repartitioned = folders.repartition(
            get_shuffle_partitions(self._spark), "folder"
        )
        statuses = repartitioned.mapInArrow(
            partial(check_folders, uri), "folder string, is_finished boolean"
        )
        return materialize(statuses.filter("is_finished").select("folder"))

    def unfinished(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``folder`` is not finished yet."""
        return df.join(self.finished(), "folder", "left_anti")

    def write(
        self,
        lines: DataFrame,
        sort_by: Sequence[str],
        even_if_empty: DataFrame | None = None,
    ) -> int:
        """Write each ``line`` to its ``folder``, ordered by ``sort_by``, and return the number of folders written.

        Folders in ``even_if_empty`` are committed even if they have no lines. Finished folders are skipped, including
        those that another Spark job has marked as complete. In all other folders, existing non-hidden files are
        renamed to ``_unfinished-...``.
        """
        if even_if_empty is not None:
            lines = lines.unionByName(
                even_if_empty.select("folder"), allowMissingColumns=True
            )
        sorted_lines = lines.repartition(
            get_shuffle_partitions(self._spark), "folder"
        ).sortWithinPartitions("folder", *sort_by)
        output = sorted_lines.select(
            "folder", coalesce(concat("line", lit("\n")), lit("")).alias("text")
        )
        return output.mapInArrow(
            partial(write_folders, self._root.uri()), "folder string"
        ).count()

    def read(self) -> DataFrame:
        """Read all finished folders into ``folder`` and ``line`` columns."""
        finished = self.finished()
        # By default Spark launches one listing task per folder, and that overhead exceeds the cost of the listing.
        parallelism = self._spark.sparkContext.defaultParallelism
        with setting(
            self._spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            lines = self._spark.read.text(
                [self._root.path()] if self._root.exists() else [],
                recursiveFileLookup=True,
            )
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        folder_lines = lines.select(folder.alias("folder"), col("value").alias("line"))
        return folder_lines.join(finished, "folder", "left_semi")
