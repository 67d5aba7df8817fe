"""Base class for streaming jobs.

Readings can arrive days late and sensor clocks can be off by decades, so no watermark is safe: a single reading dated
2038 would make Spark drop all subsequent readings. Without a watermark, Spark's state store would retain every segment
indefinitely. Jobs therefore keep their state in stored tables, and each micro-batch writes only the rows it changes.
The batch id is committed together with the rows, so replaying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadloom.sources.scratch import scratch_scope
from roadloom.sources.stored_table import Delivery
from roadloom.streaming.inbox import Inbox


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under ``root``. Restarting with the same root resumes the job."""

    output_mode = "append"

    def __init__(self, root: str):
        self._root = root

    def start(self, inbox: Inbox, **trigger: str | bool) -> StreamingQuery:
        """Start the job, passing ``trigger`` to Spark, e.g. ``processingTime="15 minutes"`` or ``availableNow=True``."""
        writer = (
            self.stream(inbox)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._root}/progress")
            .foreachBatch(self._take)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    @abstractmethod
    def stream(self, inbox: Inbox) -> DataFrame:
        """Build the input stream. Only filters and projections applied here are pushed down to the file scan."""

    @abstractmethod
    def add_batch(self, batch: DataFrame, delivery: Delivery) -> None:
        """Apply one micro-batch of the ``stream`` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Safe to call at any time, including while the job is running."""

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.add_batch(batch, Delivery("stream", batch_id))
