"""A table that writes accepted and quarantined rows in a single commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadloom.sources.stored_table import Delivery, StoredTable

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


class ValidatedTable:
    """Routes rows with a null ``reason`` to the accepted partition and all others to quarantine.

    Both partitions are written in one pass and committed atomically, so the input is read once and no failure or retry
    can leave a row in both or in neither. ``evidence`` lists diagnostic columns retained only for quarantined rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, evidence: Sequence[str] = ()
    ):
        schema = f"{schema}, reason string, destination string"
        self.table = StoredTable(spark, path, schema, ["destination"], rebalance=False)
        self._evidence = evidence

    def append(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append each row to its destination partition, unless the delivery has already been committed."""
        is_rejected = col("reason").isNotNull()
        df = df.withColumns(
            {name: when(is_rejected, col(name)) for name in self._evidence}
        )
        self.table.append(
            df.withColumn(
                "destination", when(is_rejected, QUARANTINE).otherwise(ACCEPTED)
            ),
            delivery,
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.table.read({(ACCEPTED,)}).drop(
            "destination", "reason", *self._evidence
        )

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation, with their ``reason``."""
        return self.table.read({(QUARANTINE,)}).drop("destination")
