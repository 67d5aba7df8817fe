"""Incremental loading: select the input that a stored table has not ingested yet.

Both functions return the new input and the ``Delivery`` to commit it under. If nothing is new, the table already has
that delivery and ignores it. Input that conflicts with a previous load raises ``ValueError`` and is never skipped.
"""

from bisect import bisect_left
from datetime import date
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from roadloom.functions.time import timestamp_literal
from roadloom.sources.stored_table import Delivery, StoredTable
from roadloom.sources.tables import Tables


def read_new_files(
    target: StoredTable, tables: Tables, *names: str
) -> tuple[Delivery, Tables]:
    """Return the named input tables, restricted to the files that ``target`` has not loaded from this folder.

    The folder must be append-only. If a loaded file has changed, or was deleted while others were added, the table may
    have been rewritten, and its new rows can't be distinguished from those already loaded.
    """
    last_delivery = target.last_delivery(tables.uri())
    loaded_files = last_delivery.note or {}
    files_by_table = {name: tables.files(name) for name in names}
    current_files = {
        path: fingerprint
        for files in files_by_table.values()
        for path, fingerprint in files.items()
    }
    if current_files.items() <= loaded_files.items():
        return last_delivery, tables.only({name: [] for name in names})
    if changed := loaded_files.items() - current_files.items():
        raise ValueError(
            f"{min(changed)[0]} has changed or gone since it was loaded; deliver new rows in new files"
        )
    new_files = {
        name: sorted(files.keys() - loaded_files.keys())
        for name, files in files_by_table.items()
    }
    return Delivery(
        last_delivery.source, last_delivery.batch + 1, current_files
    ), tables.only(new_files)


def filter_new_arrivals(
    target: StoredTable, readings: DataFrame, before: date | None = None
) -> tuple[Delivery, DataFrame]:
    """Return the readings received after the high-water mark of ``target`` and, if given, before the date ``before``.

    Earlier deliveries may be replayed, but only in full: the number of skipped readings must match the row count
    recorded for the batches that cover their arrival times.
    """
    last_delivery = target.last_delivery("arrivals")
    batches = last_delivery.note or []
    arrival = col("received_at")
    is_old = (
        arrival <= timestamp_literal(batches[-1]["until"]) if batches else lit(False)
    )
    is_new = ~is_old & (arrival < timestamp_literal(before)) if before else ~is_old
    old_arrival = when(is_old, arrival)
    new_arrival = when(is_new, arrival)
    old_count, *old_bounds, new_count, high_water_mark = readings.agg(
        count(old_arrival),
        F.min(old_arrival),
        F.max(old_arrival),
        count(new_arrival),
        F.max(new_arrival),
    ).first()
    if old_count:
        first_index, last_index = (
            bisect_left(batches, str(ts), key=itemgetter("until")) for ts in old_bounds
        )
        if old_count != sum(
            batch["readings"] for batch in batches[first_index : last_index + 1]
        ):
            raise ValueError(
                f"the readings received by {batches[-1]['until']} are not those that were merged before"
            )
    if not new_count:
        return last_delivery, readings.limit(0)
    batches.append({"until": str(high_water_mark), "readings": new_count})
    return Delivery(
        last_delivery.source, last_delivery.batch + 1, batches
    ), readings.filter(is_new)
