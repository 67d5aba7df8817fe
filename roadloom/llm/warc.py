"""Write web pages to WARC files with a capture index, and read them back by URL or in bulk.

Each record is a separate gzip member, so it can be fetched with a single range read. Tasks read and write the files
directly through Arrow's file systems: local and network mounts, HDFS and object stores.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from roadloom.llm.batches import map_rows
from roadloom.llm.capture_index import (
    CAPTURE_SCHEMA,
    LINES_PER_BLOCK,
    CaptureIndex,
    to_target_uri,
)
from roadloom.llm.corpus import read_table, sanitize_text
from roadloom.llm.task_files import new_file, open_file
from roadloom.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    compress,
    decompress,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from roadloom.operators.skew import Lookup, repartition_for_fan_out
from roadloom.sources.files import Folder
from roadloom.sources.scratch import materialize, create_scratch_folder

# Revisit headers are longer than response headers, so deduplicating small payloads saves no space.
MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 1_000_000_000

# Records that start in the same file region of this size are fetched by the same task.
_REGION_BYTES = 1 << 21


class WarcArchive:
    """An archive rooted at ``path``, with WARC files under ``warc`` and the capture index under ``index``."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._files_uri = f"{self._folder.uri()}/warc"
        self.index = CaptureIndex(spark, self._folder.path("index"))

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime = datetime(1970, 1, 1),
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write one record per row (``page_id``, ``url``, ``html``) with the UTC timestamp ``captured_at``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the response
        and the rest become revisits. Null ids sort lowest, and ties go to the greatest URL. All other pages are
        responses. Null HTML becomes an empty payload, long HTML is never truncated, and a null URL becomes
        ``about:blank``. Duplicate rows produce identical records, other columns are ignored, and empty input produces
        an empty archive.

        Raises ``FileExistsError`` if the folder already contains an index.
        """
        if self._folder.exists("index"):
            raise FileExistsError(self._folder.path("index"))
        write = partial(
            _write_files,
            self._files_uri,
            f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )
        captures = materialize(
            map_rows(
                _assign_record_types(pages, min_revisit_bytes), write, CAPTURE_SCHEMA
            )
        )
        self.index.write(captures, f"{captured_at:%Y%m%d%H%M%S}", lines_per_block)

    def records(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the given index entries as ``RECORD_SCHEMA`` rows. Revisits have an empty payload."""
        region = floor(col("offset") / _REGION_BYTES).alias("region")
        locations = captures.select("filename", "offset", "length", region)
        ordered = repartition_for_fan_out(
            locations, "filename", "region"
        ).sortWithinPartitions("filename", "offset")
        return map_rows(
            ordered, partial(_fetch_records, self._files_uri), RECORD_SCHEMA
        )

    def pages(self, captures: DataFrame) -> DataFrame:
        """Fetch ``page_id``, ``url`` and ``html`` for the index entries, resolving revisits to the original payload."""
        responses, revisits = map(
            self.records, _split_by_record_type(materialize(captures))
        )
        revisits = materialize(revisits.drop("payload"))
        referenced = self.index.find(revisits.select(col("refers_to_url").alias("url")))
        originals = self.records(
            referenced.filter(col("record_type") == RESPONSE).dropDuplicates(
                ["url", "digest"]
            )
        )
        originals = originals.select(
            col("url").alias("refers_to_url"), "payload_digest", "payload"
        )
        resolved = Lookup(originals, "refers_to_url", "payload_digest").join(revisits)
        return responses.unionByName(resolved).select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def files(self) -> DataFrame:
        """Return the ``path`` of each indexed WARC file. Any other files in the folder are orphans of failed tasks."""
        return (
            self.index.all()
            .select(concat(lit(f"{self._files_uri}/"), "filename").alias("path"))
            .distinct()
        )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Stream responses and revisits from the plain or gzipped files at the URIs in ``path``, without an index."""
    return map_rows(
        repartition_for_fan_out(files.select("path").dropna(), "path"),
        _scan_files,
        RECORD_SCHEMA,
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output``, read them back through the index, and return a payload report."""
    pages = read_table(spark, data_dir, "pages")
    archive = WarcArchive(spark, output or create_scratch_folder(spark, "archive"))
    archive.write(pages)
    return build_payload_report(archive.records(archive.index.find(pages)))


def build_payload_report(records: DataFrame) -> DataFrame:
    """Return the size and SHA-1 of each record's full payload. A revisit uses the response it ``refers_to``."""
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = records.withColumns(metrics).select(
        "page_id", "record_type", "record_id", "refers_to_id", *metrics
    )
    responses, revisits = _split_by_record_type(materialize(records))
    originals = responses.select("record_id", "page_id", *metrics).toDF(
        "refers_to_id", "refers_to", *metrics
    )
    resolved = Lookup(originals.distinct(), "refers_to_id").join(
        revisits.drop(*metrics), "left"
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", *metrics, "record_type", "refers_to")


def _split_by_record_type(df: DataFrame) -> list[DataFrame]:
    return [
        df.filter(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    ]


def _assign_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark duplicate payloads as revisits. Deduplication uses SHA-256 because SHA-1 is open to collision attacks."""
    payload = sanitize_text("html").cast("binary").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), to_target_uri("url").alias("url"), payload
    )
    pages = pages.withColumns(
        {"content": unhex(sha2("payload", 256)), "payload_bytes": F.length("payload")}
    )
    page_key = struct("page_id", "url")
    grouped = pages.filter(col("payload_bytes") >= min_revisit_bytes).groupBy("content")
    duplicates = grouped.agg(
        F.max(page_key).alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    is_revisit = coalesce(page_key != col("original"), lit(False))
    return (
        Lookup(duplicates, "content")
        .join(pages, "left")
        .select(
            "page_id",
            "url",
            "payload_bytes",
            sha1("payload").alias("digest"),
            when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
            when(is_revisit, col("original")).alias("original"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        )
    )


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _write_files(
    folder: str, captured_at: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    for first_page in pages:
        with new_file(folder, ".warc.gz") as (file_name, stream):
            stream.write(
                compress(
                    build_warcinfo_record(
                        file_name, _make_record_id(file_name), captured_at
                    )
                )
            )
            for page in chain([first_page], pages):
                page["record_id"] = _make_record_id(
                    page["url"], page["page_id"], page["digest"]
                )
                if original := page["original"]:
                    page["refers_to_id"] = _make_record_id(
                        original["url"], original["page_id"], page["digest"]
                    )
                    page["refers_to_url"] = original["url"]
                offset, length = stream.tell(), stream.write(
                    compress(build_page_record(page, captured_at))
                )
                location = {"filename": file_name, "offset": offset, "length": length}
                yield location | {
                    column: page[column] for column in ("url", "record_type", "digest")
                }
                if offset + length >= file_bytes:
                    break


def _fetch_records(folder: str, places: Iterator[dict]) -> Iterator[dict]:
    for file_name, locations in groupby(places, itemgetter("filename")):
        with open_file(f"{folder}/{file_name}") as file:
            for location in locations:
                yield from parse_records(
                    io.BytesIO(
                        decompress(file.read_at(location["length"], location["offset"]))
                    )
                )


def _scan_files(files: Iterator[dict]) -> Iterator[dict]:
    for path in map(itemgetter("path"), files):
        with open_file(path) as file:
            stream = io.BufferedReader(file, _REGION_BYTES)
            yield from parse_records(
                gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
            )


PAGE_PAYLOADS_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(payload_bytes >= {MIN_REVISIT_BYTES}, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(original = page_id, '{RESPONSE}', '{REVISIT}') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
