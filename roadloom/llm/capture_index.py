"""A two-level index from URLs to web archive records.

Each capture is a CDXJ line that starts with its URL's SURT key, which reverses the host so that a site's pages sort
together. Spark range-partitions and sorts the lines into shards. Each shard consists of gzip blocks and a sparse block
index (``directory``) holding the first key of each block. A lookup binary-searches the block index, reads the byte
range of the matching block, and then binary-searches within it.

Each shard is searched by the task its requests are routed to. Only the shard key ranges are collected to the driver.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
)

from roadloom.functions.columns import ColumnOrName
from roadloom.llm.batches import map_rows
from roadloom.llm.corpus import sanitize_text
from roadloom.llm.task_files import new_file, open_file
from roadloom.llm.warc_records import compress, decompress
from roadloom.operators.skew import repartition_for_fan_out
from roadloom.session import get_shuffle_partitions
from roadloom.sources.files import Folder

LINES_PER_BLOCK = 1_000
LINES_PER_SHARD = 5_000_000

CAPTURE_SCHEMA = "url string, record_type string, digest string, filename string, offset long, length long"

# These two limits bound the size of the shard table, which every lookup collects to the driver.
_MAX_SHARDS = 20_000
_RANGE_KEY_LENGTH = 200

_SHARD_SCHEMA = "first_key string, last_key string, blocks string, directory string"

# Capture groups: scheme and user info, host, port, path, query. Matches any string.
_URL_PATTERN = r"(?s)^([a-z][a-z0-9+.-]*://(?:[^/?#]*@)?)?(\[[^\]]*\]|[^:/?#]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def to_target_uri(url: ColumnOrName) -> Column:
    """Sanitize a URL for use in a header: percent-encode spaces and strip control characters, as browsers do.

    A null or empty URL becomes ``about:blank``.
    """
    cleaned = regexp_replace(
        replace(trim(sanitize_text(url)), lit(" "), lit("%20")), r"[\x00-\x1F\x7F]", ""
    )
    return coalesce(nullif(cleaned, lit("")), lit("about:blank"))


def to_surt_key(uri: ColumnOrName) -> Column:
    """The sort key of a ``target_uri``: ``https://www.Example.org:443/a/?y=2&x=1#top`` has ``org,example)/a?x=1&y=2``.

    Case, scheme, user, ``www.``, default ports, a closing slash, the order of arguments and the fragment don't matter.
    """
    host, port, path, query = (
        regexp_extract(lower(uri), _URL_PATTERN, group) for group in range(2, 6)
    )
    path = regexp_replace(path, r"/\z", "")
    sorted_query = when(query != "", array_join(sort_array(split(query, "&")), "&"))
    site = concat(
        reverse_host(host), when(port.isin(":80", ":443"), "").otherwise(port), lit(")")
    )
    return concat_ws(
        "?", concat(site, when(path == "", "/").otherwise(path)), sorted_query
    )


def reverse_host(host: ColumnOrName) -> Column:
    """Strip a leading ``www`` from a hostname and join its labels with commas in reverse order."""
    return array_join(
        reverse(split(regexp_replace(lower(host), r"^www\d*\.|\.\z", ""), r"\.")), ","
    )


class CaptureIndex:
    """A sharded CDXJ index stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._spark = spark
        self._uri = folder.uri()
        self._shard_table = folder.path("shards")

    def write(
        self,
        captures: DataFrame,
        timestamp: str,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Index a materialized table of ``CAPTURE_SCHEMA``. The index is visible once its shard table is committed.

        The whole line is the partition key, so the captures of a hot URL are also spread across shards.
        """
        line = concat_ws(
            " ", to_surt_key("url"), lit(timestamp), to_json(struct("*"))
        ).alias("line")
        num_shards = min(
            _MAX_SHARDS,
            max(
                get_shuffle_partitions(self._spark),
                math.ceil(captures.count() / LINES_PER_SHARD),
            ),
        )
        sorted_lines = (
            captures.select(line)
            .repartitionByRange(num_shards, "line")
            .sortWithinPartitions("line")
        )
        shard_metadata = map_rows(
            sorted_lines,
            partial(_write_shard, self._uri, lines_per_block),
            _SHARD_SCHEMA,
        )
        shard_metadata.write.parquet(self._shard_table)

    def find(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose SURT key matches any input ``url``. Each capture is returned once."""
        key = to_surt_key("uri")
        keys = urls.select(to_target_uri("url").alias("uri")).select(
            concat(key, lit(" ")).alias("prefix")
        )
        return self._starting_with(keys)

    def find_sites(self, hosts: DataFrame) -> DataFrame:
        """Return the distinct captures from any input ``host`` or its subdomains."""
        delimiters = explode(array(*map(lit, "):,")))
        prefixes = hosts.select(
            reverse_host("host").alias("site"), delimiters.alias("end")
        ).dropna()
        return self._starting_with(
            prefixes.select(concat("site", "end").alias("prefix"))
        ).distinct()

    def all(self) -> DataFrame:
        """Return all captures in the index."""
        return self._starting_with(self._spark.range(1).select(lit("").alias("prefix")))

    def _starting_with(self, prefixes: DataFrame) -> DataFrame:
        shards = sorted(
            map(
                tuple,
                self._spark.read.schema(_SHARD_SCHEMA)
                .parquet(self._shard_table)
                .collect(),
            )
        )
        routed = map_rows(
            prefixes.distinct(),
            partial(_route_requests, shards),
            "shard int, prefix string",
        )
        sorted_requests = repartition_for_fan_out(routed, "shard").sortWithinPartitions(
            "shard", "prefix"
        )
        matches = map_rows(
            sorted_requests,
            partial(_search_shards, self._uri, shards),
            "capture string",
        )
        return matches.select(inline(array(from_json("capture", CAPTURE_SCHEMA))))


def _extract_line_key(line: str) -> str:
    """Return the line's key including the trailing space, which sorts before any key character."""
    return line[: line.index(" ") + 1]


def _write_shard(
    folder: str, lines_per_block: int, rows: Iterator[dict]
) -> Iterator[dict]:
    lines = map(itemgetter("line"), rows)
    blocks = iter(lambda: list(islice(lines, lines_per_block)), [])
    first_block = next(blocks, None)
    if first_block is None:
        return
    with new_file(folder, ".cdxj.gz") as (blocks_name, blocks_file), new_file(
        folder, ".idx"
    ) as (index_name, index_file):
        for block in chain([first_block], blocks):
            gzip_member = compress("\n".join([*block, ""]).encode())
            index_file.write(
                f"{_extract_line_key(block[0])}{blocks_file.tell()} {len(gzip_member)}\n".encode()
            )
            blocks_file.write(gzip_member)
    first_key, last_key = (
        _extract_line_key(line)[:_RANGE_KEY_LENGTH]
        for line in (first_block[0], block[-1])
    )
    yield {
        "first_key": first_key,
        "last_key": last_key,
        "blocks": blocks_name,
        "directory": index_name,
    }


def _route_requests(shards: list[tuple], requests: Iterator[dict]) -> Iterator[dict]:
    for request in requests:
        truncated_prefix = request["prefix"][:_RANGE_KEY_LENGTH]
        end = bisect_right(
            shards,
            truncated_prefix,
            key=lambda shard: shard[0][: len(truncated_prefix)],
        )
        for shard_id in range(
            bisect_left(shards, truncated_prefix, key=itemgetter(1)), end
        ):
            yield request | {"shard": shard_id}


def _search_shards(
    folder: str, shards: list[tuple], requests: Iterator[dict]
) -> Iterator[dict]:
    for shard_id, shard_requests in groupby(requests, itemgetter("shard")):
        _, _, blocks_name, index_name = shards[shard_id]
        prefixes = map(itemgetter("prefix"), shard_requests)
        for line in _search_shard(
            f"{folder}/{blocks_name}", f"{folder}/{index_name}", prefixes
        ):
            yield {"capture": line.split(" ", 2)[2]}


def _search_shard(
    blocks_uri: str, index_uri: str, prefixes: Iterator[str]
) -> Iterator[str]:
    """Yield the lines that start with each prefix. If the prefixes are sorted, no block is read twice."""
    with open_file(index_uri) as index_file, open_file(blocks_uri) as blocks_file:
        block_index = _decode_lines(index_file.read())

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[str]:
            _, offset, length = block_index[block_id].split(" ")
            return _decode_lines(
                decompress(blocks_file.read_at(int(length), int(offset)))
            )

        for prefix in prefixes:
            block_range = _find_prefix_range(block_index, prefix)
            # The first matches may be at the end of the preceding block.
            for lines in map(
                read_block, range(max(0, block_range.start - 1), block_range.stop)
            ):
                yield from lines[_find_prefix_range(lines, prefix)]


def _decode_lines(data: bytes) -> list[str]:
    return data.decode().split("\n")[:-1]


def _find_prefix_range(lines: list[str], prefix: str) -> slice:
    """Binary-search sorted ``lines`` and return the slice of those that start with ``prefix``."""
    get_prefix = itemgetter(slice(len(prefix)))
    return slice(
        bisect_left(lines, prefix, key=get_prefix),
        bisect_right(lines, prefix, key=get_prefix),
    )
