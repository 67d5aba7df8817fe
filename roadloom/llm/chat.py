"""Format conversations for fine-tuning, with a loss mask and a round-trip parsing guarantee.

Turns are sorted by Spark and streamed through the template, so a full conversation never has to fit in memory.
Skewed conversations with many turns are range-partitioned by turn across tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id

from roadloom.llm.batches import map_rows
from roadloom.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from roadloom.llm.corpus import sanitize_text
from roadloom.operators.skew import split_skewed_groups

CHARACTERS_PER_CHUNK = 1_000_000
SKEW_THRESHOLD_TURNS = 1_000

# Fixed per-turn overhead on top of role and text, so that chunks of empty turns are also bounded.
_TURN_CHARACTERS = 16

_FORMATTED_SCHEMA = (
    "conv_id long, part long, is_whole boolean, text string, loss_spans array<struct<start: long, end: long>>, "
    "n_escaped long"
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_characters: int = CHARACTERS_PER_CHUNK,
    crowded_turns: int = SKEW_THRESHOLD_TURNS,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation as one ``text``.

    ``loss_spans`` holds the ``[start, end)`` code point offsets of the assistant's messages, and ``n_escaped`` counts
    the turns that required escaping. A conversation exceeding ``part_characters`` or ``crowded_turns`` is split at
    turn boundaries into multiple rows, which can be reassembled in ``part`` order. All other conversations have
    ``is_whole`` set to true.

    A null role or text is treated as empty, and rows with a null conversation id form one conversation. Null turn
    numbers sort last, and ties are broken by role and text. Duplicate rows are kept, a single text is never split,
    extra columns are ignored, and empty input produces an empty result.
    """
    turns = turns.select(
        col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sort_keys = [col("conv_id"), asc_nulls_last("turn"), col("role"), col("text")]
    non_skewed, skewed = split_skewed_groups(turns, ["conv_id"], crowded_turns)

    def sort_and_render(partitioned: DataFrame) -> DataFrame:
        sorted_turns = partitioned.sortWithinPartitions(sort_keys).drop("turn")
        return map_rows(
            sorted_turns,
            partial(_render_partition, template, part_characters),
            _FORMATTED_SCHEMA,
        )

    formatted = sort_and_render(
        non_skewed.repartition("conv_id").withColumn("range", lit(0))
    )
    if skewed is None:
        return formatted
    # Salt with the input partition id to spread large numbers of identical rows, whose relative order is irrelevant.
    ranges = (
        skewed.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
    )
    return formatted.union(
        sort_and_render(ranges.withColumn("range", spark_partition_id() + 1))
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute per-conversation counts and digests for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    are the length and digest of the unescaped text in the loss spans. Partial SHA-256 digests cannot be merged, so the
    parts of a long conversation are streamed through a single task, a few at a time.
    """
    parts = (
        formatted.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part_digests, multipart_digests = (
        map_rows(df, partial(_digest_partition, template), _DIGEST_SCHEMA)
        for df in (formatted.filter("is_whole"), parts)
    )
    return single_part_digests.union(multipart_digests)


def _render_partition(
    template: ChatTemplate, part_characters: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, range_id), conversation in groupby(
        rows, itemgetter("conv_id", "range")
    ):
        chunk_pairs = pairwise(
            chain(_chunk_turns(conversation, part_characters), [None])
        )
        for part, (chunk, next_chunk) in enumerate(chunk_pairs, range_id << 32):
            metadata = {
                "conv_id": conv_id,
                "part": part,
                "is_whole": part == 0 and next_chunk is None,
            }
            yield metadata | template.render(chunk)._asdict()


def _chunk_turns(rows: Iterable[dict], part_characters: int) -> Iterator[list[Turn]]:
    turns, chunk_size = [], 0
    for row in rows:
        turn_size = len(row["role"]) + len(row["text"]) + _TURN_CHARACTERS
        if turns and chunk_size + turn_size > part_characters:
            yield turns
            turns, chunk_size = [], 0
        turns.append(Turn(row["role"], row["text"]))
        chunk_size += turn_size
    yield turns


def _digest_partition(template: ChatTemplate, rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        summary = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            text, turns = part["text"], template.parse(part["text"])
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            summary["n_turns"] += len(turns)
            summary["loss_chars"] += len(loss_text)
            summary["formatted_chars"] += len(text)
        yield summary | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
