"""Chat formatting with round-trip validation: rendered text must parse back to the original turns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, size, when

from tidegauge.llm.batches import iter_batches, iter_rows
from tidegauge.llm.chat_template import ChatTemplate, GrammarError
from tidegauge.llm.columns import (
    arrow_batch_udf,
    to_spark_type,
    sanitize_text,
    with_struct_fields,
)
from tidegauge.llm.runtime import prepare_workers
from tidegauge.operators.frames import union_all

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int32(),
        "is_whole": pa.bool_(),
        "n_turns": pa.int32(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_TYPE = pa.struct({"turns": pa.list_(_TURN_TYPE), "loss_text": pa.string()})
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    piece_chars: int = 1 << 18,
) -> DataFrame:
    """Apply a chat template to conversations stored as rows of (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, the ``formatted`` text and its ``loss_spans``: the code point offsets (``start``,
    exclusive ``end``) of the text to train on. A typical conversation produces one row with ``is_whole`` set. A long
    one is split at turn boundaries into several rows, to be read in ``part`` and ``piece`` order, so that no task or
    row has to hold all of it.

    A null role or text is treated as empty, and texts may have any length. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ID form one conversation.
    Other columns are ignored, and empty input produces no rows.

    Args:
        part_turns: Size of the turn number range in each part. Parts are formatted independently.
        piece_chars: Character count at which a part rolls over to a new piece.
    """
    prepare_workers(turns_df.sparkSession)
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    parts_df = normalized_df.withColumn("part", expr(f"turn DIV {part_turns:d}"))
    # A sentinel row with a null turn sorts first in part 0 and signals that the conversation has other parts.
    sentinels_df = (
        parts_df.where("part != 0").selectExpr("conv_id", "0L AS part").distinct()
    )
    partitioned_df = union_all([parts_df, sentinels_df]).repartition("conv_id", "part")
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "part", "turn", "role", "text"
    )
    render = partial(_format_parts, template=template, piece_chars=piece_chars)
    return sorted_df.select("conv_id", "part", "role", "text").mapInArrow(
        render, to_spark_type(_FORMATTED_SCHEMA)
    )


def _format_parts(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, piece_chars: int
) -> Iterator[pa.RecordBatch]:
    def render_pieces(
        rows: Iterable[tuple],
    ) -> Iterator[tuple[list[tuple[str, str]], str, bool]]:
        turns, rendered, length = [], [], 0
        for _, _, role, text in rows:
            if length >= piece_chars:
                yield turns, "".join(rendered), False
                turns, rendered, length = [], [], 0
            turns.append((role, text))
            rendered.append(template.render(role, text))
            length += len(rendered[-1])
        if turns:
            yield turns, "".join(rendered), True

    def iter_formatted_rows() -> Iterator[tuple]:
        for (conv_id, part), rows in groupby(iter_rows(batches), lambda row: row[:2]):
            first = next(rows)
            has_sentinel = first[2] is None
            for piece, (turns, text, is_last) in enumerate(
                render_pieces(rows if has_sentinel else chain([first], rows))
            ):
                parsed_turns = template.parse(text)
                if [turn[:2] for turn in parsed_turns] != turns:
                    raise GrammarError(
                        f"conversation {conv_id} does not parse back to its turns"
                    )
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role in template.loss_roles
                ]
                is_whole = part == piece == 0 and is_last and not has_sentinel
                yield conv_id, part, piece, is_whole, len(
                    parsed_turns
                ), text, loss_spans

    return iter_batches(iter_formatted_rows(), _FORMATTED_SCHEMA, 128)


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows, adding ``turns`` (``role``, ``text``) and ``loss_text`` columns.

    ``loss_text`` concatenates the unescaped text of the loss spans. Existing columns with these names are replaced.
    """
    prepare_workers(formatted_df.sparkSession)

    @arrow_batch_udf(_PARSED_TYPE)
    def parse_batch(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        rows = [
            (
                [turn[:2] for turn in template.parse(formatted)],
                "".join(
                    template.unescape(formatted[span["start"] : span["end"]])
                    for span in spans or []
                ),
            )
            for formatted, spans in zip(texts.to_pylist(), loss_spans.to_pylist())
        ]
        return pa.array(rows, _PARSED_TYPE)

    return with_struct_fields(
        formatted_df, parse_batch(sanitize_text("formatted"), "loss_spans")
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one digest row per conversation from the formatted output alone, for reconciliation with the source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text of the loss spans. Single-row conversations are hashed before the shuffle.
    SHA-256 is sequential, so the rows of a longer conversation stream through one task, one batch at a time.
    """

    def hash_if_whole(text: Column) -> Column:
        return when(col("is_whole"), sha2(text, 256)).otherwise(text)

    transcript = expr(
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    )
    parsed_df = parse_conversations(formatted_df, template).select(
        "conv_id",
        "is_whole",
        "part",
        "piece",
        size("turns").alias("n_turns"),
        hash_if_whole(transcript).alias("spoken"),
        F.length("loss_text").alias("loss_chars"),
        hash_if_whole(col("loss_text")).alias("loss_text"),
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_df = (
        parsed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
        .drop("part", "piece")
    )
    return sorted_df.mapInArrow(_compute_digests, to_spark_type(_DIGESTS_SCHEMA))


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_pieces(pieces: Iterable[tuple]) -> tuple:
        turns_digest, loss_digest = sha256(), sha256()
        total_turns = total_loss_chars = total_chars = 0
        for n_turns, transcript, loss_chars, loss_text, formatted_chars in pieces:
            turns_digest.update(transcript.encode())
            loss_digest.update(loss_text.encode())
            total_turns += n_turns
            total_loss_chars += loss_chars
            total_chars += formatted_chars
        return (
            total_turns,
            turns_digest.hexdigest(),
            total_loss_chars,
            loss_digest.hexdigest(),
            total_chars,
        )

    def iter_digest_rows() -> Iterator[tuple]:
        for (conv_id, is_whole), rows in groupby(
            iter_rows(batches), lambda row: row[:2]
        ):
            pieces = (row[2:] for row in rows)
            yield conv_id, *(next(pieces) if is_whole else aggregate_pieces(pieces))

    return iter_batches(iter_digest_rows(), _DIGESTS_SCHEMA, 10_000)
