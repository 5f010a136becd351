"""Exact substring deduplication: remove passages that occur in an earlier document, using sharded suffix automata.

The corpus is partitioned by document into reference shards, and a suffix automaton is built for each shard. Documents
are streamed through the automata, and their matching statistics identify the maximal repeated spans to remove.

Matching every document against every automaton would take quadratic time. ``routing`` therefore prunes each shard to
the reference fragments that may recur, and each document to its candidate query fragments and the shards they may match.

The automata of the hottest shards are broadcast, up to a size limit, so that boilerplate does not skew a single task.
The total size of the automata grows with the corpus, so query fragments for the remaining shards are shuffled to the
tasks that build their automata.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    length,
    make_valid_utf8,
    struct,
)

from tidegauge.llm.automaton import SuffixAutomaton, merge_spans
from tidegauge.llm.batches import as_bytes, iter_batches, iter_rows
from tidegauge.llm.columns import (
    ROW_KEY,
    arrow_batch_udf,
    to_spark_type,
    with_struct_fields,
    join_on_row_key,
)
from tidegauge.llm.routing import Fragment, route_fragments, find_word_offsets
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles
from tidegauge.operators.frames import repartition_across_cores

_MAX_BROADCAST_SHARDS = 1000
_SPANS_SCHEMA = pa.schema({name: pa.int64() for name in (*ROW_KEY, "start", "end")})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_spans(
    docs_df: DataFrame,
    min_words: int = 13,
    shard_bytes: int = 512 << 10,
    broadcast_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove from ``text`` each span of at least ``min_words`` words found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Spans are matched against the original input, not the
    deduplicated output, and repeats within a document are kept. Whitespace is preserved except after a removed span.

    Returns all rows and columns, with ``text`` deduplicated and these columns added or replaced: ``n_words`` (before
    removal), ``n_removed``, and ``removed_spans`` (zero-based word offsets ``start`` and exclusive ``end``). Null or
    blank text has no words and is unchanged. Rows with the same id, including exact duplicates, are not deduplicated
    against each other. Rows with a null id cannot be ordered, so they are excluded from both sides of the match. Texts
    may be any length, and an empty input produces an empty result.

    Args:
        shard_bytes: Average size of a reference shard. Its automaton uses about 400 bytes for each word that a later
            document repeats.
        broadcast_bytes: Maximum total size of the text in the broadcast automata. Does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    prepare_workers(docs_df.sparkSession)
    fragments_df = checkpoint_and_release_shuffles(
        route_fragments(docs_df, min_words, shard_bytes)
    )
    automata = _build_hot_shard_automata(fragments_df, broadcast_bytes)
    is_broadcast = col("shard").isin(list(automata))

    match_broadcast = partial(
        _match_fragments,
        ready=docs_df.sparkSession.sparkContext.broadcast(automata),
        min_words=min_words,
    )
    spans_df = fragments_df.where(is_broadcast & ~col("is_reference")).mapInArrow(
        match_broadcast, to_spark_type(_SPANS_SCHEMA)
    )
    shuffled_df = repartition_across_cores(fragments_df.where(~is_broadcast), ["shard"])
    shuffled_df = shuffled_df.sortWithinPartitions(
        "shard", desc("is_reference"), "doc_id"
    )
    spans_df = spans_df.unionByName(
        shuffled_df.mapInArrow(
            partial(_match_fragments, ready=None, min_words=min_words),
            to_spark_type(_SPANS_SCHEMA),
        )
    )

    spans_df = checkpoint_and_release_shuffles(
        spans_df.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("removed_spans")
        )
    )
    removal_result = arrow_batch_udf(_REMOVAL_RESULT_TYPE)(_remove_spans)(
        make_valid_utf8("text"), "removed_spans"
    )
    return with_struct_fields(
        join_on_row_key(docs_df, spans_df, ["removed_spans"]), removal_result
    )


def _build_hot_shard_automata(
    fragments_df: DataFrame, max_bytes: int
) -> dict[int, SuffixAutomaton]:
    """Build automata for the shards with the most query text, up to ``max_bytes`` of reference text in total."""
    hot_shards = (
        fragments_df.withColumn("size", length("words"))
        .groupBy("shard")
        .agg(
            expr("sum(IF(is_reference, size, 0)) AS held"),
            expr("sum(IF(is_reference, 0, size)) AS asked"),
        )
        .where(col("held") <= max_bytes)
        .orderBy(desc("asked"), "shard")
        .take(_MAX_BROADCAST_SHARDS)
    )
    cumulative_bytes = accumulate(row.held for row in hot_shards)
    automata = {
        row.shard: SuffixAutomaton()
        for row, total in zip(hot_shards, cumulative_bytes)
        if total <= max_bytes
    }
    reference_fragments = fragments_df.where(
        col("shard").isin(list(automata)) & col("is_reference")
    ).collect()
    for fragment in sorted(reference_fragments, key=lambda fragment: fragment.doc_id):
        automata[fragment.shard].add(fragment.doc_id, bytes(fragment.words).split())
    return automata


def _match_fragments(
    batches: Iterator[pa.RecordBatch],
    ready: Broadcast[dict[int, SuffixAutomaton]] | None,
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    """Match query fragments against the broadcast automata in ``ready``.

    If ``ready`` is None, build each shard's automaton from its reference fragments, which must precede its queries.
    """

    def iter_spans(
        fragments: Iterable[Fragment],
    ) -> Iterator[tuple[int, int, int, int]]:
        for shard, shard_fragments in groupby(
            fragments, lambda fragment: fragment.shard
        ):
            automaton = ready.value[shard] if ready else SuffixAutomaton()
            for fragment in shard_fragments:
                if fragment.is_reference:
                    automaton.add(fragment.doc_id, fragment.words.split())
                    continue
                for start, end in automaton.maximal_spans(
                    fragment.doc_id, fragment.words.split(), min_words
                ):
                    yield fragment.doc_id, fragment.text_key, fragment.start + start, fragment.start + end

    return iter_batches(
        iter_spans(map(Fragment._make, iter_rows(batches))), _SPANS_SCHEMA, 10_000
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(as_bytes(texts), found.to_pylist()):
        word_starts, _ = find_word_offsets(text or b"")
        spans = merge_spans(
            sorted((span["start"], span["end"]) for span in spans or [])
        )
        if spans:
            boundaries = [
                0,
                *np.append(word_starts, len(text))[np.ravel(spans)],
                len(text),
            ]
            text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            text = text.rstrip() if spans[-1][1] == len(word_starts) else text
        results.append(
            (
                text,
                len(word_starts),
                sum(end - start for start, end in spans),
                list(map(tuple, spans)),
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)
