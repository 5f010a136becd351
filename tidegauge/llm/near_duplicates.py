"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates cost the same as one document.
2. Nodes whose signatures match in a band share a bucket. Each is verified only against the bucket's hub (its most
   central member), so the number of comparisons is linear in the bucket size.
3. Buckets whose members now belong to a single connected component are resolved. Members of the remaining buckets go
   through an exact prefix filter (Xiao et al., 2008), which generates the pairs that could still merge two components.

Buckets are never capped or expanded into all pairs. Every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tidegauge.llm.batches import as_lists, lengths_to_offsets
from tidegauge.llm.columns import (
    ROW_KEY,
    arrow_batch_udf,
    row_key_columns,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from tidegauge.llm.components import connected_components, relabel_components
from tidegauge.llm.minhash import SimilarityConfig
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles
from tidegauge.operators.frames import get_parallelism

_HASHES = pa.list_(pa.int64())
_SIGNED = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": _HASHES}
)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group), ``kept`` (whether that is the
    row's own id) and ``text_key``, a hash that distinguishes rows with the same id. Such rows are matched independently
    by their text, and duplicate rows get identical results. Rows with a null or blank text, or a null id, match nothing
    and are kept. Texts may have any length, other columns are ignored, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(*row_key_columns(), sanitize_text().alias("text"))
    # Salt the final join: exact duplicates compress too well for Spark to detect their skew.
    signatures = checkpoint_and_release_shuffles(
        _compute_signatures(texts, similarity).withColumn(
            "salt", spark_partition_id() % get_parallelism(docs.sparkSession)
        )
    )
    nodes = (
        signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(struct(*ROW_KEY, "n_shingles", "buckets")).alias("first"),
            collect_set("salt").alias("salts"),
        )
    )
    nodes = checkpoint_and_release_shuffles(
        nodes.select(
            "digest", "salts", "first.*", monotonically_increasing_id().alias("node")
        )
    )

    members = checkpoint_and_release_shuffles(_find_shared_buckets(nodes))
    candidates = checkpoint_and_release_shuffles(
        nodes.join(members, "node", "semi").select("node", "digest", *ROW_KEY)
    )
    sets = checkpoint_and_release_shuffles(
        _compute_shingle_sets(texts.join(candidates, ROW_KEY), similarity)
    )
    components = connected_components(
        _verify(_pair_with_bucket_hubs(members), sets, similarity)
    )

    unresolved = checkpoint_and_release_shuffles(
        sets.join(_find_unresolved_nodes(members, components), "node")
    )
    cross_edges = _verify(
        _find_cross_component_pairs(unresolved, similarity),
        unresolved.drop("component"),
        similarity,
    )
    merged = connected_components(
        cross_edges.selectExpr("component_a AS a", "component_b AS b").distinct()
    )

    grouped = relabel_components(
        relabel_components(candidates.withColumn("component", col("node")), components),
        merged,
    )
    # Spark only splits a skewed join key if neither side is aggregated in the same stage as the join.
    min_doc_ids = checkpoint_and_release_shuffles(
        grouped.groupBy("component").agg(F.min("doc_id").alias("first_near"))
    )
    grouped = checkpoint_and_release_shuffles(
        grouped.join(min_doc_ids, "component").select("digest", "first_near")
    )
    canonical_ids = nodes.selectExpr("digest", "doc_id AS first_equal", "salts").join(
        grouped, "digest", "left"
    )
    canonical_ids = canonical_ids.withColumn("salt", explode("salts")).drop("salts")
    component_id = when(
        col("doc_id").isNotNull(), coalesce("first_near", "first_equal", "doc_id")
    )
    return signatures.join(
        checkpoint_and_release_shuffles(canonical_ids), ["digest", "salt"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated deterministically.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    duplicates = (
        find_near_duplicate_groups(docs, similarity)
        .where("NOT kept")
        .select(struct(*ROW_KEY).alias(key_col))
    )
    # Add the key as a column so that the window and the join share one shuffle of the texts.
    keyed = docs.withColumn(key_col, struct(*row_key_columns()))
    window = Window.partitionBy(key_col).orderBy(
        to_json(struct("*").dropFields("text"))
    )
    deduplicated = keyed.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) == 1
    )
    return deduplicated.join(
        checkpoint_and_release_shuffles(duplicates.distinct()), key_col, "anti"
    ).drop(key_col, rank_col)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    # Broadcast a fresh copy: each worker generates the permutations once and frees them with the copy after this step.
    broadcast_config = texts.sparkSession.sparkContext.broadcast(replace(similarity))

    @arrow_batch_udf(_SIGNED)
    def compute_minhash(batch: pa.Array) -> pa.Array:
        similarity = broadcast_config.value
        sets = similarity.shingle_sets(batch)
        buckets = similarity.buckets(
            np.stack([similarity.signature(shingles) for shingles in sets])
        )
        fields = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            as_lists(
                buckets.ravel().view(np.int64),
                np.arange(len(sets) + 1) * similarity.bands,
            ),
        ]
        return pa.StructArray.from_arrays(fields, type=_SIGNED)

    return with_struct_fields(texts, compute_minhash("text")).drop("text")


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_batch_udf(_HASHES)
    def shingle(batch: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(batch)
        return as_lists(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .select("node", shingle("text").alias("shingles"))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes. A node's centrality is the total size of its shared buckets."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    shared = members.join(
        checkpoint_and_release_shuffles(
            members.groupBy("bucket").count().where("count > 1")
        ),
        "bucket",
    )
    return shared.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )


def _pair_with_bucket_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub, the node with the highest centrality."""
    hubs = checkpoint_and_release_shuffles(
        members.groupBy("bucket").agg(
            expr("max_by(node, (centrality, -n_shingles, -node)) AS a")
        )
    )
    return (
        members.join(hubs, "bucket")
        .where("node != a")
        .selectExpr("a", "node AS b")
        .distinct()
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    joined = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    n_shared = size(array_intersect("set_a", "set_b")).cast("long")
    min_percent = similarity.min_percent
    is_similar = (100 + min_percent) * n_shared >= min_percent * (
        size("set_a").cast("long") + size("set_b")
    )
    return joined.where(is_similar).drop("set_a", "set_b")


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes, with their components, of buckets that have unverified pairs and span multiple components."""
    members = relabel_components(
        members.where("count > 2").selectExpr("bucket", "node", "node AS component"),
        components,
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return (
        members.join(checkpoint_and_release_shuffles(mixed_buckets), "bucket", "semi")
        .select("node", "component")
        .distinct()
    )


def _find_cross_component_pairs(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    Shingles that occur in exactly the same sets form one weighted token, and each set orders its tokens by ascending
    frequency. A token's ``reach`` is the number of shingles from that token onward, so the reach of two sets' rarest
    shared token bounds their overlap. Tokens with too little reach to meet the threshold are pruned. This excludes
    boilerplate, which is frequent and therefore sorts last.
    """
    min_percent = similarity.min_percent
    postings = sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    tokens = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("token"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    cross_postings = postings.join(
        checkpoint_and_release_shuffles(tokens.where("crosses")), "shingle"
    )
    weighted = cross_postings.groupBy(
        "node", "component", "size", "holders", "token"
    ).count()
    max_overlap = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("holders"), "token")
    )
    prefixes = weighted.select(
        "token", "component", "size", max_overlap.alias("reach"), "node"
    )
    prefixes = checkpoint_and_release_shuffles(
        prefixes.where(f"100 * reach >= {min_percent} * size")
    )

    # The filter depends only on these columns, so deduplicating on them reduces a large component to a few rows.
    keys_a, keys_b = (
        ["token", f"component_{side}", f"size_{side}", f"reach_{side}"] for side in "ab"
    )
    smaller = prefixes.where(
        f"{100 + min_percent} * reach >= {2 * min_percent} * size"
    ).toDF(*keys_a, "a")
    larger = prefixes.toDF(*keys_b, "b")
    candidate_keys = (
        smaller.select(keys_a)
        .distinct()
        .join(larger.select(keys_b).distinct(), "token")
        .where(
            "component_a != component_b AND (size_a < size_b OR size_a = size_b AND component_a < component_b)"
        )
        .where(
            f"{100 + min_percent} * least(reach_a, reach_b) >= {min_percent} * (size_a + size_b)"
        )
    )
    pairs = candidate_keys.join(smaller, keys_a).join(larger, keys_b)
    return pairs.select("a", "b", "component_a", "component_b").distinct()
