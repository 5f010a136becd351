"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tidegauge.llm.batches import mix64
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the ID of a representative node.

    Each task processes about ``edges_per_task`` edges, regardless of degree skew, and contracts each local component to
    one node. Nodes shared across partitions connect these into a smaller graph, which is contracted in the same way.
    """
    prepare_workers(edges_df.sparkSession)
    edges_df = checkpoint_and_release_shuffles(edges_df.select("a", "b"))
    mappings = []
    while True:
        num_tasks = math.ceil(edges_df.count() / edges_per_task)
        # The final iteration is only correct if all remaining edges are in a single partition.
        partitioned_df = (
            edges_df.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges_df.coalesce(1)
        )
        roots_df = checkpoint_and_release_shuffles(
            partitioned_df.mapInArrow(
                partial(_contract_local_components, seed=len(mappings)),
                "node long, root long, priority long",
            )
        )
        if num_tasks <= 1:
            break
        mappings.append(
            checkpoint_and_release_shuffles(
                roots_df.groupBy("node").agg(
                    min_by("root", "priority").alias("component")
                )
            )
        )
        cross_partition_df = roots_df.join(mappings[-1], "node").where(
            "root != component"
        )
        edges_df = checkpoint_and_release_shuffles(
            cross_partition_df.selectExpr("component AS a", "root AS b").distinct()
        )
    components_df = roots_df.selectExpr("node", "root AS component")
    for mapping_df in reversed(mappings):
        components_df = checkpoint_and_release_shuffles(
            relabel_components(mapping_df, components_df)
        )
    return components_df


def relabel_components(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Remap each row's ``component`` through a node-to-component mapping, leaving unmatched labels unchanged."""
    joined_df = df.join(
        mapping_df.selectExpr("node AS component", "component AS merged"),
        "component",
        "left",
    )
    return joined_df.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the root of its local component: the node with the lowest random priority."""
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    endpoint_priorities = mix64(mix64(endpoints) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, node_indices = np.unique(
        endpoint_priorities, return_index=True, return_inverse=True
    )
    parent = np.arange(len(priorities))
    while not np.array_equal(
        left := parent[node_indices[::2]], right := parent[node_indices[1::2]]
    ):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parent], "priority": priorities[parent]}
    )
