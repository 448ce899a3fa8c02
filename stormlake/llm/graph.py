"""Distributed connected components for large or skewed graphs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.llm.words import combine_hashes
from stormlake.llm.workspace import Workspace
from stormlake.operators.components import label_connected_components

EDGE_SCHEMA = "left bigint, right bigint"


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int, level: int = 0
) -> DataFrame:
    """Return ``node, component`` for materialized ``left, right`` edges, labelling each component by a member.

    Edges are hash-partitioned evenly regardless of node degree, and each task contracts its own subgraph.
    Conflicting labels for the same node form a smaller graph, which is solved recursively. Labels are
    re-randomized at each level, so the graph shrinks by a constant factor in expectation.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        return _contract_edges(level, partition)

    num_tasks = edges.count() // edges_per_task + 1
    grouped_edges = edges.selectExpr(
        "left", "right", f"pmod(xxhash64(left, right), {num_tasks}) AS task"
    ).groupBy("task")
    local_labels = workspace.store(
        grouped_edges.applyInArrow(contract_partition, "node bigint, component bigint")
    )
    if num_tasks == 1:
        return local_labels
    min_labels = workspace.store(
        local_labels.groupBy("node").agg(*named_columns(chosen="min(component)"))
    )
    conflict_edges = (
        local_labels.join(min_labels, "node")
        .filter("component != chosen")
        .selectExpr("component AS left", "chosen AS right")
    )
    merged_labels = connected_components(
        workspace.store(conflict_edges.distinct()), workspace, edges_per_task, level + 1
    )
    relabelled = min_labels.join(
        merged_labels.withColumnRenamed("node", "chosen"), "chosen", "left"
    )
    return workspace.store(
        relabelled.selectExpr("node", "coalesce(component, chosen) AS component")
    )


def spanning_forest_edges(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return ``left, right`` edges, fewer than the nodes, with the same components as the adjacency matrix."""
    roots = label_connected_components(len(nodes), *np.nonzero(adjacency))
    return np.stack([nodes, nodes[roots]], axis=1)[roots != np.arange(len(nodes))]


def build_edge_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    """Concatenate results of ``spanning_forest_edges`` into one record batch."""
    left, right = np.concatenate(edge_arrays).T
    return pa.record_batch({"left": left, "right": right})


def _contract_edges(level: int, edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["left"], edges["right"]]), return_inverse=True
    )
    permutation = np.argsort(combine_hashes(nodes.view(np.uint64), np.uint64(level)))
    roots = label_connected_components(
        len(nodes), *np.split(np.argsort(permutation)[endpoints], 2)
    )
    return pa.table(
        {"node": nodes[permutation], "component": nodes[permutation[roots]]}
    )
