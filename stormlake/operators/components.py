"""Connected components for graphs whose edges are ordered by step, such as consecutive scans."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.sources.storage import materialize

STEPS_PER_BUCKET = 64


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given edge endpoints."""
    root = np.arange(num_nodes)
    while len(left):
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
    return root


def label_temporal_components(
    edges: DataFrame, key: str, steps_per_bucket: int = STEPS_PER_BUCKET
) -> DataFrame:
    """Label each node in a ``key, step, left, right`` edge list with the smallest node in its component.

    Returns ``key, node, root``. All columns are bigint, and steps start at 0. Each bucket of consecutive
    steps is labelled within one task. If a node appears in two buckets, its two labels become an edge
    in a much smaller graph, which uses the buckets as steps and is solved recursively. A chain of any
    length therefore takes a logarithmic number of passes and never has to fit in a single task.
    """
    buckets = edges.groupBy(
        *named_columns(key=key, step=f"step div {steps_per_bucket}")
    ).agg(*named_columns(edges="collect_set(struct(left, right))"))
    bucket_labels = materialize(
        buckets.mapInArrow(
            _label_buckets, "key bigint, step bigint, node bigint, root bigint"
        ),
        "components",
    )
    labels = bucket_labels.groupBy("key", "node").agg(*named_columns(root="min(root)"))
    conflicts = (
        bucket_labels.selectExpr("key", "step", "node", "root AS left")
        .join(labels.withColumnRenamed("root", "right"), ["key", "node"])
        .filter("left != right")
    )
    if not conflicts.isEmpty():
        merged_labels = label_temporal_components(conflicts, "key", steps_per_bucket)
        labels = labels.join(
            merged_labels.selectExpr("key", "node AS root", "root AS final_root"),
            ["key", "root"],
            "left",
        ).selectExpr("key", "node", "coalesce(final_root, root) AS root")
    return labels.withColumnRenamed("key", key)


def _label_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label all buckets in a batch as one graph, keying nodes by (bucket, node) to keep buckets independent."""
    for batch in batches:
        edges = batch["edges"].flatten()
        edge_bucket = np.repeat(
            np.arange(batch.num_rows), batch["edges"].value_lengths().to_numpy()
        )
        endpoints = np.concatenate(
            [edges.field("left").to_numpy(), edges.field("right").to_numpy()]
        )
        node_ids, node_idx = np.unique(endpoints, return_inverse=True)
        composite_ids, composite_idx = np.unique(
            np.tile(edge_bucket, 2) * len(node_ids) + node_idx, return_inverse=True
        )
        bucket = composite_ids // len(node_ids)
        nodes = node_ids[composite_ids % len(node_ids)]
        roots = nodes[
            label_connected_components(len(nodes), *np.split(composite_idx, 2))
        ]
        key = batch["key"].take(bucket)
        step = batch["step"].take(bucket)
        yield pa.record_batch({"key": key, "step": step, "node": nodes, "root": roots})
