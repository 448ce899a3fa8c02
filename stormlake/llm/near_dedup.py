"""Near-duplicate detection with bottom-k MinHash sketches, verified against the full shingle sets.

1. Sketch each text as the k smallest hashes of its shingles. Documents with identical shingle sets
   are collapsed into one node.
2. Add each node to the posting lists of its rarest sketch values, using enough values that any two
   similar nodes share a list. Boilerplate is frequent, so it is rarely indexed.
3. Within each list, merge pairs with a high estimated similarity into a candidate group (``family``).
4. Split lists or groups too large for one task by prefix filtering on the full sets, which separates
   pages that only share a template. For nodes that remain connected, estimate similarity in blocks.
5. Compute exact similarities within each group, then find the connected components of the matches.

Tasks emit spanning forests instead of all pairs, so a group of n duplicates yields fewer than n rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.llm.columns import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    with_arrow_columns,
    chunk_slices,
    lengths,
    build_list_array,
    sizes_to_offsets,
)
from stormlake.llm.graph import (
    EDGE_SCHEMA,
    connected_components,
    build_edge_batch,
    spanning_forest_edges,
)
from stormlake.llm.groups import GroupFunction, map_groups, aggregate_for_skew_join
from stormlake.llm.shingles import (
    min_sketch_overlap,
    estimated_jaccard,
    intersection_sizes,
    shingle_sets,
)
from stormlake.llm.workspace import Workspace, open_workspace

# Select the document with the smallest id, ordering nulls last.
_CANONICAL_DOCUMENT_SQL = "min(struct(document.doc_id IS NULL, document)).document"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and task sizing for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. There are no false positives, and a true match is missed with probability at most
    ``miss_chance``. ``block_documents`` and ``block_bytes`` are approximate limits on the blocks that a
    task compares; neither they nor ``edges_per_task`` affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9
    block_documents: int = 1_000
    block_bytes: int = 8 << 20
    edges_per_task: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_overlap < 1
        ):
            raise ValueError(
                "shingles need a word, and the sketch must be large enough for the similarity"
            )

    @property
    def min_overlap(self) -> int:
        """Minimum number of values shared by full-size sketches of matching documents, up to ``miss_chance``."""
        return min_sketch_overlap(
            self.sketch_size, self.min_percent / 100, self.miss_chance
        )

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's byte length and the size, digest and sketch of its shingle set."""
        sets = shingle_sets(texts, self.shingle_words)
        sketches = [shingles[: self.sketch_size] for shingles in sets]
        return {
            "n_bytes": lengths(texts),
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
            "sketch": build_list_array(
                [len(sketch) for sketch in sketches], np.concatenate(sketches)
            ),
        }

    def full_sets(self, texts: pa.Array) -> dict:
        """Return the full set of shingle hashes for each text."""
        sets = shingle_sets(texts, self.shingle_words)
        return {
            "shingles": build_list_array(
                [len(shingles) for shingles in sets], np.concatenate(sets)
            )
        }

    def likely_links(
        self, rows: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the candidate matches in each group, based on estimated similarity."""
        nodes = rows["node"].to_numpy()
        sketches = np.split(
            rows["sketch"].flatten().to_numpy(),
            sizes_to_offsets(lengths(rows["sketch"]))[1:-1],
        )
        threshold = min(self.min_overlap / self.sketch_size, self.min_percent / 100)
        edges = []
        for start, end in zip(group_offsets, group_offsets[1:]):
            estimates = estimated_jaccard(sketches[start:end], self.sketch_size)
            edges.append(
                spanning_forest_edges(nodes[start:end], estimates >= threshold)
            )
        yield build_edge_batch(edges)

    def true_links(
        self, rows: pa.RecordBatch, cells: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the verified matches of each cell's probe rows, which must come first."""
        nodes = rows["node"].to_numpy()
        is_probe = np.asarray(rows["probe"])
        texts = rows["data"]
        set_iter = chain.from_iterable(
            shingle_sets(texts[chunk], self.shingle_words)
            for chunk in chunk_slices(texts)
        )
        edges = []
        for start, end in zip(cells, cells[1:]):
            sets, num_probes = list(islice(set_iter, end - start)), int(
                is_probe[start:end].sum()
            )
            sizes = np.array([len(shingles) for shingles in sets])
            overlaps = intersection_sizes(sets, num_probes)
            is_match = 100 * overlaps >= self.min_percent * (
                sizes[:num_probes, None] + sizes - overlaps
            )
            edges.append(spanning_forest_edges(nodes[start:end], is_match))
        yield build_edge_batch(edges)


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it
    equals ``doc_id``. Texts that are null or have no words match nothing. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Very long texts are compared in full,
    and duplicate input rows each produce an output row.
    """
    return _with_canonical_documents(docs, minhash).selectExpr(
        "document.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "document.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all of its columns.

    Documents without words are kept, but rows with the same id and text are always deduplicated.
    """
    duplicates = (
        _with_canonical_documents(docs, minhash)
        .filter("document != keeper")
        .select("document")
    )
    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS row")
    return (
        keyed.groupBy("document")
        .agg(*named_columns(row="first(row)"))
        .join(duplicates, "document", "left_anti")
        .select("row.*")
    )


def _with_canonical_documents(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``document, n_shingles, keeper`` per row, where ``keeper`` is its component's canonical document."""
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document", f"{TEXT_BYTES} AS data")
    schema = "n_bytes bigint, n_shingles bigint, digest string, sketch array<bigint>"
    with open_workspace(docs.sparkSession, "minhash") as workspace:
        sketches = workspace.store(
            with_arrow_columns(texts, schema, minhash.sketch, "data").drop("data")
        )
        nodes = workspace.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                *named_columns(
                    document=_CANONICAL_DOCUMENT_SQL,
                    n_bytes="max(n_bytes)",
                    sketch="first(sketch)",
                )
            )
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        members = _build_candidate_groups(nodes, texts, minhash, workspace)
        labels = _find_verified_components(
            members, "data", minhash.true_links, minhash, workspace
        )
        labelled = nodes.join(labels, "node", "left").selectExpr(
            "digest", "document", "coalesce(component, node) AS component"
        )
        canonical_docs = aggregate_for_skew_join(
            labelled, "component", *named_columns(keeper=_CANONICAL_DOCUMENT_SQL)
        )
        canonical_by_digest = labelled.join(canonical_docs, "component").select(
            "digest", "keeper"
        )
        return workspace.result(
            sketches.join(canonical_by_digest, "digest", "left").selectExpr(
                "document", "n_shingles", "coalesce(keeper, document) AS keeper"
            )
        )


def _build_candidate_groups(
    nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return ``node, family, n_bytes, data`` for candidate nodes. Matching nodes share a ``family``."""

    def assign_groups(edges: DataFrame) -> DataFrame:
        return connected_components(edges, workspace, minhash.edges_per_task).toDF(
            "node", "family"
        )

    candidates = assign_groups(_build_candidate_edges(nodes, minhash, workspace)).join(
        nodes.drop("digest", "sketch"), "node"
    )
    candidates = candidates.join(
        _count_blocks_per_group(candidates, "blocks", minhash), "family"
    )
    members = workspace.store(
        texts.dropDuplicates(["document"]).join(candidates, "document").drop("document")
    )
    small_groups, large_groups = (
        members.filter(condition).drop("blocks")
        for condition in ("blocks = 1", "blocks > 1")
    )
    if large_groups.isEmpty():
        return small_groups
    subgroups = assign_groups(_prefix_filter_edges(large_groups, minhash, workspace))
    sketches = workspace.store(
        subgroups.join(nodes.select("node", "n_bytes", "sketch"), "node")
    )
    refined_groups = _find_verified_components(
        sketches, "sketch", minhash.likely_links, minhash, workspace
    )
    return small_groups.unionByName(
        workspace.store(
            large_groups.drop("family").join(
                refined_groups.toDF("node", "family"), "node"
            )
        )
    )


def _rank_by_frequency(sets: DataFrame, column: str, workspace: Workspace) -> DataFrame:
    """Return ``node, size, value`` for shared values, ranked per node by ``commonness`` (1 is most frequent).

    Two sets that share n values still overlap after each drops its n - 1 most frequent values.
    """
    values = sets.selectExpr(
        "node", f"size({column}) AS size", f"explode({column}) AS value"
    )
    shared_values = workspace.store(
        values.groupBy("value")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    rank_expr = "row_number() OVER (PARTITION BY node ORDER BY holders DESC, value) AS commonness"
    return values.join(shared_values, "value").selectExpr("*", rank_expr)


def _prefix_filter_edges(
    members: DataFrame, minhash: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return materialized edges guaranteed to connect every matching pair through its rarest shared shingle.

    At similarity t, the overlap is at least a fraction t of the larger set and 2t / (1 + t) of the smaller
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    percent = minhash.min_percent
    sets = with_arrow_columns(
        members, "shingles array<bigint>", minhash.full_sets, "data"
    )
    postings = workspace.store(
        _rank_by_frequency(
            workspace.store(sets.select("node", "shingles")), "shingles", workspace
        )
        .filter(f"100L * commonness >= {percent}L * size")
        .selectExpr(
            "value",
            "node",
            f"{100 + percent}L * commonness >= {2 * percent}L * size AS as_smaller",
        )
    )
    hubs = aggregate_for_skew_join(
        postings.filter("as_smaller"), "value", *named_columns(hub="min(node)")
    )
    edges = (
        postings.join(hubs, "value")
        .filter("node != hub")
        .selectExpr("node AS left", "hub AS right")
    )
    return workspace.store(edges.distinct())


def _build_candidate_edges(
    nodes: DataFrame, minhash: MinHashConfig, workspace: Workspace
) -> DataFrame:
    """Return materialized edges that connect every matching pair of nodes, with few false positives."""
    min_overlap_expr = (
        f"least(ceil(size * {minhash.min_percent} / 100), {minhash.min_overlap})"
    )
    rare_values = _rank_by_frequency(nodes, "sketch", workspace).filter(
        f"commonness >= {min_overlap_expr}"
    )
    postings = workspace.store(rare_values.select("value", "node"))
    # Near duplicates share many posting lists, so deduplicate lists with identical members.
    posting_lists = (
        postings.groupBy("value")
        .agg(
            *named_columns(
                members="count(*)", hub="min(node)", signature="bit_xor(xxhash64(node))"
            )
        )
        .filter("members > 1")
        .groupBy("members", "hub", "signature")
        .agg(*named_columns(value="min(value)"))
    )
    deduped_postings = workspace.store(
        postings.join(posting_lists.drop("signature"), "value")
    )
    fits_in_block = f"members <= {minhash.block_documents}"
    with_sketches = (
        deduped_postings.filter(fits_in_block)
        .join(nodes, "node")
        .select("value", "node", "sketch")
    )
    # A list too long for one task becomes a large candidate group, whose similarities are estimated later.
    oversized_edges = deduped_postings.filter(
        f"NOT {fits_in_block} AND node != hub"
    ).select("node", "hub")
    estimated_edges = map_groups(
        with_sketches, "value", minhash.likely_links, EDGE_SCHEMA
    )
    return workspace.store(estimated_edges.union(oversized_edges).distinct())


def _count_blocks_per_group(
    members: DataFrame, output_column: str, minhash: MinHashConfig
) -> DataFrame:
    """Return the number of blocks needed for each ``family``."""
    num_blocks_expr = f"ceil(greatest(count(*) / {minhash.block_documents}, sum(n_bytes) / {minhash.block_bytes}))"
    return aggregate_for_skew_join(
        members, "family", *named_columns(**{output_column: f"int({num_blocks_expr})"})
    )


def _find_verified_components(
    members: DataFrame,
    column: str,
    compare: GroupFunction,
    minhash: MinHashConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node, component`` from the matches found by comparing ``column`` within each ``family``.

    Each group is hash-partitioned into blocks, and nodes are compared within each block. Groups with several
    blocks are partitioned again with a different seed, which connects a group of true duplicates in linear
    time. Nodes still outside the group's largest component are compared with every block, so no match is lost.
    """

    def compare_cells(cells: DataFrame) -> DataFrame:
        cells = cells.select("cell", "probe", "node", column)
        return workspace.store(
            map_groups(
                cells, "cell", compare, EDGE_SCHEMA, order=(cells["probe"].desc(),)
            )
        )

    multi_block_groups = workspace.store(
        _count_blocks_per_group(members, "blocks", minhash).filter("blocks > 1")
    )
    members = members.join(multi_block_groups, "family", "left").fillna({"blocks": 1})
    replicated = members.selectExpr(
        "*", "explode(sequence(0, int(blocks > 1))) AS deal"
    )
    cell_expr = "xxhash64(family, deal, pmod(xxhash64(node, deal), blocks)) AS cell"
    edges = compare_cells(replicated.selectExpr("*", cell_expr, "true AS probe"))
    labels = connected_components(edges, workspace, minhash.edges_per_task)
    if multi_block_groups.isEmpty():
        return labels

    large_groups = members.filter("blocks > 1")
    labelled = large_groups.join(labels, "node", "left").selectExpr(
        "family", "node", "n_bytes", "coalesce(component, node) AS component"
    )
    component_sizes = labelled.groupBy("family", "component").count()
    largest_components = aggregate_for_skew_join(
        component_sizes, "family", *named_columns(largest="max_by(component, count)")
    )
    remaining_nodes = workspace.store(
        labelled.join(largest_components, "family")
        .filter("component != largest")
        .select("family", "node", "n_bytes")
    )
    if remaining_nodes.isEmpty():
        return labels
    large_groups = large_groups.join(
        _count_blocks_per_group(remaining_nodes, "probe_blocks", minhash), "family"
    )
    probes = large_groups.join(remaining_nodes, "node", "left_semi").selectExpr(
        "*",
        "true AS probe",
        "pmod(xxhash64(node), probe_blocks) AS own",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    targets = large_groups.selectExpr(
        "*",
        "false AS probe",
        "explode(sequence(0L, probe_blocks - 1)) AS own",
        "pmod(xxhash64(node), blocks) AS other",
    )
    cross_block_edges = compare_cells(
        probes.unionByName(targets).selectExpr(
            "*", "xxhash64(family, own, other) AS cell"
        )
    )
    return connected_components(
        edges.union(cross_block_edges), workspace, minhash.edges_per_task
    )
