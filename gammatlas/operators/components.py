"""Connected components for general graphs and for adjacent nodes on a mesh."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    shiftright,
    xxhash64,
)

from gammatlas.operators.blocks import Block, BlockLayout, map_blocks
from gammatlas.operators.groups import Arrays, map_groups
from gammatlas.operators.lookup import LookupTable
from gammatlas.sources.workspace import materialize, materialize_with_metrics, release

BLOCK_NODES = 128
TASK_EDGES = 1_000_000


def node_id() -> Column:
    """Encode a node as a unique bigint that sorts by `node_i`, then `node_j`."""
    return col("node_i").cast("long") * 2**32 + col("node_j") + 2**31


def decode_node_id(id_col: str) -> tuple[Column, Column]:
    """Decode a `node_id` into its row and column indices."""
    return shiftright(id_col, 32), pmod(id_col, lit(2**32)) - 2**31


def label_grid_components(
    nodes: DataFrame, footprint: np.ndarray, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Add `component`, the smallest `node_id` in each node's connected component.

    Two nodes are adjacent if one lies in the other's `footprint`, a symmetric mask centred on it.
    Each block is labelled locally first, so only labels that cross a block boundary are merged globally.
    """
    layout = BlockLayout(
        block_nodes, (footprint.shape[0] // 2, footprint.shape[1] // 2)
    )
    nodes_with_id = nodes.withColumn("id", node_id())

    def label_block(block: Block) -> Arrays:
        ids, edges = block.nodes["id"], []
        for centres, windows in block.surroundings(np.arange(1, len(ids) + 1)):
            row, offset = np.nonzero(windows * footprint.ravel())
            edges.append([centres[row], windows[row, offset] - 1])
        is_owned = np.isin(np.arange(len(ids)), block.owned)
        return {
            **block.nodes,
            "label": min_component_labels(ids, *np.hstack(edges)),
            "is_owned": is_owned,
        }

    schema = (
        f"{nodes_with_id.schema.toNullable().toDDL()}, label bigint, is_owned boolean"
    )
    labelled = materialize(map_blocks(nodes_with_id, layout, label_block, schema))
    owned = labelled.filter("is_owned")
    halo_labels = labelled.filter(~col("is_owned")).select(
        "id", col("label").alias("abroad")
    )
    merged_labels = connected_components(
        owned.join(halo_labels, "id").select("label", "abroad")
    )
    component = coalesce("component", "label").alias("component")
    relabelled = owned.join(merged_labels, col("label") == col("vertex"), "left")
    return relabelled.select(*nodes.columns, component)


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return each non-isolated `vertex` with its `component`, the smallest vertex connected to it.

    `edges` must have two bigint columns. Edges are hash-partitioned into groups of about
    `task_edges`, and each local component is contracted to one root. Vertices with multiple roots
    link those roots in a smaller graph, which is contracted recursively until no edges remain.
    """
    return _contract_graph(edges, task_edges, depth=0)


def min_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest label in each vertex's connected component.

    `labels` must be distinct. `src` and `dst` hold the edge endpoints as indices into `labels`.
    """
    order = np.argsort(labels)
    rank = np.argsort(order)
    src = rank[src]
    dst = rank[dst]
    root = np.arange(len(labels))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return labels[order][root[rank]]


def _contract_graph(edges: DataFrame, task_edges: int, depth: int) -> DataFrame:
    """Label each component with a representative vertex, which at depth 0 is the smallest."""
    canonical_edges = (
        edges.toDF("a", "b").select(least("a", "b"), greatest("a", "b")).toDF("a", "b")
    )
    distinct_edges = canonical_edges.filter(col("a") != col("b")).distinct()
    edges, n_edges = materialize_with_metrics(distinct_edges, count("*"))
    roots = _find_local_roots(edges, n_edges // task_edges + 1, depth)
    per_vertex = roots.groupBy("vertex").agg(
        min_by("root", _root_priority("root", depth)).alias("leader"),
        (F.min("root") != F.max("root")).alias("is_split"),
    )
    leaders, n_split = materialize_with_metrics(per_vertex, count_if("is_split"))
    if not n_split:
        release(edges)
        return leaders.select("vertex", col("leader").alias("component"))

    contracted_edges = roots.join(leaders.filter("is_split"), "vertex").select(
        "root", "leader"
    )
    leader_groups = _contract_graph(contracted_edges, task_edges, depth + 1).toDF(
        "leader", "group"
    )
    joined = LookupTable(leader_groups, ["leader"]).join(leaders, "left")
    groups = materialize(
        joined.select("vertex", coalesce("group", "leader").alias("group"))
    )
    release(edges, leaders)
    if depth:
        return groups.toDF("vertex", "component")
    component_ids = groups.groupBy("group").agg(F.min("vertex").alias("component"))
    return LookupTable(component_ids, ["group"]).join(groups).drop("group")


def _root_priority(vertex_col: str, depth: int) -> Column:
    """Return the sort key for root selection; the vertex with the lowest value becomes the root.

    Rehashing at each recursion level shrinks the graph by a constant fraction, whatever its topology.
    """
    return xxhash64(lit(depth), vertex_col) if depth else col(vertex_col)


def _find_local_roots(edges: DataFrame, n_partitions: int, depth: int) -> DataFrame:
    """Hash-partition the edges and return each `vertex` with its `root` within each partition."""

    def find_roots(_: dict, partition: Arrays) -> Arrays:
        ranks, first_indices, endpoints = np.unique(
            partition["ranks"], return_index=True, return_inverse=True
        )
        vertices = partition["ends"].ravel()[first_indices]
        roots = min_component_labels(np.arange(len(ranks)), *endpoints.reshape(-1, 2).T)
        return {"vertex": vertices, "root": vertices[roots]}

    partitioned_edges = edges.select(
        pmod(xxhash64("a", "b"), lit(n_partitions)).alias("part"),
        array("a", "b").alias("ends"),
        array(_root_priority("a", depth), _root_priority("b", depth)).alias("ranks"),
    )
    return map_groups(
        partitioned_edges, ["part"], find_roots, "vertex bigint, root bigint"
    )
