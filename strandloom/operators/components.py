"""Connected components of per-sample graphs, and graph-based partitioning into work units."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.operators.ordering import number_rows
from strandloom.runtime.limits import TASK_ROWS
from strandloom.runtime.scratch import (
    drop_scratch_tables,
    materialize,
    materialize_with_count,
)

_NODE_KEY = ["sample_name", "node"]


def compute_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component. Indexes are 0-based."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _label_in_task(edges: pa.Table) -> pa.Table:
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    node_ids = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    return pa.table(
        {
            "sample_name": pa.repeat(edges["sample_name"][0], len(node_ids)),
            "node": node_ids,
            "component": node_ids.take(
                compute_component_labels(len(node_ids), src, dst)
            ),
        }
    )


def _samples_fit_in_task(df: DataFrame, row_count: int) -> bool:
    limit = TASK_ROWS.of(df)
    return (
        row_count <= limit
        or df.groupBy("sample_name").count().filter(f"count > {limit}").isEmpty()
    )


def _elect_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Assign each node a ``leader``: the node with the smallest hash among itself and its neighbours."""
    candidates_expr = (
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, candidate)"
    )
    return (
        edges.selectExpr("sample_name", candidates_expr)
        .groupBy(*_NODE_KEY)
        .agg(*exprs(f"min_by(candidate, xxhash64({salt}, candidate)) AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            leaders.toDF("sample_name", endpoint, f"{endpoint}_leader"),
            ["sample_name", endpoint],
        )
    return (
        edges.filter("src_leader != dst_leader")
        .selectExpr(
            "sample_name",
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
        )
        .distinct()
    )


def _contract_graph(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Contract the graph until each sample fits in one task. Return its edges and each pass's leader table.

    Nodes merge into randomly chosen neighbours (Boegeholz et al. 2020). Each pass shrinks the graph by a
    constant factor, regardless of its diameter.
    """
    edges, edge_count = materialize_with_count(
        edges.select("sample_name", "src", "dst")
    )
    leader_tables = []
    while not _samples_fit_in_task(edges, edge_count):
        leader_tables.append(
            materialize(_elect_leaders(edges, salt=len(leader_tables)))
        )
        previous_edges = edges
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, leader_tables[-1])
        )
        drop_scratch_tables(previous_edges)
    return edges, leader_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``sample_name``, ``src``, ``dst``) with its
    ``component``: the smallest node reachable from it.

    The graph is contracted until each sample's remaining edges can be processed in a single task.
    """
    edges, leader_tables = _contract_graph(edges)
    node_type = edges.schema["src"].dataType.simpleString()
    schema = f"sample_name string, node {node_type}, component {node_type}"
    labels = edges.groupBy("sample_name").applyInArrow(_label_in_task, schema)
    if not leader_tables:
        return labels
    for leaders in reversed(leader_tables):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(
            leader_labels, ["sample_name", "leader"], "left"
        ).selectExpr(*_NODE_KEY, "coalesce(component, leader) AS component")
    labels = materialize(labels)
    drop_scratch_tables(edges, *leader_tables)
    min_nodes = labels.groupBy("sample_name", "component").agg(
        *exprs("min(node) AS smallest")
    )
    return labels.join(min_nodes, ["sample_name", "component"]).selectExpr(
        *_NODE_KEY, "smallest AS component"
    )


def _build_star_edges(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Connect each node to the smallest node with the same link value, avoiding all-pairs edges on hot keys."""
    node_links = df.selectExpr(
        "sample_name", f"{node_col} AS src", f"{link_col} AS link"
    )
    hubs = node_links.groupBy("sample_name", "link").agg(*exprs("min(src) AS dst"))
    return (
        node_links.join(hubs, ["sample_name", "link"])
        .filter("src != dst")
        .drop("link")
        .distinct()
    )


def find_linked_components(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Find the connected components of ``node_col`` values that are linked by a shared ``link_col`` value."""
    return connected_components(
        _build_star_edges(df, node_col, link_col)
    ).withColumnRenamed("node", node_col)


def _dfs_order_in_task(edges: pa.Table) -> pa.Table:
    """Return each node's position in a depth-first traversal as ``turn``."""
    neighbours = defaultdict(list)
    for src, dst in sorted(zip(edges["src"].to_pylist(), edges["dst"].to_pylist())):
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    stack, visited = list(neighbours), []
    while stack:
        if (node := stack.pop()) in neighbours:
            visited.append(node)
            stack += neighbours.pop(node)
    sample_names = pa.repeat(edges["sample_name"][0], len(visited))
    return pa.table(
        {"sample_name": sample_names, "node": visited, "turn": np.arange(len(visited))}
    )


def partition_by_locality(
    df: DataFrame, node_col: str, link_col: str, unit_size: int
) -> DataFrame:
    """Add a ``unit`` column that groups about ``unit_size`` mostly nearby nodes, and at most twice as many.

    The graph is contracted into clusters, which are ordered by a depth-first traversal. Unit boundaries fall
    between clusters; a cluster is split only if it is larger than a unit.
    """
    edges, leader_tables = _contract_graph(
        _build_star_edges(df, f"xxhash64({node_col})", link_col)
    )
    schema = "sample_name string, node bigint, turn bigint"
    dfs_order = edges.groupBy("sample_name").applyInArrow(_dfs_order_in_task, schema)
    paths = dfs_order.selectExpr(*_NODE_KEY, "array(turn) AS path")
    for leaders in reversed(leader_tables):
        leader_paths = leaders.join(
            paths.withColumnRenamed("node", "leader"), ["sample_name", "leader"], "left"
        )
        paths = leader_paths.selectExpr(
            *_NODE_KEY, "array_append(coalesce(path, array(leader)), node) AS path"
        )
    ordered_nodes = materialize(
        number_rows(paths, ["sample_name"], ["path"], "turn").selectExpr(
            *_NODE_KEY, "path[0] AS cluster", "turn"
        )
    )
    cluster_key = ["sample_name", "cluster"]
    cluster_ranges = ordered_nodes.groupBy(cluster_key).agg(
        *exprs("min(turn) AS first", "count(*) AS nodes")
    )
    units = ordered_nodes.join(cluster_ranges, cluster_key).selectExpr(
        *_NODE_KEY, f"if(nodes <= {unit_size}, first, turn) DIV {unit_size} AS unit"
    )
    hashed = df.selectExpr("*", f"xxhash64({node_col}) AS node")
    return hashed.join(units, _NODE_KEY, "left").selectExpr(
        *df.columns, "coalesce(unit, 0) AS unit"
    )


@dataclass(frozen=True)
class WorkUnits:
    """Rows partitioned for an algorithm that must process whole components.

    ``bounded`` has a ``unit`` column; each (sample, unit) group fits in one task.
    ``oversized`` holds any components too large for one task, with a ``component`` column.
    """

    bounded: DataFrame
    oversized: DataFrame | None


def partition_by_component(df: DataFrame, node_col: str, link_col: str) -> WorkUnits:
    """Hash-partition the components from :func:`find_linked_components` into units of up to about ``taskRows`` rows.

    Every sample is distributed over at least as many units as there are cores, regardless of its row count.
    """
    staged, row_count = materialize_with_count(df)
    limit = TASK_ROWS.of(df)
    key = ["sample_name", "component"]
    oversized = None
    labelled = staged.join(
        find_linked_components(staged, node_col, link_col),
        ["sample_name", node_col],
        "left",
    ).selectExpr(*df.columns, f"coalesce(component, {node_col}) AS component")
    if row_count > limit:
        labelled = materialize(labelled)
        drop_scratch_tables(staged)
        oversized_keys, num_oversized = materialize_with_count(
            labelled.groupBy(*key).count().filter(f"count > {limit}")
        )
        if num_oversized:
            oversized = labelled.join(oversized_keys, key, "left_semi")
            labelled = labelled.join(oversized_keys, key, "left_anti")
    num_units = max(
        ceil(row_count / limit), df.sparkSession.sparkContext.defaultParallelism
    )
    unit_expr = f"pmod(xxhash64(component), {num_units}) AS unit"
    return WorkUnits(labelled.selectExpr(*df.columns, unit_expr), oversized)
