"""Distributed connected components of an edge list, without collecting a component onto one machine."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from skyloom.llm.rows import get_num_partitions
from skyloom.operators.groups import join_skewed_groups
from skyloom.workspace import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BLOCK = 1_000_000


class UnionFind:
    """Union-find over the distinct elements of ``values``. Nodes are referenced by their index in ``values``."""

    def __init__(self, values: np.ndarray) -> None:
        self._nodes, self._node_at = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the values at each pair of indices."""
        left = self._node_at[left]
        right = self._node_at[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its component."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {
                "node": self._nodes[non_roots],
                "root": self._nodes[self._roots[non_roots]],
            }
        )


def _contract_edges(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each block of edges with a star forest that has the same connected components."""

    def contract_block(block: np.ndarray) -> pa.RecordBatch:
        union_find = UnionFind(block.ravel())
        union_find.join(*np.arange(block.size).reshape(block.shape))
        return union_find.stars()

    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= block_size:
            yield contract_block(buffer[:, :block_size])
            buffer = buffer[:, block_size:]
    yield contract_block(buffer)


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) as (node, is_below)")
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("max(is_below) = 1 and count(*) > 1 as is_inner")
    )
    return nodes_df.filter("is_inner").isEmpty()


def _get_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_skewed_groups(
        edges_df,
        _get_min_neighbors(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_skewed_groups(edges_df, _get_min_neighbors(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def connected_components(
    edges_df: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given edges as two integer columns, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration contracts blocks of ``block_size`` edges within tasks, then merges
    them with a large-star and a small-star step (Kiveris et al., 2014), so even long chains converge quickly.
    """
    edges_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(greatest(a, b)) node", "bigint(least(a, b)) root")
    )
    while True:
        edges_df = materialize(edges_df)
        coalesced_df = edges_df.coalesce(
            get_num_partitions(edges_df.count(), block_size)
        )
        edges_df = materialize(
            coalesced_df.mapInArrow(
                functools.partial(_contract_edges, block_size), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))
