"""Even-sized shards that co-locate linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start evenly distributed. Each round proposes moving them to the shard that holds most of their
neighbours and accepts as many moves as shard capacity allows. Unlinked documents are assigned last to balance the
shard sizes.
"""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from skyloom.errors import require
from skyloom.llm.rows import compact_partitions, distinct_documents, identity
from skyloom.operators.groups import (
    broadcast_if_small,
    join_skewed_groups,
    with_row_number,
    with_running_totals,
)
from skyloom.operators.reshape import create_small_dataframe
from skyloom.workspace import materialize

log = logging.getLogger(__name__)

IMBALANCE_TOLERANCE = 0.005
MAX_ROUNDS = 20

_MOVE_BUCKETS = 1 << 15
_MOVE_KEYS = ["shard", "target", "lot"]


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> np.ndarray:
    loads = np.zeros(n_shards, np.int64)
    for shard, load in assignments.groupBy("shard").sum("size").collect():
        loads[shard] = load
    return loads


def _assign_balanced_shards(
    nodes: DataFrame, n_nodes: int, total_size: int, loads: np.ndarray
) -> DataFrame:
    """Assign each node a ``shard`` in hash order, filling the least-loaded shards to the same target load."""
    target_load = np.min(
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    )
    boundaries = lit(np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()).cast(
        "array<double>"
    )
    running_totals = with_running_totals(
        nodes, [], [xxhash64("node"), "node"], ["size"]
    )
    shard = F.size(
        F.filter(
            boundaries,
            lambda boundary: boundary <= col("size_through") - col("size") / 2,
        )
    )
    return compact_partitions(
        running_totals.select("node", "size", shard.alias("shard")), n_nodes
    )


def _join_node_attributes(
    edges: DataFrame, endpoint_col: str, node_attrs: DataFrame, n_nodes: int
) -> DataFrame:
    """Join node attributes to one edge endpoint, handling skew from high-degree nodes."""
    return join_skewed_groups(
        edges,
        broadcast_if_small(node_attrs.withColumnRenamed("node", endpoint_col), n_nodes),
        [endpoint_col],
    )


def _propose_moves(edges: DataFrame, assignments: DataFrame, n_nodes: int) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own, with the difference as ``gain``."""
    neighbours = _join_node_attributes(
        edges, "other", assignments.selectExpr("node", "shard as target"), n_nodes
    )
    neighbour_counts = (
        neighbours.groupBy("node", "target")
        .count()
        .join(broadcast_if_small(assignments, n_nodes), "node")
    )
    counts_by_node = neighbour_counts.where("not is_resting").groupBy(
        "node", "size", "shard"
    )
    return counts_by_node.agg(
        expr(
            "max_by(target, shiftleft(count, 20) + pmod(hash(target), 1048576)) as target"
        ),
        expr("max(count) - sum(if(target = shard, count, 0)) as gain"),
        expr("sum(count) as degree"),
    ).where("gain > 0")


def _drop_conflicting_moves(
    edges: DataFrame, proposals: DataFrame, n_proposals: int
) -> DataFrame:
    """Drop moves into a shard that a higher-priority neighbour proposes to leave, so nodes do not swap forever."""
    priority_expr = "struct(gain, degree, xxhash64(node) as luck)"
    proposal_edges = _join_node_attributes(
        edges,
        "node",
        proposals.selectExpr("node", "target", f"{priority_expr} as own"),
        n_proposals,
    )
    pairs = _join_node_attributes(
        proposal_edges,
        "other",
        proposals.selectExpr("node", "shard", f"{priority_expr} as theirs"),
        n_proposals,
    )
    conflicting_nodes = (
        pairs.where("target = shard and theirs > own").select("node").distinct()
    )
    return proposals.join(
        broadcast_if_small(conflicting_nodes, n_proposals), "node", "left_anti"
    )


def select_feasible_moves(
    moves: pd.DataFrame, loads: np.ndarray, capacity: float
) -> np.ndarray:
    """Return a boolean mask of the moves (``shard``, ``target``, ``size``, ``gain``) that can be applied together.

    All moves are initially accepted so that opposite flows offset each other. While any shard would grow beyond
    ``capacity``, its incoming move with the lowest gain per unit of size is rejected.
    """
    source, target, size = (
        moves[name].to_numpy() for name in ("shard", "target", "size")
    )
    excess = loads - np.maximum(loads, capacity)
    np.add.at(excess, target, size)
    np.subtract.at(excess, source, size)
    incoming_moves = [[] for _ in loads]
    is_accepted = np.ones(len(moves), bool)
    for move in np.argsort(size / moves["gain"].to_numpy(), kind="stable"):
        incoming_moves[target[move]].append(move)
    while excess[overloaded_shard := excess.argmax()] > 0:
        move = incoming_moves[overloaded_shard].pop()
        is_accepted[move] = False
        excess[[overloaded_shard, source[move]]] += -size[move], size[move]
    return is_accepted


def _propagate_labels(
    edges: DataFrame,
    assignments: DataFrame,
    n_nodes: int,
    n_shards: int,
    capacity: int,
    max_rounds: int,
) -> DataFrame:
    """Reassign linked nodes, stopping early if no moves are proposed or none are accepted for two rounds in a row.

    Proposals for each shard pair are aggregated into a fixed number of buckets to bound the data collected to the
    driver. A node whose move is rejected skips the next round, so its neighbours can move to its shard instead.
    """
    assignments = assignments.withColumn("is_resting", lit(False))
    idle_rounds = 0
    for round_index in range(max_rounds):
        bucket = pmod(
            F.hash("node", lit(round_index)), lit(max(1, _MOVE_BUCKETS // n_shards**2))
        )
        proposals = compact_partitions(
            _propose_moves(edges, assignments, n_nodes).withColumn("lot", bucket),
            n_nodes,
        )
        if not (n_proposals := proposals.count()):
            break
        proposals = materialize(_drop_conflicting_moves(edges, proposals, n_proposals))
        moves = proposals.groupBy(_MOVE_KEYS).agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        moves = moves.toArrow().to_pandas().sort_values(_MOVE_KEYS)
        moves["is_granted"] = select_feasible_moves(
            moves, _compute_shard_loads(assignments, n_shards), capacity
        )
        log.info(
            "round %d: %d wishes, granted gain %d",
            round_index,
            n_proposals,
            moves["gain"][moves["is_granted"]].sum(),
        )
        idle_rounds = 0 if moves["is_granted"].any() else idle_rounds + 1
        if idle_rounds == 2:
            break
        schema = "shard int, target int, lot int, is_granted boolean"
        decisions = proposals.join(
            broadcast(
                create_small_dataframe(
                    edges.sparkSession, moves.to_dict("records"), schema
                )
            ),
            _MOVE_KEYS,
        )
        decisions = broadcast_if_small(
            decisions.select("node", "target", "is_granted"), n_proposals
        )
        updated_assignments = assignments.join(decisions, "node", "left").selectExpr(
            "node",
            "size",
            "if(is_granted, target, shard) as shard",
            "is_granted is false as is_resting",
        )
        assignments = compact_partitions(updated_assignments, n_nodes)
    return assignments.drop("is_resting")


def partition_graph(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int,
    tolerance: float = IMBALANCE_TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Assign a ``shard`` to each of ``nodes`` (unique ``node``, ``size``), given the two-column edge list ``links``.

    No move pushes a shard above the mean size by more than the fraction ``tolerance``. Edges to unknown nodes are
    ignored, and duplicate edges add weight.
    """
    require(
        n_shards >= 1 and tolerance >= 0,
        "need at least one shard and a slack that is not negative",
    )
    nodes = nodes.select("node", "size")
    n_nodes, total_size = nodes.agg(count("*"), F.sum("size")).first()
    assignments = nodes.withColumn("shard", lit(0)).where("false")
    if not n_nodes:
        return assignments.drop("size")
    edges = materialize(
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("stack(2, a, b, b, a) as (node, other)")
    )
    edges = compact_partitions(edges, edges.count())
    linked_nodes = broadcast_if_small(
        edges.selectExpr("node", "true as is_linked").distinct(), n_nodes
    )
    kind = (
        when(col("is_linked"), "linked")
        .when(col("size") > total_size / n_nodes, "large")
        .otherwise("small")
    )
    nodes = compact_partitions(
        nodes.join(linked_nodes, "node", "left").select(
            "node", "size", kind.alias("kind")
        ),
        n_nodes,
    )
    stats_by_kind = {
        kind: stats
        for kind, *stats in nodes.groupBy("kind")
        .agg(count("*"), F.sum("size"))
        .collect()
    }
    for kind in filter(stats_by_kind.get, ("linked", "large", "small")):
        new_assignments = _assign_balanced_shards(
            nodes.where(col("kind") == kind),
            *stats_by_kind[kind],
            _compute_shard_loads(assignments, n_shards),
        )
        if kind == "linked":
            new_assignments = _propagate_labels(
                edges,
                new_assignments,
                stats_by_kind[kind][0],
                n_shards,
                int((1 + tolerance) * total_size / n_shards),
                max_rounds,
            )
        assignments = assignments.unionByName(new_assignments)
    return assignments.drop("size")


def _build_duplicate_edges(nodes: DataFrame) -> DataFrame:
    """Connect each group of identical texts as a star graph, using one edge per duplicate instead of one per pair."""
    text_groups = nodes.groupBy("digest").agg(
        F.min("node").alias("centre"), count("*").alias("copies")
    )
    duplicate_groups = text_groups.where("copies > 1")
    return join_skewed_groups(
        nodes.select("node", "digest"), duplicate_groups, ["digest"]
    ).select("node", "centre")


def _map_edges_to_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    node_lookup = nodes.groupBy("identity.doc_id").min("node").dropna()
    with_source_node = join_skewed_groups(
        links.toDF("a", "b").selectExpr("bigint(a) a", "bigint(b) b"),
        node_lookup.toDF("a", "from"),
        ["a"],
    )
    return join_skewed_groups(
        with_source_node, node_lookup.toDF("b", "to"), ["b"]
    ).select("from", "to")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    tolerance: float = IMBALANCE_TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Return each row's ``identity``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (consecutive within a shard).

    Shards are approximately balanced by size, defined as the text's UTF-8 byte length plus 8 for the id. ``links``
    holds ``doc_id`` pairs; by default, identical texts are linked. Null text is treated as empty. Duplicate rows and
    rows with a null id each get their own slot.
    """
    text = coalesce("text", lit("")).cast("binary")
    size = length(text).cast("long") + 8
    digest = unhex(sha2(text, 256))
    doc_metadata = docs.select(
        identity(),
        size.alias("size"),
        crc32(text).alias("text_crc32"),
        digest.alias("digest"),
    )
    doc_metadata = materialize(doc_metadata)
    n_rows = doc_metadata.count()
    nodes = compact_partitions(
        with_row_number(doc_metadata, [], ["identity.doc_id", "digest"], "node"), n_rows
    )
    links = (
        _build_duplicate_edges(nodes)
        if links is None
        else _map_edges_to_nodes(nodes, links)
    )
    assignments = nodes.drop("digest").join(
        partition_graph(nodes, links, n_shards, tolerance, max_rounds), "node"
    )
    return with_row_number(
        compact_partitions(assignments, n_rows), ["shard"], ["node"], "slot", first=0
    ).drop("node")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet, partitioned by shard and sorted by slot according to ``assign_shards``.

    ``path`` must not already exist. Each file has the columns ``slot`` and ``document``. Rows with the same id and
    text are written as copies of one representative row.
    """
    assigned_docs = join_skewed_groups(
        assignments.select("identity", "shard", "slot"),
        distinct_documents(docs),
        ["identity"],
    )
    sorted_docs = assigned_docs.selectExpr("shard", "slot", "row as document").orderBy(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
