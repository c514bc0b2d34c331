"""Sharding by balanced label propagation (based on Ugander and Backstrom 2013).

Connected nodes start in equally sized shards. In each iteration, a node proposes a move to the shard holding most of
its neighbours, and moves are accepted subject to shard capacity. Conflicting moves between neighbours are dropped,
so the edge cut never increases. A node whose move was rejected gets lower priority than its neighbours. If a node's
leaves (degree-1 neighbours) cannot join its shard, it moves to another shard along with its co-located leaves.
Isolated nodes are assigned last to balance the shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.llm.documents import document_id, text_bytes
from tillsight.operators.frames import create_literal_frame, alias_columns
from tillsight.operators.joins import HotKeys, join_group_summaries
from tillsight.operators.ordering import with_global_rank, with_running_totals
from tillsight.sources.scratch import materialize_to_storage

MAX_SHARDS = 1024

_MOVE_GROUP_KEYS = ["shard", "target", "merit", "lane"]
_MOVE_GROUPS_PER_PRIORITY = 2**14
_MAX_PRIORITY = 3
_MAX_IDLE_ITERATIONS = 2


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count, allowed relative deviation from the mean size (`slack`) and maximum iterations (`sweeps`)."""

    shards: int = 8
    slack: float = 0.01
    sweeps: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.shards <= MAX_SHARDS:
            raise ValueError(f"There must be between 1 and {MAX_SHARDS} shards.")


DEFAULT_SHARDING_CONFIG = ShardingConfig()


def allocate_by_water_filling(loads: Sequence[int], amount: int) -> list[float]:
    """Return each shard's share of `amount`, filling the least loaded shards first."""
    level = min(
        (amount + total_load) / count
        for count, total_load in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(0.0, level - load) for load in loads]


def _assign_by_capacity(
    nodes: DataFrame, capacities: Sequence[float], seed: int
) -> DataFrame:
    """Order nodes by a seeded hash and split their cumulative size into ranges of the given capacities.

    Each node is assigned to the shard whose range contains its midpoint.
    """
    ordered = with_running_totals(
        nodes.withColumn("lot", xxhash64(lit(seed), "node")), ["lot", "node"], ["size"]
    )
    midpoint = col("running_size") - col("size") / 2
    bounds = lit(list(accumulate(capacities[:-1]))).cast("array<double>")
    return ordered.select(
        *nodes.columns,
        size(F.filter(bounds, lambda bound: bound < midpoint)).alias("shard"),
    )


def _collect_shard_loads(labels: DataFrame, num_shards: int) -> list[int]:
    sizes = dict(labels.groupBy("shard").sum("size").collect())
    return [sizes.get(shard, 0) for shard in range(num_shards)]


@dataclass(frozen=True)
class _Graph:
    """A symmetric edge list (``node``, ``neighbour``) and its high-degree nodes, which are hot keys in joins."""

    edges: DataFrame
    hubs: HotKeys

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each node's row to all of its neighbours. In the result, ``node`` is the recipient."""
        return (
            self.hubs.join(self.edges, messages)
            .drop("node")
            .withColumnRenamed("neighbour", "node")
        )


def _compute_move_gains(labels: DataFrame, graph: _Graph, seed: Column) -> DataFrame:
    """Compute, per node, the ``target`` shard with the most neighbours, the ``gain`` of moving, and leaf statistics.

    ``star`` is the size of the node plus all its leaves, and ``party`` the size of the node plus its co-located
    leaves. ``held`` counts its non-leaf edges within its shard. ``shut_out`` is true if a leaf in another shard had
    its move rejected.
    """
    is_leaf = col("leaf")
    is_local = col("target") == col("shard")

    def sum_local(value: Column) -> Column:
        return F.sum(when(is_local, value).otherwise(0))

    leaf_size = when(is_leaf, col("size")).alias("leaf_size")
    leaf_rejected = (is_leaf & col("refused")).alias("shut_out")
    neighbour_labels = graph.send(
        labels.select("node", col("shard").alias("target"), leaf_size, leaf_rejected)
    )
    votes = neighbour_labels.groupBy("node", "target").agg(
        F.count("*").alias("count"),
        F.count("leaf_size").alias("leaves"),
        zeroifnull(F.sum("leaf_size")).alias("leaf_size"),
        F.max("shut_out").alias("shut_out"),
    )
    per_node = votes.join(labels, "node").groupBy("node", "size", "shard", "refused")
    return per_node.agg(
        max_by("target", struct("count", xxhash64(seed, "node", "target"))).alias(
            "target"
        ),
        (F.max("count") - sum_local(col("count"))).alias("gain"),
        struct(
            "refused",
            F.sum("count").alias("degree"),
            xxhash64(seed, "node").alias("lot"),
        ).alias("turn"),
        map_from_entries(
            collect_list(struct("target", struct("count", "leaf_size")))
        ).alias("votes"),
        (col("size") + F.sum("leaf_size")).alias("star"),
        (col("size") + sum_local(col("leaf_size"))).alias("party"),
        sum_local(col("count") - col("leaves")).alias("held"),
        F.max(col("shut_out") & ~is_local).alias("shut_out"),
    )


def _best_group_move(loads: Sequence[int], quota: ShardQuota, seed: Column) -> Column:
    """Return the best ``target`` and ``gain`` for moving a node together with its co-located leaves.

    The result is null unless a leaf in another shard was rejected. Shards with capacity for the node and all its
    leaves are preferred, even at zero gain, because the remaining leaves can follow later. If their combined size
    exceeds the shard size limit, no group move is proposed.
    """

    def score_target(load: Column, target: Column) -> Column:
        target_votes = try_element_at("votes", target)
        return struct(
            (
                load + col("star") - zeroifnull(target_votes["leaf_size"])
                <= quota.ceiling
            ).alias("fits"),
            (zeroifnull(target_votes["count"]) - col("held")).alias("gain"),
            xxhash64(seed, "node", target).alias("lot"),
            target.alias("target"),
        )

    def is_beneficial(move: Column) -> Column:
        return (move.target != col("shard")) & (
            (move.gain > 0) | (move.fits & (move.gain == 0))
        )

    best_move = array_max(
        F.filter(transform(lit(list(loads)), score_target), is_beneficial)
    )
    return when(col("shut_out") & (col("star") <= quota.ceiling), best_move)


def _propose_moves(
    labels: DataFrame,
    graph: _Graph,
    loads: Sequence[int],
    quota: ShardQuota,
    seed: Column,
) -> DataFrame:
    """Return proposed moves with their ``target``, ``gain`` and ``size``; ``with_party`` marks those that include leaves."""
    gains = _compute_move_gains(labels, graph, seed).withColumn(
        "way_out", _best_group_move(loads, quota, seed)
    )
    is_group_move = col("way_out").isNotNull()
    return gains.filter(is_group_move | (col("gain") > 0)).select(
        "node",
        "shard",
        "turn",
        is_group_move.alias("with_party"),
        when(is_group_move, col("party")).otherwise(col("size")).alias("size"),
        coalesce("way_out.target", "target").alias("target"),
        coalesce("way_out.gain", "gain").alias("gain"),
    )


def _drop_conflicting_moves(proposals: DataFrame, graph: _Graph) -> DataFrame:
    """Drop the lower-priority proposal wherever a node would move to the shard its neighbour is leaving.

    Priority goes to the node that was not recently rejected, then to the one with the lower degree.
    """
    neighbour_moves = graph.send(
        proposals.select("node", struct("shard", "target", "turn").alias("rival"))
    )
    is_conflict = (col("target") == col("rival.shard")) | (
        col("shard") == col("rival.target")
    )
    preempted = graph.hubs.join(neighbour_moves, proposals).filter(
        is_conflict & (col("rival.turn") < col("turn"))
    )
    return proposals.join(preempted.select("node").distinct(), "node", "left_anti")


@dataclass(frozen=True)
class ShardQuota:
    """Shard size bounds. `spare` is the total size of the isolated nodes available to fill shards up to `floor`."""

    floor: float
    ceiling: float
    spare: float = 0

    def shortfall(self, loads: np.ndarray) -> float:
        return np.maximum(self.floor - loads, 0).sum()


def select_feasible_moves(
    move_groups: Sequence[Row], loads: Sequence[int], quota: ShardQuota
) -> list[Row]:
    """Select move groups that keep the shards within the quota, or do not worsen an existing violation.

    All groups are accepted initially, so moves in opposite directions offset each other. The lowest-priority group
    of an overloaded or underloaded shard is then reverted until the constraints hold. A final pass re-accepts
    groups that fit after a larger one was also reverted.
    """
    accepted = set(move_groups)
    old_loads = np.array(loads)
    new_loads = np.array(loads)
    incoming, outgoing = ([[] for _ in loads] for _ in range(2))
    by_priority = sorted(
        move_groups, key=lambda group: (-group.merit, group.lane, group)
    )
    for group in by_priority:
        incoming[group.target].append(group)
        outgoing[group.shard].append(group)
        new_loads[[group.shard, group.target]] += -group.size, group.size
    max_loads = np.maximum(quota.ceiling, old_loads)
    max_shortfall = max(quota.spare, quota.shortfall(old_loads))
    while True:
        if (new_loads > max_loads).any():
            group = incoming[(new_loads - max_loads).argmax()].pop()
        elif quota.shortfall(new_loads) > max_shortfall:
            group = outgoing[
                np.where(new_loads < old_loads, new_loads, np.inf).argmin()
            ].pop()
        else:
            break
        if group in accepted:
            accepted.remove(group)
            new_loads[[group.shard, group.target]] += group.size, -group.size
    for group in by_priority:
        if (
            group not in accepted
            and new_loads[group.target] + group.size <= max_loads[group.target]
        ):
            trial_loads = new_loads.copy()
            trial_loads[[group.shard, group.target]] += -group.size, group.size
            if quota.shortfall(trial_loads) <= max_shortfall:
                accepted.add(group)
                new_loads = trial_loads
    return sorted(accepted)


def _apply_moves(labels: DataFrame, graph: _Graph, decisions: DataFrame) -> DataFrame:
    """Apply ``granted`` moves, including any accompanying leaves, and mark rejected nodes as ``refused``."""
    messages = graph.send(
        decisions.filter("granted AND with_party").select(
            "node", "shard", "target", "granted"
        )
    )
    leaf_moves = messages.join(
        labels.filter("leaf"), ["node", "shard"], "left_semi"
    ).drop("shard")
    joined = labels.join(
        decisions.select(*leaf_moves.columns).union(leaf_moves), "node", "left"
    )
    shard = when(col("granted"), col("target")).otherwise(col("shard")).alias("shard")
    return joined.select(
        "node",
        "size",
        "leaf",
        shard,
        coalesce(~col("granted"), "refused").alias("refused"),
    )


def _propagate_labels(
    labels: DataFrame, graph: _Graph, quota: ShardQuota, config: ShardingConfig
) -> DataFrame:
    """Run label propagation until no feasible moves remain or the iteration limit is reached.

    Only totals per shard pair, priority (``merit``) and hash bucket (``lane``) are collected to the driver.
    Rejection flags persist until a later iteration accepts a move, so every proposal is considered before the loop
    stops for lack of progress.
    """
    num_buckets = max(1, _MOVE_GROUPS_PER_PRIORITY // config.shards**2)
    priority = least(F.floor(log2(greatest("gain", lit(1)))), lit(_MAX_PRIORITY))
    bucket = pmod("turn.lot", lit(num_buckets))
    labels = labels.withColumn("refused", lit(False))
    idle_count = 0
    for iteration in range(config.sweeps):
        loads = _collect_shard_loads(labels, config.shards)
        proposals = materialize_to_storage(
            _propose_moves(labels, graph, loads, quota, lit([config.seed, iteration]))
        )
        if (
            proposals
            if idle_count < _MAX_IDLE_ITERATIONS
            else proposals.filter("NOT turn.refused")
        ).isEmpty():
            break
        moves = materialize_to_storage(
            _drop_conflicting_moves(proposals, graph).withColumns(
                {"merit": priority, "lane": bucket}
            )
        )
        move_groups = moves.groupBy(*_MOVE_GROUP_KEYS).agg(F.sum("size").alias("size"))
        accepted = select_feasible_moves(move_groups.collect(), loads, quota)
        labels, idle_count = (
            (labels.withColumn("refused", lit(False)), 0)
            if accepted
            else (labels, idle_count + 1)
        )
        accepted_df = create_literal_frame(
            labels.sparkSession, accepted, move_groups.schema.toDDL()
        )
        decisions = moves.join(
            broadcast(
                accepted_df.select(*_MOVE_GROUP_KEYS, lit(True).alias("granted"))
            ),
            _MOVE_GROUP_KEYS,
            "left",
        )
        labels = materialize_to_storage(
            _apply_moves(labels, graph, decisions.fillna(False, "granted"))
        )
    return labels


def partition_graph(
    nodes: DataFrame, links: DataFrame, config: ShardingConfig = DEFAULT_SHARDING_CONFIG
) -> DataFrame:
    """Assign a ``shard`` to each ``node``, aiming to minimize the number of ``a``-``b`` edges that cross shards.

    Nodes must be unique and have a positive ``size``. Each shard's size deviates from the mean by at most the slack
    plus about one node. Clusters too large for one shard are split. Duplicate edges add weight; self-loops and
    edges to unknown nodes are ignored.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = materialize_to_storage(
        links.filter("a != b").select(inline(both_directions)).toDF("node", "neighbour")
    )
    degrees = nodes.select("node", "size").join(
        edges.groupBy("node").agg(F.count("*").alias("degree")), "node", "left"
    )
    nodes = materialize_to_storage(
        degrees.withColumn("linked", col("degree").isNotNull())
    )
    totals = dict(nodes.groupBy("linked").sum("size").collect())
    connected_size = totals.get(True, 0)
    isolated_size = totals.get(False, 0)
    mean_size = (connected_size + isolated_size) / config.shards
    quota = ShardQuota(
        mean_size * (1 - config.slack),
        mean_size * (1 + config.slack),
        spare=isolated_size,
    )

    connected = nodes.filter("linked").select(
        "node", "size", (col("degree") == 1).alias("leaf")
    )
    initial_labels = _assign_by_capacity(
        connected,
        allocate_by_water_filling([0] * config.shards, connected_size),
        config.seed,
    )
    labels = _propagate_labels(
        materialize_to_storage(initial_labels),
        _Graph(edges, HotKeys.among(nodes, "degree", "node")),
        quota,
        config,
    )
    capacities = allocate_by_water_filling(
        _collect_shard_loads(labels, config.shards), isolated_size
    )
    isolated_labels = _assign_by_capacity(
        nodes.filter("NOT linked").select("node", "size"), capacities, config.seed
    )
    return labels.select("node", "shard").union(isolated_labels.select("node", "shard"))


def shard_documents(
    documents: DataFrame,
    config: ShardingConfig = DEFAULT_SHARDING_CONFIG,
    group_key: Column | None = None,
    carry: Mapping | None = None,
) -> DataFrame:
    """Assign documents to shards of roughly equal size.

    Returns one row per document with ``doc_id``, ``size`` (text bytes plus one), ``shard`` and ``slot`` (a contiguous
    zero-based index within the shard, in id order). Documents sharing a non-null `group_key` are linked to the first
    in their group. By default, documents are grouped by identical text, treating null as empty. Duplicate rows and
    null ids are assigned normally, and empty input produces empty output. The result is deterministic. `carry` maps
    additional output column names to expressions over the input.
    """
    keyed = documents.select(
        struct(
            document_id(),
            (length(text_bytes()).cast("bigint") + 1).alias("size"),
            *alias_columns(carry or {}),
        ),
        xxhash64(text_bytes()),
        unhex(sha2(text_bytes(), 256)) if group_key is None else group_key,
        monotonically_increasing_id(),
    ).toDF("row", "variant", "group", "row_no")
    ranked = with_global_rank(
        materialize_to_storage(keyed), ["row.doc_id", "variant", "group", "row_no"]
    )
    nodes = materialize_to_storage(
        ranked.select(col("rank_no").alias("node"), "row", "group")
    )

    groups = nodes.groupBy("group").agg(
        F.min("node").alias("a"), F.count("*").alias("members")
    )
    members = nodes.select("group", col("node").alias("b"))
    edges = join_group_summaries(
        members, groups.filter("members > 1"), "members", ["group"]
    )
    assigned = materialize_to_storage(
        nodes.drop("group").join(
            partition_graph(nodes.select("node", "row.size"), edges, config), "node"
        )
    )

    ranked_by_shard = with_global_rank(assigned, ["shard", "node"])
    shard_offsets = ranked_by_shard.groupBy("shard").agg(
        F.min("rank_no").alias("first")
    )
    slot = (col("rank_no") - col("first")).alias("slot")
    return ranked_by_shard.join(broadcast(shard_offsets), "shard").select(
        "row.*", "shard", slot
    )
