"""Tests for balanced label propagation, which reduces the edge cut while keeping shard sizes even."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import Row

from tests.helpers import collect_by_key
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, table
from tillsight.llm import queries
from tillsight.llm.sharding import (
    ShardingConfig,
    ShardQuota,
    select_feasible_moves,
    allocate_by_water_filling,
    partition_graph,
    shard_documents,
)
from tillsight.operators.frames import create_literal_frame

Bundle = Row("shard", "target", "merit", "lane", "size")


def group_by_shard(assignments: list[Row], column: str) -> dict[int, list]:
    values = defaultdict(list)
    for row in assignments:
        values[row.shard].append(row[column])
    return values


def assert_contiguous_slots(assignments: list[Row]) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by_shard(assignments, "slot").values()
    )


def test_water_filling_fills_least_loaded_shards_first():
    assert allocate_by_water_filling([10, 0, 4], 8) == [0, 6, 2]
    assert allocate_by_water_filling([10, 0, 4], 0) == [0, 0, 0]


def test_opposing_moves_offset_and_lowest_gain_move_is_rejected():
    forward = Bundle(0, 1, 2, 0, 5)
    reverse = Bundle(1, 0, 0, 0, 5)
    extra = Bundle(0, 1, 0, 1, 3)
    assert select_feasible_moves(
        [forward, reverse, extra], [10, 10], ShardQuota(floor=9, ceiling=11)
    ) == [forward, reverse]
    assert (
        select_feasible_moves([forward], [10, 10], ShardQuota(floor=9, ceiling=20))
        == []
    )
    assert select_feasible_moves(
        [forward], [10, 10], ShardQuota(floor=9, ceiling=20, spare=4)
    ) == [forward]


def test_oversized_move_does_not_block_feasible_move():
    large = Bundle(0, 1, 3, 0, 9)
    small = Bundle(0, 1, 0, 1, 2)
    assert select_feasible_moves(
        [large, small], [12, 8], ShardQuota(floor=0, ceiling=12)
    ) == [small]


def test_label_propagation_reduces_edge_cut(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(2)
    ] + [(0, 9999)]
    nodes = spark.range(400).selectExpr("id AS node", "1L AS size")

    def count_cut_edges(sweeps: int) -> int:
        config = ShardingConfig(shards=4, slack=0.05, sweeps=sweeps)
        shard_by_node = collect_by_key(
            partition_graph(
                nodes, create_literal_frame(spark, edges, "a long, b long"), config
            ),
            "node",
            "shard",
        )
        assert all(
            95 <= list(shard_by_node.values()).count(shard) <= 105 for shard in range(4)
        )
        return sum(shard_by_node[a] != shard_by_node[b] for a, b in edges[:-1])

    assert count_cut_edges(sweeps=4) < count_cut_edges(sweeps=0) / 2.5


def test_skewed_group_fills_shard_without_exceeding_capacity(spark, nothing_is_small):
    rows = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:04d}")
        for doc_id in range(1200)
    ]
    assignments = shard_documents(documents(spark, rows)).collect()
    ids = group_by_shard(assignments, "doc_id").values()
    assert len(ids) == 8 and all(148 <= len(members) <= 152 for members in ids)
    assert max(sum(doc_id % 3 == 0 for doc_id in members) for members in ids) >= 148
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize("oversized", [[1000], [700, 700, 700]])
def test_small_groups_move_off_shards_filled_by_oversized_groups(spark, oversized):
    large = [
        f"big{group}" for group, copies in enumerate(oversized) for _ in range(copies)
    ]
    small = [f"g{group:03d}" for group in range(90) for _ in range(3 + group % 18)]
    texts = large + small + [f"{i:04d}" for i in range(4000 - len(large) - len(small))]
    assignments = shard_documents(documents(spark, enumerate(texts))).collect()
    assert sorted(row.doc_id for row in assignments) == list(range(4000))
    assert (
        len(
            {
                (texts[row.doc_id], row.shard)
                for row in assignments
                if texts[row.doc_id].startswith("g")
            }
        )
        == 90
    )
    assert all(
        495 <= len(members) <= 505
        for members in group_by_shard(assignments, "doc_id").values()
    )
    assert_contiguous_slots(assignments)


def test_assigns_all_edge_case_rows_deterministically(spark):
    rows = make_edge_case_rows()
    assignments = shard_documents(
        documents(spark, rows), ShardingConfig(shards=3)
    ).collect()
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert_contiguous_slots(assignments)
    assert to_multiset(
        shard_documents(
            documents(spark, rows[::-1]).coalesce(1), ShardingConfig(shards=3)
        )
    ) == to_multiset(assignments)


def test_empty_input(spark):
    assert shard_documents(documents(spark, [])).isEmpty()


def test_query_balances_bytes_and_colocates_duplicates(spark, medium_data):
    texts = dict(table(medium_data, "documents", "doc_id", "text"))
    assignments = queries.balanced_shards(spark, medium_data).collect()
    assert {row.doc_id: row.text_crc32 for row in assignments} == {
        k: zlib.crc32(text.encode()) for k, text in texts.items()
    }
    loads = [sum(sizes) for sizes in group_by_shard(assignments, "size").values()]
    assert len(loads) == 8 and max(loads) - min(loads) <= max(
        row.size for row in assignments
    )
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(assignments)
