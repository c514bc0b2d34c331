"""Tests comparing basket operators with brute-force pair enumeration, using limits small enough to force every kind of split."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.helpers import assert_same_rows, collect_by_key, bytes_shuffled
from tillsight.operators import baskets, joins, tile_product
from tillsight.operators.cooccurrence import build_sharded_tiles, top_cooccurring_items
from tillsight.operators.frames import create_literal_frame

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "basket string, item string, position bigint"


@pytest.fixture(scope="module")
def rows() -> list[tuple[str, str, int]]:
    """Return skewed lines with non-contiguous positions. One basket and one item each account for about a third."""
    rng = random.Random(2)
    items = ["", "a", "A", "é", "😀", "\ufb01", "x,y", *map(str, range(15))]
    return [
        (
            rng.choice(["huge", str(rng.randrange(20)), str(rng.randrange(200))]),
            rng.choice(["hit", rng.choice(items), rng.choice(items)]),
            position,
        )
        for position in sorted(rng.sample(range(-300, 700), 400))
    ]


@pytest.fixture(scope="module")
def listed(rows) -> dict[str, list[str]]:
    items_by_basket = defaultdict(list)
    for basket, item, _ in rows:
        items_by_basket[basket].append(item)
    return items_by_basket


@pytest.fixture
def lines(spark, rows):
    return create_literal_frame(spark, rows, SCHEMA).repartition(4)


def test_baskets_are_assembled_in_order_from_bounded_chunks(lines, listed):
    chunks = baskets.build_basket_chunks(
        lines, "basket", "item", "position", stretch_bits=4
    )
    assert max(len(chunk["items"]) for chunk in chunks.collect()) <= 16
    assert (
        collect_by_key(baskets.merge_basket_chunks(chunks, "basket"), "basket", "items")
        == listed
    )


@pytest.mark.parametrize("stretch_bits", [1, 4, baskets.CHUNK_BITS])
def test_ordered_pair_counts(lines, listed, stretch_bits):
    counts = baskets.count_ordered_pairs(
        lines, "basket", "item", "position", stretch_bits
    )
    expected = Counter(
        pair for items in listed.values() for pair in combinations(items, 2)
    )
    assert (
        collect_by_key(counts, ["first_item", "second_item"], "pair_count") == expected
    )


def test_counts_billions_of_pairs_without_materialising_them(spark):
    lines = spark.range(200_000).selectExpr(
        "'one' AS basket", "string(id % 2) AS item", "id AS position"
    )
    counts = baskets.count_ordered_pairs(lines, "basket", "item", "position")
    same_item_pairs = 100_000 * 99_999 // 2
    expected = {
        ("0", "0"): same_item_pairs,
        ("1", "1"): same_item_pairs,
        ("1", "0"): same_item_pairs,
        ("0", "1"): same_item_pairs + 100_000,
    }
    assert (
        collect_by_key(counts, ["first_item", "second_item"], "pair_count") == expected
    )


@pytest.mark.parametrize(
    ("items_per_block", "entries_per_shard"),
    [(1000, 10**6), (4, 10**6), (4, 40), (1000, 10)],
)
def test_top_cooccurring_items(
    lines, listed, items_per_block, entries_per_shard, monkeypatch
):
    monkeypatch.setattr(tile_product, "PRODUCTS_AT_ONCE", 50)
    cooccurrences = defaultdict(Counter)
    for item, partner in (
        pair for items in listed.values() for pair in permutations(items, 2)
    ):
        if item != partner:
            cooccurrences[item][partner] += 1
    expected = [
        (item, rank, *entry)
        for item, counts in cooccurrences.items()
        for rank, entry in enumerate(
            sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:3], start=1
        )
    ]
    actual = top_cooccurring_items(
        lines, "basket", "item", 3, items_per_block, entries_per_shard
    )
    assert_same_rows(actual.collect(), expected)


def test_basket_containing_all_items_breaks_ties_by_lowest_item(spark):
    lines = spark.range(5000).selectExpr(
        "1 AS basket", "format_string('%04d', id) AS item"
    )
    top_partners = collect_by_key(
        top_cooccurring_items(lines, "basket", "item", count=1), "item", "partner"
    )
    assert top_partners.pop("0000") == "0001"
    assert len(top_partners) == 4999 and set(top_partners.values()) == {"0000"}


def test_small_catalogue_yields_at_least_one_tile_per_core(spark):
    lines = spark.range(3000).selectExpr("id % 7 AS basket", "string(id % 100) AS item")
    tiles = build_sharded_tiles(lines).select("low_block", "high_block").distinct()
    assert tiles.count() >= spark.sparkContext.defaultParallelism


def test_large_sparse_catalogue_does_not_require_dense_tiles(spark):
    lines = spark.range(400_000).selectExpr("id div 2 AS basket", "string(id) AS item")
    partners = top_cooccurring_items(lines, "basket", "item")
    assert partners.selectExpr(
        "count(*)", "every(bigint(item) ^ 1 = bigint(partner))"
    ).first() == (400_000, True)


def test_shuffle_size_grows_at_most_linearly_with_lines_and_items(spark, tmp_path):
    def measure_shuffle_bytes(size: int) -> int:
        lines = spark.range(size).selectExpr(
            "id div 16 AS basket", f"string(pmod(hash(id), {size // 50})) AS item"
        )
        return bytes_shuffled(
            spark,
            lambda: top_cooccurring_items(
                lines, "basket", "item", 3, 50, 12_000
            ).collect(),
            tmp_path / str(size),
        )

    assert measure_shuffle_bytes(100_000) <= 1.1 * 5 * measure_shuffle_bytes(20_000)


def test_results_are_unchanged_when_catalogue_exceeds_broadcast_limit(
    lines, monkeypatch
):
    expected = top_cooccurring_items(lines, "basket", "item").collect()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 15)
    monkeypatch.setattr(tile_product, "ENTRIES_AT_ONCE", 20)
    assert_same_rows(top_cooccurring_items(lines, "basket", "item").collect(), expected)


def test_drops_single_line_baskets(lines, listed):
    filtered_df = baskets.drop_single_line_baskets(lines, "basket")
    assert (
        filtered_df.count()
        == sum(len(items) for items in listed.values() if len(items) > 1)
        < lines.count()
    )
