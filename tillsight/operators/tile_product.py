"""Executor-side steps of `cooccurrence`: serializing baskets per tile, and computing one shard's matrix product.

The sparse product is computed a few rows at a time, so time and memory scale with the number of co-occurring
pairs rather than the size of the tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASKET_BATCH_SCHEMA = (
    "low_block bigint, high_block bigint, block_size bigint, shard bigint, shard_count bigint, "
    "baskets bigint, entries bigint, content binary"
)
CELL_SCHEMA = "item bigint, partner bigint, pair_count bigint"

PRODUCTS_AT_ONCE = 500_000
ENTRIES_AT_ONCE = 1_000_000


class Tiling(NamedTuple):
    """The tile layout: items per block, and each tile's first block, last block and shard count, in tile order."""

    block_size: int
    low_blocks: np.ndarray
    high_blocks: np.ndarray
    shard_counts: np.ndarray


def _batch_by_size(elements: Iterable, size: Callable[[Any], int]) -> Iterator[list]:
    """Group consecutive elements into batches, flushing each once its total size reaches `ENTRIES_AT_ONCE`."""
    batch, batch_size = [], 0
    for element in elements:
        batch.append(element)
        batch_size += size(element)
        if batch_size >= ENTRIES_AT_ONCE:
            yield batch
            batch, batch_size = [], 0
    if batch_size:
        yield batch


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def _pack_baskets(lengths: np.ndarray, items: np.ndarray, lines: np.ndarray) -> dict:
    """Serialize and compress a basket batch. Byte shuffling makes the zero bytes of small integers compress well."""
    byte_planes = (
        np.concatenate([lengths, items, lines], dtype="<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    content = pa.compress(byte_planes.ravel(), "zstd", asbytes=True)
    return {"baskets": len(lengths), "entries": len(items), "content": content}


def _unpack_baskets(parcel: dict) -> list[np.ndarray]:
    """Deserialize a basket batch into basket lengths, flattened items and flattened line counts."""
    n_baskets = parcel["baskets"]
    n_entries = parcel["entries"]
    byte_planes = np.frombuffer(
        pa.decompress(parcel["content"], 8 * (n_baskets + 2 * n_entries), "zstd"),
        np.uint8,
    )
    return np.split(
        np.stack(byte_planes.reshape(8, -1), axis=1).view("<i8").ravel(),
        [n_baskets, n_baskets + n_entries],
    )


def _build_shard_batches(baskets: pa.Table, tiling: Tiling) -> Iterator[dict]:
    """Yield one serialized batch for each shard that needs any of these baskets."""
    lengths = pc.list_value_length(baskets["items"]).to_numpy().astype(np.int64)
    items, lines = (
        pc.list_flatten(baskets[name]).to_numpy() for name in ("items", "lines")
    )
    starts = np.cumsum(lengths) - lengths
    basket_ids = np.repeat(np.arange(len(lengths)), lengths)
    tile_ids = np.searchsorted(tiling.high_blocks, items // tiling.block_size)
    # Items are sorted within each basket, so those in the same tile are contiguous.
    is_first_in_tile = (np.diff(basket_ids, prepend=-1) != 0) | (
        np.diff(tile_ids, prepend=-1) != 0
    )
    basket_ids = basket_ids[is_first_in_tile]
    tile_ids = tile_ids[is_first_in_tile]
    shard_ids = baskets["draw"].to_numpy()[basket_ids] % tiling.shard_counts[tile_ids]
    shard_keys = tile_ids * tiling.shard_counts.max() + shard_ids
    order = np.argsort(shard_keys, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(shard_keys[order])) + 1):
        shard_basket_ids = basket_ids[group]
        tile_id = tile_ids[group[0]]
        entry_idx = _concat_ranges(starts[shard_basket_ids], lengths[shard_basket_ids])
        yield {
            "low_block": int(tiling.low_blocks[tile_id]),
            "high_block": int(tiling.high_blocks[tile_id]),
            "block_size": tiling.block_size,
            "shard": int(shard_ids[group[0]]),
            "shard_count": int(tiling.shard_counts[tile_id]),
            **_pack_baskets(
                lengths[shard_basket_ids], items[entry_idx], lines[entry_idx]
            ),
        }


def pack_baskets(
    batches: Iterator[pa.RecordBatch], tiling: Tiling
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's baskets into per-shard batches, processing a bounded number of entries at a time."""
    for input_batches in _batch_by_size(
        batches, lambda batch: len(pc.list_flatten(batch["items"]))
    ):
        for shard_batches in _batch_by_size(
            _build_shard_batches(pa.Table.from_batches(input_batches), tiling),
            lambda parcel: parcel["entries"],
        ):
            yield pa.RecordBatch.from_pylist(shard_batches)


def _sum_by_cell(
    cells: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their sums, using a dense array for narrow ranges and a sort otherwise."""
    min_cell, span = cells.min(), np.ptp(cells) + 1
    if span <= 2 * len(cells):
        sums = np.zeros(span, np.int64)
        np.add.at(sums, cells - min_cell, amounts)
        nonzero_idx = np.flatnonzero(sums)
        return nonzero_idx + min_cell, sums[nonzero_idx]
    order = np.argsort(cells)
    group_starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[order[group_starts]], np.add.reduceat(amounts[order], group_starts)


def _top_k_mask(rows: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each row's `count` largest sums, via binary search for the cutoff; ties go to the first."""
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    row_sizes = np.diff(row_starts, append=len(rows))
    low = np.ones(len(row_starts), np.int64)
    high = np.maximum.reduceat(sums, row_starts)
    while (low < high).any():
        mid = (low + high + 1) // 2
        has_enough = (
            np.add.reduceat(sums >= np.repeat(mid, row_sizes), row_starts) >= count
        )
        low = np.where(has_enough, mid, low)
        high = np.where(has_enough, high, mid - 1)
    above_cutoff = sums > np.repeat(low, row_sizes)
    at_cutoff = sums == np.repeat(low, row_sizes)
    tie_ranks = np.cumsum(at_cutoff)
    max_tie_ranks = (
        tie_ranks[row_starts]
        - at_cutoff[row_starts]
        + count
        - np.add.reduceat(above_cutoff, row_starts)
    )
    return above_cutoff | (
        at_cutoff & (tie_ranks <= np.repeat(max_tie_ranks, row_sizes))
    )


def multiply_shard(
    shard: pa.Table, count: int, at_once: int = PRODUCTS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's non-zero co-occurrence counts, or only the top `count` per item if its tile has one shard."""
    batches = shard.to_pylist()
    tile = batches[0]
    lengths, items, lines = map(np.concatenate, zip(*map(_unpack_baskets, batches)))
    tile_start = tile["low_block"] * tile["block_size"]
    tile_end = (tile["high_block"] + 1) * tile["block_size"]
    tile_entry_idx = np.flatnonzero((tile_start <= items) & (items < tile_end))
    ends = np.cumsum(lengths)
    entry_rows = items[tile_entry_idx] - tile_start
    n_cols = items.max() + 1
    basket_ids = np.searchsorted(ends, tile_entry_idx, "right")
    starts = (ends - lengths)[basket_ids]
    basket_sizes = lengths[basket_ids]

    row_order = np.argsort(entry_rows)
    chunk_by_row = np.cumsum(np.bincount(entry_rows, basket_sizes)) // at_once
    for chunk in np.split(
        row_order, np.flatnonzero(np.diff(chunk_by_row[entry_rows[row_order]])) + 1
    ):
        repeats = basket_sizes[chunk]
        partner_idx = _concat_ranges(starts[chunk], repeats)
        cells = np.repeat(entry_rows[chunk] * n_cols, repeats) + items[partner_idx]
        cells, sums = _sum_by_cell(
            cells, np.repeat(lines[tile_entry_idx[chunk]], repeats) * lines[partner_idx]
        )
        rows, partners = np.divmod(cells, n_cols)
        sums[rows + tile_start == partners] = 0
        selected = np.flatnonzero(
            _top_k_mask(rows, sums, count) if tile["shard_count"] == 1 else sums
        )
        yield pa.record_batch(
            {
                "item": rows[selected] + tile_start,
                "partner": partners[selected],
                "pair_count": sums[selected],
            }
        )
