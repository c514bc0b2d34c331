"""Pairwise text comparison within size-bounded tiles: filter by sketch, then verify on the full shingle sets.

A tile is a list of members, where those marked ``left`` are compared with those marked ``right``. Pairs are generated
in chunks inside the task, and only edges that merge two connected components are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa

from tillsight.llm.set_sketch import REGISTER, JointLikelihood, shingle_set
from tillsight.llm.tasks import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_by_size,
)

# A member's load is its shingle count plus this fixed overhead for its sketch.
MEMBER_LOAD = 128

_MAX_BATCH_LOAD = 2**17
_PAIRS_PER_STEP = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and LSH banding parameters for candidate generation.

    A pair at the threshold shares no band with probability at most ``(1 - threshold**band_width)**bands``, which
    is about one in eight million for the defaults. `tile_load` limits the shingle count on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 5
    tile_load: int = 2**19

    @property
    def registers(self) -> int:
        return self.bands * self.band_width


class TileBatch:
    """A batch of tiles processed together, so that array operations are vectorized across small tiles."""

    def __init__(self, batch: pa.RecordBatch, config: SimilarityConfig):
        self._similarity = config
        self._members = batch["members"].flatten()
        self._tile = np.repeat(
            np.arange(batch.num_rows), batch["members"].value_lengths()
        )
        self._names = batch["tile"].take(self._tile)
        self._band = self._names.field("band").to_numpy()
        self._labels, self._root = np.unique(
            self._field("component"), return_inverse=True
        )

    @classmethod
    def of(
        cls, batches: Iterator[pa.RecordBatch], config: SimilarityConfig
    ) -> Iterator[TileBatch]:
        """Yield a task's tiles in batches of bounded load, grouping small tiles together."""
        for batch in batches:
            load_offsets = lengths_to_offsets(
                batch["members"].flatten().field("n_shingles").to_numpy() + MEMBER_LOAD
            )
            for start, end in split_by_size(
                np.diff(
                    load_offsets[lengths_to_offsets(batch["members"].value_lengths())]
                ),
                _MAX_BATCH_LOAD,
            ):
                yield cls(batch.slice(start, end - start), config)

    def _field(self, name: str) -> np.ndarray:
        return self._members.field(name).to_numpy(zero_copy_only=False)

    def _open_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cross-component pairs. A pair of two probing members appears in both orders, so only one is kept."""
        left_indices = np.flatnonzero(self._field("left"))
        right_indices = np.flatnonzero(self._field("right"))
        nodes = self._field("node")
        is_probe = self._field("probes")
        starts, ends = (
            np.searchsorted(self._tile[right_indices], self._tile[left_indices], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        for start, end in split_by_size(counts, _PAIRS_PER_STEP):
            left = np.repeat(left_indices[start:end], counts[start:end])
            right = right_indices[concat_ranges(starts[start:end], counts[start:end])]
            mask = (self._root[left] != self._root[right]) & (
                ~is_probe[right] | (nodes[left] < nodes[right])
            )
            yield left[mask], right[mask]

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cross-component pairs that collide in no band before their tile's and pass the likelihood test."""
        config = self._similarity
        sizes = self._field("n_shingles")
        registers = (
            flatten_bytes(self._members.field("registers"))[0]
            .view(REGISTER)
            .reshape(len(sizes), -1)
        )
        band_values = registers.view(f"V{config.band_width * REGISTER.itemsize}")
        bucket_ids = (
            np.unique(band_values, return_inverse=True)[1]
            .reshape(band_values.shape)
            .astype(np.int32)
        )
        for left, right in self._open_pairs():
            is_first_collision = (bucket_ids[left] == bucket_ids[right]).argmax(
                axis=1
            ) >= self._band[left]
            left = left[is_first_collision]
            right = right[is_first_collision]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_candidate = likelihood.may_reach(config.threshold)
            yield left[is_candidate], right[is_candidate]

    def members_in_doubt(self) -> pa.RecordBatch:
        """Return the members of candidate pairs with their tile keys. Only their texts are needed for verification."""
        needs_text = np.zeros(len(self._members), bool)
        for left, right in self._candidates():
            needs_text[left] = needs_text[right] = True
        return pa.record_batch({"tile": self._names, "member": self._members}).filter(
            needs_text
        )

    def confirmed_links(self) -> pa.RecordBatch:
        """Verify candidates by exact Jaccard similarity and merge the matches with union-find.

        Returns ``a``-``b`` edges that give the same connected components as all candidate pairs meeting the threshold.
        """
        texts = self._members.field("text")
        threshold = Fraction(str(self._similarity.threshold))
        get_shingles = cache(
            lambda index: shingle_set(
                texts[index].as_py(), self._similarity.shingle_words
            )
        )
        parent = np.arange(len(self._labels))

        def find(label: int) -> int:
            while parent[label] != label:
                parent[label] = parent[parent[label]]
                label = parent[label]
            return label

        for left_indices, right_indices in self._candidates():
            for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                left_root = find(self._root[left])
                right_root = find(self._root[right])
                if left_root == right_root:
                    continue
                intersection_size = len(get_shingles(left) & get_shingles(right))
                union_size = (
                    len(get_shingles(left))
                    + len(get_shingles(right))
                    - intersection_size
                )
                if (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                ):
                    parent[max(left_root, right_root)] = min(left_root, right_root)
            while (parent != parent[parent]).any():
                parent[:] = parent[parent]
            self._root = parent[self._root]
        is_merged = parent != np.arange(len(parent))
        return pa.record_batch(
            {"a": self._labels[parent[is_merged]], "b": self._labels[is_merged]}
        )
