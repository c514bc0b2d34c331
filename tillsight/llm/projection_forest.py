"""A forest of random-projection trees over one shard of vectors, searched best-first with a shared priority queue.

Vectors are augmented with an extra coordinate that places them on a sphere, reducing maximum inner product search
to nearest neighbour search (Bachrach et al., 2014). Each node splits its points at the median of their projections
onto the line through two of them, so the trees are complete and can be stored in arrays: node ``i`` has children
``2i`` and ``2i + 1``, and the roots are ``range(trees, 2 * trees)``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np

from tillsight.llm.tasks import lengths_to_offsets, concat_ranges

_PROBES = 128
_QUERIES_PER_STEP = 512


def _normalise_queries(vectors: np.ndarray) -> np.ndarray:
    """Normalise queries to unit length and append 0 as the extra coordinate."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    ).astype(np.float32)


def _augment_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale indexed vectors into the unit ball and append the coordinate that gives each one unit length."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = (scaled**2).sum(axis=1)
    return (
        np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        / np.sqrt(squared_norms.max())
    ).astype(np.float32)


@dataclass(frozen=True)
class ProjectionForest:
    """The index for one shard: its distinct vectors, the sorted ids of each, and the trees built over them."""

    vectors: np.ndarray
    ids: np.ndarray
    id_borders: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    roots: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> ProjectionForest:
        """Index all vectors. Each leaf holds `leaf_size` to `2 * leaf_size` distinct vectors, or all if fewer exist."""
        vectors, inverse, id_counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        points = _augment_vectors(vectors)
        n_vectors = len(vectors)
        rng = np.random.default_rng(seed)
        depth = max(n_vectors // leaf_size, 1).bit_length() - 1
        normals = np.zeros((trees << depth, points.shape[1]), np.float32)
        thresholds = np.zeros(len(normals), np.float32)
        orders = np.tile(np.arange(n_vectors, dtype=np.int32), (trees, 1))
        for tree, order in enumerate(orders):
            for level in range(depth):
                boundaries = np.arange((2 << level) + 1) * n_vectors >> level + 1
                starts = boundaries[:-1:2]
                midpoints = boundaries[1::2]
                sizes = np.diff(boundaries[::2])
                first_sample = rng.integers(sizes)
                second_sample = (first_sample + rng.integers(1, sizes)) % sizes
                directions = (
                    points[order[starts + first_sample]]
                    - points[order[starts + second_sample]]
                )
                directions /= np.maximum(
                    np.linalg.norm(directions, axis=1, keepdims=True), 1e-30
                )
                projections = np.einsum(
                    "ij,ij->i", points[order], np.repeat(directions, sizes, axis=0)
                )
                sort_indices = np.lexsort((projections, np.repeat(starts, sizes)))
                order[:], projections = order[sort_indices], projections[sort_indices]
                nodes = slice((trees + tree) << level, (trees + tree + 1) << level)
                normals[nodes], thresholds[nodes] = (
                    directions,
                    (projections[midpoints - 1] + projections[midpoints]) / 2,
                )
        boundaries = np.arange((1 << depth) + 1) * n_vectors >> depth
        slots = np.minimum(
            boundaries[:-1, None] + np.arange(np.diff(boundaries).max()),
            boundaries[1:, None] - 1,
        )
        leaves = orders[:, slots].reshape(-1, slots.shape[1])
        ids_by_vector = ids[np.lexsort((ids, inverse.ravel()))]
        return cls(
            vectors,
            ids_by_vector,
            lengths_to_offsets(id_counts),
            normals,
            thresholds,
            leaves,
            np.arange(trees, 2 * trees),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ProjectionForest:
        return cls(**np.load(io.BytesIO(data)))

    def visits(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next best leaf for every query until all leaves have been visited.

        Each query has one priority queue across all trees. The search pops the lowest-cost node and descends through
        the nearer children, queueing each farther child at that cost plus the squared distance to the splitting plane.
        """
        unit_queries = _normalise_queries(queries)
        query_indices = np.arange(len(queries))
        nodes = np.tile(self.roots, (len(queries), 1))
        costs = np.zeros(nodes.shape, np.float32)
        queue_sizes = np.full(len(queries), len(self.roots))
        for _ in range(len(self.leaves)):
            min_slots = costs.argmin(axis=1)
            node = nodes[query_indices, min_slots]
            cost = costs[query_indices, min_slots]
            costs[query_indices, min_slots] = np.inf
            while len(active := np.flatnonzero(node < len(self.normals))):
                if queue_sizes.max() == costs.shape[1]:
                    padding = ((0, 0), (0, costs.shape[1] // 2 + 1))
                    nodes = np.pad(nodes, padding)
                    costs = np.pad(costs, padding, constant_values=np.inf)
                parent = node[active]
                margin = (
                    np.einsum("ij,ij->i", unit_queries[active], self.normals[parent])
                    - self.thresholds[parent]
                )
                node[active] = 2 * parent + (margin > 0)
                (
                    nodes[active, queue_sizes[active]],
                    costs[active, queue_sizes[active]],
                ) = (node[active] ^ 1, cost[active] + margin**2)
                queue_sizes[active] += 1
            yield node - len(self.normals)

    def calibrate(self, k: int, target_recall: float, seed: int) -> tuple[int, float]:
        """Return the number of leaf visits needed to reach `target_recall`, and the recall achieved.

        Recall is measured against a brute-force search, using a sample of the indexed vectors as queries.
        """
        sample_indices = np.random.default_rng(seed).permutation(len(self.vectors))[
            :_PROBES
        ]
        k = min(k, len(self.vectors) - 1)
        rows = np.arange(len(sample_indices))[:, None]
        scores = np.einsum("qd,nd->qn", self.vectors[sample_indices], self.vectors)
        scores[rows, sample_indices[:, None]] = -np.inf
        is_missed = np.zeros(scores.shape, bool)
        is_missed[rows, np.argpartition(-scores, k, axis=1)[:, :k]] = True
        for n_visits, leaves in enumerate(
            self.visits(self.vectors[sample_indices]), start=1
        ):
            is_missed[rows, self.leaves[leaves]] = False
            recall = 1 - np.count_nonzero(is_missed) / max(k * len(sample_indices), 1)
            if recall >= target_recall:
                break
        return n_visits, recall

    def nearest(
        self, queries: np.ndarray, n_visits: int, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top k ids and exact inner products from its visited leaves; ties go to smaller ids."""
        for start, end in pairwise(
            [*range(0, len(queries), _QUERIES_PER_STEP), len(queries)]
        ):
            visited_leaves = np.column_stack(
                list(islice(self.visits(queries[start:end]), n_visits))
            )
            for query, leaves in zip(queries[start:end], visited_leaves):
                is_candidate = np.zeros(len(self.vectors), bool)
                is_candidate[self.leaves[leaves]] = True
                candidates = np.flatnonzero(is_candidate)
                scores = np.einsum(
                    "ij,j->i", self.vectors.take(candidates, axis=0), query
                )
                is_top_k = (
                    scores
                    >= np.partition(scores, -min(k, len(scores)))[-min(k, len(scores))]
                )
                id_starts = self.id_borders[candidates[is_top_k]]
                id_counts = np.minimum(
                    self.id_borders[candidates[is_top_k] + 1] - id_starts, k
                )
                ids = self.ids[concat_ranges(id_starts, id_counts)]
                scores = np.repeat(scores[is_top_k], id_counts)
                order = np.lexsort((ids, -scores))[:k]
                yield ids[order], scores[order]
