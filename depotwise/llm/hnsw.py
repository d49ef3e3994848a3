"""A hierarchical navigable small-world (HNSW) graph stored in flat arrays.

Based on Malkov and Yashunin (2016). Searches are vectorized across queries, so each step takes only
a few array operations. Nodes are inserted in batches and can link to other nodes in the same batch.
The graph is traversed in single precision, and candidates are reranked using the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from depotwise.llm.arrays import changes, concat_aranges

NO_NODE = -1

_BATCH_SIZE = 256
# Number of vector components that stay in the CPU cache between array operations.
_CACHE_BLOCK_SIZE = 1 << 15
# Components are clipped to this magnitude so that sums of squares do not overflow float32.
_MAX_MAGNITUDE = 1e15

# Each beam entry is packed into one integer so that a plain sort ranks it. From most to least
# significant bits: the squared distance, the node, and a flag set once the node has been expanded.
_EXPANDED_FLAG = 1
_EMPTY_ENTRY = np.iinfo(np.int64).max

# Nodes and their squared distances for each query, sorted nearest first and padded at the end.
SearchResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph whose layer ``l`` contains the first ``layer_sizes[l]`` of the ``vectors``.

    ``neighbours`` holds the adjacency lists, ordered by layer and then by node. Each node has
    ``2 * degree`` slots on layer 0 and ``degree`` on higher layers. Unused slots are :data:`NO_NODE`.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int, seed: int) -> HnswGraph:
        """Build a graph from one or more distinct vectors, which must be in random order."""
        level_samples = np.random.default_rng(seed).exponential(size=len(vectors))
        sizes = np.cumsum(
            np.bincount((level_samples / math.log(degree)).astype(int))[::-1]
        )[::-1]
        graph = cls(
            vectors,
            sizes,
            np.full(degree * (sizes[0] + sizes.sum()), NO_NODE, np.int32),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(len(vectors), num_inserted + min(num_inserted, _BATCH_SIZE)),
            )
            graph._insert(batch, beam)
            num_inserted += len(batch)
        return graph

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of ``neighbours``, with one row per node."""
        layer_ends = np.cumsum(self.layer_sizes) + self.layer_sizes[0]
        parts = np.split(
            self.neighbours, layer_ends[:-1] * (len(self.neighbours) // layer_ends[-1])
        )
        return [
            part.reshape(size, -1)
            for part, size in zip(parts, self.layer_sizes, strict=True)
        ]

    def search(self, queries: np.ndarray, k: int, beam: int) -> SearchResult:
        """Return the ``k`` approximate nearest neighbours of each query, with beam width ``beam``."""
        results = []
        for batch in np.array_split(queries, -(-len(queries) // _BATCH_SIZE)):
            normalized = self._compacted(batch)
            entry_points = np.zeros(len(batch), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points = _decode_beam_nodes(
                    self._explore(layer, normalized, entry_points, 1)
                )[:, 0]
            nodes = _decode_beam_nodes(
                self._explore(self.layers[0], normalized, entry_points, max(beam, k))
            )
            sq_dists = np.column_stack(
                [_squared_norms(self.vectors[column] - batch) for column in nodes.T]
            )
            sq_dists[nodes == NO_NODE] = np.inf
            order = np.argsort(sq_dists, axis=1, kind="stable")[:, :k]
            results.append(
                [np.take_along_axis(values, order, 1) for values in (nodes, sq_dists)]
            )
        return tuple(np.vstack(values) for values in zip(*results, strict=True))

    @cached_property
    def _frame(self) -> tuple[np.ndarray, float]:
        """The centre and scale of the vectors, based on medians for robustness to outliers."""
        centre = np.median(self.vectors, axis=0)
        return centre, np.median(np.abs(self.vectors - centre).max(axis=1)) or 1.0

    def _compacted(self, points: np.ndarray) -> np.ndarray:
        """Cast points to float32, centring and scaling first to keep precision at any magnitude."""
        centre, scale = self._frame
        return np.clip(
            (points - centre) / scale, -_MAX_MAGNITUDE, _MAX_MAGNITUDE
        ).astype(np.float32)

    @cached_property
    def _compact(self) -> np.ndarray:
        return self._compacted(self.vectors)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        points = self._compact[batch]
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            in_layer = batch < len(layer)
            greedy_results = self._explore(
                layer, points[~in_layer], entry_points[~in_layer], 1
            )
            entry_points[~in_layer] = _decode_beam_nodes(greedy_results[:, 0])
            if not len(nodes := batch[in_layer]):
                continue
            graph_candidates = self._explore(
                layer, points[in_layer], entry_points[in_layer], beam
            )
            entry_points[in_layer] = _decode_beam_nodes(graph_candidates[:, 0])
            sq_dists = _pairwise_squared_distances(
                points[None, in_layer].astype(np.float64)
            )[0]
            batch_candidates = _encode_beam_entries(
                nodes, np.abs(sq_dists).astype(np.float32)
            )
            np.fill_diagonal(batch_candidates, _EMPTY_ENTRY)
            nearest = _merged(
                graph_candidates, np.sort(batch_candidates, axis=1)[:, :beam]
            )
            layer[nodes] = self._diverse(
                nodes, _decode_beam_nodes(nearest), layer.shape[1]
            )
            self._link_back(layer, nodes)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer until the ``beam`` nearest nodes are all expanded."""
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        beams[:, 0] = _encode_beam_entries(
            entry_points, _squared_norms(self._compact[entry_points] - queries)
        )
        # Each query has one ``unvisited`` flag per node, preceded by a sentinel flag for NO_NODE.
        offsets = active * (len(layer) + 1) + 1
        unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        unvisited[offsets + NO_NODE] = unvisited[offsets + entry_points] = False

        while True:
            slot = (beams[active] & _EXPANDED_FLAG).argmin(axis=1)
            has_unexpanded = beams[active, slot] & _EXPANDED_FLAG == 0
            active = active[has_unexpanded]
            slot = slot[has_unexpanded]
            if not len(active):
                return beams
            beams[active, slot] |= _EXPANDED_FLAG
            neighbours = layer[_decode_beam_nodes(beams[active, slot])]
            flag_indices = offsets[active, None] + neighbours
            new_indices = np.flatnonzero(unvisited.take(flag_indices))
            unvisited[flag_indices.take(new_indices)] = False

            nodes = neighbours.take(new_indices)
            row = new_indices // layer.shape[1]
            entries = _encode_beam_entries(
                nodes, self._distances(nodes, queries, active.take(row))
            )
            nearer = np.flatnonzero(entries < beams[active, -1].take(row))
            candidates = np.full(neighbours.shape, _EMPTY_ENTRY)
            candidates.put(new_indices[nearer], entries[nearer])
            improved = np.flatnonzero(np.bincount(row[nearer]))
            beams[active[improved]] = _merged(
                beams[active[improved]], candidates[improved]
            )

    def _distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the squared distance from each node to its query, in cache-sized blocks."""
        sq_dists = np.empty(len(nodes), np.float32)
        block_size = -(-_CACHE_BLOCK_SIZE // queries.shape[1])
        for start in range(0, len(nodes), block_size):
            block = slice(start, start + block_size)
            diffs = self._compact.take(nodes[block], axis=0)
            diffs -= queries.take(query_indices[block], axis=0)
            sq_dists[block] = _squared_norms(diffs)
        return sq_dists

    def _diverse(
        self, base_nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning any nearer to a selected one than to the base node."""
        diffs = self._compact.take(candidates, axis=0)
        diffs -= self._compact[base_nodes, None]
        sq_dists = _squared_norms(diffs)
        rows = np.arange(len(base_nodes))
        # With the base node as the origin, b is no nearer to a than to the base node if 2 a.b <= a.a.
        not_pruned = diffs @ diffs.transpose(0, 2, 1).copy() <= sq_dists[:, :, None] / 2
        eligible = candidates != NO_NODE
        num_selected = np.zeros(len(base_nodes), int)
        selected = np.full((len(base_nodes), max_degree), NO_NODE, np.int32)
        for cols in np.argsort(sq_dists, axis=1).T:
            active = np.flatnonzero(eligible[rows, cols] & (num_selected < max_degree))
            selected[active, num_selected[active]] = candidates[active, cols[active]]
            num_selected[active] += 1
            eligible[active] &= not_pruned[active, cols[active]]
        return selected

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that overflows."""
        max_degree = layer.shape[1]
        sources = np.repeat(nodes, max_degree)
        targets = layer[nodes].ravel()
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        sources, targets = sources[order], targets[order]
        ranks = concat_aranges(
            np.diff(np.flatnonzero(changes(targets)), append=len(targets))
        )

        # Add each target's edges in small chunks so that hub nodes do not widen the arrays.
        chunk_size = max(1, max_degree // 4)
        for start in range(0, ranks.max(initial=-1) + 1, chunk_size):
            in_chunk = (ranks >= start) & (ranks < start + chunk_size)
            base_nodes, row = np.unique(targets[in_chunk], return_inverse=True)
            adjacency = np.hstack(
                [
                    layer[base_nodes],
                    np.full((len(base_nodes), chunk_size), NO_NODE, np.int32),
                ]
            )
            adjacency[row, max_degree + ranks[in_chunk] - start] = sources[in_chunk]
            adjacency = np.sort(adjacency, axis=1)[:, ::-1]
            layer[base_nodes] = adjacency[:, :max_degree]
            overflowing = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
            for batch in np.split(
                overflowing, range(_BATCH_SIZE, len(overflowing), _BATCH_SIZE)
            ):
                layer[base_nodes[batch]] = self._diverse(
                    base_nodes[batch], adjacency[batch], max_degree
                )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _pairwise_squared_distances(groups: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared distances within each group of vectors."""
    sq_norms = _squared_norms(groups)
    return (
        sq_norms[:, :, None]
        + sq_norms[:, None, :]
        - 2 * (groups @ groups.transpose(0, 2, 1))
    )


def _encode_beam_entries(nodes: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
    """Pack nodes and distances into beam entries. Non-negative floats sort by their bit patterns."""
    return sq_dists.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    """Extract the nodes from beam entries. Empty entries decode to :data:`NO_NODE`."""
    return entries.astype(np.int32) >> 1


def _merged(beams: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Merge candidates into the beams, keeping the nearest entries up to the beam width."""
    merged = np.hstack([beams, candidates])
    merged.sort(axis=1, kind="stable")
    return merged[:, : beams.shape[1]]
