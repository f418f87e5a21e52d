"""Hierarchical navigable small-world graphs (HNSW) in flat numpy arrays.

A graph has layers, each a table of neighbour numbers. The bottom layer holds all
vectors, each higher one a random part of the one below. A search starts at the
top and moves to ever nearer vectors, keeping the best ``width`` on each layer.
Many vectors are inserted, and many queries searched, in lock-step.

Nearness is the inner product. One added component gives all stored vectors the
same length, which makes the nearest by distance the nearest by inner product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links that a vector makes on insertion; it keeps up to twice as many.
LINKS = 16
#: Vectors inserted or searched together.
TOGETHER = 1024


@dataclass
class Layer:
    """``members``: vector numbers; ``links``: positions in ``members``, or -1."""

    members: np.ndarray
    links: np.ndarray


def _same_length(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(initial=0)  # so that 32-bit squares don't overflow
    squares = (vectors * vectors).sum(axis=1, keepdims=True)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray,
          width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest found for each query from ``starts``: positions (or -1) and nearness."""
    rows = np.arange(len(queries))
    found = np.full((len(queries), width), -1)
    near = np.full((len(queries), width), -np.inf, np.float32)
    done = np.zeros((len(queries), width), bool)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # where -1 points
    found[:, 0], near[:, 0] = starts, (queries * vectors[starts]).sum(axis=1)
    seen[rows, starts] = True
    while len(rows):
        open_ = np.where(done[rows], -np.inf, near[rows])
        best = np.argsort(-open_, axis=1)[:, :4]
        usable = np.take_along_axis(open_, best, axis=1) > -np.inf
        rows, best, usable = rows[usable[:, 0]], best[usable[:, 0]], usable[usable[:, 0]]
        if not len(rows):
            break
        done[rows[:, None], best] = True
        nodes = np.where(usable, found[rows[:, None], best], -1)
        next_ = np.where(nodes[..., None] >= 0, links[nodes], -1).reshape(len(rows), -1)
        next_.sort(axis=1)
        fresh = ~seen[rows[:, None], next_]
        fresh[:, 1:] &= next_[:, 1:] != next_[:, :-1]
        seen[rows[:, None], next_] = True
        nearness = np.where(fresh, np.matmul(vectors[next_], queries[rows][:, :, None])[..., 0], -np.inf)
        all_near = np.hstack([near[rows], nearness])
        kept = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[rows] = np.take_along_axis(all_near, kept, axis=1)
        found[rows] = np.take_along_axis(np.hstack([found[rows], next_]), kept, axis=1)
        done[rows] = np.take_along_axis(np.hstack([done[rows], np.zeros_like(fresh)]), kept, axis=1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, axis=1)
    return np.where(near > -np.inf, np.take_along_axis(found, order, axis=1), -1), near


def _spread(vectors: np.ndarray, found: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first, up to :data:`LINKS` in different directions.

    A candidate that is nearer to a chosen one than to the new vector waits; those
    that wait fill what is left.
    """
    chosen = np.zeros(found.shape, bool)
    rivals = np.matmul(vectors[found], vectors[found].transpose(0, 2, 1))
    for c in range(found.shape[1]):
        rival = np.where(chosen, rivals[:, c], -np.inf).max(axis=1)
        chosen[:, c] = (rival < near[:, c]) & (found[:, c] >= 0) & (chosen.sum(axis=1) < LINKS)
    order = np.argsort(~chosen * found.shape[1] + np.arange(found.shape[1]), axis=1)[:, :LINKS]
    return np.take_along_axis(found, order, axis=1)


def _insert(vectors: np.ndarray, width: int) -> np.ndarray:
    """Neighbour table of one layer, built by inserting its vectors batch by batch."""
    links = np.full((len(vectors), 2 * LINKS), -1)
    at = 0
    while at < len(vectors):
        new = np.arange(at, min(len(vectors), at + min(max(at, 256), TOGETHER)))
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        own = np.argsort(-among, axis=1)[:, :width]
        found, near = np.where(np.take_along_axis(among, own, 1) > -np.inf, new[own], -1), np.take_along_axis(among, own, 1)
        if at:
            starts = np.argmax(vectors[new] @ vectors[:min(at, 256)].T, axis=1)
            older, older_near = _beam(vectors[:at], links[:at], vectors[new], starts, width)
            found, near = np.hstack([found, older]), np.hstack([near, older_near])
            order = np.argsort(-near, axis=1)[:, :width]
            found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        picked = _spread(vectors, found, near)
        a, b = np.repeat(new, picked.shape[1]), picked.ravel()
        a, b = a[b >= 0], b[b >= 0]
        touched = np.unique(np.concatenate([a, b]))
        old_a, old_b = np.repeat(touched, links.shape[1]), links[touched].ravel()
        pairs = np.unique(np.concatenate([np.stack([a, b]), np.stack([b, a]), np.stack([old_a, old_b])[:, old_b >= 0]], axis=1), axis=1)
        own_pick = np.isin(pairs[0] * len(vectors) + pairs[1], a * len(vectors) + b)
        nearness = (vectors[pairs[0]] * vectors[pairs[1]]).sum(axis=1)
        pairs = pairs[:, np.lexsort([-nearness, ~own_pick, pairs[0]])]
        first = np.searchsorted(pairs[0], pairs[0])
        rank = np.arange(pairs.shape[1]) - first
        kept = rank < links.shape[1]
        links[touched] = -1
        links[pairs[0][kept], rank[kept]] = pairs[1][kept]
        at = new[-1] + 1
    return links


def build(vectors: np.ndarray, width: int = 48) -> list[Layer]:
    """Layers of a graph over ``vectors``, the top one first."""
    vectors = _same_length(vectors)
    height = np.floor(-np.log(np.random.default_rng(1).random(len(vectors))) / np.log(LINKS)).astype(int)
    layers = []
    for level in range(height.max(initial=0), -1, -1):
        members = np.flatnonzero(height >= level)
        layers.append(Layer(members.astype(np.int32), _insert(vectors[members], width).astype(np.int32)))
    return layers


def search(vectors: np.ndarray, layers: list[Layer], queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of up to ``width`` near vectors for each query, -1 where fewer were found."""
    vectors = _same_length(vectors)
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    queries = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
    results = []
    for at in range(0, len(queries), TOGETHER):
        part = queries[at:at + TOGETHER]
        near = np.full(len(part), layers[0].members[0])
        for layer in layers:
            starts = np.searchsorted(layer.members, near)
            found, _ = _beam(vectors[layer.members], layer.links, part, starts, width if layer is layers[-1] else 8)
            near = layer.members[found[:, 0]]
        results.append(np.where(found >= 0, layers[-1].members[found], -1))
    return np.concatenate(results) if results else np.zeros((0, width), np.int64)
