"""A directed neighbour graph with robust pruning, in numpy."""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 48
RELAXED = 1.2


def _distances(vectors: np.ndarray, norms: np.ndarray, ids: np.ndarray,
               queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of vector ids."""
    dots = np.einsum("qkd,qd->qk", vectors[ids], queries)
    return norms[ids] - 2 * dots + np.einsum("qd,qd->q", queries, queries)[:, None]


def beam_search(vectors: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray,
                width: int = BEAM) -> np.ndarray:
    """The ``width`` nearest vectors that a greedy walk from ``start`` meets.

    All queries walk at once: each step expands every query's nearest vector not
    yet expanded.  ``links`` holds -1 where a vector has fewer neighbours; so
    does the result where fewer vectors were met.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    norms = np.einsum("nd,nd->n", vectors, vectors)
    seen = np.zeros((count, len(vectors)), bool)
    ids = np.full((count, width), -1)
    near = np.full((count, width), np.inf)
    open_ = np.zeros((count, width), bool)
    ids[:, 0], open_[:, 0], seen[:, start] = start, True, True
    near[:, 0] = _distances(vectors, norms, ids[:, :1], queries)[:, 0]
    while open_.any():
        nearest = np.where(open_, near, np.inf).argmin(axis=1)[:, None]
        active = np.take_along_axis(open_, nearest, 1)
        np.put_along_axis(open_, nearest, False, 1)
        new = np.where(active, links[np.take_along_axis(ids, nearest, 1)[:, 0]], -1)
        fresh = (new >= 0) & ~seen[rows, new]
        seen[np.broadcast_to(rows, new.shape)[fresh], new[fresh]] = True
        far = np.where(fresh, _distances(vectors, norms, new, queries), np.inf)
        all_ids = np.hstack([ids, np.where(fresh, new, -1)])
        all_near, all_open = np.hstack([near, far]), np.hstack([open_, fresh])
        order = np.argsort(all_near, axis=1, kind="stable")[:, :width]
        ids, near, open_ = (np.take_along_axis(a, order, 1) for a in (all_ids, all_near, all_open))
    return ids


def _prune(vectors: np.ndarray, point: int, others: np.ndarray, degree: int) -> np.ndarray:
    """Keep near neighbours that no kept one is much closer to than the point."""
    others = np.unique(others[(others >= 0) & (others != point)])
    gap = np.einsum("nd,nd->n", vectors[others] - vectors[point], vectors[others] - vectors[point])
    order = np.argsort(gap, kind="stable")
    others, gap = others[order], gap[order]
    among = vectors[others]
    norms = np.einsum("nd,nd->n", among, among)
    between = norms[:, None] + norms - 2 * among @ among.T
    alive, kept = np.ones(len(others), bool), []
    for i in range(len(others)):
        if alive[i]:
            kept.append(others[i])
            if len(kept) == degree:
                break
            alive &= RELAXED ** 2 * between[i] > gap
    return np.array(kept, dtype=np.int64)


def build(vectors: np.ndarray, degree: int = DEGREE, seed: int = 3) -> tuple[np.ndarray, int]:
    """Neighbour lists of all vectors, and the vector where searches start.

    Vectors join in random order, in batches that double in size.  Each takes its
    neighbours from what a search for it meets, pruned, and links back.  A list is
    pruned again when it has grown to twice the degree.
    """
    size = len(vectors)
    start = int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))
    links = np.full((size, 2 * degree), -1)
    order = np.random.default_rng(seed).permutation(size)
    order = order[order != start]
    at, batch = 0, 1
    while at < len(order):
        joining = order[at:at + batch]
        met = beam_search(vectors, links, start, vectors[joining])
        for point, found in zip(joining, met):
            chosen = _prune(vectors, point, found, degree)
            links[point, :len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = point
                else:
                    again = _prune(vectors, other, np.append(links[other], point), degree)
                    links[other] = -1
                    links[other, :len(again)] = again
        at += len(joining)
        batch = min(2 * batch, 200)
    return links, start
