"""Word shingles, MinHash signatures and exact overlap, in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash

WORDS = 5
CHUNKS, CHUNK = 16, 4
POSITIONS = CHUNKS * CHUNK
# Of so many differing positions, one chunk at least holds no more than one.  Sets that
# share 75% of their union differ in more with a probability of about 1 in 70,000.
MOST_DIFFERENT = 2 * CHUNKS - 1

_RANDOM = np.random.default_rng(20)
_WORD_FACTORS = _RANDOM.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES = _RANDOM.integers(0, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# How many halves of a byte are not zero.
_HALVES = np.array([(b & 15 > 0) + (b >> 4 > 0) for b in range(256)], np.uint8)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of five words.

    Only A-Z are lower-cased, and only ASCII white space parts words.  Fewer than
    five words make one shingle; no words make none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    count = len(words) - size + 1
    joined = np.full(count, size, np.uint64)
    for k in range(size):
        joined += hashes[k:k + count] * _WORD_FACTORS[k]
    return np.unique(_mixed(joined))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, 32 bits of the smallest value over the set."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096]
        np.minimum(least, (part * _HASHES[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys that any two signatures within MOST_DIFFERENT positions share.

    By the pigeonhole principle such a pair has a chunk with one difference at
    most.  Every chunk gives a key for each position that may differ, made of the
    other three.
    """
    chunks = signatures.reshape(len(signatures), CHUNKS, CHUNK).astype(np.uint64)
    keys = []
    for left_out in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out + 1)
        key = np.broadcast_to(key, chunks.shape[:2]).copy()
        for k in range(CHUNK):
            if k != left_out:
                key = _mixed(key * _MIX + chunks[:, :, k])
        keys.append(key)
    return np.hstack(keys).view(np.int64)


def spanning_stars(count: int, linked: Callable[[int, np.ndarray], np.ndarray]
                   ) -> Iterator[tuple[int, int]]:
    """Pairs (root, member) for the components of items 0 to count - 1.

    ``linked(item, others)`` tells which others the item links to.  Each item is
    compared only with those that no component has taken yet, so a group of close
    copies takes few comparisons, and no link is lost.
    """
    left = np.arange(count)
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            yield from ((int(root), int(x)) for x in left[hit])
            queue.extend(left[hit])
            left = left[~hit]


def shortened(signatures: np.ndarray) -> np.ndarray:
    """Four bits of every position, two positions to a byte."""
    low = (signatures & 15).astype(np.uint8)
    return low[:, ::2] | low[:, 1::2] << 4


def near_signatures(short: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Links between shortened signatures that differ in few enough positions.

    Different positions may be equal in their four bits, so some links are added, but
    none is lost.
    """
    return lambda item, others: (
        _HALVES[short[others] ^ short[item]].sum(axis=1) <= MOST_DIFFERENT)


def similar_sets(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Links between sets whose overlap is ``percent`` of their union or more."""
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    member = np.zeros(ids.max() + 1, np.int32)

    def linked(item: int, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), bool)
        small, large = np.minimum(sizes[others], sizes[item]), np.maximum(sizes[others], sizes[item])
        able = np.flatnonzero(100 * small >= percent * large)
        if len(able):
            member[ids[ends[item] - sizes[item]:ends[item]]] = 1
            size = sizes[others[able]]
            starts = np.cumsum(size) - size
            flat = np.arange(size.sum()) + np.repeat(ends[others[able]] - size - starts, size)
            common = np.add.reduceat(member[ids[flat]], starts)
            member[ids[ends[item] - sizes[item]:ends[item]]] = 0
            hit[able] = 100 * common >= percent * (size + sizes[item] - common)
        return hit

    return linked
