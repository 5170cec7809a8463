"""A linear text classifier over averaged subword vectors, in numpy.

Every word is a bag of hashed character n-grams, the whole word included.  A
word's vector is the mean of its n-gram vectors, a text's vector the mean over
its distinct words, and a two-class softmax reads that.  Vectors and softmax are
trained together.  An unseen misspelling shares most of its n-grams with the
word it comes from, and so most of its vector.  Words that few training texts
hold count less in the mean, as one text says little about them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np

from streamtally.llm.staging import known_words

EDGES = ".,;:!?\"'()[]{}<>|*_-"
CACHED_WORDS = 200_000
COMMON_IN_TEXTS = 5
RARE_SHARE = 0.2
SHORTEST, LONGEST = 3, 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_ngrams(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' character n-grams, word by word, and how many each has.

    Each word gets a mark at both ends.  Its n-grams have 3 to 5 characters; the
    whole marked word is one more.
    """
    marked = [f"<{w.strip(EDGES) or w}>" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(marked)), sizes)
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(codes))
    hashes, owners = [], []
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        ahead = np.zeros(len(codes), np.uint64)
        # A single short word may have fewer characters than n.
        ahead[:max(len(codes) - n + 1, 0)] = codes[n - 1:]
        rolling = (rolling ^ ahead) * FACTOR
        rolling ^= rolling >> np.uint64(31)
        if n >= SHORTEST:
            whole = left >= n
            hashes.append(rolling[whole])
            owners.append(owner[whole])
    place = (np.arange(len(codes)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (codes + (place << np.uint64(32))) * FACTOR
    mixed ^= mixed >> np.uint64(29)
    hashes.append(np.add.reduceat(mixed * FACTOR, starts))
    owners.append(np.arange(len(marked)))
    order = np.argsort(np.concatenate(owners), kind="stable")
    found = ((np.concatenate(hashes)[order] >> np.uint64(20)) % np.uint64(buckets))
    return found.astype(np.int64), np.bincount(np.concatenate(owners), minlength=len(marked))


@dataclass
class SubwordClassifier:
    """Trained weights, folded into one number per n-gram for scoring.

    The softmax of two classes over a mean of vectors is a logistic function of
    a mean of per-n-gram numbers, so scoring needs neither vectors nor matrices.
    """

    gram_weight: np.ndarray
    bias: float
    common: frozenset[str]
    name: str = field(default_factory=lambda: uuid4().hex)

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """Probability of class 1 for each text; 0 for a text without words."""
        return [self._score(set((text or "").lower().split())) for text in texts]

    def _score(self, words: set[str]) -> float:
        if not words:
            return 0.0
        known = known_words(self.name)
        new = [w for w in words if w not in known]
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(words)
            grams, sizes = word_ngrams(new, len(self.gram_weight))
            sums = np.add.reduceat(self.gram_weight[grams], np.cumsum(sizes) - sizes)
            known.update(zip(new, (sums / sizes).tolist()))
        common = words & self.common
        rare = words - common
        total = (math.fsum(map(known.__getitem__, common))
                 + RARE_SHARE * math.fsum(map(known.__getitem__, rare)))
        logit = self.bias + total / (len(common) + RARE_SHARE * len(rare))
        return 1.0 / (1.0 + math.exp(-min(max(logit, -30.0), 30.0)))


def train(texts: list[str], labels: list[int], buckets: int = 1 << 18, dim: int = 4,
          steps: int = 20_000, rate: float = 1.0, seed: int = 7) -> SubwordClassifier:
    """Fit vectors and softmax jointly by gradient steps, one text at a time.

    All texts are gone through at least six times, and until ``steps`` are done.
    Both classes weigh the same.  Each n-gram's step is scaled by how much of it
    the texts hold.  With fewer than two classes there is nothing to separate:
    the result gives every text with words the one label seen, or 0 without any.
    """
    y = np.asarray(labels, dtype=np.int64)
    sizes = np.bincount(y, minlength=2)
    if not sizes.all():
        return SubwordClassifier(np.zeros(buckets, np.float32), 5.0 if sizes[1] else -5.0,
                                 frozenset())
    word_sets = [sorted(set(text.lower().split())) for text in texts]
    held_by = Counter(word for words in word_sets for word in words)
    common = frozenset(w for w, n in held_by.items() if n >= COMMON_IN_TEXTS)

    held, energy, bags = np.zeros(buckets), np.zeros(buckets), []
    for words in word_sets:
        if not words:
            bags.append((np.empty(0, np.int64), np.empty(0, np.float32)))
            continue
        grams, counts = word_ngrams(words, buckets)
        weight = np.array([1.0 if w in common else RARE_SHARE for w in words])
        ids, inverse = np.unique(grams, return_inverse=True)
        share = np.bincount(inverse, weights=np.repeat(weight / counts, counts)) / weight.sum()
        bags.append((ids.astype(np.int32), share.astype(np.float32)))
        held[ids] += 1
        energy[ids] += share ** 2
    typical = energy.sum() / max(held.sum(), 1.0)
    scale = (1.0 / np.sqrt(energy + 10.0 * typical + 1e-12)).astype(np.float32)

    rng = np.random.default_rng(seed)
    vectors = np.zeros((buckets, dim), np.float32)
    softmax = rng.uniform(-1, 1, (2, dim)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    class_weight = len(y) / (2.0 * sizes)
    epochs = max(6, steps // len(bags))
    for epoch in range(epochs):
        step = rate * (1.0 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            ids, share = bags[i]
            hidden = share @ vectors[ids]
            logits = softmax @ hidden + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y[i]] -= 1.0
            error = (error * class_weight[y[i]]).astype(np.float32)
            vectors[ids] -= (step * share * scale[ids])[:, None] * (error @ softmax)
            softmax -= 0.05 * step * np.outer(error, hidden)
            bias -= 0.05 * step * error
    return SubwordClassifier(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]), common)
