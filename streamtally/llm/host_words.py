"""Words inside host names and paths."""

from __future__ import annotations

import math
from collections.abc import Mapping

# No part of a host name between two dots is longer.
LONGEST_WORD = 63


class Segmenter:
    """Splits concatenated names into their likeliest words (unigram Viterbi).

    Known words cost minus the logarithm of their frequency.  An unknown stretch
    costs more with each letter, so it is used only where no words fit.  ``counts``
    needs only the words inside the names to split, if ``total`` has the sum of all.
    """

    def __init__(self, counts: Mapping[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items() if n > 0}
        self.unknown = math.log(total) + 2.0

    def split(self, name: str) -> list[str]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                cost = self.cost.get(word, self.unknown + 2.0 * len(word))
                options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return words[::-1]
