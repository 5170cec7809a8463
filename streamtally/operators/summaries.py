"""Per-task Misra-Gries summaries, computed with pandas inside Spark tasks.

This module is shipped to the Python workers by value with the function that
uses it, so executors need only pandas, not this package.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "word string, weight long, is_total boolean"


def prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep a valid summary of at most ``capacity`` counters.

    Subtracting the (capacity+1)-th largest counter from all of them removes
    at least capacity+1 times that amount of mass, so no word loses more than
    (tokens seen) / (capacity + 1).
    """
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def misra_gries(capacity: int):
    """A ``mapInPandas`` function: one summary per task plus its token total.

    Counters are kept below 4 x ``capacity`` while batches stream through, so
    a task's memory does not grow with its vocabulary.
    """
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            words = batch["word"].dropna()
            seen += len(words)
            counts = counts.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 4 * capacity:
                counts = prune(counts, capacity)
        counts = prune(counts, capacity)
        yield pd.DataFrame({"word": pd.Series(counts.index, dtype=object),
                            "weight": counts.to_numpy(dtype="int64"),
                            "is_total": False})
        yield pd.DataFrame({"word": [None], "weight": [seen], "is_total": [True]})
    return summarize
