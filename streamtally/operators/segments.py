"""Segments of clients with similar buying behaviour.

Clients are points: how often they buy and how much they spend each time, both on a
logarithmic scale.  Spark sums the points up as weighted cells, exact ones if there
are few different points.  The cells are small enough for every task, so each task
clusters them from a start of its own, and the best result assigns all clients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_CELLS = 20_000
# Cell widths in standard deviations; 0 keeps every different point.
CELL_WIDTHS = (0.0, *(2.0 ** n for n in range(-10, 13)))
STARTS = 64


def _scaled(value: Column, mean: float, deviation: float) -> Column:
    # Rounding keeps equal clients equal, in whatever order their amounts were added.
    return F.round((value - F.lit(mean)) / F.lit(deviation), 9) if deviation else F.lit(0.0)


def behaviour_points(totals: DataFrame) -> DataFrame:
    """Add ``x`` (purchases) and ``y`` (spend per purchase), scaled over all clients."""
    often = F.round(F.log1p("purchases"), 12)
    much = F.round(F.log1p(F.greatest("spend", F.lit(0.0)) / F.col("purchases")), 12)
    s = totals.agg(*[f(v).alias(f"{n}{i}") for i, v in enumerate((often, much))
                     for n, f in (("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))]
                   ).first()
    spread = [s[f"deviation{i}"] if s[f"low{i}"] != s[f"high{i}"] else 0.0 for i in (0, 1)]
    return totals.withColumns({"x": _scaled(often, s["mean0"], spread[0]),
                               "y": _scaled(much, s["mean1"], spread[1])})


def _cell(width: float) -> list[Column]:
    return [F.floor(F.col(c) / width) if width else F.col(c) for c in ("x", "y")]


def weighted_cells(points: DataFrame) -> np.ndarray:
    """Rows (x, y, weight) of the narrowest cells that number 20,000 or about that."""
    counts = points.agg(*[F.approx_count_distinct(F.struct(*_cell(w)), 0.02) for w in CELL_WIDTHS]).first()
    width = next((w for w, n in zip(CELL_WIDTHS, counts) if n <= MOST_CELLS), CELL_WIDTHS[-1])
    cells = points.groupBy(*[c.alias(n) for c, n in zip(_cell(width), ("i", "j"))]).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight"))
    return np.array(cells.orderBy("i", "j").select("x", "y", "weight").collect(), float).reshape(-1, 3)


def _distances(cells: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :2] - centers[None]) ** 2).sum(axis=2)


def cluster(cells: np.ndarray, k: int, seed: int) -> tuple[float, np.ndarray]:
    """Sum of squares and centers of one run: spread-out first centers, then means."""
    draw, weight = np.random.default_rng(seed), cells[:, 2]
    centers = cells[draw.choice(len(cells), p=weight / weight.sum()), :2][None]
    while len(centers) < k:
        pull = weight * _distances(cells, centers).min(axis=1)
        # Among a few candidates, the one that lowers the sum most becomes a center.
        tried = cells[draw.choice(len(cells), size=4, p=pull / pull.sum()), :2]
        nearest = _distances(cells, centers).min(axis=1)[:, None]
        best = (weight[:, None] * np.minimum(nearest, _distances(cells, tried))).sum(axis=0).argmin()
        centers = np.vstack([centers, tried[best]])
    last = np.inf
    while True:
        squares = _distances(cells, centers)
        total = float((weight * squares.min(axis=1)).sum())
        if total >= last:
            return total, centers
        nearest, last = squares.argmin(axis=1), total
        sums = np.stack([np.bincount(nearest, weight * v, k) for v in (cells[:, 0], cells[:, 1], 1)], axis=1)
        if not sums[:, 2].all():
            # An empty segment takes the cell that fits its own worst.
            sums[np.flatnonzero(sums[:, 2] == 0)] = [*cells[(weight * squares.min(axis=1)).argmax(), :2], 1]
        centers = sums[:, :2] / sums[:, 2:]


def segment_centers(points: DataFrame, k: int, starts: int = STARTS) -> np.ndarray:
    """The best centers of ``starts`` runs; every point itself if there are at most ``k``."""
    spark, cells = points.sparkSession, weighted_cells(points)
    if len(cells) <= k:
        return cells[:, :2]
    shared = spark.sparkContext.broadcast(cells)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cluster(shared.value, k, int(seed)) for seed in batch["id"]]
            yield pd.DataFrame({"squares": [f[0] for f in found], "centers": [f[1].ravel() for f in found]})

    best = spark.range(starts).mapInPandas(run, "squares double, centers array<double>").orderBy(
        "squares", "centers").first()
    return np.array(best["centers"]).reshape(-1, 2)


def client_segments(totals: DataFrame, k: int) -> DataFrame:
    """Put every client into one of ``k`` segments, numbered by ascending mean spend.

    ``totals`` (client_id, purchases, spend) must be a stored table, because it is read
    several times.
    """
    points = behaviour_points(totals)
    distances = [F.struct(((F.col("x") - float(x)) ** 2 + (F.col("y") - float(y)) ** 2).alias("d"),
                          F.lit(i).alias("near")) for i, (x, y) in enumerate(segment_centers(points, k))]
    if not distances:
        return totals.select("client_id", "purchases", "spend", F.lit(None).cast("int").alias("segment"))
    near = points.withColumn("near", F.array_min(F.array(*distances))["near"])
    order = [r["near"] for r in near.groupBy("near").agg(F.avg("spend").alias("mean")).orderBy("mean", "near").collect()]
    number = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("near")).cast("int")
    return near.select("client_id", "purchases", "spend", number.alias("segment"))
