"""Mean score of boosted trees with some inputs set to given values.

Setting an input leaves open only the conditions on it.  For each row, the leaves that all other conditions lead to are
found once; which of them a value then picks is the same for all rows, so a product of two matrices gives the margins
of all rows at all values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators.attribution import TreeLeaves

#: Rows that a task compares with all leaves at a time.
BLOCK = 200


def _picked(leaves: TreeLeaves, features: list[int], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each leaf's conditions on `features`, and whether these hold at each point (a row of values, one for each feature)."""
    bits = np.zeros(len(leaves.value), dtype=np.uint32)
    holds = np.ones((len(leaves.value), len(points)), dtype=bool)
    for d in range(leaves.feature.shape[1]):
        for i, feature in enumerate(features):
            asks = leaves.feature[:, d] == feature
            bits |= asks.astype(np.uint32) << np.uint32(d)
            holds[asks] &= (points[:, i] <= leaves.threshold[asks, d, None]) == leaves.below[asks, d, None]
    return bits, holds


def mean_scores(inputs: DataFrame, leaves: TreeLeaves, sweeps: list[tuple[list[int], np.ndarray]]) -> DataFrame:
    """One row per sweep and point: their indexes and mean_score over the inputs `x`, arrays of doubles without NULL.

    A sweep names the inputs that it sets, by index in x, and its points: a row for each, with a value for each input.
    """
    plans = []
    for features, points in sweeps:
        bits, holds = _picked(leaves, features, points)
        moved = bits > 0
        plans.append((bits, moved, holds[moved] * leaves.value[moved, None]))
    sent = inputs.sparkSession.sparkContext.broadcast((leaves, plans))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, planned = sent.value
        whole = np.uint32((1 << trees.feature.shape[1]) - 1)
        totals, n = [np.zeros(values.shape[1]) for _, _, values in planned], 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                met = trees.met(np.stack(batch["x"].iloc[start : start + BLOCK]))
                n += len(met)
                for total, (bits, moved, values) in zip(totals, planned, strict=True):
                    reached = ((met | bits) == whole).astype(float)
                    margin = reached[:, moved] @ values + (reached[:, ~moved] @ trees.value[~moved])[:, None]
                    total += (1.0 / (1.0 + np.exp(-2.0 * margin))).sum(axis=0)
        if n:
            for i, total in enumerate(totals):
                yield pd.DataFrame({"sweep": i, "point": np.arange(len(total)), "total": total, "n": n})

    # each row is much work, so all cores take part even for a few rows
    dealt = inputs.select("x").repartition(inputs.sparkSession.sparkContext.defaultParallelism)
    parts = dealt.mapInPandas(score, "sweep int, point int, total double, n long")
    return parts.groupBy("sweep", "point").agg((F.sum("total") / F.sum("n")).alias("mean_score"))
