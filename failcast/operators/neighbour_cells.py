"""Approximate nearest neighbours from cells of nearby rows.

A forest cuts the rows into cells: at each level of a tree, every cell is cut at evenly spaced quantiles along a
random direction, until cells hold about CELL rows.  Rows are compared within their cells only, so the work is
rows x trees x CELL, in line with the number of rows.  Near rows may be cut apart in one tree but seldom
in all.  How many trees that takes depends on the data: the true neighbours of a few rows are
found by scanning all rows, and trees are added until enough of those are in the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.session import ensure_checkpoint_dir

#: Rows in a cell, trees added at a time, and most trees.
CELL, TREES, MOST_TREES = 1_000, 6, 96
#: Rows whose true neighbours are looked up, and the share of these that must be found.
QUERIES, RECALL = 200, 0.93


def assign_cells(rows: DataFrame, key: str, trees: range, n: int, seed: int) -> DataFrame:
    """(key, tree, cell, part): the cell of each row in each tree.  A cell that no direction can cut, as its rows are alike, is dealt in parts."""
    levels = math.ceil(math.log(max(n / CELL, 1), 8))
    ways = math.ceil((n / CELL) ** (1 / levels)) if levels else 1

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"]) if len(batch) else np.zeros((0, 1))
            at = [x @ np.random.default_rng((seed, tree)).normal(size=(x.shape[1], levels)) for tree in trees]
            yield pd.concat([pd.DataFrame({key: batch[key], "tree": tree, "p": list(p)}) for tree, p in zip(trees, at, strict=True)])

    cells = rows.select(key, "x").mapInPandas(project, f"{key} {rows.schema[key].dataType.simpleString()}, tree int, p array<double>")
    cells = cells.withColumn("cell", F.lit(0).cast("long"))
    for level in range(levels):
        along = F.col("p")[level]
        cuts = cells.groupBy("tree", "cell").agg(F.percentile_approx(along, [i / ways for i in range(1, ways)], 1000).alias("cuts"))
        passed = F.size(F.filter("cuts", lambda cut: cut < along))
        cells = cells.join(cuts, ["tree", "cell"]).select(key, "tree", "p", (F.col("cell") * ways + passed).alias("cell")).checkpoint()
    sizes = cells.groupBy("tree", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).alias("parts"))
    return cells.join(sizes, ["tree", "cell"]).select(key, "tree", "cell", F.pmod(F.xxhash64(key, "tree"), "parts").alias("part"))


def nearest(ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest other rows of each row.  Products rank the candidates, differences give the distances."""
    level = x - x.mean(axis=0)
    square, out = (level * level).sum(axis=1), []
    take = min(k + 5, len(x))
    for start in range(0, len(x), 200):
        part = x[start : start + 200]
        far = square - 2 * level[start : start + 200] @ level.T
        far[np.arange(len(part)), np.arange(start, start + len(part))] = np.inf
        near = np.argpartition(far, take - 1, axis=1)[:, :take]
        exact = np.stack([np.sqrt(((x[row] - own) ** 2).sum(axis=1)) for row, own in zip(near, part, strict=True)])
        out.append(pd.DataFrame({"i": np.repeat(ids[start : start + 200], take), "j": ids[near].ravel(), "distance": exact.ravel()}))
    found = pd.concat(out)
    found = found[found["i"] != found["j"]].sort_values(["i", "distance", "j"])
    return found.groupby("i", sort=False).head(k)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("i").orderBy("distance", "j")
    return pairs.groupBy("i", "j").agg(F.min("distance").alias("distance")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def approximate_neighbours(vectors: DataFrame, key: str, k: int, seed: int = 7) -> DataFrame:
    """(key, rank, neighbour_id, distance) of the nearest other rows; distances are exact, neighbours may be missed.

    vectors has the unique `key` and `x`, an array of doubles without NULL.  Trees are added until RECALL of the true
    neighbours of QUERIES rows are found.  Data without any nearby rows may reach MOST_TREES first; use exact search there.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(key, "x").checkpoint()
    n, kind = rows.count(), rows.schema[key].dataType.simpleString()

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return nearest(cell[key].to_numpy(), np.stack(cell["x"]), k)

    def search(trees: range) -> DataFrame:
        placed = rows.join(assign_cells(rows, key, trees, n, seed), key)
        return placed.groupBy("tree", "cell", "part").applyInPandas(compare, f"i {kind}, j {kind}, distance double")

    asked = rows.orderBy(F.xxhash64(F.lit(seed), key), key).limit(QUERIES).select(F.col(key).alias("i"), F.col("x").alias("asked"))
    apart = F.aggregate(F.zip_with("x", "asked", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)
    all_of_asked = rows.join(F.broadcast(asked), F.col(key) != F.col("i")).select("i", F.col(key).alias("j"), F.sqrt(apart).alias("distance"))
    true = _best(all_of_asked, k).checkpoint() if n > CELL else None
    done = 1 if true is None else TREES
    found = _best(search(range(done)), k).select("i", "j", "distance").checkpoint()
    while true is not None and done < MOST_TREES and true.join(found, ["i", "j"]).count() < RECALL * true.count():
        found = _best(found.unionByName(search(range(done, done + TREES))), k).select("i", "j", "distance").checkpoint()
        done += TREES
    return _best(found, k).select(F.col("i").alias(key), F.col("rank").cast("int").alias("rank"), F.col("j").alias("neighbour_id"), "distance")
