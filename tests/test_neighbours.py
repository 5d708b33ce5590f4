import math

import numpy as np
import pytest
from failcast.operators.neighbour_cells import approximate_neighbours, assign_cells


def vectors(spark, pts):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "vehicle_id long, x array<double>")


def brute(pts, k):
    out = {}
    for i, p in enumerate(pts):
        d = sorted((math.dist(p, q), j) for j, q in enumerate(pts) if j != i)
        out[i] = [j for _, j in d[:k]]
    return out


def recall(found, pts, k):
    asked = np.random.default_rng(1).choice(len(pts), min(len(pts), 400), replace=False)
    apart = ((pts[asked, None] - pts[None]) ** 2).sum(axis=2)
    apart[np.arange(len(asked)), asked] = np.inf
    want, got = np.argsort(apart, axis=1)[:, :k], {}
    for r in found.collect():
        assert r["distance"] == pytest.approx(math.dist(pts[r["vehicle_id"]], pts[r["neighbour_id"]]), rel=1e-9)
        got.setdefault(r["vehicle_id"], {})[r["rank"]] = r["neighbour_id"]
    assert all(sorted(ranks) == list(range(1, k + 1)) and i not in ranks.values() for i, ranks in got.items()) and len(got) == len(pts)
    return np.mean([len(set(got[i].values()) & set(near)) / k for i, near in zip(asked.tolist(), want.tolist())])


@pytest.mark.parametrize("n", [80, 2_000, 20_000])
def test_approximate_neighbours_are_found_in_cells(spark, n):
    pts = np.random.default_rng(9).normal(size=(n, 8))
    assert recall(approximate_neighbours(vectors(spark, pts), "vehicle_id", 15), pts, 15) >= 0.9


def test_cells_stay_small(spark, monkeypatch):
    monkeypatch.setattr("failcast.operators.neighbour_cells.CELL", 50)
    pts = np.random.default_rng(2).normal(size=(3000, 4))
    pts[1000:2000] = 1.0  # a third of all rows are copies
    cells = assign_cells(vectors(spark, pts), "vehicle_id", range(2), 3000, 1)
    sizes = [r["count"] for r in cells.groupBy("tree", "cell", "part").count().collect()]
    assert sum(sizes) == 6000 and max(sizes) <= 200
    assert approximate_neighbours(vectors(spark, pts[:1]), "vehicle_id", 15).count() == 0
