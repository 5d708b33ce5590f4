"""Survival shares, drift distances, calibration and density curves against hand-worked and plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from failcast.operators.calibration import calibrate, rising_curve
from failcast.operators.drift import distribution_distances
from failcast.operators.metrics import density_curve
from failcast.operators.survival import event_free_share


def test_hand_worked_survival(spark):
    # six vehicles: two repaired at 2, one leaves at 2, one repaired at 5, one leaves at 6, one repaired at 9
    rows = [("a", 2.0, 1), ("a", 2.0, 1), ("a", 2.0, 0), ("a", 5.0, 1), ("a", 6.0, 0), ("a", 9.0, 1), ("b", 1.0, 0)]
    got = event_free_share(spark.createDataFrame(rows, "g string, t double, e int"), ["g"], "t", "e").orderBy("g", "t").collect()
    assert [tuple(r)[:4] for r in got] == [("a", 2.0, 6, 2), ("a", 5.0, 3, 1), ("a", 6.0, 2, 0), ("a", 9.0, 1, 1), ("b", 1.0, 1, 0)]
    assert [r["event_free"] for r in got] == pytest.approx([4 / 6, 4 / 9, 4 / 9, 0, 1])


def test_distances_equal_the_direct_ones(spark):
    rng = random.Random(2)
    value = lambda shift: None if rng.random() < 0.1 else round(rng.gauss(shift, 1), 1)
    rows = [(p, value(0), value(0.5 * (p == "test")), None if p == "test" else 1.0) for p in rng.choices(["train", "test", "validation", "other"], k=900)]
    got = {(r.split, r.feature): r for r in distribution_distances(
        spark.createDataFrame(rows, "split string, a double, b double, gone double"), ["a", "b", "gone"], "split", "train", ["validation", "test"]).collect()}
    for i, name in enumerate(["a", "b", "gone"], 1):
        side = {p: np.array([r[i] for r in rows if r[0] == p and r[i] is not None]) for p in ("train", "validation", "test")}
        for p in ("validation", "test"):
            r, every = got[p, name], np.concatenate([side["train"], side[p]])
            upto = lambda x: (x[:, None] <= every).mean(axis=0)
            assert r.distance == (pytest.approx(np.abs(upto(side["train"]) - upto(side[p])).max()) if len(side[p]) else None)
            assert r.missing == pytest.approx(1 - len(side[p]) / sum(x[0] == p for x in rows))


def plain_curve(points):
    """Pool adjacent violators, one score after the other."""
    pools = []
    for x in sorted({x for x, _ in points}):
        labels = [y for a, y in points if a == x]
        pools.append([[x], labels])
        while len(pools) > 1 and np.mean(pools[-2][1]) >= np.mean(pools[-1][1]):
            xs, ys = pools.pop()
            pools[-1] = [pools[-1][0] + xs, pools[-1][1] + ys]
    return [x for xs, _ in pools for x in xs], [float(np.mean(ys)) for xs, ys in pools for _ in xs]


def test_calibration_equals_plain_pooling(spark):
    rng = random.Random(3)
    points = {m: [(x := round(rng.random(), 2), int(rng.random() < x**2)) for _ in range(n)] for m, n in (("a", 700), ("b", 60), ("c", 1))}
    rows = spark.createDataFrame([(m, float(x), y) for m, own in points.items() for x, y in own], "m string, x double, y int").repartition(7)
    curve = rising_curve(rows, "m", "x", "y")
    asked = [(m, round(i / 333, 5)) for m in "abcd" for i in range(334)]
    got = calibrate(spark.createDataFrame(asked, "m string, x double"), curve, "m", "x").collect()
    assert len(got) == len(asked)
    curves = {m: plain_curve(own) for m, own in points.items()}
    for r in got:
        assert r.calibrated == (pytest.approx(float(np.interp(r.x, *curves[r.m])), abs=1e-12) if r.m in curves else None)
    for m in "ab":
        values = [r.calibrated for r in sorted((r for r in got if r.m == m), key=lambda r: r.x)]
        assert values == sorted(values)
    mean = calibrate(rows, curve, "m", "x").groupBy("m").agg((F.avg("calibrated") - F.avg("y")).alias("d")).collect()
    assert all(abs(r.d) < 1e-12 for r in mean)


def test_density_encloses_one(spark):
    rng = random.Random(4)
    rows = [("a", 0.0), ("a", 1.0), ("flat", 0.5), ("flat", 0.5), ("one", 0.4)] + [("a", round(rng.uniform(0.45, 0.55), 2)) for _ in range(400)]
    got = density_curve(spark.createDataFrame(rows, "g string, x double"), "x", "g").orderBy("g", "point").collect()
    x = np.array([v for g, v in rows if g == "a"])
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in got[:200]:
        assert r.density == pytest.approx(np.mean(np.exp(-(((r.score - x) / h) ** 2) / 2) / (h * math.sqrt(2 * math.pi))))
    assert sum(r.density for r in got[:200]) / 199 == pytest.approx(1, abs=0.01)
    assert len(got) == 600 and all(r.density is None for r in got[200:])
