"""Sensor health and trend breaks against plain per-vehicle versions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from failcast.operators.change_points import counter_change_points
from failcast.operators.ranking import running_sums
from failcast.operators.sensor_health import sensor_health
from failcast.schema import COUNTERS, SensorLayout
from failcast.sources.tables import clean_readouts, load

SCHEMA = "vehicle_id long, time_step double, s171_0 double"
LAYOUT = SensorLayout(["s171_0"], {})


def plain_health(readings):
    """(falls, longest flat) of (time, value) pairs."""
    readings = sorted(readings)
    falls, longest, since = 0, None, None
    for i, (time, value) in enumerate(readings):
        if not i or value != readings[i - 1][1]:
            since = time
        falls += bool(i) and value < readings[i - 1][1]
        longest = max(longest or 0.0, time - since)
    return falls, longest


@pytest.mark.parametrize("piece", [7, 10_000])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_health_equals_a_plain_walk(spark, data_dir, monkeypatch, dataset, piece):
    monkeypatch.setattr("failcast.operators.sensor_health.PIECE", piece)  # small pieces: spells and falls cross their borders
    raw = load(spark, os.path.join(data_dir, dataset)).readouts_raw
    raw = raw.filter("vehicle_id % 7 = 0")
    got = {(r["vehicle_id"], r["channel"]): tuple(r)[2:] for r in sensor_health(raw.unionByName(raw)).collect()}
    channels = [c for c in raw.columns if c not in ("vehicle_id", "split", "time_step")]
    assert len(channels) == 105
    by_vehicle = {}
    for r in clean_readouts(raw.distinct()).collect():
        by_vehicle.setdefault(r["vehicle_id"], []).append(r)
    assert len(got) == 105 * len(by_vehicle)
    for vehicle, rows in by_vehicle.items():
        for c in channels:
            readings = [(r["time_step"], r[c]) for r in rows if r[c] is not None]
            assert got[vehicle, c] == (len(rows), len(rows) - len(readings), *plain_health(readings)), (vehicle, c)


@pytest.mark.parametrize("piece", [1, 2, 100])
def test_spell_over_several_pieces(spark, monkeypatch, piece):
    monkeypatch.setattr("failcast.operators.sensor_health.PIECE", piece)
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0.0, 4.0), (1, 1.0, 5.0), (1, 2.0, 5.0), (1, 3.0, None), (1, 4.0, 5.0), (1, 5.0, 5.0), (1, 6.0, 3.0), (1, 7.0, nan), (1, 7.0, None),
            (1, 8.0, 3.0), (2, 1.0, inf), (3, 1.0, 2.0)]
    got = {r["vehicle_id"]: tuple(r)[2:] for r in sensor_health(spark.createDataFrame(rows + rows[:4], SCHEMA), LAYOUT).collect()}
    assert got == {1: (10, 3, 1, 4.0), 2: (1, 1, 0, None), 3: (1, 0, 0, 0.0)}


def test_health_of_no_readouts(spark):
    assert sensor_health(spark.createDataFrame([], SCHEMA), LAYOUT).count() == 0


def plain_break(time, value):
    """The best break by fitting two lines at every possible time."""
    def fit(t, v):
        slope, base = np.polyfit(t - t.mean(), v - v.mean(), 1)
        return slope, float(((v - v.mean() - base - slope * (t - t.mean())) ** 2).sum())

    found = []
    for b in np.unique(time):
        left = time < b
        if min(len(np.unique(time[left])), len(np.unique(time[~left]))) >= 3:
            (before, a), (after, c) = fit(time[left], value[left]), fit(time[~left], value[~left])
            found.append((round((a + c) / fit(time, value)[1], 10), b, before, after))
    return min(found, default=None)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_breaks_equal_fits_at_every_time(spark, data_dir, dataset):
    readouts = load(spark, os.path.join(data_dir, dataset)).readouts.filter("vehicle_id % 3 = 0")
    rows = readouts.select("vehicle_id", "time_step", *COUNTERS).toPandas()
    got = {(r["vehicle_id"], r["counter"]): r for r in counter_change_points(readouts).collect()}
    assert len(got) == rows["vehicle_id"].nunique() * len(COUNTERS)
    breaks = 0
    for vehicle, own in rows.groupby("vehicle_id"):
        for c in COUNTERS:
            part, r = own[["time_step", c]].dropna(), got[vehicle, c]
            if part[c].nunique() < 2 or (want := plain_break(part["time_step"].to_numpy(), part[c].to_numpy(float))) is None:
                assert r["break_time"] is None and r["residual_share"] is None
                continue
            breaks += 1
            assert r["break_time"] == want[1], (vehicle, c)
            assert math.isclose(r["residual_share"], want[0], abs_tol=1e-7) and 0 <= r["residual_share"] <= 1
            assert math.isclose(r["slope_before"], want[2], rel_tol=1e-6, abs_tol=1e-9) and math.isclose(r["slope_after"], want[3], rel_tol=1e-6, abs_tol=1e-9)
    assert breaks > 10


def test_break_of_a_bent_line(spark):
    bent = [(1, float(t), 1e9 + (t if t < 5 else 5 + 3 * (t - 5))) for t in range(10)]  # the bend lies on both lines: t = 5 and 6 tie
    line = [(2, float(t), 0.1 * t + 7) for t in range(10)]
    short = [(3, float(t), float(t * t)) for t in range(5)]
    df = spark.createDataFrame(bent + line + short + [(4, 1.0, None)], SCHEMA)
    got = {r["vehicle_id"]: tuple(r)[2:] for r in counter_change_points(df, LAYOUT).orderBy(F.rand(1)).collect()}
    assert got[1][0] == 5.0 and np.allclose(got[1][1:], (1, 3, 0), atol=1e-9)
    assert got[2] == got[3] == got[4] == (None,) * 4


def test_breaks_do_not_depend_on_the_number_of_pieces(spark, monkeypatch):
    df = spark.range(400).select((F.col("id") % 3).alias("vehicle_id"), F.col("id").cast("double").alias("time_step"),
                                 F.abs(F.col("id") - 150).cast("double").alias(LAYOUT.counters[0]))
    whole = sorted(counter_change_points(df, LAYOUT).select("vehicle_id", "break_time").collect())
    asked = []
    monkeypatch.setattr("failcast.operators.change_points.PIECE", 20)
    monkeypatch.setattr("failcast.operators.change_points.running_sums", lambda *a: asked.append(a[-1]) or running_sums(*a))
    assert sorted(counter_change_points(df, LAYOUT).select("vehicle_id", "break_time").collect()) == whole
    assert asked[0] >= 400 // 20
