import math
import random

import pytest
from pyspark.sql import functions as F

from failcast.operators.features import (counter_trend_features, distribution_feature_block, histogram_derived_statistics,
                                         histogram_mass_centroid, sensor_features)
from failcast.schema import SensorLayout, infer_layout, numeric_feature_names
from failcast.sources.tables import clean_readouts

# A small hand-built fleet: one counter and one three-bin family, with gaps.
ROWS = [
    (1, 1.0, 10.0, 1.0, 0.0, 1.0), (1, 2.0, 20.0, 0.0, 2.0, 2.0), (1, 4.0, 30.0, None, None, None),
    (2, 1.0, 5.0, 0.0, 0.0, 0.0), (2, 3.0, 5.0, 3.0, None, 1.0),
    (3, 2.0, None, 1.0, 1.0, 1.0),
    (4, 1.0, None, 2.0, 0.0, 0.0), (4, 5.0, 7.0, 0.0, 0.0, 2.0),
]
SCHEMA = "vehicle_id long, time_step double, s171_0 double, s167_0 double, s167_1 double, s167_2 double"
LAYOUT = SensorLayout(["s171_0"], {"s167": ["s167_0", "s167_1", "s167_2"]})


def frame(spark, rows, nan=False):
    if nan:
        rows = [tuple(float("nan") if v is None else v for v in r) for r in rows]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("split", F.lit("train"))
    return clean_readouts(df, LAYOUT)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=2e-6, abs_tol=1e-9)


def check_trend(rows):
    got = {r["vehicle_id"]: r for r in rows}
    expected = {
        1: (10, 30, 20, 20, 8.164966, 6.428571, 0.964286),
        2: (5, 5, 0, 5, 0, 0, None),
        3: (None,) * 7,
        4: (7, 7, 0, 7, 0, None, None),
    }
    for vid, exp in expected.items():
        r = got[vid]
        for name, want in zip(["first", "last", "delta", "mean", "std", "slope", "r2"], exp):
            assert close(r[name], want), (vid, name, r[name], want)


def test_counter_trend_matches_hand_values(spark):
    check_trend(counter_trend_features(frame(spark, ROWS), LAYOUT).collect())


def test_counter_trend_ignores_order_and_nan(spark):
    rows = list(ROWS)
    random.Random(3).shuffle(rows)
    check_trend(counter_trend_features(frame(spark, rows, nan=True).repartition(3), LAYOUT).collect())


def test_histogram_derived_statistics(spark):
    got = {(r["vehicle_id"], r["measure"]): r for r in histogram_derived_statistics(frame(spark, ROWS), LAYOUT).collect()}
    assert close(got[(1, "total")]["mean"], 2) and close(got[(1, "total")]["std"], 2)
    assert close(got[(1, "centroid")]["mean"], 1.25) and close(got[(1, "centroid")]["std"], 0.353553)
    assert close(got[(2, "total")]["std"], 2.828427) and got[(2, "centroid")]["std"] is None
    assert close(got[(3, "total")]["mean"], 3) and got[(3, "total")]["std"] is None
    assert close(got[(4, "centroid")]["std"], 1.414214)


def test_mass_centroid_rows(spark):
    rows = histogram_mass_centroid(frame(spark, ROWS), LAYOUT).collect()
    assert len(rows) == len(ROWS)
    empty = [r for r in rows if r["vehicle_id"] == 1 and r["time_step"] == 4.0][0]
    assert empty["total"] == 0 and empty["centroid"] is None


def test_wide_features_and_study_length(spark):
    wide = {r["vehicle_id"]: r for r in sensor_features(frame(spark, ROWS), LAYOUT).collect()}
    assert [wide[v]["study_length_time_step"] for v in (1, 2, 3, 4)] == [4, 3, 2, 5]
    assert close(wide[1]["s171_0_slope"], 6.428571)
    assert close(wide[1]["s167_total_mean"], 2)


def test_layout_keeps_numeric_bin_order():
    cols = [f"s291_{i}" for i in (10, 2, 0, 1, 9, 3, 4, 5, 6, 7, 8)]
    lay = infer_layout(cols, prefixes=["s291"])
    assert lay.families["s291"] == [f"s291_{i}" for i in range(11)]


def test_full_contract_has_493_numeric_features():
    names = numeric_feature_names()
    assert len(names) == 493 and names[0] == "s171_0_first" and names[-1] == "study_length_time_step"


def test_a_vehicle_may_span_batches(spark):
    layout = SensorLayout(counters=[], families={"167": ["167_0", "167_1"]})
    values = [(1, 0.1, 2.0), (1, 0.1, None), (1, 0.1, 5.0), (2, None, 0.0), (2, None, 4.0), (3, None, None)]
    rows = spark.createDataFrame(values, "vehicle_id long, `167_0` double, `167_1` double").repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        got = {r["vehicle_id"]: r for r in distribution_feature_block(rows, layout).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [got[1][f"167_0_{k}"] for k in ("mean", "std", "min", "max")] == [0.1, 0.0, 0.1, 0.1]
    assert [got[1][f"167_1_{k}"] for k in ("mean", "min", "max")] == [3.5, 2.0, 5.0] and got[1]["167_1_std"] == pytest.approx(4.5**0.5)
    assert got[2]["167_0_mean"] is None and got[2]["167_total_mean"] == 2.0 and got[2]["167_centroid_mean"] == 1.0 and got[2]["167_centroid_std"] is None
    assert got[3]["167_1_min"] is None and got[3]["167_total_max"] == 0.0 and got[3]["167_centroid_max"] is None
