"""Features after every upload against the feature table of shortened readouts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from failcast.operators.features import sensor_features
from failcast.operators.history import feature_history
from failcast.plans.feature_tables import stored_features
from failcast.plans.modeling import score_vehicle_history
from failcast.schema import SensorLayout, numeric_feature_names
from failcast.sources.tables import load


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_dir, request):
    return load(spark, os.path.join(data_dir, request.param))


def test_every_upload_has_the_features_of_the_readouts_so_far(tables, monkeypatch):
    monkeypatch.setattr("failcast.operators.history.PIECE", 60)  # most vehicles span pieces
    names = numeric_feature_names()
    history = feature_history(tables.readouts, names).toPandas()
    keys = tables.readouts.select("vehicle_id", "time_step").distinct()
    assert len(history) == keys.count() and not history.duplicated(["vehicle_id", "time_step"]).any()
    for cut in (200.0, None):
        readouts = tables.readouts if cut is None else tables.readouts.filter(F.col("time_step") <= cut)
        expected = sensor_features(readouts).toPandas().set_index("vehicle_id").sort_index()
        upto = history if cut is None else history[history["time_step"] <= cut]
        got = upto.sort_values("time_step").groupby("vehicle_id").tail(1).set_index("vehicle_id").sort_index()
        assert list(got.index) == list(expected.index)
        for name in names:
            np.testing.assert_allclose(got[name].to_numpy(float), expected[name].to_numpy(float), rtol=1e-6, atol=1e-6, err_msg=name)


def test_what_is_known_of_a_vehicle_is_kept_with_its_history(spark, monkeypatch):
    monkeypatch.setattr("failcast.operators.history.PIECE", 10)
    readouts = spark.range(40).select(F.lit("train").alias("split"), (F.col("id") % 3).alias("vehicle_id"), F.col("id").cast("double").alias("time_step"),
                                      F.col("id").cast("double").alias("s171_0"), F.array(F.col("id") % 3, F.lit(None)).alias("marks"))
    rows = feature_history(readouts, ["s171_0_first"], SensorLayout(["s171_0"], {}), keep=("marks",)).collect()
    assert len(rows) == 40 and all(r["marks"] == [r["vehicle_id"], None] and r["s171_0_first"] == r["vehicle_id"] for r in rows)
