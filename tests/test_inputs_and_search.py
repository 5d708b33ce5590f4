"""CSV input, input that lacks contract features, and the random search on few small models."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from failcast.operators.sampling import stratified_folds
from failcast.plans.feature_tables import feature_table, fit_contract, stored_features
from failcast.plans.modeling import  tune_classifier_random_search
from failcast.schema import SPEC_COLUMNS
from failcast.sources.tables import TABLES, load


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return load(spark, os.path.join(data_dir, "sf0.001"))


def test_csv_tables_give_the_same_features(spark, source, tmp_path):
    # by default Spark's writer cuts blanks around text and the microseconds of timestamps
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    for name in TABLES:
        table = source.raw(name)
        table.select(*reversed(table.columns)).repartition(2).write.options(header=True, escape='"', **exact).csv(f"{tmp_path}/{name}.csv")
    tables = load(spark, str(tmp_path), "csv")
    for name in TABLES:
        assert dict(tables.raw(name).dtypes).keys() == dict(source.raw(name).dtypes).keys()
    bodies = lambda t: sorted(tuple(r) for r in t.score_requests.select("request_id", "body", "received_at").collect())
    assert bodies(tables) == bodies(source)
    got, want = (stored_features(t)[0].toPandas().set_index("vehicle_id").sort_index() for t in (tables, source))
    assert list(got.columns) == list(want.columns) and (got["split"] == want["split"]).all()
    np.testing.assert_allclose(got.drop(columns="split").to_numpy(float), want.drop(columns="split").to_numpy(float), rtol=1e-6, atol=1e-6)


def test_absent_features_are_zero(spark, source, tmp_path):
    contract = fit_contract(source)
    source.readouts_raw.drop("s171_0", "s167_3").withColumn("other", F.lit(1)).write.parquet(f"{tmp_path}/readouts.parquet")
    source.specs.drop(SPEC_COLUMNS[0]).write.parquet(f"{tmp_path}/specs.parquet")
    for name in ("tte", "eval_labels"):
        source.raw(name).write.parquet(f"{tmp_path}/{name}.parquet")
    table = feature_table(load(spark, str(tmp_path)), contract)
    assert table.columns == ["vehicle_id", "split", *contract.features, "target"]
    absent = [f for f in contract.features if f.startswith(("s171_0_", "s167_3_", f"{SPEC_COLUMNS[0]}_"))]
    assert len(absent) > 11
    rows = table.toPandas()
    assert (rows[[f for f in absent if not f.startswith("Spec")]] == 0).all(axis=None) and (rows["s666_0_mean"] != 0).any()
    assert rows[[f for f in absent if f.startswith("Spec")]].fillna(0).eq(0).all(axis=None)


def plain_average_precision(rows):
    """Mean precision over the positives, where equal scores count together."""
    above = lambda score: [y for y, s in rows if s >= score]
    return np.mean([np.mean(above(s)) for y, s in rows if y == 1])
