import numpy as np
import pytest
from pyspark.sql import functions as F

from failcast.operators.ranking import approx_quantiles, exact_quantiles, positions_within


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(4):
        vals = rng.integers(0, 5 + 20 * g, 300 + 100 * g).astype(float)
        vals[:150] = 3.0  # a heavily repeated value
        rows += [(g, float(v)) for v in vals]
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g])
        for p in probs:
            assert abs(got[g][f"p{int(p * 100)}"] - np.quantile(vals, p)) < 1e-9
    assert 9 not in got


def test_approx_quantile_is_a_present_value(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1000)], "g int, v double")
    r = approx_quantiles(df, ["g"], "v", [0.5]).collect()[0]
    assert abs(r["p50"] - 500) <= 10


def test_positions_are_dense_and_ordered(spark):
    rows = [(g, (i * 7919) % 1000, i) for g in range(3) for i in range(200 + g)]
    df = spark.createDataFrame(rows, "g int, v long, k long")
    out = positions_within(df, ["g"], ["v", "k"], "pos", "n").collect()
    for g in range(3):
        mine = sorted((r["pos"], r["v"], r["k"]) for r in out if r["g"] == g)
        assert [p for p, _, _ in mine] == list(range(200 + g))
        assert [(v, k) for _, v, k in mine] == sorted((v, k) for gg, v, k in rows if gg == g)


def test_ranks_after_a_shuffle_keep_every_row(spark):
    # the input arrives from an aggregation, so its row order inside partitions is not fixed
    base = spark.range(0, 20000).select((F.col("id") % 7).alias("g"), ((F.col("id") * 7919) % 5003).cast("double").alias("v"))
    agg = base.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")).repartition(16)
    out = positions_within(agg, ["g"], ["v"], "pos", "total").collect()
    expected = agg.count()
    assert len(out) == expected
    for g in range(7):
        mine = sorted(r["pos"] for r in out if r["g"] == g)
        assert mine == list(range(len(mine)))


@pytest.mark.parametrize(("small", "sketch"), [(20_000, 5_000), (800, 200), (200, 50)])
def test_quantiles_of_hot_and_tied_groups(spark, monkeypatch, small, sketch):
    monkeypatch.setattr("failcast.operators.ranking.SMALL_GROUP", small)
    monkeypatch.setattr("failcast.operators.ranking.SKETCH", sketch)
    rng = np.random.default_rng(3)
    groups = {"hot": rng.normal(size=6000), "tied": np.repeat([1.0, 2.0, 5.0], [700, 10, 3]), "two": np.array([1.0, 4.0]), "one": np.array([7.0]),
              "steps": np.round(rng.random(900), 1)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("hot", None), ("gone", None)]
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], "v", probs, [f"q{i}" for i in range(6)]).collect()
    assert {r["g"] for r in found} == set(groups)
    for r in found:
        np.testing.assert_allclose(r[1:], np.quantile(groups[r["g"]], probs), rtol=1e-12)


def test_values_of_large_groups_stay_where_they_are(spark, monkeypatch):
    monkeypatch.setattr("failcast.operators.ranking.SMALL_GROUP", 100)
    rows = spark.range(1001).select((F.col("id") % 1000 == 999).alias("g"), F.col("id").cast("double").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(rows, ["g"], "v", [0.5], ["m"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert {r["g"]: r["m"] for r in found.collect()} == {False: 499.5, True: 999.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
