import math

import numpy as np

from failcast.operators import errors as X

SCHEMA = "vehicle_id long, error_type string, feature string, value double"


def long(spark, a, b, feature="f"):
    rows = [(i, "FP", feature, float(v)) for i, v in enumerate(a)]
    rows += [(100 + i, "FN", feature, float(v)) for i, v in enumerate(b)]
    return spark.createDataFrame(rows, SCHEMA)


def test_cohens_d_example(spark):
    r = X.cohens_d(long(spark, [1, 2, 3], [2, 4, 6])).collect()[0]
    assert math.isclose(r["d"], -1.264911, rel_tol=1e-6) and (r["n_fp"], r["n_fn"]) == (3, 3)


def test_cohens_d_constant_groups_is_zero(spark):
    assert X.cohens_d(long(spark, [2, 2], [5, 5])).collect()[0]["d"] == 0.0


def test_mann_whitney_example(spark):
    r = X.mann_whitney(long(spark, [1, 2, 3], [2, 4, 6])).collect()[0]
    assert r["u_stat"] == 1.5
    assert math.isclose(r["p_value"], 0.268286, rel_tol=1e-5)


def test_mann_whitney_against_direct_formula(spark):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 6, 25).astype(float)
    b = rng.integers(2, 9, 17).astype(float)
    r = X.mann_whitney(long(spark, a, b)).collect()[0]
    allv = np.concatenate([a, b])
    order = allv.argsort(kind="stable")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    u = ranks[:len(a)].sum() - len(a) * (len(a) + 1) / 2
    n1, n2 = len(a), len(b)
    n = n1 + n2
    _, counts = np.unique(allv, return_counts=True)
    s = math.sqrt(n1 * n2 / 12 * ((n + 1) - (counts ** 3 - counts).sum() / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / s
    p = min(1.0, math.erfc(z / math.sqrt(2)))
    assert math.isclose(r["u_stat"], u) and math.isclose(r["p_value"], p, rel_tol=1e-12)


def test_benjamini_hochberg_laws(spark):
    tests = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.5)], "feature string, p_value double")
    q = {r["feature"]: r for r in X.benjamini_hochberg(tests).collect()}
    assert math.isclose(q["a"]["q_value"], 0.04) and math.isclose(q["c"]["q_value"], 0.04 * 4 / 3)
    assert all(r["q_value"] >= r["p_value"] for r in q.values())


def test_median_interpolates(spark):
    rows = [(i, "FP", "f", v) for i, v in enumerate([1.0, 2.0, 4.0, 10.0])] + [(9, "FP", "f", None)]
    med = X.medians(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert med["median"] == 3.0 and med["filled"] == 1


def test_all_missing_feature_gets_zero(spark):
    rows = [(1, "FP", "g", None), (2, "FN", "g", None)]
    assert X.medians(spark.createDataFrame(rows, SCHEMA)).collect()[0]["median"] == 0.0
