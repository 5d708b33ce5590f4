import math

from failcast.operators import metrics as M

# Four made-up scored vehicles: labels 0, 0, 1, 1.
SCORES = [("m", "s", 1, 0, 0.1), ("m", "s", 2, 0, 0.4), ("m", "s", 3, 1, 0.35), ("m", "s", 4, 1, 0.8)]
SCHEMA = "model_name string, split string, vehicle_id long, y_true int, y_proba double"
G = ["model_name", "split"]


def df(spark, rows=SCORES):
    return spark.createDataFrame(rows, SCHEMA)


def test_ranking_metrics(spark):
    d = df(spark)
    assert math.isclose(M.roc_auc(d, G).collect()[0]["roc_auc"], 0.75)
    assert math.isclose(M.average_precision(d, G).collect()[0]["average_precision"], 0.833333, rel_tol=1e-6)
    assert math.isclose(M.brier_score(d, G).collect()[0]["brier"], 0.158125)


def test_best_threshold_on_grid(spark):
    sweep = M.threshold_sweep(df(spark), G)
    assert sweep.count() == 99
    best = M.cheapest_thresholds(sweep, ["model_name"], 1).collect()[0]
    assert math.isclose(best["threshold"], 0.11) and best["cost"] == 1.0


def test_grid_matches_linspace_rule():
    g = M.threshold_grid()
    step = (0.99 - 0.01) / 98
    assert len(g) == 99 and g[-1] == 0.99 and g[6] == 6 * step + 0.01


def test_published_confusion_matrices(spark):
    rows = []
    vid = 0
    for split, (tn, fp, fn, tp) in {"validation": (4442, 528, 54, 22), "test": (4169, 816, 39, 21)}.items():
        for y, p, n in [(0, 0.1, tn), (0, 0.9, fp), (1, 0.1, fn), (1, 0.9, tp)]:
            for _ in range(n):
                vid += 1
                rows.append(("tuned", split, vid, y, p))
    d = df(spark, rows)
    c = M.confusion_counts(d, G, 0.51)
    got = {r["split"]: r for r in c.select(*G, "tn", "fp", "fn", "tp", *M.rates_from_counts()).collect()}
    v, t = got["validation"], got["test"]
    assert (round(v["precision"], 4), round(v["recall"], 4), round(v["f1"], 4), v["cost"]) == (0.04, 0.2895, 0.0703, 3228)
    assert (round(t["precision"], 4), round(t["recall"], 4), round(t["f1"], 4), t["cost"]) == (0.0251, 0.35, 0.0468, 2766)


def test_classification_report_rows(spark):
    rep = {r["label"]: r for r in M.classification_report(df(spark), G, 0.5).collect()}
    assert rep["1"]["precision"] == 1.0 and rep["1"]["recall"] == 0.5 and rep["accuracy"]["support"] == 4
    assert rep["accuracy"]["precision"] is None and math.isclose(rep["accuracy"]["f1"], 0.75)


def test_curves_have_origin_and_end(spark):
    roc = sorted(M.roc_curve(df(spark), G).collect(), key=lambda r: -r["threshold"])
    assert roc[0]["threshold"] == float("inf") and (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0)
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    pr = M.pr_curve(df(spark), G).collect()
    assert all(r["baseline"] == 0.5 for r in pr)


def test_single_class_group_gives_null_auc(spark):
    d = df(spark, [("m", "s", 1, 0, 0.2), ("m", "s", 2, 0, 0.3)])
    assert M.roc_auc(d, G).collect()[0]["roc_auc"] is None
    assert M.average_precision(d, G).collect()[0]["average_precision"] is None


def test_histogram_counts_values_within_the_listed_edges(spark):
    values = [i / 1000 for i in range(3, 998, 7)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    rows = sorted(M.equal_width_histogram(table, "v", 50).collect())
    assert sum(r["vehicles"] for r in rows) == len(values)
    for r in rows[:-1]:
        assert r["vehicles"] == sum(r["lower"] <= v < r["upper"] for v in values)
