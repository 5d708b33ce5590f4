"""Model jobs: train, tune, evaluate, persist, score and explain.

Trained bundles are kept under the shared work folder, one per data set and
model name, so the scoring and explanation jobs of a run load the model a
training job saved instead of refitting it.
"""

from __future__ import annotations

import itertools
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.operators import metrics as M
from failcast.operators.attribution import shapley_values
from failcast.operators.dependence import mean_scores
from failcast.operators.history import feature_history
from failcast.operators.labels import encode_specs, unique_by_key
from failcast.operators.model import (BoostingSettings, BundleMismatch, ModelBundle, bundle_exists,
                                      feature_importance, fit_classifier, load_bundle, save_bundle,
                                      staged_scores, tree_leaves, used_features)
from failcast.operators.ranking import exact_quantiles
from failcast.operators.sampling import stratified_folds, stratified_holdout
from failcast.plans.evaluation import background_sample, test_errors
from failcast.plans.feature_tables import _folder_tag, data_tag, stored_features
from failcast.session import ensure_checkpoint_dir, is_stored, work_dir
from failcast.sources.tables import TruckTables

# Baseline settings of the failure classifier (trees, depth, rate, row and feature sampling, seed).
BASELINE = BoostingSettings(trees=300, depth=5, learning_rate=0.05, row_sampling=0.8, feature_sampling=0.8, seed=42)
# Published best settings of the random search, used when no search result was saved;
# the positive weight is half the negatives-to-positives ratio.
TUNED_DEFAULT = dict(trees=300, depth=5, learning_rate=0.1, row_sampling=0.7, feature_sampling=1.0,
                     min_child_weight=3.0, weight_factor=0.5)
# Search space of the random search.
SEARCH_SPACE = {
    "trees": [200, 300, 400, 500],
    "depth": [3, 4, 5, 6],
    "learning_rate": [0.01, 0.03, 0.05, 0.1],
    "row_sampling": [0.7, 0.8, 0.9, 1.0],
    "feature_sampling": [0.6, 0.7, 0.8, 1.0],
    "min_child_weight": [1, 3, 5, 7],
    "weight_factor": [0.5, 1.0, 1.5],
}
ABLATION = BoostingSettings(trees=200, depth=5, learning_rate=0.1, row_sampling=1.0, feature_sampling=1.0, seed=42)

#: Held while the tuned model is looked up or trained, so that jobs side by side train it once.
_TUNED = threading.Lock()


def model_path(t: TruckTables, name: str) -> str:
    return work_dir(t.spark, "models", data_tag(t), name)


def labelled_features(t: TruckTables) -> tuple[DataFrame, list[str]]:
    table, contract = stored_features(t)
    return table, contract.features


def train_class_weight(t: TruckTables) -> float | None:
    table, _ = stored_features(t)
    row = table.filter((F.col("split") == "train") & F.col("target").isNotNull()).agg(
        F.count_if(F.col("target") == 0).alias("neg"), F.count_if(F.col("target") == 1).alias("pos")).collect()[0]
    return float(row["neg"]) / row["pos"] if row["pos"] else None


def baseline_bundle(t: TruckTables) -> ModelBundle:
    """The weighted baseline classifier, trained once per data set and saved."""
    path = model_path(t, "baseline")
    table, features = labelled_features(t)
    if bundle_exists(t.spark, path):
        return load_bundle(t.spark, path, features)
    weight = train_class_weight(t)
    settings = BoostingSettings(**{**BASELINE.__dict__, "positive_weight": weight})
    bundle = fit_classifier(table.filter(F.col("split") == "train"), features, settings)
    save_bundle(bundle, path)
    return bundle


def tuned_bundle(t: TruckTables) -> ModelBundle:
    """The tuned classifier: the random search's refit if saved, else the published best settings."""
    path = model_path(t, "tuned")
    table, features = labelled_features(t)
    with _TUNED:
        if bundle_exists(t.spark, path):
            return load_bundle(t.spark, path, features)
        weight = train_class_weight(t)
        d = dict(TUNED_DEFAULT)
        factor = d.pop("weight_factor")
        settings = BoostingSettings(**d, positive_weight=weight * factor if weight else None, seed=42)
        bundle = fit_classifier(table.filter(F.col("split") == "train"), features, settings)
        save_bundle(bundle, path)
        return bundle


def _split_quality(scored: DataFrame, threshold: float) -> DataFrame:
    groups = ["split"]
    counts = M.confusion_counts(scored, groups, threshold)
    auc = M.roc_auc(scored, groups).select("split", "roc_auc")
    ap = M.average_precision(scored, groups)
    return auc.join(ap, "split").join(counts, "split").select("split", "roc_auc", "average_precision",
                                                              "tn", "fp", "fn", "tp")


def train_baseline_classifier(t: TruckTables) -> DataFrame:
    """Quality of the baseline classifier on every split at threshold 0.5."""
    bundle = baseline_bundle(t)
    table, _ = labelled_features(t)
    rows = table.filter(F.col("target").isNotNull())
    scored = bundle.score(rows, ["vehicle_id", "split", "target"]).select(
        "split", F.col("target").cast("int").alias("y_true"), F.col("failure_probability").alias("y_proba"))
    curve_path = f"{model_path(t, 'baseline')}/boosting_round_curve"
    if not is_stored(t.spark, curve_path):
        boosting_round_curve(t).write.mode("overwrite").parquet(curve_path)
    return _split_quality(scored, 0.5)


def boosting_round_curve(t: TruckTables) -> DataFrame:
    """Average precision on train and validation after each boosting round."""
    bundle = baseline_bundle(t)
    table, _ = labelled_features(t)
    rows = table.filter(F.col("split").isin("train", "validation") & F.col("target").isNotNull())
    staged = staged_scores(bundle, rows, ["split", "vehicle_id", "target"])
    df = staged.select(F.concat_ws(":", "split", F.col("round").cast("string")).alias("model_name"),
                       F.col("target").cast("int").alias("y_true"), F.col("score").alias("y_proba"))
    ap = M.average_precision(df, ["model_name"])
    parts = F.split("model_name", ":")
    return ap.select(parts[0].alias("split"), parts[1].cast("int").alias("round"), "average_precision")


def model_feature_importance(t: TruckTables, top: int = 20) -> DataFrame:
    bundle = tuned_bundle(t)
    rows = sorted(feature_importance(bundle), key=lambda r: (-r[1], r[0]))[:top]
    return t.spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                   "rank int, feature string, importance double")


def model_bundle_roundtrip(t: TruckTables) -> DataFrame:
    """Scores before saving and after reloading the bundle in a new session; a reordered contract is refused."""
    bundle = baseline_bundle(t)
    table, features = labelled_features(t)
    before = bundle.score(table, ["split", "vehicle_id"]).withColumnRenamed("failure_probability", "score_before")
    path = work_dir(t.spark, "models", _folder_tag(t.folder), "roundtrip")
    save_bundle(bundle, path)
    other = t.spark.newSession()
    try:
        load_bundle(other, path, list(reversed(features)))
        raise AssertionError("a bundle with a different feature order was accepted")
    except BundleMismatch:
        pass
    reloaded = load_bundle(other, path, features)
    after = reloaded.score(stored_features(replace(t, spark=other))[0], ["split", "vehicle_id"]) \
        .withColumnRenamed("failure_probability", "score_after")
    return before.join(after, ["split", "vehicle_id"], "inner").select("split", "vehicle_id", "score_before",
                                                                       "score_after")


def score_fleet_batch(t: TruckTables, out_path: str | None = None, model: str = "baseline") -> DataFrame:
    """Failure probability and alert decision of the baseline or tuned model for every vehicle, written by split."""
    bundle = {"baseline": baseline_bundle, "tuned": tuned_bundle}[model](t)
    table, _ = labelled_features(t)
    scored = bundle.score(table, ["split", "vehicle_id"])
    out = scored.select("split", "vehicle_id", "failure_probability",
                        (F.col("failure_probability") >= F.lit(bundle.threshold)).alias("failure_imminent"),
                        F.lit(float(bundle.threshold)).alias("threshold_used"))
    target = out_path or work_dir(t.spark, "scores", _folder_tag(t.folder))
    out.write.mode("overwrite").partitionBy("split").parquet(f"{target}/fleet_scores")
    return t.spark.read.parquet(f"{target}/fleet_scores").select(*out.columns)


def score_vehicle_history(t: TruckTables, bundle: ModelBundle | None = None) -> DataFrame:
    """The failure probability that every vehicle would have had after each upload, and when it would first have raised an alert."""
    bundle = bundle or baseline_bundle(t)
    contract = stored_features(t)[1]
    one_hot = encode_specs(unique_by_key(t.specs, "vehicle_id", "specs"), contract.vocab)
    specs = one_hot.select("vehicle_id", F.array(*[F.col(f"`{c}`") for c in contract.one_hot]).cast("array<int>").alias("one_hot"))
    history = feature_history(t.readouts.join(specs, "vehicle_id", "left"), contract.numeric, keep=("one_hot",))
    rows = history.select("*", *[F.get("one_hot", F.lit(i)).alias(c) for i, c in enumerate(contract.one_hot)])
    ensure_checkpoint_dir(t.spark)
    scored = bundle.score(rows, ["split", "vehicle_id", "time_step"]).withColumn("failure_imminent", F.col("failure_probability") >= F.lit(bundle.threshold)).checkpoint()
    alerts = scored.filter("failure_imminent").groupBy("split", "vehicle_id").agg(F.min("time_step").alias("first_alert_time"))
    return scored.join(alerts, ["split", "vehicle_id"], "left").select(*scored.columns, "first_alert_time")


# ---------------------------------------------------------------- search

def draw_candidates(n: int = 20, seed: int = 42) -> list[dict]:
    """n distinct settings drawn uniformly without replacement from the search space."""
    keys = list(SEARCH_SPACE)
    grid = list(itertools.product(*[SEARCH_SPACE[k] for k in keys]))
    picks = random.Random(seed).sample(range(len(grid)), n)
    return [dict(zip(keys, grid[i])) for i in picks]


def tune_classifier_random_search(t: TruckTables, n_candidates: int = 20, folds: int = 3,
                                  parallelism: int = 4, seed: int = 42, candidates: list[dict] | None = None) -> DataFrame:
    """Random search scored by mean average precision over stratified folds; refits and saves the best.

    `candidates` are settings to compare instead of drawn ones.
    """
    table, features = labelled_features(t)
    train = table.filter((F.col("split") == "train") & F.col("target").isNotNull())
    assigned = stratified_folds(train, "target", folds, seed).cache()
    weight = train_class_weight(t) or 1.0
    cands = candidates or draw_candidates(n_candidates, seed)

    def settings_of(c: dict) -> BoostingSettings:
        return BoostingSettings(trees=c["trees"], depth=c["depth"], learning_rate=c["learning_rate"],
                                row_sampling=c["row_sampling"], feature_sampling=c["feature_sampling"],
                                min_child_weight=float(c["min_child_weight"]),
                                positive_weight=weight * c["weight_factor"], seed=seed)

    def fold_score(job):
        i, k = job
        fit = fit_classifier(assigned.filter(F.col("fold") != k), features, settings_of(cands[i]))
        held = fit.score(assigned.filter(F.col("fold") == k), ["target"]).select(
            F.lit("x").alias("g"), F.col("target").cast("int").alias("y_true"),
            F.col("failure_probability").alias("y_proba"))
        ap = M.average_precision(held, ["g"]).collect()
        return i, (ap[0]["average_precision"] if ap else None)

    jobs = [(i, k) for i in range(len(cands)) for k in range(folds)]
    with ThreadPoolExecutor(parallelism) as pool:
        results = list(pool.map(fold_score, jobs))
    scores: dict[int, list[float]] = {}
    for i, ap in results:
        scores.setdefault(i, []).append(ap if ap is not None else 0.0)
    rows = [(i, c["trees"], c["depth"], float(c["learning_rate"]), float(c["row_sampling"]),
             float(c["feature_sampling"]), float(c["min_child_weight"]), float(weight * c["weight_factor"]),
             float(np.mean(scores[i]))) for i, c in enumerate(cands)]
    out = t.spark.createDataFrame(rows, "candidate int, trees int, depth int, learning_rate double, "
                                        "row_sampling double, feature_sampling double, min_child_weight double, "
                                        "positive_weight double, mean_average_precision double")
    best = max(range(len(cands)), key=lambda i: (np.mean(scores[i]), -i))
    bundle = fit_classifier(train, features, settings_of(cands[best]))
    save_bundle(bundle, model_path(t, "tuned"))
    # one row per candidate: the ranking window is bounded by the candidate count
    w = Window.orderBy(F.col("mean_average_precision").desc())
    return out.withColumn("rank", F.rank().over(w).cast("int"))


# ---------------------------------------------------------------- ablation

def feature_group_ablation(t: TruckTables, threshold: float = 0.51) -> DataFrame:
    """Retrain on all, non-slope and slope-only features of the test fit part; rates on the holdout."""
    table, features = labelled_features(t)
    test = table.filter((F.col("split") == "test") & F.col("target").isNotNull())
    parts = stratified_holdout(test, "target", 3, 42).cache()
    sets = {"all": features, "no_slope": [f for f in features if "slope" not in f],
            "slope_only": [f for f in features if "slope" in f]}

    def run(item):
        name, cols = item
        if not cols:
            return name, 0, None, None
        bundle = fit_classifier(parts.filter(F.col("part") == "fit"), cols, ABLATION)
        held = bundle.score(parts.filter(F.col("part") == "holdout"), ["target"]).select(
            F.lit(name).alias("g"), F.col("target").cast("int").alias("y_true"),
            F.col("failure_probability").alias("y_proba"))
        r = M.error_rates(held, ["g"], threshold).collect()
        return name, len(cols), (r[0]["fpr"] if r else None), (r[0]["fnr"] if r else None)

    with ThreadPoolExecutor(3) as pool:
        rows = list(pool.map(run, sets.items()))
    return t.spark.createDataFrame(rows, "feature_set string, n_features int, fpr double, fnr double")


# ---------------------------------------------------------------- explanations

def explained_rows(t: TruckTables) -> DataFrame:
    """Test error rows of the tuned model with their full feature rows."""
    table, features = labelled_features(t)
    errs = test_errors(t).select("vehicle_id", "error_type")
    return errs.join(table.filter(F.col("split") == "test").select("vehicle_id", *features), "vehicle_id", "inner")


def _grid(rows: DataFrame, feature: str, points: int) -> list[float]:
    """Up to ``points`` evenly spaced values from the 5th to the 95th percentile, or the distinct values there."""
    q = exact_quantiles(rows.select(F.lit(1).alias("g"), F.col(f"`{feature}`").cast("double").alias("v")),
                        ["g"], "v", [0.05, 0.95], ["lo", "hi"]).collect()
    if not q or q[0]["lo"] is None:
        return []
    lo, hi = q[0]["lo"], q[0]["hi"]
    inside = rows.select(F.col(f"`{feature}`").cast("double").alias("v")).filter(
        (F.col("v") >= lo) & (F.col("v") <= hi)).distinct().limit(points).collect()
    values = sorted(r["v"] for r in inside)
    if len(values) < points:
        return values
    return [float(v) for v in np.linspace(lo, hi, points)]


def _top_features(bundle: ModelBundle, n: int) -> list[str]:
    return [f for f, _ in sorted(feature_importance(bundle), key=lambda r: (-r[1], r[0]))[:n]]


def partial_dependence(t: TruckTables, n_features: int = 3, points: int = 100) -> DataFrame:
    """Mean tuned-model score with one top feature set to each grid value."""
    bundle = tuned_bundle(t)
    rows = explained_rows(t).cache()
    grids = {f: grid for f in _top_features(bundle, n_features) if (grid := _grid(rows, f, points))}
    if not grids:
        return t.spark.createDataFrame([], "feature string, grid_value double, mean_score double")
    sweeps = [([bundle.features.index(f)], np.array(grid, dtype=float)[:, None]) for f, grid in grids.items()]
    found = mean_scores(bundle.inputs(rows, []), tree_leaves(bundle), sweeps)
    names, values = F.array(*[F.lit(f) for f in grids]), F.array(*[F.array(*[F.lit(float(v)) for v in grid]) for grid in grids.values()])
    return found.select(names[F.col("sweep")].alias("feature"), values[F.col("sweep")][F.col("point")].alias("grid_value"), "mean_score")


def two_way_partial_dependence(t: TruckTables, points: int = 20) -> DataFrame:
    """Mean tuned-model score with the two top features set to each pair of their grid values."""
    bundle = tuned_bundle(t)
    rows = explained_rows(t).cache()
    a, b = _top_features(bundle, 2)
    pairs = list(itertools.product(_grid(rows, a, points), _grid(rows, b, points)))
    if not pairs:
        return t.spark.createDataFrame([], "feature_a string, a_value double, feature_b string, b_value double, "
                                           "mean_score double")
    sweep = [bundle.features.index(a), bundle.features.index(b)], np.array(pairs, dtype=float)
    found = mean_scores(bundle.inputs(rows, []), tree_leaves(bundle), [sweep])
    a_value, b_value = (F.array(*[F.lit(float(pair[i])) for pair in pairs])[F.col("point")] for i in (0, 1))
    return found.select(F.lit(a).alias("feature_a"), a_value.alias("a_value"), F.lit(b).alias("feature_b"),
                        b_value.alias("b_value"), "mean_score")


def shapley_attribution(t: TruckTables, per_type: int = 200, background: int = 200, orders: int = 1, seed: int = 42) -> DataFrame:
    """Shapley attribution of the tuned model's probability for sampled FP and FN rows.

    One row per sampled vehicle and feature that the model splits on.  A vehicle's attributions add up to its
    probability less the mean probability of the background sample.
    """
    bundle = tuned_bundle(t)
    w = Window.partitionBy("error_type").orderBy(F.xxhash64(F.lit(seed), F.col("vehicle_id")), "vehicle_id")
    chosen = explained_rows(t).filter(F.col("error_type").isin("FP", "FN")).withColumn("__r", F.row_number().over(w)) \
        .filter(F.col("__r") <= per_type)
    table, _ = labelled_features(t)
    others = table.filter(F.col("split") == "test").join(background_sample(t, background, seed).select("vehicle_id"), "vehicle_id", "left_semi")
    found = shapley_values(bundle.inputs(chosen, ["vehicle_id", "error_type"]), bundle.inputs(others, []), tree_leaves(bundle),
                           used_features(bundle), orders, seed)
    names = F.array(*[F.lit(f) for f in bundle.features])
    return found.select("vehicle_id", "error_type", names[F.col("feature")].alias("feature"), "attribution")


def attribution_summary(t: TruckTables, top: int = 20) -> DataFrame:
    att = shapley_attribution(t)
    mean_abs = att.groupBy("error_type", "feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    w = Window.partitionBy("error_type").orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc())
    return mean_abs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top).select(
        "error_type", "rank", "feature", "mean_abs_attribution")

