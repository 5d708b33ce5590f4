"""Evaluation jobs over the logged scores of the deployed models.

Each function reads the scored vehicles and both label tables of one data
set and returns a DataFrame per (model, split) or per vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.operators import metrics as M
from failcast.operators.calibration import calibrate, rising_curve
from failcast.operators.labels import resolve_target, resolve_targets
from failcast.operators.ranking import positions_within
from failcast.operators.survival import event_free_share
from failcast.sources.tables import TruckTables

GROUPS = ["model_name", "split"]
DEPLOYED_THRESHOLD = 0.51


def labelled(t: TruckTables) -> DataFrame:
    return M.labelled_scores(t.scored_vehicles, resolve_targets(t.tte, t.eval_labels))


def roc_auc(t: TruckTables) -> DataFrame:
    return M.roc_auc(labelled(t), GROUPS)


def average_precision(t: TruckTables) -> DataFrame:
    return M.average_precision(labelled(t), GROUPS)


def roc_curve(t: TruckTables) -> DataFrame:
    return M.roc_curve(labelled(t), GROUPS)


def pr_curve(t: TruckTables) -> DataFrame:
    return M.pr_curve(labelled(t), GROUPS)


def confusion_matrix(t: TruckTables, threshold: float = DEPLOYED_THRESHOLD) -> DataFrame:
    return M.confusion_counts(labelled(t), GROUPS, threshold)


def classification_report(t: TruckTables, threshold: float = 0.5) -> DataFrame:
    return M.classification_report(labelled(t), GROUPS, threshold)


def error_rates(t: TruckTables, threshold: float = DEPLOYED_THRESHOLD) -> DataFrame:
    return M.error_rates(labelled(t), GROUPS, threshold)


def brier_score(t: TruckTables) -> DataFrame:
    return M.brier_score(labelled(t), GROUPS)


def split_evaluation(t: TruckTables, threshold: float = DEPLOYED_THRESHOLD) -> DataFrame:
    """Both areas, precision, recall, F1, cost and counts at one threshold per (model, split)."""
    df = labelled(t)
    counts = M.confusion_counts(df, GROUPS, threshold)
    scored = counts.select(*GROUPS, *M.rates_from_counts(), "tn", "fp", "fn", "tp")
    auc = M.roc_auc(df, GROUPS).select(*GROUPS, "roc_auc")
    ap = M.average_precision(df, GROUPS)
    return scored.join(auc, GROUPS, "left").join(ap, GROUPS, "left").select(
        *GROUPS, "roc_auc", "average_precision", "precision", "recall", "f1", "cost", "tn", "fp", "fn", "tp")


def model_comparison(t: TruckTables) -> DataFrame:
    """Tuned against baseline per split and metric, with the difference."""
    ev = split_evaluation(t)
    metrics = ["roc_auc", "average_precision", "precision", "recall", "f1", "cost"]
    long = ev.select("model_name", "split", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    wide = long.groupBy("split", "metric").agg(
        F.max(F.when(F.col("model_name") == "baseline", F.col("value"))).alias("baseline"),
        F.max(F.when(F.col("model_name") == "tuned", F.col("value"))).alias("tuned"))
    return wide.select("split", "metric", "baseline", "tuned", (F.col("tuned") - F.col("baseline")).alias("difference"))


def model_difference_test(t: TruckTables) -> DataFrame:
    """Per split, whether the tuned model ranks failures better or worse than the baseline, or by chance."""
    return M.auc_difference(labelled(t), "baseline", "tuned", ["split"])


def threshold_sweep(t: TruckTables) -> DataFrame:
    sw = M.threshold_sweep(labelled(t), GROUPS)
    return sw.select(*GROUPS, "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "cost")


def cost_optimal_threshold(t: TruckTables, k: int = 10) -> DataFrame:
    sw = M.threshold_sweep(labelled(t).filter(F.col("split") == "validation"), GROUPS)
    top = M.cheapest_thresholds(sw, ["model_name"], k)
    return top.select("model_name", F.col("rank").cast("int"), "threshold", "cost", "fp", "fn")


def cost_threshold_selection(t: TruckTables, out_path: str | None = None,
                             fn_cost: float = M.FN_COST, fp_cost: float = M.FP_COST) -> DataFrame:
    """Pick the cheapest validation threshold per model, then report test metrics there.

    With ``out_path`` the validation sweep is written as Parquet and the
    chosen thresholds as a JSON threshold config per model.
    """
    df = labelled(t)
    sweep = M.threshold_sweep(df.filter(F.col("split").isin("validation", "test")), GROUPS,
                              fn_cost=fn_cost, fp_cost=fp_cost)
    val = sweep.filter(F.col("split") == "validation")
    best = M.cheapest_thresholds(val, ["model_name"], 1).select(
        "model_name", "threshold_index", F.col("threshold").alias("best_threshold"),
        F.col("cost").alias("validation_cost"))
    test = sweep.filter(F.col("split") == "test").drop("split")
    out = best.join(test, ["model_name", "threshold_index"], "left").select(
        "model_name", "best_threshold", "validation_cost", "tn", "fp", "fn", "tp", "precision", "recall",
        "f1", "cost", F.lit(float(fn_cost)).alias("fn_cost"), F.lit(float(fp_cost)).alias("fp_cost"))
    if out_path is not None:
        val.drop("threshold_index").write.mode("overwrite").parquet(f"{out_path}/validation_sweep")
        config = out.select("model_name", F.to_json(F.struct("best_threshold", "fn_cost", "fp_cost")).alias("value"))
        config.write.mode("overwrite").partitionBy("model_name").text(f"{out_path}/threshold_config")
    return out


def reliability_table(t: TruckTables) -> DataFrame:
    r = M.reliability_table(labelled(t), GROUPS)
    return r.select(*GROUPS, "band", "bin", "rows", "mean_score", "positive_rate")


def error_frame(t: TruckTables, threshold: float = DEPLOYED_THRESHOLD) -> DataFrame:
    return M.error_frame(labelled(t), threshold)


def test_errors(t: TruckTables, model: str = "tuned", split: str = "test") -> DataFrame:
    """The error frame of one model on one split."""
    return error_frame(t).filter((F.col("model_name") == model) & (F.col("split") == split))


def uncertain_band_cohort(t: TruckTables, lo: float = 0.2, hi: float = 0.8) -> DataFrame:
    e = test_errors(t)
    return e.filter((F.col("y_proba") > lo) & (F.col("y_proba") < hi)).select(
        "vehicle_id", "y_true", "y_proba", "error_type")


def score_distribution_by_error_type(t: TruckTables, n_bins: int = 40) -> DataFrame:
    h = M.equal_width_histogram(test_errors(t), "y_proba", n_bins, ["error_type"])
    return h.select("error_type", F.col("bin").cast("int"), "lower", "upper", "vehicles")


def score_density_by_error_type(t: TruckTables) -> DataFrame:
    """Density curve of the tuned model's test scores for each error type, to draw over their histogram."""
    return M.density_curve(test_errors(t), "y_proba", "error_type").select("error_type", "point", "score", "density")


def calibrate_failure_scores(t: TruckTables, out_path: str | None = None) -> DataFrame:
    """Each model's test scores as probabilities, by a rising curve learned on labelled validation vehicles.

    With ``out_path`` the curves are written there, and each model's Brier score on test before and after.
    """
    truth = resolve_target(t.eval_labels, "target").select("vehicle_id", "target")
    scored = t.scored_vehicles.select("model_name", "split", "vehicle_id", "y_proba")
    curve = rising_curve(scored.filter(F.col("split") == "validation").join(truth, "vehicle_id"), "model_name", "y_proba", "target")
    if out_path is not None:
        curve.write.mode("overwrite").parquet(f"{out_path}/curves")
        curve = t.spark.read.parquet(f"{out_path}/curves")
    out = calibrate(scored.filter(F.col("split") == "test").drop("split"), curve, "model_name", "y_proba")
    if out_path is not None:
        error = lambda c: F.avg(F.pow(F.col(c) - F.col("target"), 2))
        out.join(truth, "vehicle_id").groupBy("model_name").agg(error("y_proba").alias("brier_before"), error("calibrated").alias("brier_after")) \
            .write.mode("overwrite").parquet(f"{out_path}/brier")
    return out


def repair_free_share_by_configuration(t: TruckTables) -> DataFrame:
    """Share of train vehicles without a repair over operating time, for the fleet (`*`) and each specification level."""
    seen = t.tte.select("vehicle_id", F.col("length_of_study_time_step").alias("time_step"), "in_study_repair")
    levels = t.specs.select("vehicle_id", F.inline(F.array(*[F.struct(F.lit(c).alias("specification"), F.col(c).alias("level"))
                                                            for c in t.specs.columns if c.startswith("Spec_")]))).filter(F.col("level").isNotNull())
    fleet = seen.select(F.lit("*").alias("specification"), F.lit("*").alias("level"), "time_step", "in_study_repair")
    every = fleet.unionByName(seen.join(levels, "vehicle_id").select(*fleet.columns))
    share = event_free_share(every, ["specification", "level"], "time_step", "in_study_repair")
    return share.select("specification", "level", "time_step", "at_risk", F.col("events").alias("repairs"), F.col("event_free").alias("repair_free"))


def top_risk_vehicles(t: TruckTables, k: int = 20) -> DataFrame:
    w = Window.partitionBy(*GROUPS).orderBy(F.col("y_proba").desc(), F.col("vehicle_id").asc())
    s = t.scored_vehicles.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return s.select(*GROUPS, F.col("rank").cast("int"), "vehicle_id", "y_proba")


def seeded_order(seed: int, key: str = "vehicle_id"):
    """A repeatable pseudo-random order: a seeded hash of the key, the key breaking ties."""
    return [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]


def error_samples_per_group(t: TruckTables, n: int = 5, seed: int = 42) -> DataFrame:
    e = test_errors(t).filter(F.col("error_type").isin("FP", "FN"))
    w = Window.partitionBy("error_type").orderBy(*seeded_order(seed))
    return e.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n).select(
        "vehicle_id", "error_type", "y_proba")


def background_sample(t: TruckTables, n: int = 200, seed: int = 42) -> DataFrame:
    e = test_errors(t)
    return e.orderBy(*seeded_order(seed)).limit(n).select("vehicle_id", "error_type")


def first_error_examples(t: TruckTables) -> DataFrame:
    e = test_errors(t).filter(F.col("error_type").isin("FP", "FN"))
    return e.groupBy("error_type").agg(F.min("vehicle_id").alias("vehicle_id"),
                                       F.min_by("y_proba", "vehicle_id").alias("y_proba"))


def error_vehicle_timeseries(t: TruckTables) -> DataFrame:
    from failcast.schema import COUNTERS
    ex = first_error_examples(t).select("vehicle_id", "error_type")
    raw = t.readouts_raw.select("vehicle_id", "time_step", *COUNTERS)
    # one example per error type, so two rows at most
    return raw.join(F.broadcast(ex), "vehicle_id", "inner").select("error_type", "vehicle_id", "time_step", *COUNTERS) \
        .orderBy("vehicle_id", "time_step")


# ---------------------------------------------------------------- labels

def class_imbalance_weight(t: TruckTables) -> DataFrame:
    r = F.col("in_study_repair")
    agg = t.tte.agg(F.count_if(r == 0).cast("long").alias("negatives"), F.count_if(r == 1).cast("long").alias("positives"))
    return agg.select("negatives", "positives", F.try_divide(F.col("negatives").cast("double"),
                                                             F.col("positives").cast("double")).alias("weight"))


def class_distribution(t: TruckTables) -> DataFrame:
    a = t.tte.groupBy(F.col("in_study_repair").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("count")) \
        .select(F.lit("tte").alias("source"), F.lit("train").alias("split"), "value", "count")
    b = t.eval_labels.groupBy("split", F.col("class_label").cast("int").alias("value")).agg(
        F.count(F.lit(1)).alias("count")).select(F.lit("eval_labels").alias("source"), "split", "value", "count")
    u = a.unionByName(b)
    w = Window.partitionBy("source", "split")
    return u.select("source", "split", "value", F.col("count").cast("long"),
                    (F.col("count") / F.sum("count").over(w)).alias("share"))


def stratified_folds(t: TruckTables, k: int = 3, seed: int = 42) -> DataFrame:
    """Fold = position within the class in a seeded order, modulo k (sizes differ by at most 1)."""
    from failcast.sources.tables import vehicles_with_readouts
    veh = vehicles_with_readouts(t.readouts_raw).filter(F.col("split") == "train").select("vehicle_id")
    lab = t.tte.select("vehicle_id", F.col("in_study_repair").cast("int").alias("target"))
    base = veh.join(lab, "vehicle_id", "inner").withColumn("__h", F.xxhash64(F.lit(seed), F.col("vehicle_id")))
    pos = positions_within(base, ["target"], ["__h", "vehicle_id"], "__pos")
    return pos.select("vehicle_id", "target", (F.col("__pos") % k).cast("int").alias("fold"))


def stratified_holdout_split(t: TruckTables, frac_tenths: int = 3, seed: int = 42) -> DataFrame:
    """70/30 fit / holdout split of labelled test vehicles, keeping the failure share."""
    from failcast.operators.sampling import stratified_holdout
    from failcast.sources.tables import vehicles_with_readouts
    veh = vehicles_with_readouts(t.readouts_raw).filter(F.col("split") == "test").select("vehicle_id")
    lab = t.eval_labels.select("vehicle_id", F.when(F.col("class_label") == 4, 1).otherwise(0).alias("target"))
    base = veh.join(lab, "vehicle_id", "inner")
    return stratified_holdout(base, "target", frac_tenths, seed).select("vehicle_id", "target", "part")
