"""Ranking and threshold metrics over (label, score) rows, per group.

Everything starts from one *score table*: rows collapsed to distinct
(group, score) with positive and negative counts (a map-side combined
aggregation).  Cumulative counts in descending score order are computed in
score buckets: each bucket is a window partition, and a small per-bucket
table supplies offsets, so no single task ever sees a whole group.  The
threshold sweep buckets scores onto the grid and aggregates once instead of
one pass per threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failcast.functions.columns import normal_sf, safe_div, zero_div
from failcast.operators.ranking import exact_quantiles

N_BUCKETS = 1024
FN_COST = 50.0
FP_COST = 1.0


def labelled_scores(scored: DataFrame, targets: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Scored rows with their resolved 0/1 label; rows without a label are left out."""
    return scored.join(targets.select(key, F.col("target").alias("y_true")), key, "inner").select(
        "model_name", "split", key, F.col("y_true").cast("int").alias("y_true"),
        F.col("y_proba").cast("double").alias("y_proba"))


def score_table(df: DataFrame, groups: list[str], score: str = "y_proba", label: str = "y_true") -> DataFrame:
    """Distinct (group, score) with positive and negative counts."""
    return df.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"))


def _bucket(score: Column) -> Column:
    """A monotone bucket of the score: fine for probabilities, clamped outside [0, 1]."""
    return F.least(F.greatest(F.floor(score * N_BUCKETS), F.lit(0)), F.lit(N_BUCKETS)).cast("int")


def descending_cumulative(table: DataFrame, groups: list[str], score: str = "y_proba") -> DataFrame:
    """Add cum_pos / cum_neg = counts of rows scoring at least this score."""
    b = table.withColumn("__b", _bucket(F.col(score)))
    per_bucket = b.groupBy(*groups, "__b").agg(F.sum("pos").alias("__bp"), F.sum("neg").alias("__bn"))
    above = Window.partitionBy(*groups).orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "__b",
                                F.coalesce(F.sum("__bp").over(above), F.lit(0)).alias("__op"),
                                F.coalesce(F.sum("__bn").over(above), F.lit(0)).alias("__on"))
    inner = (Window.partitionBy(*groups, "__b").orderBy(F.col(score).desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.select("*", F.sum("pos").over(inner).alias("__lp"), F.sum("neg").over(inner).alias("__ln"))
    out = local.join(offsets, [*groups, "__b"], "inner")
    return out.select(*table.columns, (F.col("__op") + F.col("__lp")).alias("cum_pos"),
                      (F.col("__on") + F.col("__ln")).alias("cum_neg"))


def class_totals(df: DataFrame, groups: list[str], label: str = "y_true") -> DataFrame:
    return df.groupBy(*groups).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("negatives"))


def roc_auc(df: DataFrame, groups: list[str]) -> DataFrame:
    """Exact ROC-AUC with ties counted half; NULL when a class is missing."""
    cum = descending_cumulative(score_table(df, groups), groups)
    part = cum.groupBy(*groups).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * 0.5)).alias("__s"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__s") / (F.col("positives") * F.col("negatives")))
    return part.select(*groups, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                       auc.alias("roc_auc"))


def auc_difference(df: DataFrame, base: str, other: str, groups: list[str]) -> DataFrame:
    """DeLong's test of whether two models' areas under the ROC curve differ, over vehicles that both have scored.

    A positive's placement is the share of negatives with a lower score, a negative's the share of positives with a
    higher one, ties counting half.  A model's area is the mean placement of the positives, and the spread of the
    placements' differences gives the standard error.  Areas are NULL if a class is missing, the error if a class has
    fewer than two vehicles, p_value also if the error is 0.
    """
    scores = [F.max(F.when(F.col("model_name") == m, F.col("y_proba"))).alias(m) for m in (base, other)]
    both = df.filter(F.col("model_name").isin(base, other)).groupBy(*groups, "vehicle_id", "y_true").agg(*scores).dropna(subset=[base, other])
    positive = F.col("y_true") == 1
    placed = both
    for m in (base, other):
        cum = descending_cumulative(score_table(both, groups, m), groups, m).join(class_totals(both, groups), groups)
        lower, higher = F.col("negatives") - F.col("cum_neg") + F.col("neg") / 2, F.col("cum_pos") - F.col("pos") / 2
        places = cum.select(*groups, m, F.try_divide(lower, "negatives").alias(f"{m}_if_positive"), F.try_divide(higher, "positives").alias(f"{m}_if_negative"))
        placed = placed.join(places, [*groups, m]).withColumn(f"{m}_place", F.when(positive, F.col(f"{m}_if_positive")).otherwise(F.col(f"{m}_if_negative")))
    d = F.col(f"{other}_place") - F.col(f"{base}_place")
    tested = placed.groupBy(*groups).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"),
        *[F.avg(F.when(positive, F.col(f"{m}_place"))).alias(f"{m}_auc") for m in (base, other)],
        F.var_samp(F.when(positive, d)).alias("spread_pos"), F.var_samp(F.when(~positive, d)).alias("spread_neg"))
    difference = F.col(f"{other}_auc") - F.col(f"{base}_auc")
    error = F.sqrt(F.col("spread_pos") / F.col("positives") + F.col("spread_neg") / F.col("negatives"))
    tested = tested.select(*groups, "positives", "negatives", f"{base}_auc", f"{other}_auc", difference.alias("difference"), error.alias("standard_error"))
    z = F.try_divide(F.abs("difference"), "standard_error")
    return tested.withColumn("z", z).withColumn("p_value", F.when(F.col("z").isNotNull(), 2 * normal_sf(F.col("z")))).drop("z")


def average_precision(df: DataFrame, groups: list[str]) -> DataFrame:
    """Step-wise average precision (sum of recall steps x precision); NULL without positives."""
    cum = descending_cumulative(score_table(df, groups), groups)
    part = cum.groupBy(*groups).agg(
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("__s"),
        F.sum("pos").alias("__p"))
    return part.select(*groups, F.when(F.col("__p") > 0, F.col("__s") / F.col("__p")).alias("average_precision"))


def roc_curve(df: DataFrame, groups: list[str]) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score plus (+inf, 0, 0); groups lacking a class dropped."""
    cum = descending_cumulative(score_table(df, groups), groups)
    totals = class_totals(df, groups).filter((F.col("positives") > 0) & (F.col("negatives") > 0))
    pts = cum.join(totals, groups, "inner").select(
        *groups, F.col("y_proba").alias("threshold"),
        (F.col("cum_neg") / F.col("negatives")).alias("fpr"), (F.col("cum_pos") / F.col("positives")).alias("tpr"))
    origin = totals.select(*groups, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
                           F.lit(0.0).alias("tpr"))
    return pts.unionByName(origin)


def pr_curve(df: DataFrame, groups: list[str]) -> DataFrame:
    """(threshold, precision, recall, baseline) at every distinct score; groups without positives dropped."""
    cum = descending_cumulative(score_table(df, groups), groups)
    totals = class_totals(df, groups).filter(F.col("positives") > 0)
    return cum.join(totals, groups, "inner").select(
        *groups, F.col("y_proba").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("positives")).alias("recall"),
        (F.col("positives") / (F.col("positives") + F.col("negatives"))).alias("baseline"))


def confusion_counts(df: DataFrame, groups: list[str], threshold: float | Column,
                     score: str = "y_proba", label: str = "y_true") -> DataFrame:
    """tn, fp, fn, tp with a row flagged when score >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    flagged = F.col(score) >= t
    pos = F.col(label) == 1
    return df.groupBy(*groups).agg(
        F.count_if(~flagged & ~pos).cast("long").alias("tn"), F.count_if(flagged & ~pos).cast("long").alias("fp"),
        F.count_if(~flagged & pos).cast("long").alias("fn"), F.count_if(flagged & pos).cast("long").alias("tp"))


def rates_from_counts(fn_cost: float = FN_COST, fp_cost: float = FP_COST) -> list[Column]:
    """precision, recall, f1 (0 on zero denominators) and cost from tn/fp/fn/tp columns."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = zero_div(tp.cast("double"), (tp + fp).cast("double"))
    recall = zero_div(tp.cast("double"), (tp + fn).cast("double"))
    f1 = zero_div(2 * precision * recall, precision + recall)
    cost = F.lit(fn_cost) * fn + F.lit(fp_cost) * fp
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), cost.cast("double").alias("cost")]


def error_rates(df: DataFrame, groups: list[str], threshold: float = 0.51) -> DataFrame:
    c = confusion_counts(df, groups, threshold)
    return c.select(*groups, (F.col("fp") / (F.col("fp") + F.col("tn") + F.lit(1e-9))).alias("fpr"),
                    (F.col("fn") / (F.col("fn") + F.col("tp") + F.lit(1e-9))).alias("fnr"))


def classification_report(df: DataFrame, groups: list[str], threshold: float = 0.5) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    c = confusion_counts(df, groups, threshold)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))

    def prf(tp_, fp_, fn_):
        p = zero_div(tp_, tp_ + fp_)
        r = zero_div(tp_, tp_ + fn_)
        return p, r, zero_div(2 * p * r, p + r)

    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = zero_div(tp + tn, total)
    rows = [
        ("0", p0, r0, f0, s0), ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", zero_div(p0 * s0 + p1 * s1, total), zero_div(r0 * s0 + r1 * s1, total),
         zero_div(f0 * s0 + f1 * s1, total), total),
    ]
    structs = [F.struct(F.lit(n).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support")) for n, p, r, f, s in rows]
    return c.select(*groups, F.inline(F.array(*structs)))


def brier_score(df: DataFrame, groups: list[str]) -> DataFrame:
    return df.groupBy(*groups).agg(F.avg(F.pow(F.col("y_proba") - F.col("y_true"), 2)).alias("brier"))


# ---------------------------------------------------------------- thresholds

def threshold_grid(lo: float = 0.01, hi: float = 0.99, n: int = 99) -> list[float]:
    """Evenly spaced grid, i x step + lo in doubles with the last point set to hi."""
    if n == 1:
        return [lo]
    step = (hi - lo) / (n - 1)
    grid = [i * step + lo for i in range(n)]
    grid[-1] = hi
    return grid


def threshold_sweep(df: DataFrame, groups: list[str], grid: list[float] | None = None,
                    fn_cost: float = FN_COST, fp_cost: float = FP_COST, round_to: int | None = 2) -> DataFrame:
    """Counts, precision, recall, F1 and cost at every grid threshold (all rows kept)."""
    grid = grid or threshold_grid()
    n = len(grid)
    garr = F.array(*[F.lit(float(g)) for g in grid])
    table = score_table(df, groups)
    # grid index k = number of thresholds <= score; the row is flagged at threshold i iff i < k
    idx = table.select(*groups, F.size(F.filter(garr, lambda x: x <= F.col("y_proba"))).alias("k"), "pos", "neg")
    per_k = idx.groupBy(*groups, "k").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = per_k.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    full = totals.select(*groups, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("k"))
    full = full.join(per_k, [*groups, "k"], "left").fillna(0, ["pos", "neg"])
    above = Window.partitionBy(*groups).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cum = full.select(*groups, "P", "N", "k",
                      F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("tp"),
                      F.coalesce(F.sum("neg").over(above), F.lit(0)).alias("fp"))
    # at threshold index i the flagged rows are those with k > i, i.e. the cumulative above k = i
    cum = cum.filter(F.col("k") < n).select(
        *groups, F.col("k").alias("threshold_index"), garr[F.col("k")].alias("threshold_exact"),
        (F.col("N") - F.col("fp")).cast("long").alias("tn"), F.col("fp").cast("long").alias("fp"),
        (F.col("P") - F.col("tp")).cast("long").alias("fn"), F.col("tp").cast("long").alias("tp"))
    thr = F.round("threshold_exact", round_to) if round_to is not None else F.col("threshold_exact")
    return cum.select(*groups, "threshold_index", thr.alias("threshold"), "tn", "fp", "fn", "tp",
                      *rates_from_counts(fn_cost, fp_cost))


def cheapest_thresholds(sweep: DataFrame, groups: list[str], k: int = 10) -> DataFrame:
    """The k lowest-cost thresholds per group, lower threshold first on ties."""
    w = Window.partitionBy(*groups).orderBy(F.col("cost").asc(), F.col("threshold_index").asc())
    return sweep.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def reliability_table(df: DataFrame, groups: list[str], n_bins: int = 10) -> DataFrame:
    """Quantile-bin calibration table, overall ('all') and for 0.2 < p < 0.8 ('mid')."""
    banded = df.select("*", F.explode(F.array(
        F.lit("all"), F.when((F.col("y_proba") > 0.2) & (F.col("y_proba") < 0.8), F.lit("mid")))).alias("band")
    ).filter(F.col("band").isNotNull())
    gb = [*groups, "band"]
    probs = [j / n_bins for j in range(1, n_bins)]
    names = [f"e{j}" for j in range(1, n_bins)]
    edges = exact_quantiles(banded, gb, "y_proba", probs, names)
    joined = banded.join(edges, gb, "inner")
    bin_expr = sum((F.when(F.col(e) < F.col("y_proba"), 1).otherwise(0) for e in names), F.lit(0))
    binned = joined.select(*gb, bin_expr.cast("int").alias("bin"), "y_proba", "y_true")
    return binned.groupBy(*gb, "bin").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                          F.avg("y_proba").alias("mean_score"),
                                          F.avg(F.col("y_true").cast("double")).alias("positive_rate"))


# ---------------------------------------------------------------- error frame

def error_frame(df: DataFrame, threshold: float = 0.51) -> DataFrame:
    """Tag labelled scores FP (0 flagged), FN (1 not flagged) or Correct."""
    y_pred = F.when(F.col("y_proba") >= F.lit(threshold), 1).otherwise(0)
    et = (F.when((F.col("y_true") == 0) & (y_pred == 1), "FP")
          .when((F.col("y_true") == 1) & (y_pred == 0), "FN").otherwise("Correct"))
    return df.select("model_name", "split", "vehicle_id", "y_true", "y_proba",
                     y_pred.alias("y_pred"), et.alias("error_type"))


def equal_width_histogram(df: DataFrame, value: str, n_bins: int, groups: list[str] | None = None) -> DataFrame:
    """Counts in n equal-width bins between the overall min and max (last bin closed).

    When min = max the range is widened by 0.5 on each side.  Every bin of
    every group present is listed, empty ones with 0.
    """
    groups = groups or []
    rng = df.agg(F.min(value).alias("lo0"), F.max(value).alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    lo = rng.select("lo").scalar()
    w = rng.select(((F.col("hi") - F.col("lo")) / n_bins).alias("w")).scalar()
    near = F.floor((F.col(value) - lo) / w)
    # rounding can put a value next to its bin, so the listed edges decide
    near = near - (F.col(value) < lo + near * w).cast("int") + (F.col(value) >= lo + (near + 1) * w).cast("int")
    b = F.least(near, F.lit(n_bins - 1)).cast("int")
    counts = df.groupBy(*groups, b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    present = df.select(*groups).distinct() if groups else df.sparkSession.range(1).select()
    grid = present.select(*groups, lo.alias("lo"), w.alias("w"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    full = grid.join(counts, [*groups, "bin"], "left")
    return full.select(*groups, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                       (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("vehicles"))


def density_curve(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each group on one grid from the smallest to the largest value of all rows.

    The kernel's width is the sample standard deviation times n^(-1/5); density is NULL for groups of equal
    values.  Equal values are counted first, so work grows with distinct values times points.
    """
    ends = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    spread = F.when(F.max(value) > F.min(value), F.stddev_samp(value))
    widths = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), (spread * F.pow(F.count(F.lit(1)), F.lit(-0.2))).alias("h"))
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("times"))
    grid = counts.join(widths, group).crossJoin(F.broadcast(ends)).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))  # ends is one row
    grid = grid.withColumn("score", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    z = (F.col("score") - F.col(value)) / F.col("h")
    height = F.col("times") * F.exp(-z * z / 2) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return grid.groupBy(group, "point", "score").agg(F.sum(height).alias("density"))
