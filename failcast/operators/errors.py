"""Error analysis: contrast false alarms (FP), missed failures (FN) and correct rows.

Per-feature statistics run on one long table (vehicle, error_type, feature,
value) made by a single ``inline``, so hundreds of features cost one job.
Windows that rank features see one row per feature (bounded by the schema);
ranks of values inside a feature come from the range-partitioned operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failcast.functions.columns import normal_sf
from failcast.functions.reshape import melt_columns
from failcast.operators.ranking import exact_quantiles, weighted_ranks


def error_rows(errors: DataFrame, features: DataFrame, feature_cols: list[str], key: str = "vehicle_id") -> DataFrame:
    """Error-frame rows joined to their feature row (rows without features are left out)."""
    return errors.select(key, "error_type", "y_true", "y_proba").join(
        features.select(key, *[F.col(f"`{c}`") for c in feature_cols]), key, "inner")


def long_errors(rows: DataFrame, feature_cols: list[str], key: str = "vehicle_id") -> DataFrame:
    return melt_columns(rows, [key, "error_type"], feature_cols)


def group_feature_means(long: DataFrame) -> DataFrame:
    """Mean per (error_type, feature) and its rank within the type (NULLs last)."""
    means = long.groupBy("error_type", "feature").agg(F.avg("value").alias("mean"))
    w = Window.partitionBy("error_type").orderBy(F.col("mean").desc_nulls_last(), F.col("feature").asc())
    return means.select("error_type", "feature", "mean", F.row_number().over(w).cast("int").alias("rank"))


def archetype_table(long: DataFrame) -> DataFrame:
    """One row per feature, one mean column per error type."""
    et = F.col("error_type")
    return long.groupBy("feature").agg(
        F.avg(F.when(et == "FP", F.col("value"))).alias("fp_mean"),
        F.avg(F.when(et == "FN", F.col("value"))).alias("fn_mean"),
        F.avg(F.when(et == "Correct", F.col("value"))).alias("correct_mean"))


def cohens_d(long: DataFrame, a: str = "FP", b: str = "FN", group_col: str = "error_type") -> DataFrame:
    """(mean a - mean b) / sqrt((var a + var b) / 2) with sample variances; ranked by d."""
    ga, gb = F.col(group_col) == a, F.col(group_col) == b
    v = F.col("value")
    s = long.groupBy("feature").agg(
        F.count(F.when(ga, v)).cast("long").alias("n_fp"), F.count(F.when(gb, v)).cast("long").alias("n_fn"),
        F.avg(F.when(ga, v)).alias("ma"), F.avg(F.when(gb, v)).alias("mb"),
        F.var_samp(F.when(ga, v)).alias("va"), F.var_samp(F.when(gb, v)).alias("vb"))
    root = F.sqrt((F.col("va") + F.col("vb")) / 2)
    d = (F.when((F.col("n_fp") < 2) | (F.col("n_fn") < 2), F.lit(None).cast("double"))
         .when(root == 0, F.lit(0.0)).otherwise((F.col("ma") - F.col("mb")) / root))
    out = s.select("feature", "n_fp", "n_fn", d.alias("d"))
    w = Window.orderBy(F.col("d").desc_nulls_last(), F.col("feature").asc())
    # one row per feature: the ranking window is bounded by the feature count
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def mann_whitney(long: DataFrame, a: str = "FP", b: str = "FN", group_col: str = "error_type") -> DataFrame:
    """Two-sided Mann-Whitney U of group a against b per feature, normal approximation.

    Midranks come from cumulative counts of distinct values; tie and
    continuity corrections as in the usual asymptotic test.
    """
    v = F.col("value")
    pair = long.filter(F.col(group_col).isin(a, b) & v.isNotNull())
    per_value = pair.groupBy("feature", "value").agg(
        F.count_if(F.col(group_col) == a).cast("double").alias("ca"),
        F.count_if(F.col(group_col) == b).cast("double").alias("cb"))
    per_value = per_value.withColumn("w", F.col("ca") + F.col("cb"))
    ranked = weighted_ranks(per_value, ["feature"], "value", "w")
    midrank = F.col("cum_before") + (F.col("w") + 1) / 2
    s = ranked.groupBy("feature").agg(
        F.sum(F.col("ca") * midrank).alias("r1"), F.sum("ca").alias("n1"), F.sum("cb").alias("n2"),
        F.sum(F.pow(F.col("w"), 3) - F.col("w")).alias("ties"))
    s = s.filter((F.col("n1") > 0) & (F.col("n2") > 0))
    n1, n2 = F.col("n1"), F.col("n2")
    n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    sd = F.sqrt(var)
    z = F.try_divide(F.greatest(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5, sd)
    p = F.when((sd.isNull()) | (sd <= 0), F.lit(1.0)).otherwise(F.least(F.lit(1.0), 2 * normal_sf(z)))
    out = s.select("feature", n1.cast("long").alias("n_fp"), n2.cast("long").alias("n_fn"),
                   u.alias("u_stat"), p.alias("p_value"))
    m = out.agg(F.count(F.lit(1))).scalar()
    return out.withColumn("p_value_adj", F.col("p_value") * m)


def benjamini_hochberg(tests: DataFrame) -> DataFrame:
    """q_i = min over j >= i of p_(j) m / j, capped at 1 (one row per test)."""
    # one row per feature: the ordering windows are bounded by the feature count
    w = Window.orderBy(F.col("p_value").asc(), F.col("feature").asc())
    m = tests.agg(F.count(F.lit(1))).scalar()
    ranked = tests.select("feature", "p_value", F.row_number().over(w).alias("i"), m.alias("m"))
    after = Window.orderBy(F.col("i").asc()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    q = F.least(F.lit(1.0), F.min(F.col("p_value") * F.col("m") / F.col("i")).over(after))
    return ranked.select("feature", "p_value", q.alias("q_value"))


def medians(long: DataFrame) -> DataFrame:
    """Exact interpolated median per feature (0 when no value) and the count of NULL cells."""
    med = exact_quantiles(long, ["feature"], "value", [0.5], ["median"])
    nulls = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).cast("long").alias("filled"))
    return nulls.join(med, "feature", "left").select(
        "feature", F.coalesce(F.col("median"), F.lit(0.0)).alias("median"), "filled")


def missing_shares(long: DataFrame, limit: float = 0.5) -> DataFrame:
    s = long.groupBy("feature").agg(
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("missing_fraction"))
    return s.select("feature", "missing_fraction", (F.col("missing_fraction") < limit).alias("kept"))


def fill_medians(rows: DataFrame, med: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Replace NULL features by their median.

    The medians table has one row per feature, so it is collected (bounded
    by the schema) and applied as literals in a single projection.
    """
    values = {r["feature"]: r["median"] for r in med.collect()}
    others = [c for c in rows.columns if c not in set(feature_cols)]
    return rows.select(*others, *[F.coalesce(F.col(f"`{c}`"), F.lit(float(values.get(c, 0.0)))).alias(c)
                                  for c in feature_cols])


def standardize(rows: DataFrame, stats: DataFrame, feature_cols: list[str]) -> DataFrame:
    """(x - mean) / std per feature, 0 where std is 0; stats are one row per feature."""
    st = {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}
    others = [c for c in rows.columns if c not in set(feature_cols)]
    cols = []
    for c in feature_cols:
        mean, std = st.get(c, (0.0, 0.0))
        mean = 0.0 if mean is None else mean
        if not std:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(f"`{c}`") - F.lit(float(mean))) / F.lit(float(std))).alias(c))
    return rows.select(*others, *cols)


def scaling_stats(long_imputed: DataFrame) -> DataFrame:
    return long_imputed.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
