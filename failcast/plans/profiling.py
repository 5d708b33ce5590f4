"""Exploratory profiling jobs over the raw truck tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators import profile as P
from failcast.operators.change_points import counter_change_points as _breaks
from failcast.operators.features import (bin_statistics as _bins, counter_rate as _rate,
                                         counter_trend_features as _trend,
                                         histogram_derived_statistics as _derived,
                                         histogram_entropy_statistics as _entropy,
                                         histogram_mass_centroid as _mass,
                                         study_length as _study)
from failcast.operators.labels import fit_spec_vocabulary, resolve_targets, spec_one_hot_long
from failcast.operators.metrics import equal_width_histogram as _equal_width
from failcast.operators.ranking import approx_quantiles, exact_quantiles
from failcast.operators.sensor_health import sensor_health
from failcast.schema import COUNTERS, SPEC_COLUMNS, SensorLayout
from failcast.sources.tables import TruckTables, vehicles_with_readouts

PROFILED = ("readouts", "tte", "eval_labels", "specs")
REQUIRED = {
    "readouts": ["vehicle_id", "time_step"],
    "specs": ["vehicle_id"] + SPEC_COLUMNS,
    "tte": ["vehicle_id", "in_study_repair"],
    "eval_labels": ["vehicle_id", "class_label"],
}


def value_columns(t: TruckTables) -> list[str]:
    return SensorLayout().restricted_to(t.readouts_raw.columns).value_columns


def counter_trend_features(t: TruckTables) -> DataFrame:
    return _trend(t.readouts)


def bin_statistics(t: TruckTables) -> DataFrame:
    return _bins(t.readouts)


def histogram_mass_centroid(t: TruckTables) -> DataFrame:
    return _mass(t.readouts)


def histogram_derived_statistics(t: TruckTables) -> DataFrame:
    return _derived(t.readouts)


def histogram_entropy(t: TruckTables) -> DataFrame:
    return _entropy(t.readouts)


def counter_rate(t: TruckTables) -> DataFrame:
    return _rate(t.readouts)


def sensor_health_report(t: TruckTables) -> DataFrame:
    """Gaps, falls and flat spells of each channel: unstable sensors behind false alarms."""
    return sensor_health(t.readouts_raw)


def counter_change_points(t: TruckTables) -> DataFrame:
    """When each vehicle's wear changed pace, by counter."""
    return _breaks(t.readouts)


def study_length(t: TruckTables) -> DataFrame:
    return _study(t.readouts, t.tte)


def resolve_targets_table(t: TruckTables) -> DataFrame:
    return resolve_targets(t.tte, t.eval_labels)


def spec_one_hot_encoding(t: TruckTables, out_path: str | None = None) -> DataFrame:
    """One-hot indicators with the train vocabulary; optionally saves the ordered names."""
    vocab = fit_spec_vocabulary(t.specs, train_filter=F.col("split") == "train")
    if out_path is not None:
        from failcast.plans.feature_tables import save_text
        save_text(t.spark, f"{out_path}/one_hot_vocabulary", vocab.to_json())
    return spec_one_hot_long(vehicles_with_readouts(t.readouts_raw), t.specs, vocab)


def _counter_long(t: TruckTables) -> DataFrame:
    r = t.readouts
    cols = [c for c in COUNTERS if c in r.columns]
    return r.select("vehicle_id", F.inline(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("v"))
                                                     for c in cols])))


QUANTS = ([0.1, 0.25, 0.5, 0.75, 0.9], ["p10", "p25", "p50", "p75", "p90"])


def _with_all_pairs(t: TruckTables, q: DataFrame) -> DataFrame:
    pairs = vehicles_with_readouts(t.readouts_raw).select(
        "vehicle_id", F.explode(F.array(*[F.lit(c) for c in COUNTERS])).alias("counter"))
    return pairs.join(q, ["vehicle_id", "counter"], "left").select("vehicle_id", "counter", *QUANTS[1])


def sensor_quantiles(t: TruckTables) -> DataFrame:
    """Exact interpolated quantiles per (vehicle, counter), skew-safe for a hot vehicle."""
    return _with_all_pairs(t, exact_quantiles(_counter_long(t), ["vehicle_id", "counter"], "v", *QUANTS))


def sensor_quantiles_approx(t: TruckTables) -> DataFrame:
    long = _counter_long(t).filter(F.col("v").isNotNull())
    return _with_all_pairs(t, approx_quantiles(long, ["vehicle_id", "counter"], "v", *QUANTS))


def nonfinite_cleaning_counts(t: TruckTables) -> DataFrame:
    r = t.readouts_raw
    return P.nonfinite_counts(r, value_columns(t)).select("column", "rows", "nulls", "nans", "infinities", "missing")


def numeric_summary(t: TruckTables) -> DataFrame:
    return P.numeric_summary(t.readouts_raw, value_columns(t), exact=True)


def numeric_summary_approx(t: TruckTables) -> DataFrame:
    return P.numeric_summary(t.readouts_raw, value_columns(t), exact=False)


def missingness_ranking(t: TruckTables, top: int = 20) -> DataFrame:
    return P.missingness_ranking(t.readouts_raw, top)


def _tables(t: TruckTables) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in PROFILED}


def table_overview(t: TruckTables) -> DataFrame:
    out = None
    for name, df in _tables(t).items():
        part = P.table_overview(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def key_audit(t: TruckTables) -> DataFrame:
    """Rows, distinct vehicles, key uniqueness, vehicles absent from readouts, required columns."""
    tabs = _tables(t)
    with_readouts = tabs["readouts"].select("vehicle_id").distinct()
    out = None
    for name, df in tabs.items():
        keys = df.select("vehicle_id")
        stats = keys.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                         F.count_distinct("vehicle_id").cast("long").alias("vehicles"))
        if name == "readouts":
            absent = F.lit(0).cast("long")
            part = stats.select("rows", "vehicles", absent.alias("without_readouts"))
        else:
            missing = keys.distinct().join(with_readouts, "vehicle_id", "left_anti").agg(
                F.count(F.lit(1)).cast("long").alias("without_readouts"))
            part = stats.select("rows", "vehicles", missing.scalar().alias("without_readouts"))
        present = all(c in df.columns for c in REQUIRED[name])
        part = part.select(F.lit(name).alias("table_name"), "rows", "vehicles",
                           (F.col("vehicles") == F.col("rows")).alias("key_unique"), "without_readouts",
                           F.lit(present).alias("required_present"))
        out = part if out is None else out.unionByName(part)
    return out


def readouts_per_vehicle(t: TruckTables) -> DataFrame:
    r = t.readouts_raw.filter(F.col("time_step").isNotNull())
    return r.groupBy("vehicle_id").agg(F.min("split").alias("split"), F.count(F.lit(1)).cast("long").alias("n"))


def sequence_length_summary(t: TruckTables) -> DataFrame:
    per = readouts_per_vehicle(t)
    stats = per.groupBy("split").agg(F.count(F.lit(1)).cast("long").alias("vehicles"), F.avg("n").alias("mean"),
                                     F.stddev_samp("n").alias("std"), F.min("n").cast("long").alias("min"),
                                     F.max("n").cast("long").alias("max"))
    qs = exact_quantiles(per.withColumn("n", F.col("n").cast("double")), ["split"], "n", [0.25, 0.5, 0.75],
                         ["p25", "p50", "p75"])
    return stats.join(qs, "split", "left").select("split", "vehicles", "mean", "std", "min", "p25", "p50", "p75", "max")


def time_coverage(t: TruckTables) -> DataFrame:
    r = t.readouts_raw
    agg = r.groupBy("vehicle_id").agg(F.min("split").alias("split"), F.min("time_step").alias("min_time"),
                                      F.max("time_step").alias("max_time"),
                                      F.count_distinct("time_step").cast("long").alias("distinct_times"))
    return agg.select("vehicle_id", "split", "min_time", "max_time", "distinct_times",
                      (F.col("max_time") - F.col("min_time") + 1).alias("time_range"))


def categorical_summary(t: TruckTables) -> DataFrame:
    s = t.specs
    cols = [c for c in ["split"] + SPEC_COLUMNS if c in s.columns]
    return P.categorical_summary(s, cols)


def equal_width_histogram(t: TruckTables, n_bins: int = 50) -> DataFrame:
    per = t.readouts_raw.groupBy("vehicle_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return _equal_width(per, "n", n_bins).select(F.col("bin").cast("int"), "lower", "upper", "vehicles")


def eda_profile_report(t: TruckTables, out_path: str | None = None) -> DataFrame:
    """Column profile of the four input tables; with ``out_path`` also class balance and sequence lengths."""
    out = None
    for name, df in _tables(t).items():
        part = P.column_profile(name, df)
        out = part if out is None else out.unionByName(part)
    if out_path is not None:
        from failcast.plans.evaluation import class_distribution
        out.write.mode("overwrite").parquet(f"{out_path}/column_profile")
        class_distribution(t).filter(F.col("source") == "tte").write.mode("overwrite").parquet(
            f"{out_path}/repair_class_balance")
        sequence_length_summary(t).write.mode("overwrite").parquet(f"{out_path}/readouts_per_vehicle")
        return t.spark.read.parquet(f"{out_path}/column_profile")
    return out
