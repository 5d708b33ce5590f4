"""Per-vehicle features from irregular readouts.

The counter block is one aggregation keyed by the vehicle over the raw rows;
the distribution block reduces batches of bins and derived histogram columns
to one state per vehicle, all channels at once, and merges these.
Both combine map-side before their shuffle, so a vehicle holding a large
share of all rows is reduced in every map task instead of landing whole on
one reducer.  Per-row derived columns (histogram mass, centroid, entropy)
are plain projections inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.functions.reshape import melt
from failcast.schema import (COUNTER_MEASURES, DERIVED_MEASURES, STAT_MEASURES, STUDY_LENGTH,
                             SensorLayout)


# ---------------------------------------------------------------- per row

def histogram_total(bins: list[str]) -> Column:
    """Sum of the present bins; 0 when none is present."""
    expr = F.lit(0.0)
    for b in bins:
        expr = expr + F.coalesce(F.col(b), F.lit(0.0))
    return expr


def histogram_centroid(bins: list[str], total: Column | None = None) -> Column:
    """Position-weighted mean bin index; NULL when the total mass is 0."""
    weighted = F.lit(0.0)
    for i, b in enumerate(bins):
        if i:
            weighted = weighted + F.lit(float(i)) * F.coalesce(F.col(b), F.lit(0.0))
    return F.try_divide(weighted, histogram_total(bins) if total is None else total)


def histogram_entropy(bins: list[str], total: Column | None = None) -> Column:
    """Shannon entropy (natural log) of the bin shares; NULL when the total is 0.

    Pass ``total`` as a column reference to a precomputed mass so the sum is
    not repeated inside every term.
    """
    total = histogram_total(bins) if total is None else total
    acc = F.lit(0.0)
    for b in bins:
        q = F.try_divide(F.col(b), total)
        acc = acc + F.when(q > 0, -q * F.log(q)).otherwise(F.lit(0.0))
    return F.when(total != 0, acc)


def with_histogram_columns(readouts: DataFrame, layout: SensorLayout, entropy: bool = False) -> DataFrame:
    """Add ``<family>_total`` and ``<family>_centroid`` (and optionally ``_entropy``) per row."""
    with_total = readouts.select("*", *[histogram_total(b).alias(f"{f}_total") for f, b in layout.families.items()])
    extra = []
    for fam, bins in layout.families.items():
        extra.append(histogram_centroid(bins, F.col(f"{fam}_total")).alias(f"{fam}_centroid"))
        if entropy:
            extra.append(histogram_entropy(bins, F.col(f"{fam}_total")).alias(f"{fam}_entropy"))
    return with_total.select("*", *extra)


def histogram_values(rows: pd.DataFrame, layout: SensorLayout) -> np.ndarray:
    """What with_histogram_columns adds, family by family, for rows in memory; gaps are NaN."""
    out = []
    for bins in layout.families.values():
        mass = np.nan_to_num(rows[bins].to_numpy(float))
        total, weighted = (np.cumsum(values, axis=1)[:, -1] for values in (mass, mass * np.arange(len(bins))))
        out += [total, np.divide(weighted, total, out=np.full(len(rows), np.nan), where=total != 0)]
    return np.stack(out, axis=1) if out else np.empty((len(rows), 0))


def histogram_mass_centroid(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per readout row and family: total mass and centroid."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    derived = with_histogram_columns(readouts, layout)
    entries = [(fam, [F.col(f"{fam}_total"), F.col(f"{fam}_centroid")]) for fam in layout.families]
    return melt(derived, [layout.key, layout.time], "family", entries, ["total", "centroid"])


# ---------------------------------------------------------------- per vehicle

def counter_aggregates(c: str, t: str) -> dict[str, Column]:
    """First/last in time, change, mean, population std and linear trend of one counter."""
    v = F.col(c)
    present = v.isNotNull()
    first = F.min_by(v, F.when(present, F.struct(F.col(t), v)))
    last = F.max_by(v, F.when(present, F.struct(F.col(t), v)))
    t_present = F.when(present, F.col(t))
    varying_t = F.max(t_present) > F.min(t_present)
    slope = F.when(varying_t, F.regr_slope(v, F.col(t)))
    r2 = F.when(varying_t & (F.max(v) > F.min(v)), F.regr_r2(v, F.col(t)))
    return {
        "first": first, "last": last, "delta": last - first, "mean": F.avg(v),
        "std": F.stddev_pop(v), "slope": slope, "r2": r2,
    }


def counter_rate_aggregate(c: str, t: str) -> Column:
    """(last - first) / (time of last - time of first) over present readings."""
    v = F.col(c)
    present = v.isNotNull()
    t_present = F.when(present, F.col(t))
    first = F.min_by(v, F.when(present, F.struct(F.col(t), v)))
    last = F.max_by(v, F.when(present, F.struct(F.col(t), v)))
    return F.try_divide(last - first, F.max(t_present) - F.min(t_present))


def stat_aggregates(c: str) -> dict[str, Column]:
    """Mean, sample std, min and max, skipping missing values."""
    v = F.col(c)
    return {"mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}


def counter_feature_block(readouts: DataFrame, layout: SensorLayout, study_length: bool = True) -> DataFrame:
    """Per vehicle: the seven counter measures of every counter (and the study length)."""
    aggs: list[Column] = [F.min("split").alias("split")]
    for c in layout.counters:
        measures = counter_aggregates(c, layout.time)
        aggs += [measures[m].alias(f"{c}_{m}") for m in COUNTER_MEASURES]
    if study_length:
        aggs.append(F.max(layout.time).alias(STUDY_LENGTH))
    return readouts.groupBy(layout.key).agg(*aggs)


def _moments(keys: np.ndarray, n: np.ndarray, mean: np.ndarray, m2: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with count, mean, squared deviations, minimum and maximum of each channel, from those of parts with sorted keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    count, lowest, highest = np.add.reduceat(n, starts), np.fmin.reduceat(low, starts), np.fmax.reduceat(high, starts)
    at = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    base = np.where(count > 0, lowest, 0.0)  # near the values, so that sums stay small
    centre = base + np.add.reduceat(np.where(n > 0, n * (mean - base[at]), 0.0), starts) / np.maximum(count, 1)
    away = np.add.reduceat(np.where(n > 0, m2 + n * (mean - centre[at]) ** 2, 0.0), starts)
    return keys[starts], np.stack([count, centre, np.where(highest > lowest, away, 0.0), lowest, highest], axis=1)


def distribution_feature_block(readouts: DataFrame, layout: SensorLayout) -> DataFrame:
    """Per vehicle: mean, sample std, min, max of every bin and derived column.

    Each batch of readouts is reduced to one state per vehicle, for all channels at once, before the shuffle.  The states
    then meet in order of vehicle, batch by batch, so that a vehicle with many of them never has to fit in memory.
    """
    key, channels = layout.key, layout.bins + [f"{f}_{d}" for f in layout.families for d in DERIVED_MEASURES]
    rows = readouts.select(key, *[F.col(b).cast("double") for b in layout.bins])
    kind, names = rows.schema[key].dataType.simpleString(), [f"{c}_{k}" for c in channels for k in STAT_MEASURES]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch = batch.sort_values(key)
                x = np.concatenate([batch[layout.bins].to_numpy(float), histogram_values(batch, layout)], axis=1)
                found, states = _moments(batch[key].to_numpy(), (~np.isnan(x)).astype(float), x, np.zeros_like(x), x, x)
                yield pd.DataFrame({key: found, "state": [state.tobytes() for state in states]})

    def finish(found: np.ndarray, states: np.ndarray) -> pd.DataFrame:
        n, mean, m2, low, high = states.transpose(1, 0, 2)
        with np.errstate(invalid="ignore", divide="ignore"):
            measures = {"mean": np.where(n > 0, mean, np.nan), "std": np.where(n > 1, np.sqrt(m2 / (n - 1)), np.nan), "min": low, "max": high}
        values = np.stack([measures[k] for k in STAT_MEASURES], axis=2).reshape(len(found), -1)
        return pd.concat([pd.DataFrame({key: found}), pd.DataFrame(values, columns=names)], axis=1)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, states = None, None  # the last vehicle so far, which may go on in the next batch
        for batch in batches:
            if len(batch):
                new = np.frombuffer(b"".join(batch["state"])).reshape(len(batch), 5, len(channels))
                own = batch[key].to_numpy()
                keys, states = (own, new) if keys is None else (np.append(keys, own), np.concatenate([states, new]))
                keys, states = _moments(keys, *states.transpose(1, 0, 2))
                if len(keys) > 1:
                    yield finish(keys[:-1], states[:-1])
                keys, states = keys[-1:], states[-1:]
        if keys is not None:
            yield finish(keys, states)

    parts = rows.mapInPandas(reduce, f"{key} {kind}, state binary")
    return parts.repartition(key).sortWithinPartitions(key).mapInPandas(merge, f"{key} {kind}, " + ", ".join(f"`{n}` double" for n in names))


def sensor_features(readouts: DataFrame, layout: SensorLayout | None = None,
                    study_length: bool = True) -> DataFrame:
    """One row per vehicle: split and every numeric feature, from cleaned readouts."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    counters = counter_feature_block(readouts, layout, study_length)
    dist = distribution_feature_block(readouts, layout)
    names = [f"{c}_{m}" for c in layout.counters for m in COUNTER_MEASURES]
    names += [f"{b}_{m}" for b in layout.bins for m in STAT_MEASURES]
    names += [f"{f}_{d}_{m}" for f in layout.families for d in DERIVED_MEASURES for m in STAT_MEASURES]
    if study_length:
        names.append(STUDY_LENGTH)
    return counters.join(dist, layout.key, "inner").select(layout.key, "split", *names)


# ---------------------------------------------------------------- long views

def counter_trend_features(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, counter) with first, last, delta, mean, std, slope, r2."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    aggs = []
    for c in layout.counters:
        m = counter_aggregates(c, layout.time)
        aggs += [m[k].alias(f"{c}__{k}") for k in COUNTER_MEASURES]
    wide = readouts.groupBy(layout.key).agg(*aggs)
    entries = [(c, [F.col(f"{c}__{k}") for k in COUNTER_MEASURES]) for c in layout.counters]
    return melt(wide, [layout.key], "counter", entries, COUNTER_MEASURES)


def counter_rate(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, counter): average rate between first and last valid readings."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    wide = readouts.groupBy(layout.key).agg(
        *[counter_rate_aggregate(c, layout.time).alias(c) for c in layout.counters])
    return melt(wide, [layout.key], "counter", [(c, [F.col(c)]) for c in layout.counters], ["rate"])


def bin_statistics(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, bin column): mean, sample std, min, max."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    aggs = []
    for b in layout.bins:
        m = stat_aggregates(b)
        aggs += [m[k].alias(f"{b}__{k}") for k in STAT_MEASURES]
    wide = readouts.groupBy(layout.key).agg(*aggs)
    entries = [(b, [F.col(f"{b}__{k}") for k in STAT_MEASURES]) for b in layout.bins]
    return melt(wide, [layout.key], "bin", entries, STAT_MEASURES)


def histogram_derived_statistics(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, family, measure in total/centroid) with mean, std, min, max."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    derived = with_histogram_columns(readouts, layout)
    aggs = []
    for fam in layout.families:
        for d in DERIVED_MEASURES:
            m = stat_aggregates(f"{fam}_{d}")
            aggs += [m[k].alias(f"{fam}__{d}__{k}") for k in STAT_MEASURES]
    wide = derived.groupBy(layout.key).agg(*aggs)
    structs = [F.struct(F.lit(fam).alias("family"), F.lit(d).alias("measure"),
                        *[F.col(f"{fam}__{d}__{k}").alias(k) for k in STAT_MEASURES])
               for fam in layout.families for d in DERIVED_MEASURES]
    return wide.select(layout.key, F.inline(F.array(*structs)))


def histogram_entropy_statistics(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, family): mean, sample std, min, max of per-row entropy."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    derived = with_histogram_columns(readouts, layout, entropy=True)
    long = derived.select(layout.key, F.inline(F.array(
        *[F.struct(F.lit(f).alias("family"), F.col(f"{f}_entropy").alias("v")) for f in layout.families])))
    v = F.col("v")
    return long.groupBy(layout.key, "family").agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                                                  F.min(v).alias("min"), F.max(v).alias("max"))


def study_length(readouts: DataFrame, tte: DataFrame | None, key: str = "vehicle_id",
                 time: str = "time_step") -> DataFrame:
    """Observed study length (largest time step) beside the declared one from the labels."""
    from failcast.operators.labels import unique_by_key

    observed = readouts.groupBy(key).agg(F.min("split").alias("split"),
                                         F.max(time).alias("observed_length"))
    if tte is None:
        return observed.withColumn("declared_length", F.lit(None).cast("double"))
    declared = unique_by_key(tte.select(key, F.col("length_of_study_time_step").alias("declared_length")),
                             key, "tte")
    return observed.join(declared, key, "left").select(key, "split", "observed_length", "declared_length")
