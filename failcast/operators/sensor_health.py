"""Gaps, falls and flat spells of every sensor channel of every vehicle.

Readouts are sorted by vehicle and time and cut into pieces of bounded size, so that a vehicle with a large share of
all rows spans many tasks.  A piece gives one row per vehicle and channel: its counts, its longest spell, and where its
first and last spells begin and end.  From these, windows find falls and spells that cross the border of two pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.schema import SensorLayout
from failcast.sources.tables import clean_readouts

#: Readouts in a piece, which one task holds.
PIECE = 10_000

SPELLS = ("longest", "spells", "first_value", "first_start", "first_end", "last_value", "last_start", "last_end")


def channel_spells(vehicle: np.ndarray, time: np.ndarray, value: np.ndarray, vehicles: int) -> dict[str, np.ndarray]:
    """For each vehicle (numbered from 0), readings and falls of one channel and its spells of equal values; NaN without readings."""
    seen = ~np.isnan(value)
    vehicle, time, value = vehicle[seen], time[seen], value[seen]
    order = np.lexsort((value, time, vehicle))
    vehicle, time, value = vehicle[order], time[order], value[order]
    out = {name: np.full(vehicles, np.nan) for name in SPELLS}
    out |= {"readings": np.bincount(vehicle, minlength=vehicles), "falls": np.zeros(vehicles, int)}
    if not len(vehicle):
        return out
    other = np.append(True, vehicle[1:] != vehicle[:-1])
    out["falls"] = np.bincount(vehicle[1:][(value[1:] < value[:-1]) & ~other[1:]], minlength=vehicles)
    start = np.flatnonzero(other | np.append(True, value[1:] != value[:-1]))
    end = np.append(start[1:], len(value)) - 1
    first = np.flatnonzero(other[start])
    last = np.append(first[1:], len(start)) - 1
    found = (np.maximum.reduceat(time[end] - time[start], first), last - first + 1, value[start[first]], time[start[first]], time[end[first]],
             value[start[last]], time[start[last]], time[end[last]])
    for name, values in zip(SPELLS, found, strict=True):
        out[name][vehicle[start[first]]] = values
    return out


def sensor_health(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, channel): rows, missing, falls and longest_flat.

    Rows that are equal in every column count once, so uploading them again changes nothing.  NULL, NaN and
    infinite values are missing.  Readings are taken by time, those of the same time by value.  falls counts readings
    below the one before; longest_flat is the longest time from the first to the last of consecutive equal readings,
    NULL without readings.  A gap does not end a spell.
    """
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    key, time, channels = layout.key, layout.time, layout.counters + layout.bins
    rows = clean_readouts(readouts.distinct(), layout).select(key, time, *channels)
    kind = rows.schema[key].dataType.simpleString()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        piece = pd.concat(parts)
        keys, vehicle = np.unique(piece[key].to_numpy(), return_inverse=True)
        times, count = piece[time].to_numpy(float), np.bincount(vehicle)
        for channel in channels:
            found = channel_spells(vehicle, times, piece[channel].to_numpy(float), len(keys))
            yield pd.DataFrame({key: keys, "channel": channel, "rows": count, "missing": count - found.pop("readings")} | found)

    spells = ", ".join(f"{name} double" for name in SPELLS)
    pieces = rows.repartitionByRange(readouts.count() // PIECE + 1, key, time)
    found = pieces.mapInPandas(summarise, f"{key} {kind}, channel string, rows long, missing long, falls long, {spells}")
    return _join_pieces(found.replace(float("nan"), None, list(SPELLS)), key)


def _join_pieces(pieces: DataFrame, key: str) -> DataFrame:
    """Add up the pieces of each vehicle and channel, with what crosses their borders."""
    in_time = Window.partitionBy(key, "channel").orderBy("first_start")  # pieces without readings come first
    before = F.lag("last_value").over(in_time)
    joined = pieces.withColumns({"goes_on": F.coalesce(F.col("first_value") == before, F.lit(False)),
                                 "falls_at_border": F.coalesce(F.col("first_value") < before, F.lit(False)).cast("long")})
    # when the spell that a piece ends with began, perhaps some pieces ago
    begins = F.when(~(F.col("goes_on") & (F.col("spells") == 1)), F.col("last_start"))
    since = joined.withColumn("since", F.last(begins, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    across = since.withColumn("across", F.when(F.col("goes_on"), F.col("first_end") - F.lag("since").over(in_time)))
    return across.groupBy(key, "channel").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.sum(F.col("falls") + F.col("falls_at_border")).alias("falls"),
        F.max(F.greatest("longest", "across")).alias("longest_flat"))
