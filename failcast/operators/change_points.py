"""When the trend of a counter breaks: the best split of its readings into two straight lines.

Every reading is first taken as its distance from the one line through all readings of its vehicle.  These distances
are small, so sums of their squares stay exact enough, and a constant added to a counter changes nothing.  Sums up to
each time then give the fit of both sides of every possible break at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.functions.reshape import melt
from failcast.operators.ranking import running_sums
from failcast.schema import SensorLayout

#: Distinct times that each side of a break needs.
SIDE = 3
#: Readings this close to one line, as a share of their range, lie on it; shares of residuals this close are ties.
ON_LINE, DIGITS = 1e-9, 10

#: Readings that one task sorts and sums.
PIECE = 1_000_000

SUMS = ["times", "n", "t", "d", "tt", "td", "dd"]


def _fit(side: dict[str, Column]) -> tuple[Column, Column]:
    """(slope, sum of squared residuals) of the least-squares line through a side's readings."""
    tt = side["tt"] - side["t"] * side["t"] / side["n"]
    td = side["td"] - side["t"] * side["d"] / side["n"]
    dd = side["dd"] - side["d"] * side["d"] / side["n"]
    return td / tt, F.greatest(dd - td * td / tt, F.lit(0.0))


def counter_change_points(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """One row per (vehicle, counter): break_time, slope_before, slope_after and residual_share.

    A break parts the readings into those before its time and the others.  The one with the smallest sum of squared
    residuals counts, the earliest of equals; residual_share divides that sum by the one of a single line.  All
    are NULL if a side would have fewer than three distinct times or if all readings lie on one line.
    readouts are cleaned: missing values are NULL.  Repeated rows count each time.
    """
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    key, time = layout.key, F.col(layout.time)
    lines = []
    for c in layout.counters:
        at = F.when(F.col(c).isNotNull(), time)
        slope = F.when(F.max(at) > F.min(at), F.regr_slope(c, time))
        lines.append(F.struct(F.avg(c).alias("mean"), F.avg(at).alias("mid"), slope.alias("slope"), (F.max(c) - F.min(c)).alias("range")).alias(f"{c}_line"))
    whole = readouts.groupBy(key).agg(*lines)
    values = readouts.select(key, layout.time, *layout.counters).join(whole, key)
    long = melt(values, [key, layout.time], "counter", [(c, [F.col(c), F.col(f"{c}_line")]) for c in layout.counters], ["value", "line"])
    line = F.col("line")
    t = time - line["mid"]
    d = F.col("value") - line["mean"] - line["slope"] * t
    near = long.filter(d.isNotNull()).select(key, "counter", layout.time, t.alias("t"), d.alias("d"), line["slope"].alias("slope"), line["range"].alias("range"))
    t, d = F.col("t"), F.col("d")
    pieces = max(readouts.count() * len(layout.counters) // PIECE + 1, int(readouts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # nearly every reading has a time of its own, so sums before the shuffle would save nothing and hold them all in memory
    by_time = near.repartition(pieces, key, "counter", layout.time).groupBy(key, "counter", layout.time).agg(
        F.lit(1).alias("times"), F.count(F.lit(1)).alias("n"), F.sum(t).alias("t"), F.sum(d).alias("d"), F.sum(t * t).alias("tt"), F.sum(t * d).alias("td"),
        F.sum(d * d).alias("dd"), F.first("slope").alias("slope"), F.first("range").alias("range"))
    upto = running_sums(by_time, [key, "counter"], layout.time, SUMS, pieces)
    before = {s: F.col(f"{s}_upto") - F.col(s) for s in SUMS}
    after = {s: F.col(f"{s}_all") - before[s] for s in SUMS}
    possible = upto.filter((before["times"] >= SIDE) & (after["times"] >= SIDE) & (F.col("dd_all") > F.col("n_all") * (ON_LINE * F.col("range")) ** 2))
    (slope_before, left), (slope_after, right) = _fit(before), _fit(after)
    share = F.least((left + right) / F.col("dd_all"), F.lit(1.0))
    best = possible.groupBy(key, "counter").agg(F.min(F.struct(
        F.round(share, DIGITS).alias("rank"), time.alias("break_time"), (F.col("slope") + slope_before).alias("slope_before"),
        (F.col("slope") + slope_after).alias("slope_after"), share.alias("residual_share"))).alias("b"))
    every = whole.select(key, F.explode(F.array(*[F.lit(c) for c in layout.counters])).alias("counter"))
    return every.join(best, [key, "counter"], "left").select(key, "counter", *[F.col(f"b.{c}") for c in ("break_time", "slope_before", "slope_after", "residual_share")])
