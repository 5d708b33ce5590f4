"""Turn scores into probabilities with a rising curve fitted to outcomes (isotonic regression).

Neighbouring scores whose outcomes fall instead of rise are pooled.  Pooling ranges of scores
first and the pools after gives the same curve, so that ranges are pooled side by side.  What is left
has rising means; with outcomes of 0 and 1, n rows leave no more than about n^(2/3) pools, which
one task per group can finish.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of scores from 0 to 1 in which the curve is looked up.
RANGES = 1024


def pool(frame: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring (lo, hi, n, positives) rows, sorted by lo, until the share of positives rises."""
    pools: list[tuple[float, float, int, int]] = []
    for lo, hi, n, positives in zip(frame["lo"], frame["hi"], frame["n"], frame["positives"], strict=True):
        while pools and pools[-1][3] * n >= positives * pools[-1][2]:
            lo, _, more, others = pools.pop()
            n, positives = n + more, positives + others
        pools.append((lo, hi, n, positives))
    return pd.DataFrame(pools, columns=["lo", "hi", "n", "positives"])


def rising_curve(outcomes: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Points (group, score, chance) of the curve with the least squared error; it is linear between them.

    label is 0 or 1.  Equal scores get one value.
    """
    counts = outcomes.groupBy(group, F.col(score).alias("lo")).agg(F.col("lo").alias("hi"), F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives"))
    schema = f"{group} {outcomes.schema[group].dataType.simpleString()}, lo double, hi double, n long, positives long"

    def pool_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, part in frame.groupby(group, sort=False):
                yield pool(part).assign(**{group: name})[[group, "lo", "hi", "n", "positives"]]

    pools = counts.repartitionByRange(group, "lo").sortWithinPartitions(group, "lo").mapInPandas(pool_groups, schema)
    done = pools.groupBy(group).applyInPandas(lambda frame: pool(frame.sort_values("lo")).assign(**{group: frame[group].iloc[0]})[[group, "lo", "hi", "n", "positives"]], schema)
    return done.select(group, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("score"), (F.col("positives") / F.col("n")).alias("chance"))


def calibrate(scored: DataFrame, curve: DataFrame, group: str, score: str) -> DataFrame:
    """Add `calibrated`, the group's curve at the score; beyond its ends it is flat, without a curve NULL."""
    order = Window.partitionBy(group).orderBy("score")
    following = F.struct(F.lead("score").over(order).alias("stop"), F.lead("chance").over(order).alias("next"))
    pieces = curve.select(group, "score", "chance", F.lag("score").over(order).isNull().alias("first"), following.alias("f"))
    inner = F.struct(F.col("score").alias("start"), F.coalesce("f.stop", F.lit(float("inf"))).alias("stop"), F.col("chance").alias("low"), F.coalesce("f.next", "chance").alias("high"))
    outer = F.struct(F.lit(float("-inf")).alias("start"), F.col("score").alias("stop"), F.col("chance").alias("low"), F.col("chance").alias("high"))
    pieces = pieces.select(F.col(group).alias("_group"), F.inline(F.when(F.col("first"), F.array(outer, inner)).otherwise(F.array(inner))))
    place = lambda x: F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) * RANGES).cast("int")
    pieces = pieces.withColumn("_range", F.explode(F.sequence(place(F.col("start")), place(F.col("stop")))))
    at = F.col(score)
    found = scored.withColumn("_range", place(at)).join(
        pieces.withColumnRenamed("_range", "_piece"), (F.col(group) == F.col("_group")) & (F.col("_range") == F.col("_piece")) & (at >= F.col("start")) & (at < F.col("stop")), "left")
    between = F.least(F.col("low") + (F.col("high") - F.col("low")) * ((at - F.col("start")) / (F.col("stop") - F.col("start"))), F.col("high"))
    return found.select(*scored.columns, F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between).alias("calibrated"))
