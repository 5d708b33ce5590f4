"""How far the distributions of many features differ between parts of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.functions.reshape import melt_columns
from failcast.operators.ranking import running_sums


def distribution_distances(rows: DataFrame, features: list[str], part: str, base: str, others: list[str]) -> DataFrame:
    """One row per other part and feature: missing shares and the Kolmogorov-Smirnov distance from the base part.

    The distance is the largest difference between the shares of values up to any value, NULLs left out; it is
    NULL if either side has no value.  All features are counted in one pass and summed up in order of value.
    """
    parts = [base, *others]
    long = melt_columns(rows.filter(F.col(part).isin(parts)), [part], features)
    is_in = [F.col(part) == p for p in parts]
    sizes = long.groupBy("feature").agg(*[F.count_if(x).alias(f"rows_{i}") for i, x in enumerate(is_in)],
                                        *[F.count_if(x & F.col("value").isNull()).alias(f"gaps_{i}") for i, x in enumerate(is_in)])
    counts = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(*[F.count_if(x).alias(f"n_{i}") for i, x in enumerate(is_in)])
    share = [F.try_divide(F.col(f"n_{i}_upto"), F.col(f"n_{i}_all")) for i in range(len(parts))]
    far = running_sums(counts, ["feature"], "value", [f"n_{i}" for i in range(len(parts))]).groupBy("feature").agg(
        *[F.max(F.abs(share[i] - share[0])).alias(f"distance_{i}") for i in range(1, len(parts))])
    missing = [F.try_divide(F.col(f"gaps_{i}"), F.col(f"rows_{i}")) for i in range(len(parts))]
    each = F.array(*[F.struct(F.lit(p).alias(part), missing[0].alias("base_missing"), missing[i].alias("missing"), F.col(f"distance_{i}").alias("distance"))
                     for i, p in enumerate(others, 1)])
    return sizes.join(far, "feature", "left").select("feature", F.inline(each)).select(part, "feature", "base_missing", "missing", "distance")
