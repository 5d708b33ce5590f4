"""Repeatable stratified splits and samples.

Rows are ordered by a seeded hash of the key, so a choice does not depend
on partitioning or file order and can be reproduced by any engine that
computes the same hash.  Positions within a class come from the range
partitioned ranking operator, never from a window over the whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators.ranking import positions_within


def class_quotas(counts: dict, frac_tenths: int) -> dict:
    """Holdout rows per class: ceil(frac x n) in total, each class within 1 of frac x its count."""
    n = sum(counts.values())
    total = (frac_tenths * n + 9) // 10
    quota = {c: (frac_tenths * m) // 10 for c, m in counts.items()}
    remainder = total - sum(quota.values())
    by_fraction = sorted(counts, key=lambda c: (-((frac_tenths * counts[c]) % 10), str(c)))
    for c in by_fraction[:remainder]:
        quota[c] += 1
    return quota


def stratified_holdout(df: DataFrame, label: str, frac_tenths: int = 3, seed: int = 42,
                       key: str = "vehicle_id") -> DataFrame:
    """Add ``part`` = 'holdout' for a seeded, class-balanced share of rows, else 'fit'.

    Only the per-class row counts (one per class) reach the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = class_quotas(counts, frac_tenths)
    qmap = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))]) if quota else None
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = positions_within(hashed, [label], ["__h", key], "__pos")
    part = F.when(F.col("__pos") < qmap[F.col(label)], "holdout").otherwise("fit") if qmap is not None else F.lit("fit")
    return ranked.select(*df.columns, part.alias("part"))


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42, key: str = "vehicle_id") -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class the fold sizes differ by at most one."""
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = positions_within(hashed, [label], ["__h", key], "__pos")
    return ranked.select(*df.columns, (F.col("__pos") % k).cast("int").alias("fold"))
