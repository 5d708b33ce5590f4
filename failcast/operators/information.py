"""Nearest-neighbour mutual information between a continuous feature and a label.

The estimator of Ross (2014) for a continuous variable x and a discrete
label y: for each point, d is the distance to its k-th nearest neighbour
with the same label (k capped at the label count minus one) and m the
number of points of any label closer than d (ties at distance 0 count the
point's duplicates, itself included).  Then

    I = psi(N) + <psi(k)> - <psi(N_y)> - <psi(m)>,   clipped at 0,

over points whose label occurs more than once.  All of it runs per feature
on the long table: positions within (feature, label) from the range
partitioned ranking, neighbour candidates by an equi-join on nearby
positions, and m as two cumulative counts found by sorting the band ends
among the data values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failcast.functions.columns import digamma
from failcast.operators.ranking import positions_within, weighted_ranks


def _kth_same_label_distance(points: DataFrame, label: str, k: int) -> DataFrame:
    pos = positions_within(points, ["feature", label], ["value", "vehicle_id"], "pos", "n_label")
    left = pos.select("feature", label, "vehicle_id", "value", "n_label", "pos",
                      F.explode(F.array(*[F.lit(o) for o in range(-k, k + 1) if o != 0])).alias("off"))
    left = left.select("feature", label, "vehicle_id", "value", "n_label", (F.col("pos") + F.col("off")).alias("pos"))
    right = pos.select("feature", label, "pos", F.col("value").alias("other"))
    cand = left.join(right, ["feature", label, "pos"], "inner").select(
        "feature", label, "vehicle_id", "value", "n_label", F.abs(F.col("value") - F.col("other")).alias("dist"))
    kk = F.least(F.lit(k), F.col("n_label") - 1)
    w = Window.partitionBy("feature", label, "vehicle_id").orderBy("dist")
    ranked = cand.withColumn("__r", F.row_number().over(w))
    return ranked.filter(F.col("__r") == kk).select("feature", label, "vehicle_id", "value", "n_label",
                                                    kk.alias("k"), F.col("dist").alias("d"))


def _counts_below(data: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (feature, qid, value, tie) the number of data points ordered before it.

    tie 0 puts the query before equal data values (count of x < value), tie 2
    after them (count of x <= value).
    """
    d = data.groupBy("feature", "value").agg(F.count(F.lit(1)).cast("double").alias("w")).select(
        "feature", "value", F.lit(1).alias("tie"), F.lit(None).cast("string").alias("qid"), "w")
    q = queries.select("feature", "value", "tie", "qid", F.lit(0.0).alias("w"))
    ranked = weighted_ranks(d.unionByName(q), ["feature"], "value", "w", ["tie"])
    return ranked.filter(F.col("qid").isNotNull()).select("feature", "qid", F.col("cum_before").alias("below"))


def mutual_information(long: DataFrame, label: str = "error_type", k: int = 3) -> DataFrame:
    """Mutual information per feature with the label, ranked descending."""
    pts = long.filter(F.col("value").isNotNull()).select("feature", label, "vehicle_id", "value")
    counts = pts.groupBy("feature", label).agg(F.count(F.lit(1)).alias("n_label"))
    pts = pts.join(counts.filter(F.col("n_label") > 1), ["feature", label], "left_semi")
    kth = _kth_same_label_distance(pts, label, k).cache()
    qid = F.concat_ws(":", F.col(label), F.col("vehicle_id").cast("string"))
    positive = F.col("d") > 0
    hi = kth.select("feature", qid.alias("qid"), (F.col("value") + F.col("d")).alias("value"),
                    F.when(positive, F.lit(0)).otherwise(F.lit(2)).alias("tie"))
    lo = kth.select("feature", F.concat(qid, F.lit("#lo")).alias("qid"),
                    F.when(positive, F.col("value") - F.col("d")).otherwise(F.col("value")).alias("value"),
                    F.when(positive, F.lit(2)).otherwise(F.lit(0)).alias("tie"))
    below = _counts_below(pts, hi.unionByName(lo))
    hib = below.filter(~F.col("qid").endswith("#lo")).withColumnRenamed("below", "below_hi")
    lob = below.filter(F.col("qid").endswith("#lo")).select(
        "feature", F.regexp_replace("qid", "#lo$", "").alias("qid"), F.col("below").alias("below_lo"))
    m = hib.join(lob, ["feature", "qid"], "inner").select("feature", "qid", (F.col("below_hi") - F.col("below_lo")).alias("m"))
    per_point = kth.select("feature", qid.alias("qid"), "k", "n_label").join(m, ["feature", "qid"], "inner")
    s = per_point.groupBy("feature").agg(
        F.count(F.lit(1)).cast("double").alias("N"), F.avg(digamma(F.col("k").cast("double"))).alias("pk"),
        F.avg(digamma(F.col("n_label").cast("double"))).alias("pn"),
        F.avg(digamma(F.col("m").cast("double"))).alias("pm"))
    mi = F.greatest(F.lit(0.0), digamma(F.col("N")) + F.col("pk") - F.col("pn") - F.col("pm"))
    out = s.select("feature", mi.alias("mutual_information"))
    # one row per feature: the ranking window is bounded by the schema
    w = Window.orderBy(F.col("mutual_information").desc(), F.col("feature").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
