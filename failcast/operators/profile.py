"""Data-quality and profiling aggregations over any DataFrame.

Per-column measures are computed on a long (column, value) view made by
one ``inline`` per row, so a table with a hundred columns costs one job with
one small shuffle (at most columns x partitions partial rows), not a job per
column.  Quantiles go through the range-partitioned exact operator or the
mergeable approximate sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failcast.functions.columns import finite
from failcast.operators.ranking import approx_quantiles, exact_quantiles

NUMERIC = (T.DoubleType, T.FloatType)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NUMERIC)


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def nonfinite_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: NULL, NaN and infinite cells; plus a '*' row counting incomplete rows."""
    def kinds(c):
        v = _q(c)
        isnull = v.isNull().cast("long")
        isnan = F.coalesce(F.isnan(v), F.lit(False)).cast("long")
        isinf = F.coalesce(F.abs(v) == F.lit(float("inf")), F.lit(False)).cast("long")
        return isnull, isnan, isinf

    structs, row_n, row_nan, row_inf = [], F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long")
    for c in columns:
        n, a, i = kinds(c)
        structs.append(F.struct(F.lit(c).alias("column"), n.alias("nulls"), a.alias("nans"), i.alias("infinities"),
                                (n + a + i).alias("missing")))
        row_n, row_nan, row_inf = row_n + n, row_nan + a, row_inf + i
    structs.append(F.struct(F.lit("*").alias("column"), row_n.alias("nulls"), row_nan.alias("nans"),
                            row_inf.alias("infinities"), F.least(row_n + row_nan + row_inf, F.lit(1)).alias("missing")))
    long = df.select(F.inline(F.array(*structs)))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("nulls").cast("long").alias("nulls"),
        F.sum("nans").cast("long").alias("nans"), F.sum("infinities").cast("long").alias("infinities"),
        F.sum("missing").cast("long").alias("missing"))


def long_values(df: DataFrame, columns: list[str], clean: bool = True) -> DataFrame:
    """(column_name, value) rows; NaN and infinities become NULL when ``clean``."""
    vals = [F.struct(F.lit(c).alias("column_name"),
                     (finite(_q(c).cast("double")) if clean else _q(c).cast("double")).alias("value"))
            for c in columns]
    return df.select(F.inline(F.array(*vals)))


def numeric_summary(df: DataFrame, columns: list[str], exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per column (NaN/inf missing)."""
    long = long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    probs, names = [0.25, 0.5, 0.75], ["p25", "p50", "p75"]
    if exact:
        qs = exact_quantiles(long, ["column_name"], "value", probs, names)
    else:
        qs = approx_quantiles(long.filter(F.col("value").isNotNull()), ["column_name"], "value", probs, names)
    return stats.join(qs, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def missingness_ranking(df: DataFrame, top: int = 20) -> DataFrame:
    """Columns ranked by share of NULL or NaN cells (infinity is not missing here)."""
    entries = []
    for c in df.columns:
        miss = _q(c).isNull()
        if _is_float(df, c):
            miss = miss | F.isnan(_q(c))
        entries.append(F.struct(F.lit(c).alias("column_name"), miss.cast("long").alias("m")))
    long = df.select(F.inline(F.array(*entries)))
    agg = long.groupBy("column_name").agg(F.sum("m").cast("long").alias("missing"),
                                          F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("fraction").desc(), F.col("column_name").asc())
    ranked = agg.select("column_name", "missing", (F.col("missing") / F.col("rows")).alias("fraction"))
    # one row per column: the ranking window sees at most as many rows as the schema has columns
    return ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        F.col("rank").cast("int"), "column_name", "missing", "fraction")


def complete_rows(df: DataFrame) -> Column:
    """Aggregate: rows with no NULL and no NaN in any column."""
    ok = F.lit(True)
    for c in df.columns:
        cond = _q(c).isNotNull()
        if _is_float(df, c):
            cond = cond & ~F.isnan(_q(c))
        ok = ok & cond
    return F.count_if(ok).cast("long")


def table_overview(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"), complete_rows(df).alias("complete_rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"), "complete_rows")


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: SQL type, rows, non-NULL, missing (NULL + NaN), missing share, distinct values.

    Floating-point columns are counted as doubles, all others by their exact text, on a
    long (column, value) view: one aggregation collapses repeated values,
    a second counts them per column.  NaN counts as one distinct value.
    """
    numeric = [c for c in df.columns if _is_float(df, c)]
    text = [c for c in df.columns if c not in numeric]
    entries = ([F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("d"),
                         F.lit(None).cast("string").alias("s")) for c in numeric]
               + [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("d"),
                           _q(c).cast("string").alias("s")) for c in text])
    long = df.select(F.inline(F.array(*entries)))
    per_value = long.groupBy("column_name", "d", "s").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("d").isNotNull() | F.col("s").isNotNull()
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(present, F.col("n")).otherwise(0)).cast("long").alias("non_null"),
        F.sum(F.when(F.isnan("d"), F.col("n")).otherwise(0)).cast("long").alias("nans"),
        F.count_if(present).cast("long").alias("distinct_values"))
    types = df.sparkSession.createDataFrame(
        [(c, df.schema[c].dataType.simpleString().lower()) for c in df.columns], "column_name string, data_type string")
    missing = F.col("rows") - F.col("non_null") + F.col("nans")
    return types.join(per_col, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "data_type", "rows", "non_null",
        missing.cast("long").alias("missing"),
        F.try_divide(missing.cast("double"), F.col("rows").cast("double")).alias("missing_fraction"),
        "distinct_values")


def categorical_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, unique, top (most frequent; smallest value on ties) and its freq per string column."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("v"))
                                        for c in columns])))
    counts = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    # byte order of UTF-8 strings is Spark's string order; rank within a column's distinct codes
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("v").asc())
    top = counts.withColumn("__r", F.row_number().over(w))
    agg = top.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("unique"),
        F.max(F.when(F.col("__r") == 1, F.col("v"))).alias("top"),
        F.max(F.when(F.col("__r") == 1, F.col("n"))).cast("long").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(agg, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"), "top",
        F.col("freq").cast("long").alias("freq"))
