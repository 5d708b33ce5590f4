"""Exact ranks and quantiles within groups, without one task per group.

A window partitioned by a group puts the whole group on one task, and
Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer.  Both break when one group (a split, a feature column, a
test-rig truck) holds a large share of all rows.  Here the rows are range
partitioned on (group, order keys) instead, so a large group is cut into
many sorted pieces; each piece is numbered locally, and a small table of
per-piece counts (at most groups + partitions rows) gives every piece its
offset.  The join back is keyed by (group, piece), which is never skewed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values of a group that one task may hold, and the accuracy of the sketch that brackets quantiles of larger groups.
#: Brackets hold the two values around a quantile if groups have at least four times as many values as the accuracy.
SMALL_GROUP, SKETCH = 20_000, 5_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pieces(df: DataFrame, group_cols: list[str], order: list[Column], number: int | None = None) -> DataFrame:
    """Range partition on (group, order) and tag each row with its piece, materialised once.

    The range bounds come from a sample of shuffled rows, whose order is not
    fixed, so two evaluations could cut pieces differently.  A reliable
    checkpoint (in the session's shared checkpoint folder) pins one cut for
    every later pass and survives lost executors.
    """
    from failcast.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(number or _partitions(df), *[F.col(g) for g in group_cols], *order)
    return ranged.withColumn("__piece", F.spark_partition_id()).checkpoint(eager=True)


def _piece_offsets(pieces: DataFrame, group_cols: list[str], size_col: str) -> DataFrame:
    """Offset of each (group, piece) = total size of earlier pieces of the group."""
    w = Window.partitionBy(*group_cols).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*group_cols)
    return pieces.select(*group_cols, "__piece",
                         F.coalesce(F.sum(size_col).over(w), F.lit(0)).alias("__offset"),
                         F.sum(size_col).over(wall).alias("__group_total"))


def positions_within(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                     pos_col: str = "pos", total_col: str | None = None) -> DataFrame:
    """Add a 0-based position within each group in ``order_cols`` order.

    ``order_cols`` must make the order total (add a key as the last tie-break)
    for the positions to be repeatable.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = _pieces(df, group_cols, order)
    local_w = Window.partitionBy("__piece", *group_cols).orderBy(*order)
    local = ranged.withColumn("__local", F.row_number().over(local_w) - 1)
    pieces = local.groupBy(*group_cols, "__piece").agg(F.count(F.lit(1)).alias("__size"))
    offsets = _piece_offsets(pieces, group_cols, "__size")
    out = local.join(offsets, [*group_cols, "__piece"], "inner")
    cols = [c for c in df.columns] + [(F.col("__offset") + F.col("__local")).alias(pos_col)]
    if total_col:
        cols.append(F.col("__group_total").alias(total_col))
    return out.select(*cols)


def weighted_ranks(df: DataFrame, group_cols: list[str], value_col: str, weight_col: str,
                   tie_cols: list[str] | None = None) -> DataFrame:
    """For rows ordered by (value, tie columns) within a group, add cumulative weights.

    ``cum_before`` is the total weight of the rows before this one in that
    order, ``cum_through`` adds the row's own weight, ``group_total`` is the
    group's weight.  Callers pre-aggregate to distinct values, so a value
    repeated in a third of all rows is a single weighted row here.
    """
    order = [F.col(value_col)] + [F.col(c) for c in (tie_cols or [])]
    ranged = _pieces(df, group_cols, order)
    local_w = (Window.partitionBy("__piece", *group_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__local", F.sum(weight_col).over(local_w))
    pieces = local.groupBy(*group_cols, "__piece").agg(F.sum(weight_col).alias("__size"))
    offsets = _piece_offsets(pieces, group_cols, "__size")
    out = local.join(offsets, [*group_cols, "__piece"], "inner")
    through = F.col("__offset") + F.col("__local")
    return out.select(*df.columns, (through - F.col(weight_col)).alias("cum_before"),
                      through.alias("cum_through"), F.col("__group_total").alias("group_total"))


def running_sums(df: DataFrame, group_cols: list[str], value_col: str, sum_cols: list[str], pieces: int | None = None) -> DataFrame:
    """Add `<name>_upto`, the sum over the group's rows up to this value, and `<name>_all` for each summed column.

    Values must be distinct within a group.  A group is summed piece by piece, like in positions_within; `pieces` is their
    number over all groups, by default that of shuffle partitions.
    """
    ranged = _pieces(df, group_cols, [F.col(value_col)], pieces)
    upto = Window.partitionBy("__piece", *group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = ranged.groupBy(*group_cols, "__piece").agg(*[F.sum(c).alias(f"__{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "__piece", *[F.coalesce(F.sum(f"__{c}").over(before), F.lit(0)).alias(f"__{c}_before") for c in sum_cols],
                            *[F.sum(f"__{c}").over(Window.partitionBy(*group_cols)).alias(f"{c}_all") for c in sum_cols])
    local = ranged.select("*", *[F.sum(c).over(upto).alias(f"__{c}_local") for c in sum_cols])
    return local.join(offsets, [*group_cols, "__piece"]).select(
        *df.columns, *[(F.col(f"__{c}_local") + F.col(f"__{c}_before")).alias(f"{c}_upto") for c in sum_cols], *[f"{c}_all" for c in sum_cols])


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles per group (position q x (n - 1)).

    NULL values are skipped; groups with no value are absent (callers left
    join).  One row per group with one column per probability.

    Groups of at most SMALL_GROUP values go through Spark's exact aggregate.  For larger ones a first
    pass brackets every quantile with a mergeable sketch; a second pass counts the values below each
    bracket and ranks only the distinct ones inside, about 4 in SKETCH of the group.  Both passes combine before
    their shuffle, so a hot group never meets in one task.  Large groups are few (one for SMALL_GROUP values at most), so
    their brackets are sent to all tasks and the values themselves stay where they are.
    """
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    present = df.filter(F.col(value_col).isNotNull())
    around = [min(max(p + side * 2 / SKETCH, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sizes = present.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"))
    large = sizes.filter(F.col("__n") > SMALL_GROUP)
    n_groups, n_large = sizes.agg(F.count(F.lit(1)), F.count_if(F.col("__n") > SMALL_GROUP)).first()
    parts = []
    if n_large < n_groups or not n_large:
        small = present.join(F.broadcast(large), group_cols, "left_anti") if n_large else present
        found = small.groupBy(*group_cols).agg(F.percentile(F.col(value_col), [float(p) for p in probs]).alias("__q"))
        parts.append(found.select(*group_cols, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]))
    if n_large:
        hot = present.join(F.broadcast(large), group_cols, "left_semi") if n_large < n_groups else present
        parts.append(_bracketed_quantiles(hot, group_cols, value_col, probs, around, names))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _bracketed_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                         around: list[float], names: list[str]) -> DataFrame:
    v = F.col(value_col)
    brackets = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__n"), F.min(v).alias("__min"), F.max(v).alias("__max"),
                                           F.percentile_approx(v, around, SKETCH).alias("__b"))
    one = F.array(*[F.struct(F.lit(i).alias("q"), (F.lit(float(p)) * (F.col("__n") - 1)).alias("pos"),
                             (F.col("__min") if around[2 * i] == 0 else F.col("__b")[2 * i]).alias("lo"),
                             (F.col("__max") if around[2 * i + 1] == 1 else F.col("__b")[2 * i + 1]).alias("hi"))
                    for i, p in enumerate(probs)])
    asked = df.join(F.broadcast(brackets.select(*group_cols, one.alias("__asked"))), group_cols)
    each = asked.select(*group_cols, v.alias("__v"), F.explode("__asked").alias("__a")).filter(F.col("__v") <= F.col("__a.hi"))
    inside = F.when(F.col("__v") >= F.col("__a.lo"), F.col("__v"))
    counted = each.groupBy(*group_cols, F.col("__a.q").alias("q"), F.col("__a.pos").alias("pos"), inside.alias("__v")).agg(F.count(F.lit(1)).alias("__w"))
    upto = Window.partitionBy(*group_cols, "q").orderBy(F.col("__v").asc_nulls_first())
    ranked = counted.withColumn("through", F.sum("__w").over(upto))
    low = F.min(F.when(F.col("through") > F.floor("pos"), F.struct("through", "__v")))["__v"]
    high = F.min(F.when(F.col("through") > F.ceil("pos"), F.struct("through", "__v")))["__v"]
    ends = ranked.groupBy(*group_cols, "q").agg(F.first("pos").alias("pos"), low.alias("low"), high.alias("high"))
    # a bracket that misses its quantile would break the sketch's promise
    sure = F.when(F.col("low").isNull() | F.col("high").isNull(), F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")) \
        .otherwise(F.col("low") + (F.col("pos") - F.floor("pos")) * (F.col("high") - F.col("low")))
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(sure)
    return ends.groupBy(*group_cols).agg(*[F.max(F.when(F.col("q") == i, value)).alias(n) for i, n in enumerate(names)])


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                     names: list[str] | None = None, relative_error: float = 0.001) -> DataFrame:
    """Mergeable-sketch quantiles (bounded memory per group); each result is a present value."""
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    q = F.percentile_approx(F.col(value_col), [float(p) for p in probs], accuracy)
    agg = df.groupBy(*group_cols).agg(q.alias("__q"))
    return agg.select(*group_cols, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
