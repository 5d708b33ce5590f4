"""Label resolution, key validation and specification one-hot encoding."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.schema import KEY, SPEC_COLUMNS


class LabelColumnMissing(ValueError):
    """A label table carries none of the accepted label columns."""


def unique_by_key(df: DataFrame, key: str = KEY, table: str = "table") -> DataFrame:
    """The rows of ``df`` unchanged, failing at run time if ``key`` repeats.

    Implemented as a grouping on the key (which the following join on the
    same key reuses as its partitioning) plus ``raise_error`` in a filter, so
    the check costs no extra job and no collect.
    """
    others = [c for c in df.columns if c != key]
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"),
                                  *[F.first(F.col(f"`{c}`")).alias(c) for c in others])
    check = F.when(F.col("__rows") > 1,
                   F.raise_error(F.concat(F.lit(f"duplicate {key} in {table}: "),
                                          F.col(key).cast("string")))).cast("boolean")
    return grouped.filter(F.coalesce(check, F.lit(True))).select(key, *others)


def resolve_target(df: DataFrame, target_col: str = "in_study_repair") -> DataFrame:
    """(key, target) from whichever label column the table has.

    First match wins: ``target_col`` as is; ``class_label`` = 4 as 1 (other
    values and NULL as 0); ``label`` as is.  Anything else is an error.
    """
    if target_col in df.columns:
        target = F.col(target_col).cast("int")
    elif "class_label" in df.columns:
        target = F.when(F.col("class_label") == 4, 1).otherwise(0)
    elif "label" in df.columns:
        target = F.col("label").cast("int")
    else:
        raise LabelColumnMissing(f"no label column ({target_col}, class_label or label) in {df.columns}")
    return df.select(KEY, target.alias("target"), *[c for c in ["split"] if c in df.columns])


def resolve_targets(tte: DataFrame, eval_labels: DataFrame) -> DataFrame:
    """One binary target per labelled vehicle from both label tables."""
    train = unique_by_key(resolve_target(tte).select(KEY, "target"), KEY, "tte")
    train = train.select(KEY, F.lit("train").alias("split"), F.col("target").cast("int").alias("target"))
    ev = resolve_target(eval_labels, "target")
    ev = unique_by_key(ev.select(KEY, "split", "target"), KEY, "eval_labels")
    ev = ev.select(KEY, "split", F.col("target").cast("int").alias("target"))
    return train.unionByName(ev)


# ---------------------------------------------------------------- one-hot

@dataclass
class SpecVocabulary:
    """Levels kept per specification column (the first, in byte order, is dropped)."""

    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f"{c}_{lvl}" for c, lvls in self.levels.items() for lvl in lvls]

    def to_json(self) -> str:
        return json.dumps({"levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> "SpecVocabulary":
        return cls({k: list(v) for k, v in json.loads(text)["levels"].items()})


def fit_spec_vocabulary(specs: DataFrame, columns: list[str] | None = None,
                        train_filter=None) -> SpecVocabulary:
    """Learn the one-hot vocabulary from training specs in one distributed job.

    Only the distinct (column, level) pairs reach the driver; their number is
    bounded by the code lists, not by the fleet.
    """
    columns = [c for c in (columns or SPEC_COLUMNS) if c in specs.columns]
    rows = specs if train_filter is None else specs.filter(train_filter)
    if not columns:
        return SpecVocabulary({})
    pairs = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                                           for c in columns])))
    found = pairs.filter(F.col("level").isNotNull()).distinct().collect()
    by_col: dict[str, set[str]] = {c: set() for c in columns}
    for r in found:
        by_col[r["column"]].add(r["level"])
    levels = {}
    for c in columns:
        ordered = sorted(by_col[c], key=lambda s: s.encode("utf-8"))
        levels[c] = ordered[1:]
    return SpecVocabulary(levels)


def encode_specs(specs: DataFrame, vocab: SpecVocabulary, key: str = KEY) -> DataFrame:
    """Key plus one 0/1 column per kept level; unseen levels, NULL and absent columns give zeros."""
    cols = [(F.when(F.col(c) == F.lit(lvl), 1).otherwise(0) if c in specs.columns else F.lit(0)).alias(f"{c}_{lvl}")
            for c, lvls in vocab.levels.items() for lvl in lvls]
    return specs.select(key, *cols)


def spec_one_hot_long(vehicles: DataFrame, specs: DataFrame, vocab: SpecVocabulary,
                      key: str = KEY) -> DataFrame:
    """One row per (vehicle, one-hot feature); NULL values for vehicles without a spec row."""
    encoded = encode_specs(unique_by_key(specs, key, "specs"), vocab, key)
    joined = vehicles.join(encoded, key, "left")
    entries = [F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").cast("int").alias("value"))
               for n in vocab.names]
    if not entries:
        return joined.select(key, "split", F.lit(None).cast("string").alias("feature"),
                             F.lit(None).cast("int").alias("value")).limit(0)
    return joined.select(key, "split", F.inline(F.array(*entries)))
