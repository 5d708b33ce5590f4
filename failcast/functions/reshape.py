"""Wide-to-long reshaping without a per-column job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, id_cols: list[str], label_name: str, entries: list[tuple[str, list[Column]]],
         value_names: list[str]) -> DataFrame:
    """Turn groups of columns into rows.

    ``entries`` is a list of (label, [value columns]); each input row yields one
    output row per entry with ``label_name`` = label and the values under
    ``value_names``.  One projection plus one ``inline``; no shuffle.
    """
    structs = [F.struct(F.lit(label).alias(label_name),
                        *[v.alias(n) for v, n in zip(values, value_names)])
               for label, values in entries]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def melt_columns(df: DataFrame, id_cols: list[str], columns: list[str], label_name: str = "feature",
                 value_name: str = "value") -> DataFrame:
    """One row per (id, column) with the column's value cast to double."""
    return melt(df, id_cols, label_name,
                [(c, [F.col(f"`{c}`").cast("double")]) for c in columns], [value_name])
