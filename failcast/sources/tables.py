"""Readers for the truck tables (Parquet by default, CSV on request).

Every reader is lazy: it returns a DataFrame whose scan Catalyst can prune
and filter.  Readouts get one cleaning projection on entry so that NaN and
infinities mean "missing" everywhere downstream, like NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.functions.columns import finite
from failcast.schema import KEY, SensorLayout

TABLES = ("readouts", "specs", "tte", "eval_labels", "scored_vehicles", "score_requests")


#: Types of columns in CSV tables; sensor channels are doubles, all others text.
COLUMN_TYPES = {
    "vehicle_id": "bigint", "length_of_study_time_step": "double", "in_study_repair": "int", "class_label": "int",
    "y_proba": "double", "request_id": "bigint", "sent_at": "timestamp", "received_at": "timestamp",
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table, `<name>.parquet` or `<name>.csv`: a file or a folder of files.

    CSV files need a header.  Their columns may stand in any order, the same in all files of a table, and get their
    types by name, so the data is not read twice to infer them.  Empty cells are NULL.
    """
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    types = COLUMN_TYPES | dict.fromkeys(SensorLayout().value_columns, "double")
    # RFC 4180 doubles quotes inside quoted text, which request bodies are full of
    reader = spark.read.options(header=True, escape='"', multiLine=name == "score_requests")
    columns = reader.csv(path).columns
    return reader.schema(", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)).csv(path)


def clean_readouts(readouts: DataFrame, layout: SensorLayout | None = None) -> DataFrame:
    """Turn NaN and +-Infinity into NULL in every value column; drop NULL keys."""
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    values = set(layout.counters + layout.bins)
    cols = [finite(c).alias(c) if c in values else F.col(c) for c in readouts.columns]
    return readouts.filter(F.col(layout.key).isNotNull()).select(*cols)


@dataclass
class TruckTables:
    """Lazy handles on the six tables of one data set."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)

    @property
    def readouts_raw(self) -> DataFrame:
        return self.raw("readouts")

    @property
    def readouts(self) -> DataFrame:
        return clean_readouts(self.raw("readouts"))

    @property
    def specs(self) -> DataFrame:
        return self.raw("specs")

    @property
    def tte(self) -> DataFrame:
        return self.raw("tte")

    @property
    def eval_labels(self) -> DataFrame:
        return self.raw("eval_labels")

    @property
    def scored_vehicles(self) -> DataFrame:
        return self.raw("scored_vehicles")

    @property
    def score_requests(self) -> DataFrame:
        return self.raw("score_requests")


def load(spark: SparkSession, folder: str, fmt: str = "parquet") -> TruckTables:
    return TruckTables(spark, folder, fmt)


def vehicles_with_readouts(readouts: DataFrame) -> DataFrame:
    """One row per vehicle that has readouts, with its split."""
    return readouts.groupBy(KEY).agg(F.min("split").alias("split"))
