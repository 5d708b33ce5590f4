"""Feature-table jobs: learn the feature contract on train, build every split.

The whole fleet is aggregated in one pass (one shuffle of the readouts on
the vehicle key); the split is a column, and writing partitions by it.  The
only driver-side state is the contract: ordered numeric feature names and
the one-hot vocabulary learned from train specs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.operators.drift import distribution_distances
from failcast.operators.features import sensor_features
from failcast.operators.labels import (SpecVocabulary, encode_specs, fit_spec_vocabulary,
                                       resolve_targets, unique_by_key)
from failcast.schema import KEY, STUDY_LENGTH, SensorLayout, numeric_feature_names
from failcast.session import is_stored, work_dir
from failcast.sources.tables import TruckTables, table_path


@dataclass
class FeatureContract:
    """Ordered feature names a model is trained and scored with."""

    numeric: list[str]
    vocab: SpecVocabulary
    study_length: str = "observed"

    @property
    def one_hot(self) -> list[str]:
        return self.vocab.names

    @property
    def features(self) -> list[str]:
        return self.numeric + self.one_hot

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "levels": self.vocab.levels,
                           "study_length": self.study_length})

    @classmethod
    def from_json(cls, text: str) -> "FeatureContract":
        d = json.loads(text)
        return cls(list(d["numeric"]), SpecVocabulary({k: list(v) for k, v in d["levels"].items()}),
                   d.get("study_length", "observed"))


def save_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text document through Spark, so any Hadoop URI works."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def fit_contract(tables: TruckTables, layout: SensorLayout | None = None,
                 study_length: str = "observed") -> FeatureContract:
    """Numeric names from the readout layout; one-hot vocabulary from train specs."""
    layout = (layout or SensorLayout()).restricted_to(tables.readouts_raw.columns)
    numeric = numeric_feature_names(layout)
    if study_length == "none":
        numeric = [n for n in numeric if n != STUDY_LENGTH]
    vocab = fit_spec_vocabulary(tables.specs, train_filter=F.col("split") == "train")
    return FeatureContract(numeric, vocab, study_length)


def feature_table(tables: TruckTables, contract: FeatureContract,
                  layout: SensorLayout | None = None) -> DataFrame:
    """One row per vehicle with readouts: key, split, contract features, target.

    Vehicles without a spec row get NULL one-hots; vehicles without a label
    row get a NULL target.  Contract features of channels or specifications
    that the input lacks are 0, and channels outside the contract are left out.  Both dimension tables are checked for repeated
    keys inside the plan.
    """
    readouts = tables.readouts
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    feats = sensor_features(readouts, layout, study_length=contract.study_length == "observed")
    if contract.study_length == "declared":
        declared = unique_by_key(tables.tte.select(KEY, F.col("length_of_study_time_step").alias(STUDY_LENGTH)),
                                 KEY, "tte")
        feats = feats.join(declared, KEY, "left")
    onehot = encode_specs(unique_by_key(tables.specs, KEY, "specs"), contract.vocab)
    targets = resolve_targets(tables.tte, tables.eval_labels).select(KEY, "target")
    joined = feats.join(onehot, KEY, "left").join(targets, KEY, "left")
    found = set(joined.columns)
    return joined.select(KEY, "split", *[F.col(f"`{c}`") if c in found else F.lit(0.0).alias(c) for c in contract.features], "target")


def _folder_tag(folder: str) -> str:
    import hashlib
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def data_tag(tables: TruckTables) -> str:
    """A name for the data set's present content: its folder, and the names, sizes and times of the files behind the features."""
    paths = [table_path(tables.folder, name, tables.fmt) for name in ("readouts", "specs", "tte", "eval_labels")]
    files = tables.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return f"{_folder_tag(tables.folder)}-{row[0]}-{row[1] & (1 << 64) - 1:016x}"


def stored_features(tables: TruckTables) -> tuple[DataFrame, FeatureContract]:
    """The feature table and contract of a data set, built once and kept as Parquet, in a folder for each split.

    The first call builds every split in one pass and writes it under the
    session's shared work folder; later jobs read the
    written table, which also cuts the long feature lineage.  Changed input files give a new table.
    """
    path = work_dir(tables.spark, "features", data_tag(tables))
    marker = f"{path}/contract"
    spark = tables.spark
    if is_stored(spark, marker):
        contract = FeatureContract.from_json(load_text(spark, marker))
    else:
        contract = fit_contract(tables)
        feature_table(tables, contract).write.mode("overwrite").partitionBy("split").parquet(f"{path}/features")
        save_text(spark, marker, contract.to_json())
    table = spark.read.parquet(f"{path}/features")
    return table.select(KEY, "split", *[F.col(f"`{c}`") for c in contract.features], "target"), contract


def build_split_feature_tables(tables: TruckTables, out_path: str | None = None,
                               contract: FeatureContract | None = None) -> DataFrame:
    """Fit the contract on train, build all splits, optionally write them by split."""
    contract = contract or fit_contract(tables)
    table = feature_table(tables, contract)
    if out_path is not None:
        table.write.mode("overwrite").partitionBy("split").parquet(f"{out_path}/features")
        save_text(tables.spark, f"{out_path}/contract", contract.to_json())
        return tables.spark.read.parquet(f"{out_path}/features").select(*table.columns)
    return table


def feature_drift_report(tables: TruckTables) -> DataFrame:
    """How far each numeric feature's distribution in validation and test lies from train, with missing shares."""
    table, contract = stored_features(tables)
    far = distribution_distances(table, contract.numeric, "split", "train", ["validation", "test"])
    return far.select("split", "feature", F.col("base_missing").alias("train_missing"), F.col("missing").alias("split_missing"), "distance")
