"""Stored feature tables: a folder for each split, and new features when the input changes."""

import os

from pyspark.sql import functions as F

from failcast.plans.feature_tables import stored_features
from failcast.session import work_dir
from failcast.sources.tables import load


def test_saved_state_lies_in_the_configured_folder(spark):
    assert work_dir(spark, "models") == os.path.join(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"), "failcast", "models")


def test_features_follow_the_input_and_are_stored_by_split(spark, data_dir, tmp_path):
    source = load(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("readouts", "specs", "tte", "eval_labels"):
        source.raw(name).write.parquet(f"{tmp_path}/{name}.parquet")
    tables = load(spark, str(tmp_path))
    first, contract = stored_features(tables)
    before = first.select("vehicle_id", "study_length_time_step").orderBy("vehicle_id").collect()
    assert first.columns == ["vehicle_id", "split", *contract.features, "target"]
    test_files = first.filter("split = 'test'").select(F.input_file_name().alias("file")).distinct().collect()
    assert test_files and all("split=test" in r["file"] for r in test_files)
    assert stored_features(tables)[0].inputFiles() == first.inputFiles()

    later = source.raw("readouts").withColumn("time_step", F.col("time_step") + 1)
    later.write.mode("append").parquet(f"{tmp_path}/readouts.parquet")
    after = stored_features(tables)[0].select("vehicle_id", "study_length_time_step").orderBy("vehicle_id").collect()
    assert [(r[0], r[1] + 1) for r in before] == [tuple(r) for r in after]
