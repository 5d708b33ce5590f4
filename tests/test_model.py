import json

import numpy as np
import pytest
from failcast.operators.requests import score_requests
from failcast.session import is_stored

FEATURES = ["load", "age"]


def test_only_written_paths_count_as_stored(spark, tmp_path):
    path = str(tmp_path / "table")
    assert not is_stored(spark, path)
    spark.range(3).write.parquet(path)
    assert is_stored(spark, path)
