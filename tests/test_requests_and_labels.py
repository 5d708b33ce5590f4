import pytest
from pyspark.sql import functions as F

from failcast.operators.labels import (LabelColumnMissing, encode_specs, fit_spec_vocabulary, resolve_target,
                                       unique_by_key)
from failcast.operators.requests import parse_requests, request_payloads

FEATURES = ["a", "b"]
# Made-up request bodies covering the accepted and rejected shapes.
BODIES = {
    1: '{"data":[{"b":2,"a":1,"x":9}]}',
    2: '{"data":[{"a":1,"b":2},{"a":3}]}',
    3: '{"data":[{"a":1}]}',
    4: '{"data":[]}',
    5: '{"data":[{"a":true,"b":NaN}]}',
    6: '{"rows":[]}',
    7: 'not json',
    8: '{"data":[{"a":"high","b":1}]}',
    9: '{"data":[{"a":1,"b":2',
    10: '{"data":[{"a":"12","b":1}]}',
    11: '{"data":[{"a":"true","b":1}]}',
    12: '{"data":[{"a":1,"b":"NaN"}]}',
    13: '{"data":[1,2]}',
    14: '{"data":[{"a":1,"b":2}]} xyz',
    15: '[{"data":[{"a":1,"b":2}]}]',
    16: None,
    17: '{"data":{"a":1,"b":2}}',
    18: ' {"data":[{"a":1e3,"b":null,"x":"text"},{"a":[1],"b":2}]}',
    19: '{"data":[{"a":-1.5e3,"b":null,"x":"text"},7]} ',
    20: '{"data":[{"a":1,"b":2}]}] xyz',
    21: '',
}
EXPECTED = {1: ("ok", 1, 0), 2: ("ok", 2, 1), 3: ("missing_feature", None, None), 4: ("missing_feature", None, None),
            5: ("ok", 1, 1), 6: ("no_data", None, None), 7: ("bad_json", None, None), 8: ("bad_value", None, None),
            9: ("bad_json", None, None), 10: ("bad_value", None, None), 11: ("bad_value", None, None),
            12: ("bad_value", None, None), 13: ("missing_feature", None, None), 14: ("bad_json", None, None),
            15: ("bad_json", None, None), 16: ("bad_json", None, None), 17: ("no_data", None, None),
            18: ("bad_value", None, None), 19: ("ok", 2, 3), 20: ("bad_json", None, None), 21: ("bad_json", None, None)}


def test_request_statuses(spark):
    df = spark.createDataFrame(list(BODIES.items()), "request_id long, body string")
    got = {r["request_id"]: (r["status"], r["rows"], r["missing_cells"]) for r in parse_requests(df, FEATURES).collect()}
    assert got == EXPECTED


def test_request_values_and_plan(spark):
    df = spark.createDataFrame([(1, '{"data":[{"a":true,"b":-2.5},{"b":NaN,"a":12345678901}]}')], "request_id long, body string")
    parsed = parse_requests(df, FEATURES)
    assert parsed.first()["data"] == [{"a": 1.0, "b": -2.5}, {"a": 12345678901.0, "b": None}]
    assert "Exchange" not in parsed._jdf.queryExecution().executedPlan().toString()


def test_payload_roundtrip(spark):
    rows = spark.createDataFrame([(1, 1.5, None), (2, 0.1, 3.0)], "vehicle_id long, a double, b double")
    bodies = request_payloads(rows, FEATURES).withColumnRenamed("vehicle_id", "request_id")
    parsed = {r["request_id"]: (r["status"], r["rows"]) for r in parse_requests(bodies, FEATURES).collect()}
    assert parsed == {1: ("ok", 1), 2: ("ok", 1)}
    back = bodies.select("request_id", F.from_json("body", "data array<struct<a double, b double>>")["data"][0].alias("r"))
    assert {r["request_id"]: (r["r"]["a"], r["r"]["b"]) for r in back.collect()} == {1: (1.5, None), 2: (0.1, 3.0)}


def test_label_resolution(spark):
    ev = spark.createDataFrame([(1, 0), (2, 3), (3, 4), (4, None)], "vehicle_id long, class_label int")
    got = {r["vehicle_id"]: r["target"] for r in resolve_target(ev, "target").collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0}
    with pytest.raises(LabelColumnMissing):
        resolve_target(spark.createDataFrame([(1, 2)], "vehicle_id long, other int"))


def test_duplicate_key_fails(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y")], "vehicle_id long, v string")
    with pytest.raises(Exception, match="duplicate vehicle_id"):
        unique_by_key(df, "vehicle_id", "specs").collect()


def test_one_hot_uses_train_vocabulary_in_byte_order(spark):
    train = spark.createDataFrame([(i, "train", c) for i, c in enumerate(["Cat0", "Cat1", "Cat2", "Cat10"])],
                                  "vehicle_id long, split string, Spec_0 string")
    vocab = fit_spec_vocabulary(train, ["Spec_0"], F.col("split") == "train")
    assert vocab.names == ["Spec_0_Cat1", "Spec_0_Cat10", "Spec_0_Cat2"]
    ev = spark.createDataFrame([(1, "Cat1"), (2, "Cat2"), (3, "Cat9"), (4, None), (5, "cat1")],
                               "vehicle_id long, Spec_0 string")
    got = {r["vehicle_id"]: tuple(r[n] for n in vocab.names) for r in encode_specs(ev, vocab).collect()}
    assert got == {1: (1, 0, 0), 2: (0, 0, 1), 3: (0, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0)}


def test_quotes_and_repeated_keys(spark):
    bodies = [(1, "{'data':[{'a':1,'b':1}]}"), (2, '{"data":[{"a":"x","b":2,"a":3}]}'), (3, '{"data":[{"a":1,"b":NaN}],"more":{"x":1,"x":2}}')]
    got = {r["request_id"]: (r["status"], r["data"]) for r in parse_requests(spark.createDataFrame(bodies, "request_id long, body string"), ["a", "b"]).collect()}
    assert got == {1: ("bad_json", None), 2: ("ok", [{"a": 3.0, "b": 2.0}]), 3: ("ok", [{"a": 1.0, "b": None}])}
