"""The hourly service report and the test of two models' ranking against plain versions."""

import datetime as dt
import math
import os
import statistics

import pytest

from failcast import jobs
from failcast.operators.metrics import auc_difference
from failcast.operators.requests import service_hours

SCORED = "model_name string, split string, vehicle_id long, y_true int, y_proba double"


def scored(spark, labels, base, other, split="s"):
    rows = [(m, split, i, y, p) for m, scores in (("baseline", base), ("tuned", other)) for i, (y, p) in enumerate(zip(labels, scores)) if p is not None]
    return spark.createDataFrame(rows, SCORED)


def plain_test(labels, base, other):
    """Placements by comparing every vehicle with every one of the other class."""
    def place(scores, i):
        wins = [0.5 if scores[i] == scores[j] else float((scores[i] > scores[j]) == (labels[i] == 1)) for j in range(len(labels)) if labels[j] != labels[i]]
        return statistics.fmean(wins)

    diff = {y: [place(other, i) - place(base, i) for i in range(len(labels)) if labels[i] == y] for y in (0, 1)}
    gain = statistics.fmean(diff[1])
    if min(map(len, diff.values())) < 2:
        return gain, None, None
    error = math.sqrt(sum(statistics.variance(d) / len(d) for d in diff.values()))
    return gain, error, math.erfc(abs(gain) / error / math.sqrt(2)) if error else None


def test_difference_by_hand(spark):
    # the third vehicle's rank decides; a vehicle that only one model has scored does not count
    row = auc_difference(scored(spark, [0, 0, 1, 1, 1], [.1, .4, .35, .8, .9], [.1, .4, .5, .8, None]), "baseline", "tuned", ["split"]).first()
    assert (row["positives"], row["negatives"], row["baseline_auc"], row["tuned_auc"]) == (2, 2, 0.75, 1.0)
    assert math.isclose(row["standard_error"], 0.353553, abs_tol=1e-6) and math.isclose(row["p_value"], 0.4795, abs_tol=1e-4)


def test_difference_without_a_class_or_a_spread(spark):
    one_class = auc_difference(scored(spark, [0, 0], [.1, .2], [.2, .1]), "baseline", "tuned", ["split"]).first()
    assert one_class[1:] == (0, 2, None, None, None, None, None)
    same = auc_difference(scored(spark, [0, 0, 1, 1], [.1, .4, .3, .8], [.1, .4, .3, .8]), "baseline", "tuned", ["split"]).first()
    assert same["difference"] == same["standard_error"] == 0 and same["p_value"] is None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_difference_equals_all_comparisons(spark, data_dir, dataset):
    folder = os.path.join(data_dir, dataset)
    frame = {}
    for r in jobs.error_frame(spark, folder).collect():
        frame.setdefault(r["split"], {}).setdefault(r["vehicle_id"], {"y": r["y_true"]})[r["model_name"]] = r["y_proba"]
    got = {r["split"]: r for r in jobs.model_difference_test(spark, folder).collect()}
    assert set(got) == set(frame)
    for split, vehicles in frame.items():
        both = [v for v in vehicles.values() if len(v) == 3]
        assert {v["y"] for v in both} == {0, 1}
        want = plain_test(*([v[k] for v in both] for k in ("y", "baseline", "tuned")))
        assert got[split]["positives"] + got[split]["negatives"] == len(both)
        for name, value in zip(("difference", "standard_error", "p_value"), want, strict=True):
            assert got[split][name] is value is None or math.isclose(got[split][name], value, abs_tol=1e-9), (split, name)


def test_service_hours(spark):
    at = lambda h, m, s=0.0: dt.datetime(2024, 3, 1, h, m, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    # Made-up calls: two hours, one call without a sending time, one from a clock that runs ahead, one id used twice.
    calls = [(1, at(9, 0), at(9, 0, 1.5), '{"data":[{"a":1},{"a":2}]}'), (1, at(9, 59, 58), at(9, 59, 59), "no json"), (2, None, at(9, 30), '{"data":[{"b":1}]}'),
             (3, at(9, 10, 4), at(9, 10), '{"rows":[]}'), (4, at(9, 5), at(9, 5, 9), '{"data":[{"a":"high"}]}'), (5, None, at(10, 0), "[]")]
    df = spark.createDataFrame(calls, "request_id long, sent_at timestamp, received_at timestamp, body string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Kolkata"):  # half an hour off the full hour
            spark.conf.set("spark.sql.session.timeZone", name)
            rows = service_hours(df, ["a"]).selectExpr("unix_seconds(hour) as hour", "* except (hour)").orderBy("hour").collect()
            assert [tuple(r) for r in rows] == [(int(at(9, 0).timestamp()), 5, 1, 1, 1, 1, 1, 2, 1.25, 9.0), (int(at(10, 0).timestamp()), 1, 0, 1, 0, 0, 0, 0, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_service_report_counts_every_call(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.scoring_service_report(spark, folder).collect()
    calls = jobs.parse_score_requests(spark, folder).collect()
    assert sum(r["requests"] for r in rows) == len(calls)
    assert sum(r["ok"] for r in rows) == sum(c["status"] == "ok" for c in calls)
