"""Scoring requests: JSON bodies in, per-row failure probabilities out.

A body is ``{"data": [{feature: value, ...}, ...]}``.  It is read into variants,
which keep each value's JSON type, so the text "12" is told from the number 12 and
the literal ``NaN`` survives.  Keys outside the feature contract and key order do
not matter.  Every check works within the request's own row: nothing is
shuffled, and one bad request never affects another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failcast.operators.ranking import exact_quantiles

ERRORS = {
    "bad_json": "request body is not a JSON object",
    "no_data": "request has no 'data' array",
    "missing_feature": "a contract feature is absent from every row: ",
    "bad_value": "a contract feature holds a value that is not a number, boolean, null or NaN",
}


def _cell(v: Column) -> Column:
    """(value, bad) of a variant: true and false are 1 and 0, null and NaN a NULL value; text, lists, objects and infinity are bad."""
    number = F.try_variant_get(v, "$", "double")
    bad = F.schema_of_variant(v).rlike("^(STRING|ARRAY|OBJECT)") | F.coalesce(F.abs(number) == float("inf"), F.lit(False))
    return F.struct(F.when(~bad & ~F.isnan(number), number).alias("value"), bad.alias("bad"))


def parse_requests(requests: DataFrame, features: list[str]) -> DataFrame:
    """Per request: status, parsed rows, missing cells, a contract feature that is absent and the data as maps of doubles.

    Of a repeated key the last value counts, as in most JSON readers; Spark has only a session setting for that.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # a JSON reader stops at the end of the first value: inside a list that must end with the body's own hash, trailing text shows
    end = F.xxhash64("body")
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit(","), end.cast("string"), F.lit("]")), "array<variant>", {"allowSingleQuotes": "false"})
    whole = (F.size("listed") == 2) & (F.try_variant_get(F.get("listed", F.lit(1)), "$", "bigint") == end)
    body = F.get("listed", F.lit(0))
    read = requests.select("request_id", "body", listed.alias("listed")).select(
        "request_id", F.coalesce(whole & F.schema_of_variant(body).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.try_variant_get(body, "$.data", "array<map<string,variant>>").alias("items"))
    cells = F.transform("items", lambda m: F.transform_values(
        F.map_filter(F.coalesce(m, F.create_map().cast("map<string,variant>")), lambda k, _: k.isin(features)), lambda _, v: _cell(v)))
    read = read.select("request_id", "is_object", cells.alias("cells"))
    flat = F.flatten(F.transform("cells", F.map_values))
    absent = F.array_except(F.array(*[F.lit(f) for f in features]), F.flatten(F.transform("cells", F.map_keys)))
    read = read.select("request_id", "is_object", "cells", flat.alias("flat"), absent.alias("absent"))
    status = (F.when(~F.col("is_object"), "bad_json").when(F.col("cells").isNull(), "no_data")
              .when(F.size("absent") > 0, "missing_feature").when(F.exists("flat", lambda c: c["bad"]), "bad_value").otherwise("ok"))
    rows, filled = F.size("cells"), F.size(F.filter("flat", lambda c: c["value"].isNotNull()))
    ok = F.col("status") == "ok"
    return read.withColumn("status", status).select(
        "request_id", "status", F.when(ok, rows).cast("int").alias("rows"),
        F.when(ok, rows.cast("long") * len(features) - filled).alias("missing_cells"),
        F.when(F.col("status") == "missing_feature", F.get("absent", F.lit(0))).alias("first_absent"),
        F.when(ok, F.transform("cells", lambda m: F.transform_values(m, lambda _, c: c["value"]))).alias("data"))


def service_hours(requests: DataFrame, features: list[str]) -> DataFrame:
    """One row per UTC hour with calls: their number by status, feature rows of the ok ones, and the delay from sending to receipt.

    Delays are in seconds, negative if the sender's clock runs ahead; calls without a sending time have none.
    """
    received = F.unix_micros("received_at")
    hour = F.timestamp_micros(received - F.pmod(received, F.lit(3_600_000_000)))
    call = F.struct(hour.alias("hour"), ((received - F.unix_micros("sent_at")) / 1e6).alias("delay"))
    # parsing hands the id through, so the call's times take its place instead of being joined again
    calls = parse_requests(requests.select(call.alias("request_id"), "body"), features).select("request_id.*", "status", "rows")
    known = ["ok", *ERRORS]
    hours = calls.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col("status") == s).alias(s) for s in known],
        F.coalesce(F.sum("rows"), F.lit(0)).alias("feature_rows"), F.max("delay").alias("max_delay"))
    median = exact_quantiles(requests.select(call.alias("call")).select("call.*"), ["hour"], "delay", [0.5], ["median_delay"])
    return hours.join(median, "hour", "left").select("hour", "requests", *known, "feature_rows", "median_delay", "max_delay")


def error_message(status: Column, first_absent: Column) -> Column:
    msg = F.lit(None).cast("string")
    for k, text in ERRORS.items():
        extra = first_absent if k == "missing_feature" else F.lit("")
        msg = F.when(status == k, F.concat(F.lit(text), F.coalesce(extra, F.lit("")))).otherwise(msg)
    return msg


def score_requests(requests: DataFrame, bundle, features: list[str]) -> DataFrame:
    """One row per feature row of an ok request, one error row per failed request."""
    # a body is much work to read, and one task may read a whole file of them
    dealt = requests.repartition(requests.sparkSession.sparkContext.defaultParallelism)
    failed = F.when(F.col("status") != "ok", error_message(F.col("status"), F.col("first_absent")))
    rows = parse_requests(dealt, features).select("request_id", failed.alias("error"), F.posexplode_outer("data").alias("position", "m"))
    # looking up each feature in the map would compare every name with every other; in sorted entries its place is known
    given, names = F.map_entries("m"), F.array(*[F.lit(f) for f in features])
    absent = F.transform(F.array_except(names, F.map_keys("m")), lambda f: F.struct(f.alias("key"), F.lit(None).cast("double").alias("value")))
    rows = rows.filter(F.col("position").isNotNull() | F.col("error").isNotNull()).select(
        "request_id", F.col("position").cast("int").alias("position"), "error", F.sort_array(F.concat(given, absent)).alias("cells"))
    place = {f: i for i, f in enumerate(sorted(set(features), key=str.encode))}
    rows = rows.select("request_id", "position", "error", *[F.get("cells", F.lit(place[f]))["value"].alias(f) for f in features])
    scored, thr = bundle.score(rows, ["request_id", "position", "error"]), F.lit(float(bundle.threshold))
    good = lambda value: F.when(F.col("error").isNull(), value)
    return scored.select("request_id", "position", good(F.col("failure_probability")).alias("failure_probability"),
                         good(F.col("failure_probability") >= thr).alias("failure_imminent"), good(thr).alias("threshold_used"), "error")


def responses(results: DataFrame) -> DataFrame:
    """One JSON response per request: results in request order, or the error."""
    per = results.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("error").isNull(), F.struct(
            "position", "failure_probability", "failure_imminent", "threshold_used")))).alias("r"),
        F.max("error").alias("error"))
    body = F.when(F.col("error").isNotNull(), F.to_json(F.struct(F.col("error").alias("error")))).otherwise(
        F.to_json(F.struct(F.transform("r", lambda x: x.dropFields("position")).alias("results"))))
    return per.select("request_id", body.alias("response"))


def request_payloads(rows: DataFrame, features: list[str], key: str = "vehicle_id") -> DataFrame:
    """A scoring body {"data": [row]} per feature row, missing values as JSON null."""
    struct = F.struct(*[F.col(f"`{f}`").alias(f) for f in features])
    body = F.to_json(F.struct(F.array(struct).alias("data")), {"ignoreNullFields": "false"})
    return rows.select(key, body.alias("body"))
