"""Scoring-service jobs: validate, score and answer request tables; build payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators.requests import parse_requests, request_payloads, responses, score_requests, service_hours
from failcast.plans.feature_tables import _folder_tag, stored_features
from failcast.plans.modeling import tuned_bundle
from failcast.session import work_dir
from failcast.sources.tables import TruckTables


def parse_score_requests(t: TruckTables) -> DataFrame:
    _, contract = stored_features(t)
    return parse_requests(t.score_requests, contract.features).select("request_id", "status", "rows", "missing_cells")


def scoring_service_report(t: TruckTables) -> DataFrame:
    """Calls, failures by reason, feature rows and delivery delay of the scoring service, per UTC hour of receipt."""
    _, contract = stored_features(t)
    return service_hours(t.score_requests, contract.features)


def score_requests_batch(t: TruckTables, out_path: str | None = None) -> DataFrame:
    """Score the request table with the saved tuned bundle; write one JSON response per request."""
    _, contract = stored_features(t)
    bundle = tuned_bundle(t)
    results = score_requests(t.score_requests, bundle, contract.features).cache()
    target = out_path or work_dir(t.spark, "responses", _folder_tag(t.folder))
    responses(results).write.mode("overwrite").json(f"{target}/responses")
    return results


def build_request_payloads(t: TruckTables) -> DataFrame:
    table, contract = stored_features(t)
    return request_payloads(table.filter(F.col("split") == "test"), contract.features)
