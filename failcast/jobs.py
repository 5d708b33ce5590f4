"""Every job of the library as a function of (spark, folder of the truck tables).

Each function reads the tables it needs from ``folder`` (Parquet files named
after the tables) and returns the job's result as a DataFrame.  Jobs that
persist state (feature tables, model bundles, responses) write under the
session's shared work folder, see ``failcast.session.work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failcast.plans import error_analysis as A
from failcast.plans import evaluation as E
from failcast.plans import feature_tables as FT
from failcast.plans import modeling as Mo
from failcast.plans import profiling as P
from failcast.plans import scoring as S
from failcast.sources.tables import load


def _t(spark: SparkSession, folder: str):
    return load(spark, folder)


# features
def build_split_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = FT.stored_features(_t(spark, folder))
    return table


def feature_drift_report(spark, folder): return FT.feature_drift_report(_t(spark, folder))
def train_feature_matrix(spark, folder): return A.train_feature_matrix(_t(spark, folder))
def eval_feature_matrix(spark, folder): return A.eval_feature_matrix(_t(spark, folder))
def counter_trend_features(spark, folder): return P.counter_trend_features(_t(spark, folder))
def bin_statistics(spark, folder): return P.bin_statistics(_t(spark, folder))
def histogram_mass_centroid(spark, folder): return P.histogram_mass_centroid(_t(spark, folder))
def histogram_derived_statistics(spark, folder): return P.histogram_derived_statistics(_t(spark, folder))
def histogram_entropy(spark, folder): return P.histogram_entropy(_t(spark, folder))
def counter_rate(spark, folder): return P.counter_rate(_t(spark, folder))
def counter_change_points(spark, folder): return P.counter_change_points(_t(spark, folder))
def study_length(spark, folder): return P.study_length(_t(spark, folder))
def resolve_targets(spark, folder): return P.resolve_targets_table(_t(spark, folder))
def spec_one_hot_encoding(spark, folder):
    from failcast.session import work_dir
    from failcast.plans.feature_tables import _folder_tag
    return P.spec_one_hot_encoding(_t(spark, folder), work_dir(spark, "vocabulary", _folder_tag(folder)))
def sensor_quantiles(spark, folder): return P.sensor_quantiles(_t(spark, folder))
def sensor_quantiles_approx(spark, folder): return P.sensor_quantiles_approx(_t(spark, folder))


# profiling
def nonfinite_cleaning_counts(spark, folder): return P.nonfinite_cleaning_counts(_t(spark, folder))
def numeric_summary(spark, folder): return P.numeric_summary(_t(spark, folder))
def numeric_summary_approx(spark, folder): return P.numeric_summary_approx(_t(spark, folder))
def missingness_ranking(spark, folder): return P.missingness_ranking(_t(spark, folder))
def table_overview(spark, folder): return P.table_overview(_t(spark, folder))
def key_audit(spark, folder): return P.key_audit(_t(spark, folder))
def sequence_length_summary(spark, folder): return P.sequence_length_summary(_t(spark, folder))
def sensor_health_report(spark, folder): return P.sensor_health_report(_t(spark, folder))
def time_coverage(spark, folder): return P.time_coverage(_t(spark, folder))
def categorical_summary(spark, folder): return P.categorical_summary(_t(spark, folder))
def equal_width_histogram(spark, folder): return P.equal_width_histogram(_t(spark, folder))
def eda_profile_report(spark, folder):
    from failcast.session import work_dir
    from failcast.plans.feature_tables import _folder_tag
    return P.eda_profile_report(_t(spark, folder), work_dir(spark, "profile", _folder_tag(folder)))


# evaluation of logged scores
def roc_auc(spark, folder): return E.roc_auc(_t(spark, folder))
def average_precision(spark, folder): return E.average_precision(_t(spark, folder))
def roc_curve(spark, folder): return E.roc_curve(_t(spark, folder))
def pr_curve(spark, folder): return E.pr_curve(_t(spark, folder))
def confusion_matrix(spark, folder): return E.confusion_matrix(_t(spark, folder))
def classification_report(spark, folder): return E.classification_report(_t(spark, folder))
def split_evaluation(spark, folder): return E.split_evaluation(_t(spark, folder))
def error_rates(spark, folder): return E.error_rates(_t(spark, folder))
def threshold_sweep(spark, folder): return E.threshold_sweep(_t(spark, folder))
def cost_optimal_threshold(spark, folder): return E.cost_optimal_threshold(_t(spark, folder))
def cost_threshold_selection(spark, folder):
    from failcast.session import work_dir
    from failcast.plans.feature_tables import _folder_tag
    return E.cost_threshold_selection(_t(spark, folder), work_dir(spark, "thresholds", _folder_tag(folder)))
def model_comparison(spark, folder): return E.model_comparison(_t(spark, folder))
def model_difference_test(spark, folder): return E.model_difference_test(_t(spark, folder))
def reliability_table(spark, folder): return E.reliability_table(_t(spark, folder))
def brier_score(spark, folder): return E.brier_score(_t(spark, folder))
def error_frame(spark, folder): return E.error_frame(_t(spark, folder))
def uncertain_band_cohort(spark, folder): return E.uncertain_band_cohort(_t(spark, folder))
def score_distribution_by_error_type(spark, folder): return E.score_distribution_by_error_type(_t(spark, folder))
def score_density_by_error_type(spark, folder): return E.score_density_by_error_type(_t(spark, folder))
def calibrate_failure_scores(spark, folder):
    from failcast.session import work_dir
    from failcast.plans.feature_tables import _folder_tag
    return E.calibrate_failure_scores(_t(spark, folder), work_dir(spark, "calibration", _folder_tag(folder)))
def repair_free_share_by_configuration(spark, folder): return E.repair_free_share_by_configuration(_t(spark, folder))
def top_risk_vehicles(spark, folder): return E.top_risk_vehicles(_t(spark, folder))
def error_samples_per_group(spark, folder): return E.error_samples_per_group(_t(spark, folder))
def background_sample(spark, folder): return E.background_sample(_t(spark, folder))
def first_error_examples(spark, folder): return E.first_error_examples(_t(spark, folder))
def error_vehicle_timeseries(spark, folder): return E.error_vehicle_timeseries(_t(spark, folder))
def class_imbalance_weight(spark, folder): return E.class_imbalance_weight(_t(spark, folder))
def class_distribution(spark, folder): return E.class_distribution(_t(spark, folder))
def stratified_folds(spark, folder): return E.stratified_folds(_t(spark, folder))
def stratified_holdout_split(spark, folder): return E.stratified_holdout_split(_t(spark, folder))


# error analysis
def error_group_feature_means(spark, folder): return A.error_group_feature_means(_t(spark, folder))
def error_archetype_table(spark, folder): return A.error_archetype_table(_t(spark, folder))
def cohens_d_fp_fn(spark, folder): return A.cohens_d_fp_fn(_t(spark, folder))
def mann_whitney_fp_fn(spark, folder): return A.mann_whitney_fp_fn(_t(spark, folder))
def benjamini_hochberg_adjustment(spark, folder): return A.benjamini_hochberg_adjustment(_t(spark, folder))
def mutual_information_fp_fn(spark, folder): return A.mutual_information_fp_fn(_t(spark, folder))
def median_imputation(spark, folder): return A.median_imputation(_t(spark, folder))
def sparse_column_filter(spark, folder): return A.sparse_column_filter(_t(spark, folder))
def standardization_stats(spark, folder): return A.standardization_stats(_t(spark, folder))
def pca_error_projection(spark, folder): return A.pca_error_projection(_t(spark, folder))
def error_neighbour_graph(spark, folder): return A.error_neighbour_graph(_t(spark, folder))
def error_neighbour_graph_approx(spark, folder): return A.error_neighbour_graph_approx(_t(spark, folder))
def error_neighbour_mix(spark, folder): return A.error_neighbour_mix(_t(spark, folder))
def kmeans_elbow(spark, folder): return A.kmeans_elbow(_t(spark, folder))
def false_positive_clusters(spark, folder): return A.false_positive_clusters(_t(spark, folder))
def cluster_profiles(spark, folder): return A.cluster_profiles(_t(spark, folder))
def cluster_contrast(spark, folder): return A.cluster_contrast(_t(spark, folder))
def density_clusters(spark, folder): return A.density_clusters(_t(spark, folder))
def isolation_forest_outliers(spark, folder): return A.isolation_forest_outliers(_t(spark, folder))
def outlier_crosstab(spark, folder): return A.outlier_crosstab(_t(spark, folder))


# models
def train_baseline_classifier(spark, folder): return Mo.train_baseline_classifier(_t(spark, folder))
def boosting_round_curve(spark, folder): return Mo.boosting_round_curve(_t(spark, folder))
def tune_classifier_random_search(spark, folder): return Mo.tune_classifier_random_search(_t(spark, folder))
def feature_group_ablation(spark, folder): return Mo.feature_group_ablation(_t(spark, folder))
def model_feature_importance(spark, folder): return Mo.model_feature_importance(_t(spark, folder))
def model_bundle_roundtrip(spark, folder): return Mo.model_bundle_roundtrip(_t(spark, folder))
def score_fleet_batch(spark, folder): return Mo.score_fleet_batch(_t(spark, folder))
def score_vehicle_history(spark, folder): return Mo.score_vehicle_history(_t(spark, folder))
def partial_dependence(spark, folder): return Mo.partial_dependence(_t(spark, folder))
def two_way_partial_dependence(spark, folder): return Mo.two_way_partial_dependence(_t(spark, folder))
def shapley_attribution(spark, folder): return Mo.shapley_attribution(_t(spark, folder))
def attribution_summary(spark, folder): return Mo.attribution_summary(_t(spark, folder))


# scoring service
def parse_score_requests(spark, folder): return S.parse_score_requests(_t(spark, folder))
def scoring_service_report(spark, folder): return S.scoring_service_report(_t(spark, folder))
def score_requests_batch(spark, folder): return S.score_requests_batch(_t(spark, folder))
def build_request_payloads(spark, folder): return S.build_request_payloads(_t(spark, folder))


# reports
def error_analysis_report(spark, folder):
    from failcast.plans.reports import error_analysis_report as run
    return run(_t(spark, folder))


def extended_error_analysis_report(spark, folder):
    from failcast.plans.reports import extended_error_analysis_report as run
    return run(_t(spark, folder))
