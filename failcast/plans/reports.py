"""Report jobs: run a family of analyses and write each result as a table.

Each report writes its sections as Parquet under the shared work folder and
returns an index with one row per section: its name, row count and path.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from failcast.plans import error_analysis as A
from failcast.plans import evaluation as E
from failcast.plans import modeling as Mo
from failcast.plans.feature_tables import _folder_tag, stored_features
from failcast.session import work_dir
from failcast.sources.tables import TruckTables

#: Sections that run at a time.  Most are many short jobs, which leave cores free.
AT_A_TIME = 4


def _write_sections(t: TruckTables, name: str, sections: dict) -> DataFrame:
    """Run the sections side by side, begun in the given order."""
    base = work_dir(t.spark, "reports", _folder_tag(t.folder), name)

    def write(section: str) -> tuple[str, int, str]:
        path = f"{base}/{section}"
        sections[section](t).write.mode("overwrite").parquet(path)
        return section, t.spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(AT_A_TIME) as pool:
        index = list(pool.map(write, sections))
    return t.spark.createDataFrame(index, "section string, rows long, path string")


def error_analysis_report(t: TruckTables) -> DataFrame:
    """Score distributions, projection, neighbour mix, clusters, outliers, contrasts, attributions."""
    stored_features(t)  # built once, before the sections read it
    return _write_sections(t, "error_analysis", {
        "model_feature_importance": Mo.model_feature_importance,  # trains the model while other sections run
        "score_distribution_by_error_type": E.score_distribution_by_error_type,
        "confusion_matrix": E.confusion_matrix,
        "error_group_feature_means": A.error_group_feature_means,
        "pca_error_projection": A.pca_error_projection,
        "error_neighbour_mix": A.error_neighbour_mix,
        "kmeans_elbow": A.kmeans_elbow,
        "false_positive_clusters": A.false_positive_clusters,
        "cluster_profiles": A.cluster_profiles,
        "cluster_contrast": A.cluster_contrast,
        "density_clusters": A.density_clusters,
        "isolation_forest_outliers": A.isolation_forest_outliers,
        "outlier_crosstab": A.outlier_crosstab,
        "cohens_d_fp_fn": A.cohens_d_fp_fn,
        "attribution_summary": Mo.attribution_summary,
        "error_samples_per_group": E.error_samples_per_group,
        "first_error_examples": E.first_error_examples,
    })


def extended_error_analysis_report(t: TruckTables) -> DataFrame:
    """Mutual information, rank tests with adjustments, calibration, attributions, dependence, ablation."""
    stored_features(t)
    return _write_sections(t, "extended_error_analysis", {
        # these two train models while other sections run
        "feature_group_ablation": Mo.feature_group_ablation,
        "attribution_summary": Mo.attribution_summary,
        "sparse_column_filter": A.sparse_column_filter,
        "mutual_information_fp_fn": A.mutual_information_fp_fn,
        "mann_whitney_fp_fn": A.mann_whitney_fp_fn,
        "benjamini_hochberg_adjustment": A.benjamini_hochberg_adjustment,
        "reliability_table": E.reliability_table,
        "brier_score": E.brier_score,
        "uncertain_band_cohort": E.uncertain_band_cohort,
        "partial_dependence": Mo.partial_dependence,
        "two_way_partial_dependence": Mo.two_way_partial_dependence,
    })
