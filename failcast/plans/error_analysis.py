"""Error-analysis jobs on the tuned model's test errors.

The error rows are the logged scores of model 'tuned' on split 'test',
tagged FP / FN / Correct at the deployed threshold and joined to the
numeric features of the evaluation feature matrix (built under the
contract learned on train).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators import clustering as C
from failcast.operators import errors as X
from failcast.operators import neighbours as N
from failcast.operators.neighbour_cells import approximate_neighbours
from failcast.plans.evaluation import test_errors
from failcast.plans.feature_tables import stored_features
from failcast.sources.tables import TruckTables

K_NEIGHBOURS = 15


def eval_feature_matrix(t: TruckTables) -> DataFrame:
    """Feature rows of validation and test vehicles under the train contract."""
    table, _ = stored_features(t)
    return table.filter(F.col("split").isin("validation", "test"))


def train_feature_matrix(t: TruckTables) -> DataFrame:
    table, _ = stored_features(t)
    return table.filter(F.col("split") == "train")


@dataclass
class ErrorRows:
    rows: DataFrame
    features: list[str]

    @cached_property
    def long(self) -> DataFrame:
        """(vehicle, error_type, feature, value) rows, kept for the several passes over them."""
        return X.long_errors(self.rows, self.features).cache()


def error_rows(t: TruckTables) -> ErrorRows:
    table, contract = stored_features(t)
    feats = table.filter(F.col("split") == "test")
    rows = X.error_rows(test_errors(t), feats, contract.numeric).cache()
    return ErrorRows(rows, contract.numeric)


def error_group_feature_means(t: TruckTables) -> DataFrame:
    return X.group_feature_means(error_rows(t).long)


def error_archetype_table(t: TruckTables) -> DataFrame:
    e = error_rows(t)
    table = X.archetype_table(e.long)
    # every numeric feature appears even when no error row exists
    names = t.spark.createDataFrame([(f,) for f in e.features], "feature string")
    return names.join(table, "feature", "left").select("feature", "fp_mean", "fn_mean", "correct_mean")


def cohens_d_fp_fn(t: TruckTables) -> DataFrame:
    return X.cohens_d(error_rows(t).long).select("feature", "n_fp", "n_fn", "d", "rank")


def mann_whitney_fp_fn(t: TruckTables) -> DataFrame:
    return X.mann_whitney(error_rows(t).long)


def benjamini_hochberg_adjustment(t: TruckTables) -> DataFrame:
    return X.benjamini_hochberg(mann_whitney_fp_fn(t))


def median_imputation(t: TruckTables) -> DataFrame:
    return X.medians(error_rows(t).long)


def sparse_column_filter(t: TruckTables) -> DataFrame:
    return X.missing_shares(error_rows(t).long)


def imputed_rows(e: ErrorRows) -> DataFrame:
    med = X.medians(e.long)
    return X.fill_medians(e.rows, med, e.features).cache()


def standardization_stats(t: TruckTables) -> DataFrame:
    e = error_rows(t)
    imp = imputed_rows(e)
    return X.scaling_stats(X.long_errors(imp, e.features))


def standardized_rows(e: ErrorRows, only: str | None = None) -> DataFrame:
    """Rows imputed with the medians of all error rows, then standardised over the given cohort."""
    imp = imputed_rows(e)
    if only:
        imp = imp.filter(F.col("error_type") == only)
    stats = X.scaling_stats(X.long_errors(imp, e.features))
    return X.standardize(imp, stats, e.features)


def pca_error_projection(t: TruckTables) -> DataFrame:
    from failcast.operators.projection import pca_2d
    e = error_rows(t)
    std = standardized_rows(e)
    return pca_2d(std, "vehicle_id", e.features, ["error_type"]).select("vehicle_id", "error_type", "pc1", "pc2")


def _vectors(e: ErrorRows, rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return N.as_array(rows, "vehicle_id", e.features, extra)


def error_neighbour_graph(t: TruckTables, k: int = K_NEIGHBOURS) -> DataFrame:
    e = error_rows(t)
    arr = _vectors(e, imputed_rows(e))
    return N.knn_exact(arr, "vehicle_id", k, len(e.features))


def error_neighbour_graph_approx(t: TruckTables, k: int = K_NEIGHBOURS) -> DataFrame:
    e = error_rows(t)
    arr = _vectors(e, imputed_rows(e))
    return approximate_neighbours(arr, "vehicle_id", k)


def error_neighbour_mix(t: TruckTables, k: int = K_NEIGHBOURS) -> DataFrame:
    e = error_rows(t)
    graph = N.knn_exact(_vectors(e, imputed_rows(e)), "vehicle_id", k, len(e.features))
    types = e.rows.select("vehicle_id", "error_type")
    nb = graph.join(types.select(F.col("vehicle_id").alias("neighbour_id"), F.col("error_type").alias("nt")),
                    "neighbour_id", "inner")
    mix = nb.groupBy("vehicle_id").agg(
        (F.count_if(F.col("nt") == "FP") / F.count(F.lit(1))).alias("fp_share"),
        (F.count_if(F.col("nt") == "FN") / F.count(F.lit(1))).alias("fn_share"),
        (F.count_if(F.col("nt") == "Correct") / F.count(F.lit(1))).alias("correct_share"))
    return types.join(mix, "vehicle_id", "inner").select("vehicle_id", "error_type", "fp_share", "fn_share",
                                                         "correct_share")


def _fp_vectors(t: TruckTables) -> tuple[ErrorRows, DataFrame]:
    e = error_rows(t)
    fp = ErrorRows(e.rows.filter(F.col("error_type") == "FP"), e.features)
    return fp, _vectors(fp, imputed_rows(e).filter(F.col("error_type") == "FP"))


def kmeans_elbow(t: TruckTables) -> DataFrame:
    _, arr = _fp_vectors(t)
    return C.kmeans_inertia(arr, list(range(2, 7)))


def false_positive_clusters(t: TruckTables, k: int = 3) -> DataFrame:
    _, arr = _fp_vectors(t)
    return C.kmeans_clusters(arr, "vehicle_id", k)


def cluster_profiles(t: TruckTables, k: int = 3) -> DataFrame:
    """Mean of each raw feature per FP cluster; features ranked by the variance of those means."""
    from pyspark.sql import Window
    fp, arr = _fp_vectors(t)
    clusters = C.kmeans_clusters(arr, "vehicle_id", k)
    long = X.long_errors(fp.rows, fp.features).join(clusters, "vehicle_id", "inner")
    means = long.groupBy("cluster", "feature").agg(F.avg("value").alias("mean"))
    spread = means.groupBy("feature").agg(F.var_samp("mean").alias("mean_variance"))
    w = Window.orderBy(F.col("mean_variance").desc_nulls_last(), F.col("feature").asc())
    # one row per feature: the ranking window is bounded by the schema
    ranked = spread.withColumn("variance_rank", F.row_number().over(w).cast("int"))
    return means.join(ranked, "feature", "inner").select("cluster", "feature", "mean", "mean_variance",
                                                         "variance_rank")


def cluster_contrast(t: TruckTables, a: int = 0, b: int = 1, top: int = 20) -> DataFrame:
    """The features whose cluster means differ most, 20 each way (a minus b)."""
    from pyspark.sql import Window
    prof = cluster_profiles(t)
    wide = prof.groupBy("feature").agg(F.max(F.when(F.col("cluster") == a, F.col("mean"))).alias("mean_a"),
                                       F.max(F.when(F.col("cluster") == b, F.col("mean"))).alias("mean_b"))
    diff = wide.select("feature", "mean_a", "mean_b", (F.col("mean_a") - F.col("mean_b")).alias("difference")) \
        .filter(F.col("difference").isNotNull())
    up = diff.withColumn("rank", F.row_number().over(Window.orderBy(F.col("difference").desc(), "feature")))
    down = diff.withColumn("rank", F.row_number().over(Window.orderBy(F.col("difference").asc(), "feature")))
    return up.filter(F.col("rank") <= top).select(F.lit("higher_in_a").alias("direction"), "rank", "feature",
                                                  "mean_a", "mean_b", "difference").unionByName(
        down.filter(F.col("rank") <= top).select(F.lit("higher_in_b").alias("direction"), "rank", "feature",
                                                 "mean_a", "mean_b", "difference"))


def density_clusters(t: TruckTables, eps: float = 1.2, min_samples: int = 10) -> DataFrame:
    e = error_rows(t)
    std = standardized_rows(e, only="FP")
    arr = _vectors(e, std).cache()
    return C.density_clusters(arr, "vehicle_id", eps, min_samples, len(e.features))


def isolation_forest_outliers(t: TruckTables) -> DataFrame:
    e = error_rows(t)
    arr = _vectors(e, imputed_rows(e)).cache()
    flags = C.isolation_forest(arr, "vehicle_id")
    return e.rows.select("vehicle_id", "error_type").join(flags, "vehicle_id", "inner").select(
        "vehicle_id", "error_type", "score", "outlier")


def outlier_crosstab(t: TruckTables) -> DataFrame:
    iso = isolation_forest_outliers(t).cache()
    counts = iso.groupBy("error_type", "outlier").agg(F.count(F.lit(1)).cast("long").alias("vehicles"))
    grid = iso.select("error_type").distinct().select("error_type", F.explode(F.array(F.lit(-1), F.lit(1))).alias("outlier"))
    return grid.join(counts, ["error_type", "outlier"], "left").select(
        "error_type", F.col("outlier").cast("int"), F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"))


def mutual_information_fp_fn(t: TruckTables, k: int = 3) -> DataFrame:
    from failcast.operators.information import mutual_information
    e = error_rows(t)
    fp_fn = ErrorRows(e.rows.filter(F.col("error_type").isin("FP", "FN")), e.features)
    imp = imputed_rows(fp_fn)
    long = X.long_errors(imp, fp_fn.features)
    return mutual_information(long, "error_type", k)
