"""Segmentation jobs: municipal families ordered from worst to best literacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import segment as S
from riskpanel.operators.decide import write_csv_report
from riskpanel.plans.explore import PROFILE_ATTRIBUTES, municipal_profile_2024
from riskpanel.session import run_folder
from riskpanel.sources.tables import read_table

POINT_COLUMNS = PROFILE_ATTRIBUTES + ["taxa_2024"]
K_RANGE = (3, 4, 5, 6)


def _profiles(spark, data_dir):
    return municipal_profile_2024(spark, data_dir).persist()


def _points(profiles):
    return S.standardized_points(profiles, POINT_COLUMNS).persist()


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster of each municipality's standardised 2024 profile (best of 10 starts)."""
    points = _points(_profiles(spark, data_dir))
    return S.assign(S.best_kmeans(points, k), points).select("id_municipio", "cluster")


def _silhouettes(points):
    scores = {}
    assigned_by_k = {}
    for k in K_RANGE:
        assigned = S.assign(S.best_kmeans(points, k), points).persist()
        assigned_by_k[k] = assigned
        scores[k] = S.silhouette(assigned)
    valid = [k for k in K_RANGE if scores[k] is not None]
    chosen = max(valid, key=lambda k: (scores[k], -k)) if valid else K_RANGE[0]
    return scores, chosen, assigned_by_k


def silhouette_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sampled silhouette for k = 3..6 and the chosen k (highest; smallest on a tie)."""
    scores, chosen, _ = _silhouettes(_points(_profiles(spark, data_dir)))
    return spark.createDataFrame([(k, scores[k], k == chosen) for k in K_RANGE],
                                 "k int, silhouette double, chosen boolean")


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the families depend on the start: cost of each of the 10 starts, and how well
    its partition agrees with the one that was kept."""
    points = _points(_profiles(spark, data_dir))
    _, k, _ = _silhouettes(points)
    runs = S.kmeans_runs(points, k)
    kept = S.best_run(runs)[1]
    costs = spark.createDataFrame([(start, k, float(cost), start == kept) for cost, start, _ in runs],
                                  "start int, k int, wcss double, kept boolean")
    return (costs.join(S.start_agreement(points, runs), "start")
            .select((F.col("start") + 1).alias("start"), "k", "wcss", "agreement", "kept").orderBy("start"))


def _segments(spark, data_dir):
    profiles = _profiles(spark, data_dir)
    points = _points(profiles)
    _, chosen, assigned_by_k = _silhouettes(points)
    ordered = S.order_clusters(assigned_by_k[chosen], profiles, "taxa_2024").persist()
    return profiles, ordered


def segment_municipalities(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Named municipalities with their ordered family; written as CSV."""
    profiles, ordered = _segments(spark, data_dir)
    names = read_table(spark, data_dir, "municipalities").select("id_municipio", "nome", "sigla_uf")
    out = ordered.join(names, "id_municipio", "inner").select("id_municipio", "nome", "sigla_uf", "cluster_ord")
    write_csv_report(out, out_path or run_folder(spark, "segments-csv"), "cluster_ord", "id_municipio")
    return out


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: number of municipalities and raw profile means."""
    profiles, ordered = _segments(spark, data_dir)
    return S.cluster_profiles(ordered, profiles, POINT_COLUMNS, "taxa_2024")


def cluster_region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each family's municipalities in each region."""
    profiles, ordered = _segments(spark, data_dir)
    return S.region_mix(ordered, profiles)
