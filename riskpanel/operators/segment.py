"""Segmentation of group profiles: k-means with seeded restarts, silhouette, ordering.

The input is one row per group (bounded by the number of groups). Clustering is MLlib
k-means run to a fixed point. The silhouette is averaged over a seeded sample of bounded
size: the sample is broadcast once, each task adds up the distances of its points to it
with NumPy, and no pair of points is ever emitted as a row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.operators.features import MedianImputer, PopulationScaler
from riskpanel.session import ship_package


def standardized_points(profiles: DataFrame, columns: Sequence[str], key: str = "id_municipio") -> DataFrame:
    """(key, features): median-imputed, centred and population-scaled profile vectors."""
    imputer = MedianImputer(inputCols=list(columns)).fit(profiles)
    filled = imputer.transform(profiles)
    scaled = PopulationScaler(inputCols=list(columns)).fit(filled).transform(filled)
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(scaled).select(key, "features")


def kmeans_runs(points: DataFrame, k: int, seed: int = 42, starts: int = 10, parallelism: int = 4,
                rows_per_partition: int = 100_000, key: str = "id_municipio") -> list[tuple]:
    """(within-cluster sum of squares, start, model) of ``starts`` seeded runs (seeds seed..seed+starts-1).

    Each run iterates until no centre moves (tolerance 0), so the partition is a k-means
    fixed point. The runs are independent MLlib jobs submitted from a small thread pool.
    """
    from concurrent.futures import ThreadPoolExecutor

    n = points.count()
    # Starts are drawn per partition in row order, so both must depend on the rows alone.
    points = points.repartition(max(1, math.ceil(n / rows_per_partition)), key).sortWithinPartitions(key).persist()

    def run(i):
        model = KMeans(k=k, seed=seed + i, maxIter=1000, tol=0.0, initMode="k-means||").fit(points)
        return model.summary.trainingCost, i, model

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(run, range(starts)))


def best_run(runs: list[tuple]) -> tuple:
    """The run of lowest cost; the earliest start wins a tie."""
    return min(runs, key=lambda r: (r[0], r[1]))


def best_kmeans(points: DataFrame, k: int, **settings):
    """The model of the best of several seeded runs."""
    return best_run(kmeans_runs(points, k, **settings))[2]


def start_agreement(points: DataFrame, runs: list[tuple]) -> DataFrame:
    """(start, agreement): adjusted Rand index between each run's partition and the best run's.

    Pairs of points are counted from the sizes of the clusters and of their overlaps, so no
    pair is ever formed. Two partitions that leave nothing to compare agree fully.
    """
    kept = best_run(runs)[1]
    for _, start, model in runs:
        points = model.copy({model.predictionCol: f"_{start}"}).transform(points)
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("start"), F.col(f"_{s}").alias("own")) for _, s, _ in runs]))
    overlaps = (points.select(F.col(f"_{kept}").alias("kept"), each.alias("e"))
                .groupBy("e.start", "kept", "e.own").agg(F.count(F.lit(1)).alias("n")))

    def pairs(by: list[str], name: str) -> DataFrame:
        sizes = overlaps.groupBy("start", *by).agg(F.sum("n").cast("double").alias("n"))
        return sizes.groupBy("start").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias(name))

    counted = pairs(["kept", "own"], "both")
    for by, name in ((["kept"], "a"), (["own"], "b"), ([], "all")):
        counted = counted.join(pairs(by, name), "start")
    chance = F.try_divide(F.col("a") * F.col("b"), F.col("all"))
    index = F.try_divide(F.col("both") - chance, (F.col("a") + F.col("b")) / 2 - chance)
    return counted.select("start", F.coalesce(index, F.lit(1.0)).alias("agreement"))


def assign(model, points: DataFrame, key: str = "id_municipio") -> DataFrame:
    return model.transform(points).select(key, F.col("prediction").cast("int").alias("cluster"), "features")


def silhouette(assigned: DataFrame, sample_size: int = 3000, seed: int = 42,
               key: str = "id_municipio") -> float | None:
    """Mean Euclidean silhouette of a seeded sample of points (all points if fewer).

    a = mean distance to all other points of the own cluster, b = lowest mean distance to
    all points of another cluster; a point alone in its cluster scores 0.
    """
    from pyspark.ml.functions import vector_to_array
    points = assigned.select(key, "cluster", vector_to_array("features").alias("x"))
    sizes = {r["cluster"]: r["count"] for r in points.groupBy("cluster").count().collect()}
    if len(sizes) < 2:
        return None
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    sample = points.withColumn("_o", order).orderBy("_o", key).limit(sample_size).toPandas()
    spark = assigned.sparkSession
    ship_package(spark)
    clusters = np.array(sorted(sizes))
    ref = spark.sparkContext.broadcast(np.stack(sample["x"].to_numpy()))

    def distance_sums(batches):
        sampled = ref.value
        sums = np.zeros((len(sampled), len(clusters)))
        for pdf in batches:
            own = np.searchsorted(clusters, pdf["cluster"].to_numpy())
            for start in range(0, len(pdf), 64):
                x = np.stack(pdf["x"].iloc[start:start + 64].to_numpy())
                distance = np.sqrt(((sampled[:, None, :] - x[None, :, :]) ** 2).sum(-1))
                sums += distance @ np.eye(len(clusters))[own[start:start + 64]]
        yield pd.DataFrame({"i": np.arange(len(sampled)), "sums": list(sums)})

    parts = points.select("cluster", "x").mapInPandas(distance_sums, "i int, sums array<double>")
    total = parts.groupBy("i").agg(*[F.sum(F.col("sums")[c]).alias(str(c)) for c in range(len(clusters))]).toPandas()
    ref.unpersist()
    sums = total.sort_values("i").drop(columns="i").to_numpy()
    n = np.array([sizes[c] for c in clusters])
    rows, own = np.arange(len(sums)), np.searchsorted(clusters, sample["cluster"].to_numpy())
    a = sums[rows, own] / np.maximum(n[own] - 1, 1)
    means = sums / n
    means[rows, own] = np.inf
    b = means.min(axis=1)
    largest = np.maximum(a, b)
    scores = np.where((n[own] > 1) & (largest > 0), (b - a) / np.where(largest > 0, largest, 1), 0.0)
    return float(scores.mean())


def order_clusters(assigned: DataFrame, profiles: DataFrame, outcome: str, key: str = "id_municipio") -> DataFrame:
    """Renumber clusters from 0 by ascending mean outcome (NULLs ignored; ties by cluster id)."""
    means = (assigned.join(profiles.select(key, outcome), key)
             .groupBy("cluster").agg(F.avg(outcome).alias("_m")))
    # one row per cluster: a global window over k rows
    ordered = means.withColumn("cluster_ord", (F.row_number().over(
        Window.orderBy(F.col("_m").asc_nulls_last(), "cluster")) - 1).cast("int"))
    return assigned.join(F.broadcast(ordered.select("cluster", "cluster_ord")), "cluster")


def cluster_profiles(ordered: DataFrame, profiles: DataFrame, columns: Sequence[str], outcome: str,
                     key: str = "id_municipio") -> DataFrame:
    """Per ordered cluster: size and plain means of the raw (unimputed) columns."""
    joined = ordered.select(key, "cluster_ord").join(profiles, key)
    return (joined.groupBy("cluster_ord").agg(F.count(F.lit(1)).alias("n_municipios"),
                                              *[F.avg(c).alias(c) for c in columns])
            .orderBy(F.col(outcome).asc_nulls_last(), "cluster_ord"))


def region_mix(ordered: DataFrame, profiles: DataFrame, region: str = "regiao", key: str = "id_municipio") -> DataFrame:
    """Share of each cluster's groups in each region; every (cluster, region) cell, empty as 0."""
    joined = ordered.select(key, "cluster_ord").join(profiles.select(key, region), key).where(F.col(region).isNotNull())
    counts = joined.groupBy("cluster_ord", region).agg(F.count(F.lit(1)).alias("n"))
    totals = joined.groupBy("cluster_ord").agg(F.count(F.lit(1)).alias("total"))
    grid = _grid(joined, region)
    return (grid.join(counts, ["cluster_ord", region], "left").join(totals, "cluster_ord")
            .select("cluster_ord", region, (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")))


def _grid(joined: DataFrame, region: str) -> DataFrame:
    """All (cluster, region) cells: at most k x (number of regions) rows."""
    clusters = [r[0] for r in joined.select("cluster_ord").distinct().collect()]
    regions = [r[0] for r in joined.select(region).distinct().collect()]
    return joined.sparkSession.createDataFrame([(c, g) for c in clusters for g in regions],
                                               f"cluster_ord int, {region} string")
