"""Global running totals, average ranks and exact order statistics at any size.

A window with ``orderBy`` but no ``partitionBy`` runs in a single task. Instead the
distinct values are cut into ordered range buckets (edges from ``percentile_approx``),
the window runs inside each bucket, and each bucket adds the total of the buckets
before it (a table of ``groups x buckets`` rows). Work is spread over all buckets and
only distinct values are ordered, never the raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.operators.joins import checked_dimension
from riskpanel.session import ensure_checkpoint_dir


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(8, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def cumulative_by_value(df: DataFrame, value: str, sums: Sequence[str], by: Sequence[str] = (),
                        descending: bool = False, buckets: int | None = None,
                        accuracy: int = 10_000) -> DataFrame:
    """One row per (by..., value) with the summed columns and their running totals.

    For each sum column ``s`` the result has ``s`` (total at this value) and ``cum_s``
    (total over strictly earlier values in the chosen direction, within ``by``).
    Rows whose value is NULL are left out.
    """
    by = list(by)
    key = "_key"
    sign = -1.0 if descending else 1.0
    distinct = (df.where(F.col(value).isNotNull())
                .groupBy(*by, value).agg(*[F.sum(s).alias(s) for s in sums])
                .withColumn(key, F.col(value).cast("double") * F.lit(sign)))
    # The distinct values feed the bucket edges, the bucket offsets and the running
    # window: resolve them once and read the checkpoint three times.
    ensure_checkpoint_dir(df.sparkSession)
    distinct = distinct.checkpoint(eager=True)
    n_buckets = _bucket_count(df, buckets)
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        edges = distinct.agg(F.percentile_approx(key, probs, accuracy).alias("e")).first()["e"] or []
        splits = [-math.inf] + sorted({float(e) for e in edges if e is not None and math.isfinite(e)}) + [math.inf]
    else:
        splits = [-math.inf, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=key, outputCol="_bucket").transform(distinct)
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums])
    # Without groups the offsets hold one row per bucket; with groups, check the size.
    offsets = (F.broadcast(offsets) if not by
               else checked_dimension(offsets, [*by, "_bucket"], "bucket offsets"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(offsets, [*by, "_bucket"], "inner")
    return joined.select(*by, value, *sums, *[
        (F.col(f"_o_{s}") + F.coalesce(F.sum(s).over(inside), F.lit(0))).alias(f"cum_{s}") for s in sums])


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank",
                  buckets: int | None = None) -> DataFrame:
    """(by..., value, rank): 1-based ascending rank, ties sharing their average rank."""
    counted = cumulative_by_value(df.withColumn("_n", F.lit(1)), value, ["_n"], by, buckets=buckets)
    return counted.select(*by, value, (F.col("cum__n") + (F.col("_n") + 1) / 2.0).alias(name))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    buckets: int | None = None) -> list[float | None]:
    """Quantiles with linear interpolation between order statistics (NULLs ignored)."""
    found = grouped_quantiles(df.select(F.lit("all").alias("_group"), value), "_group", value, probs, buckets)
    return found.get("all", [None for _ in probs])


def exact_median(df: DataFrame, value: str, buckets: int | None = None) -> float | None:
    """Median of non-NULL values; the mean of the two middle values for an even count."""
    return exact_quantiles(df, value, [0.5], buckets)[0]


def rank_correlation(pairs: DataFrame, x: str, y: str, by: Sequence[str] = (),
                     buckets: int | None = None) -> DataFrame:
    """Spearman correlation per ``by`` group: average ranks, then Pearson of the ranks.

    Pairs with either side NULL are dropped before ranking. The result is NULL with
    fewer than two pairs or when either side is constant.
    """
    by = list(by)
    clean = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    rx = average_ranks(clean, x, by, "_rx", buckets)
    ry = average_ranks(clean, y, by, "_ry", buckets)
    ranked = clean.join(rx, [*by, x], "inner").join(ry, [*by, y], "inner")
    rho = F.try_divide(F.covar_pop("_rx", "_ry"), F.stddev_pop("_rx") * F.stddev_pop("_ry"))
    n = F.count(F.lit(1))
    return ranked.groupBy(*by).agg(
        F.when((n >= 2) & (F.stddev_pop("_rx") > 0) & (F.stddev_pop("_ry") > 0), rho).alias("rho"),
        n.alias("n_pairs"))


def grouped_quantiles(long: DataFrame, by: str, value: str, probs: Sequence[float],
                      buckets: int | None = None, weight: str | None = None) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of ``value`` for every ``by`` group at once.

    ``long`` has one row per (group, value); all groups share the bucketed running
    totals, so the cost does not grow with the number of groups. Only the few values
    covering the wanted ranks reach the driver. ``weight`` says how many rows a row stands for.
    """
    # The counted values feed three small jobs (counts, bucket edges, ranks): keep them once.
    rows = (F.col(weight) if weight else F.lit(1)).cast("long").alias("_n")
    clean = long.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias(value), rows)
    clean = clean.groupBy(by, value).agg(F.sum("_n").alias("_n"))
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r[by]: int(r["n"]) for r in clean.groupBy(by).agg(F.sum("_n").alias("n")).collect()}
    wanted = []
    for g, n in counts.items():
        for q in probs:
            h = (n - 1) * float(q)
            wanted += [(g, math.floor(h)), (g, math.ceil(h))]
    if not wanted:
        return {}
    spark = long.sparkSession
    ranks = spark.createDataFrame(sorted(set(wanted)), f"{by} string, r long")
    counted = cumulative_by_value(clean, value, ["_n"], [by], buckets=buckets)
    hits = (counted.join(F.broadcast(ranks), by)
            .where((F.col("cum__n") <= F.col("r")) & (F.col("r") < F.col("cum__n") + F.col("_n")))
            .select(by, "r", value).collect())
    clean.unpersist()
    at = {(row[by], int(row["r"])): float(row[value]) for row in hits}
    out: dict[str, list[float | None]] = {}
    for g, n in counts.items():
        vals = []
        for q in probs:
            h = (n - 1) * float(q)
            lo, hi = math.floor(h), math.ceil(h)
            vals.append(at[(g, lo)] + (h - lo) * (at[(g, hi)] - at[(g, lo)]))
        out[g] = vals
    return out
