"""Exploratory profile of a panel: column health, rates by segment, rollups, bins.

Unit-level work is a single aggregation each (with map-side partial aggregation);
anything that orders values (ranks, quantile edges) runs on group-level tables
through ``ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.functions.codes import state_of, weighted_mean
from riskpanel.operators.evaluate import bin_by_edges
from riskpanel.operators.ordered import exact_quantiles, rank_correlation


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, percent NULL (NaN counts as NULL), distinct non-NULL values.

    Values are unpivoted to (column, value-as-text) and deduplicated per column with a
    partially aggregated ``groupBy``, so every column is profiled in one pass.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str):
        col = F.col(f"`{c}`")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    def as_text(c: str):
        col = F.col(f"`{c}`")
        if isinstance(types[c], T.BinaryType):
            return F.hex(col)
        return F.when(~missing(c), col.cast("string"))

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))
                                for c in df.columns])).alias("cv")
    long = df.select(pairs).select("cv.column_name", "cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("n_distinct"))
    type_rows = df.sparkSession.createDataFrame(
        [(i, c, types[c].simpleString()) for i, c in enumerate(df.columns)],
        "position int, column_name string, data_type string")
    joined = F.broadcast(type_rows).join(per_column, "column_name", "left")
    return joined.select(
        "position", "column_name", "data_type",
        F.bround(F.when(F.col("rows") > 0, 100.0 * F.col("nulls") / F.col("rows")), 2).alias("pct_null"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")
    ).orderBy("position").drop("position")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each value (NULL included), most frequent first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct value: a global window over this small table is cheap
    total = F.sum("n").over(Window.partitionBy())
    return (counts.select(column, "n", (F.col("n") / total).alias("share"))
            .orderBy(F.col("n").desc(), F.col(column).asc_nulls_last()))


def weighted_rate_by(units: DataFrame, keys: Sequence[str], label: str = "alfabetizado",
                     weight: str = "peso_aluno") -> DataFrame:
    """Rows, weight sum and weighted label rate per group, over rows with weight and label."""
    rows = units.where(F.col(weight).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight_sum"),
        weighted_mean(F.col(label).cast("double"), weight).alias("rate"))


def weighted_rate_by_state(present: DataFrame) -> DataFrame:
    """Weighted rate per (year, state); the state decoded from the state code."""
    with_state = present.withColumn("sigla_uf", state_of("codigo_uf")).where(F.col("sigla_uf").isNotNull())
    return weighted_rate_by(with_state, ["ano", "sigla_uf"])


def hashed_bernoulli(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash
    of its key, so the sample does not depend on partitioning or recomputation."""
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.where(draw < F.lit(int(round(fraction * buckets))))


def distinct_per_period(present: DataFrame, period: str = "ano") -> DataFrame:
    """Distinct schools and municipalities and units per period, plus an all-periods row."""
    return present.rollup(period).agg(
        F.count_distinct("id_escola").alias("n_schools"),
        F.count_distinct("id_municipio").alias("n_municipalities"),
        F.count(F.lit(1)).alias("n_pupils"))


def group_rollup(panel: DataFrame, features: Sequence[str], keys: Sequence[str] = ("ano", "id_municipio"),
                 label: str = "alfabetizado", weight: str = "peso_aluno") -> DataFrame:
    """Move to (period, group) grain: units, weighted rate and the group-constant features
    (smallest non-NULL value, so the result is deterministic)."""
    return panel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_alunos"),
        weighted_mean(F.col(label).cast("double"), weight).alias("taxa"),
        *[F.min(c).alias(c) for c in features])


def rank_screen(groups: DataFrame, features: Sequence[str], target: str = "taxa") -> DataFrame:
    """Spearman correlation of each feature with the target, strongest first.

    Features are unpivoted to long form so every feature is ranked in the same jobs.
    """
    long = groups.select(target, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("fx"))
    long = long.select("fx.feature", "fx.x", F.col(target).cast("double").alias("y"))
    rho = rank_correlation(long, "x", "y", ["feature"])
    names = groups.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(rho, "feature", "left")
            .select("feature", "rho", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))
            .orderBy(F.col("rho").desc_nulls_last(), "feature"))


class RepeatedEdgesError(ValueError):
    """Quantile edges repeat, so some quantile bins would be empty."""


def quantile_bin_means(groups: DataFrame, feature: str, target: str = "taxa", q: int = 5) -> DataFrame:
    """Cut a feature at exact interpolated quantiles; mean target per right-closed bin."""
    rows = groups.where(F.col(feature).isNotNull())
    edges = exact_quantiles(rows.select(F.col(feature).cast("double").alias(feature)), feature,
                            [i / q for i in range(q + 1)])
    if edges[0] is None:
        raise ValueError(f"{feature}: no values to cut")
    if len(set(edges)) != len(edges):
        raise RepeatedEdgesError(f"{feature}: repeated quantile edges {edges}")
    return _bin_means(rows, feature, target, edges, [None] * q).drop("label")


def fixed_bin_means(groups: DataFrame, feature: str, edges: Sequence[float], labels: Sequence[str],
                    target: str = "taxa") -> DataFrame:
    """Mean target per right-closed bin of given edges; values outside (or NULL) are left out."""
    inside = groups.where((F.col(feature) > edges[0]) & (F.col(feature) <= edges[-1]))
    return _bin_means(inside, feature, target, list(edges), list(labels)).drop("lo", "hi")


def _bin_means(rows: DataFrame, feature: str, target: str, edges: list[float], labels: list) -> DataFrame:
    binned = rows.select(bin_by_edges(F.col(feature), edges[1:-1]).alias("bin"), F.col(target).alias("_t"))
    stats = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("_t").alias("mean_taxa"))
    bins = rows.sparkSession.createDataFrame(
        [(i, labels[i], float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
        "bin int, label string, lo double, hi double")
    return (F.broadcast(bins).join(stats, "bin", "left")
            .select("bin", "label", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_taxa")
            .orderBy("bin"))


def histogram(values: DataFrame, column: str, n_bins: int = 60) -> DataFrame:
    """Equal-width histogram over [min, max]: bins closed on the left, the last on both
    sides; empty bins kept; a zero-width range puts everything in bin 0."""
    clean = values.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("x"))
    bounds = clean.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = values.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / n_bins
    x = F.col("x")
    if width > 0:
        guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int"), F.lit(0)), F.lit(n_bins - 1))
        lower = F.lit(lo) + guess * F.lit(width)
        upper = F.lit(lo) + (guess + 1) * F.lit(width)
        idx = (F.when(x < lower, guess - 1)
               .when((guess < n_bins - 1) & (x >= upper), guess + 1)
               .otherwise(guess))
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(n_bins - 1))
    else:
        idx = F.lit(0)
    counts = clean.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("bin_hi"))
    return (bins.join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


def share_at_most(values: DataFrame, column: str, bound: float = 0.0) -> DataFrame:
    """Count of non-NULL values, how many are at most ``bound``, and their share."""
    v = F.col(column)
    agg = values.where(v.isNotNull()).agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(v <= bound).alias("n_met"))
    return agg.select("n", "n_met", F.when(F.col("n") > 0, F.col("n_met") / F.col("n")).alias("share"))


def group_profile(panel: DataFrame, attributes: Sequence[str], group: str = "id_municipio",
                  label: str = "alfabetizado", rate_name: str = "taxa") -> DataFrame:
    """One row per group: first non-NULL (smallest) attribute values and the plain label rate."""
    return panel.groupBy(group).agg(*[F.min(a).alias(a) for a in attributes],
                                    F.avg(F.col(label).cast("double")).alias(rate_name))
