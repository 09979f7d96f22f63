"""Decision tables: from unit predictions to group risk, rankings and target alerts.

Unit predictions are reduced once to one row per group (a partially aggregated
``groupBy``: a hot group costs one row per partition in the shuffle). Everything after
that works on the group table, whose size is bounded by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.functions.codes import display_label
from riskpanel.operators.dimensions import latest_snapshot
from riskpanel.operators.joins import checked_dimension
from riskpanel.operators.ordered import exact_median

GROUP = "id_municipio"


def fill_weights(units: DataFrame, weight: str = "peso_aluno", policy: str = "median") -> DataFrame:
    """Add ``peso_filled`` and ``filled``: missing weights set to the table-wide median
    (``policy='median'``, mean of the two middle values) or to 0 (``policy='zero'``)."""
    if policy == "median":
        fill = exact_median(units.select(weight), weight)
    elif policy == "zero":
        fill = 0.0
    else:
        raise ValueError(f"unknown weight policy {policy!r}")
    fill_col = F.lit(fill).cast("double")
    return units.withColumn("peso_filled", F.coalesce(F.col(weight), fill_col)) \
        .withColumn("filled", F.col(weight).isNull())


def group_risk(units: DataFrame, prob: str = "prob_alfabetizado", label: str = "alfabetizado",
               group: str = GROUP, weight: str = "peso_filled", raw_weight: str = "peso_aluno",
               denominator: str = "filled", rate_name: str = "taxa_real_2024") -> DataFrame:
    """Per group: units, weighted risk sums, weighted mean risk and observed rate.

    Risk is 1 - P(label). ``denominator='filled'`` divides by the filled weights, a true
    weighted mean in [0, 1]; ``'raw'`` divides by the unfilled weights for parity with
    reports computed that way (NULL instead of infinity when they sum to 0). The observed
    rate is the plain share of positive labels among units with a label.
    """
    risk = 1.0 - F.col(prob).cast("double")
    w = F.col(weight).cast("double")
    den_w = w if denominator == "filled" else F.col(raw_weight).cast("double")
    agg = units.groupBy(group).agg(
        F.count(F.lit(1)).alias("alunos"),
        F.sum(risk * w).alias("soma_rw"),
        F.sum(w).alias("soma_w"),
        F.sum(den_w).alias("_den"),
        F.avg(F.col(label).cast("double")).alias(rate_name))
    return agg.select(group, "alunos", "soma_rw", "soma_w",
                      F.when(F.col("_den") != 0, F.col("soma_rw") / F.col("_den")).alias("risco_previsto"),
                      rate_name)


def attach_names(groups: DataFrame, names: DataFrame, how: str = "left", group: str = GROUP) -> DataFrame:
    """Add display name and state from the directory (one row per group, checked)."""
    directory = checked_dimension(names.select(group, "nome", "sigla_uf"), [group], "municipalities")
    return groups.join(directory, group, how)


def rank_by(df: DataFrame, *order) -> DataFrame:
    """1-based position in the given order as ``rank``.

    Used on group-level tables only (one row per group), whose size is bounded by the
    number of groups rather than by the unit data.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def risk_ranking(risk: DataFrame, names: DataFrame, min_support: int = 100,
                 rate_name: str = "taxa_real_2024", group: str = GROUP) -> DataFrame:
    """Named groups with at least ``min_support`` units, by descending predicted risk."""
    eligible = attach_names(risk.where(F.col("alunos") >= min_support), names, "left", group)
    ranked = rank_by(eligible, F.col("risco_previsto").desc_nulls_last(), F.col(group).asc())
    return ranked.select("rank", group, "alunos", "soma_rw", "soma_w", rate_name, "risco_previsto",
                         "nome", "sigla_uf")


def target_means(targets: DataFrame, group: str = GROUP, year_a: int = 2025, year_b: int = 2030) -> DataFrame:
    """Mean target per group over its network rows of the latest snapshot (percent)."""
    latest = latest_snapshot(targets)
    return latest.groupBy(group).agg(
        F.avg(f"meta_alfabetizacao_{year_a}").alias(f"meta_{year_a}"),
        F.avg(f"meta_alfabetizacao_{year_b}").alias(f"meta_{year_b}"))


def target_gaps(risk: DataFrame, means: DataFrame, names: DataFrame, group: str = GROUP,
                rate_name: str = "taxa_real_2024", target_year: int = 2025) -> DataFrame:
    """Groups with a target row: predicted rate, targets and gap in percentage points.

    The predicted rate is a fraction and targets are percentages, so the gap is
    ``rate * 100 - target``; negative means behind target. Groups without a target row
    drop out; a NULL target gives a NULL gap.
    """
    matched = risk.join(checked_dimension(means, [group], "target means"), group, "inner")
    matched = attach_names(matched, names, "left", group)
    rate = (1.0 - F.col("risco_previsto"))
    return matched.select(
        group, "alunos", rate.alias("taxa_prevista"), rate_name, f"meta_{target_year}", "meta_2030",
        "nome", "sigla_uf", (rate * 100.0 - F.col(f"meta_{target_year}")).alias(f"gap_previsto_meta_{target_year}"))


def gap_alerts(gaps: DataFrame, min_support: int = 100, target_year: int = 2025,
               group: str = GROUP) -> DataFrame:
    """Eligible groups predicted strictly below target, worst gap first."""
    gap = f"gap_previsto_meta_{target_year}"
    return (gaps.where((F.col("alunos") >= min_support) & (F.col(gap) < 0))
            .orderBy(F.col(gap).asc(), F.col(group).asc()))


def alerts_overall(gaps: DataFrame, min_support: int = 100, target_year: int = 2025) -> DataFrame:
    """Alerted out of eligible groups (eligible includes NULL targets, which never alert)."""
    gap = F.col(f"gap_previsto_meta_{target_year}")
    eligible = gaps.where(F.col("alunos") >= min_support)
    agg = eligible.agg(F.count(F.lit(1)).alias("n_eligible"),
                       F.count_if(gap < 0).alias("n_alerted"))
    return agg.select("n_eligible", "n_alerted",
                      F.when(F.col("n_eligible") > 0, F.col("n_alerted") / F.col("n_eligible")).alias("share"))


def alerts_by_state(alerts: DataFrame) -> DataFrame:
    """Alert counts per state, most first; alerts without a state form no group."""
    return (alerts.where(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf")
            .agg(F.count(F.lit(1)).alias("n_alerts"))
            .orderBy(F.col("n_alerts").desc(), F.col("sigla_uf").asc()))


def risk_on_shapes(shapes: DataFrame, risk: DataFrame, group: str = GROUP) -> DataFrame:
    """Every shape with its group's predicted risk (NULL when none); geometry untouched."""
    keyed = shapes.select(F.col("code_muni").cast("long").cast("string").alias(group), "geometry")
    return keyed.join(checked_dimension(risk.select(group, "risco_previsto"), [group], "group risk"),
                      group, "left")


def labels(names: DataFrame, group: str = GROUP) -> DataFrame:
    return names.select(group, "nome", "sigla_uf", display_label("nome", "sigla_uf").alias("label"))


def write_csv_report(report: DataFrame, path: str, *order) -> None:
    """Write a report as one CSV file with a header, in the given order."""
    ordered = report.orderBy(*order) if order else report
    ordered.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def approx_median(units: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """(n, median_approx) from a quantile sketch: a stored value whose rank is within about
    n / accuracy of the middle, computed in one pass without a global sort."""
    values = units.where(F.col(column).isNotNull())
    return values.agg(F.count(F.lit(1)).alias("n"),
                      F.percentile_approx(column, 0.5, accuracy).alias("median_approx"))


class CoverageError(RuntimeError):
    """An enrichment reached too few units to be trusted."""


def coverage_check(units: DataFrame, column: str, minimum: float = 0.90) -> DataFrame:
    """(n_pupils, n_enriched, coverage, passed); raises unless coverage is above ``minimum``.

    The report row is computed (and printed) before the error is raised.
    """
    agg = units.agg(F.count(F.lit(1)).alias("n_pupils"), F.count(column).alias("n_enriched"))
    report = agg.select("n_pupils", "n_enriched",
                        F.when(F.col("n_pupils") > 0, F.col("n_enriched") / F.col("n_pupils")).alias("coverage"))
    report = report.withColumn("passed", F.coalesce(F.col("coverage") > minimum, F.lit(False)))
    row = report.first()
    print(f"coverage of {column}: {row['n_enriched']} of {row['n_pupils']} ({row['coverage']})")
    if not row["passed"]:
        raise CoverageError(f"coverage of {column} is {row['coverage']}, not above {minimum}")
    return report


def decision_reports(predictions: DataFrame, names: DataFrame, targets: DataFrame, shapes: DataFrame,
                     out_dir: str, min_support: int = 100) -> DataFrame:
    """All decision outputs from unit predictions, each written as a CSV report.

    The group table is computed once and written, then every report reads it. Returns a
    one-row summary of what was written.
    """
    from riskpanel.operators.ordered import rank_correlation
    spark = predictions.sparkSession
    risk_path = f"{out_dir}/group_risk"
    group_risk(fill_weights(predictions)).write.mode("overwrite").parquet(risk_path)
    risk = spark.read.parquet(risk_path)
    ranking = risk_ranking(risk, names, min_support)
    write_csv_report(ranking, f"{out_dir}/risk_ranking", "rank")
    validation = rank_correlation(ranking, "risco_previsto", "taxa_real_2024").select("n_pairs", "rho")
    write_csv_report(validation, f"{out_dir}/ranking_validation")
    write_csv_report(risk_on_shapes(shapes, risk).drop("geometry"), f"{out_dir}/map_indicator", GROUP)
    gaps = target_gaps(risk, target_means(targets), names)
    alerts = gap_alerts(gaps, min_support)
    write_csv_report(alerts, f"{out_dir}/target_alerts", F.col("gap_previsto_meta_2025"), F.col(GROUP))
    write_csv_report(alerts_by_state(alerts), f"{out_dir}/alerts_by_state", F.col("n_alerts").desc(), "sigla_uf")
    overall = alerts_overall(gaps, min_support)
    write_csv_report(overall, f"{out_dir}/alerts_overall")
    v = validation.first()
    o = overall.first()
    return spark.createDataFrame(
        [(out_dir, ranking.count(), v["rho"], o["n_eligible"], o["n_alerted"])],
        "out_dir string, ranked_groups bigint, ranking_rho double, eligible_groups bigint, alerted_groups bigint")
