"""Exact classification metrics and curves as distributed aggregations.

Every metric starts from one per-score table: for each distinct score, the positive and
negative weight (plain and survey-weighted) and their running totals over higher scores
(range buckets, see ``ordered``). ROC-AUC, average precision, the threshold metrics and
the Brier score are then a single aggregation of that table, so no metric orders the
raw rows in one task and the raw rows are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskpanel.operators.ordered import cumulative_by_value, exact_quantiles

METRICS = ["roc_auc", "pr_auc", "accuracy", "balanced_accuracy", "f1", "precision", "recall", "brier"]
VIEWS = ["plain", "weighted"]
_SUFFIX = {"plain": "1", "weighted": "w"}


def prepare(scored: DataFrame, label: str, prob: str, weight: str | None = None,
            by: Sequence[str] = ()) -> DataFrame:
    """(by..., y, p, w1, ww): 0/1 label, score, weight 1, survey weight with NULL as 0."""
    ww = F.coalesce(F.col(weight).cast("double"), F.lit(0.0)) if weight else F.lit(1.0)
    return scored.select(*by, F.col(label).cast("double").alias("y"), F.col(prob).cast("double").alias("p"),
                         F.lit(1.0).alias("w1"), ww.alias("ww"))


def score_table(prepared: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., score): pos/neg weight for both views and their totals over higher scores."""
    y = F.col("y")
    sums = prepared.select(
        *by, "p",
        (y * F.col("w1")).alias("pos1"), ((1 - y) * F.col("w1")).alias("neg1"),
        (y * F.col("ww")).alias("posw"), ((1 - y) * F.col("ww")).alias("negw"))
    return cumulative_by_value(sums, "p", ["pos1", "neg1", "posw", "negw"], by, descending=True)


def _ratio(num: Column, den: Column, undefined: float | None = None) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(undefined))


def metric_columns(table: DataFrame, cut: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``by`` group with ``<metric>_<view>`` columns and row counts.

    ROC-AUC counts tied pairs half: with ``above`` the negative weight at strictly higher
    scores, AUC = (P*N - sum(pos*above) - sum(pos*neg)/2) / (P*N). Average precision is
    sum(pos_s * precision at s) / P over distinct scores s, descending.
    """
    p = F.col("p")
    hit = p >= cut
    aggs = [F.sum(F.col("pos1") + F.col("neg1")).cast("long").alias("n"),
            F.sum("pos1").cast("long").alias("n_pos")]
    for v in _SUFFIX.values():
        pos, neg = F.col(f"pos{v}"), F.col(f"neg{v}")
        tp_at = F.col(f"cum_pos{v}") + pos
        all_at = tp_at + F.col(f"cum_neg{v}") + neg
        aggs += [
            F.sum(pos).alias(f"P{v}"), F.sum(neg).alias(f"N{v}"),
            F.sum(pos * F.col(f"cum_neg{v}")).alias(f"above{v}"),
            F.sum(pos * neg).alias(f"tied{v}"),
            F.sum(F.when(all_at > 0, pos * tp_at / all_at).otherwise(0.0)).alias(f"ap{v}"),
            F.sum(F.when(hit, pos).otherwise(0.0)).alias(f"TP{v}"),
            F.sum(F.when(hit, neg).otherwise(0.0)).alias(f"FP{v}"),
            F.sum(pos * (p - 1) * (p - 1) + neg * p * p).alias(f"SE{v}"),
        ]
    agg = table.groupBy(*by).agg(*aggs)
    cols = []
    for view, v in _SUFFIX.items():
        P, N = F.col(f"P{v}"), F.col(f"N{v}")
        TP, FP = F.col(f"TP{v}"), F.col(f"FP{v}")
        FN, TN = P - TP, N - FP
        both = (P > 0) & (N > 0)
        cols += [
            F.when(both, (P * N - F.col(f"above{v}") - F.col(f"tied{v}") / 2.0) / (P * N)).alias(f"roc_auc_{view}"),
            F.when(P > 0, F.col(f"ap{v}") / P).alias(f"pr_auc_{view}"),
            _ratio(TP + TN, P + N).alias(f"accuracy_{view}"),
            F.when(both, (TP / P + TN / N) / 2.0).alias(f"balanced_accuracy_{view}"),
            _ratio(2 * TP, 2 * TP + FP + FN, 0.0).alias(f"f1_{view}"),
            _ratio(TP, TP + FP, 0.0).alias(f"precision_{view}"),
            _ratio(TP, P, 0.0).alias(f"recall_{view}"),
            _ratio(F.col(f"SE{v}"), P + N).alias(f"brier_{view}"),
        ]
    return agg.select(*by, "n", "n_pos", *cols)


def metric_panel(scored: DataFrame, label: str, prob: str, weight: str | None,
                 cut: float = 0.5) -> DataFrame:
    """Long table (view, metric, value) of the eight metrics, plain and weighted."""
    wide = metric_columns(score_table(prepare(scored, label, prob, weight)), cut)
    pairs = ", ".join(f"'{view}', '{m}', `{m}_{view}`" for view in VIEWS for m in METRICS)
    return wide.selectExpr(f"stack({len(VIEWS) * len(METRICS)}, {pairs}) as (view, metric, value)")


def roc_auc(scored: DataFrame, label: str, prob: str, weight: str | None = None,
            by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: rows, positives, plain and weighted ROC-AUC."""
    wide = metric_columns(score_table(prepare(scored, label, prob, weight, by), by), 0.5, by)
    return wide.select(*by, "n", "n_pos", F.col("roc_auc_plain").alias("auc_plain"),
                       F.col("roc_auc_weighted").alias("auc_weighted"))


def _curve_points(scored: DataFrame, label: str, prob: str) -> DataFrame:
    """Unweighted cumulative counts per distinct score, highest score first.

    ``before``/``through`` are the rows at strictly higher scores / at or above this
    score; a point's ``through`` equals the next point's ``before``.
    """
    prepared = prepare(scored, label, prob, None)
    table = cumulative_by_value(
        prepared.select("p", F.col("y").alias("pos"), (1 - F.col("y")).alias("neg"), F.lit(1).alias("n")),
        "p", ["pos", "neg", "n"], descending=True)
    return table.select(F.col("p").alias("threshold"), (F.col("cum_pos") + F.col("pos")).alias("tp"),
                        (F.col("cum_neg") + F.col("neg")).alias("fp"), "pos", "neg",
                        F.col("cum_n").alias("before"), (F.col("cum_n") + F.col("n")).alias("through"))


def roc_curve(scored: DataFrame, label: str, prob: str, drop_intermediate: bool = True) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score plus the origin; collinear points optional.

    The next point is found by an equi-join on the running row count, not by a global
    ``lead`` window.
    """
    pts = _curve_points(scored, label, prob)
    totals = pts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = float(totals["P"] or 0), float(totals["N"] or 0)
    if drop_intermediate:
        nxt = pts.select(F.col("before").alias("through"), F.col("pos").alias("next_pos"),
                         F.col("neg").alias("next_neg"))
        pts = pts.join(nxt, "through", "left")
        straight = ((F.col("before") > 0) & F.col("next_pos").isNotNull()
                    & (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg")))
        pts = pts.where(~straight)
    scaled = pts.select("threshold",
                        (F.col("fp") / N if N else F.lit(None).cast("double")).alias("fpr"),
                        (F.col("tp") / P if P else F.lit(None).cast("double")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(scaled).orderBy("fpr", "tpr", F.col("threshold").desc_nulls_first())


def pr_curve(scored: DataFrame, label: str, prob: str) -> DataFrame:
    """(threshold, precision, recall) for scores down to the highest one reaching full
    recall, plus the point (recall 0, precision 1)."""
    pts = _curve_points(scored, label, prob)
    totals = pts.agg(F.sum("pos").alias("P"),
                     F.min(F.when(F.col("pos") > 0, F.col("threshold"))).alias("s_full")).first()
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    if not totals["P"]:
        return end
    rows = pts.where(F.col("threshold") >= float(totals["s_full"])).select(
        "threshold", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / float(totals["P"])).alias("recall"))
    return rows.unionByName(end).orderBy(F.col("threshold").asc_nulls_last())


def confusion_matrix(scored: DataFrame, label: str, prob: str, cut: float = 0.5) -> DataFrame:
    """All four (actual, predicted) cells: counts and shares within the actual class."""
    y, hit = F.col(label).cast("int"), (F.col(prob) >= cut).cast("int")
    agg = scored.agg(*[F.sum(F.when((y == a) & (hit == b), 1).otherwise(0)).alias(f"c{a}{b}")
                       for a in (0, 1) for b in (0, 1)])
    cells = ", ".join(f"{a}, {b}, c{a}{b}, c{a}0 + c{a}1" for a in (0, 1) for b in (0, 1))
    long = agg.selectExpr(f"stack(4, {cells}) as (actual, predicted, n, _class)")
    return long.select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long"),
                       F.when(F.col("_class") > 0, F.col("n") / F.col("_class")).alias("share"))


def threshold_sweep(scored: DataFrame, label: str, prob: str,
                    cuts: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7)) -> DataFrame:
    """Flag rows scoring strictly below each cut: class-0 recall, precision, share flagged.

    One pass computes the sums of every cut.
    """
    y, p = F.col(label).cast("int"), F.col(prob)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.when(y == 0, 1).otherwise(0)).alias("neg")]
    for i, c in enumerate(cuts):
        aggs += [F.sum(F.when(p < c, 1).otherwise(0)).alias(f"f{i}"),
                 F.sum(F.when((p < c) & (y == 0), 1).otherwise(0)).alias(f"fn{i}")]
    rows = ", ".join(f"CAST({float(c)} AS DOUBLE), f{i}, fn{i}" for i, c in enumerate(cuts))
    long = scored.agg(*aggs).selectExpr("n", "neg", f"stack({len(cuts)}, {rows}) as (cut, flagged, flagged_neg)")
    return long.select(
        "cut",
        F.when(F.col("neg") > 0, F.col("flagged_neg") / F.col("neg")).alias("recall_0"),
        (F.col("flagged_neg") / F.greatest(F.col("flagged"), F.lit(1))).cast("double").alias("precision_0"),
        F.when(F.col("n") > 0, F.col("flagged") / F.col("n")).alias("share_flagged"))


def bin_by_edges(value: Column, inner_edges: Sequence[float]) -> Column:
    """Right-closed bin index: the number of inner edges strictly below the value."""
    idx = F.lit(0)
    for e in inner_edges:
        idx = idx + (F.lit(float(e)) < value).cast("int")
    return idx


CALIBRATION_SCHEMA = "bin int, n bigint, mean_prob double, observed_rate double"


def calibration_curve(scored: DataFrame, label: str, prob: str, n_bins: int = 10) -> DataFrame:
    """Mean score and observed rate per score-quantile bin (exact edges); empty bins dropped."""
    edges = exact_quantiles(scored.select(F.col(prob).cast("double").alias("p")), "p",
                            [i / n_bins for i in range(n_bins + 1)])
    if edges[0] is None:
        return scored.sparkSession.createDataFrame([], CALIBRATION_SCHEMA)
    binned = scored.select(bin_by_edges(F.col(prob), edges[1:-1]).alias("bin"),
                           F.col(prob).cast("double").alias("p"), F.col(label).cast("double").alias("y"))
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_prob"),
                                     F.avg("y").alias("observed_rate"))


def side_by_side(panels: dict[str, DataFrame]) -> DataFrame:
    """Align long (view, metric, value) panels by metric: one column per split and view.

    Every metric name gets a row, NULL where a split lacks it.
    """
    stacked = None
    for split, panel in panels.items():
        tagged = panel.select("metric", F.concat(F.lit(f"{split}_"), F.col("view")).alias("column"), "value")
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    names = stacked.sparkSession.createDataFrame([(m, None, None) for m in METRICS],
                                                 "metric string, column string, value double")
    columns = [f"{s}_{v}" for s in panels for v in VIEWS]
    return (stacked.unionByName(names).groupBy("metric").pivot("column", columns)
            .agg(F.first("value", ignorenulls=True)).select("metric", *columns))


def _report_schema(splits: Sequence[str]) -> T.StructType:
    view_type = T.StructType([T.StructField(m, T.DoubleType()) for m in METRICS])
    split_type = T.StructType([T.StructField(v, view_type) for v in VIEWS])
    return T.StructType([T.StructField(s, split_type) for s in splits])


def nested_report(panels: dict[str, DataFrame]) -> DataFrame:
    """One-row nested report {split: {view: {metric: value}}} built from long panels."""
    stacked = None
    for split, panel in panels.items():
        tagged = panel.withColumn("split", F.lit(split))
        stacked = tagged if stacked is None else stacked.unionByName(tagged)

    def pick(split, view, metric):
        hit = (F.col("split") == split) & (F.col("view") == view) & (F.col("metric") == metric)
        return F.first(F.when(hit, F.col("value")), ignorenulls=True)

    return stacked.agg(*[
        F.struct(*[F.struct(*[pick(s, v, m).alias(m) for m in METRICS]).alias(v) for v in VIEWS]).alias(s)
        for s in panels])


def write_report(report: DataFrame, path: str) -> None:
    """Write the nested report as a single JSON document."""
    report.coalesce(1).write.mode("overwrite").json(path)


def read_report(spark, path: str, splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """Read a nested report back with its declared schema, as long (split, view, metric, value)."""
    report = spark.read.schema(_report_schema(splits)).json(path)
    parts = [f"'{s}', '{v}', '{m}', `{s}`.`{v}`.`{m}`" for s in splits for v in VIEWS for m in METRICS]
    return report.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (split, view, metric, value)")


def binned_roc_auc(scored: DataFrame, label: str, prob: str, resolution: int = 1000) -> DataFrame:
    """ROC-AUC after rounding scores down to multiples of ``1 / resolution``.

    The per-score table then has at most ``resolution + 1`` rows, whatever the data size;
    the error against the exact AUC is at most half the share of positive-negative pairs
    that share a bin.
    """
    binned = scored.select(F.col(label), (F.floor(F.col(prob) * resolution) / resolution).alias("_p"))
    wide = metric_columns(score_table(prepare(binned, label, "_p", None)))
    return wide.select(F.col("roc_auc_plain").alias("auc_approx"))
