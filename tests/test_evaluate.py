import pytest

from riskpanel.operators import evaluate as E

# Small scored table with tied scores and scores exactly on the 0.5 cut.
LABELS = [0, 0, 1, 0, 1, 1, 1, 0]
PROBS = [.1, .4, .4, .5, .5, .8, .9, .7]
WEIGHTS = [1.0, 2.0, 1.0, None, 2.0, 1.0, 3.0, 1.0]


@pytest.fixture(scope="module")
def golden(spark):
    rows = list(zip(range(8), [bool(y) for y in LABELS], PROBS, WEIGHTS))
    return spark.createDataFrame(rows, "id long, y boolean, p double, w double")


EXPECTED = {
    "plain": {"roc_auc": 0.75, "pr_auc": 0.792857, "accuracy": 0.625, "balanced_accuracy": 0.625,
              "f1": 0.666667, "precision": 0.6, "recall": 0.75, "brier": 0.19625},
    "weighted": {"roc_auc": 0.857143, "pr_auc": 0.916327, "accuracy": 0.818182,
                 "balanced_accuracy": 0.803571, "f1": 0.857143, "precision": 0.857143,
                 "recall": 0.857143, "brier": 0.159091},
}


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_metric_panel_golden(spark, golden, buckets):
    spark.conf.set("spark.sql.shuffle.partitions", str(buckets))
    try:
        got = {(r.view, r.metric): r.value for r in E.metric_panel(golden, "y", "p", "w").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for view, metrics in EXPECTED.items():
        for m, v in metrics.items():
            assert got[(view, m)] == pytest.approx(v, abs=1e-6), (view, m)


def test_threshold_sweep_golden(golden):
    got = {r.cut: r for r in E.threshold_sweep(golden, "y", "p").collect()}
    assert got[0.5].recall_0 == pytest.approx(0.5)
    assert got[0.5].precision_0 == pytest.approx(0.666667, abs=1e-6)
    assert got[0.5].share_flagged == pytest.approx(0.375)
    for c in (0.3, 0.4):
        assert (got[c].recall_0, got[c].precision_0, got[c].share_flagged) == pytest.approx((0.25, 1.0, 0.125))
    for c in (0.6, 0.7):
        assert (got[c].recall_0, got[c].precision_0, got[c].share_flagged) == pytest.approx((0.75, 0.6, 0.625))


def test_auc_missing_class_is_null(spark):
    df = spark.createDataFrame([(True, 0.2), (True, 0.7)], "y boolean, p double")
    row = E.roc_auc(df, "y", "p").first()
    assert row.auc_plain is None


def test_auc_invariant_under_increasing_transform(spark, golden):
    from pyspark.sql import functions as F
    a = E.roc_auc(golden, "y", "p", "w").first()
    b = E.roc_auc(golden.withColumn("p", F.exp(F.col("p") * 3)), "y", "p", "w").first()
    assert a.auc_plain == pytest.approx(b.auc_plain)
    assert a.auc_weighted == pytest.approx(b.auc_weighted)


def test_confusion_matrix_rows_sum_to_one(golden):
    rows = E.confusion_matrix(golden, "y", "p").collect()
    assert len(rows) == 4
    for actual in (0, 1):
        assert sum(r.share for r in rows if r.actual == actual) == pytest.approx(1.0)
    cells = {(r.actual, r.predicted): r.n for r in rows}
    assert cells == {(1, 1): 3, (0, 1): 2, (1, 0): 1, (0, 0): 2}


def test_roc_curve_drops_collinear_points(spark):
    # scores .9, .8, .7 each add one positive: .8 lies inside a straight segment
    df = spark.createDataFrame([(True, .9), (True, .8), (True, .7), (False, .6)], "y boolean, p double")
    full = E.roc_curve(df, "y", "p", drop_intermediate=False).collect()
    thin = E.roc_curve(df, "y", "p").collect()
    assert len(full) == 5
    assert thin[0].threshold is None and (thin[0].fpr, thin[0].tpr) == (0.0, 0.0)
    assert [r.threshold for r in thin[1:]] == [.9, .7, .6]
    assert thin[-1].fpr == 1.0 and thin[-1].tpr == 1.0


def test_pr_curve_ends_at_recall_zero(golden):
    rows = E.pr_curve(golden, "y", "p").collect()
    assert rows[-1].threshold is None and rows[-1].precision == 1.0 and rows[-1].recall == 0.0
    assert min(r.threshold for r in rows if r.threshold is not None) == pytest.approx(0.4)
    assert max(r.recall for r in rows) == 1.0


def test_report_round_trip(spark, golden, tmp_path):
    panel = E.metric_panel(golden, "y", "p", "w")
    report = E.nested_report({"train": panel, "test": panel})
    E.write_report(report, str(tmp_path / "report"))
    back = {(r.split, r.view, r.metric): r.value for r in E.read_report(spark, str(tmp_path / "report")).collect()}
    want = {(r.view, r.metric): r.value for r in panel.collect()}
    assert len(back) == 32
    for (split, view, metric), value in back.items():
        assert value == want[(view, metric)]
