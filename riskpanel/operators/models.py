"""Model training, scoring and group-aware validation on Spark.

Folds and samples are assigned per group from the group-size table (one row per group),
then joined back to the unit rows, so a group never straddles a split and the unit rows
are never ordered globally. Many rows share their features, so one pass counts the rows with
the same ones. Preprocessing is learned from these counts, models are fitted to the different
vectors, weighted by their rows, and cross-validation scores each held-out vector once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.operators.boosting import Boosting, CountedTrees, Forest, merged_vectors, search, weighted_rows
from riskpanel.operators.evaluate import metric_columns, prepare, score_table
from riskpanel.operators.features import preprocessing_stages
from riskpanel.operators.joins import checked_dimension
from riskpanel.operators.logistic import CountedLogistic
from riskpanel.session import ensure_checkpoint_dir, run_folder
from riskpanel.spec import FeatureSpec

ROWS_PER_PARTITION = 200_000
MIN_PARTITIONS = 8
# Groups with at least this share of all rows are placed one by one; there are at most 1000.
LARGE_GROUP_SHARE = 0.001
# How much more an uneven positive share counts than an uneven number of rows.
SHARE_WEIGHT = 6


def labelled(panel: DataFrame, year: int, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rows of one period with a label, plus a double ``label`` column for MLlib."""
    return (panel.where((F.col(spec.period) == year) & F.col(spec.label).isNotNull())
            .withColumn("label", F.col(spec.label).cast("double")))


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION, key: str = "id_aluno") -> DataFrame:
    """Deal training data by ``key`` to partitions of about ``rows_per_partition`` rows.

    MLlib draws its samples per partition and in row order. Both depend on the rows alone
    here, not on the cores, so the same rows and seed give the same model on any cluster.
    """
    n = df.count()
    return df.repartition(max(MIN_PARTITIONS, math.ceil(n / rows_per_partition)), key).sortWithinPartitions(key)


def logistic_regression(n_train: int, C: float = 1.0) -> CountedLogistic:
    """L2 logistic model with penalty strength C: 1 / (C * n) for the mean loss, intercept free."""
    return CountedLogistic(1.0 / (C * max(n_train, 1)))


def random_forest(seed: int = 42, num_trees: int = 200, max_depth: int = 16, min_rows: int = 20,
                  row_share: float = 0.5) -> CountedTrees:
    return CountedTrees(Forest(num_trees, max_depth, min_rows, row_share, seed))


def boosted_trees(**settings) -> CountedTrees:
    """Log-loss gradient boosting; depth 6 stands for trees of up to 63 leaves."""
    return CountedTrees(Boosting(**settings))


def fit_counted(estimator, counted: DataFrame) -> Model:
    """Fit an estimator to counted feature vectors, as if to all rows."""
    if isinstance(estimator, (CountedTrees, CountedLogistic)):
        return estimator.fit_counted(counted)
    return estimator.copy({estimator.weightCol: "weight"}).fit(sized(weighted_rows(counted), key="vector"))


def _kept(df: DataFrame, label: str) -> DataFrame:
    """Write a table that several jobs read, and read it back."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def counted_features(rows: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()) -> DataFrame:
    """(by..., features..., n, positive) for all rows with the same features, as they are before preprocessing."""
    return _kept(rows.groupBy(*by, *spec.features).agg(F.count("*").alias("n"), F.sum("label").alias("positive")), "counted")


def fit(estimator, train: DataFrame, spec: FeatureSpec = FeatureSpec(), scale: bool = False) -> PipelineModel:
    """Fit preprocessing and estimator together on the training rows only."""
    spec.validate()
    ensure_checkpoint_dir(train.sparkSession)
    counted = counted_features(train, spec)
    prepared = Pipeline(stages=preprocessing_stages(spec.numeric, spec.categorical, scale, weight="n")).fit(counted)
    vectors = _kept(merged_vectors(prepared.transform(counted)), "vectors")
    return PipelineModel(stages=[*prepared.stages, fit_counted(estimator, vectors)])


def score(model, rows: DataFrame, keep: Sequence[str], name: str = "prob_alfabetizado") -> DataFrame:
    """Apply a fitted pipeline; P(label = 1) from the probability vector."""
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias(name))


def majority_class(train: DataFrame, label: str) -> bool:
    """The more frequent training label; False on an exact tie."""
    row = train.agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")).first()
    return bool(row["pos"] > row["neg"])


def group_sizes(units: DataFrame, group: str, label: str | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if label:
        aggs.append(F.count_if(F.col(label)).alias("n_pos"))
    return units.groupBy(group).agg(*aggs)


def _deal(sizes: DataFrame, order: list, k: int) -> DataFrame:
    """Deal groups to k folds back and forth (0..k-1, k-1..0, ...) in the given order.

    The window runs on the group table (one row per group), never on unit rows.
    """
    pos = F.row_number().over(Window.orderBy(*order)) - 1
    snake = F.when(F.floor(pos / k) % 2 == 0, pos % k).otherwise(F.lit(k - 1) - pos % k)
    return sizes.withColumn("fold", snake.cast("int"))


def group_kfold(units: DataFrame, group: str = "id_municipio", k: int = 3) -> DataFrame:
    """Whole groups to k folds of similar row count: largest first, dealt back and forth,
    so the largest and smallest fold differ by at most the largest group."""
    sizes = group_sizes(units, group)
    return _deal(sizes, [F.col("n_rows").desc(), F.col(group).asc()], k).select(group, "n_rows", "fold")


def stratified_group_kfold(units: DataFrame, group: str = "id_municipio", label: str = "alfabetizado",
                           k: int = 3, seed: int = 42, bands: int = 4) -> DataFrame:
    """Seeded whole-group folds that also balance the positive share.

    Large groups go first, each to the fold where it evens out rows and positive share most.
    The many small ones are cut into ``bands`` bands of similar positive rate (by rank),
    and dealt back and forth by descending size within the band sequence. The seed breaks ties.
    """
    ensure_checkpoint_dir(units.sparkSession)
    sizes = group_sizes(units, group, label).checkpoint()
    n_rows = sizes.agg(F.sum("n_rows")).first()[0] or 0
    large = F.col("n_rows") >= LARGE_GROUP_SHARE * n_rows
    placed = _place([tuple(r) for r in sizes.where(large).select(group, "n_rows", "n_pos").collect()], k, seed)
    placed = units.sparkSession.createDataFrame(
        placed, f"{group} {sizes.schema[group].dataType.simpleString()}, n_rows long, n_pos long, fold int")
    sizes = sizes.where(~large).withColumn("_rate", F.col("n_pos") / F.col("n_rows"))
    tie = F.md5(F.concat(F.lit(f"{seed}:"), F.col(group).cast("string")))
    band = F.ntile(bands).over(Window.orderBy(F.col("_rate"), tie))
    banded = sizes.withColumn("_band", band)
    dealt = _deal(banded, [F.col("_band"), F.col("n_rows").desc(), tie], k)
    return placed.unionByName(dealt.select(group, "n_rows", "n_pos", "fold"))


def _place(groups: list[tuple], k: int, seed: int) -> list[tuple]:
    """(group, rows, positives, fold), largest group first, each to the fold with most room for it.

    A fold holds rows, and positives beyond what the overall share makes of its rows.
    """
    total = sum(g[1] for g in groups)
    share = sum(g[2] for g in groups) / total if total else 0.0
    held = [(0.0, 0.0)] * k
    out = []
    for name, rows, positive in sorted(groups, key=lambda g: (-g[1], hashlib.md5(f"{seed}:{g[0]}".encode()).hexdigest())):
        n, beyond = rows, SHARE_WEIGHT * (positive - share * rows)
        fold = min(range(k), key=lambda f: (2 * held[f][0] * n + 2 * held[f][1] * beyond, f))
        held[fold] = (held[fold][0] + n, held[fold][1] + beyond)
        out.append((name, rows, positive, fold))
    return out


def whole_group_sample(units: DataFrame, budget: int, group: str = "id_municipio", seed: int = 42) -> DataFrame:
    """Groups taken in seeded shuffled order while the rows before them are below the budget.

    The group crossing the budget is kept; with a budget above the table size all rows are.
    """
    sizes = group_sizes(units, group)
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(group).cast("string")))
    before = F.coalesce(F.sum("n_rows").over(Window.orderBy(order, F.col(group))
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = sizes.withColumn("_before", before).where(F.col("_before") < budget).select(group)
    return units.join(checked_dimension(kept, [group], "sampled groups"), group, "left_semi")


def exact_sample(units: DataFrame, n: int, key: str = "id_aluno", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) units, ordered by the MD5 of 'seed:key'; a larger n gives a
    superset. A distributed top-n (each partition keeps n, then merge)."""
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return units.withColumn("_order", order).orderBy("_order", key).limit(n).drop("_order")


def held_out_auc(scored: DataFrame, by: Sequence[str], label: str = "label",
                 prob: str = "prob", weight: str | None = None) -> DataFrame:
    """ROC-AUC per group of held-out predictions (e.g. per model and fold); ``weight`` says how many rows a row stands for."""
    table = score_table(prepare(scored, label, prob, weight, by), by)
    return metric_columns(table, 0.5, by).select(*by, F.col("roc_auc_weighted").alias("auc"))


def _counted_folds(rows: DataFrame, spec: FeatureSpec, k: int, scale: bool = False) -> list[tuple[DataFrame, DataFrame]]:
    """Counted vectors of the training and the held-out rows of each fold, prepared as learned on its training rows."""
    spec.validate()
    stages = preprocessing_stages(spec.numeric, spec.categorical, scale, weight="n")
    counted = counted_features(rows, spec, ["fold"])

    def prepared(f: int) -> tuple[DataFrame, DataFrame]:
        ready = Pipeline(stages=stages).fit(counted.where(F.col("fold") != f)).transform(counted)
        vectors = _kept(merged_vectors(ready.withColumn("held", F.col("fold") == f), by=["held"]), "vectors")
        return vectors.where(~F.col("held")).drop("held"), vectors.where("held").drop("held")

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(prepared, range(k)))


def held_out_scores(rows: DataFrame, folds: DataFrame, candidates: dict[str, Callable[[int], object]],
                    spec: FeatureSpec = FeatureSpec(), scale_for: Sequence[str] = (), k: int = 3,
                    group: str = "id_municipio", parallelism: int = 4) -> DataFrame:
    """Fit each candidate on k-1 folds and score the held-out fold; (label, prob, weight, model, fold).

    A result stands for ``weight`` rows with the same features and label. Every candidate uses the
    same fold table. A candidate is a factory of estimators (given the training row count) or a
    (factory, feature spec) pair. Candidates with the same features share their preprocessing,
    which scales if one of them is in ``scale_for`` (trees do not mind). Fits are submitted from a
    small thread pool so that several jobs share the cluster (as ``CrossValidator`` does with
    ``parallelism``).
    """
    ensure_checkpoint_dir(rows.sparkSession)
    with_fold = rows.join(checked_dimension(folds.select(group, "fold"), [group], "folds"), group, "inner")
    made = {name: c if isinstance(c, tuple) else (c, spec) for name, c in candidates.items()}
    prepared: list[tuple[FeatureSpec, list]] = []
    for own in [s for _, s in made.values()]:
        if all(own != s for s, _ in prepared):
            scale = any(own == made[name][1] for name in scale_for if name in made)
            prepared.append((own, _counted_folds(with_fold, own, k, scale)))

    def one(task):
        name, f = task
        make, own = made[name]
        train, test = next(pairs for s, pairs in prepared if s == own)[f]
        n, positive = train.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("positive"), F.lit(0.0))).first()
        estimator, held = make(n), weighted_rows(test)
        if estimator is None:
            pred = held.select("label", F.lit(1.0 if positive > n - positive else 0.0).alias("prob"), "weight")
        else:
            pred = score(fit_counted(estimator, train), held, ["label", "weight"], "prob").select("label", "prob", "weight")
        return pred.withColumn("model", F.lit(name)).withColumn("fold", F.lit(f)).checkpoint()

    # Fold by fold, so that different kinds of models are fitted side by side.
    tasks = [(name, f) for f in range(k) for name in candidates]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        preds = list(pool.map(one, tasks))
    scored = preds[0]
    for p in preds[1:]:
        scored = scored.unionByName(p)
    return scored


def cross_validate(rows: DataFrame, folds: DataFrame, candidates: dict[str, Callable[[int], object]],
                   spec: FeatureSpec = FeatureSpec(), scale_for: Sequence[str] = (), k: int = 3,
                   group: str = "id_municipio", parallelism: int = 4) -> DataFrame:
    """(model, fold, auc) of each candidate's held-out scores, measured in one grouped query."""
    scored = held_out_scores(rows, folds, candidates, spec, scale_for, k, group, parallelism)
    return held_out_auc(scored, ["model", "fold"], weight="weight")


def search_boosting(rows: DataFrame, folds: DataFrame, settings: Sequence[Boosting], spec: FeatureSpec = FeatureSpec(),
                    k: int = 3, group: str = "id_municipio") -> DataFrame:
    """(model, fold, auc) of boosted-tree settings, each named by its place in the list.

    Preprocessing is learned once for each fold, on its training rows, and all settings on
    all folds are fitted in one job.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    with_fold = rows.join(checked_dimension(folds.select(group, "fold"), [group], "folds"), group, "inner")
    pairs = _counted_folds(with_fold, spec, k)
    return search(pairs, settings).select(F.col("trial").cast("string").alias("model"), "fold", "auc")


def summarize_folds(fold_auc: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Mean and population standard deviation of the fold scores."""
    return fold_auc.groupBy(*by).agg(F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_std"))
