"""Nearest vectors by cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform) turns a
unit vector, and the signed axis nearest to it is its hash. Vectors whose hashes agree meet
in a bucket; a query also looks into the buckets of its next-nearest axes (multiprobe).
Candidates are ranked by their exact inner product.

The largest inner product is a nearest-direction problem after one more component is added
to every vector so that all have the same length, and 0 to every query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.session import ensure_checkpoint_dir, ship_package

BUCKET_ROWS = 20_000
BUCKET_QUERIES = 5_000
TRIAL_QUERIES = 200


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    n, d = x.shape
    step = 1
    while step < d:
        pairs = x.reshape(n, d // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        step *= 2
    return x / math.sqrt(d)


def rotated(x: np.ndarray, table: int, function: int) -> np.ndarray:
    signs = np.random.default_rng([table, function]).choice([-1.0, 1.0], (3, x.shape[1])).astype(np.float32)
    for flip in signs:
        x = hadamard(x * flip)
    return x


def buckets(x: np.ndarray, table: int, functions: int, probes: int) -> np.ndarray:
    """For each row the ``probes`` most likely buckets of a table, best first.

    A bucket is one signed axis for each hash function. An axis loses the squared distance
    by which it falls short of the nearest one; combinations with the least total loss win.
    """
    code = np.zeros((len(x), 1), np.int64)
    loss = np.zeros((len(x), 1), np.float32)
    for function in range(functions):
        turned = rotated(x, table, function)
        m = min(probes, x.shape[1])
        size = np.abs(turned)
        axes = np.argsort(-size, axis=1, kind="stable")[:, :m]
        reach = np.take_along_axis(size, axes, 1)
        signed = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
        code = (code[:, :, None] * (2 * x.shape[1]) + signed[:, None, :]).reshape(len(x), -1)
        loss = (loss[:, :, None] + ((reach[:, :1] - reach) ** 2)[:, None, :]).reshape(len(x), -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        code, loss = np.take_along_axis(code, best, 1), np.take_along_axis(loss, best, 1)
    return code


def _lifted(x: np.ndarray, longest: float, width: int, as_query: bool) -> np.ndarray:
    """Unit vectors whose direction is nearest where the inner product is largest."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    unit = np.zeros((len(x), width), np.float32)
    unit[:, :x.shape[1]] = x / (length if as_query else longest)
    if not as_query:
        unit[:, x.shape[1]] = np.sqrt(np.maximum(1 - (length[:, 0] / longest) ** 2, 0))
    return unit


def _placed(vectors: DataFrame, longest: float, width: int, tables: int, functions: int, probes: int, as_query: bool) -> DataFrame:
    """One row for each vector, table and probed bucket."""
    def run(batches):
        for batch in batches:
            unit = _lifted(np.stack(batch["vector"]).astype(np.float64), longest, width, as_query)
            for table in range(tables):
                code = buckets(unit, table, functions, probes)
                yield pd.DataFrame({
                    "table": table, "bucket": code.ravel(), "key": np.repeat(batch["key"].to_numpy(), code.shape[1]),
                    "vector": np.repeat(batch["vector"].to_numpy(), code.shape[1])})

    return vectors.select("key", "vector").mapInPandas(run, "table int, bucket long, key long, vector array<double>")


def _best_in_bucket(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query": [], "key": [], "score": []})
        x, keys = np.stack(rows["vector"]), rows["key"].to_numpy()
        order = np.argsort(keys)
        x, keys, found = x[order], keys[order], []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            scores = np.stack(part["vector"]) @ x.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({"query": np.repeat(part["key"].to_numpy(), best.shape[1]), "key": keys[best].ravel(),
                                       "score": np.take_along_axis(scores, best, 1).ravel()}))
        return pd.concat(found)

    return search


def _search(queries: DataFrame, vectors: DataFrame, k: int, longest: float, width: int, tables: int, functions: int,
            probes: int) -> DataFrame:
    """(query, key, score) of the k best vectors in the buckets of each query.

    Buckets of more than ``BUCKET_ROWS`` vectors or ``BUCKET_QUERIES`` queries are split,
    and each part of one side meets each part of the other.
    """
    rows = _placed(vectors, longest, width, tables, functions, 1, False)
    asked = _placed(queries, longest, width, tables, functions, probes, True)
    at = ["table", "bucket"]
    sizes = rows.groupBy(*at).agg(F.count("*").alias("n")).join(asked.groupBy(*at).agg(F.count("*").alias("m")), at).select(
        *at, F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("row_parts"),
        F.ceil(F.col("m") / BUCKET_QUERIES).cast("int").alias("query_parts")).checkpoint()

    def part(n: str):
        return F.pmod(F.xxhash64("key"), F.col(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    rows = rows.join(sizes, at).select(*at, "key", "vector", part("row_parts").alias("row_part"), every("query_parts").alias("query_part"))
    asked = asked.join(sizes, at).select(*at, "key", "vector", part("query_parts").alias("query_part"), every("row_parts").alias("row_part"))
    group = [*at, "row_part", "query_part"]
    found = asked.groupBy(*group).cogroup(rows.groupBy(*group)).applyInPandas(
        _best_in_bucket(k), "query long, key long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = found.groupBy("query", "key").agg(F.max("score").alias("score"))
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def _true_neighbours(few: pd.DataFrame, vectors: DataFrame, k: int) -> pd.DataFrame:
    """(query, key, score, vector) of the k best other vectors of a few queries, each compared with all vectors."""
    asked, names = np.stack(few["vector"]), few["key"].to_numpy()

    def run(batches):
        best = None
        for batch in batches:
            keys = batch["key"].to_numpy()
            scores = asked @ np.stack(batch["vector"]).T
            scores[names[:, None] == keys] = -np.inf
            order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows = pd.DataFrame({"query": np.repeat(names, order.shape[1]), "key": keys[order].ravel(),
                                 "score": np.take_along_axis(scores, order, 1).ravel(), "vector": batch["vector"].to_numpy()[order.ravel()]})
            best = rows if best is None else pd.concat([best, rows]).sort_values("score", ascending=False).groupby("query").head(k)
        if best is not None:
            yield best[best["score"] > -np.inf]

    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = vectors.select("key", "vector").coalesce(vectors.sparkSession.sparkContext.defaultParallelism).mapInPandas(
        run, "query long, key long, score double, vector array<double>")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place").toPandas()


def _share_met(few: pd.DataFrame, true: pd.DataFrame, longest: float, width: int, tables: int, functions: int, probes: int) -> float:
    """Share of the true neighbours that lie in a bucket which their query looks into."""
    query = pd.Index(few["key"]).get_indexer(true["query"])
    asked = _lifted(np.stack(few["vector"]), longest, width, True)
    rows = _lifted(np.stack(true["vector"]), longest, width, False)
    met = np.zeros(len(true), bool)
    for table in range(tables):
        met |= (buckets(asked, table, functions, probes)[query] == buckets(rows, table, functions, 1)).any(axis=1)
    return float(met.mean())


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = 10, probes: int = 12, bucket_size: int = 500,
            recall: float = 0.9) -> DataFrame:
    """(query_id, rank, id, score): for each query the k other rows with the largest inner product.

    ``queries`` holds rows of ``embeddings``; a query never finds its own id. The number of
    hash functions per table starts from the number of vectors and ``bucket_size``. Each
    function more makes buckets smaller by a large factor, so some queries are first compared
    with all vectors, and functions are taken away until the buckets hold the share ``recall``
    of their true neighbours. Without functions the table is searched whole; so are a table
    of few vectors and queries whose buckets held fewer than k.

    Vectors that are null, zero, of another length than most, or that hold null or
    non-finite components take no part. Equal vectors are searched once: of their ids only
    the k + 1 smallest can ever be among the nearest, since ties go to the smaller id. Ids
    are whole numbers; rows with a null id take no part, and a repeated id counts once for
    each of its vectors.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
            F.col("id").isNotNull() & vector.isNotNull()
            & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
            & F.exists(vector, lambda v: v != 0))

    # Of each distinct vector keep the smallest ids; Spark cuts the groups before it shuffles them.
    smallest = Window.partitionBy("vector").orderBy("id")
    kept = usable(embeddings).distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    vectors = kept.groupBy("vector").agg(F.min("id").alias("key"), F.collect_list("id").alias("ids")).checkpoint()
    dimension = vectors.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if dimension is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    vectors = vectors.where(F.size("vector") == dimension["d"]).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    n, longest = vectors.agg(F.count("*"), F.max(length)).first()
    width = 2 ** math.ceil(math.log2(dimension["d"] + 1))
    functions = max(0, round(math.log(n / bucket_size, 2 * width) + 0.5)) if n > 4 * bucket_size else 0

    asked = usable(queries).distinct().join(vectors.select("vector", "key"), "vector")
    distinct = asked.select("key", "vector").distinct().checkpoint()
    few = distinct.orderBy(F.xxhash64("vector"), "key").limit(TRIAL_QUERIES).toPandas() if functions else []
    if len(few):
        true = _true_neighbours(few, vectors, k)
        while functions and _share_met(few, true, longest, width, tables, functions, probes) < recall:
            functions -= 1
    found = _search(distinct, vectors, k + 1, longest, width, tables if functions else 1, functions, probes if functions else 1)
    if functions:
        found = found.checkpoint()
        full = found.groupBy("query").count().where(F.col("count") > k).select(F.col("query").alias("key"))
        short = distinct.join(full, "key", "left_anti")
        if not short.isEmpty():
            rest = _search(short, vectors, k + 1, longest, width, 1, 0, 1)
            found = found.join(short.select(F.col("key").alias("query")), "query", "left_anti").union(rest)

    ids = vectors.select("key", F.explode("ids").alias("found_id"))
    pairs = asked.select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(found, "query").join(ids, "key")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return pairs.where("query_id != found_id").select(
        "query_id", F.row_number().over(order).alias("rank"), F.col("found_id").alias(id_col), "score").where(F.col("rank") <= k)
