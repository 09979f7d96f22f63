"""Merging deliveries into a written table of current records.

The table is divided into buckets by a hash of the unit id. A delivery reads and rewrites
only the buckets that hold its units; the others keep their files. When the table outgrows
its buckets, the next merge divides it anew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskpanel.operators.pupils import LOADED_AT, UNIT
from riskpanel.sources.versions import VERSION, commits, read_versions, write_version

BUCKET = "bucket"
ROWS_PER_BUCKET = 250_000  # a task can order several buckets in memory


def bucket_of(unit: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(unit), F.lit(buckets)).cast("int")


def merge_records(spark: SparkSession, delivery: DataFrame, path: str, unit: str = UNIT, loaded_at: str = LOADED_AT,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Merge valid rows into the table at ``path`` and return it with what happened to each unit.

    Per unit the row loaded last stands; a stored row also stands against a delivered one of the
    same load time. ``change`` is ``inserted`` for a unit the table lacked, ``updated`` where the
    delivery replaced an older row, else ``kept``. Merging a delivery twice changes no row.
    """
    stored = read_versions(spark, path)
    done = commits(spark, path)
    buckets = int(done[-1].properties["buckets"]) if done else 0
    n_rows = delivery.count() + (stored.count() if stored is not None else 0)
    needed = max(1, math.ceil(n_rows / rows_per_bucket))
    divide_anew = needed > 2 * buckets
    if divide_anew:
        buckets = needed
    arrived = delivery.withColumn(BUCKET, bucket_of(unit, buckets)).withColumn("_stored", F.lit(False))
    touched = None
    if not divide_anew:
        touched = sorted(r[0] for r in arrived.select(BUCKET).distinct().collect())
        stored = stored.where(F.col(BUCKET).isin(touched))
    both = arrived
    if stored is not None:
        old = stored.drop("change").withColumn(BUCKET, bucket_of(unit, buckets)).withColumn("_stored", F.lit(True))
        both = arrived.unionByName(old)
    version = write_version(_resolve(both, unit, loaded_at), path, BUCKET, touched, {"buckets": str(buckets)})
    table = read_versions(spark, path, keep_version=True)
    change = F.when(F.col(VERSION) == version, F.col("change")).otherwise("kept")
    return table.withColumn("change", change).select(*delivery.columns, "change")


def _resolve(both: DataFrame, unit: str, loaded_at: str) -> DataFrame:
    """The standing row of each unit; one shuffle and one sort by bucket serve the choice and the write."""
    same = Window.partitionBy(BUCKET, unit).orderBy(F.col(loaded_at).desc(), F.col("_stored").desc())
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (both.repartition(BUCKET)
            .withColumn("_known", F.max("_stored").over(every))
            .withColumn("_pos", F.row_number().over(same))
            .where(F.col("_pos") == 1)
            .withColumn("change", F.when(F.col("_stored"), "kept").when(F.col("_known"), "updated").otherwise("inserted"))
            .drop("_known", "_pos", "_stored"))


def merged_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The current records at ``path``, as stored; None before the first merge."""
    table = read_versions(spark, path)
    return None if table is None else table.drop("change", BUCKET)
