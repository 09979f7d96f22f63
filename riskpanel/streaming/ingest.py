"""Streaming ingest: delivery files -> validated, current-record table, restart-safe.

Each micro-batch is validated (bad rows go to a quarantine folder keyed by the batch
id), merged with the current-record table of the previous committed batch (newest load
per unit wins) and written as the version of this batch id. A batch replayed after a
stop rewrites the same version from the same input, so the result after a restart is
the same as after an uninterrupted run. A version counts only once its commit marker
(a one-row table written after the version) exists.

Every merge rewrites the whole table once per micro-batch, so triggers should be sized
to carry large deliveries rather than a trickle of small files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskpanel.operators.pupils import split_valid, upsert_current
from riskpanel.sources.tables import SCHEMAS

def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids whose table version was completely written (read through Spark, so it
    works on any file system the cluster uses)."""
    try:
        commits = spark.read.parquet(f"{table_dir}/commits")
    except AnalysisException:
        return []
    return sorted(int(r["batch_id"]) for r in commits.select("batch_id").distinct().collect())


def read_current(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest committed version (optionally only versions of batches before ``before``)."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(SCHEMAS["pupil_results"]).parquet(f"{table_dir}/versions/batch={versions[-1]}")


def merge_batch(table_dir: str, quarantine_dir: str):
    """The ``foreachBatch`` function: validate, quarantine, upsert, write this batch's version."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, bad = split_valid(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        previous = read_current(spark, table_dir, before=batch_id)
        merged = upsert_current(previous, good)
        merged.write.mode("overwrite").parquet(f"{table_dir}/versions/batch={batch_id}")
        # the commit marker is written only after the version is complete
        marker = spark.createDataFrame([(int(batch_id),)], "batch_id long")
        marker.write.mode("overwrite").parquet(f"{table_dir}/commits/batch={batch_id}")
    return apply


def start_ingest(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str, checkpoint: str,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Stream every delivery file under ``source`` (declared schema) into the table.

    Uses an available-now trigger: all files present are processed in micro-batches of
    ``files_per_batch`` files, then the query stops; progress lives in ``checkpoint``.
    """
    reader = spark.readStream.schema(SCHEMAS["pupil_results"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        # a table stored as one file: watch its folder for files of that name
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(merge_batch(table_dir, quarantine_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
