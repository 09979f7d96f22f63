"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text falls into the held-out fold."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array (no copy), and the offsets of each text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, max_bytes: int) -> list[tuple[int, int]]:
    """Consecutive ranges of texts of about max_bytes each; a longer text stands alone."""
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[cuts[-1]] + max_bytes, side="right")) - 1
        cuts.append(max(end, cuts[-1] + 1))
    return list(zip(cuts, cuts[1:]))


def bounded_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                   max_rows: int) -> DataFrame:
    """(id, text, label) of at most ``max_rows`` labelled rows, chosen by the hash of their id.

    The ids are chosen from the label table first, so that only they are sent to the texts.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("chosen_id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("chosen_id"), "chosen_id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen_id")).select("id", "text", "label")
