"""From raw documents to a training mixture.

Stages run in order, each on all that the one before it kept: toxic documents go, of each
group of near copies one stays, documents with benchmark passages go, personal data is
masked, and the rest is mixed by source. Each stage takes (spark, docs, data_dir) and
returns a DataFrame, with the columns of the documents in all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm import decontaminate, near_duplicates, personal_data, source_mix, toxicity
from riskpanel.llm.common import read
from riskpanel.session import run_folder

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the classifier, trained on the labelled ones, holds to be toxic.

    Each row is judged by its own text; null and empty texts stay, and so does everything if there are no labels.
    """
    model = toxicity.fit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "toxic")
    scored = toxicity.score_toxicity(docs, model, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that five-word shingles link at a similarity of 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data and bring the stated length in line with the text; rows are independent, null texts stay null."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mixture, each once, with its words and how many of them the mixture takes.

    A reader brings the sources to their shares by weighting or repeating a document
    ``n_words_taken / n_words`` times. Equal rows (id and text) share evenly what is taken of
    them; null and empty texts are never taken. Columns named like the two new ones are replaced.
    """
    key = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))))
    taken = source_mix.words_taken(docs.withColumn("_key", key), id_col="_key").groupBy(F.col("_key").alias("_taken")).agg(
        F.max("size").alias("_size"), F.ceil(F.sum("taken") / F.count("*")).alias("_words")).where("_words > 0")
    return docs.join(taken, key.eqNullSafe(F.col("_taken"))).withColumns(
        {"n_words": F.col("_size"), "n_words_taken": F.col("_words")}).drop("_taken", "_size", "_words")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_private),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared work folder."""
    docs, folder = read(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
