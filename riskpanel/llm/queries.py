"""Jobs over the tables of a folder, each one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.llm import (
    decontaminate, main_text, near_duplicates, nearest_vectors, personal_data, quality_votes, repeated_passages,
    shared_lines, source_mix, token_counts, toxicity)
from riskpanel.llm.common import held_out, read


CUT = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its nearest labelled texts; a fifth of the labels is kept for evaluation."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    aside = held_out("doc_id", 5, 0)
    model = quality_votes.fit(docs, labels.where(~aside), "quality")
    return quality_votes.score_quality(docs, model).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of equal texts, number of similar other texts, and linked group of every document."""
    return near_duplicates.similar_texts(read(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the longest passage for each pair."""
    return decontaminate.find_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is kept for evaluation."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    aside = held_out("doc_id", 4, 2)
    model = toxicity.fit(docs, labels.where(~aside), "toxic")
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return source_mix.words_taken(read(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and the places of all spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.joined(F.col("strict")), 256).alias("base_sha256"),
                        personal_data.joined(F.col("spans")).alias("spans"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing all repeated strings of 400 bytes takes from every document."""
    return repeated_passages.remove_repeats(read(spark, data_dir, "documents"), keep_text=False)


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing the lines of five or more documents takes from every document but the last that holds them."""
    kept = shared_lines.drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# Reference SQL (DuckDB) of the shared line job.
SHARED_LINES_SQL = r"""
with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as number
  from documents),
keyed as (
  select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines),
shared as (
  select key, max(doc_id) as keeper from keyed where length(key) >= 40
  group by key having count(distinct doc_id) >= 5)
select doc_id, count(*) as n_lines, count(*) filter (where keeper <> doc_id) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by number) filter (where keeper is null or keeper = doc_id), '')) as kept_sha256
from keyed left join shared using (key) group by doc_id
"""
