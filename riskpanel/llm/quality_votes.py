"""Text quality by a vote of the nearest labelled texts.

Texts become counts of hashed byte pairs and of repeated words, weighted by rarity and
projected onto the leading singular directions of a labelled sample (latent semantic
vectors). The sample's vectors are sent to every task, which computes exact cosines to all
of them block by block; the labels of the nearest ones are averaged by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.common import bounded_sample, slices, text_bytes
from riskpanel.session import ship_package

TERMS = 1024
REPEATS = 8
PAIR_TERM = (np.arange(65536, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % (TERMS - REPEATS)
SLICE_BYTES = 4_000_000
BLOCK = 512


def term_counts(texts: pa.Array) -> np.ndarray:
    """Rows of term counts: hashed byte pairs, then how strongly words repeat."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    counts = np.zeros((n, TERMS), np.float32)
    for first, last in slices(offsets, SLICE_BYTES):
        part = data[offsets[first]:offsets[last]]
        if len(part) > 1:
            row = np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1]))
            pair = part[:-1].astype(np.int64) * 256 + part[1:]
            same = row[:-1] == row[1:]
            key = (row[:-1] * TERMS + PAIR_TERM[pair])[same]
            counts[first:last] += np.bincount(key, minlength=(last - first) * TERMS).reshape(-1, TERMS)
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)).astype(np.int64)
    code = words.flatten().dictionary_encode().indices.to_numpy()
    row = np.repeat(np.arange(n), np.diff(np.concatenate([[0], ends])))
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == code[:-1]) & (row[1:] == row[:-1])
    share = np.bincount(row[again], minlength=n) / np.maximum(np.bincount(row, minlength=n), 1)
    # One more term for each doubling of the share of repeated words, as heavy as the rest of the text.
    steps = share[:, None] > 0.5 ** np.arange(REPEATS, 0, -1)
    counts[:, -REPEATS:] = steps * np.maximum(counts[:, :-REPEATS].max(axis=1, keepdims=True), 1)
    return counts


@dataclass(frozen=True)
class Neighbours:
    """Rarity weights, singular directions, and the labelled unit vectors with their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.rarity
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
        latent = weighted @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        scores = np.empty(len(counts))
        k = min(self.nearest, len(self.labels))
        for at in range(0, len(counts), BLOCK):
            cosines = self.project(counts[at:at + BLOCK]) @ self.vectors.T
            near = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weight = np.clip(np.take_along_axis(cosines, near, 1), 0.05, 1) ** 8
            scores[at:at + BLOCK] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(scores, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 8192, dimensions: int = 64, nearest: int = 9) -> Neighbours:
    """Latent vectors of at most ``max_rows`` labelled texts, chosen by the hash of their id.

    The bound keeps what is broadcast below ``max_rows * dimensions`` numbers at any corpus
    size. Only term counts of these texts reach the driver. Without any labelled text every
    score is 0.5.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for row in np.minimum(term_counts(batch.column(0)), 60000)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], names=["label", "counts"])

    sample = bounded_sample(docs, labels, label_col, id_col, text_col, max_rows)
    rows = sample.select("text", "label").mapInArrow(run, "label double, counts binary").toArrow()
    if not rows.num_rows:
        return Neighbours(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]), 1)
    y = rows["label"].to_numpy()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    order = np.lexsort((*counts[:, :8].T, counts.sum(axis=1), y))  # the same model whatever order the rows came in
    y, counts = y[order], counts[order]
    rarity = np.log((1 + len(y)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = np.log1p(counts) * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    model = Neighbours(rarity, directions[:, ::-1][:, :dimensions].astype(np.float32), np.empty(0), y, nearest)
    return Neighbours(rarity, model.directions, model.project(counts), y, nearest)


def score_quality(docs: DataFrame, model: Neighbours, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, the score from 0 to 1 growing with the likelihood of label 1.

    One pass without a shuffle. Null and empty texts have no terms and get the vote of
    their (arbitrary) nearest labelled texts; repeated rows get equal scores; null ids are
    kept and other columns are left out.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                scores = shared.value.vote(term_counts(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
