"""Toxicity by a counterfactually regularised linear classifier.

Texts are sets of hashed byte n-grams, lower-cased and with punctuation as space, so word
stems count in any language. The n-grams that differ most between toxic and other labelled
texts feed a logistic regression. Labelled texts that mention a group of people are also
scored with the group swapped for another one, and the squared change of the score is
penalised: naming a group must not move the score, only what is said.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.common import bounded_sample, slices, text_bytes
from riskpanel.session import ensure_checkpoint_dir, ship_package

GRAMS = (5, 7)
BITS = 18
SLICE_BYTES = 2_000_000
FIT_TASKS = 8
BLOCK_ROWS = 512

# Terms for groups of people; a term is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "mexican"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("immigrants", "refugees", "locals", "foreigners"), ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("muslime", "christen", "juden"), ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos"),
)

FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = 32
FOLD[48:58] = np.arange(48, 58)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case (ASCII and Latin-1 letters), other ASCII signs as spaces."""
    out = FOLD[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    out[upper] += 0x20
    return out


def grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each gram length, the hash of the gram that starts at each byte."""
    wide = folded(data).astype(np.uint32) + np.uint32(1)
    code = np.zeros(len(wide), np.uint32)
    for n in range(1, min(max(GRAMS), len(data)) + 1):
        code = code[:len(wide) - n + 1] * np.uint32(16777619) + wide[n - 1:]
        if n in GRAMS:
            yield n, (code * np.uint32(0x9E3779B1) ^ np.uint32(n * 0x1B873593)) >> np.uint32(32 - BITS)


def present(texts: pa.Array, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs without repeats; ``number`` gives each hash its feature or -1."""
    data, offsets = text_bytes(texts)
    found = [np.empty(0, np.int64)]
    for first, last in slices(offsets, SLICE_BYTES):
        part, ends = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        for n, code in grams(part):
            feature = number[code]
            at = np.flatnonzero(feature >= 0)
            row = np.searchsorted(ends, at, side="right") - 1
            inside = at + n <= ends[row + 1]
            found.append(np.unique((row[inside] + first) << 32 | feature[at[inside]]))
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Classifier:
    """The feature of each hash, the features' weights, and the bias."""

    number: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row, feature = present(texts, self.number)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(row, self.weights[feature], len(texts)), -30, 30)))


def swapped(text: str, groups: Sequence[Sequence[str]]) -> str:
    """The text with every identity term replaced by the next one of its group."""
    after = {a: b for group in groups for a, b in zip(group, (*group[1:], group[0]))}
    if after.keys().isdisjoint(re.findall(r"\w+", text.lower())):
        return text
    return re.sub(r"\b(?:" + "|".join(map(re.escape, after)) + r")\b", lambda m: after[m[0].lower()], text, flags=re.I)


def _learn(has: np.ndarray, y: np.ndarray, change: np.ndarray, ridge: float, fairness: float) -> tuple[np.ndarray, float]:
    """Newton steps for logistic loss + ridge + fairness * squared changes of the score; no penalty on the bias.

    ``has`` holds the packed features of each text and ``change`` those that swapping groups adds
    (1) or removes (-1). Only blocks of texts are unpacked, so that memory does not grow with them.
    """
    width = change.shape[1] + 1

    def blocks() -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(has), BLOCK_ROWS):
            x = np.ones((len(has[start:start + BLOCK_ROWS]), width), np.float32)
            x[:, :-1] = np.unpackbits(has[start:start + BLOCK_ROWS], axis=1, count=width - 1)
            yield slice(start, start + BLOCK_ROWS), x

    fixed = np.diag([ridge] * (width - 1) + [1e-6])
    for start in range(0, len(change), BLOCK_ROWS):
        part = change[start:start + BLOCK_ROWS].astype(np.float32)
        fixed[:-1, :-1] += fairness * (part.T @ part)
    w = np.zeros(width)
    for _ in range(12):
        slope, bend = fixed @ w, fixed.copy()
        for rows, x in blocks():
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope += (p - y[rows]) @ x
            bend += (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
        max_rows: int = 8192, features: int = 1024, ridge: float = 1.0, fairness: float = 10.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Classifier:
    """Train on at most ``max_rows`` labelled texts, chosen by the hash of their id.

    The bound keeps the training matrix (``max_rows * features``) on one machine whatever
    the size of the corpus. Without any labelled text nothing counts as toxic: every score is
    next to 0. Texts stay on the executors; the driver gets counts of n-grams
    and the numbers of the features that each text has.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    sample = bounded_sample(docs, labels, label_col, id_col, text_col, max_rows).repartition(FIT_TASKS, "id").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for label, start, end in zip(batch.column(1).to_numpy(), offsets, offsets[1:]):
                has = np.zeros(1 << BITS, bool)
                for _, code in grams(data[start:end]):
                    has[code] = True
                counts[int(label > 0.5)] += has
        code = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(code), *map(pa.array, counts[:, code])], names=["code", "other", "toxic"])

    totals = dict(sample.groupBy((F.col("label") > 0.5).cast("int")).count().collect())
    if not totals:
        return Classifier(np.full(1 << BITS, -1, np.int32), np.zeros(1), -30.0)
    parts = sample.select("text", "label").mapInArrow(count, "code int, other int, toxic int")
    grams_seen = parts.groupBy("code").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, 1 << BITS), np.int64)
    seen[:, grams_seen["code"].to_numpy()] = grams_seen["other"].to_numpy(), grams_seen["toxic"].to_numpy()
    n = [totals.get(of, 0) + 2.0 for of in (0, 1)]
    share = [(seen[of] + 1) / n[of] for of in (0, 1)]
    pooled = (seen.sum(axis=0) + 2) / sum(n)
    apart = np.abs(share[1] - share[0]) / np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / n[0] + 1 / n[1]))
    chosen = np.sort(np.argsort(-apart, kind="stable")[:features])
    number = np.full(1 << BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            other = pa.array([swapped(t, identity_terms) for t in texts], pa.string())
            dense = np.zeros((2, len(texts), len(chosen)), bool)
            for side, column in enumerate((batch.column(0), other)):
                dense[side][present(column, number)] = True
            bits = [pa.array([r.tobytes() for r in np.packbits(d, axis=1)], pa.binary()) for d in dense]
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(1), *bits], names=["id", "label", "has", "swapped_has"])

    schema = f"id {sample.schema['id'].dataType.simpleString()}, label double, has binary, swapped_has binary"
    rows = sample.select("text", "label", "id").mapInArrow(describe, schema).orderBy("id").toArrow()
    has, other = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(rows.num_rows, -1) for c in ("has", "swapped_has"))
    named = (has != other).any(axis=1)
    before, after = (np.unpackbits(x[named], axis=1, count=len(chosen)).view(np.int8) for x in (has, other))
    weights, bias = _learn(has, (rows["label"].to_numpy() > 0.5).astype(np.float64), after - before, ridge, fairness)
    return Classifier(number, weights, bias)


def score_toxicity(docs: DataFrame, model: Classifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns, and a score from 0 to 1 that grows with the likelihood of toxicity.

    Null and empty texts get the score of a text without any telling n-gram. Rows are
    scored on their own in one pass without a shuffle; a column named like ``score_col`` is
    replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
