"""Similarity join of texts on word shingles by a MinHash LSH forest.

Texts that are equal form a class and are compared once. A class has a MinHash signature,
cut into the labels of several prefix trees; classes with the same label prefix in a tree
are candidates. Prefixes start at full depth and are shortened until the trees together
find a pair at the similarity threshold with the target recall.

Candidates that share a prefix are joined into clusters if their whole signatures agree
well enough, and inside each cluster the exact Jaccard similarity of all pairs decides.
Pairs are counted where they are compared and never become rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.common import slices
from riskpanel.llm.components import connected_components
from riskpanel.session import ensure_checkpoint_dir, run_folder, ship_package

WORDS = 5
TREES = 28
DEPTH = 7
HASHES = TREES * DEPTH
SLICE_SHINGLES = 30_000
PART_ROWS = 2_000
LABEL_ROWS = 10_000
BATCH_ROWS = 1_000
BROADCAST_ROWS = 2_000_000
COLUMNS = 4_096


def prefix_depth(similarity: float, recall: float) -> int:
    """The longest prefix at which the trees find a pair of the given similarity with the given recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity ** depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the offsets of each text; a shorter text is one run."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    code = np.fromiter(map(zlib.crc32, names), np.uint64, len(names))[coded.indices.to_numpy()]
    n = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(n)
    empty = (n == 1) & (pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False) == 0)
    empty |= pc.equal(pc.ascii_trim_whitespace(texts.fill_null("")), "").to_numpy(zero_copy_only=False)
    padded = np.concatenate([code, np.zeros(WORDS - 1, np.uint64)])
    run = np.zeros(len(code), np.uint64)
    row = np.repeat(np.arange(len(n)), n)
    for k in range(WORDS):
        word = np.where(np.arange(len(code)) + k < ends[row], padded[k:k + len(code)], 0).astype(np.uint64)
        run = (run ^ word) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(31)
    kept = np.arange(len(code)) <= np.maximum(ends - WORDS, ends - n)[row]
    kept &= ~empty[row]
    return (run[kept] >> np.uint64(32)).astype(np.uint32), np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(n)))]).astype(np.int64)


_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def signatures(run: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One byte of each of the minimum hashes of every text."""
    out = np.zeros((len(offsets) - 1, HASHES), np.uint8)
    full = np.flatnonzero(np.diff(offsets))
    run = run ^ run >> np.uint32(15)
    starts = np.append(offsets[full], len(run))
    for first, last in slices(starts, SLICE_SHINGLES):
        part, at = run[starts[first]:starts[last]], starts[first:last] - starts[first]
        for k in range(HASHES):
            least = np.minimum.reduceat(part * FACTORS[k] + SHIFTS[k], at)
            out[full[first:last], k] = least * np.uint32(0x85EBCA6B) >> np.uint32(24)
    return out


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of a[i] and b[i]; ``root`` names the least member of each component."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few texts, since every word of a batch takes several numbers of memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _signed(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            run_, offsets = shingles(batch.column(2))
            signature = [s.tobytes() if n else None for s, n in zip(signatures(run_, offsets), np.diff(offsets))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(signature, pa.binary())],
                                             names=["id", "digest", "signature"])

    return docs.select("id", "digest", "text").mapInArrow(
        run, f"id {docs.schema['id'].dataType.simpleString()}, digest string, signature binary")


def _labels(classes: DataFrame, depth: int) -> DataFrame:
    """(label, key): one row for each class and tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            s = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, TREES, DEPTH)
            label = np.tile(np.arange(TREES, dtype=np.uint64) + np.uint64(1), (len(s), 1))
            for k in range(depth):
                label = (label ^ s[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                label ^= label >> np.uint64(29)
            yield pa.RecordBatch.from_arrays([pa.array(label.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), TREES))],
                                             names=["label", "key"])

    return classes.where("signature is not null").select("key", "signature").mapInArrow(run, "label long, key long")


def _split_labels(labels: DataFrame, label_rows: int) -> DataFrame:
    """(label, key) of labels with several classes, in groups of at most about twice ``label_rows`` rows.

    A label with more classes is cut into parts, and each two parts share a label of their own, so all its classes still meet.
    """
    shared = labels.groupBy("label").agg(F.count("*").alias("n")).where("n > 1").select(
        "label", F.ceil(F.col("n") / label_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key"), "parts").cast("int")
    cut = labels.join(shared, "label").select("label", "key", "parts", part.alias("part"), F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pair = F.xxhash64("label", F.least("part", "other"), F.greatest("part", "other"))
    return cut.select(F.when(F.col("parts") == 1, F.col("label")).otherwise(pair).alias("label"), "key")


def _joined_by_signature(rows: Iterator[pd.DataFrame], least_equal: int) -> Iterator[pd.DataFrame]:
    """Edges that connect the rows of each label whose signatures agree; rows come sorted by label.

    One label is held in memory at a time; ``_split_labels`` bounds its rows.
    """
    rest = None

    def connected(part: pd.DataFrame) -> pd.DataFrame:
        label, key = part["label"].to_numpy(), part["key"].to_numpy()
        s = np.frombuffer(b"".join(part["signature"]), np.uint8).reshape(-1, HASHES)
        root, at, lag = np.arange(len(part)), np.arange(len(part)), 0
        while True:
            lag += 1
            at = at[at + lag < len(part)]
            at = at[label[at] == label[at + lag]]
            if not len(at):
                break
            open_ = at[root[at] != root[at + lag]]  # pairs already connected need no look
            same = (s[open_] == s[open_ + lag]).sum(axis=1) >= least_equal
            root = merge(root, open_[same], open_[same] + lag)
        moved = np.flatnonzero(root != np.arange(len(part)))
        return pd.DataFrame({"a": key[root[moved]], "b": key[moved]})

    for batch in rows:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(rest["label"].to_numpy(), rest["label"].iloc[-1])) if len(rest) else 0
        if last:
            yield connected(rest.iloc[:last])
            rest = rest.iloc[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield connected(rest)


def _links(similarity: float):
    """Exact comparison of the texts of one cluster (or of two parts of it)."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        sets = [np.frombuffer(s, np.uint32) for s in rows["shingles"]]
        size = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[column] > 1  # a shingle of one text alone adds to no intersection
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, [first, first + COLUMNS])
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[row[low:high], column[low:high] - first] = 1
            common += has @ has.T
        linked = common >= similarity * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(linked, False)
        part, own, other = rows["part"].to_numpy(), rows["low_part"].iloc[0], rows["high_part"].iloc[0]
        if own != other:
            linked &= part[:, None] != part
        root = merge(np.arange(len(sets)), *np.nonzero(linked))
        key = rows["key"].to_numpy()
        return pd.DataFrame({"key": key, "n_links": linked.sum(axis=1), "root": key[root]})

    return compare


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            found, offsets = shingles(batch.column(1))
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["key", "shingles"])

    return docs.select("key", "text").mapInArrow(run, "key long, shingles binary")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                  recall: float = 0.99, label_rows: int = LABEL_ROWS) -> DataFrame:
    """(id, class_id, n_links, group_id) of every row.

    ``class_id`` is the least id among rows of equal text. ``n_links`` counts the other
    distinct texts whose sets of five-word shingles have at least the given Jaccard
    similarity. ``group_id`` is the least ``class_id`` of all texts that such links
    connect; without links it is the class itself.

    A text of fewer than five words is one shingle. Null and empty texts have none: equal
    ones share a class (null counts as empty), but they link to nothing. Repeated rows and
    ids are kept, and null ids stay null. ``label_rows`` bounds the memory of a task, not the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.md5(text.cast("binary")).alias("digest"), text.alias("text"))
    signed = _signed(docs).checkpoint()
    classes = signed.groupBy("digest").agg(F.min("id").alias("class_id"), F.first("signature").alias("signature"))
    classes = classes.withColumn("key", F.monotonically_increasing_id()).checkpoint()

    labels = _labels(classes, prefix_depth(similarity, recall))
    candidates = _split_labels(labels, label_rows).join(classes.select("key", "signature"), "key")
    # Signatures estimate the similarity with this standard deviation; four of them below the threshold are let through.
    slack = 4 * (similarity * (1 - similarity) / HASHES) ** 0.5
    least_equal = int(HASHES * (similarity - slack))
    edges = candidates.repartition("label").sortWithinPartitions("label", "key").mapInPandas(
        lambda rows: _joined_by_signature(rows, least_equal), "a long, b long")
    clusters = connected_components(edges).checkpoint()

    # Texts of clusters are read again; a copy stands in for its class.
    members = clusters.join(classes, clusters["node"] == classes["key"]).select("key", "root", "digest", "class_id")
    chosen = members.select("key", F.col("digest").alias("of"), F.col("class_id").alias("from"))
    n_members = members.count()
    chosen = F.broadcast(chosen) if n_members <= BROADCAST_ROWS else chosen
    texts = docs.join(chosen, (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col("from"))).select("key", "text")
    sets = _sets(texts).dropDuplicates(["key"])
    parts = members.groupBy("root").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    split = sets.join(members.select("key", "root"), "key").join(parts, "root").withColumn(
        "part", F.pmod(F.xxhash64("key"), "parts").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = split.select("root", "key", "shingles", "part", F.least("part", "other").alias("low_part"), F.greatest("part", "other").alias("high_part"))
    linked = split.groupBy("root", "low_part", "high_part").applyInPandas(
        _links(similarity), "key long, n_links long, root long").checkpoint()
    groups = connected_components(linked.select(F.col("root").alias("a"), F.col("key").alias("b")))

    links = linked.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    known = classes.select("key", "digest", "class_id").join(links, "key", "left").join(
        groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = known.groupBy("root").agg(F.min("class_id").alias("group_id"))
    known = known.join(least, "root").select("digest", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "group_id")
    return signed.select("id", "digest").join(known, "digest").select(F.col("id").alias(id_col), "class_id", "n_links", "group_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row of each group of similar texts, the one with the least id, with all columns.

    Empty and null texts are one group. A null id counts as greater than all others. Rows are
    told apart by a number of their own, so null and repeated ids neither keep a copy nor
    remove another text; the rows are written with it first, because it may change when they
    are computed again.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "numbered")
    docs.withColumn("_row", F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                                     F.monotonically_increasing_id().alias("number"))).write.parquet(path)
    rows = spark.read.parquet(path)
    found = similar_texts(rows, "_row", text_col, **settings)
    extra = found.where(F.col("_row") != F.col("group_id")).select(F.col("_row.number").alias("_extra"))
    return rows.join(extra, F.col("_row.number") == F.col("_extra"), "left_anti").drop("_row")
