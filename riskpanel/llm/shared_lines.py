"""Removal of lines that many documents share.

Most lines of a corpus occur once, and nothing about them needs to travel. A first pass
marks the hash of every long line in a pair of bit tables, one for hashes seen once and
one for hashes seen in a second document (Bloom filters with one hash function). They are
built in segments, so that no task holds a whole table. A second pass tests every line
against the second table: only suspected repeats are shuffled, with a digest of the line,
to be counted exactly and to choose the document that keeps the line.

The tables grow with the texts up to ``MAX_BITS`` (64 MB). Beyond about 50 GB of text they
fill up and let more single lines through, which costs shuffled digests, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.common import slices
from riskpanel.session import ensure_checkpoint_dir, run_folder, ship_package

WHITE = " \t\n\v\f\r"
SEGMENT_BITS = 1 << 16
MAX_BITS = 1 << 29
HELD_PLACES = 4_000_000
BATCH_BYTES = 64 << 20


def table_bits(n_bytes: int, least: int) -> int:
    """At least four bits for each line that the texts can hold, as a power of two up to the limit."""
    return min(MAX_BITS, max(SEGMENT_BITS, 1 << int(4 * n_bytes // least).bit_length()))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of bounded size; the last column holds the texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    for start, end in slices(offsets, BATCH_BYTES):
        yield batch.slice(start, end - start)


def _long_lines(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Lines of each text, then text number, line number and key of every line with a long enough key."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    of = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), characters=WHITE))
    chosen = pc.greater_equal(pc.utf8_length(keys), least)
    mask = chosen.to_numpy(zero_copy_only=False).astype(bool)
    return counts, of[mask], number[mask], keys.filter(chosen).cast(pa.binary()).to_pylist()


def _places(keys: list[bytes], bits: int) -> np.ndarray:
    return np.fromiter(map(crc32, keys), np.uint32, len(keys)) & np.uint32(bits - 1)


def _mark(bits: int, least: int):
    """Marks of the lines seen once and seen again, by segment of the bit tables."""

    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places, n = np.unique(np.concatenate(held), return_counts=True)
        segments, starts = np.unique(places // SEGMENT_BITS, return_index=True)
        inner = (places % SEGMENT_BITS).astype(np.uint16)
        rows = [(inner[a:b].tobytes(), inner[a:b][n[a:b] > 1].tobytes())
                for a, b in zip(starts, [*starts[1:], len(places)])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(segments, pa.int32()), pa.array([r[0] for r in rows], pa.binary()),
             pa.array([r[1] for r in rows], pa.binary())], names=["segment", "seen", "again"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in _parts(batch):
                _, of, _, keys = _long_lines(part.column(0), least)
                once_a_text = np.unique(of.astype(np.uint64) << np.uint64(32) | _places(keys, bits))
                held.append((once_a_text & np.uint64(0xFFFFFFFF)).astype(np.uint32))
                n += len(held[-1])
                if n > HELD_PLACES:
                    yield from flush(held)
                    held, n = [], 0
        if n:
            yield from flush(held)

    return run


def _merge(marks: pd.DataFrame) -> pd.DataFrame:
    """One segment of the table of hashes that were seen again."""
    once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
    for seen, again in zip(marks["seen"], marks["again"]):
        seen = np.frombuffer(seen, np.uint16)
        twice[seen[once[seen]]] = True
        twice[np.frombuffer(again, np.uint16)] = True
        once[seen] = True
    return pd.DataFrame({"segment": marks["segment"].iloc[:1], "bits": [np.packbits(twice, bitorder="little").tobytes()]})


def _suspect(shared, bits: int, least: int):
    """Adds the number of lines and the suspected repeats of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for part in (p for batch in batches for p in _parts(batch)):
            counts, of, number, keys = _long_lines(part.column(2), least)
            places = _places(keys, bits)
            hits = np.flatnonzero(table[places >> 3] >> (places & 7).astype(np.uint8) & 1)
            digests = [blake2b(keys[i], digest_size=16).digest() for i in hits]
            seen: set[tuple[int, bytes]] = set()
            first = []
            for pair in zip(of[hits].tolist(), digests):
                first.append(pair not in seen)
                seen.add(pair)
            ends = np.concatenate([[0], np.cumsum(np.bincount(of[hits], minlength=len(counts)))])
            lines = pa.StructArray.from_arrays(
                [pa.array(number[hits], pa.int32()), pa.array(digests, pa.binary()), pa.array(first, pa.bool_())],
                names=["number", "digest", "first"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), pa.array(counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
                names=["row", "id", "text", "n_lines", "lines"])

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the lines of the given numbers."""
    for batch in batches:
        texts = []
        for text, gone in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
            gone = set(gone)
            texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), batch.column(2), batch.column(4)],
                                         names=["id", "text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 40,
                      least_docs: int = 5) -> DataFrame:
    """(id, text, n_lines, n_dropped) of every row, without the lines that other documents keep.

    Lines are compared without white space at their ends and without regard to the case of
    A to Z. A line of at least ``least_length`` characters that occurs in at least
    ``least_docs`` rows stays only in the row with the largest id, as often as it stands
    there; rows that share that id all keep it, and a null id counts as the smallest.
    A null or empty text is one empty line. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    bits = table_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, least_length)
    marks = docs.select("text").mapInArrow(_mark(bits, least_length), "segment int, seen binary, again binary")
    twice = np.zeros(bits // 8, np.uint8)
    for segment, part in marks.groupBy("segment").applyInPandas(_merge, "segment int, bits binary").toLocalIterator():
        at = segment * SEGMENT_BITS // 8
        twice[at:at + SEGMENT_BITS // 8] = np.frombuffer(part, np.uint8)

    folder = run_folder(spark, "shared-lines")
    suspect = _suspect(spark.sparkContext.broadcast(twice), bits, least_length)
    docs.mapInArrow(suspect, f"row long, id {id_type}, text string, n_lines long, "
                             "lines array<struct<number: int, digest: binary, first: boolean>>").write.parquet(folder)
    tested = spark.read.parquet(folder)
    lines = tested.select("row", "id", F.explode("lines").alias("line")).select("row", "id", "line.*")
    shared = lines.where("first").groupBy("digest").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(
        F.col("n") >= least_docs).checkpoint()
    # A line with a thousandth of all rows is one of a thousand at most: these go to the rows, not the rows to them.
    common = F.broadcast(shared.where(F.col("n") * 1000 >= lines.count()))
    met = lines.join(common, "digest").union(lines.join(common, "digest", "left_anti").join(shared, "digest"))
    gone = met.where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("row").agg(
        F.collect_list("number").alias("gone"), F.count("*").alias("n_dropped"))
    suspected = tested.where(F.size("lines") > 0).select("row", "id", "text", "n_lines").join(gone, "row", "left").select(
        "id", "text", "n_lines", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    cut = suspected.mapInArrow(_without, f"id {id_type}, text string, n_lines long, n_dropped long")
    single = tested.where(F.size("lines") == 0).select("id", "text", "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    return cut.union(single).withColumnRenamed("id", id_col)
