"""Exact removal of long repeated passages with suffix arrays.

Every string of ``LENGTH`` bytes has an anchor: the 100 bytes inside it with the least hash.
Neighbouring strings mostly share their anchor, and such a run of strings is one segment of
text. Equal strings have equal anchors, so only segments whose anchor occurs again can hold
a repeat, and all segments of one anchor go to the same shard. A shard sorts the suffixes of
its segments by Larsson-Sadakane refinement, doubling the compared length in each step and
re-sorting only suffixes that are still tied; suffixes tied at ``LENGTH`` bytes have a
common prefix of that length, which makes the string they start a repeat.

An anchor inside a very common passage can have any number of segments. They are spread over
several shards, and each shard passes on one of every different string as a sorted run of
hashes. The runs are merged range by range, so strings that occur once in each of two shards
are found as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.common import slices, text_bytes
from riskpanel.session import ensure_checkpoint_dir, ship_package

LENGTH = 400
ANCHOR = 100
STARTS = LENGTH - ANCHOR + 1
SLICE_BYTES = 1_000_000
SHARD_BYTES = 1_000_000
SHARD_ROWS = 1_000
ANCHOR_ROWS = 1_000
FILTER_WORDS = 2**20
BROADCAST_ROWS = 100_000

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


class Hashes:
    """Hashes of any substrings, from running sums of the bytes' values times powers of a base."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(pow(BASE, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0xD6E8FEB86659FD93)


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, strings, anchor hash, hash) of each run of strings with the same anchor."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # of equal hashes the first
    width = 1
    while width * 2 <= STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[STARTS - width:STARTS - width + n])
    start = np.arange(n)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.flatnonzero(start + LENGTH <= offsets[text + 1])
    if not len(inside):
        return segments(data[:0], offsets[:1])
    least, text = least[inside], text[inside]
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
    strings = np.diff(np.append(first, len(inside)))
    start = inside[first]
    anchor = anchors[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return text[first], start, strings, anchor, hashes.of(start, start + strings + LENGTH - 1)


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A table of fixed size with one bit set for each value of the only column."""
    words = hashes.toDF("hash").groupBy(F.pmod(F.shiftrightunsigned("hash", 6), F.lit(FILTER_WORDS)).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those of the table; those that are always pass."""
    hashes = hashes.view(np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(len(table))
    return (table[word.astype(np.int64)] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _only(table: np.ndarray):
    """Rows whose first column may be in the table, without that column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(maybe_in(table, batch.column(0).to_numpy())))
            if kept.num_rows:
                yield kept.select(kept.schema.names[1:])

    return run


def _each_slice(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets, SLICE_BYTES):
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def _anchors(chosen: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _only(chosen)(batches):
            for _, data, offsets in _each_slice(batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(segments(data, offsets)[3].view(np.int64))], names=["anchor"])

    return run


def _cut_segments(chosen: np.ndarray, likely: np.ndarray):
    """Segments of the chosen rows with their text, where the anchor may occur again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _only(chosen)(batches):
            for row, data, offsets in _each_slice(batch.column(1)):
                text, start, strings, anchor, own = segments(data, offsets)
                kept = np.flatnonzero(maybe_in(likely, anchor))
                parts = [data[a:a + n + LENGTH - 1].tobytes() for a, n in zip(start[kept], strings[kept])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[kept] + row)), pa.array(start[kept] - offsets[text[kept]]),
                     pa.array(anchor[kept].view(np.int64)), pa.array(own[kept].view(np.int64)), pa.array(parts, pa.binary())],
                    names=["digest", "start", "anchor", "own", "part"])

    return run


def tied_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, whether another of the given suffixes shares its first LENGTH bytes.

    Suffixes are ranked by 8 bytes, then by pairs of ranks for twice the length, and so on.
    Only suffixes that are tied with others are sorted again.
    """
    padded = np.concatenate([data, np.zeros(LENGTH, np.uint8)])
    head = np.zeros(len(data), np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | padded[k:k + len(data)]
    order = np.argsort(head, kind="stable")
    change = np.concatenate([[True], head[order][1:] != head[order][:-1]])
    rank = np.zeros(len(data) + LENGTH, np.int64)  # past the end: rank 0, before all others
    rank[order] = np.maximum.accumulate(np.where(change, np.arange(len(data)), 0)) + 1
    length = 8
    while length < LENGTH:
        step = min(length, LENGTH - length)
        tie = ~change | np.append(~change[1:], False)
        at = np.flatnonzero(tie)
        if not len(at):
            break
        suffix = order[at]
        key = rank[suffix] << 32 | rank[suffix + step]
        again = np.argsort(key, kind="stable")
        order[at], key = suffix[again], key[again]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        change[at] = new
        rank[order[at]] = np.maximum.accumulate(np.where(new, at, 0)) + 1
        length += step
    size = np.bincount(rank[starts])
    return size[rank[starts]] > 1


def _strings(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All segments in one array, the offset of each, and segment and place of every string."""
    lengths = np.array([len(p) for p in parts])
    begin = np.cumsum(lengths) - lengths
    strings = lengths - LENGTH + 1
    of = np.repeat(np.arange(len(parts)), strings)
    starts = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings) + begin[of]
    return np.frombuffer(b"".join(parts), np.uint8), begin, of, starts


def _repeats(parts: list[bytes]) -> list[np.ndarray]:
    """For each segment the (start, end) of its bytes that repeated strings cover."""
    data, begin, of, starts = _strings(parts)
    tied = tied_suffixes(data, starts)
    of, starts = of[tied], starts[tied] - begin[of[tied]]
    cut = np.concatenate([[True], (of[1:] != of[:-1]) | (starts[1:] != starts[:-1] + 1)]) if len(of) else np.zeros(0, bool)
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(of)) - 1
    spans = np.stack([starts[first], starts[last] + LENGTH], axis=1) if len(of) else np.zeros((0, 2), np.int64)
    return np.split(spans, np.searchsorted(of[first], np.arange(1, len(parts))))


def _sorted_runs(part: pd.DataFrame) -> pd.DataFrame:
    """One of every different string of a shard, as (hash, own, start), cut into as many ranges as its anchor has shards."""
    data, begin, of, starts = _strings(part["part"].tolist())
    found, first = np.unique(Hashes(data).of(starts, starts + LENGTH), return_index=True)
    own = part["own"].to_numpy()[of[first]].view(np.uint64)
    strings = np.stack([found, own, (starts[first] - begin[of[first]]).astype(np.uint64)], axis=1)
    anchor, ranges = part["anchor"].iloc[0], int(part["shards"].iloc[0])
    bounds = [r * 2**64 // ranges for r in range(1, ranges)]
    runs = np.split(strings, np.searchsorted(found, np.array(bounds, np.uint64)))
    return pd.DataFrame([(anchor, 0, None, r, run.tobytes()) for r, run in enumerate(runs) if len(run)],
                        columns=["anchor", "own", "spans", "range", "run"])


def _merge_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of one range of hashes that several shards of the anchor hold."""
    strings = np.frombuffer(b"".join(rows["run"]), np.uint64).reshape(-1, 3)
    _, at, times = np.unique(strings[:, 0], return_inverse=True, return_counts=True)
    own, start = strings[times[at] > 1, 1:].view(np.int64).T
    found = pd.DataFrame({"own": own, "spans": np.stack([start, start + LENGTH], axis=1).tolist()})
    found = found.groupby("own", as_index=False).agg({"spans": list}).astype({"spans": object})
    return found.assign(anchor=rows["anchor"].iloc[0])[["anchor", "own", "spans"]]


def _compare_shard(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among the different segments of each shard; rows come sorted by shard.

    Shards of an anchor that has several also give their sorted runs of strings.
    """
    waiting, size = [], 0

    def compared(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        spans = _repeats(part["part"].tolist())
        found = part[["anchor", "own"]].assign(spans=[s.tolist() for s in spans], range=0, run=None)
        yield found[found["spans"].map(len) > 0]
        for _, shard in part[part["shards"] > 1].groupby("shard"):
            yield _sorted_runs(shard)

    for batch in (part.iloc[at:at + SHARD_ROWS] for part in rows for at in range(0, len(part), SHARD_ROWS)):
        waiting.append(batch)
        size += batch["part"].map(len).sum()
        if size >= SHARD_BYTES:
            held = pd.concat(waiting, ignore_index=True)
            last = int(np.searchsorted(held["shard"].to_numpy(), held["shard"].iloc[-1]))
            if last:
                yield from compared(held.iloc[:last])
            waiting = [held.iloc[last:].reset_index(drop=True)]
            size = waiting[0]["part"].map(len).sum()
    if waiting and len(held := pd.concat(waiting, ignore_index=True)):
        yield from compared(held)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered bytes of each text."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, at, runs, removed = (text or "").encode(), hashlib.sha256(), 0, 0, 0
            rest, end = [], -1
            for a, b in sorted(map(tuple, spans)):
                if a > end:
                    runs += 1
                    rest.append(data[at:a])
                    removed += b - a
                    end = at = b
                elif b > end:
                    removed += b - end
                    end = at = b
            rest.append(data[at:])
            for piece in rest:
                kept.update(piece)
            out.append((removed, runs, kept.hexdigest(), b"".join(rest)))
        columns = list(zip(*out)) if out else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.string()), pa.array(columns[3], pa.binary())],
            names=["digest", "n_removed", "n_spans", "kept_sha256", "kept"])


def _small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its rows are few; otherwise Spark joins by shuffling."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _partly_repeated(distinct: DataFrame, anchor_rows: int) -> DataFrame:
    """(anchor, own, spans) of segments that share a string with another segment of their anchor."""
    common = distinct.groupBy("anchor").count().where(F.col("count") > anchor_rows).select(
        F.col("anchor").alias("common"), F.ceil(F.col("count") / anchor_rows).alias("shards")).checkpoint()
    shards = distinct.join(_small(common), F.col("anchor") == F.col("common"), "left").withColumn(
        "shards", F.coalesce("shards", F.lit(1)))
    shard = F.when(F.col("shards") == 1, F.col("anchor")).otherwise(
        F.xxhash64("anchor", F.pmod(F.xxhash64("own"), "shards")))
    compared = shards.select(shard.alias("shard"), "shards", "anchor", "own", "part").repartition("shard").sortWithinPartitions(
        "shard", "own").mapInPandas(
            _compare_shard, "anchor long, own long, spans array<array<long>>, range long, run binary").checkpoint()
    across = compared.where("run is not null").groupBy("anchor", "range").applyInPandas(
        _merge_runs, "anchor long, own long, spans array<array<long>>")
    return compared.where("run is null").select("anchor", "own", "spans").union(across)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True,
                   anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row.

    Texts are taken as UTF-8 bytes. Every byte covered by a string of 400 bytes that also
    starts anywhere else, in the same text or another, is removed; ``kept`` holds the other
    bytes (left out without ``keep_text``), which may cut a character. Null counts as empty.
    A text of 400 bytes or more that occurs in several rows goes wholly in each of them.
    ``anchor_rows`` bounds the segments of one anchor in a shard, not the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    text: Column = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))
    sizes = docs.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("sha256"),
                        *([F.col("text").cast("binary").alias("whole")] if keep_text else [])).checkpoint()
    copied = sizes.groupBy(F.col("digest").alias("copied")).agg(F.count("*").alias("n")).where("n > 1").checkpoint()

    # One row of every text is compared. The bit tables choose texts where they are read, so none is shuffled or
    # broadcast for it. A copy that shares its bit with a chosen row is compared as well, which changes no result.
    row = F.xxhash64("digest", "id")
    long = F.octet_length("text") >= LENGTH
    chosen = bit_table(sizes.where(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(F.min("id").alias("id")).select(row))
    once = docs.where(long).select(row.alias("row"), "digest", "text")

    # A fixed-size bit table of the anchors that occur again; anchors that only share a bit do no harm.
    again = once.mapInArrow(_anchors(chosen), "anchor long").groupBy("anchor").count().where("count > 1")
    found = once.mapInArrow(_cut_segments(chosen, bit_table(again.select("anchor"))),
                            "digest string, start long, anchor long, own long, part binary").checkpoint()

    # Segments that are equal as a whole need no comparison; one of each is compared with the others of its anchor.
    same = ["anchor", "own"]
    partly = _partly_repeated(found.groupBy(*same).agg(F.first("part").alias("part")), anchor_rows)
    whole = found.groupBy(*same).agg(F.count("*").alias("n"), F.first(F.octet_length("part")).alias("size")).where("n > 1").select(
        *same, F.array(F.array(F.lit(0).cast("long"), F.col("size").cast("long"))).alias("spans"))
    spans = found.select("digest", "start", *same).join(whole.union(partly), same).select(
        "digest", F.transform("spans", lambda s: F.transform(s, lambda x: x + F.col("start"))).alias("spans"))
    spans = spans.groupBy(F.col("digest").alias("of")).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = spans.join(copied, F.col("of") == F.col("copied"), "left_anti").checkpoint()
    # Only texts that may lose something meet the spans, which are too many to be broadcast.
    changing = docs.where(long).select(F.xxhash64("digest").alias("key"), "digest", "text").mapInArrow(
        _only(bit_table(spans.select(F.xxhash64("of")))), "digest string, text string")
    changed = changing.join(spans, F.col("digest") == F.col("of")).select("digest", "text", "spans").mapInArrow(
        _remove, "digest string, n_removed long, n_spans long, kept_sha256 string, kept binary")

    # Rows of texts that occur several times need nothing from the comparison, so a common text burdens no join.
    sizes = sizes.join(_small(copied), F.col("digest") == F.col("copied"), "left")
    single = sizes.where("n is null").join(changed if keep_text else changed.drop("kept"), "digest", "left")
    result = single.unionByName(sizes.where("n is not null"), allowMissingColumns=True)
    gone = F.col("n").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return result.select(
        F.col("id").alias(id_col), "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
        *([F.when(gone, F.lit(b"")).otherwise(F.coalesce("kept", "whole")).alias("kept")] if keep_text else []))
