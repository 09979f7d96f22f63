"""Benchmark passages in training texts, found by spaced seeds.

A seed is a fixed mask over a window of words: only the words at its marked positions are
hashed, so a passage still matches when words at the other positions were replaced. Seeds
of the texts are looked up among the seeds of the benchmark, and every hit is verified:
text and item are laid side by side at the hit, and the longest stretch in which the wanted
share of words agrees counts as overlap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskpanel.session import ship_package

MASKS = ("110100101", "101100011", "110001101", "100111001")
SPAN = len(MASKS[0])
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’…–—¿¡"
FILTER_BITS = 22
ITEM_TEXT_BYTES = 32_000_000
PAIRS_AT_ONCE = 20_000


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in lower case and without outer marks, and the offsets of each text."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), MARKS)
    code = np.fromiter(map(zlib.crc32, plain.cast(pa.binary()).to_pylist()), np.uint64, len(plain))
    code = np.append(code, np.uint64(0))[coded.indices.to_numpy()]
    kept = code != 0  # nothing but marks: not a word
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)).astype(np.int64)
    return code[kept], np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])].astype(np.int64)


def seeds(code: np.ndarray, mask: str) -> np.ndarray:
    """The seed that starts at each word."""
    found = np.full(max(len(code) - SPAN + 1, 0), zlib.crc32(mask.encode()), np.uint64)
    for at in (i for i, mark in enumerate(mask) if mark == "1"):
        found = (found ^ code[at:at + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


@dataclass(frozen=True)
class Benchmark:
    """Items as word hashes, and for each mask the sorted seeds with the words where they start."""

    ids: list
    code: np.ndarray
    offsets: np.ndarray
    seeds: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]


def index_items(ids: list, texts: pa.Array) -> Benchmark:
    code, offsets = word_codes(texts)
    start = np.arange(len(code) - SPAN + 1 if len(code) >= SPAN else 0)
    whole = start[np.searchsorted(offsets, start, side="right") == np.searchsorted(offsets, start + SPAN - 1, side="right")]
    indexed = []
    for mask in MASKS:
        found = seeds(code, mask)[whole]
        order = np.argsort(found, kind="stable")
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[found >> np.uint64(64 - FILTER_BITS)] = True
        indexed.append((found[order], whole[order], likely))
    return Benchmark(ids, code, offsets, tuple(indexed))


def _placements(code: np.ndarray, offsets: np.ndarray, items: Benchmark) -> np.ndarray:
    """Distinct (text, item, word of the text at which the item would start) of all seed hits."""
    found = [np.empty((0, 3), np.int64)]
    for mask, (keys, starts, likely) in zip(MASKS, items.seeds):
        seed = seeds(code, mask)
        at = np.flatnonzero(likely[seed >> np.uint64(64 - FILTER_BITS)])
        low, high = np.searchsorted(keys, seed[at], "left"), np.searchsorted(keys, seed[at], "right")
        n = high - low
        at = np.repeat(at, n)
        word = starts[np.repeat(low, n) + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)]
        text = np.searchsorted(offsets, at, side="right") - 1
        item = np.searchsorted(items.offsets, word, side="right") - 1
        inside = at + SPAN <= offsets[text + 1]
        found.append(np.stack([text, item, at - (word - items.offsets[item])], axis=1)[inside])
    return np.unique(np.concatenate(found), axis=0)


def _longest_stretch(same: np.ndarray, agreement: float) -> tuple[int, int]:
    """Start and end of the longest stretch of which at least the wanted share agrees."""
    surplus = np.concatenate([[0], np.cumsum(same)]) - agreement * np.arange(len(same) + 1)
    # For each end the first start whose surplus is not higher; the margin is for rounding.
    start = np.searchsorted(-np.minimum.accumulate(surplus), -surplus - 1e-9)
    end = int(np.argmax(np.arange(len(surplus)) - start))
    return int(start[end]), end


def overlaps(code: np.ndarray, offsets: np.ndarray, items: Benchmark, agreement: float, least_words: int) -> dict:
    """The longest overlap of each (text, item): first word in the text and in the item, words, agreeing words."""
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    placed = _placements(code, offsets, items)
    for first in range(0, len(placed), PAIRS_AT_ONCE):
        text, item, start = placed[first:first + PAIRS_AT_ONCE].T
        low = np.maximum(offsets[text] - start, 0)
        high = np.minimum(offsets[text + 1] - start, items.offsets[item + 1] - items.offsets[item])
        n = high - low
        begin = np.cumsum(n) - n
        step = np.arange(n.sum()) - np.repeat(begin, n) + np.repeat(low, n)
        same = code[np.repeat(start, n) + step] == items.code[np.repeat(items.offsets[item], n) + step]
        agreeing = np.add.reduceat(same, begin) if len(same) else np.zeros(0)
        wanted = np.minimum(least_words, items.offsets[item + 1] - items.offsets[item])
        for i in np.flatnonzero(agreeing >= agreement * wanted - 1e-9):
            a, b = _longest_stretch(same[begin[i]:begin[i] + n[i]], agreement)
            key = int(text[i]), int(item[i])
            if b - a >= wanted[i] and b - a > best.get(key, (0, 0, 0, 0))[2]:
                word = int(low[i]) + a
                best[key] = int(start[i] - offsets[text[i]]) + word, word, b - a, int(same[begin[i] + a:begin[i] + b].sum())
    return best


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size, so that each can be sent to every task."""
    ids, texts, size = [], [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col).cast("string"))
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= ITEM_TEXT_BYTES:
            yield index_items(ids, pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield index_items(ids, pa.array(texts, pa.string()))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", agreement: float = 0.8,
                  least_words: int = 13) -> DataFrame:
    """(id, item, first_word, item_word, n_words, n_same) for each document and item that overlap.

    An overlap is a stretch of at least ``least_words`` words (the whole item, if shorter)
    of which the share ``agreement`` agrees. Of several for a pair, the longest is returned.
    Items of fewer than nine words are too short to tell from chance and never match. Each
    block of the benchmark meets all documents in one pass without a shuffle. Null and empty
    texts overlap nothing; repeated rows of either table give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type, item_type = rows.schema["id"].dataType, benchmark.schema[item_id_col].dataType
    schema = (f"id {id_type.simpleString()}, item {item_type.simpleString()}, "
              "first_word long, item_word long, n_words long, n_same long")
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_id_col, item_text_col):
        found = found.union(_against(rows, spark.sparkContext.broadcast(block), schema, agreement, least_words))
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})


def _against(rows: DataFrame, items, schema: str, agreement: float, least_words: int) -> DataFrame:
    item_type = to_arrow_type(StructType.fromDDL(schema)["item"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = overlaps(*word_codes(batch.column(1)), items.value, agreement, least_words)
            pairs = sorted(best)
            columns = [batch.column(0).take(pa.array([t for t, _ in pairs], pa.int64())),
                       pa.array([items.value.ids[i] for _, i in pairs], item_type)]
            values = np.array([best[p] for p in pairs], np.int64).reshape(-1, 4)
            if pairs:
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values.T)],
                                                 names=["id", "item", "first_word", "item_word", "n_words", "n_same"])

    return rows.mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", agreement: float = 0.8, least_words: int = 13) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns; each row is judged by its own text."""
    ship_package(docs.sparkSession)
    for block in _blocks(benchmark, item_id_col, item_text_col):
        docs = _without(docs, docs.sparkSession.sparkContext.broadcast(block), text_col, agreement, least_words)
    return docs


def _without(docs: DataFrame, items, text_col: str, agreement: float, least_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[text for text, _ in overlaps(*word_codes(batch.column(text_col)), items.value, agreement, least_words)]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def sequence_of(words: Sequence[str]) -> np.ndarray:
    """Hashes of given words, as ``word_codes`` makes them."""
    return word_codes(pa.array([" ".join(words)]))[0]
