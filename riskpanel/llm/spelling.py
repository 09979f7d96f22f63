"""Groups spelling variants: words one edit apart, each led to its more frequent form.

Comparing every word with every other is out of the question, and the neighbourhood of a
word over a full alphabet is large. So letters are hashed to a few symbols. Two words one
edit apart are then equal or one edit apart as reduced words too, and the whole
neighbourhood of a reduced word is small. It is generated as hashes, never as strings
(a polynomial hash of an edited word follows from sums over its parts), so that long
words cost in proportion to their length. Neighbours are joined to the reduced vocabulary,
and the pairs that meet are verified on the original words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.common import slices
from riskpanel.session import ensure_checkpoint_dir, ship_package

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 8
HELD_WORDS = 500_000
# Bits of the table of reduced words that are tested before a neighbour is sent anywhere (16 MB).
TABLE_BITS = 27
BATCH_LETTERS = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of every run of letters, A to Z in lower case, that is long and frequent enough."""
    runs = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                             names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in pc.ascii_lower(batch.column(0).fill_null("")):
                held.update(runs.findall(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Reduced:
    """The words of a batch over the reduced alphabet, as sums from which the hash of any edit follows."""

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.of = np.repeat(np.arange(len(words)), lengths)
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(points)) - starts[self.of]
        self.symbol = (points * BASE >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
        powers = np.full(int(lengths.max(initial=0)) + 1, BASE)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        self.power, self.end_power = powers[place], powers[lengths]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.symbol * self.power, dtype=np.uint64)])
        self.before = sums[:-1] - sums[starts][self.of]
        self.hashes = sums[starts + lengths] - sums[starts]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word number, hash) of the word itself and everything one edit away, each once."""
        symbol, power, before, whole = self.symbol, self.power, self.before, self.hashes[self.of]
        yield np.arange(len(self.hashes)), self.hashes
        # Deleting any of several equal neighbours, or inserting one more anywhere among them, gives the same word.
        last = np.ones(len(symbol), bool)
        last[:-1] = (symbol[1:] != symbol[:-1]) | (self.of[1:] != self.of[:-1])
        yield self.of[last], (before + (whole - before - symbol * power) * INVERSE)[last]
        for other in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
            differs = symbol != other
            yield self.of[differs], (whole + (other - symbol) * power)[differs]
            yield self.of[differs], (before + other * power + (whole - before) * BASE)[differs]
            yield np.arange(len(self.hashes)), self.hashes + other * self.end_power


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, words) in parts of bounded length."""
    for batch in batches:
        words = batch.column(1).to_pylist()
        offsets = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
        for start, end in slices(offsets, BATCH_LETTERS):
            yield batch.column(0).slice(start, end - start), words[start:end]


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words in _batches(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.string()), pa.array(Reduced(words).hashes.view(np.int64))],
                                         names=["id", "word", "reduced"])


def _meet(shared):
    """(id, reduced) of the neighbours that the table of reduced words may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for ids, words in _batches(batches):
            ids = ids.to_numpy()
            for of, hashes in Reduced(words).neighbours():
                bit = hashes >> np.uint64(64 - TABLE_BITS)
                hits = table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
                yield pa.RecordBatch.from_arrays([pa.array(ids[of[hits]]), pa.array(hashes[hits].view(np.int64))],
                                                 names=["id", "reduced"])

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(id, near_id) of all words exactly one inserted, deleted or replaced letter apart, both ways.

    ``vocabulary`` holds (id, word, reduced), with the word's hash over the reduced alphabet.
    """
    spark = vocabulary.sparkSession
    bit = F.shiftrightunsigned("reduced", 64 - TABLE_BITS)
    words = vocabulary.groupBy(F.shiftrightunsigned(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(reduced, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    met = vocabulary.select("id", "word").mapInArrow(_meet(spark.sparkContext.broadcast(table)), "id long, reduced long")
    pairs = met.join(vocabulary.select("reduced", F.col("id").alias("near_id"), F.col("word").alias("near")), "reduced")
    pairs = pairs.where("id != near_id").join(vocabulary.select("id", "word"), "id")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("id", "near_id").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root_id) at the end of each chain of forms; every round doubles the steps taken."""
    state = forms.select("id", F.col("form_id").alias("root_id")).checkpoint()
    while True:
        ahead = state.select(F.col("id").alias("via"), F.col("root_id").alias("further"))
        state = state.join(ahead, F.col("root_id") == F.col("via"), "left").select(
            "id", F.coalesce("further", "root_id").alias("root_id"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if state.where("moved").isEmpty():
            return state.select("id", "root_id")
        state = state.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3,
                      ratio: float = 2.0) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word of the texts.

    ``n`` counts the word, ``n_near`` the words one edit away. ``form`` is the most frequent
    of these (ties: first by code points) if it is at least ``ratio`` times as frequent,
    else null, and ``form_n`` its count; ``root`` is where following forms ends, or the word
    itself. Null and empty texts hold no words; other columns play no part.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_words(docs, text_col, least_length, least_count).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    vocabulary = counts.select("id", "word").mapInArrow(_reduce, "id long, word string, reduced long").checkpoint()
    near = near_words(vocabulary).join(counts.select(F.col("id").alias("near_id"), F.col("word").alias("form"),
                                                     F.col("n").alias("form_n")), "near_id")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form", "near_id")).alias("best"))
    forms = counts.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= ratio * F.col("n"), F.struct(
            F.col("best.form").alias("word"), (-F.col("best.col1")).alias("n"), F.col("best.near_id").alias("id"))).alias("form")).checkpoint()
    roots = _roots(forms.where("form is not null").select("id", F.col("form.id").alias("form_id")))
    roots = roots.join(counts.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return forms.join(roots, "id", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))
