"""Token counts from pre-token frequencies.

Most words of a corpus repeat, so a text is not tokenised as a whole. Each batch of
texts is cut into pre-tokens, every distinct pre-token is encoded once, and its number
of pieces is joined to the pre-token's occurrences in each text and summed. Token ids
never exist beyond one pre-token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import ship_package

REMEMBERED = 500_000


class PieceCounter:
    """Pieces per text by one tokenizer of the ``tokenizers`` library.

    ``known`` holds the pieces of pre-tokens seen before. It stops growing at
    ``REMEMBERED`` entries, which bounds the memory; later pre-tokens are counted anew in
    each batch, with the same result.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        apart, joined = self.encode(["b", "'s", "b 's", " b\t\n's "])[:2], self.encode(["b 's", " b\t\n's "])
        self.splits_at_space = joined == [sum(apart)] * 2

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, words: list[str]) -> np.ndarray:
        known = self.known
        new = [w for w in words if w not in known]
        fresh = dict(zip(new, self.encode(new)))
        counts = np.fromiter((known[w] if w in known else fresh[w] for w in words), np.int64, len(words))
        if len(known) < REMEMBERED:
            known.update(fresh)
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = texts.fill_null("")
        if not self.splits_at_space:  # white space belongs to tokens: a text is its only pre-token
            coded = texts.dictionary_encode()
            return self.pieces(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        words = pc.ascii_split_whitespace(texts)
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        coded = words.flatten().dictionary_encode()
        pieces = self.pieces(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        total = np.concatenate([[0], np.cumsum(pieces)])[np.concatenate([[0], ends]).astype(np.int64)]
        return np.diff(total)


_counters: dict[int, PieceCounter] = {}


def _counter(definition: str) -> PieceCounter:
    """The counter of this Python worker, which serves one task after the other."""
    key = hash(definition)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PieceCounter(definition)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row, in one pass without a shuffle.

    Counts equal the length of the library's encoding of the whole text without begin, end
    or padding tokens; special strings inside a text count as the library treats them. The
    tokenizer file is read here and sent to the tasks. A null text counts as empty (0
    tokens), a null or repeated id is kept as it is, and other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            texts = batch.column(1)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(counter.count(texts), pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counted = rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
