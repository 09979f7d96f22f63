"""Mixing sources to target weights by a low-discrepancy schedule.

The schedule is a sequence of slots. Slot i maps the golden-ratio point frac(i * phi)
through the cumulative weights of the sources, so every stretch of the schedule holds the
sources in nearly the wanted proportions. Slots are ranked within their source, and the
r-th slot takes the source's r-th block: each source's documents are shuffled, laid end to
end and cut into blocks of equal word count. A source that is wanted more often than it
has blocks starts again from its first block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
GRID = 4096
SLOTS_PER_CHUNK = 8192


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """(source, source_size, target) with one row per source.

    Sources in code-point order, null last, take the weights in turn and share the total
    size by them. A target stops at ``max_repeats`` times its source's size; what is left
    over is shared again by weight. A source is at its stop exactly if the stop lies below
    its share of what the sources with a lower ratio of stop to weight leave, so one
    ordered pass over the sources replaces the repeated sharing.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.select("source", "source_size", (F.row_number().over(turn) - 1).alias("source_no")).select(
        "*", F.element_at(table, (F.col("source_no") % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("stop"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("stop") / F.col("weight"), "source_no")
    from_here = order.rowsBetween(0, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return ranked.select(
        "*", F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("stop").over(before), F.lit(0.0)).alias("stopped_before"),
        F.sum("weight").over(from_here).alias("weight_from_here"),
    ).withColumn("level", (F.col("total") - F.col("stopped_before")) / F.col("weight_from_here")).withColumn(
        "stopped", F.col("stop") <= F.col("level") * F.col("weight")
    ).withColumn("free_level", F.max(F.when(~F.col("stopped"), F.col("level"))).over(everything)).select(
        "source", "source_no", "source_size", "total",
        F.when(F.col("stopped"), F.col("stop")).otherwise(F.col("free_level") * F.col("weight")).alias("target"))


def _slots(targets: DataFrame, max_repeats: float) -> DataFrame:
    """(slot, source_no, block): the schedule."""
    spark = targets.sparkSession
    everything = Window.partitionBy()
    wanted = targets.where("blocks > 0").withColumn(
        "share", F.col("target") / F.col("source_size") * F.col("blocks"))
    ends = wanted.select("source_no", "blocks", "share", F.sum("share").over(everything).alias("all"),
                         F.sum("share").over(Window.orderBy("source_no")).alias("to"))
    ends = ends.select("source_no", "blocks", ((F.col("to") - F.col("share")) / F.col("all")).alias("from"),
                       (F.col("to") / F.col("all")).alias("to"))
    n = wanted.agg(F.sum("share")).first()[0] or 0.0
    cells = ends.select("*", F.explode(F.sequence(F.floor(F.col("from") * GRID), F.floor(F.col("to") * GRID))).alias("cell"))
    points = spark.range(round(n)).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * GRID))
    placed = points.join(cells, "cell").where("point >= from and point < to").withColumn(
        "chunk", F.floor(F.col("slot") / SLOTS_PER_CHUNK))
    chunks = placed.groupBy("source_no", "chunk").count()
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = placed.join(chunks, ["source_no", "chunk"]).withColumn(
        "turn", F.col("earlier") + F.row_number().over(inside) - 1)
    return ranked.where(F.col("turn") < F.floor(F.col("blocks") * float(max_repeats))).select(
        "slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"))


def _block_of(word: str) -> Column:
    """The block that holds a word of the source, or the one after it."""
    return F.expr(f"(({word}) * blocks + blocks - 1) div source_size")


def _cut(block: str) -> Column:
    """The first word of a block."""
    return F.expr(f"(({block}) * source_size) div blocks")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0, schedule_blocks: int = 2**18,
        least_blocks: int = 1024, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the pieces of them that the mix takes.

    Documents: (row, id, source, size, source_size, target), one row per input row, in
    which ``row`` numbers the rows of one source and place. Pieces: (slot, source_no,
    bucket, place, first_word, n_words) in schedule order, each a run of a document's
    words. Blocks hold about 1 / ``schedule_blocks`` of all words; smaller sources get
    ``least_blocks`` blocks (one per word if they have fewer words), so that rounding to
    whole slots stays below about a percent for each.

    A null text has size 0 and is never taken; null is a source of its own; repeated rows
    count each; equal inputs give equal mixes, since order depends on the rows alone.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes, weights, max_repeats)
    per_block = F.greatest(F.ceil(F.col("total") / schedule_blocks), F.lit(1))
    targets = targets.withColumn("blocks", F.least(
        F.col("source_size"), F.greatest(F.lit(least_blocks), F.ceil(F.col("source_size") / per_block)))).checkpoint()

    # Places in the shuffled order: a running total inside hash buckets, so that no source is ordered whole.
    # With sqrt(n) buckets neither the rows of a bucket nor the buckets of a source grow as fast as the corpus.
    buckets = math.isqrt(sizes.count()) + 1
    hashed = sizes.withColumn("order", F.xxhash64("id", F.lit(seed))).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    totals = hashed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("bucket").alias("in"),
                           F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size")
    placed = hashed.select(
        "*", F.row_number().over(inside).alias("place"),
        F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    ).join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))).select(
        "id", "source", "size", "bucket", "place", (F.col("bucket_start") + F.col("before")).alias("start"))
    of_source = targets.withColumnRenamed("source", "of")
    placed = placed.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of", "total").checkpoint()

    runs = placed.where("size > 0").select(
        "*", F.explode(F.sequence(F.greatest(_block_of("start") - 1, F.lit(0)), _block_of("start + size - 1"))).alias("block"))
    runs = runs.select(
        "source_no", "bucket", "place", "block", "start",
        F.greatest("start", _cut("block")).alias("from"),
        F.least(F.col("start") + F.col("size"), _cut("block + 1")).alias("to")).where("from < to")
    pieces = _slots(targets, max_repeats).join(runs, ["source_no", "block"]).select(
        "slot", "source_no", "bucket", "place", (F.col("from") - F.col("start")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("n_words"))
    return placed, pieces


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """(id, size, source_size, target, taken) of every document: what the mix takes of it."""
    placed, pieces = mix(docs, **settings)
    place = ["source_no", "bucket", "place"]
    taken = pieces.groupBy(*place).agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, place, "left").select(
        F.col("id").alias(settings.get("id_col", "doc_id")), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"))
