"""Mix sources to target shares with a low-discrepancy schedule of equal-token blocks.

The documents of each source are shuffled once by hash and laid end to end; that stream of
words is cut into blocks of equal length. Multiples of the golden ratio, taken modulo 1 and
mapped through the sources' cumulative shares, say which source fills each slot of the mix, so
every stretch of the mix is close to the target shares. The r-th slot of a source takes
its r-th block, starting over after the last. A source's last slot is cut where the target
is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import materialize

#: Words of a block, where the tables are large enough for MIN_SLOTS slots for each source.
BLOCK_WORDS = 1 << 16
MIN_SLOTS = 1024
#: Rows that share one window when running totals are built.
CHUNK_ROWS = 5_000
WORD = r"[^\x20\x09-\x0D]+"

_GOLDEN = 11400714819323198485  # 2**64 divided by the golden ratio


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by weight; no source gets over ``most`` times its size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    left, free = float(sum(sizes)), set(range(len(sizes)))
    out = [0.0] * len(sizes)
    while free:
        scale = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * scale > most * sizes[i]]
        if not full:
            for i in free:
                out[i] = weights[i] * scale
            break
        for i in full:
            out[i] = float(most * sizes[i])
            left -= out[i]
            free.discard(i)
    return out


def running_total(df: DataFrame, keys: list[str], chunk: Column, order: list[Column], value: str) -> DataFrame:
    """Add ``_before``: the sum of ``value`` over the key's earlier rows, by chunk and then ``order``.

    Only chunk totals meet in one window for a key, so a key may hold most of the rows.
    """
    rows = df.withColumn("_chunk", chunk)
    by = Window.partitionBy(*keys).orderBy("_chunk")
    ahead = rows.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_sum"))
    ahead = ahead.select(*keys, "_chunk", (F.sum("_sum").over(by) - F.col("_sum")).alias("_ahead"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_before", F.sum(value).over(within) - F.col(value))
    return rows.join(ahead, [*keys, "_chunk"]).withColumn("_before", F.col("_before") + F.col("_ahead")).drop("_ahead", "_chunk")


@dataclass
class Mix:
    """``docs``: a row per document with what the mix takes of it; ``slots``: the mix in order."""

    docs: DataFrame
    slots: DataFrame


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    most: float = 3.0,
    block_words: int = BLOCK_WORDS,
) -> Mix:
    """Plan a mix as long as all ``docs`` together whose sources have the shares ``weigh`` asks for.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. ``weigh`` gets the
    sources by code point, null last, and returns their weights. The result's ``docs`` has doc_id,
    text_hash, size (words), source_size, target (words, of the source) and taken (words, repeats
    counted, at most ``most`` times size). ``slots`` has slot, source, block, first_word, words: the
    slot is filled with that part of the source's shuffled stream of words.

    A null source is a source of its own. Null and empty texts have size 0 and are never taken.
    Equal rows stay separate documents. Sources are listed on the driver: one row for each.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), "mix_sizes"
    )
    totals = {r[0]: (r[1], r[2]) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s][0] for s in sources]
    weights = weigh(sources)
    if len(weights) != len(sources) or any(not w > 0 for w in weights):
        raise ValueError("every source needs a weight above 0")
    targets = share_targets(sizes, weights, most)
    rows = sum(n for _, n in totals.values())
    block = max(1.0, min(float(block_words), sum(sizes) / (MIN_SLOTS * max(1, len(sources)))))
    blocks = [max(1, round(n / block)) for n in sizes]
    plan = spark.createDataFrame(
        [(i, s, n, t, b) for i, (s, n, t, b) in enumerate(zip(sources, sizes, targets, blocks))],
        "_source int, source string, source_size long, target double, _blocks long",
    )

    slots = _schedule(spark, sizes, targets, blocks).join(plan, "_source")
    first = lambda k: F.floor(k * F.col("source_size") / F.col("_blocks"))
    slots = slots.withColumn("block", F.col("_before") % F.col("_blocks"))
    slots = slots.withColumn("first_word", first(F.col("block")))
    # words of the source's earlier slots: whole rounds of all blocks, then this round's blocks
    earlier = F.floor(F.col("_before") / F.col("_blocks")) * F.col("source_size") + F.col("first_word")
    room = F.round("target").cast("long") - earlier
    slots = slots.withColumn("words", F.least(first(F.col("block") + 1) - F.col("first_word"), room)).filter("words > 0")

    stream = running_total(
        sized.join(plan, sized.source.eqNullSafe(plan.source)).drop(plan.source),
        ["_source"],
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(math.ceil(rows / CHUNK_ROWS) or 1)),
        [F.xxhash64("doc_id", F.lit(2)), F.col("doc_id"), F.col("text_hash")],
        "size",
    )
    at = lambda word: F.floor(((word + 1) * F.col("_blocks") - 1) / F.col("source_size"))
    last = F.col("_before") + F.col("size") - 1
    pieces = stream.filter("size > 0").withColumn("block", F.explode(F.sequence(at(F.col("_before")), at(last))))
    uses = slots.groupBy("_source", "block", "first_word", "words").agg(F.count("*").alias("_times"))
    overlap = F.least(F.col("_before") + F.col("size"), F.col("first_word") + F.col("words")) - F.greatest("_before", "first_word")
    columns = ["doc_id", "text_hash", "source", "size", "source_size", "target"]
    taken = (
        pieces.join(uses, ["_source", "block"], "left")
        .groupBy(*columns, "_before")
        .agg(F.coalesce(F.sum(F.greatest(overlap, F.lit(0)) * F.col("_times")), F.lit(0)).cast("long").alias("taken"))
        .select(*columns, "taken")
    )
    empty = stream.filter("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    return Mix(taken.unionByName(empty), slots.select("slot", "source", "block", "first_word", "words"))


def _schedule(spark, sizes: list[int], targets: list[float], blocks: list[int]) -> DataFrame:
    """``slot``, ``_source`` and the number of the source's earlier slots, ``_before``."""
    need = np.array([t * b / n if n else 0.0 for n, t, b in zip(sizes, targets, blocks)])
    used = np.flatnonzero(need)
    if not len(used):
        return spark.createDataFrame([], "slot long, _source int, _before long")
    edges = np.cumsum(need[used]) / need.sum()
    # The points in any interval differ from its share by a few times log(slots) at most.
    spare = 4 * math.log2(need.sum() + 2) + 4
    total = math.ceil(need.sum() * (1 + spare / need[used].min()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy().astype(np.uint64)
            point = (slot * np.uint64(_GOLDEN)).astype(np.float64) / 2.0**64
            source = used[np.minimum(np.searchsorted(edges, point, "right"), len(used) - 1)]
            yield pa.record_batch([batch.column(0), pa.array(source, pa.int32())], ["slot", "_source"])

    slots = spark.range(total).mapInArrow(fill, "slot bigint, _source int").withColumn("_one", F.lit(1).cast("long"))
    return running_total(slots, ["_source"], F.floor(F.col("slot") / CHUNK_ROWS), [F.col("slot")], "_one").drop("_one")
