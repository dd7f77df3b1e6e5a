"""Remove passages that an earlier document already has.

A passage is a window of consecutive words. Grouping every window of a corpus is too much,
and nearly all of them occur once. So each window is stood for by the smallest hash among its
short runs of words, its anchor: equal windows have equal anchors, and neighbours mostly share
one. A first pass counts, in a count-min sketch per task, how many documents have each anchor;
the merged sketch never underestimates. A second pass groups exactly the windows whose anchor
may be in two documents, so none is lost and few are moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.mixing import word_count
from demandcast.llm.words import Powers, Texts, grams, slices
from demandcast.session import materialize

#: Words of an anchor.
ANCHOR = 10
#: The sketch: rows of 2**BITS one-byte counters, moved in parts of 2**PART_BITS.
ROWS, BITS, PART_BITS = 3, 24, 20

_MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_POWERS = Powers(0xA0761D6478BD642F)


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return (anchors * _MULTIPLIERS[row]) >> np.uint64(64 - BITS)


class Windows:
    """The windows of a slice: ``doc`` and word ``at`` which each starts, and its ``anchor``."""

    def __init__(self, texts: Texts, size: int) -> None:
        starts, bounds = texts.spans()
        self.size, self.words = size, texts.hashes(starts, lower=False)
        count = np.maximum(np.diff(bounds) - size + 1, 0)
        self.doc = np.repeat(np.arange(len(count)), count)
        self.at = np.arange(len(self.doc)) - np.repeat(np.cumsum(count) - count, count)
        self.first = self.at + bounds[self.doc]
        short = min(ANCHOR, size)
        least, _ = grams(self.words, np.array([0, len(self.words)]), short)
        width, span = 1, size - short + 1
        while width < span and len(least):
            step = min(width, span - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        self.anchor = least[self.first] if len(self.first) else np.empty(0, np.uint64)

    def document_anchors(self) -> np.ndarray:
        """Each document's anchors, once for each document."""
        new = np.ones(len(self.doc), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.doc[1:] != self.doc[:-1])
        doc, anchor = self.doc[new], self.anchor[new]
        order = np.lexsort((doc, anchor))
        doc, anchor = doc[order], anchor[order]
        new = np.ones(len(doc), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
        return anchor[new]

    def hashes(self, picked: np.ndarray) -> np.ndarray:
        """64-bit hashes of the picked windows' word sequences."""
        _POWERS.need(len(self.words) + 1)
        sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.words * _POWERS.up[: len(self.words)], out=sums[1:])
        first = self.first[picked]
        return (sums[first + self.size] - sums[first]) * _POWERS.down[first]


def anchor_sketch(docs: DataFrame, size: int) -> np.ndarray:
    """Upper bounds of the number of documents with each anchor, up to 255: ROWS x 2**BITS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((ROWS, 1 << BITS), np.uint8)
        for batch in batches:
            for texts in slices(batch.column(0)):
                anchors = Windows(texts, size).document_anchors()
                for row in range(ROWS):
                    cells, times = np.unique(_cells(anchors, row), return_counts=True)
                    sketch[row, cells] = np.minimum(sketch[row, cells] + times, 255)
        for i, part in enumerate(sketch.reshape(-1, 1 << PART_BITS)):
            if part.any():
                yield _part(i, part)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(1 << PART_BITS, np.uint16)
        for batch in batches:
            for i, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i != last and last is not None:
                    yield _part(last, total)
                    total[:] = 0
                last = i
                np.minimum(total + np.frombuffer(zlib.decompress(data.as_buffer()), np.uint8), 255, out=total)
        if last is not None:
            yield _part(last, total)

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema)
    merged = parts.repartition("part").sortWithinPartitions("part").mapInArrow(merge, schema)
    sketch = np.zeros((ROWS << BITS >> PART_BITS, 1 << PART_BITS), np.uint8)
    for i, counts in merged.toLocalIterator():  # one row for each part, however many documents
        sketch[i] = np.frombuffer(zlib.decompress(counts), np.uint8)
    return sketch.reshape(ROWS, -1)


def _part(i: int, counts: np.ndarray) -> pa.RecordBatch:
    data = zlib.compress(counts.astype(np.uint8).tobytes(), 1)
    return pa.record_batch([pa.array([i], pa.int32()), pa.array([data], pa.binary())], ["part", "counts"])


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``tag`` and word ``at`` of every window that also starts in a document with a smaller id."""
    sketch = docs.sparkSession.sparkContext.broadcast(anchor_sketch(docs, size))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sketch.value
        for batch in batches:
            for texts in slices(batch.column(2)):
                windows = Windows(texts, size)
                new = np.flatnonzero(np.diff(windows.anchor, prepend=~windows.anchor[:1]))
                often = np.ones(len(new), bool)
                for row in range(ROWS):
                    often &= counts[row, _cells(windows.anchor[new], row)] > 1
                picked = np.flatnonzero(np.repeat(often, np.diff(new, append=len(windows.anchor))))
                rows = pa.array(windows.doc[picked] + texts.first)
                found = [windows.hashes(picked).view(np.int64), batch.column(0).take(rows), batch.column(1).take(rows), windows.at[picked].astype(np.int32)]
                for i in range(0, len(picked), 1 << 16):
                    yield pa.record_batch([pa.array(c[i : i + (1 << 16)]) for c in found], ["window", "doc_id", "tag", "at"])

    rows = docs.filter("doc_id is not null").select("doc_id", "tag", "text")
    windows = rows.mapInArrow(find, "window bigint, doc_id bigint, tag int, at int")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    # stored first, so that a window of very many documents can be spread over tasks in the join
    first = materialize(first.filter("_first < _last").drop("_last"), "first_windows")
    return windows.join(first, "window").filter("_first < doc_id").select("doc_id", "tag", "at")


def drop_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut from each text the words of every ``size``-word window that a smaller doc_id has too.

    Words are compared unchanged, and windows in the texts as given, not in what is left of
    them. Returns all columns of ``docs`` with the new ``text``, and ``n_words`` (before) and
    ``n_removed``, which replace columns of that name. Text outside the cuts keeps its white space.

    A null text stays null and has no words. Rows without an id stay whole and remove nothing.
    Rows that share an id never remove words from each other.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "n_words", "n_removed")]
    tag = F.hash("text")
    found = repeated_windows(docs.select("doc_id", "text", tag.alias("tag")), size)
    cuts = found.groupBy("doc_id", "tag").agg(F.collect_set("at").alias("_cuts"))
    cuts = cuts.withColumnsRenamed({"doc_id": "_id", "tag": "_tag"})

    rows = docs.select(F.struct(*others).alias("_row"), "text", word_count(F.col("text")).alias("n_words"), "doc_id", tag.alias("tag"))
    rows = rows.join(cuts, (F.col("doc_id") == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left")
    rows = rows.select("_row", "text", "n_words", "_cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = batch.column(1), batch.column(3)
            new, removed = texts.to_pylist(), np.zeros(len(batch), np.int64)
            for i in np.flatnonzero(cuts.is_valid()):
                new[i], removed[i] = _without(texts.slice(i, 1), cuts[i].values.to_numpy(), size)
            yield pa.record_batch([batch.column(0), pa.array(new, pa.string()), batch.column(2), pa.array(removed)], ["_row", "text", "n_words", "n_removed"])

    kind = rows.schema["_row"].dataType.simpleString()
    kept = rows.mapInArrow(cut, f"_row {kind}, text string, n_words bigint, n_removed bigint")
    order = [F.col("text") if c.lower() == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return kept.select(*order, "n_words", "n_removed")


def _without(text: pa.Array, cuts: np.ndarray, size: int) -> tuple[str, int]:
    """A text without the words of its windows that start at ``cuts``, and their number."""
    (one,) = slices(text)
    starts, _ = one.spans()
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, cuts, 1)
    np.add.at(edges, cuts + size, -1)
    gone = np.cumsum(edges[:-1]) > 0
    # a cut reaches from a removed word to the next word, so the white space before it stays
    limits = np.append(starts, len(one.data))
    limits[0] = 0
    keep = np.repeat(~gone, np.diff(limits))
    return one.data[keep].tobytes().decode(), int(gone.sum())
