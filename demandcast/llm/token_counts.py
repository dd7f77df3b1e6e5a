"""Token counts of whole texts for a SentencePiece model, without encoding every text.

A text's pieces never join a character to a space that follows it, if no vocabulary entry
does. The text then falls apart before each run of spaces, and its count is the sum over
these parts. Which vocabulary entries stay whole when encoded alone is settled once, ahead
of the job: parts equal to one of them count 1 without any merging. Only other parts go
through the library, each distinct one once per batch, and recent ones are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts remembered by a worker at most; then it starts afresh.
REMEMBERED = 700_000
#: Longer parts are not remembered.
LONGEST = 64

_SPACE = "▁"  # the model's sign for a space
_RUN = re.compile(" +[^ ]*")


def whole_tokens(model: bytes) -> frozenset[str]:
    """Strings that, after a space, encode as a single token.

    Raises ValueError if some vocabulary entry has a space after another character,
    since counts of parts would then not add up.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces):
        raise ValueError("the vocabulary has entries that reach over a space")
    alone = [p[1:] for p in pieces if p[0] == _SPACE and _SPACE not in p[1:] and len(p) > 1]
    return frozenset(s for s, ids in zip(alone, library.encode(alone, num_threads=1)) if len(ids) == 1)


class PartCounter:
    """Counts tokens of texts as sums over their parts."""

    def __init__(self, model: bytes, whole: frozenset[str]) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = whole
        self.known: dict[str, int] = dict.fromkeys(whole, 1)

    def _learn(self, parts: set[str]) -> dict[str, int]:
        """Token counts of the parts, each given without its first space."""
        new = [p for p in parts if p not in self.known]
        # "x" before trailing spaces keeps the library from reading them as an empty text
        bare = [i for i, p in enumerate(new) if not p.strip(" ")]
        counts = [len(ids) for ids in self.library.encode(new, num_threads=1)]
        for i in bare:
            counts[i] = len(self.library.encode("x " + new[i])) - len(self.library.encode("x"))
        found = dict(zip(new, counts))
        if len(self.known) + len(found) > REMEMBERED + len(self.whole):
            self.known = dict.fromkeys(self.whole, 1)
        self.known.update((p, n) for p, n in found.items() if len(p) <= LONGEST)
        return found

    def count(self, texts: list[str]) -> list[int]:
        split = []
        for text in texts:
            text = text.replace(_SPACE, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append([run[1:] for run in _RUN.findall(" " + text)] if text else [])
            else:
                split.append(text.split(" ") if text else [])
        known = self.known
        parts = set().union(*split)
        found = self._learn(parts)
        if found:
            known = {p: found[p] if p in found else known[p] for p in parts}
        return [sum(map(known.__getitem__, parts)) for parts in split]


def count_tokens(
    docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", most: int = 4096
) -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes``, ``n_tokens`` and whether that is over ``most``.

    Counts are those of the library for the whole text, without begin or end tokens. A null
    or empty text has 0 bytes and 0 tokens. Repeated rows each get their row. Other columns
    of ``docs`` are not read.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PartCounter(*shared.value)
        for batch in batches:
            texts = batch.column(1).fill_null("") if batch.column(1).null_count else batch.column(1)
            counts: list[int] = []
            for i in range(0, len(texts), 256):
                counts += counter.count(texts.slice(i, 256).to_pylist())
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.record_batch([batch.column(0), sizes, pa.array(counts, pa.int64())], ["_key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        run, f"_key {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.select(F.col("_key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > most).alias("over_limit"))
