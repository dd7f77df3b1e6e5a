"""Find benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: each number, unit and name becomes a placeholder of its type,
one word for one word. Names show only by their case, so a second form keeps them as words: it
finds copies in capitals or small letters. Windows of both forms are hashed and joined with those of the
benchmark. Where one agrees, document and question are laid over each other: a run of equal
words counts as far as each value in the question's slots is always replaced by the same value in it.
Placeholders alone prove nothing, or any table of numbers would hold any other: windows with hardly any
ordinary words are hashed with their values, and at most half the words of a run may have been replaced.
Everything is a Spark column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.joins import sized
from demandcast.session import materialize

#: Words of a window; documents have one at every STRIDE-th word, the benchmark at every word.
WINDOW, STRIDE = 8, 5
#: A run of so many words that are equal in one form always holds a window of the document.
RUN = WINDOW + STRIDE - 1
#: Different ordinary words that a window needs to be compared as a template.
ORDINARY = 2
SLOTS = ("0num", "0name", "0unit")
UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent|degrees?"


def plain(text: Column) -> Column:
    """The text with single spaces between its words."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\p{Z}]+", " "))


def words_of(text: Column) -> Column:
    """The words of a ``plain`` text in lower case without signs."""
    return F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N} ]+", ""), " ")


def template(text: Column, names: bool = True) -> Column:
    """As ``words_of``, with numbers, units and, with ``names``, names replaced."""
    text = F.regexp_replace(text, r"(?<![^ ])[^\p{L}\p{N} ]*\p{N}[^ ]*", "0num")
    text = F.regexp_replace(text, rf"0num (?i:{UNITS})(?![\p{{L}}\p{{N}}])", "0num 0unit")
    if names:
        text = F.regexp_replace(text, r"(?<=[^ .!?:] )\p{Lu}[\p{Ll}\p{M}]+", "0name")
    return words_of(text)


def windows(rows: DataFrame, key: str, stride: int) -> DataFrame:
    """``key``, ``at`` (from 1) and ``window`` hash for the first word of each window of the plain text _text."""
    # words are columns of their own, or every window would make them anew
    text = F.col("_text")
    rows = rows.select(key, template(text).alias("_words"), template(text, names=False).alias("_cased"), words_of(text).alias("_plain"))
    slots = F.array(*map(F.lit, ("", *SLOTS)))

    def hashed(words: str, at: Column) -> Column:
        window = lambda name: F.slice(name, at, F.lit(WINDOW))
        return F.xxhash64(F.when(F.size(F.array_except(window(words), slots)) >= ORDINARY, window(words)).otherwise(window("_plain")))

    starts = F.sequence(F.lit(1), F.size("_words") - WINDOW + 1, F.lit(stride))
    both = F.transform(starts, lambda at: F.struct(at.alias("at"), hashed("_words", at).alias("a"), hashed("_cased", at).alias("b")))
    rows = rows.select(key, F.explode(F.when(F.size("_words") >= WINDOW, both)).alias("_w")).select(key, "_w.*")
    return rows.select(key, "at", F.explode(F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))).alias("window"))


def longest_run(words: Column) -> Column:
    """``first``, ``last`` and ``size`` of the longest run of ``words`` (equal, at, clash) that are equal and
    don't follow their ``clash``, the last place where the same value was replaced otherwise."""

    def step(s: Column, w: Column) -> Column:
        first = F.when(w["equal"], F.greatest(s["first"], w["clash"] + 1)).otherwise(w["at"] + 1)
        here = F.struct((w["at"] - first + 1).alias("size"), first.alias("first"), w["at"].alias("last"))
        return F.struct(first.alias("first"), F.when(here["size"] > s["best"]["size"], here).otherwise(s["best"]).alias("best"))

    none = F.struct(F.lit(0).alias("size"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    return F.aggregate(words, F.struct(F.lit(0).alias("first"), none.alias("best")), step, lambda s: s["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, run: int = RUN) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    They share a run of at least ``run`` words (RUN is the least), in which equal slot values
    of the item are equal in the document too, and at least half of its words are the item's own.
    Returns doc_id, item_id, words (the longest run) and changed (slots with other values in it).
    Null, empty and shorter texts match nothing. Rows without an id are left out; rows that
    repeat an id count as one document.
    """
    if run < RUN:
        raise ValueError(f"runs of fewer than {RUN} words can be missed")
    items = benchmark.filter("item_id is not null").select("item_id", plain(F.col("text")).alias("_item"))
    items = items.withColumn("_words", template(F.col("_item"))).withColumn("_cased", template(F.col("_item"), names=False))
    parts = materialize(windows(items.withColumnRenamed("_item", "_text"), "item_id", 1).withColumnRenamed("at", "_item_at"), "item_windows")

    rows = docs.filter("doc_id is not null").select("doc_id", "text")
    found = rows.select("doc_id", plain(F.col("text")).alias("_text"))
    found = windows(found, "doc_id", STRIDE).join(sized(parts), "window").select("doc_id", "item_id", (F.col("at") - F.col("_item_at")).alias("shift"))
    found = materialize(found.distinct(), "leak_candidates")

    texts = rows.join(sized(materialize(found.select("doc_id").distinct(), "leak_documents")), "doc_id")
    texts = texts.select("doc_id", plain(F.col("text")).alias("_doc"))
    texts = texts.withColumn("_template", template(F.col("_doc"))).withColumn("_raw", F.split("_doc", " "))
    texts = texts.withColumn("_template_cased", template(F.col("_doc"), names=False))
    pairs = texts.join(found, "doc_id").join(items, "item_id")
    # lay the item over the document: word i of the item is word i + shift there
    first = F.greatest(F.lit(1), 1 - F.col("shift"))
    size = F.least(F.size("_words"), F.size("_template") - F.col("shift")) - first + 1
    laid = lambda words, at: F.slice(words, at, size)
    value = lambda word: F.regexp_replace(F.lower(word), r"[^\p{L}\p{N}.]+|[.]+$", "")
    zipped = F.arrays_zip(
        laid(F.col("_words"), first).alias("a"), laid(F.col("_template"), first + F.col("shift")).alias("b"),
        laid(F.col("_cased"), first).alias("c"), laid(F.col("_template_cased"), first + F.col("shift")).alias("d"),
        laid(F.split("_item", " "), first).alias("x"), laid(F.col("_raw"), first + F.col("shift")).alias("y"),
    )
    equal = lambda w: (w["a"] == w["b"]) | (w["c"] == w["d"])
    pairs = pairs.select("doc_id", "item_id", F.transform(zipped, lambda w, i: F.struct(
        (i + 1).alias("at"), equal(w).alias("equal"), w["a"].alias("kind"), value(w["x"]).alias("x"), value(w["y"]).alias("y"))).alias("_both"))
    slots = F.filter("_both", lambda w: w["equal"] & w["kind"].isin(*SLOTS))
    pairs = pairs.select("doc_id", "item_id", "_both", slots.alias("_slots"))
    other = lambda w: F.filter("_slots", lambda s: (s["at"] < w["at"]) & (s["kind"] == w["kind"]) & (s["x"] == w["x"]) & (s["y"] != w["y"]))
    clash = lambda w: F.when(w["kind"].startswith("0"), F.coalesce(F.array_max(F.transform(other(w), lambda s: s["at"])), F.lit(0))).otherwise(0)
    words = F.transform("_both", lambda w: F.struct(w["at"].alias("at"), w["equal"].alias("equal"), clash(w).alias("clash")))
    pairs = pairs.select("doc_id", "item_id", "_slots", longest_run(words).alias("_run")).filter(F.col("_run.size") >= run)
    changed = F.filter("_slots", lambda s: s["at"].between(F.col("_run.first"), F.col("_run.last")) & (s["x"] != s["y"]))
    pairs = pairs.withColumn("_changed", changed).filter(2 * F.size("_changed") <= F.col("_run.size"))
    changed = F.size(F.array_distinct(F.transform("_changed", lambda s: F.struct(s["kind"], s["x"]))))
    pairs = pairs.select("doc_id", "item_id", F.col("_run.size").alias("words"), changed.alias("changed"))
    return pairs.groupBy("doc_id", "item_id").agg(F.max("words").alias("words"), F.min("changed").alias("changed"))
