"""Clean a document table and mix its sources for training, stage by stage.

``run(spark, data_dir)`` applies STAGES to the table ``documents``. Each stage gets what the
one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.decontamination import find_leaks
from demandcast.llm.joins import sized
from demandcast.llm.mixing import mix_sources
from demandcast.llm.near_duplicates import near_duplicates
from demandcast.llm.quality import learn_quality, score_quality
from demandcast.llm.queries import five_two_one
from demandcast.llm.substrings import drop_repeats
from demandcast.session import materialize
from demandcast.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: The quality score from which a document stays.
GOOD = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from all labels, don't reject."""
    rules = learn_quality(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return score_quality(docs, rules).filter(F.col("score") >= GOOD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id."""
    groups = materialize(near_duplicates(docs).select("doc_id", "text_hash", "kept"), "groups")
    gone = materialize(groups.filter("not kept").select("doc_id", "text_hash"), "copies")
    again = groups.filter("kept and doc_id is not null").groupBy("doc_id", "text_hash").count().filter("count > 1")
    again = materialize(again.drop("count"), "repeated_rows")
    rows, keys = docs.withColumn("text_hash", F.xxhash64("text")), ["doc_id", "text_hash"]
    kept = rows.join(sized(gone.unionByName(again)), keys, "left_anti")
    if not again.isEmpty():
        kept = kept.unionByName(rows.join(sized(again), keys, "left_semi").dropDuplicates(keys))
    return kept.select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    left = drop_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without questions of the table ``benchmark``."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(sized(materialize(leaks, "leaks")), "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents the training mix uses, each with its words and how many of them the mix takes."""
    plan = mix_sources(docs, five_two_one).docs.filter("taken > 0")
    # equal rows are one entry here, with the words taken of all of them
    plan = plan.groupBy("doc_id", "text_hash").agg(F.first("size").alias("size"), F.sum("taken").alias("taken"))
    rows = docs.dropDuplicates(["doc_id", "text"]).withColumn("_hash", F.xxhash64("text"))
    same = rows.doc_id.eqNullSafe(plan.doc_id) & (rows["_hash"] == plan.text_hash)
    return rows.join(plan, same).select(*(rows[c] for c in COLUMNS), "size", "taken")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select(*COLUMNS)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
