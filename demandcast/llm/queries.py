"""Jobs over the text tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.decontamination import find_leaks
from demandcast.llm.mixing import mix_sources
from demandcast.llm.near_duplicates import near_duplicates
from demandcast.llm.phrases import collocations
from demandcast.llm.quality import learn_quality, score_quality
from demandcast.llm.substrings import drop_repeats
from demandcast.llm.token_counts import count_tokens
from demandcast.llm.top_vectors import top_vectors
from demandcast.llm.toxicity import score_toxicity
from demandcast.llm.vectors import near_vectors
from demandcast.llm.warc import read_records, write_archives
from demandcast.llm.whitening import whiten
from demandcast.session import new_output_dir
from demandcast.sources.tables import read_table


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token window."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))


def five_two_one(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1, 5, 2, 1, ... in the order of the sources."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), five_two_one)
    return mixed.docs.select("doc_id", "size", "source_size", "target", "taken")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back from its byte range."""
    folder = new_output_dir(spark, "warc")
    return read_records(write_archives(read_table(spark, data_dir, "pages"), folder), folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those cut as repeats of an earlier one, and a digest of the rest."""
    left = drop_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([^\x20\x09-\x0D]+)"))
    digest = F.sha2(F.array_join(words, " "), 256)
    return left.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def remainder(divisor: int) -> Column:
    """Splits documents into folds by the CRC-32 of their id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; 0.3 passes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality(docs, read_table(spark, data_dir, "labels"), remainder(5) != 0)
    scored = score_quality(docs, rules).select("row.doc_id", "score")
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with lexicons from four fifths of the labels; 0.5 is toxic."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), remainder(5) != 0)
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark questions, as they are or with other values."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.9 or more, and its group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, from phrases seen 30 times or more."""
    return collocations(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    return top_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first 32 whitened components, a row for each."""
    fine = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").filter(fine)
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * 64) + 1_000_000)
    found = whiten(rows.select("vec_id", whole.alias("x"))).select("*", F.posexplode("whitened").alias("_i", "_whitened"))
    return found.select(
        "vec_id", (F.col("_i") + 1).alias("component"), "n", F.col("squares").try_cast("bigint").alias("deviation"),
        F.col("_whitened").alias("whitened"), F.col("explained")[F.col("_i")].alias("explained"), "identity_error",
    )
