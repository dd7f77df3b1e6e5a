import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from demandcast.llm.quality import learn_quality, score_quality
from demandcast.llm.toxicity import score_toxicity

def train():
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def accuracy(scored, labels, label, least):
    right = (F.col("score") >= least).cast("int") == F.col(label)
    rows = scored.join(labels.filter(~train()), "doc_id").groupBy(label).agg(F.avg(right.cast("double"))).collect()
    return {r[0]: r[1] for r in rows}


def test_quality_of_held_out_texts(tables):
    docs, labels = tables
    scored = score_quality(docs, learn_quality(docs, labels, train())).select("row.doc_id", "score")
    found = accuracy(scored, labels, "quality", 0.3)
    assert found[0] > 0.95 and found[1] > 0.99


def test_toxicity_of_held_out_texts(tables):
    found = accuracy(score_toxicity(*tables, train()), tables[1], "toxic", 0.5)
    assert found[1] > 0.85 and found[0] > 0.95


ODD = [(1, None, 0), (2, "", 0), (3, "\n \t", 0), (4, "word " * 200_000, 0), (None, "no id", 0), (5, "same", 0), (5, "same", 0), (6, "?!" * 3_000, 0)]


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 7)] + [(None, 1), (5, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        got = score_quality(docs, learn_quality(docs, known, F.lit(True))).select("row.doc_id", "score").collect()
        assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels, F.lit(True))).count() == 0


def test_quality_of_equal_texts_is_the_share_of_good_ones(spark):
    docs = spark.createDataFrame([(i, "the same text") for i in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (3, 0)], "doc_id long, quality int")
    scores = score_quality(docs, learn_quality(docs, labels, F.lit(True))).select("score").collect()
    assert [r.score for r in scores] == pytest.approx([0.25] * 4)


def test_toxicity_of_odd_rows(spark):
    toxic = [(i, f"you vile gargoyle number {i}", 0) for i in range(10, 30)]  # made up for the test
    clean = [(i, f"a calm lake and hill {i}", 0) for i in range(30, 90)]
    docs = spark.createDataFrame(ODD + toxic + clean, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(10, 90)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, F.lit(True)).collect()
    assert len(got) == len(ODD) + 80 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert all(score[i] >= 0.5 for i in range(10, 30)) and all(score[i] < 0.5 for i in (1, 2, 3, 4, 5, None, *range(30, 90)))
    assert score_toxicity(docs, labels.limit(0), F.lit(True)).agg(F.max("score")).first()[0] == 0
    assert score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0
