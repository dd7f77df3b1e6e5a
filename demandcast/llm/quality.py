"""A quality classifier whose model is a list of readable rules over text statistics.

A shallow forest proposes rules: each path from a root down is a conjunction of comparisons. A
logistic regression with a lasso penalty weighs them and drops most. What is left becomes one Spark
column over the statistics, so scoring runs without Python and the rules can be read and reviewed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.mixing import word_count
from demandcast.session import materialize

#: Labelled rows that the rules are fitted to, at most.
FITTED = 30_000
TREES, DEPTH = 24, 3
PENALTY = 0.002

STATISTICS = ("n_words", "word_length", "upper", "symbols", "digits", "distinct_words", "distinct_lines", "line_words")


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; a null or empty text has 0 for all but the two shares of distinct parts."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = word_count(text)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    distinct = lambda pattern: F.size(F.array_distinct(F.split(text, pattern))) / F.size(F.split(text, pattern))
    lines = F.regexp_count(text, F.lit(r"[^\n]+"))
    return {
        "n_words": words.cast("double"),
        "word_length": F.length(text) / F.greatest(words, F.lit(1)),
        "upper": share(r"\p{Lu}"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s]"),
        "digits": share(r"\p{N}"),
        "distinct_words": distinct(r"\s+"),
        "distinct_lines": distinct(r"\n"),
        "line_words": words / F.greatest(lines, F.lit(1)),
    }


@dataclass(frozen=True)
class Rule:
    """All of ``tests`` (statistic, is above, bound) hold; adds ``weight`` to the log odds."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        holds = F.lit(True)
        for name, above, bound in self.tests:
            holds = holds & ((F.col(name) > bound) if above else (F.col(name) <= bound))
        return F.when(holds, 1.0).otherwise(0.0)


def path_rules(description: str) -> list[Rule]:
    """Every path of a forest's text description, from a root to any node, as a rule."""
    found, path = {}, []
    for line in description.split("\n"):
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if test:
            depth = len(test[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(test[2])], test[3] == ">", float(test[4])))]
            found[tuple(sorted(p[1] for p in path))] = None
    return [Rule(tests) for tests in found]


@dataclass
class RuleEnsemble:
    intercept: float
    rules: list[Rule]

    def score(self) -> Column:
        """The probability of a good text, over the columns of STATISTICS."""
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds = odds + F.lit(rule.weight) * rule.column()
        return 1 / (1 + F.exp(-odds))


def fit_rules(rows: DataFrame) -> RuleEnsemble:
    """Fit to ``rows``: STATISTICS and ``label`` 0 or 1.

    With one label only, or no rows, the ensemble has no rules and scores near 1, 0 or one half. Where no
    statistic tells the labels apart, it has none either and scores the share of good texts.
    """
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    total, good = sum(counts.values()), counts.get(1, 0)
    if len(counts) < 2:
        return RuleEnsemble(4.0 if good else -4.0 if total else 0.0, [])
    rows = rows.withColumn("features", array_to_vector(F.array(*STATISTICS)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt").fit(rows)
    rules = path_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(log(good / (total - good)), [])
    held = rows.select("label", array_to_vector(F.array(*(r.column() for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(held)
    weighed = [Rule(r.tests, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble(float(lasso.intercept), weighed)


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> RuleEnsemble:
    """Fit rules to the texts (doc_id, text) that ``labels`` (doc_id, quality) mark, FITTED of them at most.

    Labels count only where ``learn`` holds, an expression over doc_id. Those that are null or
    repeat an id with another value are left out.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").filter(learn).groupBy("doc_id")
    known = known.agg(F.min("quality").cast("double").alias("label"), F.max("quality").alias("_most")).filter("label = _most").drop("_most")
    known = materialize(known, "quality_labels")
    share = min(1.0, FITTED / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return fit_rules(materialize(rows.select("label", *(c.alias(n) for n, c in statistics(F.col("text")).items())), "rule_rows"))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``row``, a struct of all columns, and its text's quality ``score`` from 0 to 1 for each of ``docs``.

    Null and empty texts are scored by their statistics as well.
    """
    values = F.struct(*(c.alias(n) for n, c in statistics(F.col("text")).items()))
    # exploding an array of one keeps Spark from making the statistics anew for every rule that a filter uses
    rows = docs.select(F.struct("*").alias("row"), F.explode(F.array(values)).alias("_values"))
    return rows.select("row", "_values.*").select("row", ensemble.score().alias("score"))
