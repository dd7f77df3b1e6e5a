"""Toxicity by weak supervision: many rough voters, a model of their errors, a linear classifier.

Voters are lexicons of word stems, cut into parts, and patterns such as shouting. A generative
model estimates from their votes on all texts how often each is right, and how far voters
repeat each other. Its posterior labels train a logistic regression on what the voters count.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import materialize

#: Labelled texts that lexicons are read from, and texts that the classifier is fitted to, at most.
LABELLED, FITTED = 20_000, 50_000
#: Letters of a stem (0: whole words), and for each length the number of voters that share its lexicon.
STEMS = {0: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 1}
#: A lexicon's stems at most; each stands in LEAST toxic texts and SHARE of them at least, and is CLEAR times likelier there.
LEXICON, LEAST, SHARE, CLEAR = 1_000, 5, 0.01, 12.0
PATTERNS = {"shouting": r"\p{Lu}{4,}[!?]{2,}", "exclaiming": r"[!?]{3,}", "masked": r"\p{L}[*@#$]{2,}\p{L}"}


def stems(text: Column, size: int) -> Column:
    """The distinct first ``size`` letters of the longer words in a text, or its words; lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)"))
    if size:
        words = F.transform(F.filter(words, lambda w: F.length(w) > size), lambda w: F.left(w, F.lit(size)))
    return F.array_distinct(words)


def read_lexicon(texts: DataFrame, size: int) -> list[str]:
    """Stems that mark toxic texts among ``texts`` (text, label), the clearest first."""
    n = {r[0]: r[1] for r in texts.groupBy("label").count().collect()}
    counts = texts.select("label", F.explode(stems(F.col("text"), size)).alias("stem")).groupBy("stem")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    odds = (F.col("toxic") / n.get(1, 1)) / ((F.col("clean") + 0.5) / n.get(0, 1))
    found = counts.withColumn("odds", odds).filter((F.col("toxic") >= max(LEAST, SHARE * n.get(1, 0))) & (F.col("odds") >= CLEAR))
    return [r.stem for r in found.orderBy(F.desc("odds"), "stem").limit(LEXICON).collect()]


class LabelModel:
    """Posterior of a hidden yes or no from voters that vote or abstain, and err independently but
    for the correlations that the votes show. One more voter speaks up where no lexicon does."""

    def __init__(self, patterns: np.ndarray, times: np.ndarray, rounds: int = 50) -> None:
        """``patterns`` has distinct votes by row, ``times`` how many texts have them."""
        unvoted, patterns = ~patterns.astype(bool).any(1), self._with_silence(patterns)
        yes = np.where(patterns[:, -1], 0.02, 0.95)  # to start: lexicons are mostly right
        for _ in range(rounds):
            total = np.array([(times * (1 - yes)).sum(), (times * yes).sum()]) + 1
            self.prior = total[1] / total.sum()
            hits = np.stack([(times * (1 - yes)) @ patterns, (times * yes) @ patterns])
            self.rate = (hits + [[0.05], [0.5]]) / (total[:, None] + 1)
            self.weight = 1 / (1 + self._repeats(patterns, times, yes))
            yes = self._posterior(patterns)
            # without this bound, texts that no voter marks grow likelier by each round where toxic ones are many
            yes[unvoted] = np.minimum(yes[unvoted], 0.02)

    def _repeats(self, patterns: np.ndarray, times: np.ndarray, yes: np.ndarray) -> np.ndarray:
        """For each voter, the sum of its correlations with others among texts of equal label."""
        out = np.zeros(patterns.shape[1])
        for label, weight in enumerate((times * (1 - yes), times * yes)):
            apart = (patterns - self.rate[label]) * np.sqrt(weight / max(weight.sum(), 1))[:, None]
            both = apart.T @ apart
            scale = np.sqrt(np.outer(both.diagonal(), both.diagonal())) + 1e-9
            out += np.clip(both / scale - np.eye(len(out)), 0, 1).sum(1) / 2
        return out

    @staticmethod
    def _with_silence(votes: np.ndarray) -> np.ndarray:
        return np.column_stack([votes, ~votes[:, : -len(PATTERNS)].any(1)]).astype(float)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return self._posterior(self._with_silence(votes))

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = votes @ (np.log(self.rate[1] / self.rate[0]) * self.weight) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score all texts (doc_id, text) for toxicity, as ``labels`` (doc_id, toxic) mark it.

    Labels count only where ``learn`` holds, an expression over doc_id, and only to read the
    lexicons. Returns doc_id and score, 0 to 1, for each row. Null and empty texts get no votes, so
    they score as clean. Without toxic labels there are no lexicons, and all texts score 0.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").filter(learn).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known = materialize(known, "toxic_labels")
    share = min(1.0, LABELLED / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    read = materialize(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label"), "labelled_texts")
    lexicons = {size: read_lexicon(read, size) for size in STEMS}
    if not any(lexicons.values()):
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    text, counts = F.coalesce("text", F.lit("")), []
    for size, parts in STEMS.items():
        for part in range(parts):
            words = F.array(*map(F.lit, lexicons[size][part::parts])).cast("array<string>")
            counts.append(F.size(F.array_intersect(f"_{size}", words)))
    counts += [F.regexp_count(text, F.lit(p)) for p in PATTERNS.values()]
    rows = docs.select("doc_id", "text", *(stems(F.col("text"), size).alias(f"_{size}") for size in STEMS))
    rows = materialize(rows.select("doc_id", F.array(*counts).alias("counts")), "votes")

    votes = rows.groupBy(F.transform("counts", lambda n: (n > 0).cast("int")).alias("votes")).count()
    votes = votes.collect()  # at most 2 to the number of voters
    patterns = np.array([r.votes for r in votes] or [[0] * len(counts)])
    model = LabelModel(patterns, np.array([r["count"] for r in votes] or [0]))
    labelled = [(list(map(int, p)), float(y)) for p, y in zip(patterns, model.posterior(patterns))]
    labelled = rows.sparkSession.createDataFrame(labelled, "votes array<int>, posterior double")

    features = array_to_vector(F.transform("counts", lambda n: F.log1p(n.cast("double"))))
    share = min(1.0, FITTED / max(1, rows.count()))
    some = rows.filter(F.pmod(F.xxhash64("doc_id", "counts"), F.lit(1 << 20)) < int(share * (1 << 20)))
    some = some.withColumn("votes", F.transform("counts", lambda n: (n > 0).cast("int"))).join(F.broadcast(labelled), "votes")
    some = some.groupBy("counts", "posterior").agg(F.count("*").alias("n")).withColumn("features", features)
    both = [some.select("features", F.lit(float(y)).alias("label"), (F.col("n") * p).alias("weight")) for y, p in ((1, F.col("posterior")), (0, 1 - F.col("posterior")))]
    fit = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(materialize(both[0].union(both[1]), "posterior_labels"))
    scored = fit.transform(rows.select("doc_id", features.alias("features")))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
