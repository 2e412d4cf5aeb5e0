"""Text quality scores from a sparse rule ensemble.

Shallow trees over plain text statistics propose conjunctive rules (every path
from the root to a node is one), a logistic regression with an L1 penalty keeps
the few that carry weight, and the surviving rules become one Spark column
expression. Both fits run on Spark over every labelled training row.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.staging import read_table, staged

STATISTICS = [
    "log_chars", "log_words", "word_chars", "upper_share", "digit_share", "symbol_share", "bar_share",
    "exclaim_share", "stop_share", "distinct_word_share", "top_word_share", "repeated_line_share",
]
_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.arange(ord("a"), ord("z") + 1)
_DIGIT = np.arange(ord("0"), ord("9") + 1)
_SYMBOL = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{}~", dtype=np.uint8)


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one whole UTF-8 text; all zero when it is empty."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    count = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    n, visible = len(words), sum(map(len, words))
    letters = max(1, count[_UPPER].sum() + count[_LOWER].sum())
    times = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        float(np.log1p(len(text))),
        float(np.log1p(n)),
        visible / n,
        float(count[_UPPER].sum() / letters),
        float(count[_DIGIT].sum() / visible),
        float(count[_SYMBOL].sum() / visible),
        float(count[ord("|")] / n),
        float(count[ord("!")] / n),
        float((count[ord(".")] + count[ord("?")]) / n),
        len(times) / n,
        max(times.values()) / n,
        1 - len(set(lines)) / len(lines),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, *STATISTICS)`` per row; a NULL text counts as empty."""

    @F.pandas_udf(", ".join(f"{c} double" for c in STATISTICS))
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="float64")

    return docs.select("doc_id", stats(F.coalesce("text", F.lit("")).cast("binary")).alias("s")).select("doc_id", "s.*")


@dataclass(frozen=True)
class Rule:
    """All conditions ``(statistic, "<=" or ">", threshold)`` hold."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, op, at in self.conditions:
            out = out & (F.col(name) <= at if op == "<=" else F.col(name) > at)
        return out.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """An intercept and weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + rule.column() * weight
        return 1 / (1 + F.exp(-total))


def rules_of(forest_description: str) -> list[Rule]:
    """Every path from a root to a node of the trees that Spark describes as
    nested ``If (feature i <= t)`` and ``Else (feature i > t)`` lines."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in forest_description.splitlines():
        m = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if not m:
            continue
        depth = len(m[1])
        path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(m[2])], m[3], float(m[4])))]
        found[Rule(tuple(sorted({c for _, c in path})))] = None
    return list(found)


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 4, penalty: float = 0.0002, seed: int = 7) -> RuleModel:
    """Fit on rows of ``STATISTICS`` and ``label`` (0 or 1).

    With no rows, or one label only, there is nothing to tell apart: the model
    then has no rules and scores every text with the smoothed share of label 1."""
    n, ones = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    prior = (float(ones) + 1) / (n + 2)
    if not 0 < ones < n:
        return RuleModel(float(np.log(prior / (1 - prior))), ())
    assembled = VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    ).fit(assembled)
    rules = rules_of(forest.toDebugString)
    if not rules:
        return RuleModel(float(np.log(prior / (1 - prior))), ())
    names = [f"rule_{i}" for i in range(len(rules))]
    fired = labelled.select("label", *[r.column().alias(c) for r, c in zip(rules, names)])
    lasso = LogisticRegression(
        featuresCol="rules", labelCol="label", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    ).fit(VectorAssembler(inputCols=names, outputCol="rules").transform(fired).select("label", "rules"))
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6)
    return RuleModel(float(lasso.intercept), kept)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Only the text is scored. ``labels`` gives ``quality`` (0 or 1) for some
    documents; rows with a NULL id or label, and held-out ids, teach nothing. A
    document with labels that contradict each other counts as good."""
    stats = staged(with_statistics(docs), "text-statistics")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    train = staged(stats.where(~is_held_out()).join(known, "doc_id").select("label", *STATISTICS), "labelled-statistics")
    model = fit_rules(train)
    return stats.select("doc_id", is_held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def without_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; rows
    without a ``doc_id`` stay."""
    rejected = score_quality(docs, labels, threshold).where("predicted = 0").select("doc_id").distinct()
    return docs.join(staged(rejected, "rejected"), "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
