"""Document quality by a sparse ensemble of rules over text statistics.

Shallow random trees, grown on labelled documents, supply candidate rules:
each path from a root is a conjunction of bounds on statistics.  A lasso
logistic regression weighs the rules and drops most.  What is left is compiled
into one Spark column expression, so scoring is plain SQL over whole texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.scratch import stored

# Labelled rows learned from, chosen by a hash of their id, and the partitions they are put in.
TRAINING_ROWS = 20_000
FIT_PARTS = 8
TREES = 16
DEPTH = 3
LASSO = 5e-4
# A score from here on predicts label 1.
CUTOFF = 0.7
# The remainder of crc32(id) by 4 that marks rows kept from learning.
HELD_OUT = 2


class Rule(NamedTuple):
    """Bounds (statistic, low, high) that must all hold: low < statistic <= high."""
    bounds: tuple[tuple[int, float, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at, all from the whole text."""
    words = F.split(text, r"\s+")
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    return {
        "log_chars": F.log1p(F.length(text).cast("double")),
        "chars_a_word": size / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words).cast("double"),
        "symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'-]")) / size,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) / size,
        "stops": F.regexp_count(text, F.lit(r"[.,]")) / size,
    }


def with_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(_k, _s): key and array of statistics."""
    plain = docs.select(F.col(key).alias("_k"), F.coalesce(F.col(text), F.lit("")).alias("_t"))
    return plain.select("_k", F.array(*statistics(F.col("_t")).values()).alias("_s"))


def tree_rules(node, bounds: dict[int, tuple[float, float]]) -> set[Rule]:
    """The conjunction at every node below the root ``node`` of a fitted tree."""
    if "InternalNode" not in node.getClass().getName():
        return set()
    at, cut = node.split().featureIndex(), node.split().threshold()
    low, high = bounds.get(at, (-math.inf, math.inf))
    found = set()
    for child, bound in ((node.leftChild(), (low, min(high, cut))),
                         (node.rightChild(), (max(low, cut), high))):
        inner = {**bounds, at: bound}
        found.add(Rule(tuple((i, *inner[i]) for i in sorted(inner))))
        found |= tree_rules(child, inner)
    return found


def holds(rule: Rule, stats: Column) -> Column:
    """The rule as a column of 0.0 and 1.0."""
    tests = [stats[i] > F.lit(low) for i, low, _ in rule.bounds if low > -math.inf]
    tests += [stats[i] <= F.lit(high) for i, _, high in rule.bounds if high < math.inf]
    every = tests[0]
    for test in tests[1:]:
        every = every & test
    return every.cast("double")


def fit(examples: DataFrame) -> tuple[float, dict[Rule, float]]:
    """Intercept and rule weights from (_k, _s, _label).

    With one class only, or no rows, there are no rules and the score is the
    share of label 1, kept off 0 and 1.
    """
    seen = {r["_label"]: r["n"] for r in examples.groupBy("_label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if len(seen) < 2:
        share = (seen.get(1.0, 0) + 1) / (sum(seen.values()) + 2)
        return math.log(share / (1 - share)), {}
    # Sampling goes by place, so the same examples have to stand in the same places each time.
    placed = examples.repartition(FIT_PARTS, "_k").sortWithinPartitions("_k", "_s")
    rows = placed.select("_s", "_label", array_to_vector("_s").alias("_features")).cache()
    forest = RandomForestClassifier(
        labelCol="_label", featuresCol="_features", numTrees=TREES, maxDepth=DEPTH, maxBins=64,
        featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=1).fit(rows)
    rules = sorted(set().union(*[tree_rules(t._call_java("rootNode"), {}) for t in forest.trees]))
    if not rules:
        share = seen[1.0] / sum(seen.values())
        return math.log(share / (1 - share)), {}
    lasso = LogisticRegression(labelCol="_label", featuresCol="_rules", elasticNetParam=1.0,
                               regParam=LASSO, standardization=False, maxIter=50)
    held = rows.select("_label", array_to_vector(F.transform(
        F.array("_s"), lambda s: F.array(*[holds(r, s) for r in rules]))[0]).alias("_rules")).cache()
    model = lasso.fit(held)
    held.unpersist()
    rows.unpersist()
    return model.intercept, {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def compiled(intercept: float, weights: dict[Rule, float], stats: Column) -> Column:
    """The ensemble as one column expression with values from 0 to 1.

    The rules are a function of one value, so the statistics are taken once a
    row wherever the optimizer moves the expression.
    """
    def score(s: Column) -> Column:
        total = F.lit(intercept)
        for rule, weight in weights.items():
            total = total + F.lit(weight) * holds(rule, s)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))

    return F.transform(F.array(stats), score)[0]


def held_out(key: Column) -> Column:
    return F.coalesce(F.crc32(key.cast("string")) % 4 == HELD_OUT, F.lit(False))


def training_examples(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                      rows: int = TRAINING_ROWS) -> DataFrame:
    """(_k, _s, _label) of up to ``rows`` labelled documents that are not held out."""
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()
                            & ~held_out(F.col(key)))
              .groupBy(F.col(key).alias("_k")).agg(F.max(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_k"), "_k").limit(rows))
    texts = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_k"), "left_semi")
    return stored(with_statistics(texts, key, text).join(F.broadcast(chosen), "_k"),
                  "quality-examples")


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality") -> DataFrame:
    """``key``, held_out, score and predicted for every row of ``docs``.

    Learns from ``labels`` (``key``, ``label`` 0 or 1) of rows that are not
    held out; only statistics of the text enter a score.  A null text counts as
    empty and is scored too; labels that are null or without a document are
    ignored, of repeated labels the larger counts; repeated rows each get a
    score; other columns are ignored.  The same tables give the same scores each time;
    an empty table of documents gives no rows.
    """
    intercept, weights = fit(training_examples(docs, labels, key, text, label))
    scored = with_statistics(docs, key, text).select(
        F.col("_k").alias(key), held_out(F.col("_k")).alias("held_out"),
        compiled(intercept, weights, F.col("_s")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality") -> DataFrame:
    """The rows of ``docs``, all columns, whose score reaches the cutoff."""
    intercept, weights = fit(training_examples(docs, labels, key, text, label))
    stats = F.array(*statistics(F.coalesce(F.col(text), F.lit(""))).values())
    return docs.filter(compiled(intercept, weights, stats) >= CUTOFF)
