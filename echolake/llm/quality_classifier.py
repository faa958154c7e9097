"""A quality classifier that is a short list of readable rules (Friedman and Popescu's RuleFit).

Shallow trees are grown on statistics of labelled texts. Every path from a root is a candidate
rule, a lasso logistic regression keeps the few that matter, and those are compiled into one column
expression. Scoring is a narrow step without a shuffle, and needs no model object.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolake.llm.corpus import unique_column_name
from echolake.llm.quality_statistics import STATISTICS, statistics
from echolake.operators.lineage import materialize

# The most labelled rows that a fit uses.
MAX_TRAINING_EXAMPLES = 20_000
SCORE_THRESHOLD = 0.3


class Condition(NamedTuple):
    """A statistic is above a threshold, or is not."""

    statistic: str
    above: bool
    threshold: float

    @property
    def comparison(self) -> str:
        """The operator between the statistic and the threshold."""
        return ">" if self.above else "<="

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


# Holds if all its conditions do.
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of good quality are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, statistics: str) -> Column:
        """The probability of good quality, from the struct of ``STATISTICS`` of that name."""
        terms = (
            _rule_indicator(rule, statistics) * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_TRAINING_EXAMPLES,
    trees: int = 16,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Learn the ``quality``, 0 or 1, that ``labels`` gives some ``doc_id``, from their texts alone.

    At most ``max_examples`` labels are used, drawn by a hash of their id; that bounds what is
    broadcast and what the fit holds. Null and other labels are ignored, and repeated rows count
    once. The result doesn't depend on the order of rows. If the examples are all alike there is no
    rule, and every text gets their smoothed share of good ones: 0.5 if there are none.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    total, good = examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    rules = _generate_rules(examples, trees, depth) if 0 < good < total else []
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (total - good + 1)), {})

    # Examples for which the same rules hold are the same to the regression, so they are counted.
    holding = F.array(*(_rule_indicator(rule, "statistics") for rule in rules))
    patterns = examples.groupBy("label", holding.alias("holding")).count()
    patterns = materialize(patterns.orderBy("label", "holding").limit(max_examples))
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="count",
        tol=1e-4,
    ).fit(patterns.withColumn("features", array_to_vector("holding")))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score(docs: DataFrame, model: RuleEnsemble, output: str = "score") -> DataFrame:
    """Add or replace the column ``output``: the probability that the whole ``text`` is good.

    Every row gets a score, and repeated rows the same. Null and empty texts have statistics of 0.
    """
    name = unique_column_name(docs, "statistics")
    measured = docs.withColumn(name, statistics(docs.sparkSession, F.col("text")))
    return measured.withColumn(output, model.compile(name)).drop(name)


def drop_rejected(
    docs: DataFrame, model: RuleEnsemble, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """The documents that score the threshold or more, with their columns unchanged."""
    name = unique_column_name(docs, "score")
    return score(docs, model, name).where(F.col(name) >= threshold).drop(name)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is in the fixed fifth whose labels are kept for evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    lot = F.xxhash64("doc_id")
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.select(
        "doc_id", F.col("quality").cast("double").alias("label")
    ).distinct()
    drawn = F.broadcast(usable.orderBy(lot, "label").limit(limit))
    measured = statistics(docs.sparkSession, F.col("text")).alias("statistics")
    labelled = docs.select("doc_id", "text").join(drawn, "doc_id")
    examples = labelled.select("doc_id", "label", measured).distinct()
    return materialize(examples.orderBy(lot, "label", "statistics").limit(limit))


def _generate_rules(examples: DataFrame, trees: int, depth: int) -> list[Rule]:
    features = array_to_vector(F.array("statistics.*")).alias("features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=128, seed=1)
    grown = forest.fit(examples.select("label", features)).trees
    return sorted(
        {
            rule
            for tree in grown
            for rule in _extract_rules(tree._java_obj.rootNode(), {})
        }
    )


def _extract_rules(
    node: JavaObject, limits: dict[tuple[str, bool], float]
) -> Iterator[Rule]:
    """The rule of every node below this one. A later, tighter limit replaces an earlier one."""
    if node.numDescendants():
        statistic = STATISTICS[node.split().featureIndex()]
        threshold = node.split().threshold()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            narrower = limits | {(statistic, above): threshold}
            yield tuple(
                sorted(Condition(*side, limit) for side, limit in narrower.items())
            )
            yield from _extract_rules(child, narrower)


def _rule_indicator(rule: Rule, statistics: str) -> Column:
    """1.0 where the rule holds, else 0.0."""
    tests = (
        f"`{statistics}`.{c.statistic} {c.comparison} {c.threshold!r}D" for c in rule
    )
    return F.expr(f"double({' AND '.join(tests)})")
