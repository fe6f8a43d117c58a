"""Quality scores from a sparse ensemble of rules.

Small trees are grown over text statistics of labelled rows; every path from
a root becomes a rule, a conjunction of comparisons.  A logistic model with
lasso penalty weighs the rules and drops most, and what remains is compiled
into one Spark column, so scoring needs no Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import WORD, text_of, written

#: Labelled rows that a model is fitted on at most.
FIT_ROWS = 20_000


def statistics(text: str = "text") -> dict[str, Column]:
    """What rules compare: shares per word (or line) of a whole text."""
    t = text_of(text)
    lines = F.split(t, "\n")
    words = F.regexp_count(t, F.lit(WORD))
    per_word = {
        "symbols": r"[#*$%&|<>]",
        "shouted": r"\p{Lu}{2,}",
        "punctuation_runs": r"[^\p{L}\p{N}\s]{2,}",
        "bare_punctuation": r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)",
        "doubled": r"(?<!\S)(\S++)\s++\1(?!\S)",
        "digits": r"[0-9]++",
    }
    found = {name: F.regexp_count(t, F.lit(pattern)) / F.greatest(words, F.lit(1)) for name, pattern in per_word.items()}
    found["word_length"] = F.length(t) / F.greatest(words, F.lit(1))
    found["repeated_lines"] = 1 - F.size(F.array_distinct(lines)) / F.size(lines)
    found["words"] = words.cast("double")
    return {name: value.cast("double") for name, value in found.items()}


@dataclass(frozen=True)
class Rule:
    """Holds where every ``(statistic, above, cutoff)`` holds: over the cutoff
    if ``above``, else up to it."""
    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, values: Column) -> Column:
        return reduce(and_, [values[n] > F.lit(c) if above else values[n] <= F.lit(c) for n, above, c in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and a bias; ``score`` is their logistic sum."""
    rules: tuple[Rule, ...]
    bias: float

    def score(self, text: str = "text") -> Column:
        """The chance, 0 to 1, that a text is good.  NULL counts as empty."""
        def total(values: Column) -> Column:
            weights = [F.when(r.holds(values), F.lit(r.weight)).otherwise(F.lit(0.0)) for r in self.rules]
            return 1 / (1 + F.exp(-reduce(add, weights, F.lit(self.bias))))

        if not self.rules:
            return F.lit(1 / (1 + math.exp(-self.bias)))
        # The lambda names the statistics, so each is computed once however many rules use it.
        values = F.struct(*[value.alias(name) for name, value in statistics(text).items()])
        return F.element_at(F.transform(F.array(values), total), 1)


def tree_rules(tree: str, names: Sequence[str]) -> list[Rule]:
    """One rule for every node below the root of a tree, given as MLlib prints it."""
    rules, path = [], []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(m[2])], m[3] == ">", float(m[4])))]
            rules.append(Rule(tuple(sorted({c for _, c in path}))))
    return rules


def fit_rules(labelled: DataFrame, text: str = "text", label: str = "label", trees: int = 12, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit a model to texts with a 0/1 ``label``; rows without one are left out.

    Without labelled rows, or with one kind of label only, the model has no
    rules and gives every text the same score.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import array_to_vector

    values = statistics(text)
    names = list(values)
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *[v.alias(n) for n, v in values.items()])
    # At most a fixed number of short rows, so a few partitions do for the many passes over them.
    rows = written(rows, "statistics").coalesce(4)
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel((), math.log((good + 1) / (n - good + 1)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird", featuresCol="values")
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="values").transform(rows))
    rules = sorted({r for tree in grown.trees for r in tree_rules(tree.toDebugString, names)}, key=lambda r: r.conditions)
    values = F.struct(*names)
    held = rows.select("label", F.transform(F.array(values), lambda v: F.array(*[r.holds(v).cast("double") for r in rules]))[0].alias("held"))
    held = written(held, "rules").coalesce(4).select("label", array_to_vector("held").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    weighed = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleModel(tuple(weighed), float(lasso.intercept))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", rows: int = FIT_ROWS, seed: int = 7) -> DataFrame:
    """The texts of at most ``rows`` labelled documents, chosen by a hash of
    their key: the columns of ``docs`` and ``label``.  Only the chosen keys
    (a fixed number) are sent to the documents."""
    chosen = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), key), key).limit(rows)
    return docs.join(F.broadcast(chosen), key)
