"""Text quality from a sparse ensemble of rules.

A forest of trees on text statistics proposes conditions: every path from a root is a
conjunction of thresholds. A logistic regression with a lasso penalty weighs the
conjunctions and drops most of them. What remains is compiled into one Spark
expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import functools
import math
import operator
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.folders import keep

# A rule: (statistic, above, threshold) conditions that must all hold.
Rule = tuple[tuple[str, bool, float], ...]
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÀÂÇÈÉÊËÎÏÔÙÛŒÁÍÑÓÚ"
SAMPLE_ROWS = 20_000


def with_statistics(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add statistics of the whole text (null counts as empty) and return their names."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.withColumn("_text", text).withColumn("_words", F.split(F.translate("_text", "\n\t\r", "   "), " "))
    size = F.greatest(F.length("_text"), F.lit(1))
    share = lambda marks: (F.length("_text") - F.length(F.translate("_text", marks, ""))) / size
    count = F.greatest(F.size("_words"), F.lit(1))
    repeats = F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1)))) / count
    lines = F.greatest(F.length("_text") - F.length(F.translate("_text", "\n", "")) + 1, F.lit(1))
    columns = {
        "stat_length": F.log1p(F.length("_text")), "stat_word_length": size / count, "stat_repeats": repeats,
        "stat_distinct": F.size(F.array_distinct("_words")) / count, "stat_line_length": F.log1p(size / lines),
        "stat_upper": share(UPPER), "stat_digits": share("0123456789"), "stat_commas": share(",;:"),
        "stat_stops": share(".?"), "stat_shouts": share("!"), "stat_bars": share("|\\/_"),
        "stat_symbols": share("*#$%&@^~+=<>{}[]"),
    }
    return words.withColumns({k: v.cast("double") for k, v in columns.items()}).drop("_text", "_words"), list(columns)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rules on all paths of trees, read from their printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-+\dEe.]+)\)", line)
        if re.match(r" *Tree ", line):
            path = []
        elif found:
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, (names[int(found[3])], found[4] == ">", float(found[5])))]
            rules.add(tuple(sorted({x[1] for x in path})))
    return rules


def holds(rule: Rule) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    conditions = [F.col(name) > value if above else F.col(name) <= value for name, above, value in rule]
    return functools.reduce(operator.and_, conditions).cast("double")


class RuleModel:
    """Weighted rules; their sum through the logistic function is the score."""

    def __init__(self, base: float, weights: dict[Rule, float]):
        self.base, self.weights = base, weights

    def score(self) -> Column:
        terms = [holds(rule) * F.lit(weight) for rule, weight in self.weights.items()]
        score = 1 / (1 + F.exp(-functools.reduce(operator.add, terms, F.lit(self.base))))
        # The row id holds for every row. It keeps Spark from moving a filter on the score below the
        # statistics, where each rule would compute them anew.
        return F.when(F.monotonically_increasing_id() >= 0, score)


def fit_rules(labelled: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS, trees: int = 30, depth: int = 3,
              penalty: float = 0.0005, seed: int = 42) -> RuleModel:
    """Fit on (text, label) rows; labels other than 0 and 1 are left out.

    At most about `sample_rows` rows are used, drawn at random, which bounds the cost of
    fitting. With labels of one kind only, or none, every text gets that kind's share
    (0.5 without labels), smoothed by one row of each kind.
    """
    known = labelled.where(F.col(label).isin(0, 1)).select("text", F.col(label).cast("double").alias("label"))
    total, good = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return RuleModel(math.log((good + 1) / (total - good + 1)), {})
    drawn = known if total <= sample_rows else known.sample(sample_rows / total, seed)
    measured, names = with_statistics(drawn)
    sample = keep(measured.drop("text"), "sample").coalesce(4)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample).persist()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed) \
        .fit(vectors)
    vectors.unpersist()
    rules = sorted(tree_rules(forest.toDebugString, names))
    marks = sample.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features")).persist()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=20).fit(marks)
    marks.unpersist()
    return RuleModel(lasso.intercept, {r: w for r, w in zip(rules, lasso.coefficients.toArray().tolist(), strict=True) if w})


def with_quality(docs: DataFrame, model: RuleModel, threshold: float = 0.7) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on).

    Every row gets a score: null and empty texts are scored by their statistics, too.
    Other columns pass through, but for score, predicted and stat_ columns, which are
    replaced. An empty table gives an empty table.
    """
    measured, names = with_statistics(docs.drop("score", "predicted"))
    return measured.withColumn("score", model.score()).drop(*names) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
