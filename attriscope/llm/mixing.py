"""Sampling documents so that sources, languages and topics reach target weights.

Token counts are summed by (source, lang, topic). Iterative proportional fitting
rescales these cells to the target total of each source, of each language and of
each topic in turn, never above what a cell holds. A cell's final weight over its
tokens is the probability with which its documents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.folders import keep

MARGINS = ["source", "lang", "topic"]

# Words that mark a topic; a document belongs to the topic with most of them.
TOPIC_WORDS = {
    "law": ["court", "law", "license", "contract", "rights", "loi", "contrat", "gesetz", "vertrag", "ley"],
    "technology": ["software", "code", "data", "function", "server", "logiciel", "daten", "datos"],
    "business": ["market", "price", "company", "sales", "entreprise", "firma", "empresa", "mercado"],
    "science": ["research", "theory", "energy", "study", "recherche", "forschung", "ciencia"],
    "people": ["email", "phone", "family", "life", "vie", "leben", "vida", "contact"],
}


def words_of(text: str) -> Column:
    """The lower-cased words of a text column; none for null."""
    spaced = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), "\n\t\r.,;:!?()\"", " " * 12)
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def with_topic(docs: DataFrame) -> DataFrame:
    """Add `tokens` (words) and `topic` (the best match of TOPIC_WORDS, else general)."""
    literals = lambda words: F.array(*map(F.lit, words))
    telling = literals(sorted({w for words in TOPIC_WORDS.values() for w in words}))
    marked = docs.withColumn("_words", words_of("text")) \
        .withColumns({"tokens": F.size("_words").cast("long"), "_found": F.array_intersect("_words", telling)})
    scores = [F.struct(F.size(F.array_intersect("_found", literals(words))).alias("n"), F.lit(topic).alias("topic"))
              for topic, words in TOPIC_WORDS.items()]
    best = F.greatest(*scores)
    return marked.withColumn("topic", F.when(F.size("_found") > 0, best["topic"]).otherwise("general")) \
        .drop("_words", "_found")


def tempered_targets(cells: DataFrame, kept_share: float, temper: float) -> DataFrame:
    """Add target_<margin>: the tokens wanted from the margin's value.

    Shares are raised to the power `temper` (below 1 lifts small sources) and
    scaled so that all together keep `kept_share` of the tokens.
    """
    total = F.sum("tokens").over(Window.partitionBy())
    for m in MARGINS:
        margin = Window.partitionBy(m)
        lifted = F.pow(F.sum("tokens").over(margin) / total, F.lit(temper))
        cells = cells.withColumns({"_lifted": lifted, "_cells": F.count(F.lit(1)).over(margin)})
        norm = F.sum(F.col("_lifted") / F.col("_cells")).over(Window.partitionBy())
        cells = cells.withColumn(f"target_{m}", F.col("_lifted") / norm * total * kept_share) \
            .drop("_lifted", "_cells")
    return cells


def rake(cells: DataFrame, tolerance: float = 0.001, max_steps: int = 10) -> DataFrame:
    """Fit `weight` to the target_<margin> columns, with weight <= tokens.

    The cells are few (one per source, language and topic), so they stay in one
    partition and no step shuffles. Stops once no weight moves by more than
    `tolerance` of its size, or after `max_steps` steps of three rounds.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(max_steps):
        cells = cells.withColumn("_before", F.col("weight"))
        for _ in range(3):
            for m in MARGINS:
                reached = F.sum("weight").over(Window.partitionBy(m))
                cells = cells.withColumn("weight", F.when(reached > 0, F.least(
                    F.col("tokens").cast("double"), F.col("weight") * F.col(f"target_{m}") / reached)).otherwise(0.0))
        cells = keep(cells, "cells").coalesce(1)
        moved = cells.agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.greatest("tokens", F.lit(1)))).first()[0]
        cells = cells.drop("_before")
        if moved is None or moved < tolerance:
            break
    return cells


def sample_to_targets(docs: DataFrame, kept_share: float = 0.7, temper: float = 0.7, seed: int = 42) -> DataFrame:
    """The documents drawn for the target mixture, with topic, tokens and probability.

    Needs doc_id, text, source and lang; other columns pass through, but for
    columns named topic, tokens or probability, which are replaced. A null source
    or language is a value of its own. Texts without words have no weight and are
    kept. The draw depends on doc_id and seed alone, so repeated rows share one
    fate. An empty table gives an empty table.
    """
    marked = with_topic(docs.drop("topic", "tokens", "probability"))
    cells = keep(marked.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells").coalesce(1)
    fitted = rake(tempered_targets(cells, kept_share, temper))
    chances = fitted.select(*[F.col(m).alias(f"_{m}") for m in MARGINS],
                            F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
                            .alias("probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / float(1 << 53)
    same_cell = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    return marked.join(chances, same_cell).drop(*[f"_{m}" for m in MARGINS]) \
        .where((F.col("tokens") == 0) | (draw < F.col("probability")))
