"""Verdicts on URLs from curated host and path rules and from mined token rules.

A curated rule decides every URL under its host and path. The URLs that curated
rules decide are the labelled examples for all others: FP-growth finds token
combinations that go with one verdict, weak and redundant rules are pruned, and
an inverted index from tokens to rules finds the rules whose tokens a URL holds.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.folders import keep

# (verdict, host and path): the longest rule that fits a URL decides.
CURATED_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path`; both empty for null or a URL without ://."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, _URL, 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, _URL, 2)})


def curated(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits host and path; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for say, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, say).otherwise(verdict)
    return rule, verdict


def url_tokens() -> Column:
    """Distinct tokens of a URL: host labels, path parts and names of query fields."""
    named = lambda kind, parts: F.transform(parts, lambda p: F.concat(F.lit(kind + ":"), p))
    query = F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    fields = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    return F.array_distinct(F.concat(named("host", F.split("host", r"\.")), named("path", F.split("path", "/")),
                                     named("field", fields)))


def frequent_tokens(labelled: DataFrame, min_support: float) -> dict[str, str]:
    """The tokens that at least a share of `min_support` of the labelled URLs hold, each with the item it counts as.

    Tokens that stand in exactly the same labelled URLs, such as the fixed fields of a query, tell
    the same and count as one item; combined, they would double the number of rules with each
    token. There are at most as many tokens as an average URL has, divided by `min_support`.
    """
    total = labelled.count()
    # Equal sums over two hashes of the URLs' token sets: the tokens stand in the same URLs.
    where = [F.sum(F.xxhash64("tokens", F.lit(n)).cast("decimal(38,0)")).alias(f"where_{n}") for n in (0, 1)]
    found = labelled.select(F.explode("tokens").alias("token"), "tokens").groupBy("token").agg(F.count(F.lit(1)).alias("n"), *where)
    items: dict = {}
    return {r.token: items.setdefault((r.n, r.where_0, r.where_1), r.token)
            for r in sorted(found.where(F.col("n") >= min_support * total).collect(), key=lambda r: r.token)}


def held_items(tokens: str | Column, items: dict[str, str]) -> Column:
    """The distinct items of frequent tokens, in order."""
    known = F.array_intersect(tokens, F.array(*map(F.lit, items)))
    merged = [F.lit(x) for token, item in items.items() if token != item for x in (token, item)]
    if merged:
        known = F.array_distinct(F.transform(known, lambda t: F.coalesce(F.try_element_at(F.create_map(*merged), t), t)))
    return F.array_sort(known)


def mine_rules(labelled: DataFrame, items: dict[str, str], min_support: float, min_confidence: float) -> DataFrame:
    """(rule, antecedent, verdict, confidence, support) mined from labelled URLs.

    Rules no surer than the verdict's share of all labelled URLs say nothing and don't
    count. A rule goes if leaving out one of its tokens gives a rule for the same
    verdict that is as sure.
    """
    verdict = F.when(F.col("blocked") == 1, "verdict:block").otherwise("verdict:allow")
    baskets = labelled.select(F.array_append(held_items("tokens", items), verdict).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = keep(model.associationRules.where(F.col("consequent")[0].startswith("verdict:") & (F.col("lift") > 1)).select(
        F.concat_ws(" ", F.array_sort("antecedent")).alias("rule"), F.array_sort("antecedent").alias("antecedent"),
        F.substring(F.col("consequent")[0], 9, 5).alias("verdict"), "confidence", "support"), "rules")
    shorter = rules.select("rule", "verdict", "confidence", F.explode("antecedent").alias("t"), "antecedent") \
        .select(F.col("rule").alias("longer"), "verdict", F.col("confidence").alias("_sure"),
                F.concat_ws(" ", F.array_remove("antecedent", F.col("t"))).alias("rule"))
    redundant = shorter.join(rules, ["rule", "verdict"]).where("confidence >= _sure") \
        .select(F.col("longer").alias("rule"), "verdict").distinct()
    return rules.join(redundant, ["rule", "verdict"], "left_anti")


def matched_verdicts(kinds: DataFrame, rules: DataFrame) -> DataFrame:
    """(held, mined) for each distinct token set `held` with a matching rule.

    The inverted index lists each rule under its tokens; a rule matches when as
    many of its tokens are found as it has. The surest match decides, then the one
    with most support, then block.
    """
    index = rules.select("rule", "verdict", "confidence", "support", F.size("antecedent").alias("needed"),
                         F.explode("antecedent").alias("token"))
    hits = kinds.select("held", F.explode("held").alias("token")).join(index, "token") \
        .groupBy("held", "rule", "verdict", "confidence", "support", "needed").count().where("count = needed")
    return hits.groupBy("held").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = CURATED_RULES, min_support: float = 0.01,
               min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """Add host, path, rule (the curated rule or null) and verdict (allow or block).

    Needs the column url; other columns pass through, but for host, path, rule and
    verdict, which are replaced. URLs that no curated or mined rule fits, null ones
    among them, get `default`. Repeated rows are judged alike; an empty table gives
    an empty table.
    """
    rule, verdict = curated(rules)
    parsed = with_host_and_path(pages.drop("host", "path", "rule", "verdict")) \
        .withColumns({"rule": rule, "verdict": verdict})
    labelled = parsed.where("verdict is not null") \
        .select((F.col("verdict") == "block").cast("int").alias("blocked"), url_tokens().alias("tokens"))
    items = frequent_tokens(labelled, min_support)
    if not items:
        return parsed.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    open_urls = parsed.withColumn("_held", held_items(url_tokens(), items))
    kinds = open_urls.where("verdict is null").select(F.col("_held").alias("held")).distinct()
    # Written first, so that the join can split the pages of a very common token set.
    mined = keep(matched_verdicts(kinds, mine_rules(labelled, items, min_support, min_confidence)), "verdicts")
    return open_urls.join(mined, F.col("_held") == F.col("held"), "left") \
        .withColumn("verdict", F.coalesce("verdict", "mined", F.lit(default))).drop("_held", "held", "mined")
