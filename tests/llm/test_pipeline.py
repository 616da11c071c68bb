"""The whole chain from documents to shards, on texts made up for this test."""

import random

import corpus_pipeline


def prose(draw, words=120):
    return ". ".join(" ".join(draw.choice(WORDS) for _ in range(12)).capitalize() for _ in range(words // 12)) + "."


WORDS = [f"{a}{b}{c}" for a in ("ba", "tre", "so", "mi", "lu") for b in ("ran", "ti", "vel", "do") for c in ("", "s", "ing", "er")]


def test_documents_become_shards(spark, scratch):
    draw = random.Random(1)
    good = [prose(draw) for _ in range(160)]
    junk = ["|| $$ ## 123 !!! " * draw.randrange(5, 20) for _ in range(160)]
    item = " ".join(draw.choice(WORDS) for _ in range(14))
    texts = good + junk + good[:20] + [good[50] + " " + item + " " + good[51]] + [None, ""]
    # Names that the stages use for columns of their own.
    clashing = ["stat_length", "_words", "_text", "score", "predicted", "topic", "tokens", "probability", "key", "row", "_row", "id"]
    rows = [(i, t, "en", f"src{i % 3}", *[f"{i}"] * len(clashing)) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in clashing)
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 160), 0) for i in range(320)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.count() == len(kept[name])
        assert docs.columns == [c.split()[0] for c in columns.split(", ")] + (["shard", "slot"] if name == "shards" else [])
    ids = set(range(len(texts)))
    assert kept["quality"] & set(range(160, 320)) == set() and len(kept["quality"] & set(range(160))) > 150
    assert kept["near duplicates"] == kept["quality"] - set(range(320, 340)) and 340 in kept["near duplicates"]
    assert kept["benchmark leaks"] == kept["near duplicates"] - {340}
    assert kept["mixture"] <= kept["benchmark leaks"] <= ids and kept["shards"] == kept["mixture"]
    assert all(r["_words"] == r["key"] == str(r.doc_id) for r in docs.collect())
