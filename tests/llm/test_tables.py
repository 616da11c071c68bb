"""URL verdicts, web archives, mixtures and shards."""

import base64
import gzip
import hashlib
from collections import Counter

from pyspark.sql import functions as F

from attriscope.llm import mixing, sharding, url_rules, warc


def test_curated_rules_and_mined_verdicts(spark):
    urls = ["https://A.Example.COM/de/1", "http://example.com/en/2", "http://x.example.com/en/2", "https://www.example.com/en/",
            "http://notexample.com/en/", "http://example.com", "http://example.com?x=/en/", None, "no scheme/", "",
            "a://b.net/es/://c.com/", "x://h\n/p"] + ["http://shop.net/fr/buy"] * 40 + ["http://shop.org/fr/buy", "http://news.org/en/read"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert rows[0] == ("a.example.com", "/de/1", "com/", "allow")
    assert rows[1][2:] == rows[2][2:] == ("example.com/en/", "block")
    assert rows[3][2:] == ("www.example.com/en/", "allow")
    assert rows[4][2:] == ("com/", "allow")
    assert rows[5][:3] == rows[6][:3] == ("example.com", "", None)
    assert rows[7][:3] == rows[8][:3] == rows[9][:3] == ("", "", None)
    assert rows[10] == ("b.net", "/es/://c.com/", "net/es/", "block")
    assert rows[11][:3] == ("h\n", "/p", None)
    assert rows[52][2:] == (None, "block"), "shop and buy go with blocked pages"
    assert rows[53][3] == "allow"
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_every_frequent_token_can_decide(spark):
    urls = [f"http://shop.net/fr/a{i}" for i in range(15) for _ in range(20)] + ["http://shop.net/fr/rare"] * 10 \
        + ["http://news.com/en/read"] * 310 + ["http://new.org/rare", "http://new.org/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert (rows[len(urls) - 2], rows[len(urls) - 1]) == ("block", "allow")


def test_fields_that_always_stand_together_count_as_one(spark):
    fixed = "&".join(f"field{i}=1" for i in range(24))
    urls = [f"http://shop.net/fr/a?{fixed}"] * 50 + ["http://news.com/en/read"] * 50 + ["http://new.org/x?field7=2", "http://new.org/read"]
    labelled = url_rules.with_host_and_path(spark.createDataFrame([(u,) for u in urls[:100]], "url string")) \
        .select(url_rules.url_tokens().alias("tokens"))
    items = url_rules.frequent_tokens(labelled, 0.01)
    assert len({items[f"field:field{i}"] for i in range(24)}) == 1 and items["path:read"] != items["field:field7"]
    rows = {r.page_id: r.verdict for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert (rows[100], rows[101]) == ("block", "allow"), "any one of the fields tells"


def test_as_many_tasks_read_as_archives_have_parts(spark):
    archives = warc.write_archives(spark.createDataFrame([(i, "http://x/", f"{i}" * 9) for i in range(200)], "page_id long, url string, html string"))
    size = archives.agg(F.sum("length")).first()[0]
    records = warc.read_archives(archives, split_bytes=size // 12)
    assert records.rdd.getNumPartitions() >= 12
    assert records.count() == 200


def test_archives_come_back_from_any_split(spark):
    html = ["<p>a</p>", "é" * 5000, None, "", "<p>a</p>", "\r\n\r\nWARC/1.1\r\n", "z" * 300_000]
    rows = [(i, f"http://x/ä b\n{i}" if i else None, h) for i, h in enumerate(html)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    for split in (97, 1000, 1 << 24):
        found = {int(r.record_id[10:-1]): r for r in warc.read_archives(archives, split).collect()}
        assert sorted(found) == list(range(len(html)))
        for i, text in enumerate(html):
            payload, row = (text or "").encode(), found[i]
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
            assert row.record_type == ("revisit" if i in (3, 4) else "response")
            assert row.payload == (None if i in (3, 4) else payload)
        assert (found[4].refers_to, found[3].refers_to) == ("<urn:page:0>", "<urn:page:2>")
    empty = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(empty).count() == 0


def test_false_magic_in_a_payload_is_no_record(spark, scratch):
    record = gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 60\r\n\r\n"
                           + (warc.MAGIC * 20) + b"\r\n\r\n", 0)
    with open(f"{scratch}/x.warc.gz", "wb") as f:
        f.write(b"junk" + record * 3)
    archives = spark.createDataFrame([(f"{scratch}/x.warc.gz", 3 * len(record) + 4)], "path string, length long")
    assert [r.payload_bytes for r in warc.read_archives(archives, 50).collect()] == [60] * 3


def test_shards_have_equal_counts_and_the_same_mixture(documents):
    sources = ["big"] * 700 + ["small"] * 200 + [None] * 100
    docs = documents(["t"] * 1000, sources).withColumn("slot", F.lit("old"))
    rows = sharding.interleaved_shards(docs, 7).collect()
    shards = {s: [r for r in rows if r.shard == s] for s in range(7)}
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    assert {len(x) for x in shards.values()} == {142, 143}
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        mix = Counter(r.source for r in own)
        assert abs(mix["big"] - 100) <= 2 and abs(mix["small"] - 200 / 7) <= 2 and abs(mix[None] - 100 / 7) <= 2
    few = sharding.interleaved_shards(docs.limit(3), 7).collect()
    assert len(few) == 3 and {r.slot for r in few} == {0}
    assert sharding.interleaved_shards(docs.limit(0), 7).count() == 0


def test_sampling_reaches_the_target_shares(documents):
    sources = ["big"] * 6000 + ["small"] * 1500 + [None] * 500
    docs = documents(["word " * 20] * 7998 + [None, ""], sources).withColumn("tokens", F.lit("old"))
    drawn = mixing.sample_to_targets(docs, kept_share=0.5, temper=0.5).collect()
    lifted = {s: (n / 8000) ** 0.5 for s, n in Counter(sources).items()}
    # The smallest source is asked for more than it has, so it is kept whole and the others share the rest.
    counts = Counter(r.source for r in drawn)
    assert counts[None] == 500
    assert abs(counts["big"] / counts["small"] - lifted["big"] / lifted["small"]) < 0.3
    assert {7998, 7999} <= {r.doc_id for r in drawn}
    assert mixing.sample_to_targets(docs.limit(0)).count() == 0
