import random
import re
from collections import Counter

import pytest

from attriscope.llm.collocations import mine_collocations


def expected(rows, least, most):
    words, phrases = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                for at in range(len(found) - size + 1):
                    phrases[lang or "und", tuple(found[at:at + size])] += 1
    out = []
    candidates = {k: a for k, a in phrases.items() if len(k[1]) > 1 and a >= least}
    longest = Counter()
    for (lang, phrase), a in candidates.items():
        for size in range(2, len(phrase)):
            for at in range(len(phrase) - size + 1):
                inner = lang, phrase[at:at + size]
                longest[inner] = max(longest[inner], a)
    for (lang, phrase), a in candidates.items():
        score, _, l, r = min((2_000_000 * a // (phrases[lang, phrase[:k]] + phrases[lang, phrase[k:]]), k,
                              phrases[lang, phrase[:k]], phrases[lang, phrase[k:]]) for k in range(1, len(phrase)))
        if 100 * longest[lang, phrase] < 80 * a:
            out.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    rows, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= most:
            rows.append((lang, rank[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return rows


@pytest.mark.parametrize("group_suffixes, numbered_words", [(2_000_000, 1000), (40, 5)])
def test_phrases_rank_as_full_counts_tell(spark, group_suffixes, numbered_words):
    draw = random.Random(5)
    vocabulary = ["new", "York", "ÉTÉ", "été", "in", "the", "of", "a", "a", "x.y", " ", "語"] + [f"w{i}" for i in range(9)]
    rows = [("en", None), (None, "One"), ("en", ""), ("fr", " . ,"), ("en", "a " * 500), ("en", "A" * 9000 + " b")]
    for _ in range(300):
        text = "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "\t ", " ", ", ", "\n", "\r", "!"])
                       for _ in range(draw.randrange(60)))
        rows.append((draw.choice(["en", "en", "fr", None]), text + draw.choice(["", "kind regards from us"])))
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = mine_collocations(frame, 10, 150, group_suffixes, numbered_words).orderBy("lang", "rank").collect()
    assert list(map(tuple, found)) == expected(rows, 10, 150)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
