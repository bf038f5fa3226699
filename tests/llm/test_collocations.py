"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from motorlens.llm.collocations import Parser, mine_collocations

SCHEMA = "doc_id long, lang string, text string, rank int, a string"


def plain_collocations(docs, min_count, limit=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= min_count}
        kept = []
        for phrase, a in frequent.items():
            n = len(phrase)
            if any(
                100 * b >= 80 * a and any(longer[i : i + n] == phrase for i in range(len(longer) - n + 1))
                for longer, b in frequent.items()
                if len(longer) > n
            ):
                continue
            cuts = [(2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, n)]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:limit]):
            result.append((lang, rank + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def mine(spark, docs, **settings):
    rows = spark.createDataFrame([(i, lang, text, 1, "kept") for i, (lang, text) in enumerate(docs)], SCHEMA)
    return sorted(tuple(row) for row in mine_collocations(rows.repartition(4), **settings).collect())


def test_chunks_hold_every_phrase_once():
    random.seed(2)
    words = [str(random.randrange(200)).encode() for _ in range(5000)]
    chunks = list(Parser().chunks(b" ".join(words)))
    assert len(chunks) > 100
    found = [c.split(b" ")[i : i + 4] for c, starts in chunks for i in range(starts)]
    assert found == [words[i : i + 4] for i in range(len(words))]


def test_equals_plain_count(spark):
    random.seed(4)
    vocabulary = ["New", "york", "élan", "É", "ice", "cream", "cone", "x", "\x85", "the", "of", "a\xa0b", "中文", "z9"]
    phrases = ["new York", "ice cream cone", "the x of x", "x x x x x", "of the"]
    docs = []
    for _ in range(300):
        words = random.choices(vocabulary + 3 * phrases, k=random.randrange(60))
        docs.append((random.choice(["en", "fr", None]), "".join(w + random.choice("       \t  \n.,") for w in words)))
    # A third of all rows are copies of one text, and one text is very long.
    docs += [docs[0]] * 150 + [("en", "ice cream " * 50_000)]
    mined = mine(spark, docs, min_count=5)
    assert mined == plain_collocations(docs, 5)
    assert len(mined) > 100
    assert mine(spark, docs, min_count=5, limit=3) == [row for row in mined if row[1] <= 3]


def test_odd_rows(spark):
    assert mine(spark, []) == []
    assert mine(spark, [(None, None), ("en", ""), ("en", " ,.\n")]) == []
    assert mine(spark, [("en", "so so")] * 2, min_count=2) == [("en", 1, "so so", 2, 4, 4, 4, 500_000)]
