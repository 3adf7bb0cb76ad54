"""Ranked search against a score of every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from pulsegrid.llm import blocks, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_all_scores(docs, items, best):
    held = [(key, Counter(terms(text))) for key, text in docs]
    size = sum(bool(c) for _, c in held)
    total = sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    want = {}
    for item, text in items:
        scores = []
        for key, c in held:
            m = 25 + (75 * c.total() * size) // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, key is None, key or 0, key))
        want |= {(item, n + 1): (row[3], -row[0]) for n, row in enumerate(sorted(scores)[:best])}
    return want


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_search_matches_all_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "text_blocks", lambda batches, text: blocks.text_blocks(batches, text, block_bytes))
    draw = random.Random(11)
    words = [f"{a}{b}" for a in "abcdéß日" for b in range(12)]
    text = lambda n: draw.choice([" ", ", ", "-", "\x00"]).join(words[int(draw.paretovariate(0.6)) % 84] for _ in range(n))
    docs = [(i, text(draw.randrange(60))) for i in range(300)]
    docs += [(300, docs[7][1]), (301, docs[7][1].upper()), (7, docs[7][1]), (302, None), (303, ""), (304, "!? \t"),
             (None, "rare words"), (305, "rare words"), (306, text(30_000))]
    items = [(i, text(40)) for i in range(12)] + [(20, "rare Rare words"), (21, None), (22, ""), (23, "unheard"), (24, docs[7][1])]
    frame = spark.createDataFrame([(t, k, 1, 2) for k, t in docs], "text string, doc_id long, rank int, score int").repartition(3)
    index = search.index_blocks(frame).cache()
    queries = spark.createDataFrame([*items, items[3]], "item_id int, text string")
    for best in (1, 10):
        rows = search.search(queries, index, "bigint", best).collect()
        assert {(r.item_id, r["rank"]): (r.key, r.score) for r in rows} == by_all_scores(docs, items, best)
    assert search.search(queries.limit(0), index, "bigint").isEmpty()
    monkeypatch.setattr(search, "QUERY_BYTES", 300)
    assert {(r.item_id, r["rank"]): (r.key, r.score) for r in search.search(queries, index, "bigint").collect()} == by_all_scores(docs, items, 10)


def test_search_without_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.search(queries, search.index_blocks(none), "bigint").isEmpty()
    assert search.search(queries, search.index_blocks(spark.createDataFrame([(1, None)], "doc_id long, text string")), "bigint").isEmpty()
