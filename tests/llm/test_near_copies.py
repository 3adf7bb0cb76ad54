"""Both near-copy operators against a comparison of all pairs, on texts made up for the test."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pulsegrid.llm import linking, min_hash, near_copies

OPERATORS = [(near_copies.near_copy_groups, 5), (min_hash.near_copy_groups, 2)]


def word_sets(texts, width):
    lists = [(text or "").encode().lower().split() for text in texts]
    return [{tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set() for words in lists]


def by_all_pairs(rows, width):
    """(key, set size, smallest key reachable) of every (key, text)."""
    sets = word_sets([text for _, text in rows], width)
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return Counter((key, len(s), least.get(g) if s else key) for (key, _), s, g in zip(rows, sets, group))


def family(size, words, seed):
    """Texts that each differ from one text in up to a third of their words: some pairs link, most do not."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(10**6)}" for _ in range(words)]
    return [" ".join(f"x{draw.randrange(10**6)}" if draw.random() < share else w for w in base)
            for share in (draw.choice([0.005, 0.01, 0.03, 0.05, 0.1, 0.3]) for _ in range(size))]


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"{i * i % 997} {i % 50}" for i in range(20_000))
    odd = [None, "", " \n\t", "a", "A", "b a", "a b", "one two three four", "One two  three\nfour", "x " * 300, "x " * 299,
           long, long + " tail", "é è", "É è"]
    texts = odd + family(150, 60, 1) + family(60, 300, 2) + family(40, 12, 3)
    return [(None if i == 4 else i, text) for i, text in enumerate(texts)] + [(20, texts[20])]


@pytest.mark.parametrize("operator, width", OPERATORS)
def test_groups_match_all_pairs(spark, rows, operator, width):
    docs = spark.createDataFrame([(k, t, 1, "x", 2) for k, t in rows], "doc_id long, text string, label int, list string, n int")
    got = operator(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == by_all_pairs(rows, width)
    if width == 2:
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("operator, width", OPERATORS)
def test_no_documents(spark, operator, width):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_more_partitions_make_no_more_rows_of_shared_shingles(spark):
    docs = spark.createDataFrame([(text,) for text in family(50, 300, 4)], "text string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(tuple, near_copies.shared_shingles(docs).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and 50 < len(found[0]) <= 50 * near_copies.OVERLAP_PARTS


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(7)
    off = []
    for shared in (10, 200, 2000):
        one, two, both = (draw.integers(0, 2**63, n).astype(np.uint64) for n in (shared // 4, shared // 4, shared))
        hashes = np.concatenate([one, both, two, both])
        ranks = min_hash.signatures(hashes, np.repeat([0, 1], len(hashes) // 2), 2)
        assert len(np.unique(ranks[0] >> np.uint64(32))) <= min_hash.PLACES
        off.append(np.mean(ranks[0] == ranks[1]) - shared / (shared + 2 * (shared // 4)))
    assert max(map(abs, off)) < 0.15


def test_signatures_are_the_same_in_parts(monkeypatch):
    hashes = np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64)
    owner = np.sort(np.arange(5000) % 7)
    whole = min_hash.signatures(hashes, owner, 8)
    monkeypatch.setattr(min_hash, "ELEMENTS", 333)
    assert (min_hash.signatures(hashes, owner, 8) == whole).all()


def test_parity_sketches_never_differ_in_more_than_the_sets():
    draw = np.random.default_rng(5)
    both = draw.integers(0, 2**63, 700).astype(np.uint64)
    for apart in (0, 1, 40, 3000):
        extra = draw.integers(0, 2**63, apart).astype(np.uint64)
        hashes = np.concatenate([both, both, extra])
        words = linking.parity_words(hashes, np.repeat([0, 1], [700, 700 + apart]), 2)
        differ = sum(int(w).bit_count() for w in (words[0] ^ words[1]).view(np.uint64))
        assert differ <= apart and (apart > 100 or differ == apart or apart - differ < 10)
