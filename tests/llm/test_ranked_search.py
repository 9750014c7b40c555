"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from estatelake.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k):
    terms = lambda t: WORD.findall((t or "").translate(LOWER))
    texts = [(key, Counter(terms(t))) for key, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    held = Counter(w for _, c in texts for w in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for key, c in texts:
            m = 50 + 50 * c.total() * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in words if c[w])
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return Counter(out)


def texts(n, seed, longest=40):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "The", "the"]
    pick = lambda: words[min(int(draw.expovariate(0.08)), len(words) - 1)]
    return [draw.choice([" ", "-", ", "]).join(pick() for _ in range(draw.randint(0, longest))) for _ in range(n)]


@pytest.mark.parametrize("k", [1, 3, 50])
@pytest.mark.parametrize("block_bytes", [2_000_000, 300])
def test_equals_the_plain_version(spark, monkeypatch, k, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    docs = [*enumerate(texts(400, 1)), (3, "w50 w51"), (3, "w50 w51"), (None, "w50 w51"), (900, None), (901, "the " * 5000)]
    items = [*enumerate(texts(20, 2, 12)), (3, "w50 other"), (None, "w51"), (77, None), (78, "unseen")]
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as rank"),
                                       spark.createDataFrame(items, "item_id long, text string"), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_ranking(docs, items, k)


def test_new_texts_are_taken_up_only_while_they_can_reach_the_best():
    rare, common = (np.array([0, 1]), np.array([100, 90])), (np.arange(5), np.full(5, 10))
    assert ranked_search.score_term_at_a_time([rare, common], 5, 2, 1).tolist() == [110, 100, 0, 0, 0]
    assert ranked_search.score_term_at_a_time([rare, common], 5, 3, 1).tolist() == [110, 100, 10, 10, 10]


def test_empty_tables_give_an_empty_result(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranked_search.rank_documents(none, items).collect() == []
    assert ranked_search.rank_documents(none.selectExpr("1L as doc_id", "'x' as text"), items.limit(0)).collect() == []
