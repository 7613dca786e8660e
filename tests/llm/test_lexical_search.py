"""Ranked search against a plain scoring of every query with every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from issuerscope.llm.lexical_search import benchmark_matches, exact_product, search

DOCS, ITEMS = "doc_id long, text string, score string, item long", "item_id long, text string, rank string"


def terms(text):
    letters = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in letters]


def plain_search(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            norm = 25 + 75 * sum(count.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                        * (1_000_000_000 * count[word] // (1000 * count[word] + 8 * norm)) for word in terms(text))
            scores += [(-score, doc_id)] if score > 0 else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_plain_scoring(spark):
    pick = random.Random(7)
    words = ["The", "the", "of", "É", "é", "x1", "日本", "a-b", "İ", "rare", "KK"] + [f"w{i}" for i in range(40)]
    docs = [(i, pick.choice([" ", ",", "\n", "_"]).join(pick.choices(words, k=pick.choice([0, 1, 5, 30, 400])))) for i in range(300)]
    docs += [(1000 + i, "rare words") for i in range(30)] + [(2000, None), (2001, ""), (2002, "--")]  # ties, empty texts
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(20)] + [(50, "rare"), (51, None), (52, "unseen"), (53, "the " * 3000)]
    found = search(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(5),
                   spark.createDataFrame([(*i, "x") for i in items + items[:3]], ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 1), (None, "a", "", 1)], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in search(docs, items).orderBy("rank").collect()] == [1, None]


def test_products_beyond_doubles_are_exact():
    pick = np.random.default_rng(3)
    weights, impacts = pick.integers(0, 10**10, (3, 50)), pick.integers(0, 10**6, (50, 4))
    assert (exact_product(weights.astype(float), impacts.astype(float)) == weights @ impacts).all()


def test_benchmark_matches(spark, tmp_path):
    docs, items = [(i, f"text {i % 7} of page {i % 3}") for i in range(40)], [(1, "page 2"), (2, "text 5, page 1")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_matches(spark, str(tmp_path)).collect())) == plain_search(docs, items)
