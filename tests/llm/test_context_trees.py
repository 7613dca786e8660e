"""Text probabilities against a plain context tree and on texts left out of learning."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issuerscope.llm import context_trees
from issuerscope.llm.context_trees import DEPTH, document_scores, score_texts

SCHEMA = "doc_id long, text string, word string, block long"


def plain_model(texts):
    """Log10 probability of a text under a context tree that keeps whole lists of decisions."""
    seen = defaultdict(lambda: [0, 0])

    def path(words):
        padded = b" " * DEPTH + b" ".join(words) + b" "
        for at in range(DEPTH, len(padded)):
            bits = f"{padded[at]:08b}"
            for i, bit in enumerate(bits):
                yield [(bits[:i], padded[at - depth:at]) for depth in range(DEPTH + 1)], int(bit)

    for text in texts:
        for contexts, bit in path(text):
            for context in contexts:
                seen[context][bit] += 1
    children = defaultdict(list)
    for bits, context in list(seen):
        if context:
            children[bits, context[1:]].append((bits, context))
    logs = {}

    def explained(node):
        a, b = seen[node]
        own = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
        below = sum(explained(child)[1] for child in children[node])
        whole = own if len(node[1]) == DEPTH else max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
        logs[node] = own - math.log(2) - whole if len(node[1]) < DEPTH else 0.0, whole
        return logs[node]

    for node in [node for node in list(seen) if not node[1]]:
        explained(node)

    def probability(words):
        total = 0.0
        for contexts, bit in path(words):
            known = [context for context in contexts if sum(seen.get(context, (0, 0)))]
            one = 0.5
            for context in reversed(known):
                a, b = seen[context]
                share = 1.0 if context == known[-1] else math.exp(logs[context][0])
                one = share * (b + .5) / (a + b + 1) + (1 - share) * one
            total += math.log10(one if bit else 1 - one)
        return total
    return probability


def test_scores_equal_a_plain_tree(spark):
    pick = random.Random(2)
    vocabulary = ["a", "The", "the", "thesis", "é", "日本", "x" * 40, "?"] + [f"un{i}seen" for i in range(30)]
    texts = [pick.choice([" ", "\n", "\t "]).join(pick.choices(vocabulary, k=pick.randint(0, 12))) for _ in range(60)] + [None, "", "  "]
    rows = [(i, text, "w", 0) for i, text in enumerate(texts)]
    lower = lambda text: [w.encode().lower() for w in (text or "").split()] + [b"\n"]
    counts = Counter(w for i, text in enumerate(texts) if i % 3 for w in lower(text))
    model, total = plain_model([lower(text) for i, text in enumerate(texts) if i % 3]), sum(counts.values())
    got = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(rows)
    for row in got:
        words = lower(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (total + .5 * (len(counts) + 1))) for w in words))
        assert row.score == pytest.approx(model(words), abs=1e-6)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "ab", "w", 0), (1, None, "w", 0), (1, "ab", "w", 0)], SCHEMA)
    even = {(r.doc_id, r.n_tokens): r.score for r in score_texts(docs, F.lit(False)).collect()}
    assert even == {key: pytest.approx(math.log10(.5) * 8 * n) for key, n in {(None, 2): 5, (1, 1): 2, (1, 2): 5}.items()}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_likelier_than_word_counts_on_texts_left_out(spark, tmp_path):
    pick = random.Random(9)
    phrases = [" ".join(f"{pick.choice('bcdf')}{pick.choice('aeiou')}{pick.choice('lmnr')}" for _ in range(6)) for _ in range(40)]
    docs = [(i, " ".join(pick.choices(phrases, k=10))) for i in range(300)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    left_out = document_scores(spark, str(tmp_path)).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert 30 < left_out[2] < 90 and left_out[0] > 0.8 * left_out[1]


def test_memory_of_a_block_goes_by_its_different_windows(monkeypatch):
    monkeypatch.setattr(context_trees, "HELD_WINDOWS", 20_000)
    pick = random.Random(4)
    vocabulary = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=3000)).encode() for _ in range(20)]

    def counted(times):
        block = pa.table({"block": [0] * 20 * times, "learn": [True] * 20 * times, "text": texts * times})
        tracemalloc.start()
        items = context_trees.block_items(block)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return dict(zip(items.column("item").to_pylist(), items.column("learned").to_pylist())), peak

    (once, small), (often, large) = counted(1), counted(10)
    assert often == {item: 10 * learned for item, learned in once.items()}
    assert large < 1.5 * small
