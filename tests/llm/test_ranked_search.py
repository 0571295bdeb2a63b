import math
import random
import re
from collections import Counter

import numpy as np

from tickwise.llm import ranked_search as R


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain_search(docs, items, k):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, own in counted if own), sum(sum(own.values()) for _, own in counted)
    df = Counter(term for _, own in counted for term in own)
    queries = {}
    for item_id, text in items:
        if item_id is not None:
            queries.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, asked in queries.items():
        scores = []
        for doc_id, own in counted:
            m = 10 + 90 * sum(own.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                        * (1000000000 * own[term] // (1000 * own[term] + 8 * m)) for term in asked if term in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_equal_to_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(R, "SHARD_DOCUMENTS", 150)
    rnd = random.Random(6)
    vocabulary = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(400)] + ["The", "THE", "é", "É", "x_y", "ß1", "a\x1fb"]
    def text(longest):
        return rnd.choice([" ", ", ", "-"]).join(rnd.choices(vocabulary, k=rnd.randint(0, longest)))
    items = [(k, text(30)) for k in range(30)] + [(3, "the é"), (None, "the"), (50, None), (51, "..."), (52, "unheard")]
    docs = [(k, text(60)) for k in range(500)] + [(600 + k, items[k % 5][1] + " w1") for k in range(40)]
    docs += [(700, None), (701, ""), (702, "w1 " * 3000), (None, items[0][1]), docs[0], docs[0]]
    docs = [(*row, "clash") for row in docs]
    documents = spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    for k in (1, 10):
        got = sorted(map(tuple, R.ranked_documents(documents, queries, k).collect()))
        assert got == plain_search([row[:2] for row in docs], items, k)
    assert R.ranked_documents(documents.limit(0), queries).count() == 0
    assert R.ranked_documents(documents, queries.limit(0)).count() == 0


def test_bounds_on_pairs_skip_without_loss():
    rnd = np.random.default_rng(3)
    for _ in range(200):
        n, lists = 60, []
        for _ in range(rnd.integers(1, 9)):
            documents = np.flatnonzero(rnd.random(n) < rnd.choice([0.05, 0.5, 1]))
            if len(documents):
                lists.append((documents, rnd.integers(1, 4, len(documents)) * rnd.choice([1, 30])))
        pairs = [(a, b) for a, b in zip(lists[::2], lists[1::2] + lists[-1:] * (len(lists) % 2))]
        bounded = sorted(((R.pair_maximum(a, b), a, b) for a, b in pairs), key=lambda pair: -pair[0])
        whole = np.zeros(n, int)
        for documents, gains in lists:
            whole[documents] += gains
        found, scores = R.best_documents(bounded, n, 5)
        assert (scores == whole[found]).all()
        best = sorted(whole[whole > 0], reverse=True)[:5]
        wanted = set(np.flatnonzero(whole >= best[-1])) if best else set()
        assert wanted <= set(found) and (len(found) == len(wanted) or len(best) < 5 or scores.min() < best[-1])
