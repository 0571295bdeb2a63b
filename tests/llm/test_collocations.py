import random
import re
from collections import Counter

import numpy as np

from tickwise.llm import collocations as C
from tickwise.llm import quotient_filter as qf


def plain_collocations(rows, least, top):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            counts.update((lang, *piece[k:k + n]) for n in range(1, 6) for k in range(len(piece) - n + 1))
    often = {key: n for key, n in counts.items() if n >= least and len(key) > 2}
    inside = {(key[0], *key[a:b]) for key in often for a in range(1, len(key)) for b in range(a + 2, len(key) + 1)
              if b - a < len(key) - 1 and often[key] >= counts[(key[0], *key[a:b])]}
    found = []
    for key in often.keys() - inside:
        lang, *phrase = key
        a, n = often[key], words[lang]
        score, _, left, right = min(
            (1000 * a * n // (counts[(lang, *phrase[:k])] * counts[(lang, *phrase[k:])]), k,
             counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase)))
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, right, n))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def test_equal_to_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_WORDS", 500)
    monkeypatch.setattr(C, "SLICE_PAIRS", 500)
    monkeypatch.setattr(C, "TEXT_STEP", 50)
    rnd = random.Random(4)
    vocabulary = ["a", "A", "b", "of", "The", "x'y", "Ünï", "É", "é", "\x1f", "\x85", "z" * 300]
    rows = [(rnd.choice(["en", "de", None, "und"]), "".join(
        rnd.choice(vocabulary) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rnd.randint(0, 60))))
        for _ in range(400)]
    rows += [("en", None), (None, ""), ("fr", " .,"), ("en", "over and over and over again " * 200), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, text string, word string").repartition(3)
    for least, top in ((5, 2000), (20, 7)):
        got = sorted(map(tuple, C.collocations(docs, least, top).collect()))
        assert got == plain_collocations(rows, least, top)
    assert C.collocations(docs.limit(0)).count() == 0


def test_filters_lose_nothing():
    rnd = np.random.default_rng(1)
    for bits, length, slice_bits in ((1, 2, 0), (5, 2, 3), (9, 5, 4), (31, 3, 2), (31, 2, 0)):
        ids = np.minimum(rnd.integers(1, 1 << bits, (5000, length)), rnd.integers(1, 1 << bits, (5000, 1)))
        head, rest = qf.permuted(ids, bits)
        assert (qf.restored(head, rest, bits) == ids).all()
        head, rest, counts = qf.merged(head, rest, np.full(len(ids), 300))
        low_bits, back = 2 * bits - slice_bits, Counter()
        for slice_ in range(1 << slice_bits):
            own = head >> np.uint64(low_bits) == slice_
            entry = qf.packed(head[own], rest[own], counts[own], low_bits)
            heads, rests, numbers = qf.unpacked(entry, slice_, low_bits, length)
            back.update(dict(zip(map(tuple, qf.restored(heads, rests, bits).tolist()), numbers.tolist())))
        assert back == {key: 300 * n for key, n in Counter(map(tuple, ids.tolist())).items()}
