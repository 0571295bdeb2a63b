import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwise.llm import repeated_text
from tickwise.llm.repeated_text import without_repeats
from tickwise.llm.suffix_groups import suffix_array


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffixes_are_in_order(symbols):
    symbols = [*symbols, 0]
    assert suffix_array(np.array(symbols)) == sorted(range(len(symbols)), key=lambda k: symbols[k:])


def plain_removal(texts, wanted):
    seen = {}
    for k, text in enumerate(texts):
        for at in range(len(text) - wanted + 1):
            seen.setdefault(text[at:at + wanted], []).append((k, at))
    gone = [bytearray(len(text)) for text in texts]
    for places in seen.values():
        for k, at in places if len(places) > 1 else ():
            gone[k][at:at + wanted] = b"\1" * wanted
    result = []
    for text, out in zip(texts, gone):
        left = bytes(c for c, o in zip(text, out) if not o)
        result.append((len(text), sum(out), sum(o and not (k and out[k - 1]) for k, o in enumerate(out)),
                       hashlib.sha256(left).hexdigest()))
    return result


@pytest.mark.parametrize("largest_group", [2000, 2])
def test_equals_a_search_of_all_strings(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeated_text, "LARGEST_GROUP", largest_group)
    rnd = random.Random(largest_group)
    letters = "abcdé "
    passage = ["".join(rnd.choices(letters, k=70)) for _ in range(4)]
    texts = [None, "", "short", "ab" * 60, "ab" * 60 + "c", "x" * 90]
    for _ in range(40):
        text = "".join(rnd.choices(letters, k=rnd.randint(0, 50)))
        for own in rnd.sample(passage, rnd.randint(0, 2)):
            a, b = sorted(rnd.sample(range(71), 2))
            text += own[a // 3:b + 20] + "".join(rnd.choices(letters, k=rnd.randint(0, 30)))
        texts += [text] * rnd.choice([1, 1, 1, 3])
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    result = without_repeats(docs.repartition(5), 40)
    assert result.columns == ["doc_id", "text", "start", "repeats"]
    got = {r.doc_id: tuple(r.repeats) for r in result.collect()}
    want = plain_removal([(t or "").encode() for t in texts], 40)
    assert [got[k] for k in range(len(texts))] == want
    assert sum(w[1] for w in want) > 1000


def test_repeats_across_the_borders_of_stretches(spark):
    rnd = random.Random(3)
    passage = "".join(rnd.choices("abcdefgh", k=90))
    border = repeated_text.CHUNK
    long_text = list("".join(rnd.choices("abcdefgh", k=2 * border + 500)))
    for at in (border - 45, 2 * border - 89, 2 * border + 39):
        long_text[at:at + 90] = passage
    texts = ["".join(long_text), "x" + passage[:60] + "y", "z" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r.repeats) for r in without_repeats(docs, 40).collect()}
    want = plain_removal([t.encode() for t in texts], 40)
    assert [got[k] for k in range(len(texts))] == want
    assert want[0][1] >= 270 and want[0][2] == 3


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string, repeats int")).count() == 0
