import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tickwise.llm.phrase_fingerprint import (add_phrases, edit_resistance, fingerprint_pair, likeness,
                                             phrase_fingerprint)

SCHEMA = "doc_id long, text string, fingerprint string, follows int"


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abé"), max_size=80))
def test_phrases_are_the_shortest_new_pieces(text):
    want, phrase, start = set(), "", 0
    for k, c in enumerate(text):
        phrase += c
        if phrase not in want:
            want.add(phrase)
            phrase, start = "", k + 1
    got = set()
    assert add_phrases(text, 0, got) == start
    assert got == want


@settings(max_examples=100, deadline=None)
@given(st.text("ab", max_size=60), st.text("ab", max_size=20), st.text("ab", max_size=20))
def test_shared_beginnings_change_nothing(begin, one, other):
    pair = fingerprint_pair(begin + one, begin + other, len(begin))
    assert pair == (phrase_fingerprint(begin + one), phrase_fingerprint(begin + other))


def test_each_document_meets_its_successor(spark):
    rnd = random.Random(3)
    letters = "abcdefgh"
    rows = {5 * k: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(rnd.choice([0, 1, 30, 400]))) for k in range(60)}
    rows[35], rows[40], rows[45] = None, "same " * 90, "same " * 90
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows.items()], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in edit_resistance(docs).collect()}
    ids = sorted(rows)
    assert sorted(got) == ids
    for own, after in zip(ids, [*ids[1:], ids[0]]):
        text, following, r = rows[own] or "", rows[after] or "", got[own]
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == phrase_fingerprint(text) and r.edited_fingerprint == phrase_fingerprint(edited)
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == likeness(r.fingerprint, phrase_fingerprint(following))
    long = [r for r in got.values() if r.n_chars > 2000]
    assert all(r.near_edited > 0.4 and r.near_edited > r.near_next for r in long)
    assert got[40].near_next == 1


def test_odd_tables(spark):
    assert edit_resistance(spark.createDataFrame([], SCHEMA)).count() == 0
    (one,) = edit_resistance(spark.createDataFrame([(1, "abcd" * 9, "x", 1)], SCHEMA)).collect()
    assert one.near_next == 1
    same = edit_resistance(spark.createDataFrame([(1, "ab", "x", 1), (1, "ab", "x", 1), (None, "c", "x", 1)], SCHEMA))
    assert sorted(r.doc_id or 0 for r in same.collect()) == [0, 1, 1]
