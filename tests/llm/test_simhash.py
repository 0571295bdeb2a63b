import random
import re

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwise.llm.components import connected_components
from tickwise.llm.simhash import close_pairs, near_duplicates, one_per_group, segments, simhash


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aBc É\t\n\x0b\x1c\xa0"), max_size=60))
def test_fingerprint_is_the_majority_of_shingle_bits(text):
    assert simhash(text.encode(), 4) == plain_simhash(text)


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def signed(x):
    return x - (x >> 63 << 64)


def test_close_pairs_are_all_pairs_within_the_distance_once(spark):
    rnd = random.Random(5)
    values = {0, 1, 1 << 63, (1 << 64) - 1}
    for _ in range(30):
        value = rnd.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in rnd.sample(range(64), rnd.randint(1, 3)):
                value ^= 1 << bit
    for distance in (4, 1):
        got = sorted(map(tuple, close_pairs(
            spark.createDataFrame([(signed(v),) for v in values], "bits long"), distance).collect()))
        want = sorted((signed(a), signed(b)) for a in values for b in values
                      if signed(a) < signed(b) and (a ^ b).bit_count() <= distance)
        assert got == want
    assert segments(4) == [(0, 21), (21, 21), (42, 22)]


def test_the_fingerprint_index_is_not_broadcast(spark):
    prints = spark.createDataFrame([(1,), (3,)], "bits long")
    plan = close_pairs(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(50, 60)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long"))
           .collect()}
    label = smallest_reachable({x for link in links for x in link}, links)
    assert got == {n: c for n, c in label.items() if n != c}


def test_groups_of_odd_rows(spark):
    rnd = random.Random(1)
    long = " ".join(f"w{rnd.randint(0, 900)}" for _ in range(1500))
    texts = [long, long + " end", long.replace("w7 ", "w8 "), None, "", "  ", "one two", "One  two", long.upper(),
             " ".join(f"v{k}" for k in range(300))]
    rows = [(10 + k, text, "c", 3) for k, text in enumerate(texts)] + [(10, long, "c", 3), (None, "x y", "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id int")
    got = near_duplicates(docs).collect()
    prints = {(r.doc_id, r.fingerprint) for r in got}
    assert len(got) == len(rows)
    assert prints == {(d, f"{plain_simhash(t or ''):016x}") for d, t, *_ in rows}
    named = {d: int(f, 16) for d, f in prints if d is not None}
    linked = [(a, b) for a in named for b in named if (named[a] ^ named[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == smallest_reachable(named, linked)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    label = smallest_reachable(named, linked)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({*label.values(), 0})
    assert near_duplicates(docs.limit(0)).count() == 0
