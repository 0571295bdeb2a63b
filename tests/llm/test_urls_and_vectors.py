import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.llm.url_filter import LONGEST, RULES, character_model, filter_urls, with_ratio
from tickwise.llm.vector_search import nearest_by_product, threshold_search, whole_steps


def plain_rule(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_rules_and_models(spark):
    rnd = random.Random(2)
    urls = [None, "", "no scheme", "http://", "HTTPS://WWW.Org", "x://org/a?b/c#d", "http://a.org#f/", "a://b://c.com/fr/",
            "http://notorg/", "http://example.org/es/1", "http://q.example.org/en/12", "http://example.org/en/2",
            "http://ünï.com/de/\n?x", "http://É.ORG/É"]
    for _ in range(300):
        name = "".join(rnd.choices("abcde", k=6))
        urls += [f"http://{name}.com/fr/{name}", f"http://xqz{name}.com/de/{name}", f"http://xqz{name}.net/de/{name}"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = sorted(filter_urls(pages).collect())
    for r in got:
        host, path, rule, verdict = plain_rule(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    judged = [r.verdict for r in got if r.rule is None and r.url and "xqz" in r.url]
    assert len(judged) == 300 and judged.count("block") > 290
    assert filter_urls(pages.limit(0)).count() == 0
    assert {r.ratio for r in filter_urls(pages.where("url is null or url = ''")).collect()} == {0.0}


def test_columns_with_inner_names_keep_their_values(spark):
    names = ["matched", "rated_url", "rated_sum", "number", "ahead", "own"]
    pages = spark.createDataFrame([(f"http://{k % 7}.com/{t}/{k}", *(f"{n}{k}" for n in names)) for k in range(20)
                                   for t in ("fr", "de", "x")], ", ".join(f"{n} string" for n in ["url", *names]))
    assert sorted(filter_urls(pages).select(pages.columns).collect()) == sorted(pages.collect())


def plain_ratio(url, labelled, weight=8.0):
    """Mean over a URL's characters of the log-ratio of their chances, each in its longest context seen."""
    counts = {}
    for other, allowed in labelled:
        for at in range(len(other)):
            for end in range(at, min(at + LONGEST, len(other)) + 1):
                counts.setdefault(other[at:end], [0, 0])[not allowed] += 1

    def chance(gram, side):
        if not gram:
            return 1 / 128
        return (counts[gram][side] + weight * chance(gram[1:], side)) / (counts[gram[:-1]][side] + weight)

    total = 0.0
    for at in range(len(url)):
        for end in range(at + 1, min(at + LONGEST, len(url)) + 1):
            gram = url[at:end]
            if gram in counts:
                total += math.log(chance(gram, 0) / chance(gram, 1))
                total -= math.log(chance(gram[1:], 0) / chance(gram[1:], 1))
    return total / max(len(url), 1)


def test_ratio_equals_plain_models(spark):
    rnd = random.Random(5)
    labelled = [("".join(rnd.choices("ab/é", k=rnd.randint(1, 14))), rnd.random() < 0.5) for _ in range(60)]
    urls = ["".join(rnd.choices("abc/é", k=rnd.randint(0, 14))) for _ in range(40)] + [labelled[0][0]] * 2
    model = character_model(spark.createDataFrame(labelled, "url string, allowed boolean"))
    got = with_ratio(spark.createDataFrame([(u,) for u in urls], "url string"), model).collect()
    assert len(got) == len(urls)
    assert all(abs(r.ratio - plain_ratio(r.url, labelled)) < 1e-4 for r in got)


def test_models_tell_digits_and_rare_characters_apart(spark):
    rnd = random.Random(3)
    rules = (("allow", "a.org", "/en/2"), ("block", "a.org", "/en/1"), ("allow", "b.org", "/x/é"), ("block", "b.org", "/x/ü"))
    tails = ["".join(rnd.choices("3456789", k=4)) for _ in range(300)]
    urls = [f"http://{host}{path}{tail}" for tail in tails for host, paths in (
        ("a.org", ("/en/1", "/en/2")), ("b.org", ("/x/é", "/x/ü")), ("c.net", ("/en/1", "/en/2", "/x/é", "/x/ü")))
        for path in paths]
    judged = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).where("rule is null").collect()
    right = [(r.verdict == "allow") == r.path.startswith(("/en/2", "/x/é")) for r in judged]
    assert len(right) == 1200 and sum(right) > 1180


def plain_search(rows, queries, k):
    return [(q, rank + 1, v, s) for q, query in queries for rank, (s, v) in enumerate(sorted(
        ((sum(a * b for a, b in zip(query, x)), v) for v, x in rows if v != q and len(x) == len(query)),
        key=lambda own: (-own[0], own[1]))[:k])]


def test_search_equals_all_products(spark):
    rnd = random.Random(8)
    rows = [(k, [rnd.randint(-9, 9) for _ in range(6)]) for k in range(900)]
    rows += [(k, [3, 0, -2, 1, 0, 5]) for k in range(1000, 1400)] + [(2000, [0] * 6), (2001, [1, 2])]
    extra = [(2002, None), (2003, [1, None, 2, 3, 4, 5]), rows[0], rows[0]]
    vectors = spark.createDataFrame(rows + extra, "vec_id long, vector array<long>").repartition(4)
    got = nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))
    want = plain_search(rows, [r for r in rows if r[0] % 50 == 0], 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert nearest_by_product(vectors.limit(0), vectors).count() == nearest_by_product(vectors, vectors.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(-3, 3), min_size=2, max_size=2), min_size=1, max_size=400),
       st.lists(st.integers(-3, 3), min_size=2, max_size=2))
def test_threshold_stops_late_enough(rows, query):
    import numpy as np

    matrix = np.array(rows)
    found = threshold_search(np.array(query), matrix, np.argsort(matrix, 0, kind="stable").T, np.arange(len(rows)), 0, 5)
    assert [(0, k + 1, v, s) for k, (s, v) in enumerate(found)] == plain_search(list(enumerate(rows)), [(0, query)], 5)


def test_whole_steps(spark):
    rows = [([0.5, -0.001],), ([1.0, float("nan")],), ([1.0, None],), (None,), ([float("-inf")],), ([],)]
    got = spark.createDataFrame(rows, "x array<float>").select(whole_steps(F.col("x"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, []]
