import random
import re

from pyspark.sql import functions as F

from tickwise.llm.quality_rules import BASE_RULES, STOP_WORDS, STYLE_RULES, Rule, passes, with_measures


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    repeated = {place for k, window in enumerate(windows) if windows.count(window) > 1 for place in range(k, k + 3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_stop_words": sum(word in STOP_WORDS for word in words),
            "n_repeat_words": len(repeated)}


def test_measures_equal_a_plain_count(spark):
    rnd = random.Random(5)
    texts = [None, "", " \t\r\n\x0b\x0c", "a", "a b", "a b a b a", "the " * 300, "x y   z\x85", "é😀 %%<", "a b c\n" * 3,
             "\n\n\na\n\ra\n a", "\\d [x] \\n"]
    texts += ["".join(rnd.choice(["a", "b", "ü", "the", " ", " ", " ", "\n", "\t", "$"]) for _ in range(rnd.randint(0, 400)))
              for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, None)], "k int, text string")
    rows = with_measures(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.measures.asDict() == plain_measures(row.text)


def test_one_long_text(spark):
    text = " ".join(f"w{k % 70_000}" for k in range(210_000))
    row = with_measures(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.measures.n_words, row.measures.n_repeat_words) == (210_000, 210_000)


def test_callers_columns_stay(spark):
    docs = spark.createDataFrame([("a a a a", "w", 1, "m")], "text string, words string, `a.b` int, measures string")
    assert with_measures(docs, into="found").select("text", "words", "`a.b`", "measures", "found.n_words").first() == (
        "a a a a", "w", 1, "m", 4)
    assert with_measures(docs).first().measures.n_repeat_words == 4
    assert with_measures(docs.limit(0)).count() == 0


def test_rules_compile_into_one_filter(spark):
    prose = "the cat and the dog sat on a mat with other cats in towns far away " * 2 + " ".join(f"word{k}" for k in range(40))
    texts = [prose, prose.upper(), prose.replace(" ", "%% "), "the mat\n" * 60, "too short", None]
    rated = with_measures(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r.text for r in rated.where(passes(BASE_RULES + STYLE_RULES)).collect()] == [prose]
    assert rated.where(passes(())).count() == 6
    assert rated.where(passes((Rule("n_words", most=2),))).count() == 2
    # The counts are made once, before the filter, whatever it names.
    plan = rated.where(passes(BASE_RULES + STYLE_RULES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array") == 1
    assert rated.where(F.col("measures.n_words") == 0).count() == 1
