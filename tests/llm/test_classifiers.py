import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.llm.quality import quality_scores, score_quality, without_poor
from tickwise.llm.toxicity import coded_examples, is_held_out, score_toxicity, toxicity_scores, without_toxic

DOCS = "doc_id long, text string, lang string, source string, n_chars long, is_good int, is_toxic int"
LABELS = "doc_id long, quality int, toxic int"


def accuracy(scored, labels, wanted, found):
    return scored.join(labels, "doc_id").agg(F.avg((F.col(wanted) == F.col(found).cast("int")).cast("int"))).first()[0]


def test_held_out_accuracy(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    toxic = toxicity_scores(spark, base)
    assert accuracy(toxic.where("held_out"), labels, "toxic", "predicted") > 0.97
    assert accuracy(quality_scores(spark, base), labels.withColumnRenamed("quality", "label"), "label", "is_good") > 0.97


def test_odd_rows_keep_their_columns(spark):
    rnd = random.Random(4)
    def plain(n):
        return " ".join(rnd.choices(["river", "stone", "light", "green", "walks", "under"], k=n))

    rows = [(k, plain(40) + (" zounds" if k % 3 == 0 else ""), "en", "s", 9, 1, 1) for k in range(300)]
    rows += [(1000, None, None, None, None, None, None), (1001, "", "en", "s", 0, 1, 1), (None, "x " * 30000, "zz", "s", 1, 1, 1),
             (3, rows[3][1], "en", "s", 9, 1, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(300)] + [(None, 1, 1), (5, None, None)], LABELS)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[0] is None or r[0] > 300 or r[0] % 3}
    kept = without_poor(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    for labels in (labels.limit(0), labels):
        assert score_toxicity(docs.limit(0), labels).count() == 0
        assert score_quality(docs.drop("is_good").limit(0), labels).count() == 0
    assert without_toxic(docs, labels.limit(0)).count() == without_poor(docs, labels.limit(0)).count() == len(rows)


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    rnd = random.Random(8)
    # Made-up texts: only the last word of a long one tells its label.
    rows = [(k, " ".join(rnd.choices(["river", "stone", "light", "green"], k=4_100)) + (" zounds" if k % 2 else " thanks"), "en")
            for k in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(160)], "doc_id long, toxic int")
    assert {r.doc_id for r in score_toxicity(docs, labels).where("is_toxic").collect()} == set(range(1, 160, 2))


def test_toxicity_learns_from_every_label(spark):
    rnd = random.Random(9)
    # Made-up words: each stands in a few texts of one label, so a sample of the labels would miss most of them.
    cues = ["".join(rnd.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(5_000)]
    rows = [(k, " ".join([*rnd.choices(["river", "stone", "light", "green"], k=5), cues[k % 5_000]]), "en")
            for k in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    scored = score_toxicity(docs, labels).where(is_held_out(F.col("doc_id")))
    assert accuracy(scored, labels, "toxic", "is_toxic") > 0.97


def test_quality_by_words_and_by_many_sources(spark):
    rnd = random.Random(6)
    words = {1: ["river", "stone", "light", "green", "walks"], 0: ["cheap", "offer", "deals", "today", "click"]}
    by_words = [(k, " ".join(rnd.choices(words[k % 2], k=30)), "en", "s", 9) for k in range(800)]
    by_source = [(k, " ".join(rnd.choices(words[1], k=30)), "en", f"site {k % 1000}", 9) for k in range(12000)]
    for rows in (by_words, by_source):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        labels = spark.createDataFrame([(r[0], r[0] % 2) for r in rows if r[0] % 12 < 10], "doc_id long, quality int")
        judged = score_quality(docs, labels).where("doc_id % 12 >= 10").collect()
        assert sum(r.is_good == (r.doc_id % 2 == 1) for r in judged) > 0.97 * len(judged) > 100


def test_labels_are_joined_alike_at_every_size(spark):
    docs = spark.createDataFrame([(1, "a text", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, True)], "doc_id long, toxic boolean")
    plan = coded_examples(docs, labels, 1 << 16)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
