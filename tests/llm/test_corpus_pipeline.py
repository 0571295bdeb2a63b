import random

import corpus_pipeline
from tickwise.session import scratch_path


def test_odd_rows_pass_every_stage(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(400)]

    def text(n):
        return " ".join(rnd.choices(words, k=n))

    shared = text(120)
    rows = [(k, text(60), "en", "s", 1) for k in range(30)]
    rows += [(100, shared + text(90), "en", "s", 1), (101, text(90) + shared, "en", "s", 1), (102, rows[5][1], "fr", "t", 1),
             (103, None, None, None, None), (104, "", "en", "s", 0), (5, rows[5][1], "en", "s", 1), (None, text(50), "en", "s", 1)]
    base = scratch_path(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base)
        assert after.schema.names == docs.schema.names
        docs = spark.createDataFrame(after.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes == [37, 37, 34, 34]
    left = {r.doc_id: r for r in docs.collect()}
    assert 102 not in left and shared[:50] not in left[100].text and left[100].n_chars == len(left[100].text)
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_repeated_passages_of_over_fifty_words_go(spark):
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(400)]
    own = [" ".join(rnd.choices(words, k=60)) for _ in range(4)]
    shared, phrase = (" ".join(rnd.choices(words, k=n)) for n in (52, 30))
    docs = spark.createDataFrame([(0, f"{own[0]}\n{shared}\n{own[1]}", 9), (1, f"{shared}\n{own[2]}", 9),
                                  (2, f"{phrase}. {own[3]}", 9), (3, f"{phrase}!", 9)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == {0: f"{own[0]}\n{own[1]}", 1: own[2], 2: f"{phrase}. {own[3]}", 3: f"{phrase}!"}
