"""Document quality by co-training on two views: what the text looks like, and what is known about its page.

Each view has a naive Bayes classifier: over the words and the coarse shape of the text, and over the page's source,
language and sizes.  In every exchange the documents of which one view is
sure, labelled or not, become examples for the other.  In the end each view's scores are calibrated on labelled
documents kept back for it, and the two are added up.  Features are DataFrame expressions and models are small
arrays, except for the sources: these are counted by value in a table that documents are joined to.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.sources.tables import read_table

MARKS = "#$%&*|!~<>{}[]=+\\/_@^"  # signs that are rare in prose
TEXT_CODES, PAGE_CODES, WORD_CODES = 288, 65, 1 << 15
# White space, and the places before characters of scripts that put none between words.
BETWEEN_WORDS = r"\s+|(?=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
WORDS_COUNT = 8.0  # words of a text depend on each other: all together count as so many
SURE = 3.0  # log-odds from which a view's opinion counts as a label: about 95 %


def _sixteenth(share: Column) -> Column:
    return F.least(F.floor(share * 16), F.lit(15)).cast("int")


def _magnitude(size: Column) -> Column:
    """Power of two of a size, up to 15."""
    return F.least(F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double"))), F.lit(15)).cast("int")


def text_view(text: Column) -> Column:
    """Codes of a text's features: share of marks, share of capitals, and distinct words for the number of words."""
    length = F.greatest(F.length(text), F.lit(1))
    marks = 1 - F.length(F.translate(text, MARKS, "")) / length
    capitals = 1 - F.length(F.regexp_replace(text, r"\p{Lu}+", "")) / length
    words = F.split(text, " ")
    distinct = F.size(F.array_distinct(words)) / F.size(words)
    return F.array(_sixteenth(F.sqrt(F.greatest(marks, F.lit(0)))), 16 + _sixteenth(F.sqrt(F.greatest(
        capitals, F.lit(0)))), 32 + 16 * _magnitude(F.size(words)) + _sixteenth(distinct))


def word_view(text: Column) -> Column:
    """Codes (hashed) of all different words of a text."""
    return F.transform(F.array_distinct(F.split(text, BETWEEN_WORDS)),
                       lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_CODES)).cast("int"))


def page_view(text: Column) -> Column:
    """Codes of a page's features beside its source: language (hashed), stated size and number of lines."""
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    return F.array(F.pmod(F.xxhash64(F.col("lang").cast("string")), F.lit(32)).cast("int"),
                   F.coalesce(33 + _magnitude(F.col("n_chars")), F.lit(32)), 49 + _magnitude(lines))


def log_odds(codes: str | Column, model: np.ndarray) -> Column:
    """The model's last entry is the odds of any document; each code adds its own."""
    table = F.lit(model)
    return F.aggregate(codes, F.lit(float(model[-1])), lambda total, code: total + F.get(table, code))


def word_odds(codes: str | Column, model: np.ndarray) -> Column:
    """The mean of the words' entries, times the number of words that a text counts as."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")  # one literal once planned
    total = F.aggregate(codes, F.lit(0.0), lambda total, code: total + F.get(table, code))
    return total * WORDS_COUNT / F.greatest(F.size(codes), F.lit(WORDS_COUNT))


def fit_words(rows: DataFrame, label: Column) -> np.ndarray:
    """What a word of each code adds to the odds, from all rows with a ``label``; 0 for codes not seen."""
    counts = np.zeros((WORD_CODES, 2))
    found = rows.select(label.alias("good"), "word_codes").where("good is not null").select(
        "good", F.explode("word_codes").alias("code")).groupBy("code").agg(
        F.sum(F.col("good").cast("long")), F.count("*")).collect()
    for code, good, n in found:  # at most one row per code
        counts[code] = good, n - good
    totals = counts.sum(0) + 1
    smooth = counts + WORDS_COUNT * totals / totals.sum()
    return np.log(smooth[:, 0] / smooth[:, 1]) - np.log(totals[0] / totals[1])


def fit_sources(rows: DataFrame, label: Column) -> DataFrame:
    """(rated_source, source_odds): what each source adds to the odds, from all rows with a ``label``."""
    seen = saved(rows.select(F.col("source").alias("rated_source"), label.alias("good")).where(
        "good is not null").groupBy("rated_source").agg(F.sum(F.col("good").cast("long")).alias("good"), F.count(
            "*").alias("n")), "quality-sources")
    good, n = seen.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = (good + 1) / (n + 2)
    odds = F.log((F.col("good") + 2 * share) / (F.col("n") - F.col("good") + 2 * (1 - share)))
    return seen.select("rated_source", (odds - float(np.log(share / (1 - share)))).alias("source_odds"))


def with_source_odds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``source_odds``, 0 for a source that is not in the table."""
    same = F.col("source").cast("string").eqNullSafe(F.col("rated_source"))
    return rows.join(sources, same, "left").withColumn(
        "source_odds", F.coalesce("source_odds", F.lit(0.0))).drop("rated_source")


def fit_view(rows: DataFrame, codes: str, label: Column, size: int) -> np.ndarray:
    """Naive Bayes over all rows with a ``label`` (true: good), from one count per code."""
    counts = np.zeros((size + 1, 2))
    found = rows.select(F.explode(F.concat(codes, F.array(F.lit(size)))).alias("code"), label.alias("good")).where(
        "good is not null").groupBy("code").agg(F.sum(F.col("good").cast("long")), F.count("*")).collect()
    for code, good, n in found:  # at most one row per code
        counts[code] = good, n - good
    rates = (counts + 1) / (counts[-1] + 2)
    model = np.log(rates[:, 0] / rates[:, 1])
    model[-1] = np.log((counts[-1, 0] + 1) / (counts[-1, 1] + 1))
    return model


def calibrate(rows: DataFrame, score: Column) -> np.ndarray:
    """Log-odds that hold for each whole score from -10 to 10, from labelled rows; the last entry is for any row."""
    counts = np.zeros((22, 2))
    for step, good, n in rows.groupBy(_step(score)).agg(F.sum(F.col("good").cast("long")), F.count("*")).collect():
        counts[step] = good, n - good
    counts[-1] = counts.sum(0) + 1
    shares = counts[-1] / counts[-1].sum()
    smooth = counts + 2 * shares
    return np.log(smooth[:, 0] / smooth[:, 1])


def _step(score: Column) -> Column:
    return (F.greatest(F.lit(-10), F.least(F.lit(10), F.round(score))) + 10).cast("int")


def score_quality(docs: DataFrame, labels: DataFrame, exchanges: int = 2, most_labels: int = 200_000) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``is_good`` (quality at least a half) to ``docs``.

    ``docs`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality (0 or 1).  All documents
    take part in the exchanges.  Of the labels at most ``most_labels`` are learnt from, chosen by a hash of doc_id, so
    that they fit into every task and the documents' features are never shuffled.  Nulls are values of their own (a null text: an empty one); repeated rows score
    alike; without labels every document scores a half and is good; an empty table stays empty.
    """
    text = whole_text()
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good")).orderBy(F.xxhash64("doc_id", F.lit("label")), "doc_id").limit(most_labels)
    rows = saved(docs.select("doc_id", F.col("source").cast("string"), text_view(text).alias("text_codes"), word_view(
        text).alias("word_codes"), page_view(text).alias("page_codes")).join(
        F.broadcast(known), "doc_id", "left").withColumn("kept_back", F.col("good").isNotNull() & (
            F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)), "quality-features")
    training = rated = pages = rows.where("not kept_back")
    by_text = by_page = F.lit(None).cast("boolean")
    for exchange in range(exchanges + 1):
        for_text, for_page = F.coalesce(F.col("good"), by_page), F.coalesce(F.col("good"), by_text)
        text_model, word_model = fit_view(rated, "text_codes", for_text, TEXT_CODES), fit_words(rated, for_text)
        page_model, sources = fit_view(pages, "page_codes", for_page, PAGE_CODES), fit_sources(pages, for_page)
        rated = with_source_odds(training, sources)
        if exchange < exchanges:  # the many words are rated once and not for each use of the label
            pages = saved(training.select("source", "page_codes", "good", (log_odds("text_codes", text_model) + word_odds(
                "word_codes", word_model)).alias("text_odds")), "quality-text-odds")
        by_text, by_page = (F.when(F.abs(score) >= SURE, score > 0) for score in (
            F.col("text_odds"), log_odds("page_codes", page_model) + F.col("source_odds")))
    held = with_source_odds(rows.where("kept_back"), sources)
    odds = F.lit(0.0)
    for score, own in (
            (log_odds("text_codes", text_model) + word_odds("word_codes", word_model),
             log_odds(text_view(text), text_model) + word_odds("word_codes", word_model)),
            (log_odds("page_codes", page_model) + F.col("source_odds"),
             log_odds(page_view(text), page_model) + F.col("source_odds"))):
        steps = calibrate(held, score)
        odds += F.get(F.lit(steps), _step(own))
    viewed = with_source_odds(docs, sources).withColumn("word_codes", word_view(text))
    return viewed.withColumn("quality", 1 / (1 + F.exp(float(steps[-1]) - odds))).withColumn(
        "is_good", F.col("quality") >= 0.5).drop("source_odds", "word_codes")


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents judged poor."""
    added = {"quality", "is_good", "word_codes", "source_odds", "rated_source"}
    own = F.struct(*docs.columns).alias("own") if added & set(docs.columns) else None
    if own is None:
        return score_quality(docs, labels).where("is_good").select(docs.columns)
    needed = docs.select("doc_id", "text", "lang", "source", "n_chars", own)
    return score_quality(needed, labels).where("is_good").select("own.*")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels")).select(
        "doc_id", "quality", "is_good")
