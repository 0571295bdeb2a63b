"""Quality rules: measures of a text held against a table of thresholds, all in Spark's own functions.

``with_measures`` adds the counts, ``passes`` turns a table of rules into one boolean expression over them.
Words are separated by ASCII white space; a null text has none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import whole_text
from tickwise.sources.tables import read_table, spread_scan

SPACE = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish: running prose can't do without them.
STOP_WORDS = ("a", "and", "be", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
              "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu",
              "dans", "de", "du", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
              "como", "con", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "una", "y")


@dataclass(frozen=True)
class Rule:
    """``measure`` must be at least ``least`` and at most ``most`` per cent of ``of``, or in itself if that is None."""
    measure: str
    of: str | None = None
    least: int | None = None
    most: int | None = None


BASE_RULES = (Rule("n_words", least=50), Rule("n_repeat_words", "n_words", most=50))
STYLE_RULES = (Rule("word_chars", "n_words", least=200, most=2000), Rule("n_symbols", "n_words", most=10),
               Rule("n_stop_words", "n_words", least=5), Rule("n_dup_lines", "n_lines", most=50))


def with_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with the counts of every text in one struct column, which replaces a column of that name.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_stop_words`` and ``n_repeat_words`` (words within windows
    of three words that the text holds twice or more).
    """
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("own")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    parts = docs.select(own, whole_text(f"`{text}`").alias("text")).select(
        "own", F.array_remove(F.split("text", f"[{SPACE}]+"), "").alias("words"), lines.alias("lines"),
        (F.size(F.split("text", f"[{SYMBOLS}]")) - 1).alias("n_symbols"))
    windows = parts.selectExpr("*", "slice(words, 2, size(words)) as second", "slice(words, 3, size(words)) as third",
                               "sequence(0, size(words)) as start")
    # Sorted by their words, equal windows are neighbours.
    ordered = windows.selectExpr("own", "words", "lines", "n_symbols", """sort_array(slice(
        arrays_zip(words, second, third, start), 1, greatest(size(words) - 2, 0))) as windows""")
    twice = ordered.selectExpr("own", "words", "lines", "n_symbols", """filter(
        zip_with(windows, slice(windows, 2, size(windows)), (x, y) ->
            if(x.words = y.words and x.second = y.second and x.third = y.third, array(x.start, y.start), null)),
        pair -> pair is not null) as twice""").withColumn("starts", F.array_distinct(F.flatten("twice")))
    repeated = F.expr("""size(array_distinct(concat(starts, transform(starts, k -> k + 1),
                                                   transform(starts, k -> k + 2))))""")
    counts = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
              "n_symbols": F.col("n_symbols"), "n_lines": F.size("lines"),
              "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
              "n_stop_words": F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS))),
              "n_repeat_words": repeated}
    measures = F.struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))
    # A generated column is counted once however often later filters name it; a plain one would be copied into them.
    return twice.select("own", F.explode(F.array(measures)).alias(into)).select(
        *(F.col(f"own.`{name}`") for name in docs.columns if name != into), F.col(f"`{into}`"))


def passes(rules: tuple[Rule, ...], measures: str = "measures") -> Column:
    """One expression that holds where every rule of the table does."""
    def held(rule: Rule) -> list[Column]:
        value = F.col(f"`{measures}`.{rule.measure}")
        whole = F.lit(1)
        if rule.of:
            value, whole = 100 * value, F.col(f"`{measures}`.{rule.of}")
        return ([value >= rule.least * whole] if rule.least is not None else []) + (
            [value <= rule.most * whole] if rule.most is not None else [])
    return reduce(and_, (bound for rule in rules for bound in held(rule)), F.lit(True))


def rated_documents(spark: SparkSession, base: str) -> DataFrame:
    """The measures of every document, and whether it passes the base rules and all rules."""
    rated = with_measures(spread_scan(read_table(spark, base, "documents").select("doc_id", "text")))
    base_held = passes(BASE_RULES)
    return rated.select("doc_id", "measures.*", (~base_held).alias("base_failed"),
                        (base_held & passes(STYLE_RULES)).alias("kept"))
