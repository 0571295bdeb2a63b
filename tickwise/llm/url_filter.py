"""URL filtering: explicit host and path rules first, then character language models for all other URLs.

Two variable-order Markov models, of the accepted and of the rejected URLs, are learnt from the URLs that the
rules decide.  A URL is allowed if its log-likelihood ratio per character reaches a threshold calibrated on those
URLs.  The models are a table of the character sequences seen in those URLs, which URLs are joined to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved, shuffle_partitions
from tickwise.sources.tables import read_table

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST = 8  # characters of the longest sequences: one with the seven before it


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host (A-Z in lower case) and the path; empty without one, or for null."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (verdict, host, path prefix) that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(
            found)
    return found


def with_windows(urls: DataFrame) -> DataFrame:
    """A row ``ahead`` for each place of the column ``url``: the up to ``LONGEST`` characters from there on."""
    return urls.withColumn("ahead", F.explode(F.regexp_extract_all(
        "url", F.lit(rf"(?=([\s\S]{{1,{LONGEST}}}))[\s\S]"), F.lit(1))))


def with_grams(windows: DataFrame) -> DataFrame:
    """A row ``gram`` for each beginning of the column ``ahead``, from none of its characters to all."""
    return windows.withColumn("size", F.explode(F.sequence(F.lit(0), F.length("ahead")))).withColumn(
        "gram", F.substr("ahead", F.lit(1), F.col("size"))).drop("size")


def character_model(labelled: DataFrame, weight: float = 8.0) -> DataFrame:
    """From (url, allowed) to (gram, added): what a sequence adds to the log-likelihood ratio of its last character.

    The characters before the last are its context.  A context's counts are smoothed towards those of the shorter
    context, down to equal chances, so each context counts as far as it was seen.  ``added`` is the difference that
    the longer context makes, in whole millionths, so sums do not depend on their order.
    """
    counts = saved(with_grams(with_windows(labelled)).groupBy("gram").agg(
        F.sum(F.col("allowed").cast("long")).alias("accepted"),
        F.sum((~F.col("allowed")).cast("long")).alias("rejected")), "url-grams")
    contexts = counts.toDF("context", "all_accepted", "all_rejected")
    shorter = labelled.sparkSession.range(1).select(
        F.lit("").alias("gram"), F.lit(1 / 128).alias("if_accepted"), F.lit(1 / 128).alias("if_rejected"))
    levels = []
    for size in range(1, LONGEST + 1):
        rows = counts.where(F.length("gram") == size).withColumns({
            "context": F.substr("gram", F.lit(1), F.lit(size - 1)), "ending": F.substr("gram", F.lit(2))})
        chances = [(F.col(side) + weight * F.col(f"if_{side}")) / (F.col(f"all_{side}") + weight)
                   for side in ("accepted", "rejected")]
        added = F.log(chances[0] / chances[1]) - F.log(F.col("if_accepted") / F.col("if_rejected"))
        shorter = saved(rows.join(contexts, "context").join(shorter.drop("added").withColumnRenamed(
            "gram", "ending"), "ending").select(
            "gram", chances[0].alias("if_accepted"), chances[1].alias("if_rejected"),
            F.round(added * 1e6).cast("long").alias("added")), "url-model")
        levels.append(shorter.select("gram", "added"))
    return reduce(DataFrame.union, levels)


def with_ratio(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``ratio``, the mean over a URL's characters, each in the longest context that the model has for it.

    It is 0 for a null or empty URL.
    """
    spark = urls.sparkSession
    # Long URLs stay behind: their many places carry a number, written first so that it holds when a task is repeated.
    numbered = saved(urls.select("url").where("url <> ''").repartition(shuffle_partitions(spark), "url").distinct(
        ).withColumn("number", F.monotonically_increasing_id()), "url-numbers")
    places = with_windows(numbered).select("number", "ahead")
    # URLs share most of their windows, so each different one is looked up once.
    windows = with_grams(places.select("ahead").distinct()).join(model, "gram").groupBy("ahead").agg(
        F.sum("added").alias("window_sum"))
    sums = places.join(windows, "ahead").groupBy("number").agg(F.sum("window_sum").alias("rated_sum"))
    rated = numbered.join(sums, "number").select(F.col("url").alias("rated_url"), "rated_sum")
    return urls.join(rated, F.col("url") == F.col("rated_url"), "left").withColumn("ratio", F.coalesce(
        F.col("rated_sum") / 1e6 / F.length("url"), F.lit(0.0))).drop("rated_url", "rated_sum")


def calibrated_threshold(scored: DataFrame) -> DataFrame:
    """One row ``threshold``: the ratio, to a hundredth, that best separates ``allowed`` from other rows.

    Of equally good ones it is the nearest to 0.
    """
    bins = scored.groupBy(F.round("ratio", 2).alias("ratio")).agg(
        F.sum(F.col("allowed").cast("long")).alias("accepted"), F.sum((~F.col("allowed")).cast("long")).alias("rejected"))
    everything, from_here = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy(F.desc("ratio"))
    good = F.sum("accepted").over(from_here) / F.greatest(F.sum("accepted").over(everything), F.lit(1))
    bad = F.sum("rejected").over(from_here) / F.greatest(F.sum("rejected").over(everything), F.lit(1))
    below = F.coalesce(F.lead("ratio").over(from_here) + 0.01, F.lit(0.0))  # down to there, the same rows pass
    nearest = F.least("ratio", F.greatest(F.lit(0.0), below))
    return bins.select((good - bad).alias("gain"), nearest.alias("ratio")).agg(
        F.coalesce(F.max_by("ratio", F.struct("gain", -F.abs("ratio"))), F.lit(0.0)).alias("threshold"))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Judge the column ``url`` of ``pages``: adds host, path, rule, ratio and verdict (allow or block).

    The longest fitting rule decides; where none fits (rule is null), the character models do.  Four fifths of the
    rule-decided URLs, by hash, train the models and the rest calibrate them.  Null and empty URLs have an empty
    host and path and ratio 0; repeated rows are judged alike; if the rules decide no URL, the threshold is 0; an
    empty table stays empty.  Columns of ``pages`` with the names of the added ones are replaced.
    """
    added = ("host", "path", "rule", "ratio", "verdict")
    host, path = host_and_path(F.col("url"))
    own = F.struct(*(name for name in pages.columns if name not in added)).alias("own")
    ruled = pages.select("url", own, host.alias("host"), path.alias("path")).withColumn(
        "matched", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = saved(ruled.where("matched is not null").select(
        "url", (F.col("matched.verdict") == "allow").alias("allowed"),
        (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("kept_back")), "labelled-urls")
    model = character_model(labelled.where("not kept_back"))
    threshold = saved(calibrated_threshold(with_ratio(labelled.where("kept_back"), model)), "url-threshold")
    judged = with_ratio(ruled, model)
    return judged.select("own.*", "host", "path", F.col("matched.rule").alias("rule"), "ratio", F.coalesce(
        "matched.verdict", F.when(F.col("ratio") >= threshold.scalar(), "allow").otherwise("block")).alias("verdict"))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return filter_urls(read_table(spark, base, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "ratio")
