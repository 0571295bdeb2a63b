"""Preparation of the document corpus for training, stage by stage.

Each stage takes all that the one before kept and returns a table like ``documents`` (the last one: packed pieces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.common import saved
from tickwise.llm.packing import pack_documents
from tickwise.llm.quality import without_poor
from tickwise.llm.repeated_text import without_repeats
from tickwise.llm.simhash import one_per_group
from tickwise.llm.token_ids import tokenizer_path
from tickwise.llm.toxicity import without_toxic
from tickwise.sources.tables import read_table

PASSAGE_BYTES = 250  # about fifty words: what is copied at this length is no common phrase


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents judged toxic go."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of poor quality go."""
    return without_poor(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id stays."""
    return one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of ``PASSAGE_BYTES`` or more that repeat go; ``n_chars`` follows the text."""
    return without_repeats(docs, PASSAGE_BYTES).drop("repeats").selectExpr(
        *("cast(coalesce(length(text), 0) as bigint) as n_chars" if name == "n_chars" else f"`{name}`"
          for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents, tokenized and packed into sequences of 1024 tokens, with their ids."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), keep_ids=True)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near_duplicates", drop_near_duplicates),
          ("repeated_text", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
