"""Near-duplicate documents by SimHash, found through deletion variants.

Two fingerprints that differ in at most 4 of 64 bits differ in at most one bit of some third of them.  So each
fingerprint is indexed under its three segments with one bit left out, once per bit, and fingerprints that agree
in any such variant are joined and compared.  Copies have one fingerprint and are indexed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.llm.components import connected_components
from tickwise.sources.tables import read_table


def simhash(text: bytes, words: int) -> int:
    """Bit k is 1 if more than half of the shingles' hashes have it; 0 for a text without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    parts = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not parts:
        return 0
    joined, count = b" ".join(parts), max(1, len(parts) - words + 1)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    ends = ends[-count:].tolist()
    hashes = np.array([xxh64_intdigest(joined[start:end], 42) for start, end in zip(starts, ends)], "<u8")
    ones = sum(np.unpackbits(hashes[at:at + 50_000].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0)
               for at in range(0, count, 50_000))
    return sum(1 << k for k in np.flatnonzero(2 * ones > count).tolist())


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, bits): the SimHash of each whole text over shingles of ``words`` words."""

    def compute(batches):
        import pyarrow as pa

        for batch in batches:
            bits = [simhash(text.encode(), words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x - (x >> 63 << 64) for x in bits], pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        compute, "doc_id long, bits long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the fewest segments of which one differs by at most one bit."""
    count = max_distance // 2 + 1
    cuts = [64 * k // count for k in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _mask(low: int, width: int) -> Column:
    value = ((1 << width) - 1) << low
    return F.lit(value - (value >> 63 << 64)).cast("long")


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each pair (node, other) of the distinct fingerprints ``bits`` within ``max_distance`` bits, once."""
    parts = segments(max_distance)
    variants = F.array(*(F.struct(F.lit(bit).alias("left_out"), F.col("bits").bitwiseAND(
        _mask(low, width)).bitwiseAND(F.bitwise_not(_mask(bit, 1))).alias("rest"))
        for low, width in parts for bit in range(low, low + width)))
    index = prints.select("bits", F.explode(variants).alias("variant")).select("bits", "variant.*")
    differ = F.col("node").bitwiseXOR(F.col("other"))
    # Close fingerprints agree in many variants.  The pair counts where the first segment with at most one
    # differing bit leaves out that bit, or its lowest bit if none differs.
    first = None
    for low, width in reversed(parts):
        own = F.shiftrightunsigned(differ.bitwiseAND(_mask(low, width)), low)
        bit = F.when(own == 0, low).otherwise(low + F.length(F.bin(own)) - 1)
        first = F.when(F.bit_count(own) <= 1, bit) if first is None else F.when(
            F.bit_count(own) <= 1, bit).otherwise(first)
    # The index is many times its source, by whose size Spark would choose to broadcast it.
    return index.withColumnRenamed("bits", "node").hint("merge").join(
        index.select(F.col("bits").alias("other"), F.col("left_out").alias("left_out_2"),
                     F.col("rest").alias("rest_2")),
        (F.col("left_out") == F.col("left_out_2")) & (F.col("rest") == F.col("rest_2"))
        & (F.col("node") < F.col("other")) & (F.bit_count(differ) <= max_distance) & (F.col("left_out") == first)
    ).select("node", "other")


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group ``docs`` (doc_id, text): one row each with doc_id, fingerprint (16 hex digits) and component_id.

    Documents link if their fingerprints differ in at most ``max_distance`` bits; component_id is the smallest
    doc_id that links lead to.  Fewer words than a shingle make one shingle; null and empty texts have
    fingerprint zero and link like any other.  Repeated rows each get a row; a null doc_id stays null and never
    names a component that has another; other columns are ignored; an empty table gives no rows.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(close_pairs(distinct.select("bits"), max_distance))
    grouped = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("bits", "component_id"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group, once each.  Rows without a doc_id stay."""
    kept = near_duplicates(docs.where("doc_id is not null"), words, max_distance).where(
        "doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(
        docs.where("doc_id is null")).select(docs.columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, base, "documents"))
