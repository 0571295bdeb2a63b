"""Ranked search of whole texts: the best documents for each query, exactly, with bounds on pairs of terms.

Documents are dealt into shards.  A shard first intersects the lists of every pair of terms that its queries hold
together and keeps the greatest sum of scores that one document gets from the pair.  These joint maxima bound what a
document can still gain, more tightly than the maxima of single terms, so that most lists are never read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.operators.ranking import global_row_number
from tickwise.sources.tables import read_table, spread_scan

SHARD_DOCUMENTS = 10_000
BATCH_TERMS = 100_000  # terms that a task holds before it passes them on


def _count_terms(batches: Iterator) -> Iterator:
    """The distinct terms of each text with their numbers of occurrences.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
    """
    from collections import Counter

    import pyarrow as pa
    from pyspark import TaskContext

    inner = bytes(byte for byte in range(128) if chr(byte).isalnum())
    terms_only = bytes(byte if byte >= 128 or byte in inner else 32 for byte in range(256))
    row = TaskContext.get().partitionId() << 33
    ids, terms, counts, size = [], [], [], 0

    def counted():
        return pa.RecordBatch.from_arrays([
            pa.array(range(row - len(ids), row), pa.int64()), pa.array(ids, pa.int64()),
            pa.array(map(sum, counts), pa.int64()), pa.array(terms, pa.list_(pa.binary())),
            pa.array(counts, pa.list_(pa.int64()))], ["row", "id", "n", "terms", "counts"])

    for batch in batches:
        for own_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            found = Counter(text.as_py().translate(terms_only).lower().split())
            ids.append(own_id)
            terms.append(list(found))
            counts.append(list(found.values()))
            row, size = row + 1, size + len(found) + 1
            if size >= BATCH_TERMS:
                yield counted()
                ids, terms, counts, size = [], [], [], 0
    if ids:
        yield counted()


def counted_terms(texts: DataFrame, id_column: str) -> DataFrame:
    """One row per text: row (unique), id, n (its terms, repeats included), terms and counts."""
    slim = texts.select(F.col(f"`{id_column}`").cast("long").alias("id"), whole_text().cast("binary").alias("text"))
    return spread_scan(slim).mapInArrow(
        _count_terms, "row long, id long, n long, terms array<binary>, counts array<long>")


def pair_maximum(a: tuple, b: tuple) -> int:
    """The most that one document gets from either or both of two terms, each given as (documents, scores)."""
    import numpy as np

    most = max(a[1].max(), b[1].max())
    if a is b:
        return int(most)
    few, many = (a, b) if len(a[0]) < len(b[0]) else (b, a)
    place = np.searchsorted(many[0], few[0])
    place[place == len(many[0])] = 0
    both = many[0][place] == few[0]
    return int(max(most, (few[1][both] + many[1][place[both]]).max(initial=0)))


def best_documents(pairs: list[tuple], n: int, k: int) -> tuple:
    """Documents that may be among the ``k`` best, and their scores; ties with the k-th are all there.

    ``pairs`` holds (most, list, list) in descending order of ``most``; a term without a partner stands twice.
    """
    import numpy as np

    scores = np.zeros(n, np.int64)
    left = sum(most for most, _, _ in pairs)
    alive = None  # all documents, as long as one not met yet could still get in
    for most, *lists in pairs:
        left -= most
        for documents, gains in lists[:1] if lists[0] is lists[1] else lists:
            if alive is None:
                scores[documents] += gains
            else:
                place = np.searchsorted(documents, alive)
                place[place == len(documents)] = 0
                met = documents[place] == alive
                scores[alive[met]] += gains[place[met]]
        reached = scores if alive is None else scores[alive]
        worst = np.partition(reached, -k)[-k] if len(reached) >= k else 0
        if left < worst:
            alive = np.flatnonzero(scores + left >= worst) if alive is None else alive[reached + left >= worst]
    alive = np.flatnonzero(scores) if alive is None else alive
    return alive, scores[alive]


def _search_shard(k: int):
    def search(postings, asked):
        import numpy as np
        import pyarrow as pa

        schema = pa.schema({"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})
        if not len(postings) or not len(asked):
            return schema.empty_table()
        rows, first, documents = np.unique(postings["row"].to_numpy(), return_index=True, return_inverse=True)
        ids = postings["doc_id"].to_numpy()[first]
        terms, gains = postings["term"].to_numpy(), postings["gain"].to_numpy()
        order = np.lexsort((documents, terms))
        known, starts = np.unique(terms[order], return_index=True)
        lists = {term: (documents[part], gains[part])
                 for term, part in zip(known.tolist(), np.split(order, starts[1:]))}

        items, item_terms = asked["item_id"].to_numpy(), asked["term"].to_numpy()
        order = np.lexsort((item_terms, items))
        queries, starts = np.unique(items[order], return_index=True)
        highest = {term: int(own.max()) for term, (_, own) in lists.items()}
        partners = {}
        for query, own in zip(queries.tolist(), np.split(item_terms[order], starts[1:])):
            own = sorted((term for term in own.tolist() if term in lists), key=lambda term: (-highest[term], term))
            partners[query] = list(zip(own[::2], own[1::2] + own[-1:] * (len(own) % 2)))
        joint = {pair: pair_maximum(lists[pair[0]], lists[pair[1]])
                 for pair in {pair for pairs in partners.values() for pair in pairs}}

        out = []
        for query, pairs in partners.items():
            ordered = sorted(((joint[pair], *pair) for pair in pairs), reverse=True)
            found, scores = best_documents([(most, lists[a], lists[b]) for most, a, b in ordered], len(rows), k)
            best = np.lexsort((ids[found], -scores))[:k]
            out.append((np.full(len(best), query), ids[found[best]], scores[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(column)) for column in zip(*out)], schema=schema)
    return search


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text), as whole numbers.

    A document's score adds up, over the terms it shares with the item, a weight that falls with the number of
    documents holding the term, times a share that grows with the term's occurrences and falls with the document's
    length.  Only scores above 0 count; equal ones go by ascending doc_id.

    Null and empty texts have no terms.  Each row of ``docs`` is a document of its own, repeated ones too; those
    without a doc_id count in the statistics only.  Rows with the same item_id make up one query, and those without
    one are left out.  Other columns take no part; an empty table on either side gives no rows.
    """
    counted = saved(counted_terms(docs, "doc_id"), "search-terms")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("n"), F.sum("n")).first()
    asked = saved(counted_terms(items, "item_id").where("id is not null").select(
        F.col("id").alias("item_id"), F.explode("terms").alias("name")).distinct(), "search-queries")
    names = saved(global_row_number(asked.select("name").distinct(), ["name"], "term"), "search-names")

    entries = counted.select("row", F.col("id").alias("doc_id"), "n", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    postings = saved(entries.select("row", "doc_id", "n", F.col("t.terms").alias("name"), F.col("t.counts").alias("tf"))
                     .join(names, "name").drop("name"), "search-postings")
    weights = postings.groupBy("term").agg(F.count("row").alias("df")).select(
        "term", F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).alias("w"))
    shards = n_docs // SHARD_DOCUMENTS + 1
    length = F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms or 1}L")
    gains = postings.where("doc_id is not null").join(weights, "term").withColumn("m", length).select(
        F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "row", "doc_id", "term",
        F.expr("w * ((1000000000L * tf) div (1000 * tf + 8 * m))").alias("gain")).where("gain > 0")
    # Every shard answers the whole set of queries.
    queries = asked.join(names, "name").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "item_id", "term")
    found = gains.groupBy("shard").cogroup(queries.groupBy("shard")).applyInArrow(
        _search_shard(k), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
