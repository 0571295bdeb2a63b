"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are packed into blocks of bounded size, each with one sorted list of rows per dimension.  A query walks
the lists of a block from the end that suits the sign of its component, scores the rows it meets in full, and
stops once a row not met yet can't beat the k-th result.  Query blocks meet candidate blocks, never row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved, shuffle_partitions
from tickwise.sources.tables import read_table

BLOCK_ROWS, QUERY_ROWS = 8_192, 512
FIRST_DEPTH = 2


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component in whole steps, rounded down; null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def packed_blocks(vectors: DataFrame, rows: int, with_lists: bool) -> DataFrame:
    """Rows (vec_id, vector array<long>) to one row per block of one dimension count: ids, matrix, sorted lists."""

    def pack(batches):
        import numpy as np
        import pandas as pd

        def block(size, held):
            ids = np.array([x[0] for x in held], "<i8")
            order = np.argsort(ids, kind="stable")
            matrix = np.array([x[1] for x in held], "<i8").reshape(len(held), size)[order]
            lists = np.argsort(matrix, axis=0, kind="stable").T.astype("<i4").tobytes() if with_lists else b""
            return pd.DataFrame({"size": [size], "ids": [ids[order].tobytes()], "matrix": [matrix.tobytes()],
                                 "lists": [lists]})

        waiting: dict[int, list] = {}
        for batch in batches:
            for row in zip(batch["vec_id"], batch["vector"]):
                held = waiting.setdefault(len(row[1]), [])
                held.append(row)
                if len(held) == rows:
                    yield block(len(row[1]), waiting.pop(len(row[1])))
        for size, held in waiting.items():
            yield block(size, held)

    return vectors.mapInPandas(pack, "size int, ids binary, matrix binary, lists binary")


def threshold_search(query, matrix, lists, ids, own_id: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of a block, best first, ties to the smaller id; never the query's own id.

    No row below a depth of all lists can score more than the rows at that depth would together.  So the k-th score
    of a first look tells how deep the search has to go, by bisection, and one more look there settles it.
    """
    import numpy as np

    n, used = len(matrix), np.flatnonzero(query)
    weights = query[used]
    down = weights > 0

    def met(depth):
        seen = np.zeros(n, bool)
        seen[lists[used[down], n - depth:]] = True
        seen[lists[used[~down], :depth]] = True
        seen[ids == own_id] = False
        return np.flatnonzero(seen)

    def limit(depth):
        return matrix[lists[used, np.where(down, n - depth, depth - 1)], used] @ weights

    depth = n
    if len(used) and n > FIRST_DEPTH:
        scores = matrix[met(FIRST_DEPTH)] @ query
        if len(scores) >= k:
            worst, low = np.partition(scores, -k)[-k], FIRST_DEPTH - 1
            while depth - low > 1:  # the limit falls with depth; one that equals the k-th score may hide a tie
                middle = (low + depth) // 2
                low, depth = (low, middle) if limit(middle) < worst else (middle, depth)
    if len(used) and depth * len(used) < n:
        found = met(depth)
        scores = matrix[found] @ query
    else:  # the lists down to there hold about every row
        found = np.flatnonzero(ids != own_id)
        scores = (matrix @ query)[found]
    if len(scores) > k:
        best = scores >= np.partition(scores, -k)[-k]
        found, scores = found[best], scores[best]
    return [(int(scores[x]), int(ids[found[x]])) for x in np.lexsort((ids[found], -scores))[:k]]


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` (vec_id, vector array<long>) the k rows of ``vectors`` with the highest product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.  A query's own vec_id is no
    result of it.  Vectors of another length than the query's, null ones and those with a null component or id
    take no part; repeated candidate rows count once; fewer than k candidates give fewer rows; empty tables give
    none.  Products must fit 64 bits.
    """
    whole = F.expr("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    candidates = saved(packed_blocks(vectors.where(whole).distinct(), BLOCK_ROWS, True), "vector-blocks")
    asked = saved(packed_blocks(queries.where(whole).distinct(), QUERY_ROWS, False), "query-blocks")

    def search(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.query_ids, "<i8")
                matrix = np.frombuffer(row.matrix, "<i8").reshape(len(ids), row.size_)
                lists = np.frombuffer(row.lists, "<i4").reshape(row.size_, len(ids))
                asked_for = np.frombuffer(row.query_matrix, "<i8").reshape(len(query_ids), row.size_)
                largest = np.abs(matrix).max(initial=0) * np.abs(asked_for).max(initial=0) * max(1, row.size_)
                if largest < 1 << 53:  # sums stay exact in floating point, which multiplies faster
                    matrix, asked_for = matrix.astype(float), asked_for.astype(float)
                found = [(int(own), vec_id, score) for own, query in zip(query_ids, asked_for)
                         for score, vec_id in threshold_search(query, matrix, lists, ids, own, k)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    # Each lot of candidate blocks gets its own copy of the query blocks, so lots are searched side by side.  The
    # merge hint keeps those copies from being broadcast.
    lots = max(1, min(candidates.count(), shuffle_partitions(vectors.sparkSession)))
    dealt = candidates.withColumnRenamed("size", "size_").withColumn("lot", F.pmod(F.xxhash64("ids"), F.lit(lots)))
    copies = asked.select(
        F.col("size").alias("size_"), F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))).alias("lot"))
    found = dealt.hint("merge").join(copies, ["size_", "lot"]).mapInPandas(
        search, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))
