"""Best-fit packing of tokenized documents into fixed-length training sequences.

The plan is made over a histogram of lengths, not over documents: for each length, longest first, all pieces of
that length go to the fullest sequences that still hold them.  Sequences filled alike stay one entry of the plan,
so the plan's size depends on the capacity alone.  Pieces then take their places by joining on length and rank
within the length.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.llm.token_ids import ByteLevelEncoder, id_bytes, read_definition, tokenizer_path
from tickwise.sources.tables import read_table

SLOTS = ("length int, first_rank long, slots long, per_sequence long, first_sequence long, first_offset long")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over ``{length: number of pieces}``: rows of ``SLOTS``.

    Rank r of a row (from 0) belongs in sequence ``first_sequence + r // per_sequence`` at offset
    ``first_offset + r % per_sequence * length``.
    """
    unfilled: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # free tokens: (sequences, what each holds)

    def put(sequences: int, held: tuple, free: int) -> None:
        if sequences:
            unfilled[free].append((sequences, held))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            free = next((f for f in range(length, capacity) if unfilled.get(f)), capacity)
            per = free // length
            sequences, held = unfilled[free].pop() if free < capacity else (-(-left // per), ())
            full = min(sequences, left // per)
            put(full, (*held, (length, per)), free - per * length)
            left -= full * per
            sequences -= full
            if sequences and left:  # fewer than fill one more sequence
                put(1, (*held, (length, left)), free - left * length)
                left, sequences = 0, sequences - 1
            put(sequences if free < capacity else 0, held, free)

    rows, ranks, sequence = [], defaultdict(int), 0
    for sequences, held in (x for group in unfilled.values() for x in group):
        offset = 0
        for length, per in held:
            rows.append((length, ranks[length], sequences * per, per, sequence, offset))
            ranks[length] += sequences * per
            offset += length * per
        sequence += sequences
    return rows


def cut_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece of a document, with its task and its rank among the task's pieces of that length."""

    def cut(batches):
        import zlib

        import pyarrow as pa
        from pyspark import TaskContext

        encoder, end = ByteLevelEncoder(definition), id_bytes([end_id])
        ranks, task = defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids = memoryview(ids + end)
                    total = len(ids) // 4
                    bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity \
                        else [0, total]
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                        own, length = ids[4 * start:4 * stop], stop - start
                        rows.append((doc_id, piece, start, length, zlib.crc32(own), task, ranks[length],
                                     bytes(own) if keep_ids else None))
                        ranks[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
                        pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank", "ids"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file.  A document is its text's ids and ``end_id``.  One
    longer than the capacity is cut into full pieces, of which the first may be shorter; no other is cut.
    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, and the ids
    themselves (little-endian unsigned 32-bit) if ``keep_ids``.

    A null or empty text is the end id alone; repeated rows are packed each; a null doc_id stays null; columns
    other than doc_id and text are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(cut_pieces(docs, read_definition(tokenizer), capacity, end_id, keep_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = saved(by_task.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    # One row per length, so at most `capacity` rows come to the driver and at most the plan goes back.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(best_fit_plan(counts, capacity), SLOTS)
    ranked = pieces.join(by_task.select("length", "task", "before"), ["length", "task"]).withColumn(
        "rank", F.col("before") + F.col("task_rank"))
    placed = ranked.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")),
                         (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("first_rank") + F.col("slots")))
    place = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the byte-level tokenizer."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"))
