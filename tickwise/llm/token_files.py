"""Token ids of a whole corpus in compact files that many tasks can decode at once.

A file's unit is the segment: consecutive documents with one frequency table, coded in independent blocks.  Every
block has its checkpoint (where its words start, and its lane states) and the CRC-32 of its ids, so a reader can
decode any block alone and notices damage.  Segments are rows of a Parquet table, which Spark can write to and
split over any store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import shuffle_partitions, whole_text
from tickwise.llm.token_ids import WordEncoder, id_bytes, read_definition, tokenizer_path
from tickwise.session import scratch_path
from tickwise.sources.tables import read_table

SEGMENT = """part int, segment int, doc_ids array<long>, lengths binary, symbols binary, parts binary, words binary,
    blocks array<struct<n: int, first_word: long, states: binary, crc32: long>>"""
BLOCK_IDS, LANES = 1 << 18, 1024


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      segment_ids: int = 1 << 22) -> None:
    """Encode ``docs`` (doc_id, text) with the word tokenizer at path ``tokenizer`` and write a new ``folder``.

    Each document is its text's ids and ``end_id``; documents follow in ascending doc_id, over (part, segment).
    A segment closes once it holds ``segment_ids`` ids; a document is never cut.

    A null or empty text is the end id alone; rows with the same doc_id follow each other in any order; a null
    doc_id comes first; columns other than doc_id and text are ignored; an empty table gives an empty folder.
    """
    definition = read_definition(tokenizer)

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, end = WordEncoder(definition), id_bytes([end_id])
        part, segment, held, doc_ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                doc_ids += some["doc_id"].to_pylist()
                held += [ids + end for ids in encoder.encode(some["text"].to_pylist())]
                size += sum(map(len, held[-some.num_rows:])) // 4
                if size >= segment_ids:
                    yield pa.RecordBatch.from_pylist([coded_segment(part, segment, doc_ids, held)], segment_schema())
                    segment, held, doc_ids, size = segment + 1, [], [], 0
        if held:
            yield pa.RecordBatch.from_pylist([coded_segment(part, segment, doc_ids, held)], segment_schema())

    ordered = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).repartitionByRange(
        shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT).write.parquet(folder)


def segment_schema():
    import pyarrow as pa

    block = pa.struct({"n": pa.int32(), "first_word": pa.int64(), "states": pa.binary(), "crc32": pa.int64()})
    return pa.schema({"part": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()),
                      "lengths": pa.binary(), "symbols": pa.binary(), "parts": pa.binary(), "words": pa.binary(),
                      "blocks": pa.list_(block)})


def coded_segment(part: int, segment: int, doc_ids: list, held: list[bytes]) -> dict:
    """One row of the file: the documents' ids under one frequency table."""
    import zlib

    import numpy as np

    from tickwise.llm.ans import FrequencyTable, encode_block

    ids = np.frombuffer(b"".join(held), "<u4")
    table, blocks, words, first_word = FrequencyTable.of(ids), [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        own = ids[at:at + BLOCK_IDS]
        states, more = encode_block(own, table, min(LANES, len(own)))
        blocks.append({"n": len(own), "first_word": first_word, "states": states.astype("<u8").tobytes(),
                       "crc32": zlib.crc32(own)})
        words.append(more.tobytes())
        first_word += len(more)
    return {"part": part, "segment": segment, "doc_ids": doc_ids,
            "lengths": np.array([len(x) // 4 for x in held], "<u4").tobytes(), "symbols": table.symbols.tobytes(),
            "parts": table.parts.astype("<u4").tobytes(), "words": b"".join(words), "blocks": blocks}


def decoded_segment(row: dict):
    """All ids of a segment; a block that does not match its checksum raises."""
    import zlib

    import numpy as np

    from tickwise.llm.ans import FrequencyTable, decode_block

    table = FrequencyTable(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["parts"], "<u4"))
    words, out = np.frombuffer(row["words"], "<u4"), []
    for block in row["blocks"]:
        own = decode_block(np.frombuffer(block["states"], "<u8"), words[block["first_word"]:], block["n"], table)
        if zlib.crc32(own) != block["crc32"]:
            raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
        out.append(own)
    return np.concatenate(out)


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Decode ``folder``: doc_id, start (ids of all documents before), n_tokens, ids_crc32 and, if asked, ids."""

    def decode(batches):
        import zlib

        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ids, ends = memoryview(decoded_segment(row).tobytes()), np.cumsum(lengths)
                own = [ids[4 * start:4 * end] for start, end in zip((ends - lengths).tolist(), ends.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()),
                     pa.array([bytes(x) if keep_ids else None for x in own], pa.binary())],
                    ["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(folder)
    docs = segments.mapInArrow(decode, "part int, segment int, doc_id long, within long, n_tokens long, "
                                       "ids_crc32 long, ids binary")
    sizes = segments.select("part", "segment", F.aggregate(
        "blocks", F.lit(0).cast("long"), lambda total, block: total + block["n"]).alias("n"))
    # A running sum within each part, and one over the parts, of which there are as many as tasks wrote.
    earlier = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)).alias("part_start"))
    starts = sizes.withColumn("segment_start", F.sum("n").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier))).join(parts, "part")
    start = F.coalesce("part_start", F.lit(0)) + F.coalesce("segment_start", F.lit(0)) + F.col("within")
    return docs.join(starts.drop("n"), ["part", "segment"]).select(
        "doc_id", start.alias("start"), "n_tokens", "ids_crc32", *(["ids"] if keep_ids else []))


def token_file_digest(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files in the checkpoint folder and say what reading them back gives."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, folder, keep_ids=False)
