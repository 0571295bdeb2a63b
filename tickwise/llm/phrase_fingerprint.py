"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases that an incremental Lempel-Ziv dictionary would hold: each phrase is the shortest
piece not met before.  Texts that would help to compress each other share phrases, so the overlap of their phrase
sets, estimated from the smallest phrase hashes, measures compression-like similarity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import shuffle_partitions, whole_text
from tickwise.sources.tables import read_table

SIZE = 64  # hashes kept of a phrase set
DIGITS = 8  # of each hash in a fingerprint
COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def add_phrases(text: str, start: int, known: set[str]) -> int:
    """Parse ``text`` from ``start``, adding its phrases to ``known``; returns where the unfinished last one starts.

    Every beginning of a known phrase is known, so a phrase's end is sought from the last phrase's length.
    """
    size, end = 1, len(text)
    while start < end:
        if text[start:start + size] in known:
            size += 1
            while start + size <= end and text[start:start + size] in known:
                size += 1
            if start + size > end:
                return start
        else:
            while size > 1 and text[start:start + size - 1] not in known:
                size -= 1
        known.add(text[start:start + size])
        start += size
    return start


def least_hashes(phrases) -> list[int]:
    from xxhash import xxh32_intdigest

    return sorted(set(map(xxh32_intdigest, phrases)))[:SIZE]


def fingerprint_pair(text: str, edited: str, shared: int) -> tuple[str, str]:
    """Fingerprints of two texts that begin with the same ``shared`` characters, which are parsed once.

    A fingerprint is the smallest hashes of the text's phrases, ascending, as hex digits; empty for an empty text.
    """
    begun: set[str] = set()
    start, prints = add_phrases(text[:shared], 0, begun), []
    least = least_hashes(begun)
    for whole in (text, edited):
        known = set(begun)
        rest = whole[add_phrases(whole, start, known):]
        own = sorted({*least, *least_hashes([*(known - begun), *([rest] if rest else [])])})[:SIZE]
        prints.append("".join(f"{x:0{DIGITS}x}" for x in own))
    return prints[0], prints[1]


def phrase_fingerprint(text: str) -> str:
    return fingerprint_pair(text, text, len(text))[0]


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases (Jaccard) of two texts, from their fingerprints; 1 if both are empty."""
    a, b = ({x[at:at + DIGITS] for at in range(0, len(x), DIGITS)} for x in (one, other))
    both = sorted(a | b)[:SIZE]
    return sum(x in a and x in b for x in both) / len(both) if both else 1.0


def in_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, text, follows): each partition holds a range of doc_id in order, then the document after it.

    That one, marked ``follows``, is the first of the next range, or of all documents behind the last range.  So
    each document has its successor at hand without one global sort.  Ranges begin at ids that the table holds.
    """
    wanted = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).withColumn(
        "id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    least, cuts = rows.agg(F.min("id"), F.percentile_approx(
        "id", [k / wanted for k in range(1, wanted)] or [0.5], 100 * wanted)).first()
    firsts = sorted({least, *(cuts or [])} - {None})
    starts = F.lit(np.array(firsts, np.int64))
    own = F.size(F.filter(starts, lambda first: first <= F.col("id"))) - 1
    place = F.struct(own.alias("range"), F.lit(False).alias("follows"))
    before = F.struct(F.pmod(own - 1, F.lit(max(1, len(firsts)))).alias("range"), F.lit(True).alias("follows"))
    placed = rows.withColumn("place", F.explode(F.when(
        F.array_contains(starts, F.col("id")), F.array(place, before)).otherwise(F.array(place))))
    return placed.select("doc_id", "text", "id", "place.*").repartitionById(
        max(1, len(firsts)), F.col("range")).sortWithinPartitions("follows", "id").select("doc_id", "text", "follows")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text), and each text again with its last quarter overwritten.

    The last floor(n / 4) characters give way to as many from the start of the next document by doc_id (behind the
    last comes the first), or all of it.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: likeness to the edited text and to the next document.

    A null text is an empty one; rows with the same doc_id follow each other in any order; a null doc_id comes
    first; a single document follows itself; other columns are ignored; an empty table gives no rows.
    """

    def compare(batches):
        from hashlib import sha256

        def rows():
            for batch in batches:
                yield from zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["follows"].to_pylist())

        def compared():
            held = None  # the last document, which waits for the next one's text and fingerprint
            for doc_id, text, follows in rows():
                if held is None:
                    held = (doc_id, text)
                    waiting = None
                    continue
                own_id, own = held
                replaced = len(own) // 4
                edited = own[:len(own) - replaced] + text[:replaced]
                print_, edited_print = fingerprint_pair(own, edited, len(own) - replaced)
                if waiting:
                    yield (*waiting, likeness(waiting[3], print_))
                waiting = (own_id, len(own), sha256(edited.encode()).hexdigest(), print_, edited_print,
                           likeness(print_, edited_print))
                held = (doc_id, text)
                if follows:
                    yield (*waiting, likeness(print_, phrase_fingerprint(text)))
                    return

        names, some = [name.split()[0] for name in COMPARED.split(", ")], []
        for row in compared():
            some.append(row)
            if len(some) == 1000:
                yield pa_batch(some, names)
                some = []
        if some:
            yield pa_batch(some, names)

    def pa_batch(some, names):
        import pyarrow as pa

        return pa.RecordBatch.from_arrays([pa.array(column) if k else pa.array(column, pa.int64())
                                           for k, column in enumerate(zip(*some))], names)

    return in_ranges(docs).mapInArrow(compare, COMPARED)


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited texts and neighbours."""
    return edit_resistance(read_table(spark, base, "documents"))
