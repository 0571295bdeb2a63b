"""Removal of long byte strings that occur more than once in a corpus, with suffix arrays over bounded groups.

Every string of the wanted length is filed under its anchor: of the shorter strings within it, the one with the
least hash.  Equal strings have equal anchors, so repeats only need to be sought among passages with a common
anchor.  Equal passages collapse to one first.  What is left of a group is sorted as suffixes, where repeats are
neighbours.  A group too large for one task is dealt out anew under longer and longer common parts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.sources.tables import read_table

MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
ANCHOR_SHARE = 0.4  # an anchor's length as a part of the wanted length
CHUNK = 1 << 18  # bytes looked at together
LARGEST_GROUP = 2_000  # passages that one task compares
SORTED_TOGETHER = 200_000  # symbols in one suffix array


def anchored_passages(pieces: list[bytes], wanted: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with the same anchor, over the joined ``pieces``, never across two of them.

    Returns for each run the anchor's hash and position, the first string's start and the last one's.
    """
    values = BYTE_VALUES[np.frombuffer(b"".join(pieces), np.uint8)]
    n, window = len(values), wanted - anchor + 1
    if n < wanted:
        return (np.empty(0, np.int64),) * 4
    powers = np.cumprod(np.full(n, MULTIPLIER, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    inverse = np.cumprod(np.full(n - anchor + 1, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
    hashes = (sums[anchor:] - sums[:-anchor]) * inverse
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    # Position in the low bits: of equal hashes, the first counts.
    low = np.uint64((1 << 32) - 1)
    keys = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.concatenate([keys, np.full(-len(keys) % window, ~np.uint64(0))]).reshape(-1, window)
    ahead = np.minimum.accumulate(rows, 1).ravel()[window - 1:len(keys)]
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()[:len(ahead)]
    best = (np.minimum(ahead, behind) & low).astype(np.int64)
    ends = np.cumsum([len(piece) for piece in pieces])
    piece = np.searchsorted(ends, np.arange(len(best)), "right")
    inside = np.arange(len(best)) + wanted <= ends[piece]
    first = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(piece, prepend=-1) != 0)
                           | np.diff(inside, prepend=False))
    last = np.append(first[1:], len(best)) - 1
    first, last = first[inside[first]], last[inside[first]]
    return hashes[best[first]].view(np.int64), best[first], first, last


def find_passages(texts: DataFrame, wanted: int, anchor: int) -> DataFrame:
    """(text_key, text) to one row per passage: where it starts, its strings, its anchor's place and both hashes."""

    def find(batches):
        import pyarrow as pa
        from xxhash import xxh3_64_intdigest

        def found(waiting):
            pieces = [piece for _, _, piece in waiting]
            starts = np.cumsum([0, *map(len, pieces)])
            joined = b"".join(pieces)
            anchors, at, first, last = anchored_passages(pieces, wanted, anchor)
            piece = np.searchsorted(starts, first, "right") - 1
            digest = np.array([xxh3_64_intdigest(joined[a:b]) for a, b in zip(
                first.tolist(), (last + wanted).tolist())], np.uint64).view(np.int64)
            offsets = np.array([offset for _, offset, _ in waiting], np.int64)
            return pa.RecordBatch.from_arrays([
                pa.array([waiting[k][0] for k in piece.tolist()], pa.binary()),
                pa.array(first - starts[piece] + offsets[piece]), pa.array((last - first + 1).astype(np.int32)),
                pa.array((at - first).astype(np.int32)), pa.array(anchors), pa.array(digest)],
                ["text_key", "start", "strings", "anchor_at", "anchor", "passage"])

        waiting, size = [], 0
        for batch in batches:
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist()):
                text = text.encode()
                for offset in range(0, len(text) - wanted + 1, CHUNK):
                    waiting.append((key, offset, text[offset:offset + CHUNK + wanted - 1]))
                    size += len(waiting[-1][2])
                    if size >= CHUNK:
                        yield found(waiting)
                        waiting, size = [], 0
        if waiting:
            yield found(waiting)

    return texts.mapInArrow(find, "text_key binary, start long, strings int, anchor_at int, anchor long, passage long")


def common_length(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    differ = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (differ.bit_length() + 7) // 8


def reach(parts: list[bytes]) -> list[int]:
    """How far each part goes along with some other one, from its start."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    shared = [0, *(common_length(parts[a], parts[b]) for a, b in zip(order, order[1:])), 0]
    result = [0] * len(parts)
    for k, own in enumerate(order):
        result[own] = max(shared[k], shared[k + 1])
    return result


def trimmed_group(rows: list[dict], wanted: int) -> list[tuple[dict, int, int, int, int]]:
    """(row, first string, last string, core start, core end) of the passages that can share a string with another.

    All strings of a row's range contain its core, so no string can repeat that goes further to either side of the
    core than the passage agrees with any other one.
    """
    cores = [(r["anchor_at"] - r["low"], r["anchor_at"] - r["high"] + 1 + wanted) for r in rows]
    left = reach([r["text"][:core[0]][::-1] for r, core in zip(rows, cores)])
    right = reach([r["text"][core[1]:] for r, core in zip(rows, cores)])
    kept = []
    for row, (start, end), before, after in zip(rows, cores, left, right):
        first = max(start - before, row["anchor_at"] - row["high"] + 1, 0)
        last = min(end + after - wanted, start, row["strings"] - 1)
        if row["strings"] > 1 and last >= first or last == first:
            kept.append((row, first, last, start, end))
    return kept


def repeats_among(rows: list[tuple[dict, int, int, int, int, int]], wanted: int) -> list[tuple[bytes, int, int]]:
    """(text_key, start, end) of the strings that stand next to an equal one in the rows' common suffix array.

    A core is one symbol there, the same for all rows of its group.
    """
    from tickwise.llm.suffix_groups import suffix_array

    symbols, owner, offset = [], [], []
    for k, (row, first, last, core_start, core_end, group) in enumerate(rows):
        text = np.frombuffer(row["text"], np.uint8).astype(np.int64) + 2
        symbols += [text[first:core_start], [258 + group], text[core_end:last + wanted], [1]]
        size = core_start - first + 1 + max(0, last + wanted - core_end) + 1
        place = np.arange(size) + first
        owner.append(np.where(place <= last, k, -1))
        offset.append(place)
    order = suffix_array(np.concatenate([*symbols, [0]]))
    owner, offset = np.concatenate([*owner, [-1]])[order].tolist(), np.concatenate([*offset, [0]])[order].tolist()
    repeated: dict[int, set[int]] = {}
    last_string = None
    for k, at in zip(owner, offset):
        string = rows[k][0]["text"][at:at + wanted] if k >= 0 else None
        if string is not None and string == last_string:
            repeated.setdefault(k, set()).add(at)
            repeated.setdefault(last_k, set()).add(last_at)
        last_string, last_k, last_at = string, k, at
    found = []
    for k, places in repeated.items():
        row, places = rows[k][0], np.sort(np.fromiter(places, np.int64))
        if row["copies"] == 1:  # equal passages are removed whole anyway
            for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                found.append((row["text_key"], row["start"] + int(run[0]), row["start"] + int(run[-1]) + wanted))
    return found


SPANS = "text_key binary, start long, end long"


def repeats_in_groups(passages: DataFrame, wanted: int) -> DataFrame:
    """Spans of the strings that repeat among passages with the same ``core_key``."""

    def compare(batches):
        from itertools import groupby

        import pyarrow as pa

        def spans(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.binary(), pa.int64(), pa.int64()))], ["text_key", "start", "end"])

        rows = (row for batch in batches for row in batch.to_pylist())
        waiting, size, groups = [], 0, 0
        for _, group in groupby(rows, key=lambda row: row["core_key"]):
            kept = trimmed_group(list(group), wanted)
            groups += 1
            waiting += [(*own, groups) for own in kept]
            size += sum(core_start - first + last + wanted - core_end + 2 for _, first, last, core_start, core_end in kept)
            if size > SORTED_TOGETHER:
                yield spans(repeats_among(waiting, wanted))
                waiting, size, groups = [], 0, 0
        if waiting:
            yield spans(repeats_among(waiting, wanted))

    return passages.repartition("core_key").sortWithinPartitions("core_key").mapInArrow(compare, SPANS)


def halves(passages: DataFrame, wanted: int) -> DataFrame:
    """Each passage twice, with half of its range of strings and the longer core that those have in common."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    ranges = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    split = passages.withColumn("own", F.explode(ranges)).withColumns({"low": F.col("own.low"), "high": F.col("own.high")})
    first, last = F.col("anchor_at") - F.col("high") + 1, F.col("anchor_at") - F.col("low")
    core = F.substring("text", last + 1, first + wanted - last)
    return split.where((last >= 0) & (first < F.col("strings")) & (F.col("high") > F.col("low"))).withColumn(
        "core_key", F.xxhash64(core, "low", "high")).drop("own")


def repeated_spans(texts: DataFrame, wanted: int) -> DataFrame:
    """(text_key, start, end) covering every byte of ``texts`` (text_key, text) within a string that repeats."""
    anchor = max(1, int(wanted * ANCHOR_SHARE))
    passages = saved(find_passages(texts, wanted, anchor), "passages")
    distinct = saved(passages.groupBy("anchor", "passage").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "strings", "anchor_at")).alias("one")),
        "distinct-passages")
    copied = distinct.where("copies > 1").select("anchor", "passage")
    found = [passages.join(copied, ["anchor", "passage"], "left_semi").select(
        "text_key", "start", (F.col("start") + F.col("strings") - 1 + wanted).alias("end"))]

    shared = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    sought = distinct.join(shared, "anchor", "left_semi").select("anchor", "copies", "one.*")
    by_text = sought.groupBy("text_key").agg(F.collect_list(F.struct(
        "anchor", "copies", "start", "strings", "anchor_at")).alias("sought"))
    todo = saved(cut_out(texts.join(by_text, "text_key"), wanted).dropDuplicates(["core_key", "text_key", "start"]),
                 "passage-texts").withColumns({"low": F.lit(0), "high": F.lit(wanted - anchor + 1)})
    while True:
        sized = todo.join(todo.groupBy("core_key").agg(F.count("*").alias("members")), "core_key").where("members > 1")
        found.append(saved(repeats_in_groups(sized.where(F.col("members") <= LARGEST_GROUP).drop("members"), wanted),
                           "repeats"))
        large = saved(sized.where(F.col("members") > LARGEST_GROUP).drop("members"), "large-groups")
        whole = large.where("high - low = 1")  # the common part is the string itself
        first = F.col("start") + F.col("anchor_at") - F.col("low")
        found.append(whole.where("copies = 1").select("text_key", first.alias("start"), (first + wanted).alias("end")))
        large = large.where("high - low > 1")
        if large.isEmpty():
            break
        todo = saved(halves(large, wanted), "halved-groups")
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def cut_out(texts: DataFrame, wanted: int) -> DataFrame:
    """The bytes of each passage in ``sought``."""

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            for key, text, sought in zip(*(batch[name].to_pylist() for name in ("text_key", "text", "sought"))):
                text = text.encode()
                yield pa.RecordBatch.from_pylist([{
                    "core_key": x["anchor"], "text_key": key, "start": x["start"], "strings": x["strings"],
                    "anchor_at": x["anchor_at"], "copies": x["copies"],
                    "text": text[x["start"]:x["start"] + x["strings"] - 1 + wanted]} for x in sought], pa.schema({
                        "core_key": pa.int64(), "text_key": pa.binary(), "start": pa.int64(), "strings": pa.int32(),
                        "anchor_at": pa.int32(), "copies": pa.int64(), "text": pa.binary()}))

    return texts.select("text_key", "text", "sought").mapInArrow(
        cut, "core_key long, text_key binary, start long, strings int, anchor_at int, copies long, text binary")


def without_repeats(docs: DataFrame, wanted: int = 400) -> DataFrame:
    """``docs`` with every byte removed from ``text`` that lies in a ``wanted``-byte string found more than once.

    Strings are judged on the input, within a document as well as across documents, and overlaps count; matches
    never cross documents.  Adds ``repeats``: a struct of n_bytes, n_removed, n_spans (runs removed) and
    kept_sha256 (of the remaining bytes).  In the new text, characters that lost some of their bytes are left out.

    A null text is an empty one and stays null; repeated rows repeat each other's strings; other columns are
    kept, but one named ``repeats`` is replaced; an empty table stays empty.
    """
    keyed = docs.drop("repeats").withColumn("text_key", F.unhex(F.md5(whole_text().cast("binary"))))
    spans = repeated_spans(keyed.select("text_key", whole_text().alias("text")), wanted)
    # Copies of a text have the same spans, so a set of them is no larger than one text allows.
    by_text = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("struct<text:string, n_bytes:long, n_removed:long, n_spans:long, kept_sha256:string>")
    def remove(texts, all_spans):
        from hashlib import sha256

        import pandas as pd

        rows = []
        for text, spans in zip(texts, all_spans):
            text, kept, end, runs = text.encode(), [], 0, 0
            for start, stop in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                if start > end or not runs:
                    kept.append(text[end:start])
                    runs += 1
                end = max(end, stop)
            left = b"".join([*kept, text[end:]])
            rows.append((left.decode(errors="ignore"), len(text), len(text) - len(left), runs, sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    removed = keyed.join(by_text, "text_key", "left").withColumn("repeats", remove(whole_text(), "spans"))
    return removed.withColumn("text", F.when(F.col("text").isNotNull(), F.col("repeats.text"))).withColumn(
        "repeats", F.col("repeats").dropFields("text")).select(*docs.drop("repeats").columns, "repeats")


def repeat_digest(spark: SparkSession, base: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    return without_repeats(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "repeats.*")
