"""Phrases whose words stand together more often than chance has it, by language.

Texts are coded once as blocks of word numbers.  Counting quotient filters (see ``quotient_filter``) count the pairs of
frequent words in each block, equal slices of all blocks' filters are merged, and longer phrases are counted the same
way, only where every pair in them is frequent.  All counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.llm.quotient_filter import merged, packed, permuted, restored, unpacked
from tickwise.operators.ranking import global_row_number
from tickwise.sources.tables import read_table, spread_scan

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # stands for every end of a piece; no UTF-8 text holds it
BLOCK_WORDS = 1 << 21  # words that a task holds before it writes a block
SLICE_PAIRS = 1 << 20  # pairs merged in one slice
TEXT_STEP = 1 << 20  # bytes of a long text split at once
LONGEST = 5

FILTER = ("length int, slice int, block long, quotient_bits int, runs binary, remainders binary, rest binary, "
          "counts binary")


def _squeezed(numbers) -> bytes:
    """Whole numbers below 2 ** 32, byte by byte, so that the many small ones take little room."""
    import numpy as np
    import pyarrow as pa

    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unsqueezed(data: bytes):
    import numpy as np
    import pyarrow as pa

    planes = pa.decompress(data[8:], 4 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def _code_texts(batches: Iterator) -> Iterator:
    """Blocks of word numbers, each of one language and with its own list of words; 0 ends a piece."""
    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext

    marks = bytes.maketrans(PIECE_ENDS + b"\t", BREAK * len(PIECE_ENDS) + b" ")
    numbers, coded, sizes = {}, {}, {}
    schema = pa.schema({"block": pa.int64(), "lang": pa.string(), "words": pa.list_(pa.binary()),
                        "counts": pa.list_(pa.int64()), "codes": pa.binary()})
    block = TaskContext.get().partitionId() << 32

    def finished(lang):
        nonlocal block
        codes, words = np.concatenate(coded.pop(lang)), list(numbers.pop(lang))[1:]
        del sizes[lang]
        block += 1
        return pa.RecordBatch.from_pylist([{
            "block": block, "lang": lang, "words": words, "codes": _squeezed(codes),
            "counts": np.bincount(codes, minlength=len(words) + 1)[1:]}], schema)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text, start = text.as_py().lower().translate(marks), 0
            while start < len(text):
                end = text.find(BREAK, start + TEXT_STEP)
                end = len(text) if end < 0 else end
                known = numbers.setdefault(lang, {BREAK: 0})
                words = text[start:end].replace(BREAK, b" \xff ").split()
                codes = [known.setdefault(word, len(known)) for word in words]
                coded.setdefault(lang, []).append(np.array([*codes, 0], "<i4"))
                sizes[lang], start = sizes.get(lang, 0) + len(codes), end
                if sum(sizes.values()) >= BLOCK_WORDS:
                    yield finished(max(sizes, key=sizes.get))
    for lang in list(sizes):
        yield finished(lang)


def _number_words(batches: Iterator) -> Iterator:
    """Blocks with the corpus-wide ids of frequent words in place of their own numbers; other words become 0."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            codes = _unsqueezed(row["codes"])
            ids = np.zeros(codes.max(initial=0) + 1, "<u4")
            ids[row["places"]] = row["ids"]
            yield pa.RecordBatch.from_pylist([{"block": row["block"], "ids": _squeezed(ids[codes])}])


def _filters(lengths: range, bits: int, slice_bits: int):
    """Counts the sequences of these lengths in every block, as one filter for each slice."""
    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        low_bits = 2 * bits - slice_bits
        for batch in batches:
            for row in batch.to_pylist():
                ids = _unsqueezed(row["ids"])
                starts = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
                if "frequent" in row:
                    frequent = np.concatenate([np.frombuffer(part, "<u8") for part in row["frequent"]])
                    heads, _ = permuted(np.column_stack([ids[starts], ids[starts + 1]]), bits)
                    starts = starts[np.isin(heads, frequent)]
                pair = np.zeros(len(ids) + LONGEST, bool)
                pair[starts] = True
                for length in lengths:
                    here = starts[np.all([pair[starts + step] for step in range(length - 1)], axis=0)]
                    if not len(here):
                        continue
                    head, rest = permuted(np.column_stack([ids[here + step] for step in range(length)]), bits)
                    head, rest, counts = merged(head, rest, np.ones(len(here), np.int64))
                    slices, first = np.unique(head >> np.uint64(low_bits), return_index=True)
                    yield pa.RecordBatch.from_pylist([
                        {"length": length, "slice": int(slice_), "block": row["block"],
                         **packed(head[a:b], rest[a:b], counts[a:b], low_bits)}
                        for slice_, a, b in zip(slices, first, [*first[1:], len(head)])], _arrow_schema())
    return count


def _arrow_schema():
    import pyarrow as pa

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema({name: kinds[kind] for name, kind in (column.split() for column in FILTER.split(", "))})


def _merge(bits: int, slice_bits: int, least: int, answer: bool):
    """Merges one slice of all blocks; gives frequent sequences, and to each block the heads of its own if asked."""
    def merge(table):
        import numpy as np
        import pyarrow as pa

        rows = table.to_pylist()
        parts = [unpacked(row, row["slice"], 2 * bits - slice_bits, row["length"]) for row in rows]
        head, rest, counts = merged(*(np.concatenate(column) for column in zip(*parts)))
        often = counts >= least
        out = [{"ids": ids, "n": n} for ids, n in zip(
            restored(head[often], rest[often], bits).tolist(), counts[often].tolist())]
        if answer:
            for row, (own, _, _) in zip(rows, parts):
                own = own[np.isin(own, head[often])]
                if len(own):
                    out.append({"block": row["block"], "heads": own.astype("<u8").tobytes()})
        return pa.Table.from_pylist(out, pa.schema({
            "ids": pa.list_(pa.int32()), "n": pa.int64(), "block": pa.int64(), "heads": pa.binary()}))
    return merge


def frequent_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of the phrases of up to five words that a language's texts hold ``least`` times or more.

    Returns the words (lang, word, n, id), the phrases of two words and more (ids, n), and the number of all words of
    each language (lang, n_words).
    """
    texts = spread_scan(docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                    whole_text().cast("binary").alias("text")))
    blocks = saved(texts.mapInArrow(_code_texts, "block long, lang string, words array<binary>, counts array<long>, "
                                                 "codes binary"), "phrase-blocks")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, own: n + own))
                                        .alias("n_words"))
    n_words = totals.agg(F.sum("n_words")).first()[0] or 0
    # A word's uses are one entry for each block that holds it.
    uses = saved(blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts"))).groupBy(
        "lang", F.col("col.words").cast("string").alias("word")).agg(
        F.sum("col.counts").alias("n"), F.collect_list(F.struct("block", (F.col("pos") + 1).alias("place"))).alias("uses"))
        .where(F.col("n") >= least), "phrase-words")
    words = saved(global_row_number(uses.select("lang", "word", "n"), [F.desc("n"), "lang", "word"], "id"),
                  "phrase-vocabulary")
    bits = max(1, (words.agg(F.max("id")).first()[0] or 0).bit_length())
    slice_bits = min(2 * bits, (n_words // SLICE_PAIRS).bit_length())

    numbered = uses.select("lang", "word", "uses").join(words, ["lang", "word"]).select("id", F.inline("uses")).groupBy(
        "block").agg(F.collect_list("place").alias("places"), F.collect_list("id").alias("ids"))
    # Both sides of the joins by block grow with the texts: the hint keeps Spark from trying to broadcast one.
    coded = saved(blocks.select("block", "codes").join(numbered.hint("merge"), "block").mapInArrow(
        _number_words, "block long, ids binary"), "phrase-ids")
    found = "ids array<int>, n long, block long, heads binary"
    pairs = saved(coded.mapInArrow(_filters(range(2, 3), bits, slice_bits), FILTER).groupBy("length", "slice")
                  .applyInArrow(_merge(bits, slice_bits, least, True), found), "phrase-pairs")
    frequent = pairs.where("heads is not null").groupBy("block").agg(F.collect_list("heads").alias("frequent"))
    longer = saved(coded.join(frequent.hint("merge"), "block").mapInArrow(_filters(range(3, LONGEST + 1), bits, slice_bits), FILTER)
                   .groupBy("length", "slice").applyInArrow(_merge(bits, slice_bits, least, False), found), "phrase-longer")
    return words, pairs.where("ids is not null").unionByName(longer).select("ids", "n"), totals


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language (null: ``und``) by how much more often they occur than by chance.

    ``docs`` has lang and text; other columns take no part.  Words are split at blanks and tabs, A-Z lower-cased, and
    no phrase crosses one of ``.,;:!?`` or a line end.  A phrase of 2 to 5 words that occurs ``least`` times or more (a)
    is cut where its parts (l and r occurrences) explain it best: the score is 1000 * a * n / (l * r), rounded down,
    n being the number of words of the language.  Phrases that occur only within one longer phrase are left out.
    Null and empty texts hold no words; repeated rows count each time; an empty table gives no rows.
    """
    words, phrases, totals = frequent_phrases(docs, least)
    size = F.size("ids")
    inner = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), "n").distinct()
    whole = phrases.join(inner, ["ids", "n"], "left_anti")

    spelled = whole.select("ids", "n", F.posexplode("ids").alias("place", "id")).join(
        words.select("id", "lang", "word"), "id").groupBy("ids", "n").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))
    cuts = (spelled.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("*", F.slice("ids", F.lit(1), F.col("cut")).alias("first_ids"),
                    F.slice("ids", F.col("cut") + 1, size - F.col("cut")).alias("rest_ids"))
            .join(counts.select(F.col("ids").alias("first_ids"), F.col("n").alias("l")), "first_ids")
            .join(counts.select(F.col("ids").alias("rest_ids"), F.col("n").alias("r")), "rest_ids")
            .join(totals, "lang"))
    score = F.expr("""(1000 * cast(n as decimal(19, 0)) * cast(n_words as decimal(15, 0)))
                      div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))""")
    scored = cuts.withColumn("score", score).groupBy("ids", "lang", "n", "n_words").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"), F.first("words").alias("words"))
    named = scored.select("lang", F.array_join(F.col("words.word"), " ").alias("phrase"), F.col("n").alias("a"),
                          "best.l", "best.r", F.col("n_words").alias("n"), "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, base, "documents"))
