"""Toxic documents, by a small convolutional text classifier trained in numpy.

Words become vectors by hashing (the word and its first letters, so unseen endings of a known stem still count),
filters of several widths slide over them, and the strongest response of each filter anywhere in the text decides.
A filter is a sum of one vector per word position, so scoring looks up each word's response in a table and adds:
whole texts of any length cost one pass.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved, whole_text
from tickwise.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)  # leading letters that get a vector of their own


class WordCodes:
    """Hash buckets of a word and its stems; a task looks each word up once."""

    def __init__(self, buckets: int, remembered: int = 500_000):
        self.buckets, self.remembered, self.known = buckets, remembered, {}

    def __call__(self, text: str) -> np.ndarray:
        from xxhash import xxh32_intdigest

        words = WORD.findall(text.lower())
        if len(self.known) > self.remembered:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = tuple(xxh32_intdigest(f"{n}:{word[:n]}") % self.buckets for n in (*STEMS, None))
        return np.array([self.known[word] for word in words], np.int32).reshape(-1, len(STEMS) + 1)


class TextConvolution:
    """Hashed embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(self, buckets: int = 1 << 16, size: int = 8, filters: int = 6, widths: tuple = (1, 2, 3), seed: int = 7):
        rnd = np.random.default_rng(seed)
        self.buckets, self.widths = buckets, widths
        self.vectors = rnd.normal(0, 0.05, (buckets, size)).astype(np.float32)
        self.filters = [rnd.normal(0, 0.3, (width, size, filters)).astype(np.float32) for width in widths]
        self.offsets = [np.zeros(filters, np.float32) for _ in widths]
        self.out = rnd.normal(0, 0.3, filters * len(widths)).astype(np.float32)
        self.bias = np.float32(0)

    def responses(self, codes: np.ndarray, words: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response over the text, and where it starts.  Short texts are padded with zeros."""
        if words is None:
            words = self.vectors[codes].sum(1)
        words = np.concatenate([words, np.zeros((max(self.widths), words.shape[1]), np.float32)])
        best, where = [], []
        for width, weights, offset in zip(self.widths, self.filters, self.offsets):
            n = max(1, len(codes) - width + 1)
            response = sum(words[k:k + n] @ weights[k] for k in range(width)) + offset
            where.append(response.argmax(0))
            best.append(response.max(0))
        return np.maximum(np.concatenate(best), 0), where

    def score(self, codes: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.responses(codes)[0] @ self.out + self.bias, -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, rounds: int = 12, rate: float = 0.05) -> None:
        """Stochastic gradient descent with per-weight step sizes; gradients reach only the pooled positions."""
        rnd, seen = np.random.default_rng(1), {}

        def step(name, weights, gradient, rows=...):
            total = seen.setdefault(name, np.full(weights.shape, 1e-3, np.float32))
            total[rows] += gradient ** 2
            weights[rows] -= rate * gradient / np.sqrt(total[rows])

        bias = np.array([self.bias])
        for _ in range(rounds):
            for k in rnd.permutation(len(texts)):
                codes = texts[k]
                pooled, where = self.responses(codes)
                error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + bias[0], -30, 30))) - labels[k]
                if abs(error) < 0.02:
                    continue
                back = np.split(error * self.out * (pooled > 0), len(self.widths))
                step("out", self.out, error * pooled)
                step("bias", bias, np.array([error], np.float32))
                for j, width in enumerate(self.widths):
                    for at in range(width):
                        position = where[j] + at
                        inside = position < len(codes)
                        if not inside.any():
                            continue
                        own, gradient = codes[position[inside]], back[j][inside]
                        into = self.filters[j][at][:, inside].T * gradient[:, None]
                        step(("filter", j, at), self.filters[j][at],
                             (self.vectors[own].sum(1) * gradient[:, None]).T, (slice(None), inside))
                        rows, which = np.unique(own, return_inverse=True)
                        total = np.zeros((len(rows), into.shape[1]), np.float32)
                        np.add.at(total, which.reshape(own.shape), into[:, None, :])
                        step("vectors", self.vectors, total, rows)
                    step(("offset", j), self.offsets[j], back[j])
        self.bias = bias[0]

    def start_from_counts(self, counts: np.ndarray, totals: np.ndarray) -> None:
        """Set the vectors' first component to how much likelier a bucket is in positive texts than in others.

        ``counts`` has the number of negative and of positive texts with each bucket, ``totals`` that of all texts.
        """
        odds = np.log((counts + 1) / (totals[:, None] + 2))
        self.vectors[:, 0] = np.where(counts.sum(0) > 1, np.clip(odds[1] - odds[0], 0, 4) / 4, 0)
        for weights in self.filters:
            weights[:, 0, :] = np.abs(weights[:, 0, :]) + 0.3
        self.out = np.abs(self.out)
        self.bias = np.float32(-1)

    def weights(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([self.vectors.ravel(), *map(np.ravel, self.filters), *self.offsets, self.out, [self.bias]],
                              dtype=np.float32)

    def set_weights(self, row: np.ndarray) -> None:
        parts = [self.vectors, *self.filters, *self.offsets, self.out]
        *row, bias = np.split(row.astype(np.float32), np.cumsum([part.size for part in parts]))
        shaped = [own.reshape(part.shape) for own, part in zip(row, parts)]
        self.vectors, self.out, self.bias = shaped[0], shaped[-1], bias[0]
        self.filters, self.offsets = shaped[1:1 + len(self.widths)], shaped[1 + len(self.widths):-1]


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by id, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def coded_examples(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """All labelled documents outside the held-out quarter: toxic, lang, kept_back (a fifth) and the words' codes."""

    def encode(batches):
        import pyarrow as pa

        codes = WordCodes(buckets)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], batch["lang"], batch["kept_back"],
                 pa.array([codes(text).astype(np.uint16).tobytes() for text in batch["text"].to_pylist()], pa.binary())],
                ["toxic", "lang", "kept_back", "codes"])

    known = labels.where("toxic is not null and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    # The hint keeps the join the same at every size: texts are exchanged once, and labels never broadcast.
    return docs.where(~is_held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), F.col("lang").cast("string").alias("lang")
    ).join(known.hint("merge"), "doc_id").select(
        "toxic", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4).alias("kept_back"), "text").mapInArrow(
        encode, "toxic int, lang string, kept_back boolean, codes binary")


def word_codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(-1, len(STEMS) + 1)


def count_buckets(examples: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """How many negative and positive examples have each bucket, and how many there are."""

    def count(batches):
        import pyarrow as pa

        counts = np.zeros((2, buckets + 1), np.int64)  # the last column counts the examples
        for batch in batches:
            for toxic, codes in zip(batch["toxic"].to_pylist(), batch["codes"].to_pylist()):
                counts[int(toxic > 0), np.unique(word_codes(codes))] += 1
                counts[int(toxic > 0), -1] += 1
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.ravel()[place])], ["place", "n"])

    found = examples.select("toxic", "codes").mapInArrow(count, "place long, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * (buckets + 1))
    counts[found["place"]] = found["n"]
    counts = counts.reshape(2, -1)
    return counts[:, :-1], counts[:, -1]


def fit_together(model: TextConvolution, examples: DataFrame, rounds: int, together: int) -> None:
    """Fit a copy of ``model`` to each part of ``examples`` and take over the mean change of every weight.

    A weight's mean is over the copies that changed it, so that words of few texts count in full.
    """
    start, slices = model.weights(), 16

    def fit(batches):
        import pyarrow as pa

        texts, labels, words = [], [], 0

        def learn():
            order = sorted(range(len(texts)), key=lambda k: (texts[k], labels[k]))  # the same order on every run
            model.fit([word_codes(texts[k]) for k in order], np.array([labels[k] for k in order], np.float32), rounds)

        model.set_weights(start.copy())
        for batch in batches:
            for toxic, codes in zip(batch["toxic"].to_pylist(), batch["codes"].to_pylist()):
                texts.append(codes)
                labels.append(toxic > 0)
                words += len(codes) // 6
                if len(texts) >= together or words >= 20_000_000:
                    learn()
                    texts, labels, words = [], [], 0
        if texts:
            learn()
        parts = np.array_split(model.weights() - start, slices)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(
            [part.tobytes() for part in parts], pa.binary())], ["slice", "change"])

    def mean(table):
        import pyarrow as pa

        total = changed = 0
        for change in sorted(table["change"].to_pylist()):
            change = np.frombuffer(change, np.float32).astype(np.float64)
            total, changed = total + change, changed + (change != 0)
        return pa.table({"slice": table["slice"][:1], "change": [(total / np.maximum(changed, 1)).tobytes()]})

    kind = "slice int, change binary"
    found = examples.select("toxic", "codes").mapInArrow(fit, kind).groupBy("slice").applyInArrow(mean, kind).collect()
    model.set_weights(start + np.concatenate([np.frombuffer(row.change) for row in sorted(found)]))


def train(docs: DataFrame, labels: DataFrame, together: int = 6_000) -> tuple[TextConvolution, dict, float]:
    """Fit on the whole texts of all labelled documents outside the held-out quarter.

    Tasks fit copies of the model to about ``together`` documents at a time, and the copies are averaged.
    A fifth of the examples sets the decision thresholds instead: (model, threshold by language, threshold for the
    others).
    """
    model = TextConvolution()
    examples = saved(coded_examples(docs, labels, model.buckets), "toxicity-examples")
    learnt = examples.where("not kept_back")
    counts, totals = count_buckets(learnt, model.buckets)
    if not totals.all():  # nothing to learn from
        model.out[:], model.bias = 0, np.float32(-4)
        return model, {}, 0.5
    model.start_from_counts(counts, totals)
    parts = int(-(-totals.sum() // together))
    for rounds in [12] if parts == 1 else [2, 2]:  # many examples need fewer looks at each
        fit_together(model, learnt.coalesce(parts), rounds, together)

    def rate(batches):
        import pyarrow as pa

        for batch in batches:
            scores = [model.score(word_codes(codes)) for codes in batch["codes"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["toxic"], pa.array(
                np.searchsorted(THRESHOLDS, scores, "right"), pa.int32())], ["lang", "toxic", "reached"])

    rated = examples.where("kept_back").select("lang", "toxic", "codes").mapInArrow(
        rate, "lang string, toxic int, reached int").groupBy("lang", "toxic", "reached").count().toPandas()
    by_lang = {lang: best_threshold(own) for lang, own in rated.groupby("lang")
               if own["count"][own["toxic"] > 0].sum() >= 5}
    return model, by_lang, best_threshold(rated)


THRESHOLDS = np.linspace(0.1, 0.9, 33)


def best_threshold(rated: pd.DataFrame) -> float:
    """The middle of the range of ``THRESHOLDS`` that make the fewest mistakes.

    ``rated`` counts the examples by ``toxic`` and by how many thresholds their scores reached.
    """
    reached = rated["reached"].to_numpy()[:, None] > np.arange(len(THRESHOLDS))
    wrong = ((reached != (rated["toxic"].to_numpy() > 0)[:, None]) * rated["count"].to_numpy()[:, None]).sum(0)
    return float(np.median(THRESHOLDS[wrong == wrong.min()]))


def score_toxicity(docs: DataFrame, labels: DataFrame, **training) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``is_toxic`` to ``docs`` (doc_id, text, lang), learnt from ``labels``.

    A score depends on the text alone; ``is_toxic`` compares it with the threshold of the row's language, or the
    general one where the language is null or had few examples.  Null and empty texts are scored as having no
    words; repeated rows score alike; without labels of both kinds nothing is toxic; an empty table stays empty.
    """
    model, by_lang, general = train(docs, labels, **training)

    def score(batches):
        codes = WordCodes(model.buckets)
        for batch in batches:
            yield pd.Series([model.score(codes(text)) for text in batch])

    threshold = F.lit(general)
    for lang, value in sorted(by_lang.items()):
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    toxicity = F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)(whole_text())
    return docs.withColumn("toxicity", toxicity).withColumn("is_toxic", F.col("toxicity") >= threshold)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents judged toxic."""
    columns = [F.col(name) for name in docs.columns]
    return score_toxicity(docs, labels).where(~F.col("is_toxic")).select(*columns)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, with the fixed threshold 0.3 and the held-out quarter marked."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    return score_toxicity(docs, read_table(spark, base, "labels")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic")
