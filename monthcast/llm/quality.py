"""Document quality by a regularised quadratic discriminant.

A text is described by a few transformed statistics (lengths, shares of letter
cases, marks, repeats).  Each class gets a mean and a covariance that is shrunk
towards the pooled one; the score compares the two Gaussian log densities, which
are evaluated through Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.stored import stored
from monthcast.llm.words import slices, span_hashes, text_bytes, word_spans
from monthcast.session import ship_package

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "marks",
    "rare_marks",
    "lone_marks",
    "repeated_next",
    "distinct_words",
    "marked_words",
    "line_length",
    "sentence_ends",
)

_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[ord(c) for c in ".,;:'()-?"]] = 3
_CLASS[[ord(c) for c in "!\"#$%&*+/<=>@[\\]^_`{|}~"]] = 4
_CLASS[10] = 5


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; shares are on a log scale so that small ones stay apart.

    Null and empty texts, and texts of white space only, get the row of a text without words.
    """
    joined, offsets = text_bytes(texts)
    starts, ends, first = word_spans(joined, offsets)
    hashes = span_hashes(joined, starts, ends)
    n, n_words = len(offsets) - 1, np.diff(first)
    kinds = _CLASS[joined]

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(float)

    size = np.diff(offsets).astype(float)
    owner = np.repeat(np.arange(n), n_words)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    ordered = hashes.copy()
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        ordered[begin:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    closing = kinds[ends - 1] if len(ends) else np.zeros(0, dtype=np.uint8)
    lone = (ends - starts == 1) & (closing >= 3)
    stop = joined[ends - 1] == ord(".") if len(ends) else np.zeros(0, dtype=bool)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.2) / (whole + 20.0))

    distinct = per_text(new, first)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((size + 5.0) / (n_words + 1.0)),
            share(per_text(kinds == 1, offsets), size),
            share(per_text(kinds == 2, offsets), size),
            share(per_text(kinds == 3, offsets), size),
            share(per_text(kinds == 4, offsets), size),
            share(per_text(lone, first), n_words),
            share(per_text(again, first), n_words),
            np.log((distinct + 1.0) / (n_words + 1.0) ** 0.8),
            share(per_text(closing == 4, first), n_words),
            share(per_text(kinds == 5, offsets), n_words),
            share(per_text(stop, first), n_words),
        ]
    )


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            rows = text_statistics(piece.column("text"))
            flat = pa.array(rows.ravel())
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)), flat)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), column], names=["doc_id", "statistics"])


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document; only ``doc_id`` and ``text`` are read."""
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(_statistics_batches, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor, and log determinant with the prior."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    temperature: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            distance = ((rows - mean) @ factor.T) ** 2
            logs.append(offset - 0.5 * distance.sum(axis=1))
        gap = np.clip((logs[1] - logs[0]) / self.temperature, -50, 50)
        return 1.0 / (1.0 + np.exp(-gap))


def fit(samples: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-3, temperature: float = 4.0) -> Discriminant:
    """Fit on (statistics, label) rows with label 0 or 1.

    Spark sums counts, first and second moments per class, so that only these few numbers
    reach the driver whatever the number of rows.  ``shrinkage`` is the weight of the
    pooled covariance in each class; ``temperature`` flattens the scores, because the
    statistics depend on each other more than a Gaussian allows.  A class without rows
    takes the pooled figures; without any labelled rows every text scores 0.5.  Null labels and
    labels other than 0 and 1 are left out.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = F.col("statistics")
    sums = samples.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"),
        *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs],
    )
    counts, firsts, seconds = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums.collect():
        c = row["label"]
        counts[c] = row["n"]
        firsts[c] = [row[f"s{i}"] for i in range(d)]
        for i, j in pairs:
            seconds[c, i, j] = seconds[c, j, i] = row[f"p{i}_{j}"]
    total = max(counts.sum(), 1)
    overall = firsts.sum(axis=0) / total
    means = np.where(counts[:, None] > 0, firsts / np.maximum(counts, 1)[:, None], overall)
    scatter = np.array([seconds[c] - counts[c] * np.outer(means[c], means[c]) for c in (0, 1)])
    pooled = scatter.sum(axis=0) / total + ridge * np.eye(d)
    factors, offsets = np.zeros((2, d, d)), np.zeros(2)
    for c in (0, 1):
        own = scatter[c] / max(counts[c], 1)
        weight = shrinkage + (1 - shrinkage) * d / (d + counts[c])
        lower = np.linalg.cholesky((1 - weight) * own + weight * pooled)
        factors[c] = np.linalg.inv(lower)
        offsets[c] = np.log((counts[c] + 1) / (total + 2)) - np.log(np.diag(lower)).sum()
    return Discriminant(means, factors, offsets, temperature)


def score(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) of every row of ``with_statistics``; the model is a few hundred numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(rows))], names=["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    Learns from the labelled documents that are not held out.  Texts are read once: the
    statistics are stored, then joined with the labels for training and scored.  Repeated
    rows are each returned; a document with several labels counts once for each.
    """
    statistics = stored(with_statistics(docs), "statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    samples = statistics.where(~held_out()).join(known, "doc_id")
    scored = score(statistics, fit(samples))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns.

    The model is fitted as in ``classify``; the documents are then read once more and scored
    where they are, so no text is shuffled.
    """
    statistics = stored(with_statistics(docs), "statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    model = fit(statistics.where(~held_out()).join(known, "doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                good = pa.array(model.scores(text_statistics(piece.column("text"))) >= threshold)
                yield pa.RecordBatch.from_arrays([piece.column("row").filter(good)], names=["row"])

    return rows.mapInArrow(run, f"row {kind}").select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
