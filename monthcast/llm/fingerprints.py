"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: pairs of neighbouring words, weighted by how often
they occur.  Each of SAMPLES draws picks one term and a level of its weight, using
gamma variates that belong to the term, so that two texts pick the same with a
probability equal to the generalised Jaccard similarity of their terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.words import mix, slices, text_bytes, word_hashes
from monthcast.session import ship_package

SAMPLES = 64
SHORT_WORDS, LONG_WORDS = 32, 128
GRAM_BYTES = 4
GRAM_WEIGHT = 0.25

_U = np.uint64
_TABLE_BITS = 18


def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A fixed table of (rate, log of a second gamma variate, shift) and the log score of a term of weight 1."""
    draw = np.random.Generator(np.random.PCG64(20240229))
    size = 1 << _TABLE_BITS
    rate = draw.gamma(2.0, 1.0, size).astype(np.float32)
    log_c = np.log(draw.gamma(2.0, 1.0, size)).astype(np.float32)
    shift = draw.random(size, dtype=np.float32)
    return rate, log_c, shift, log_c + rate * (shift - 1)


_TABLES: list[np.ndarray] = []


def sample(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES 16-bit values for distinct 64-bit terms with positive weights; zeros for no terms.

    Draw k of a term reads the table at a place that two halves of its hash give, so
    different terms share at most stray draws.
    """
    if not len(terms):
        return np.zeros(SAMPLES, dtype=np.uint16)
    if not _TABLES:
        _TABLES.extend(_variates())
    rate, log_c, shift, unit = _TABLES
    mask = np.uint32((1 << _TABLE_BITS) - 1)
    order = np.argsort(weights != 1, kind="stable")
    terms, weights = terms[order], weights[order]
    first, step = terms.astype(np.uint32), (terms >> _U(32)).astype(np.uint32) | np.uint32(1)
    place = (first[:, None] + step[:, None] * np.arange(SAMPLES, dtype=np.uint32)) & mask
    n_unit = int(np.count_nonzero(weights == 1))
    scores = np.empty(place.shape, dtype=np.float32)
    scores[:n_unit] = unit[place[:n_unit]]
    levels = np.zeros(place.shape, dtype=np.int32) if n_unit < len(terms) else None
    if levels is not None:
        at = place[n_unit:]
        r, b = rate[at], shift[at]
        level = np.floor(np.log(weights[n_unit:]).astype(np.float32)[:, None] / r + b)
        scores[n_unit:] = log_c[at] - r * (level - b + 1)
        levels[n_unit:] = level
    best = scores.argmin(axis=0)
    picked = terms[best] >> _U(7)
    if levels is not None:
        picked = picked + levels[best, np.arange(SAMPLES)].astype(np.int64).view(_U) * _U(0x9E3779B97F4A7C15)
    return (mix(picked) % _U(65535) + _U(1)).astype(np.uint16)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of SAMPLES values per text.

    Short texts also count their runs of four bytes, at a lower weight, because a single
    changed word would otherwise change most of their pairs.  That weight fades out evenly
    from SHORT_WORDS to LONG_WORDS words, so that texts of nearly the same length stay alike.
    """
    words, first = word_hashes(texts)
    joined, offsets = text_bytes(texts)
    before = np.concatenate([np.zeros(1, dtype=_U), words[:-1]]) if len(words) else words
    before = before.copy()
    before[first[:-1][first[:-1] < len(words)]] = 0
    pairs = mix(before * _U(0x9E3779B97F4A7C15) + words)
    rows = np.zeros((len(first) - 1, SAMPLES), dtype=np.uint16)
    for i, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        terms, counts = np.unique(pairs[begin:end], return_counts=True)
        weights = counts.astype(float)
        if 0 < end - begin < LONG_WORDS:
            gram_weight = GRAM_WEIGHT * min(1.0, (LONG_WORDS - (end - begin)) / (LONG_WORDS - SHORT_WORDS))
            own = joined[offsets[i] : offsets[i + 1]].astype(_U)
            grams = sum(own[k : len(own) - GRAM_BYTES + 1 + k] << _U(8 * k) for k in range(GRAM_BYTES)) if len(own) >= GRAM_BYTES else own
            grams, counts = np.unique(mix(grams + _U(1)), return_counts=True)
            terms, weights = np.concatenate([terms, grams]), np.concatenate([weights, gram_weight * counts])
        rows[i] = sample(terms, weights)
    return rows


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal draws, row by row: an estimate of the generalised Jaccard similarity (1 for two empty texts)."""
    return (a == b).mean(axis=1)


def fingerprint(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint): hexadecimal, four digits a draw.  Null reads as an empty text, whose digits are all 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                codes = [row.tobytes().hex() for row in fingerprints(piece.column("text"))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(codes, pa.string())], names=["doc_id", "fingerprint"])

    return _keyed(docs).mapInArrow(run, "doc_id long, fingerprint string")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows dealt out by ranges of doc_id and sorted within them, each range followed by the first row of the next.

    The row that only follows is marked ``guest``; the last range is followed by the very first row.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    cuts = [int(c) for c in cuts]
    bucket = F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    firsts = {r["bucket"]: r["first"] for r in ids.groupBy(bucket.alias("bucket")).agg(F.when(F.count("*") == F.count("doc_id"), F.min("doc_id")).alias("first")).collect()}
    order = sorted(firsts)
    before = {b: order[i - 1] for i, b in enumerate(order)}
    first = F.array(*[F.lit(firsts.get(b)).cast("long") for b in range(len(cuts) + 1)])
    earlier = F.array(*[F.lit(before.get(b)).cast("int") for b in range(len(cuts) + 1)])
    placed = docs.withColumn("bucket", bucket)
    is_first = F.col("doc_id").eqNullSafe(F.element_at(first, F.col("bucket") + 1))
    home = F.struct(F.col("bucket").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(earlier, F.col("bucket") + 1).alias("at"), F.lit(True).alias("guest"))
    dealt = placed.select("doc_id", "text", F.explode(F.when(is_first, F.array(home, guest)).otherwise(F.array(home))).alias("to"))
    dealt = dealt.select("doc_id", "text", F.col("to.at").alias("bucket"), F.col("to.guest").alias("guest"))
    return dealt.repartitionById(len(cuts) + 1, F.col("bucket")).sortWithinPartitions("bucket", "guest", "doc_id", "text")


def _edit(text: str, following: str) -> str:
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How each text's fingerprint compares with that of an edited copy and of the next document.

    The edited copy has its last quarter replaced by the beginning of the next document by
    doc_id (after the last comes the first; rows with the same doc_id follow each other by text).
    Each text is moved once, to the task that holds its range of ids.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for piece in slices(batch):
                ids, texts = piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()
                places, guests = piece.column("bucket").to_pylist(), piece.column("guest").to_pylist()
                prints = fingerprints(piece.column("text"))
                if held:
                    ids, texts, places, guests = [held[0], *ids], [held[1], *texts], [held[2], *places], [held[3], *guests]
                    prints = np.vstack([held[4], prints])
                held = (ids[-1], texts[-1], places[-1], guests[-1], prints[-1])
                pairs = [i for i in range(len(ids) - 1) if places[i] == places[i + 1] and not guests[i]]
                if not pairs:
                    continue
                edited = [_edit(texts[i], texts[i + 1]) for i in pairs]
                changed = fingerprints(pa.array(edited, pa.string()))
                at = np.array(pairs)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[i] for i in pairs], pa.int64()),
                        pa.array([len(texts[i]) for i in pairs], pa.int64()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                        pa.array([prints[i].tobytes().hex() for i in pairs], pa.string()),
                        pa.array([row.tobytes().hex() for row in changed], pa.string()),
                        pa.array(likeness(prints[at], changed)),
                        pa.array(likeness(prints[at], prints[at + 1])),
                    ],
                    names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return _in_order(_keyed(docs)).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
