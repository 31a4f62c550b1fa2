"""Resampling documents so that their words come to resemble a target collection.

Every run of one or two words is a feature, hashed into a fixed number of buckets.  A bucket's
gain is the logarithm of how much commoner it is in the target than in the documents; a
document's weight is the mean gain of its features.  Gumbel noise on the weights turns "take
the highest" into a draw without replacement.

The highest scores are found without a global sort: jobs that count rows on either side of a
threshold halve the range of possible cutoffs, first of the score, then of the ids tied at it.
Only the drawn rows are range-partitioned, to number them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthcast.llm.stored import stored
from monthcast.llm.words import owners, slices, text_bytes, word_spans
from monthcast.session import ship_package

BUCKETS = 10_000
#: Percentage of the long enough documents that is drawn, and the fewest words of such a document.
PERCENT, LEAST_WORDS = 25, 20
SEED = 7
#: Halvings of a threshold's range that one counting job makes.
HALVINGS = 4
#: Drawn rows numbered by one task.
ROWS_A_TASK = 1_000_000
#: Longer words are hashed one by one, the others byte by byte across all words.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
# The step table of CRC-32: one byte's checksum without the inversions around it.
_STEP = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], dtype=np.uint32)


def checksums(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of byte ranges, each continued from the checksum ``before`` it."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    at, state = starts[order], np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    if before is not None:
        state ^= before[order]
    longer = len(lengths) - np.cumsum(np.bincount(np.minimum(lengths, LONG_WORD), minlength=LONG_WORD + 1))
    for i, n in enumerate(longer[:LONG_WORD].tolist()):
        if not n:
            break
        state[:n] = _STEP[(state[:n] ^ joined[at[:n] + i]) & 255] ^ (state[:n] >> np.uint32(8))
    found = np.empty_like(state)
    found[order] = ~state
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        found[i] = zlib.crc32(joined[starts[i] : ends[i]].tobytes(), int(before[i]) if before is not None else 0)
    return found


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every feature: all words, then all pairs of neighbouring words."""
    joined, offsets = text_bytes(texts)
    joined = _LOWER[joined]
    starts, ends, first = word_spans(joined, offsets, _BETWEEN)
    of = owners(first)
    single = checksums(joined, starts, ends)
    second = np.flatnonzero(of[1:] == of[:-1]) + 1
    gap = single[second - 1] ^ np.uint32(0xFFFFFFFF)
    gap = ~(_STEP[(gap ^ np.uint32(32)) & 255] ^ (gap >> np.uint32(8)))
    double = checksums(joined, starts[second], ends[second], gap)
    return np.concatenate([single, double]).astype(np.int64) % buckets, np.concatenate([of, of[second]])


def bucket_totals(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a table's ``text`` fall into each bucket.

    Every task adds up its own texts; one number per bucket reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch):
                totals += np.bincount(feature_buckets(piece.column("text"), buckets)[0], minlength=buckets)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["bucket", "n"])

    ship_package(texts.sparkSession)
    parts = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, add-one smoothed."""
    buckets = len(documents)
    above = (target + 1.0) * (documents.sum() + float(buckets))
    below = (documents + 1.0) * (target.sum() + float(buckets))
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_features, weight): the floored mean gain of each document's features, 0 without any."""
    ids = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found, of = feature_buckets(piece.column("text"), len(gain))
                n = np.bincount(of, minlength=piece.num_rows)
                totals = np.zeros(piece.num_rows, dtype=np.int64)
                np.add.at(totals, of, gain[found])
                columns = [piece.column("doc_id"), pa.array(n, pa.int64()), pa.array(totals // np.maximum(n, 1), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight"])

    ship_package(docs.sparkSession)
    return ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, n_features long, weight long")


def noise(seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that follows from the seed and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def least_reaching(rows: DataFrame, value: str, wanted: int) -> int:
    """The smallest number that ``value`` is at most in ``wanted`` rows or more.

    Each job counts the rows up to several thresholds at once, as the next few halvings need them.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        tried = sorted({low + ((high - low) * i >> HALVINGS) for i in range(1 << HALVINGS)})
        counts = rows.agg(*[F.count_if(F.col(value) <= F.lit(t)) for t in tried]).first()
        for threshold, n in zip(tried, counts):
            if n >= wanted:
                high = threshold
                break
            low = threshold + 1
    return low


def _ranked(rows: DataFrame, wanted: int) -> DataFrame:
    """Adds ``rank`` by falling score, then id; rows beyond ``wanted`` (copies of the last one) have none."""
    tasks = -(-wanted // ROWS_A_TASK)
    parts = stored(rows.repartitionByRange(tasks, "fall", "tie").withColumn("part", F.spark_partition_id()), "drawn")
    sizes = dict(tuple(r) for r in parts.groupBy("part").count().collect())
    before = np.cumsum([0, *[sizes.get(part, 0) for part in range(max(sizes))]]).tolist()
    rank = (F.row_number().over(Window.partitionBy("part").orderBy("fall", "tie")) + F.lit(before)[F.col("part")]).cast("long")
    return parts.withColumn("rank", F.when(rank <= wanted, rank)).drop("part")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; those drawn have a rank, from 1.

    Draws ``percent`` of the documents with at least ``least_words`` words, rounded down.  Equal
    scores are drawn by ascending id, null ids last.  Null and empty texts have no features and
    weight 0.  A repeated row is drawn as often as it occurs.  Empty tables, of documents or
    targets, work: without a target all gains are those of the smoothing alone.
    """
    weighed = weigh(docs, gains(bucket_totals(docs, buckets), bucket_totals(target, buckets)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(seed)), "scores")
    # A text of w words has w single features and w - 1 pairs.
    ranked = scored.select("*", (-F.col("score")).alias("fall"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("tie"))
    allowed = F.col("n_features") >= max(2 * least_words - 1, 0)
    able = ranked.where(allowed)
    wanted = able.count() * percent // 100
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(result)
    fall = least_reaching(able, "fall", wanted)
    tied = able.where(F.col("fall") == fall)
    tie = least_reaching(tied, "tie", wanted - able.where(F.col("fall") < fall).count())
    drawn = allowed & ((F.col("fall") < fall) | ((F.col("fall") == fall) & (F.col("tie") <= tie)))
    rest = ranked.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(ranked.where(drawn), wanted).select(result).unionByName(rest.select(result))
