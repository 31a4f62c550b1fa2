"""Importance resampling against a plain Python version; every text here is made up for the test."""

import hashlib
import re
import zlib
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from monthcast.llm import importance

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, score string, rank int"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plainly(docs, targets, percent, least_words, buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [text for _, text in docs]), (t, targets)):
        for text in texts:
            for feature in features(text):
                counts[bucket(feature)] += 1
    gain = [floor(1000 * log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if (r[1] + 1) // 2 >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


TEXTS = ["The cat, the CAT and Ünï-cödé words", None, "", "...", "one", "long " + "x" * 5000 + " tail", "a b " * 2000, "x\x00y 漢字 z9"]


@pytest.mark.parametrize("percent,least_words,buckets", [(25, 3, 50), (100, 1, 7), (60, 0, 10_000), (1, 20, 10)])
def test_equals_plain_python(spark, percent, least_words, buckets):
    texts = [f"{TEXTS[i % len(TEXTS)] or ''} w{i % 13} w{i % 7} again w{i % 5}" if i % 4 else TEXTS[i // 4 % len(TEXTS)] for i in range(150)]
    docs, targets = list(enumerate(texts)), ["the cat w3 again", None, "w2 w4 w1"]
    frame = spark.createDataFrame([(i, t, "clash", 5) for i, t in docs], SCHEMA).repartition(5)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = importance.resample(frame, target, percent, least_words, buckets=buckets).collect()
    assert {tuple(r) for r in found} == plainly(docs, targets, percent, least_words, buckets)
    assert len(found) == len(docs)


def test_checksums_equal_zlib():
    spans = [b"a", b"", b"word", b"y" * 64, b"z" * 65, b"q" * 900]
    ends = np.cumsum([len(s) for s in spans])
    joined = np.frombuffer(b"".join(spans), dtype=np.uint8)
    starts = ends - [len(s) for s in spans]
    before = np.array([zlib.crc32(bytes([i])) for i in range(len(spans))], dtype=np.uint32)
    assert importance.checksums(joined, starts, ends).tolist() == [zlib.crc32(s) for s in spans]
    assert importance.checksums(joined, starts, ends, before).tolist() == [zlib.crc32(s, int(b)) for s, b in zip(spans, before)]
    assert len(importance.feature_buckets(pa.array([], pa.string()))[0]) == 0


def test_repeated_rows_null_ids_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    copies = spark.createDataFrame([(4, "same text here", "", 0)] * 6 + [(None, "no id", "", 0)] * 2, SCHEMA)
    rows = importance.resample(copies, target, 50, 1).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]
    assert importance.resample(copies.limit(0), target).count() == 0


def test_cutoff_is_the_smallest_that_reaches(spark):
    values = [5, -3, 5, 9, 100, 5, -3]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [importance.least_reaching(rows, "v", n) for n in range(1, 8)] == sorted(values)
