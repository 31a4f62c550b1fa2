"""Byte-pair encoding and decoding with a given vocabulary file.

Each word holds its parts and the ranks of adjacent pairs in two short arrays; the
lowest rank is merged until none is left.  Long runs of letters keep their pairs in a
heap instead, so that time doesn't grow with the square of their length.  Words repeat,
so a worker keeps those it has encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.words import slices
from monthcast.session import ship_package

KEPT_WORDS = 500_000
NO_RANK = 1 << 60
LONG_WORD = 256


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    others = (b for b in range(256) if b not in letters)
    letters |= {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class WordBpe(dict):
    """An encoder for vocabularies of words with an end mark; as a dict it maps seen words to their ids' bytes."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the content of a tokenizer's JSON file."""
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(map(tuple, model["merges"]))}
        letters = _byte_letters()
        self.inner = [ids[x] for x in letters]
        self.final = [ids[x + self.end] for x in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(*ids.values(), *self.special.values()) + 1
        self.tokens = [""] * size
        for token, i in (*ids.items(), *self.special.items()):
            self.tokens[i] = token
        self.cut = regex.compile("|".join(map(regex.escape, self.special)))
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.inner[b] for b in word]
        parts[-1] = self.final[word[-1]]
        return self._merge_long(parts) if len(parts) > LONG_WORD else self._merge_short(parts)

    def _merge_short(self, parts: list[int]) -> list[int]:
        find, none = self.ranks.get, (NO_RANK, 0)
        pairs = [find(p, none) for p in zip(parts, parts[1:])]
        while pairs:
            best = min(pairs)
            if best is none:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [best[1]]
            del pairs[at]
            if at:
                pairs[at - 1] = find((parts[at - 1], parts[at]), none)
            if at < len(pairs):
                pairs[at] = find((parts[at], parts[at + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges, from a heap of ranked pairs; each part knows its neighbours, and a merged one holds -1."""
        n, find = len(parts), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(found[0], i) for i, pair in enumerate(zip(parts, parts[1:])) if (found := find(pair))]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            found = find((parts[i], parts[j])) if j < n else None
            if not found or found[0] != rank:
                continue  # one of the two has been merged since
            parts[i], parts[j] = found[1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (found := find((parts[left], parts[right]))):
                    heappush(heap, (found[0], left))
        return [p for p in parts if p >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = array("I")
        for word in self.words.findall(piece):
            ids.extend(self.merge(word.encode()))
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids.tobytes()
        return ids.tobytes()

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Letters are lowered one by one, so a capital sigma is never read as a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self[text]
        return b"".join(map(self.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if "<" not in text:
            return self._plain(text)
        parts, at = [], 0
        for mark in self.cut.finditer(text):
            parts += [self._plain(text[at : mark.start()]), self.special[mark[0]].to_bytes(4, "little")]
            at = mark.end()
        return b"".join([*parts, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by blanks, as the vocabulary file defines no other way of joining."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def vocabulary_text(path: str | None = None) -> str:
    """Content of a vocabulary file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


_LOADED: dict[int, WordBpe] = {}


def _loaded(vocabulary) -> WordBpe:
    """The encoder of a broadcast vocabulary, built once per worker."""
    key = vocabulary.id if hasattr(vocabulary, "id") else hash(vocabulary.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(vocabulary.value)
    return _LOADED[key]


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text as little-endian unsigned 32-bit integers.

    The vocabulary file has a fixed size and is sent to every worker.  Null reads as an
    empty text, which has no ids; repeated rows are each encoded.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(vocabulary_text(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary)
        for batch in batches:
            for piece in slices(batch):
                ids = [bpe.encode(t or "") for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return _keyed(docs).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, ids)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary)
        for batch in batches:
            texts = [bpe.decode(x or b"") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of ids, and checksums of the ids and of the text decoded from them."""
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(vocabulary_text(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary)
        for batch in batches:
            for piece in slices(batch):
                sizes, ids_sums, text_sums = [], [], []
                for text in piece.column("text").to_pylist():
                    ids = bpe.encode(text or "")
                    sizes.append(len(ids) // 4)
                    ids_sums.append(hashlib.sha256(ids).hexdigest())
                    text_sums.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return _keyed(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
