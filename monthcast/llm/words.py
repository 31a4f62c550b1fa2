"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a maximal run of bytes other than the six ASCII white-space characters,
with A-Z lower-cased.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_POWERS: list[np.ndarray] = [np.ones(1, dtype=_U), np.ones(1, dtype=_U)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, at least n of each."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and the offsets where each text begins and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32, count=len(texts) + 1, offset=4 * texts.offset).astype(np.int64)
    data = texts.buffers()[2]
    joined = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, dtype=np.uint8)
    return joined, offsets - offsets[0]


def word_spans(joined: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words begin and end, and for each text the index of its first word (one more at the end).

    ``between`` says of each of the 256 bytes whether it parts words.
    """
    inside = ~between[joined]
    first, last = inside.copy(), inside.copy()
    if len(joined):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[edges] = inside[edges]
        last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, A-Z read as a-z."""
    powers, inverse = _powers(len(joined) + 1)
    sums = np.zeros(len(joined) + 1, dtype=_U)
    np.cumsum(_CODES[joined] * powers[: len(joined)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the index of each text's first word (one more at the end)."""
    joined, offsets = text_bytes(texts)
    starts, ends, first = word_spans(joined, offsets)
    return span_hashes(joined, starts, ends), first


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece hold about ``most`` bytes (a longer text is a piece of its own)."""
    sizes = batch.column(column)
    ends = np.cumsum(np.fromiter((0 if n is None else n for n in pc.binary_length(sizes).to_pylist()), dtype=np.int64, count=len(sizes)))
    begin = 0
    while begin < len(sizes):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def owners(first: np.ndarray) -> np.ndarray:
    """For each word the index of its text, from the indices of the texts' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text, ascending, and each text's first position (one more at the end).

    A text with fewer than n words has its whole word sequence as its one shingle; one without words has none.
    """
    counts = np.diff(first)
    total = len(words)
    if not total:
        return np.zeros(0, dtype=_U), np.zeros(len(counts) + 1, dtype=np.int64)
    padded = np.concatenate([words, np.zeros(n - 1, dtype=_U)])
    whole = owners(first)
    left = np.repeat(first[1:], counts) - np.arange(total)
    codes = np.zeros(total, dtype=_U)
    for i in range(n):
        codes = codes * _U(_BASE) + np.where(left > i, padded[i : i + total], _U(0)) if i else codes + padded[:total]
    codes = mix(codes)
    keep = (left >= n) | ((np.repeat(counts, counts) < n) & (left == np.repeat(counts, counts)))
    codes, whole = codes[keep], whole[keep]
    bounds = np.searchsorted(whole, np.arange(len(counts) + 1))
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        codes[begin:end].sort()
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (whole[1:] != whole[:-1])
    codes, whole = codes[new], whole[new]
    return codes, np.searchsorted(whole, np.arange(len(counts) + 1))
