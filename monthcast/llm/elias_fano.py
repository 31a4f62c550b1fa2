"""Elias-Fano coding of ascending numbers, and a two-level trie of word pairs built on it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64


@dataclass(frozen=True)
class EliasFano:
    """n ascending numbers in flat buffers: low bits packed, high bits as gaps in a bit vector."""

    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, int(values[-1] // _U(n)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits, dtype=_U) & _U(1)).astype(np.uint8) if low_bits else np.zeros((n, 0), np.uint8)
        places = (values >> _U(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
        high[places] = 1
        return cls(n, low_bits, np.packbits(bits.ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def values(self) -> np.ndarray:
        """The numbers, read in one sweep."""
        if not self.n:
            return np.zeros(0, dtype=_U)
        high = (np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)).astype(_U)
        if not self.low_bits:
            return high
        # Eight bytes from any offset hold up to 57 bits of a number that begins in the first.
        padded = np.concatenate([self.low, np.zeros(16, np.uint8)])
        windows = np.ndarray((len(padded) - 8,), dtype="<u8", buffer=padded, strides=(1,))
        begin = np.arange(self.n, dtype=np.int64) * self.low_bits
        low = windows[begin >> 3] >> (begin & 7).astype(_U)
        if self.low_bits > 57:
            low |= windows[(begin >> 3) + 7] << (_U(56) - (begin & 7).astype(_U))
        return high << _U(self.low_bits) | low & _U((1 << self.low_bits) - 1)

    @property
    def nbytes(self) -> int:
        return self.low.nbytes + self.high.nbytes


LEAST_LOG = -12.0


def quantise(logs: np.ndarray) -> np.ndarray:
    """log10 probabilities as one byte each, in even steps from LEAST_LOG to 0."""
    return np.clip(np.rint((logs / LEAST_LOG) * 255), 0, 255).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    return codes * (LEAST_LOG / 255)


class PairTrie:
    """First words, pointers to their followers, followers, and the followers' probabilities.

    Followers are stored as distances from the last one of the word before, so that the whole
    level ascends.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, logs: np.ndarray):
        """``first`` and ``second`` are 32-bit codes of distinct pairs in ascending order."""
        words, begin, counts = np.unique(first, return_index=True, return_counts=True)
        ends = begin + counts
        last = second[ends - 1].astype(_U) + _U(1) if len(words) else np.zeros(0, _U)
        base = np.cumsum(last) - last
        self.words = EliasFano.of(words.astype(_U))
        self.pointers = EliasFano.of(np.append(begin, len(first)).astype(_U))
        self.followers = EliasFano.of(np.repeat(base, counts) + second.astype(_U))
        self.codes = quantise(logs)

    @property
    def nbytes(self) -> int:
        return self.words.nbytes + self.pointers.nbytes + self.followers.nbytes + self.codes.nbytes

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """log10 probabilities of pairs; minus infinity for those the trie doesn't hold."""
        found = np.full(len(first), -np.inf)
        words, pointers, followers = self.words.values(), self.pointers.values().astype(np.int64), self.followers.values()
        if not len(words):
            return found
        at = np.minimum(np.searchsorted(words, first.astype(_U)), len(words) - 1)
        begin, end = pointers[at], pointers[at + 1]
        # The last follower before a word's own ends where its distances begin.
        base = np.where(begin > 0, followers[begin - 1] + _U(1), _U(0))
        place = np.searchsorted(followers, base + second.astype(_U))
        hit = (words[at] == first) & (place < end)
        hit[hit] = followers[place[hit]] == (base + second.astype(_U))[hit]
        found[hit] = restore(self.codes[place[hit]])
        return found
