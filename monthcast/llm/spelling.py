"""Grouping the spelling variants of a corpus' words by finite-state composition.

Two words are near if one code point inserted, deleted or replaced turns one into the other.
Near pairs are the accepting paths of vocabulary acceptor, one-edit transducer and vocabulary
acceptor again, composed; no word is compared with another.

The composition is dealt out by its initial states.  An edit leaves at least half of a word
untouched, at its beginning or its end.  So words are read in both directions, and those that
share their first half in that direction form one initial state, behind which all their edits
lie.  Many initial states make up a task, which minimises them into one acceptor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.stored import stored
from monthcast.session import ship_package

LEAST_CHARS, LEAST_COUNT = 5, 3
#: How many times commoner than a word its form is at least.
RATIO = 2
#: Words that one task composes, and pairs that it holds at once.
WORDS_A_TASK, PAIRS = 20_000, 1_000_000

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Acceptor:
    """A minimal acyclic automaton over several word lists, one initial state for each.

    A state's words are numbered in order; ``moves`` maps a letter to the next state and the
    number of words that come before its own.
    """

    def __init__(self):
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        self._known: dict = {}
        self._edits: dict[int, list[tuple[int, int]]] = {}

    def _state(self, final: bool, moves: dict[str, int]) -> int:
        """The state with this right language, made if there is none."""
        signature = (final, tuple(moves.items()))
        if signature not in self._known:
            self._known[signature] = len(self.size)
            size, numbered = int(final), {}
            for letter, state in moves.items():
                numbered[letter] = (state, size)
                size += self.size[state]
            self.moves.append(numbered)
            self.final.append(final)
            self.size.append(size)
        return self._known[signature]

    def add(self, words: list[str]) -> int:
        """The initial state that accepts these distinct, sorted words."""
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]

        def close(keep: int, word: str) -> None:
            while len(path) > keep + 1:
                state = self._state(*path.pop())
                path[-1][1][word[len(path) - 1]] = state

        last = ""
        for word in words:
            keep = len(commonprefix([last, word]))
            close(keep, last)
            path.extend((False, {}) for _ in word[keep:])
            path[-1] = (True, path[-1][1])
            last = word
        close(0, last)
        return self._state(*path[0])

    def _both(self, p: int, q: int, a: int, b: int) -> Iterator[tuple[int, int]]:
        """Numbers of the words that both states accept, counted from ``a`` and ``b``."""
        stack = [(p, q, a, b)]
        while stack:
            p, q, a, b = stack.pop()
            if p == q:
                yield from ((a + i, b + i) for i in range(self.size[p]))
                continue
            if self.final[p] and self.final[q]:
                yield a, b
            mine, other = self.moves[p], self.moves[q]
            for letter in mine.keys() & other.keys():
                (p_next, p_before), (q_next, q_before) = mine[letter], other[letter]
                stack.append((p_next, q_next, a + p_before, b + q_before))

    def _edited_here(self, state: int) -> list[tuple[int, int]]:
        """Pairs of the state's words that an edit of their first letter makes equal.

        A deleted letter must differ from the one that the shorter word goes on with; that
        leaves one accepting path for every pair.
        """
        if state not in self._edits:
            found, moves = [], self.moves[state]
            for (p, a), (q, b) in combinations(moves.values(), 2):
                found.extend(self._both(p, q, a, b))
            for letter, (p, a) in moves.items():
                if self.final[p] and self.final[state]:
                    found.append((a, 0))
                for after in self.moves[p].keys() & moves.keys():
                    if after != letter:
                        (p_next, p_before), (q_next, q_before) = self.moves[p][after], moves[after]
                        found.extend(self._both(p_next, q_next, a + p_before, q_before))
            self._edits[state] = found
        return self._edits[state]

    def near(self, start: int) -> Iterator[tuple[int, int]]:
        """Numbers of every two words of an initial state that are one edit apart."""
        stack = [(start, 0)]
        while stack:
            state, before = stack.pop()
            yield from ((before + a, before + b) for a, b in self._edited_here(state))
            stack.extend((after, before + more) for after, more in self.moves[state].values() if self.size[after] > 1)


def compose(words: pa.Table) -> pa.Table:
    """(word, n_near, fall, form) within the initial states of one task.

    ``words`` has word, n, backward and half, the number of letters that a word shares with
    those of its initial state.  Pairs are left to the forward direction where it finds them
    too, and pairs of two words longer than twice their half and one to the next half.
    """
    columns = (words.column(c).to_pylist() for c in ("word", "n", "backward", "half"))
    rows = [(b, h, w[::-1] if b else w, w, n) for w, n, b, h in zip(*columns)]
    rows.sort(key=lambda r: r[:3])
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][4], rows[i][3]))
    rank = np.empty(len(rows), dtype=np.int64)
    rank[order] = np.arange(len(rows))
    n_near, best = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), len(rows))
    lengths = np.fromiter((len(r[3]) for r in rows), dtype=np.int64, count=len(rows))
    acceptor, begin = Acceptor(), 0
    for (backward, half, _), group in groupby(rows, key=lambda r: (r[0], r[1], r[2][: r[1]])):
        texts = [r[2] for r in group]
        first, begin = begin, begin + len(texts)
        if len(texts) == 1:
            continue
        pairs = acceptor.near(acceptor.add([t[half:] for t in texts]))
        while len(found := np.array(list(islice(pairs, PAIRS)), dtype=np.int64).reshape(-1, 2)):
            a, b = found.T + first
            keep = np.minimum(lengths[a], lengths[b]) < 2 * half + 2
            if backward:
                keep &= np.fromiter((rows[i][3][:half] != rows[j][3][:half] for i, j in zip(a.tolist(), b.tolist())), dtype=bool, count=len(a))
            for one, other in ((a[keep], b[keep]), (b[keep], a[keep])):
                np.add.at(n_near, one, 1)
                np.minimum.at(best, one, rank[other])
    seen = np.flatnonzero(n_near).tolist()
    chosen = [rows[order[best[i]]] for i in seen]
    return pa.table(
        {
            "word": pa.array([rows[i][3] for i in seen], pa.string()),
            "n_near": pa.array(n_near[seen], pa.int64()),
            "fall": pa.array([-r[4] for r in chosen], pa.int64()),
            "form": pa.array([r[3] for r in chosen], pa.string()),
        }
    )


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters of the whole texts, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.translate(F.col("text").cast("string"), UPPER, LOWER), F.lit(RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _halves(length: str):
    """The halves by which a word of this length meets those that are at most a letter longer or shorter."""
    whole = F.expr(f"{length} div 2").cast("int")
    return F.when(F.col(length) % 2 == 0, F.array(whole, whole - 1)).otherwise(F.array(whole))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, fall, form) parts: near words found together, and the best of them as (-n, word)."""
    length = vocabulary.select("word", "n", F.char_length("word").alias("length"), F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    keyed = length.select("word", "n", "backward", F.explode(_halves("length")).alias("half"))
    text = F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word"))
    tasks = 3 * vocabulary.count() // WORDS_A_TASK + 1
    part = F.pmod(F.xxhash64("backward", "half", F.substr(text, F.lit(1), F.col("half"))), F.lit(tasks))
    ship_package(vocabulary.sparkSession)
    return keyed.withColumn("part", part).groupBy("part").applyInArrow(compose, "word string, n_near long, fall long, form string")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): each form followed to the last one.

    A form is commoner than its word, so there are no circles; the distance covered doubles
    with every round.
    """
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word long and common enough.

    ``words`` has one row per occurrence in ``word``; null and empty ones are left out.  A
    word's form is the commonest of its near words, the first in code-point order among
    equals, if it occurs at least ``ratio`` times as often; ``root`` is the last form that
    following the forms leads to, or the word itself.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common as its word")
    counted = words.where(F.char_length("word") >= max(least_chars, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    none = F.lit(None)
    parts = near_words(vocabulary).select("word", none.cast("long").alias("n"), "n_near", F.struct("fall", "form").alias("best"))
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.cast("struct<fall:bigint,form:string>").alias("best"))
    joined = parts.unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    enough = -F.col("best.fall") >= ratio * F.col("n")
    forms = stored(
        joined.select("word", F.when(enough, F.col("best.form")).alias("form"), "n", "n_near", F.when(enough, -F.col("best.fall")).alias("form_n")), "forms"
    )
    return forms.join(_last_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
