"""Spelling variants against a plain comparison of all words; every word here is made up for the test."""

import random
from collections import Counter

import pytest

from monthcast.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def plainly(words, least_chars, least_count):
    counts = {w: n for w, n in Counter(words).items() if n >= least_count and len(w) >= least_chars}
    letters = set("".join(counts))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def drawn(letters, lengths, n, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.choice(lengths))) for _ in range(n)]
    return [w for w in words for _ in range(draw.choice([1, 2, 3, 5, 12]))]


@pytest.mark.parametrize(
    "words,least_chars,least_count,a_task",
    [
        (drawn("ab", range(1, 9), 700, 1), 5, 3, 20_000),
        (drawn("abé", range(1, 8), 600, 2), 1, 1, 50),
        (drawn("a", range(1, 30), 60, 3) + ["b" * 3000, "b" * 2999, "b" * 3000 + "c"] * 4, 2, 2, 5),
    ],
)
def test_equals_plain_comparison(spark, monkeypatch, words, least_chars, least_count, a_task):
    monkeypatch.setattr(spelling, "WORDS_A_TASK", a_task)
    monkeypatch.setattr(spelling, "PAIRS", 100)
    frame = spark.createDataFrame([(w, 1, "clash") for w in [*words, None, ""]], "word string, n int, form string")
    found = spelling.spelling_variants(frame, least_chars, least_count).collect()
    assert {tuple(r) for r in found} == plainly(words, least_chars, least_count)
    assert len(found) == len({r.word for r in found})


def test_acceptor_is_minimal():
    acceptor = spelling.Acceptor()
    start = acceptor.add(["tap", "taps", "top", "tops"])
    assert acceptor.size[start] == 4 and len(acceptor.size) == 5
    assert acceptor.add(["tap", "taps", "top", "tops"]) == start
    assert sorted(acceptor.near(start)) == [(0, 2), (1, 0), (1, 3), (3, 2)]


def test_words_of_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Été_à×ÿ"), (2, None), (None, "x1y")], "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in spelling.word_runs(docs).collect()]
    assert found == [(1, "don"), (1, "t"), (1, "stop"), (1, "Été"), (1, "à×ÿ"), (None, "x"), (None, "y")]
    assert spelling.spelling_variants(spelling.word_runs(docs.limit(0))).count() == 0
