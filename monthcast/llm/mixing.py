"""Mixing sources to target weights by iterative proportional fitting.

Token totals per (source, language, topic) are raked until their sums meet a target for
every source, language and topic.  The result is one factor per source, per language and
per topic; a document's chance to be sampled is the product of its three, and at most 1.
Classes too small to meet their target are kept whole, and the others share the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.words import slices, word_hashes
from monthcast.session import ship_package

TOPIC_BITS = 3
TEMPER = 0.9
#: Share of all tokens that a sample keeps.
KEEP = 2 / 3
#: Factor of classes that are kept whole, and the least and largest factor of all others.
WHOLE, LEAST, LARGEST = 1e100, 1e-40, 1e40
DIMENSIONS = ("source", "lang", "topic")


def text_traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(words, topic) of each text.

    The topic is a code of TOPIC_BITS signs: each word votes for or against every sign, so
    texts with a like vocabulary tend to share it.  A text without words has topic 0.
    """
    words, first = word_hashes(texts)
    topics = np.zeros(len(first) - 1, dtype=np.int64)
    for bit in range(TOPIC_BITS):
        votes = np.concatenate([[0], np.cumsum((words >> np.uint64(20 + bit) & np.uint64(1)).astype(np.int64) * 2 - 1)])
        topics += (votes[first[1:]] > votes[first[:-1]]) * (1 << bit)
    return np.diff(first), topics


def with_traits(docs: DataFrame) -> DataFrame:
    """(row, source, lang, topic, n_words): each document as a struct beside what it is mixed by.

    Null sources and languages form a class of their own, named by an empty string.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.col("text").cast("string").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                n_words, topics = text_traits(piece.column("text"))
                columns = [piece.column(c) for c in ("row", "source", "lang")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(topics), pa.array(n_words, pa.int64())], names=["row", "source", "lang", "topic", "n_words"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, source string, lang string, topic long, n_words long")


@dataclass(frozen=True)
class Mixture:
    """One factor per class of each dimension; products above 1 count as 1."""

    factors: tuple[dict, dict, dict]

    def chance(self, source: str, lang: str, topic: int) -> float:
        product = 1.0
        for factor, value in zip(self.factors, (source, lang, topic)):
            product *= factor.get(value, 0.0)
        return min(1.0, product)


def tempered(totals: np.ndarray, temper: float = TEMPER) -> np.ndarray:
    """Target shares: present shares to a power, which lifts small classes when it is below 1."""
    powers = np.where(totals > 0, totals, 0.0) ** temper * (totals > 0)
    return powers / max(powers.sum(), 1e-300)


def _filled(goals: np.ndarray, room: np.ndarray, amount: float) -> tuple[np.ndarray, np.ndarray]:
    """``amount`` dealt out by ``goals``, but to no class more than its ``room``; and which classes are full."""
    full = room <= 0
    while True:
        left = amount - room[full].sum()
        parts = np.where(full, room, left * goals / max(goals[~full].sum(), 1e-300))
        more = ~full & (parts >= room * (1 - 1e-12))
        if not more.any():
            return parts, full
        full |= more


def _capped(tokens: np.ndarray, others: np.ndarray, codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The factor of each class with which its cells keep ``wanted`` tokens, when no chance exceeds 1.

    ``others`` is the product of each cell's other factors.  Cells reach 1 in the order of that
    product, so the factor follows from how many of them do.
    """
    order = np.lexsort((-others, codes))
    t, r, c = tokens[order], others[order], codes[order]
    begin = np.searchsorted(c, np.arange(len(wanted) + 1))
    sums, scaled = np.concatenate([[0.0], np.cumsum(t)]), np.concatenate([[0.0], np.cumsum(t * r)])
    kept, below = sums[:-1] - sums[begin[c]], np.maximum(scaled[begin[c + 1]] - scaled[:-1], t * r)
    factor = (wanted[c] - kept) / np.maximum(below, 1e-300)
    fits = np.flatnonzero(factor * r <= 1)
    found, at = np.unique(c[fits], return_index=True)
    factors = np.full(len(wanted), LARGEST)
    factors[found] = factor[fits[at]]
    return np.clip(factors, LEAST, LARGEST)


def _keeping(tokens: np.ndarray, codes: list[np.ndarray], goals: list[np.ndarray], factors: list[np.ndarray], keep: float, rounds: int, within: float) -> list[np.ndarray]:
    """Factors that keep the share ``keep`` of all tokens, or all that have a target if those are fewer.

    Classes with fewer tokens than their target are kept whole.  The others are raked again to
    what is left of theirs; where whole classes fill the target of another one, its remaining
    documents still get half the chance that they would have without them.
    """
    wanted = np.all([g[c] > 0 for g, c in zip(goals, codes)], axis=0) & (tokens > 0)
    amount = min(keep * tokens.sum(), tokens[wanted].sum())
    room = [np.bincount(c[wanted], tokens[wanted], len(g)) for g, c in zip(goals, codes)]
    parts, full = zip(*(_filled(g, r, amount) for g, r in zip(goals, room)))
    whole = np.any([f[c] for f, c in zip(full, codes)], axis=0)
    free = wanted & ~whole
    result = [np.where(g > 0, np.where(f, WHOLE, np.clip(x, LEAST, LARGEST)), 0.0) for g, f, x in zip(goals, full, factors)]
    if not free.any():
        return result
    t, own = tokens[free], [c[free] for c in codes]
    left = []
    for c, part, r in zip(own, parts, room):
        still = np.bincount(c, t, len(r))
        left.append(np.maximum(part - (r - still), part / np.maximum(r, 1e-300) * still / 2))
    for _ in range(rounds):
        worst = 0.0
        for i in range(3):
            others = np.prod([result[j][own[j]] for j in range(3) if j != i], axis=0)
            kept = np.bincount(own[i], t * np.minimum(1.0, others * result[i][own[i]]), len(left[i]))
            present = np.unique(own[i])
            worst = max(worst, float(np.abs(kept - left[i])[present].max()) / amount)
            result[i][present] = _capped(t, others, own[i], left[i])[present]
        if worst < within:
            break
    return result


def rake(
    cells: list[tuple[str, str, int, float]], targets: tuple[Mapping | None, ...] = (None, None, None), rounds: int = 200, within: float = 1e-6, keep: float | None = None
) -> Mixture:
    """Fit factors so that the weighted cells meet the target share of every class.

    ``cells`` are (source, language, topic, tokens).  ``targets`` holds a mapping of class to
    weight for each dimension, or None for ``tempered`` present shares; classes that a mapping
    leaves out get nothing.  Stops when all shares are within ``within`` or after ``rounds``.
    With ``keep``, the chances keep that share of all tokens, and classes too small to meet
    their target are kept whole; without it, all shares are met and the largest chance is 1.
    """
    if not cells:
        return Mixture(({}, {}, {}))
    tokens = np.array([c[3] for c in cells], dtype=float)
    names, codes = zip(*(np.unique(np.array([c[i] for c in cells], dtype=object), return_inverse=True) for i in range(3)))
    goals = []
    for i, target in enumerate(targets):
        if target is None:
            goals.append(tempered(np.bincount(codes[i], tokens, len(names[i]))))
        else:
            wanted = np.array([float(target.get(n, 0.0)) for n in names[i]])
            goals.append(wanted / max(wanted.sum(), 1e-300))
    factors = [np.ones(len(n)) for n in names]
    for _ in range(rounds):
        worst = 0.0
        for i in range(3):
            weights = tokens * factors[0][codes[0]] * factors[1][codes[1]] * factors[2][codes[2]]
            shares = np.bincount(codes[i], weights, len(names[i])) / max(weights.sum(), 1e-300)
            worst = max(worst, float(np.abs(shares - goals[i]).max()))
            factors[i] = factors[i] * np.divide(goals[i], shares, out=np.zeros_like(shares), where=shares > 0)
        if worst < within:
            break
    products = factors[0][codes[0]] * factors[1][codes[1]] * factors[2][codes[2]]
    largest = products[tokens > 0].max(initial=0.0) or 1.0
    factors[0] = factors[0] / largest
    if keep is not None and tokens.any():
        factors = _keeping(tokens, list(codes), goals, factors, keep, rounds, within)
    return Mixture(tuple(dict(zip(n.tolist(), f.tolist())) for n, f in zip(names, factors)))


def fit(traits: DataFrame, targets: tuple[Mapping | None, ...] = (None, None, None), keep: float = KEEP) -> Mixture:
    """Rake the corpus' token totals so that the share ``keep`` of them is sampled.

    Spark sums the tokens; one row per source, language and topic reaches the driver, never
    one per document.
    """
    cells = traits.groupBy(*DIMENSIONS).agg(F.sum("n_words").cast("double").alias("tokens")).collect()
    return rake([(c["source"], c["lang"], c["topic"], c["tokens"]) for c in cells], targets, keep=keep)


def with_chances(traits: DataFrame, mixture: Mixture, seed: int = 7) -> DataFrame:
    """Adds ``probability`` and ``sampled``.

    The draw is a hash of the id and the text's class, so it repeats exactly and copies of a
    row share it.  Texts without words weigh nothing in the mixture and are always kept.
    """
    factors = [F.create_map(*[F.lit(x) for pair in f.items() for x in pair]) if f else None for f in mixture.factors]
    product = F.lit(1.0)
    for factor, name in zip(factors, DIMENSIONS):
        product = product * (F.coalesce(factor[F.col(name)], F.lit(0.0)) if factor is not None else F.lit(0.0))
    chance = F.when(F.col("n_words") == 0, 1.0).otherwise(F.least(product, F.lit(1.0)))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id")), F.lit(1 << 40)) / float(1 << 40)
    return traits.withColumn("probability", chance).withColumn("sampled", draw < F.col("probability"))


def mix(docs: DataFrame, targets: tuple[Mapping | None, ...] = (None, None, None), seed: int = 7) -> DataFrame:
    """The sampled documents with their own columns."""
    traits = with_traits(docs)
    sampled = with_chances(traits, fit(_bare(docs), targets), seed).where("sampled")
    return sampled.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def plan(docs: DataFrame, targets: tuple[Mapping | None, ...] = (None, None, None), seed: int = 7) -> DataFrame:
    """Per document: its classes, words, chance to be sampled and whether it was."""
    traits = _bare(docs)
    chances = with_chances(traits, fit(traits, targets), seed)
    return chances.select(F.col("row.doc_id").alias("doc_id"), *DIMENSIONS, "n_words", "probability", "sampled")


def _bare(docs: DataFrame) -> DataFrame:
    """Traits with only the id carried along, for passes that don't return the documents."""
    traits = with_traits(docs.select("doc_id", "source", "lang", "text"))
    return traits.select(F.struct(F.col("row.doc_id").alias("doc_id")).alias("row"), *DIMENSIONS, "n_words")
