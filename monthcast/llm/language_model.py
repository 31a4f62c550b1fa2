"""Scoring texts by a language model of word pairs, learned from the corpus itself.

A word's probability is what is left of its count after the word before it, less a discount,
plus the discounts' share of how common the word is at all.  The more different words follow a
word, the more weight the second part has; after a word that is always followed by the same
one it all but vanishes.

The pair counts grow with the corpus, so they are never brought together.  Tokens are dealt out
by the word before them, and each share builds a compact trie of its pairs and scores its own
tokens with it.  Every task knows the most frequent words' counts; tokens of all other words
first go to the share of their own word, which counts it exactly and sends them on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.elias_fano import PairTrie
from monthcast.llm.stored import stored
from monthcast.llm.words import mix, slices, span_hashes, text_bytes, word_spans
from monthcast.session import ship_package

#: Most words whose counts every task holds.  The others' counts are as exact, but cost a shuffle.
HELD_WORDS = 262_144
MERGE_WORDS = 1_000_000
#: What each pair's count gives up to words that didn't follow its first word in training.
DISCOUNT = 0.9
#: Tokens of one share, and the part of it that a single word may fill before its pairs are dealt out apart.
SHARE_TOKENS, HOT_PART = 8_000_000, 4
#: Tokens that a task scores at once.
BLOCK_TOKENS = 200_000
#: Set in the codes of words that tasks don't hold.
OTHER = np.uint32(1 << 31)

# A token behind its predecessor; the owner is twice the text's place in its piece, plus one if the model learns from it.
TOKEN = np.dtype([("before", "<u4"), ("word", "<u4"), ("owner", "<u4")])
# The same on its way to its own word's share, and from there on to its predecessor's.
ASKING = np.dtype([("share", "<i4"), ("before", "<u4"), ("owner", "<u4"), ("word", "<u8")])
COUNTED = np.dtype([("piece", "<i8"), ("count", "<i8"), ("n", "<u4"), *TOKEN.descr])
# Known tokens and log10(count + 1) summed over a text's words.
BASE = np.dtype([("text", "<u4"), ("known", "<u4"), ("counts", "<f8")])
HOT_PAIR = np.dtype([("pair", "<u8"), ("before", "<i4")])
TOKENS, ASKED, FORWARDED, SUMS, ABOUT, SCORES = range(6)
ROW = "share int, piece long, n int, kind int, data binary"

_U = np.uint64
END = int(mix(np.array([0x656E64], dtype=_U))[0])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(inverse, np.concatenate(counts), len(every)).astype(np.int64)


def _counted(docs: DataFrame, shares: int) -> DataFrame:
    """Training words with their counts, by hash share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = [np.zeros(0, _U)], [np.zeros(0, np.int64)]

        def packed() -> pa.RecordBatch:
            every, total = _summed(words, counts)
            share = (every >> _U(40)) % _U(shares)
            order = np.argsort(share, kind="stable")
            bounds = np.searchsorted(share[order], np.arange(shares + 1))
            rows = [(s, every[order[a:b]].tobytes(), total[order[a:b]].tobytes()) for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["share", "words", "counts"])

        for batch in batches:
            for piece in slices(batch):
                joined, offsets = text_bytes(piece.column("text"))
                starts, ends, first = word_spans(joined, offsets)
                learn = ~piece.column("held_out").to_numpy(zero_copy_only=False)
                mine = np.repeat(learn, np.diff(first))
                every, total = np.unique(span_hashes(joined, starts[mine], ends[mine]), return_counts=True)
                words += [every, np.array([END], _U)]
                counts += [total, np.array([learn.sum()])]
                if sum(map(len, words)) > MERGE_WORDS:
                    every, total = _summed(words, counts)
                    words, counts = [every], [total]
                    if len(every) > MERGE_WORDS // 2:
                        yield packed()
                        words, counts = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        yield packed()

    return docs.mapInArrow(run, "share int, words binary, counts binary")


def _levels(table: pa.Table) -> pa.Table:
    """One share's words by level of frequency, eight levels to a doubling; level 0 holds the words seen once.

    The words themselves are listed as long as they could belong to those that tasks hold.
    """
    words, counts = _summed(*([np.frombuffer(b, dtype=t) for b in table.column(c).to_pylist()] for c, t in (("words", _U), ("counts", np.int64))))
    words, counts = words[counts > 0], counts[counts > 0]
    order = np.argsort(-counts, kind="stable")
    words, counts = words[order], counts[order]
    levels, begin, different = np.unique(-np.floor(8 * np.log2(counts)).astype(np.int32), return_index=True, return_counts=True)
    ends = begin + different
    listed = [(b, e) if level and e <= HELD_WORDS else (0, 0) for level, b, e in zip(levels.tolist(), begin, ends)]
    columns = (
        pa.array(-levels, pa.int32()),
        pa.array([int(counts[b:e].sum()) for b, e in zip(begin, ends)], pa.int64()),
        pa.array(different, pa.int64()),
        *(pa.array([x[b:e].tobytes() for b, e in listed], pa.binary()) for x in (words, counts)),
    )
    return pa.table(columns, names=["level", "tokens", "different", "words", "counts"])


class WordTable:
    """What every task knows: the totals, the most frequent words' counts, and how many words follow the hot ones.

    A word's own probability is (count + 1) / (tokens + different + 1).
    """

    def __init__(self, tokens: int, different: int, words: np.ndarray, counts: np.ndarray, shares: int):
        order = np.argsort(words)
        self.tokens, self.different = tokens, different
        self.words, self.counts = words[order], counts[order]
        self.shares = max(shares, tokens // SHARE_TOKENS)
        self.hot = self.counts > tokens // (HOT_PART * self.shares)
        self.followers = np.zeros(len(words), dtype=np.int64)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word among the held ones, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def codes(self, hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """32-bit codes: a held word's rank, or the others' hashes above them."""
        return np.where(ranks >= 0, ranks.astype(np.uint32), hashes.astype(np.uint32) | OTHER)

    def is_hot(self, ranks: np.ndarray) -> np.ndarray:
        return self.hot[ranks] & (ranks >= 0) if len(self.hot) else np.zeros(len(ranks), dtype=bool)


def _chains(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """(tokens, tokens before them, texts, whether each text is learned from, words before each text's first).

    Each text is its words between two end tokens, the first of which only stands before others.
    """
    joined, offsets = text_bytes(piece.column("text"))
    starts, ends, first = word_spans(joined, offsets)
    n = len(first) - 1
    tokens = np.insert(span_hashes(joined, starts, ends), first[1:], _U(END))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1] + np.arange(n)] = _U(END)
    return tokens, before, np.repeat(np.arange(n), np.diff(first) + 1), ~piece.column("held_out").to_numpy(zero_copy_only=False), first


def learn(docs: DataFrame, shares: int) -> WordTable:
    """Count the words of all training documents.

    Held words are those of the highest levels of frequency that have at most HELD_WORDS words
    together; no others are brought to the driver.
    """
    known = stored(_counted(docs, shares).groupBy("share").applyInArrow(_levels, "level int, tokens long, different long, words binary, counts binary"), "word-counts")
    levels = known.groupBy("level").agg(F.sum("tokens").alias("tokens"), F.sum("different").alias("different")).orderBy(F.desc("level")).collect()
    reached = np.cumsum([r["different"] for r in levels])
    held = [r["level"] for r, n in zip(levels, reached) if r["level"] > 0 and n <= HELD_WORDS]
    rows = known.where(F.col("level") >= held[-1]).select("words", "counts").collect() if held else []
    words, counts = (np.frombuffer(b"".join(r[c] for r in rows), dtype=t) for c, t in (("words", _U), ("counts", np.int64)))
    table = WordTable(sum(r["tokens"] for r in levels), sum(r["different"] for r in levels), words, counts, shares)
    if table.hot.any():
        for row in _hot_pairs(docs, table).groupBy("before").agg(F.sum("n").alias("n")).collect():
            table.followers[row["before"]] = row["n"]
    return table


def _hot_pairs(docs: DataFrame, table: WordTable) -> DataFrame:
    """(before, n) parts: how many different words follow each hot word in training."""
    words, hot, shares = table.words[table.hot], np.flatnonzero(table.hot), table.shares

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        every = np.concatenate(parts)
        return every[np.unique(every["pair"], return_index=True)[1]]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, dtype=HOT_PAIR)]

        def packed() -> pa.RecordBatch:
            every = merged(kept)
            found = list(_split((every["pair"] >> _U(40)) % _U(shares), every))
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate((pa.int32(), pa.binary()))], names=["share", "pairs"])

        for batch in batches:
            for piece in slices(batch):
                tokens, before, text, learns, _ = _chains(piece)
                at = np.minimum(np.searchsorted(words, before), len(words) - 1)
                wanted = (words[at] == before) & learns[text]
                kept.append(merged([_records(HOT_PAIR, pair=mix(before[wanted] ^ mix(tokens[wanted])), before=hot[at[wanted]])]))
                if sum(map(len, kept)) > MERGE_WORDS:
                    yield packed()
                    kept = [np.zeros(0, dtype=HOT_PAIR)]
        yield packed()

    def distinct(group: pa.Table) -> pa.Table:
        every = merged([np.frombuffer(b, dtype=HOT_PAIR) for b in group.column("pairs").to_pylist()])
        before, n = np.unique(every["before"], return_counts=True)
        return pa.table([pa.array(before, pa.int64()), pa.array(n, pa.int64())], names=["before", "n"])

    return docs.mapInArrow(pairs, "share int, pairs binary").groupBy("share").applyInArrow(distinct, "before long, n long")


def _rows(values: list[tuple]) -> pa.RecordBatch:
    """(share, piece, n, kind, data) rows."""
    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], k) for i, k in enumerate(kinds)], names=["share", "piece", "n", "kind", "data"])


def _split(share: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The records of each share."""
    order = np.argsort(share, kind="stable")
    found, begin = np.unique(share[order], return_index=True)
    data = data[order]
    yield from ((s, data[a:b].tobytes()) for s, a, b in zip(found.tolist(), begin, [*begin[1:], len(data)]))


def _records(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(next(iter(columns.values()))), dtype=kind)
    for name, values in columns.items():
        records[name] = values
    return records


def _base_sums(text: np.ndarray, counts: np.ndarray) -> bytes:
    """BASE records of the texts that these words stand in."""
    texts, of = np.unique(text, return_inverse=True)
    return _records(BASE, text=texts, known=np.bincount(of, counts > 0, len(texts)), counts=np.bincount(of, np.log10(counts + 1), len(texts))).tobytes()


def _deal(docs: DataFrame, table) -> DataFrame:
    """Every token beside the one before it, dealt out by the latter, or by both if that is a hot word.

    Tokens whose own word isn't held go to that word's share first.  Two more rows per piece
    describe its texts and add up the base scores of held words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: WordTable = table.value
        shares, piece_id = _U(known.shares), TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch):
                tokens, before, text, learns, first = _chains(piece)
                n, ranks = piece.num_rows, known.ranks(tokens)
                ranks_before = np.roll(ranks, 1)
                ranks_before[first[:-1] + np.arange(n)] = known.ranks(np.array([END], _U))[0]
                pair = mix(before ^ mix(tokens))
                share = np.where(known.is_hot(ranks_before), shares + (pair >> _U(40)) % shares, (before >> _U(40)) % shares).astype(np.int32)
                code, owner, held = known.codes(before, ranks_before), (text * 2 + learns[text]).astype(np.uint32), ranks >= 0
                ready = _records(TOKEN, before=code[held], word=ranks[held], owner=owner[held])
                asking = _records(ASKING, share=share[~held], before=code[~held], owner=owner[~held], word=tokens[~held])
                ids = piece.column("doc_id")
                about = np.column_stack([ids.fill_null(0).to_numpy(zero_copy_only=False), ids.is_valid().to_numpy(zero_copy_only=False), ~learns, np.diff(first) + 1])
                aside = -1 - piece_id % known.shares
                rows = [(s, piece_id, n, TOKENS, b) for s, b in _split(share[held], ready)]
                rows += [(s, piece_id, n, ASKED, b) for s, b in _split((tokens[~held] >> _U(40)) % shares, asking)]
                rows.append((aside, piece_id, n, ABOUT, about.astype(np.int64).tobytes()))
                if held.any():
                    rows.append((aside, piece_id, n, SUMS, _base_sums(text[held], known.counts[ranks[held]])))
                yield _rows(rows)
                piece_id += 1

    return docs.mapInArrow(run, ROW)


def _of_kind(group: pa.Table, kind: int, record: np.dtype) -> list[tuple[int, int, np.ndarray]]:
    """(piece, number of texts, records) of a group's rows of one kind."""
    rows = group.filter(pc.equal(group.column("kind"), kind))
    return [(piece, n, np.frombuffer(data, dtype=record)) for piece, n, data in zip(*(rows.column(c).to_pylist() for c in ("piece", "n", "data")))]


def _count(group: pa.Table) -> pa.Table:
    """Count the words of one share and send their tokens on, with the count, to the word before them."""
    asked = _of_kind(group, ASKED, ASKING)
    if not asked:
        return pa.Table.from_batches([_rows([])])
    tokens, sizes = np.concatenate([a[2] for a in asked]), [len(a[2]) for a in asked]
    _, of = np.unique(tokens["word"], return_inverse=True)
    counts = np.bincount(of, tokens["owner"] & 1).astype(np.int64)[of]
    piece, n = (np.repeat([a[i] for a in asked], sizes) for i in (0, 1))
    word = tokens["word"].astype(np.uint32) | OTHER
    sent = _records(COUNTED, piece=piece, count=counts, n=n, before=tokens["before"], word=word, owner=tokens["owner"])
    rows = [(s, 0, 0, FORWARDED, b) for s, b in _split(tokens["share"], sent)]
    ends = np.cumsum([0, *sizes])
    aside = -1 - group.column("share")[0].as_py()
    rows += [(aside, p, m, SUMS, _base_sums(tokens["owner"][a:b] >> 1, counts[a:b])) for (p, m, _), a, b in zip(asked, ends, ends[1:])]
    return pa.Table.from_batches([_rows(rows)])


def _token_logs(known: WordTable, before: np.ndarray, word: np.ndarray, learns: np.ndarray, own: np.ndarray) -> np.ndarray:
    """log10 probability of each token, given all tokens behind the same words and the tokens' own counts."""
    pairs, of = np.unique(before.astype(_U) << _U(32) | word, return_inverse=True)
    times = np.bincount(of, learns, len(pairs))
    first, second = (pairs >> _U(32)).astype(np.uint32), pairs.astype(np.uint32)
    begins = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])) if len(first) else np.zeros(0, dtype=np.int64)
    widths = np.diff(np.append(begins, len(first)))
    total, followers = (np.repeat(np.add.reduceat(x, begins), widths) for x in (times, (times > 0).astype(np.int64)))
    hot = known.is_hot(np.where(first < OTHER, first, 0).astype(np.int64)) & (first < OTHER)
    total[hot], followers[hot] = known.counts[first[hot]], known.followers[first[hot]]
    seen = times > 0
    trie = PairTrie(first[seen], second[seen], np.log10((times[seen] - DISCOUNT) / total[seen]))
    followed = 10.0 ** trie.find(first, second)
    back = np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0)
    return np.log10(followed[of] + back[of] * (own + 1) / (known.tokens + known.different + 1))


def _scorer(table):
    def scored(counted: pa.Table, dealt: pa.Table) -> pa.Table:
        """Log probabilities per text, summed over the tokens of one share; rows about whole pieces pass through."""
        known: WordTable = table.value
        passed = [t.filter(pc.is_in(t.column("kind"), pa.array([SUMS, ABOUT], pa.int32()))) for t in (counted, dealt)]
        aside = [r for t in passed for r in zip(*(t.column(c).to_pylist() for c in ("share", "piece", "n", "kind", "data")))]
        direct, sent = _of_kind(dealt, TOKENS, TOKEN), [t for _, _, t in _of_kind(counted, FORWARDED, COUNTED)]
        sizes = {p: n for p, n, _ in direct}
        for t in sent:
            sizes.update(zip(t["piece"].tolist(), t["n"].tolist()))
        pieces = np.array(sorted(sizes), dtype=np.int64)
        ends = np.cumsum([0, *(sizes[p] for p in pieces.tolist())])
        sums = np.zeros(ends[-1])
        if len(pieces):
            first_text = lambda piece: ends[np.searchsorted(pieces, piece)]
            texts = np.concatenate([(t["owner"] >> 1) + first_text(p) for p, _, t in direct] + [(t["owner"] >> 1) + first_text(t["piece"]) for t in sent])
            own = np.concatenate([known.counts[t["word"]] for _, _, t in direct] + [t["count"] for t in sent])
            before, word, owner = (np.concatenate([t[c] for _, _, t in direct] + [t[c] for t in sent]) for c in TOKEN.names)
            # Contexts are scored some at a time, which bounds the memory beside the tokens.
            blocks = np.uint32(len(before) // BLOCK_TOKENS + 1)
            for block in range(int(blocks)):
                mine = np.flatnonzero(before % blocks == block)
                np.add.at(sums, texts[mine], _token_logs(known, before[mine], word[mine], owner[mine] & 1, own[mine]))
        rows = [(0, p, b - a, SCORES, sums[a:b].tobytes()) for p, a, b in zip(pieces.tolist(), ends.tolist(), ends[1:].tolist())]
        return pa.Table.from_batches([_rows(aside + rows)])

    return scored


def _scores(group: pa.Table) -> pa.Table:
    """Sums over all shares for the texts of one piece."""
    ((_, n, about),) = _of_kind(group, ABOUT, np.dtype("<i8"))
    about = about.reshape(-1, 4)
    score = sum((s for _, _, s in _of_kind(group, SCORES, np.dtype("<f8"))), np.zeros(n))
    base = np.concatenate([b for _, _, b in _of_kind(group, SUMS, BASE)])
    columns = (
        pa.array([i if valid else None for i, valid in about[:, :2].tolist()], pa.int64()),
        pa.array(about[:, 2].astype(bool)),
        pa.array(about[:, 3]),
        pa.array(np.bincount(base["text"], base["known"], n).astype(np.int64)),
        pa.array(np.bincount(base["text"], base["counts"], n)),
        pa.array(score),
    )
    return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "counts", "score"])


def score(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``score`` is the log10 probability of the whole text under the pair model, ``base_score``
    that under word counts with one added.  Both learn from the documents that aren't held
    out.  Null reads as an empty text, which is one end token; repeated rows are each scored,
    and count as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("held_out", held_out())
    words = learn(rows, shares)
    table = spark.sparkContext.broadcast(words)
    # Both uses of the dealt tokens read one shuffle.
    dealt = _deal(rows, table)
    counted = dealt.groupBy("share").applyInArrow(_count, ROW)
    sums = counted.groupBy("share").cogroup(dealt.groupBy("share")).applyInArrow(_scorer(table), ROW)
    found = sums.groupBy("piece").applyInArrow(_scores, "doc_id long, held_out boolean, n_tokens long, n_known long, counts double, score double")
    base = F.col("counts") - F.col("n_tokens") * float(np.log10(words.tokens + words.different + 1))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
