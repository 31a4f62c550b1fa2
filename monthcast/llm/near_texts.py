"""Near copies by an exact Jaccard join of word shingles, using prefix trees.

1. Every text becomes its set of distinct five-word shingles.
2. Shingles are dealt out by hash.  Those that only one text has can't be part of an
   overlap, so a text needs enough shared ones to reach the threshold at all; the rest
   of the texts are settled.
3. The shared shingles have one global order, rare ones first.  Two similar sets must
   have a shingle in common within a short beginning of each, so sets that are tied by
   such shingles form a group, and no link leads out of a group.
4. Within a group, the shingles that many sets have settle most pairs by matrix products.
   The sets they leave unsure are stored in a prefix tree.  Sets walk the tree counting their
   overlap with all sets below a node at once, and leave a branch as soon as the
   lengths that remain can't reach the threshold, or all sets below are known to be in
   their component.

Sets are compared by hashes of their shingles (over 32 bits within each share).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.components import components
from monthcast.llm.stored import stored
from monthcast.llm.words import mix, shingles, slices, word_hashes
from monthcast.session import ship_package

WORDS = 5
SHARE = (75, 100)
GROUP_SETS = 4096
NODES_AT_ONCE = 128
MATRIX_ELEMENTS = 4096
LISTED_AT_ONCE = 1 << 21
ROWS_AT_ONCE = 256

_U = np.uint64


def least_overlap(a, b):
    """Smallest intersection with which sets of these sizes reach the threshold."""
    return -(-SHARE[0] * (a + b) // sum(SHARE))


def _frequent(counts: np.ndarray, numbers: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The column of every element, -1 for rare ones, in a matrix of which of the ``n`` sets have which frequent element."""
    frequent = np.argsort(-counts, kind="stable")[:MATRIX_ELEMENTS]
    frequent = frequent[counts[frequent] > n // 16]
    column = np.full(len(counts), -1)
    column[frequent] = np.arange(len(frequent))
    matrix = np.zeros((n, len(frequent)), dtype=np.float32)
    inside = column[numbers] >= 0
    matrix[owners[inside], column[numbers[inside]]] = 1
    return column, matrix


def settle(sequences: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Links that frequent elements alone prove, the components then, and the sets that may have further links.

    Variants of one text differ in few elements, so most of them are tied to the fullest set
    at once.  Only sets outside its component are then compared with all others: two sets in
    different components can't both be in it.
    """
    n = len(sequences)
    owners = np.repeat(np.arange(n), [len(s) for s in sequences])
    _, numbers, counts = np.unique(np.concatenate(sequences), return_inverse=True, return_counts=True)
    column, matrix = _frequent(counts, numbers, owners, n)
    # An element that only one set has is in no overlap.
    rare = np.bincount(owners[(column[numbers] < 0) & (counts[numbers] > 1)], minlength=n)
    labels, links, open_ = labels.copy(), [], np.zeros(n, dtype=bool)
    hub = int(matrix.sum(axis=1).argmax())
    rows, waiting = np.array([hub]), None
    while len(rows):
        shared = (matrix[rows] @ matrix.T).astype(np.int64)
        needed = least_overlap(sizes[rows][:, None], sizes)
        for row, near in zip(rows.tolist(), shared >= needed):
            others = np.flatnonzero(near & (labels != labels[row]))
            if len(others):
                met, which = np.unique(labels[others], return_index=True)
                links += [(row, int(i)) for i in others[which]]
                labels[np.isin(labels, met)] = labels[row]
        if waiting is None:
            waiting = np.arange(n)
        else:
            unsure = (shared + np.minimum(rare[rows][:, None], rare) >= needed) & (labels[rows][:, None] != labels)
            open_[rows] |= unsure.any(axis=1)
            open_ |= unsure.any(axis=0)
        waiting = waiting[labels[waiting] != labels[hub]]
        rows, waiting = waiting[:ROWS_AT_ONCE], waiting[ROWS_AT_ONCE:]
    return links, labels, np.flatnonzero(open_)


class PrefixTree:
    """Sets as sequences in one global order; equal beginnings are stored once.

    ``sizes`` are the full sizes of the sets; their sequences may leave out elements that no
    other set has.
    """

    def __init__(self, sequences: list[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(sequences)), key=lambda i: sequences[i].tolist())
        self.order = np.array(order)
        self.sizes = np.asarray(sizes)[self.order]
        self.lengths = np.array([len(sequences[i]) for i in order])
        elements, numbers = np.unique(np.concatenate([sequences[i] for i in order]), return_inverse=True)
        self.rows = np.split(numbers, np.cumsum(self.lengths)[:-1])
        common = np.zeros(len(order), dtype=np.int64)
        for i in range(1, len(order)):
            a, b = self.rows[i - 1], self.rows[i]
            n = min(len(a), len(b))
            differs = a[:n] != b[:n]
            common[i] = differs.argmax() if differs.any() else n
        self.nodes = []
        self._build(common)
        self._index(numbers, len(elements))

    def _build(self, common: np.ndarray) -> None:
        """Nodes as (first set, set after the last, depth, elements, children, smallest size, longest sequence)."""
        waiting = [(0, len(self.rows), 0, None)]
        while waiting:
            begin, end, depth, parent = waiting.pop()
            if end - begin == 1:
                until, cuts = len(self.rows[begin]), []
            else:
                inner = common[begin + 1 : end]
                until = int(inner.min())
                cuts = [begin, *(np.flatnonzero(inner == until) + begin + 1).tolist(), end]
            me = len(self.nodes)
            self.nodes.append((begin, end, until, self.rows[begin][depth:until], [], int(self.sizes[begin:end].min()), int(self.lengths[begin:end].max())))
            if parent is not None:
                self.nodes[parent][4].append(me)
            waiting += [(a, b, until, me) for a, b in zip(cuts, cuts[1:])]

    def _index(self, numbers: np.ndarray, n_elements: int) -> None:
        """Which sets have an element: a matrix for the most frequent elements, lists for the others."""
        n = len(self.rows)
        owners = np.repeat(np.arange(n), self.lengths)
        self.holders = owners[np.argsort(numbers, kind="stable")]
        self.counts = np.bincount(numbers, minlength=n_elements)
        self.starts = np.cumsum(self.counts) - self.counts
        self.column, self.matrix = _frequent(self.counts, numbers, owners, n)

    def _overlaps(self, walkers: np.ndarray, nodes: list[int]) -> np.ndarray:
        """How many of each node's own elements each walking set has."""
        elements = np.concatenate([self.nodes[k][3] for k in nodes])
        node = np.repeat(np.arange(len(nodes)), [len(self.nodes[k][3]) for k in nodes])
        column = self.column[elements]
        wanted = np.zeros((len(nodes), self.matrix.shape[1]), dtype=np.float32)
        wanted[node[column >= 0], column[column >= 0]] = 1
        found = (self.matrix[walkers] @ wanted.T).astype(np.int64)
        # An element that only one set has is in no overlap.
        listed = (column < 0) & (self.counts[elements] > 1)
        elements, node = elements[listed], node[listed]
        counts = self.counts[elements]
        ends = np.cumsum(counts)
        place = np.full(len(self.rows), -1)
        place[walkers] = np.arange(len(walkers))
        begin = 0
        while begin < len(elements):
            until = max(begin + 1, int(np.searchsorted(ends, ends[begin] - counts[begin] + LISTED_AT_ONCE, side="right")))
            many = counts[begin:until]
            at = np.arange(many.sum()) + np.repeat(self.starts[elements[begin:until]] - (np.cumsum(many) - many), many)
            row, col = place[self.holders[at]], np.repeat(node[begin:until], many)
            found += np.bincount(row[row >= 0] * len(nodes) + col[row >= 0], minlength=found.size).reshape(found.shape)
            begin = until
        return found

    def link(self, labels: np.ndarray) -> list[tuple[int, int]]:
        """Links that join components, as positions in the given sequences.

        ``labels`` are the components known so far.  Every pair of similar sets is in one
        component when this is done; pairs inside a component aren't compared.  All sets walk
        the tree together, each only as far as branches with no later set.
        """
        labels = labels[self.order].copy()
        links = []
        walk = [([0], np.arange(len(self.rows)), np.zeros(len(self.rows), dtype=np.int64))]
        while walk:
            level, everyone, before = walk.pop()
            for first in range(0, len(level), NODES_AT_ONCE):
                nodes = level[first : first + NODES_AT_ONCE]
                begin, end, depth, smallest, longest = (np.array([self.nodes[k][i] for k in nodes]) for i in (0, 1, 2, 5, 6))
                one = np.array([labels[b] if (labels[b:e] == labels[b]).all() else -1 for b, e in zip(begin.tolist(), end.tolist())])
                open_ = (everyone[:, None] >= begin) & (labels[everyone][:, None] != one)
                going = open_.any(axis=1)
                walkers, open_ = everyone[going], open_[going]
                if not len(walkers):
                    continue
                overlap = before[going][:, None] + self._overlaps(walkers, nodes)
                most = overlap + np.minimum(self.lengths[walkers][:, None] - overlap, longest - depth)
                open_ &= most >= least_overlap(self.sizes[walkers][:, None], smallest)
                for k in np.flatnonzero(open_.any(axis=0)).tolist():
                    going, children = open_[:, k], self.nodes[nodes[k]][4]
                    if children:
                        walk.append((sorted(children), walkers[going], overlap[going, k]))
                        continue
                    leaf = int(begin[k])
                    met, which = np.unique(labels[walkers[going]], return_index=True)
                    links += [(int(self.order[i]), int(self.order[leaf])) for i in walkers[going][which[met != labels[leaf]]]]
                    labels[np.isin(labels, met)] = labels[leaf]
        return links


def linked_sets(sequences: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the components of similar sets; only sets that frequent elements leave unsure go into a prefix tree."""
    if len(sequences) < 2:
        return []
    links, labels, left = settle(sequences, sizes, labels)
    if len(left):
        found = PrefixTree([sequences[i] for i in left], sizes[left]).link(labels[left])
        links += [(int(left[a]), int(left[b])) for a, b in found]
    return links


def _deal(docs: DataFrame, shares: int) -> DataFrame:
    """Shingles of pieces of the corpus, packed per hash share, and a row that describes each piece's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch):
                codes, first = shingles(*word_hashes(piece.column("text")), WORDS)
                counts = np.diff(first)
                sums = np.concatenate([np.zeros(1, dtype=_U), np.cumsum(mix(codes + _U(1)))])
                whole = mix((sums[first[1:]] - sums[first[:-1]]) ^ counts.astype(_U)) >> _U(1)
                owner = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
                share = ((codes >> _U(32)) % _U(shares)).astype(np.int32)
                order = np.argsort(share, kind="stable")
                low, owner, bounds = codes.astype(np.uint32)[order], owner[order], np.searchsorted(share[order], np.arange(shares + 1))
                full = np.flatnonzero(np.diff(bounds))
                ids = piece.column("doc_id")
                described = pa.array([_pack(ids, counts, whole)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*full.tolist(), -1 - piece_id % shares], pa.int32()),
                        pa.array([piece_id] * (len(full) + 1), pa.int64()),
                        pa.array([*(low[bounds[s] : bounds[s + 1]].tobytes() for s in full), None], pa.binary()),
                        pa.array([*(owner[bounds[s] : bounds[s + 1]].tobytes() for s in full), described[0].as_py()], pa.binary()),
                    ],
                    names=["share", "piece", "codes", "owners"],
                )
                piece_id += 1

    return docs.mapInArrow(run, "share int, piece long, codes binary, owners binary")


def _pack(ids: pa.Array, counts: np.ndarray, whole: np.ndarray) -> bytes:
    known = np.array([x is not None for x in ids.to_pylist()], dtype=np.int64)
    return np.column_stack([ids.fill_null(0).to_numpy(zero_copy_only=False), known, counts, whole.astype(np.int64)]).astype(np.int64).tobytes()


def _shared(table: pa.Table) -> pa.Table:
    """Of one hash share, the shingles that more than one text has, with their number of texts."""
    names = ["piece", "share", "codes", "owners", "texts"]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    share = table.column("share")[0].as_py()
    pieces, blobs, owners = (table.column(c).to_pylist() for c in ("piece", "codes", "owners"))
    if share < 0:
        n = len(pieces)
        return pa.table([pa.array(c, k) for c, k in zip((pieces, [share] * n, [None] * n, owners, [None] * n), kinds)], names=names)
    codes = np.frombuffer(b"".join(blobs), dtype=np.uint32)
    owner = np.frombuffer(b"".join(owners), dtype=np.uint32)
    ends = np.cumsum([len(b) // 4 for b in blobs])
    order = np.argsort(codes)
    ordered = codes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    runs = np.diff(np.append(starts, len(ordered)))
    texts = np.empty(len(codes), dtype=np.uint32)
    texts[order] = np.repeat(runs, runs).astype(np.uint32)
    out = []
    for piece, begin, end in zip(pieces, [0, *ends[:-1].tolist()], ends.tolist()):
        keep = texts[begin:end] > 1
        if keep.any():
            out.append((piece, share, codes[begin:end][keep].tobytes(), owner[begin:end][keep].tobytes(), texts[begin:end][keep].tobytes()))
    return pa.table([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 5, kinds)], names=names)


def _gathered(table: pa.Table) -> pa.Table:
    """The texts of one piece; those that could have a near copy get their shared shingles in global order."""
    rows = table.to_pylist()
    about = np.frombuffer(next(r["owners"] for r in rows if r["codes"] is None), dtype=np.int64).reshape(-1, 4)
    rows = [r for r in rows if r["codes"] is not None]
    codes = np.concatenate([np.zeros(0, dtype=_U), *(np.frombuffer(r["codes"], dtype=np.uint32).astype(_U) | _U(r["share"]) << _U(32) for r in rows)])
    owner = np.frombuffer(b"".join(r["owners"] for r in rows), dtype=np.uint32)
    texts = np.frombuffer(b"".join(r["texts"] for r in rows), dtype=np.uint32)
    sizes = about[:, 2]
    count = np.bincount(owner, minlength=len(about))
    enough = (count >= -(-SHARE[0] * sizes // SHARE[1])) & (sizes > 0)
    keep = enough[owner]
    codes, owner, texts = codes[keep], owner[keep], texts[keep]
    order = np.lexsort((codes, texts, owner))
    codes, bounds = codes[order], np.searchsorted(owner[order], np.arange(len(about) + 1))
    return pa.table(
        [
            pa.array([i if known else None for i, known in about[:, :2].tolist()], pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(about[:, 3], pa.int64()),
            pa.array([codes[bounds[i] : bounds[i + 1]].tobytes() if ok else None for i, ok in enumerate(enough.tolist())], pa.binary()),
        ],
        names=["doc_id", "n_shingles", "code", "shared"],
    )


def _beginnings(sets: DataFrame) -> DataFrame:
    """(key, code): the shingles of each set of which one must be shared with any similar set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for code, size, shared in zip(*(batch.column(c).to_pylist() for c in ("code", "n_shingles", "shared"))):
                row = np.frombuffer(shared, dtype=np.int64)
                needed = -(-SHARE[0] * size // SHARE[1])
                keys.append(row[: len(row) - needed + 1])
                owners.append(np.full(len(keys[-1]), code))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], names=["key", "code"])

    return sets.select("code", "n_shingles", "shared").mapInArrow(run, "key long, code long")


def _linked(table: pa.Table) -> pa.Table:
    """Links within the sets of one group."""
    sets = [np.frombuffer(s, dtype=np.int64) for s in table.column("shared").to_pylist()]
    codes = table.column("code").to_numpy()
    _, labels = np.unique(table.column("label").to_numpy(), return_inverse=True)
    links = linked_sets(sets, table.column("n_shingles").to_numpy(), labels)
    return pa.table([pa.array([codes[a] for a, _ in links], pa.int64()), pa.array([codes[b] for _, b in links], pa.int64())], names=["a", "b"])


def _links(sets: DataFrame) -> DataFrame:
    """Enough links between different sets to tie all similar ones together.

    Groups of more than GROUP_SETS are first cut into parts that all hold the group's first
    set.  Only sets that then still share a key with another component are compared across
    parts, so a large group of near copies is never gathered in one task.
    """
    keys = stored(_beginnings(sets), "keys")
    ties = keys.groupBy("key").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least < most")
    groups = components(keys.join(ties, "key").select("code", "least").distinct())
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / GROUP_SETS)
    placed = stored(groups.withColumnRenamed("node", "code").join(sizes, "root").withColumn("parts", parts), "groups")
    part = F.when(F.col("code") == F.col("root"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("code"), F.col("parts"))))
    dealt = placed.select("code", "root", F.explode(part).alias("part")).join(sets, "code").withColumn("label", F.col("code"))
    links = stored(dealt.groupBy("root", "part").applyInArrow(_linked, "a long, b long"), "links")
    large = placed.where("parts > 1").select("code", "root")
    if large.isEmpty():
        return links
    labelled = large.join(components(links).withColumnRenamed("root", "found"), F.col("code") == F.col("node"), "left")
    labelled = stored(labelled.select("code", large["root"], F.coalesce("found", "code").alias("label")), "labels")
    held = keys.join(labelled, "code")
    open_keys = held.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("key")
    rest = stored(held.join(open_keys, "key", "left_semi").select("code", "root", "label").distinct(), "unsettled")
    count = rest.groupBy("root").agg(F.ceil(2 * F.count("*") / GROUP_SETS).alias("parts"))
    mine = F.pmod(F.xxhash64("code"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(1))), lambda other: F.struct(F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    crossed = rest.join(count, "root").select("code", "root", "label", F.explode(pairs).alias("pair")).join(sets, "code")
    return links.unionByName(crossed.groupBy("root", "pair").applyInArrow(_linked, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two texts are linked when they have at least 75 % of their distinct five-word shingles in
    common; a text of fewer words is one shingle.  The component is named by its smallest
    doc_id.  Texts without words, null ones included, are linked with nothing.  Repeated rows
    and ids are each returned; rows without an id take the smallest id of their component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shares = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = _deal(rows, shares).groupBy("share").applyInArrow(_shared, "piece long, share int, codes binary, owners binary, texts binary")
    texts = stored(shared.groupBy("piece").applyInArrow(_gathered, "doc_id long, n_shingles long, code long, shared binary"), "shingle-sets")
    sets = stored(texts.where("shared is not null").select("code", "n_shingles", "shared").dropDuplicates(["code"]), "sets")
    roots = components(_links(sets))
    found = texts.select("doc_id", "n_shingles", "code").join(roots, F.col("code") == F.col("node"), "left")
    found = stored(found.select("doc_id", "n_shingles", F.coalesce("root", "code").alias("root")), "found")
    least = found.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    named = found.join(least, "root", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near copies: the row with its smallest id.

    Rows without an id can't be told apart and all stay.
    """
    kept = near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)
