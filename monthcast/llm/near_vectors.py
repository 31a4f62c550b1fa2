"""Pairs of near vectors by dual traversal of cover trees.

Vectors are divided into cells around a few centres, and cells into blocks.  Each block gets
a tree of balls whose radii halve from level to level.  Two trees are descended together: a
pair of branches is followed only if the distance of their centres, less both covering radii,
could be small enough.  What is left at the bottom is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.components import components
from monthcast.llm.stored import stored
from monthcast.session import ship_package

LEAST_COSINE = 0.9
BLOCK = 8192
MOST_CELLS = 256
RADII = (0.5, 0.25)
TILE = 512
FEW = 16


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of a ball centre within ``radius``; centres are points that no earlier one covers."""
    near = 1 - radius * radius / 2
    owner = np.full(len(points), -1)
    centres = np.zeros(0, dtype=np.int64)
    for begin in range(0, len(points), TILE):
        tile = points[begin : begin + TILE]
        mine = owner[begin : begin + TILE]
        if len(centres):
            likeness = tile @ points[centres].T
            best = likeness.argmax(axis=1)
            hit = likeness[np.arange(len(tile)), best] >= near
            mine[hit] = centres[best[hit]]
        inner = tile @ tile.T >= near
        fresh = []
        for i in np.flatnonzero(mine < 0).tolist():
            if mine[i] < 0:
                mine[inner[i] & (mine < 0)] = begin + i
                mine[i] = begin + i
                fresh.append(begin + i)
        centres = np.concatenate([centres, np.array(fresh, dtype=np.int64)])
    return owner


@dataclass
class Level:
    """The balls of one radius: centres, distance to the farthest point below each, and each one's nodes on the next level."""

    centres: np.ndarray
    reach: np.ndarray
    children: list[np.ndarray]
    parents: np.ndarray


class CoverTree:
    """Unit vectors under nested balls of the given radii; below the last level are the vectors themselves."""

    def __init__(self, points: np.ndarray, radii: tuple[float, ...] = RADII):
        self.points = points
        self.levels: list[Level] = []
        below, members = np.arange(len(points)), [np.array([i]) for i in range(len(points))]
        for radius in reversed(radii):
            owner = cover(points[below].astype(np.float32), radius)
            heads, parents = np.unique(owner, return_inverse=True)
            order = np.argsort(parents, kind="stable")
            children = np.split(order, np.cumsum(np.bincount(parents, minlength=len(heads)))[:-1]) if len(below) else []
            members = [np.concatenate([members[k] for k in c]) if len(c) > 1 else members[c[0]] for c in children]
            below = below[heads]
            reach = np.array([0.0 if len(m) == 1 else _distance(points[m] @ points[c]).max() for m, c in zip(members, below)])
            self.levels.insert(0, Level(points[below].astype(np.float32), reach, children, parents))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def near_blocks(a: CoverTree, b: CoverTree, least: float = LEAST_COSINE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, columns, linked): parts of the product of two trees that may hold near pairs, each pair in one part.

    Both trees must have the same radii.
    """
    if len(a.points) and len(b.points):
        yield from _descend(a, b, 0, np.arange(len(a.levels[0].reach)), np.arange(len(b.levels[0].reach)), least)


def _descend(a: CoverTree, b: CoverTree, depth: int, nodes: np.ndarray, others: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare nodes of two trees on one level, and go on below the pairs that their covering radii leave open."""
    if depth == len(a.levels):
        for begin in range(0, len(nodes), TILE):
            part = nodes[begin : begin + TILE]
            yield part, others, a.points[part] @ b.points[others].T >= least
        return
    mine, theirs = a.levels[depth], b.levels[depth]
    centres, far = theirs.centres[others], theirs.reach[others]
    # Single precision with a margin is enough to leave branches out.
    near, last = float(_distance(np.array(least))) + 1e-3, depth + 1 == len(a.levels)
    for begin in range(0, len(nodes), TILE):
        tile = nodes[begin : begin + TILE]
        bound = near + mine.reach[tile, None] + far[None, :]
        for node, open_ in zip(tile.tolist(), mine.centres[tile] @ centres.T >= 1 - bound * bound / 2):
            found = others[open_]
            if a is b and last and len(found) == 1 and found[0] == node and len(mine.children[node]) == 1:
                continue  # a single vector, near to none but itself
            if len(found) > FEW:
                wanted = np.zeros(len(theirs.reach), dtype=bool)
                wanted[found] = True
                below = np.flatnonzero(wanted[theirs.parents])
            elif len(found):
                below = np.concatenate([theirs.children[k] for k in found.tolist()])
            else:
                continue
            yield from _descend(a, b, depth + 1, mine.children[node], below, least)


def _merge(labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> None:
    """Give linked points one label, the smallest."""
    for i, row in enumerate(rows.tolist()):
        met = columns[linked[i]]
        if len(met):
            seen = labels[met]
            if seen.min() != seen.max() or seen[0] != labels[row]:
                every = np.unique(np.append(seen, labels[row]))
                labels[np.isin(labels, every)] = every[0]


def _unpack(vectors: bytes, n: int) -> np.ndarray:
    return np.frombuffer(vectors, dtype=np.float64).reshape(n, -1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(code, links, root) for the vectors of each pair of blocks: weighted links found, and a tie to another vector or none."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
            codes = [np.frombuffer(row[f"codes_{s}"], dtype=np.int64) for s in "ab"]
            counts = [np.frombuffer(row[f"counts_{s}"], dtype=np.int64) for s in "ab"]
            same = row["block_a"] == row["block_b"]
            first = CoverTree(_unpack(row["vectors_a"], len(codes[0])))
            second = first if same else CoverTree(_unpack(row["vectors_b"], len(codes[1])))
            shift = 0 if same else len(codes[0])
            everyone, weights = (codes[0], counts[0]) if same else (np.concatenate(codes), np.concatenate(counts))
            links, labels = np.zeros(len(everyone), dtype=np.int64), np.arange(len(everyone))
            for rows, columns, linked in near_blocks(first, second):
                if same:
                    linked &= rows[:, None] != columns[None, :]
                links[rows] += linked @ weights[columns + shift]
                if not same:
                    links[columns + shift] += weights[rows] @ linked
                _merge(labels, rows, columns + shift, linked)
            hit = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(everyone[hit]), pa.array(links[hit]), pa.array(everyone[labels[hit]])], names=["code", "links", "root"])


def _packed(table: pa.Table) -> pa.Table:
    """One row for all vectors of a block."""
    n = table.num_rows
    vectors = table.column("unit").combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    wide = int(table.column("dimensions")[0].as_py())
    points = np.zeros((n, wide))
    points[np.arange(wide)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    codes, counts = table.column("code").to_numpy(), table.column("n").to_numpy()
    return pa.table(
        [table.column("cell")[:1], table.column("block")[:1], *(pa.array([x.astype(t).tobytes()], pa.binary()) for x, t in ((codes, np.int64), (counts, np.int64), (points, np.float64)))],
        names=["cell", "block", "codes", "counts", "vectors"],
    )


def _units(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, unit): usable vectors scaled to length about 1; equal vectors share a code.  Others have null for both."""
    e = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("e"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    largest = F.array_max(F.transform("e", lambda x: F.abs(x)))
    usable = F.col("e").isNotNull() & (F.size("e") > 0) & ~F.coalesce(F.exists("e", odd), F.lit(True)) & (largest > 0)
    # Dividing by the largest component first keeps squares of very large or small ones in range.
    unit = F.transform("e", lambda x: x / largest + 0.0)
    return rows.select("vec_id", F.when(usable, unit).alias("unit")).withColumn("code", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))


def _block_pairs(packed: DataFrame, n_blocks: int) -> DataFrame:
    """Every pair of blocks in near cells once, each block with itself included.

    Tasks read the blocks that they compare from the shared folder.  A shuffle would write each
    block once for every near one, which grows with the square of the vectors.
    """
    a, b = (packed.select(*[F.col(c).alias(f"{c}_{s}") for c in packed.columns]) for s in "ab")
    first, second = F.col("block_a"), F.col("block_b")
    # Either order could stand for a pair; taking both equally often gives all tasks about as much to do.
    ascending = F.pmod(F.xxhash64(F.least(first, second), F.greatest(first, second)), F.lit(2)) == 0
    once = (first == second) | ((first != second) & ((first < second) == ascending))
    return a.repartition(n_blocks).join(b.hint("shuffle_replicate_nl"), F.array_contains("near_a", F.col("cell_b")) & once).drop("near_a", "near_b")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Two vectors are linked if their cosine is at least LEAST_COSINE.  Vectors that are null,
    empty, zero or hold a null or non-finite component are linked with nothing; a shorter
    vector reads as if filled up with zeros.  Equal vectors are compared once and counted as
    often as they occur; repeated rows count as vectors of their own.
    """
    ship_package(vectors.sparkSession)
    rows = stored(_units(vectors), "vectors")
    different = rows.where("code is not null").groupBy("code").agg(F.first("unit").alias("unit"), F.count("*").alias("n"))
    different = stored(different, "different-vectors")
    total, dimensions = different.agg(F.count("*"), F.max(F.size("unit"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = _centres(different, min(MOST_CELLS, -(-total // BLOCK)), dimensions)
    celled = stored(_assigned(different, centres), "cells")
    cells = {r["cell"]: (r["n"], r["far"]) for r in celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()}
    blocks = F.create_map(*[F.lit(x) for c, (n, _) in cells.items() for x in (c, -(-n // BLOCK))])
    block = F.pmod(F.xxhash64("code", F.lit(1)), blocks[F.col("cell")]).cast("int")
    placed = celled.withColumn("block", F.col("cell") * (1 << 20) + block).withColumn("dimensions", F.lit(dimensions))
    reach = float(_distance(np.array(LEAST_COSINE))) + 1e-6
    apart = _distance(centres @ centres.T)
    near = {i: [j for j in cells if apart[i, j] <= cells[i][1] + cells[j][1] + reach] for i in cells}

    def pack(table: pa.Table) -> pa.Table:
        block = _packed(table)
        return block.append_column("near", pa.array([near[block.column("cell")[0].as_py()]], pa.list_(pa.int64())))

    # So many partitions, for files of about one block.
    n_blocks = sum(-(-n // BLOCK) for n, _ in cells.values())
    kinds = "cell long, block long, codes binary, counts binary, vectors binary, near array<long>"
    packed = stored(placed.repartition(n_blocks, "block").groupBy("block").applyInArrow(pack, kinds), "blocks")
    joined = _block_pairs(packed, n_blocks)
    found = stored(joined.mapInArrow(_compare, "code long, links long, root long"), "near-pairs")
    links = found.groupBy("code").agg(F.sum("links").alias("links"))
    counts = different.select("code", "n").join(links, "code", "left")
    roots = components(found.where("code <> root").select("code", "root"))
    classes = counts.join(roots, F.col("code") == F.col("node"), "left")
    classes = classes.select("code", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "code").alias("root"))
    named = stored(rows.select("vec_id", "code").join(classes, "code", "left"), "links")
    least = named.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    result = named.join(least, "root", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _centres(different: DataFrame, n: int, dimensions: int) -> np.ndarray:
    """Cell centres: up to MOST_CELLS vectors, chosen by hash."""
    chosen = different.orderBy(F.xxhash64("code", F.lit(2)), "code").limit(n).collect()
    points = np.zeros((len(chosen), dimensions))
    for point, row in zip(points, chosen):
        point[: len(row["unit"])] = row["unit"]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _assigned(different: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each vector with its nearest centre and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = batch.column("unit")
            lengths = np.diff(units.offsets.to_numpy())
            points = np.zeros((batch.num_rows, centres.shape[1]))
            points[np.arange(points.shape[1])[None, :] < lengths[:, None]] = units.flatten().to_numpy()
            cosines = points @ centres.T / np.linalg.norm(points, axis=1, keepdims=True)
            cell = cosines.argmax(axis=1)
            far = _distance(cosines[np.arange(len(cell)), cell])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64()), pa.array(far)], names=["code", "unit", "n", "cell", "distance"])

    return different.select("code", "unit", "n").mapInArrow(run, "code long, unit array<double>, n long, cell long, distance double")
