"""Near-duplicate vectors by cosine, compared tile by tile in the order of their principal components.

Vectors are scaled to length one and turned so that the leading coordinates vary
most.  Similar vectors are then close in the leading coordinate, so only tiles
of the same or the next interval of it meet, and within two tiles only blocks
whose leading coordinates come close enough.  There the leading coordinates are
multiplied first; a pair is given up once its partial product and the lengths
of what is left cannot reach the threshold any more.

A tile is sent once to each tile it meets.  There are only as many tiles as keep
all cores busy, so what is sent grows in proportion to the vectors until tiles
reach ``TILE_BYTES``; from then on it grows with the number of tiles, too.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import checkpointed, ship_package, table
from courtflow.llm.components import connected_components

THRESHOLD = 0.95
SAMPLE_ROWS = 5000  # vectors that the rotation is fitted on; any rotation gives right results
TILE_BYTES = 8 << 20  # no tile's vectors take much more than this
BLOCK_ROWS = 512  # vectors multiplied at once
LEADING = 16  # coordinates multiplied before pairs are given up


def rotation(vectors: np.ndarray, width: int) -> np.ndarray:
    """Orthogonal matrix whose columns are the principal axes of ``vectors``, widest first."""
    if not len(vectors):
        return np.eye(width)
    values, axes = np.linalg.eigh(np.cov(vectors.T).reshape(width, width) if len(vectors) > 1 else np.eye(width))
    return axes[:, np.argsort(-values)]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, leading: int = LEADING) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of two tiles of unit vectors whose product may reach ``threshold``."""
    slack = 1e-9
    partial = a[:, :leading] @ b[:, :leading].T
    rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, leading:] ** 2).sum(1))) for x in (a, b))
    i, j = np.nonzero(partial + np.outer(rest_a, rest_b) >= threshold - slack)
    total = partial[i, j]
    for at in range(leading, a.shape[1], leading):
        stop = at + leading
        total = total + np.einsum("ij,ij->i", a[i, at:stop], b[j, at:stop])
        rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, stop:] ** 2).sum(1))) for x in (a, b))
        alive = total + rest_a[i] * rest_b[j] >= threshold - slack
        i, j, total = i[alive], j[alive], total[alive]
    return i, j


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision."""
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))


def roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest node linked with each of ``n`` nodes by the edges (i, j)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def tile_links(
    a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...] | None, axes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, root) of the nodes that link between two tiles, or within ``a`` if ``b`` is None.

    A tile is (nodes, copies, vectors).  ``links`` counts the copies linked with a node
    and ``root`` is a node connected with it.
    """

    def ordered(tile):
        nodes, copies, vectors = tile
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)
        turned = scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ axes
        order = np.argsort(turned[:, 0])
        return nodes[order], copies[order], scaled[order], turned[order]

    first = ordered(a)
    second = first if b is None else ordered(b)
    shift = 0 if b is None else len(first[0])  # where the second tile's nodes begin
    nodes = first[0] if b is None else np.concatenate([first[0], second[0]])
    links = np.zeros(len(nodes), np.int64)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    edges = []
    for p in range(0, len(first[0]), BLOCK_ROWS):
        _, m1, v1, u1 = (x[p : p + BLOCK_ROWS] for x in first)
        for q in range(p if b is None else 0, len(second[0]), BLOCK_ROWS):
            _, m2, v2, u2 = (x[q : q + BLOCK_ROWS] for x in second)
            if u2[0, 0] - u1[-1, 0] > reach or u1[0, 0] - u2[-1, 0] > reach:
                continue
            i, j = close_pairs(u1, u2, threshold)
            if b is None and p == q:
                i, j = i[i < j], j[i < j]
            alike = cosines(v1[i], v2[j]) >= threshold
            i, j = i[alike], j[alike]
            if not len(i):
                continue
            np.add.at(links, p + i, m2[j])
            np.add.at(links, shift + q + j, m1[i])
            # One edge per node says as much about connections as all pairs of the block.
            place = np.concatenate([p + np.arange(len(m1)), shift + q + np.arange(len(m2))])
            edges.append((place, place[roots(len(place), i, len(m1) + j)]))
    if not edges:
        return nodes[:0], links[:0], nodes[:0]
    root = roots(len(nodes), *(np.concatenate(side) for side in zip(*edges)))
    some = links > 0
    return nodes[some], links[some], nodes[root[some]]


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) of every row.

    Rows link if their cosine is at least ``threshold``; ``n_links`` counts the
    other rows linked directly and ``component_id`` is the smallest id reachable.
    Equal vectors are compared once and counted as often as they occur.  Null,
    empty and zero vectors, and those with null or non-finite components, link
    with nothing, as do vectors of different lengths.  An empty table gives an
    empty result; rows with a null id or a repeated one each keep their own row.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, F.transform(vector, lambda x: x + 0.0)).alias("v"))
    distinct = rows.where("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    distinct = checkpointed(distinct.withColumn("node", F.monotonically_increasing_id()))
    found = checkpointed(_links(distinct, threshold))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = linked.join(distinct.select("node", "first"), "node")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    named = members.join(smallest, "component").select("node", "smallest")
    classes = distinct.join(counts, "node", "left").join(named, "node", "left").select(
        "v",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "first").alias("component"),
    )
    component = F.coalesce("component", "id")
    return rows.join(classes, "v", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root) per node and pair of tiles: rows linked there, and a node it is connected with."""
    sizes = [r.n for r in distinct.select(F.size("v").alias("n")).distinct().collect()]
    parts = [_links_of(distinct.where(F.size("v") == n), n, threshold) for n in sizes]
    if not parts:
        return distinct.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("root"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _links_of(distinct: DataFrame, width: int, threshold: float) -> DataFrame:
    sample = distinct.orderBy(F.xxhash64("v")).limit(SAMPLE_ROWS).select("v").collect()
    data = np.array([r.v for r in sample], float).reshape(-1, width)
    data = data / np.abs(data).max(1, keepdims=True)
    axes = rotation(data / np.linalg.norm(data, axis=1, keepdims=True), width)
    # Unit vectors at least this alike are no further apart than an interval.
    interval = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        v = np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, width))
        v = v / np.abs(v).max(1, keepdims=True)
        return pd.Series(np.floor(v @ axes[:, 0] / np.linalg.norm(v, axis=1) / interval).astype(np.int32))

    placed = distinct.withColumn("cell", cell("v"))
    cells = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}  # at most 2 / interval + 1
    cores = distinct.sparkSession.sparkContext.defaultParallelism
    rows = min(max(BLOCK_ROWS, sum(cells.values()) / math.sqrt(8 * cores)), max(1, TILE_BYTES // (8 * width)))
    pieces = F.create_map(*[F.lit(x) for c, n in cells.items() for x in (c, math.ceil(n / rows))])
    tiled = placed.withColumn("tile", F.pmod(F.xxhash64("node"), F.element_at(pieces, F.col("cell"))).cast("int"))
    tiles = checkpointed(
        tiled.groupBy("cell", "tile").agg(F.collect_list(F.struct("node", "copies", "v")).alias("rows"))
    )
    sent = tiles.select(F.explode(_meetings(pieces)).alias("m"), "rows").select("m.*", "rows")
    sent = sent.repartition(8 * cores, "c1", "t1", "c2", "t2").sortWithinPartitions("c1", "t1", "c2", "t2", "second")

    def unpack(rows):
        node, copies = (rows.values.field(k).to_numpy(zero_copy_only=False) for k in ("node", "copies"))
        return node, copies, rows.values.field("v").flatten().to_numpy(zero_copy_only=False).reshape(len(node), width)

    def run(batches):
        held = None, None
        for batch in batches:
            for *pair, second, rows in zip(*batch.columns):
                pair = [x.as_py() for x in pair]
                if not second.as_py():
                    held = pair, unpack(rows)
                    if pair[:2] != pair[2:]:
                        continue
                    found = tile_links(held[1], None, axes, threshold)
                elif pair == held[0]:
                    found = tile_links(held[1], unpack(rows), axes, threshold)
                else:  # the first tile is empty
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "links", "root"])

    return sent.mapInArrow(run, "node long, links long, root long")


def _meetings(pieces: Column) -> Column:
    """All pairs (c1, t1, c2, t2) that the tile (cell, tile) is part of, and whether it is the second one.

    Tiles meet those of their own and the next cell; ``pieces`` maps cells to their number of tiles.
    """
    cell, tile = F.col("cell"), F.col("tile")

    def tiles(of: Column) -> Column:
        n = F.coalesce(F.element_at(pieces, of), F.lit(0))
        return F.filter(F.sequence(F.lit(0), n), lambda t: t < n)

    def pair(c1, t1, c2, t2, second: bool) -> Column:
        return F.struct(c1.alias("c1"), t1.alias("t1"), c2.alias("c2"), t2.alias("t2"), F.lit(second).alias("second"))

    return F.concat(
        F.transform(F.filter(tiles(cell), lambda t: t >= tile), lambda t: pair(cell, tile, cell, t, False)),
        F.transform(F.filter(tiles(cell), lambda t: t < tile), lambda t: pair(cell, t, cell, tile, True)),
        F.transform(tiles(cell + 1), lambda t: pair(cell, tile, cell + 1, t, False)),
        F.transform(tiles(cell - 1), lambda t: pair(cell - 1, t, cell, tile, True)),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Direct links and near-duplicate class of every vector."""
    return near_vectors(table(spark, folder, "embeddings"))
