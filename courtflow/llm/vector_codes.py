"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The nearest entry is found by equal-average search.  Entries are sorted by the sum
of their components, and a part is compared with them outward from its own sum: the
squared gap between two sums, over the number of components, is never more than the
squared distance, so the search ends where it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import checkpointed, ship_package, small_side, table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # steps a component of 1 is divided into
LARGEST = 1 << 26  # components are held within this many steps, so that squared distances fit 64 bits


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each row of ``parts``, and its squared distance.

    Both hold integers; equally near entries give the lower index.
    """
    order = np.argsort(entries.sum(1), kind="stable")
    ordered = entries[order]
    sums, own = ordered.sum(1), parts.sum(1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    active = np.arange(len(parts))
    while len(active):
        lo, hi, at = left[active], right[active], own[active]
        below = np.where(lo >= 0, (at - sums[lo]).astype(float), math.inf)
        above = np.where(hi < len(sums), (sums[np.minimum(hi, len(sums) - 1)] - at).astype(float), math.inf)
        gap = np.minimum(below, above)
        # In doubles a bound may be off by its last digits: a little slack only lengthens the search.
        go = (gap < math.inf) & (gap * gap / parts.shape[1] <= best[active] * (1 + 1e-12))
        active, down = active[go], (below <= above)[go]
        place = np.where(down, lo[go], hi[go])
        distance = ((parts[active] - ordered[place]) ** 2).sum(1)
        entry = order[place]
        better = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
        best[active[better]], found[active[better]] = distance[better], entry[better]
        left[active[down]] -= 1
        right[active[~down]] += 1
    return found, best


def whole_steps(vector: Column) -> Column:
    """Components as whole numbers of steps, rounded down; null where one is null or not finite."""
    numbers = vector.cast("array<double>")
    usable = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    steps = F.transform(numbers, lambda x: F.floor(F.least(F.greatest(x * SCALE, F.lit(-LARGEST)), F.lit(LARGEST))).cast("int"))
    return F.when(usable, steps)


def vectors_of(batch: pa.RecordBatch, column: str, parts: int) -> np.ndarray:
    """The vectors of a batch, cut: row, part, component."""
    flat = batch.column(column).flatten().to_numpy().astype(np.int64)
    return flat.reshape(len(batch), parts, -1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the ``steps`` of ``vectors`` (id, steps).

    They start as the vectors of the smallest ids.  Each round assigns every part to
    its nearest entry and replaces each entry by the mean of its parts, rounded
    down.  Tasks add up their own vectors; only sums by entry leave them.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "steps").select("steps").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r.steps for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def add_up(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            cut = vectors_of(batch, "steps", parts)
            for p in range(parts):
                found, _ = nearest_entries(cut[:, p], books[p])
                counts[p] += np.bincount(found, minlength=len(books[p]))
                for entry in np.unique(found):
                    sums[p, entry] += cut[found == entry, p].sum(0)
        place = np.indices(books.shape).reshape(3, -1)
        columns = [*map(pa.array, place), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), books.shape[2]))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "component", "total", "n"])

    for _ in range(rounds):
        added = vectors.select("steps").mapInArrow(add_up, "part long, entry long, component long, total long, n long")
        sums = added.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        books = books.copy()
        for r in sums.where("n > 0").collect():  # one row for each number in the codebooks
            books[r.part, r.entry, r.component] = r.total // r.n
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (id, steps, ...) with the entry of each part as ``codes`` and the squared distances as ``error``."""
    names = [*(c for c in vectors.columns if c != "steps"), "codes", "error"]

    def run(batches):
        for batch in batches:
            cut = vectors_of(batch, "steps", len(books))
            found, distance = zip(*[nearest_entries(cut[:, p], book) for p, book in enumerate(books)])
            codes = pa.array(np.stack(found, 1).ravel(), pa.int32())
            offsets = pa.array(np.arange(len(batch) + 1) * len(books), pa.int32())
            kept = [batch.column(c) for c in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(offsets, codes), pa.array(sum(distance))], names)

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in names[:-2]]
    return vectors.mapInArrow(run, ", ".join([*kinds, "codes array<int>", "error long"]))


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(id, label, codes, error) of every usable vector, and the codebooks (part, entry, component).

    Components are taken as whole steps of 1 / 4096, rounded down; beyond +-16384
    they count as that.  Vectors that are null or hold a null or non-finite component
    are left out, and so are those whose length is not that of the smallest id's
    vector among the lengths that ``parts`` divides.  Repeated rows count each time;
    without a usable vector both results are empty.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_steps(F.col(vector_col)).alias("steps"))
    rows = rows.where((F.size("steps") > 0) & (F.size("steps") % parts == 0))
    width = rows.groupBy(F.size("steps").alias("n")).agg(F.min(F.struct(F.col("id").isNull(), "id")).alias("first"))
    chosen = width.orderBy("first", "n").first()
    rows = checkpointed(rows.where(F.size("steps") == (chosen.n if chosen else 0)))
    books = learn_codebooks(rows, parts, entries, rounds)
    return encode_vectors(rows, books), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of all that share its label."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = checkpointed(coded)
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return coded.join(small_side(totals), F.col("label").eqNullSafe(F.col("same")), "left").select(
        F.col("id").alias("vec_id"),
        F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
