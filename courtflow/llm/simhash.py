"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.common import checkpointed, map_texts, table
from courtflow.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles (0 without words).

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; repeated shingles count each time.  A bit is set if
    more than half of the shingles' hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(shingles))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, keep: list[str], text_col: str, shingle_words: int) -> DataFrame:
    """(``keep``, fingerprint long) of every row."""
    return map_texts(
        docs, text_col, keep, "fingerprint long", lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]]
    )


def near_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of different ``fingerprint`` values at most ``max_distance`` bits apart.

    Fingerprints are cut into so few segments that one segment of any such
    pair differs in at most one bit.  Each segment is indexed once per bit with
    that bit blanked, so the pair meets in an equi-join on (segment, blanked
    bit, remaining bits); the full distance is then verified.
    """
    segments = max_distance // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    slots = [
        (bit, _signed(sum(1 << b for b in range(lo, hi) if b != bit)))
        for lo, hi in zip(edges, edges[1:])
        for bit in range(lo, hi)
    ]
    masks = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(mask).alias("mask")) for bit, mask in slots])
    index = distinct.select("fingerprint", F.explode(masks).alias("slot")).select(
        "fingerprint", F.col("slot.bit").alias("bit"), F.col("fingerprint").bitwiseAND(F.col("slot.mask")).alias("rest")
    )
    left = index.withColumnRenamed("fingerprint", "a")
    right = index.withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, ["bit", "rest"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_classes(found: DataFrame, first: F.Column, max_distance: int) -> DataFrame:
    """(fingerprint, smallest) of every fingerprint in ``found``: the least ``first`` among all rows it is linked with."""
    distinct = checkpointed(found.groupBy("fingerprint").agg(F.min(first).alias("first")))
    linked = connected_components(near_pairs(distinct, max_distance))
    members = linked.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    named = members.join(smallest, "component").select("fingerprint", "smallest")
    return distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("smallest"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(``id_col``, fingerprint long, component_id) of every row of ``docs``.

    Rows link if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable by links.  Equal fingerprints
    are joined by grouping, never as pairs, so any number of copies costs one
    row each.  Null, empty and blank texts have fingerprint 0 and link as any
    others do.  Repeated rows give repeated results; null ids keep their row
    and never name a component that has another id.
    """
    found = checkpointed(fingerprints(docs, [id_col], text_col, shingle_words))
    classes = fingerprint_classes(found, F.col(id_col), max_distance)
    return found.join(classes, "fingerprint").select(id_col, "fingerprint", F.col("smallest").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that of the smallest id.

    Different texts that share an id are judged each in its own class; if they are
    in one class, one of them stays.  Repeated rows are one row here; rows without
    an id are kept.
    """
    digest = F.xxhash64(F.col(text_col).cast("string"))
    keyed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), digest.alias("digest"), F.col(text_col).alias("text"))
    found = checkpointed(fingerprints(keyed, ["id", "digest"], "text", shingle_words))
    kept = fingerprint_classes(found, F.struct("id", "digest"), max_distance).select("smallest.*").distinct()
    columns = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), digest.alias("digest"))
    first = marked.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
    return first.select("row.*").union(docs.where(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
