"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.session import checkpoint_root, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


BROADCAST_BYTES = 32 << 20


def small_side(rows: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` computed once, and sent to all executors in a join only if they take at most ``most`` bytes."""
    rows = checkpointed(rows)
    size = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(rows) if size <= most else rows


def with_copies(docs: DataFrame, text_col: str, *more: str) -> DataFrame:
    """(text, copies, ``more``) of every row: its text, and how many rows have the same."""
    text = F.col(text_col).cast("string")
    keyed = docs.select(text.alias("text"), F.xxhash64(text).alias("key"), *more)
    repeated = keyed.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    return keyed.join(small_side(repeated), "key", "left").select("text", F.coalesce("copies", F.lit(1)).alias("copies"), *more)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is counted of one batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


# ASCII letters in lower case, digits and all non-ASCII bytes stay; the rest parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: str) -> list[bytes]:
    """Maximal runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: list[str],
    schema: str,
    start: Callable[[], Callable[[list[str]], list]],
) -> DataFrame:
    """Adds columns computed from whole texts, one Arrow batch at a time.

    ``start()`` runs once per task and returns a function from a list of texts
    (null becomes the empty text) to one list or Arrow array per column of
    ``schema``.  Only ``keep`` and the new columns are returned, so further
    columns of ``docs`` cannot clash with them.
    """
    ship_package(docs.sparkSession)
    new = T.StructType.fromDDL(schema)
    out = T.StructType([docs.schema[c] for c in keep] + new.fields)
    types = [arrow_type(f.dataType) for f in new.fields]
    names = out.names

    def run(batches):
        work = start()
        for batch in few_rows(batches, 1024):
            texts = [t or "" for t in batch.column(len(keep)).to_pylist()]
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + made, names)

    columns = [F.col(f"`{c}`") for c in keep] + [F.col(text_col).cast("string").alias("_text")]
    return docs.select(*columns).mapInArrow(run, out)


def keep_where(docs: DataFrame, text_col: str, start: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """The rows of ``docs``, unchanged, for whose whole text the function that ``start()`` returns gives true."""
    verdict = "kept"
    while verdict in map(str.lower, docs.columns):
        verdict += "_"
    judged = map_texts(docs, text_col, docs.columns, f"{verdict} boolean", start)
    return judged.where(F.col(verdict)).drop(verdict)


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


SPAN = "array<struct<kind:string,start:int,end:int>>"


def span_array(found: list[list[tuple[str, int, int]]]) -> pa.Array:
    """Arrow array of each text's (kind, start, end) spans."""
    offsets = [0]
    for spans in found:
        offsets.append(offsets[-1] + len(spans))
    flat = [s for spans in found for s in spans]
    fields = [pa.array([s[i] for s in flat], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))


def spans_text(spans: str, kinds: tuple[str, ...] | None = None) -> F.Column:
    """``kind:start:end`` of the spans (of ``kinds`` only, if given), comma-joined."""
    some = F.col(spans)
    if kinds:
        some = F.filter(some, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long")
