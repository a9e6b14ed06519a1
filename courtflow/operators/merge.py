"""Keys, ids and merges of a batch into a stored table.

These are pure ``(target, batch) -> DataFrame`` functions; writing the result
is the caller's step (``courtflow.sources.store``), so a merge never reads
and overwrites the same files.

Scale notes:

* ids are the rank of a row in a total order.  Rows are range-partitioned on
  the order, numbered inside each partition, and offset by the counts of
  the partitions before them (one number per partition).  The input
  is checkpointed to the shared checkpoint folder first, which also cuts the
  lineage.  No step
  puts all rows in one task, and the ids do not depend on the layout.
* "first row per key" is a ``min_by`` aggregation, which Spark combines
  map-side, so one key holding a third of the batch does not load one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(df: DataFrame, order, id_col: str, start=0, partitions: int | None = None,
                stored_input: bool = False) -> DataFrame:
    """Adds ``id_col`` = ``start`` + 1-based rank of each row by ``order``.

    ``order`` must be a unique key of ``df`` for the ids to be deterministic.
    ``start`` is an int or a Column.  ``stored_input`` says ``df`` is cheap
    to read twice (stored Parquet plus expressions), so it is not
    checkpointed before the range partitioning.
    """
    spark = df.sparkSession
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # Two checkpoints: the input, so its plan (page parsing included) runs
    # once and not again for the range sampling; and the numbered rows,
    # because the range sampler is seeded per exchange, so the partition
    # counts and the positions must both read one stored layout.
    source = df if stored_input else df.checkpoint(eager=True)
    ranged = (
        source.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _POS_BITS))
        .checkpoint(eager=True)
    )
    # One count per range partition: bounded by the partition count, not by
    # the data, so the offsets travel as a literal array.
    sizes = dict(ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for pid in range(n):
        offsets.append(running)
        running += sizes.get(pid, 0)
    off = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return ranged.withColumn(id_col, (start_col + off + F.col("_pos") + 1).cast("long")).drop("_pid", "_pos")


def first_per_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (unique).

    NULL key parts group together, so NULL is equal to NULL here.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    """Join condition with NULL equal to NULL on every key."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def max_id(target: DataFrame, id_col: str) -> int:
    """Largest id already given (0 for an empty table)."""
    v = target.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0


def insert_if_absent(target: DataFrame, batch: DataFrame, keys, order_col: str, id_col: str,
                     null_safe: bool = False, stored_input: bool = False, target_empty: bool = False):
    """Adds the batch's unseen keys to ``target``; existing rows never change.

    Within the batch the row with the smallest ``order_col`` wins.  New ids
    follow that order, above every id in ``target``.  Returns
    ``(result, inserted)`` where ``inserted`` holds only the new rows.
    ``stored_input`` marks inputs read from stored tables (cheap to read
    twice); ``target_empty`` skips looking up the largest id.
    """
    firsts = first_per_key(batch, keys, order_col)
    if null_safe:
        t = target.select(*keys)
        new = firsts.join(t, null_safe_on(firsts, t, keys), "left_anti")
    else:
        new = firsts.join(target.select(*keys), list(keys), "left_anti")
    start = 0 if target_empty else max_id(target, id_col)
    inserted = number_rows(new, [order_col], id_col, start, stored_input=stored_input)
    cols = target.columns
    result = target.unionByName(inserted.select(*cols))
    return result, inserted.select(*cols)


def repeated_keys(batch: DataFrame, keys) -> DataFrame:
    """Keys occurring more than once in a batch, with their count."""
    return batch.groupBy(*keys).count().filter(F.col("count") > 1)


def upsert(target: DataFrame, batch: DataFrame, keys, attrs, order_col: str, id_col: str,
           stored_input: bool = False, target_empty: bool = False):
    """Overwrites ``attrs`` of known keys (NULL included), keeps their ids, and
    adds new keys with ids above every existing one; nothing is deleted.

    The caller refuses a batch with repeated keys (see ``repeated_keys``).
    Returns ``(result, inserted_count_df, updated_count_df)`` frames.
    """
    b = batch.select(*keys, *attrs, order_col).withColumn("_in_batch", F.lit(True))
    t = target.select(id_col, *keys, *attrs).withColumn("_in_target", F.lit(True))
    tb = t.alias("t").join(b.alias("b"), null_safe_on(t.alias("t"), b.alias("b"), keys), "full_outer")
    merged = tb.select(
        F.col(f"t.{id_col}").alias(id_col),
        *[F.coalesce(F.col(f"t.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        *[
            F.when(F.col("b._in_batch").isNotNull(), F.col(f"b.{a}")).otherwise(F.col(f"t.{a}")).alias(a)
            for a in attrs
        ],
        F.col(f"b.{order_col}").alias(order_col),
        F.col("t._in_target").isNotNull().alias("_known"),
        F.col("b._in_batch").isNotNull().alias("_seen"),
    )
    start = 0 if target_empty else max_id(target, id_col)
    known = merged.filter("_known")
    new = number_rows(merged.filter(~F.col("_known")), [order_col], id_col, start, stored_input=stored_input)
    cols = [id_col, *keys, *attrs]
    result = known.select(*cols).unionByName(new.select(*cols))
    changed = known.filter("_seen")
    return result, new.select(*cols), changed.select(*cols)
