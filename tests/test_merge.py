"""Ids and merges: dense, deterministic, stable under reloads."""

from pyspark.sql import functions as F

from courtflow.operators import merge as M


def test_number_rows_is_a_dense_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).distinct()
    out = M.number_rows(df.repartition(7), ["k"], "rid", start=100, partitions=5)
    rows = sorted((r.k, r.rid) for r in out.collect())
    assert [rid for _, rid in rows] == list(range(101, 101 + len(rows)))


def test_insert_if_absent_keeps_existing_and_first_wins(spark):
    target = spark.createDataFrame([(1, "a", "old", None)], "id long, k string, v string, o long")
    batch = spark.createDataFrame([(None, "a", "new", 1), (None, "b", "late", 3), (None, "b", "early", 2)],
                                  "id long, k string, v string, o long")
    result, inserted = M.insert_if_absent(target, batch, ["k"], "o", "id")
    got = {r.k: (r.id, r.v) for r in result.collect()}
    assert got == {"a": (1, "old"), "b": (2, "early")}
    again, ins2 = M.insert_if_absent(result, batch, ["k"], "o", "id")
    assert ins2.count() == 0 and sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))


def test_null_keys_are_equal_when_asked(spark):
    target = spark.createDataFrame([(1, 1, None)], "id long, q int, c int")
    batch = spark.createDataFrame([(None, 1, None), (None, 1, 5)], "id long, q int, c int").withColumn(
        "o", F.coalesce("c", F.lit(-1)))
    result, inserted = M.insert_if_absent(target.withColumn("o", F.lit(None).cast("int")), batch,
                                          ["q", "c"], "o", "id", null_safe=True)
    assert [(r.q, r.c, r.id) for r in inserted.collect()] == [(1, 5, 2)]


def test_upsert_overwrites_attributes_and_keeps_ids(spark):
    target = spark.createDataFrame([(1, "k1", "arena"), (2, "k2", "x")], "id long, k string, a string")
    batch = spark.createDataFrame([("k1", None, 1), ("k3", "y", 2)], "k string, a string, o int")
    result, new, changed = M.upsert(target, batch, ["k"], ["a"], "o", "id")
    got = {r.k: (r.id, r.a) for r in result.collect()}
    assert got == {"k1": (1, None), "k2": (2, "x"), "k3": (3, "y")}
    assert changed.count() == 1 and new.count() == 1


def test_repeated_keys(spark):
    batch = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert [r.k for r in M.repeated_keys(batch, ["k"]).collect()] == ["a"]


def test_number_rows_is_the_same_on_every_run(spark):
    df = spark.range(0, 20000).select(((F.col("id") * 7919) % 20011).alias("k")).repartition(9)
    runs = [sorted(map(tuple, M.number_rows(df, ["k"], "rid", partitions=6).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert [r[1] for r in runs[0]] == list(range(1, len(runs[0]) + 1))
