"""Surrogate keys are dense, unique and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from voltmart.operators import keys


def test_position_keys_dense_and_stable(spark, monkeypatch):
    monkeypatch.setattr(keys, "BLOCK_ROWS_LOG2", 3)
    monkeypatch.setattr(keys, "BLOCKS_PER_SUPER_LOG2", 2)
    rows = [(f"f{f}", r, f * 1000 + r) for f in range(3) for r in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "file string, pos long, v long")
    kept = df.filter(F.col("v") % 7 != 0)
    a = keys.key_by_position(kept, "K", "file", "pos").select("v", "K")
    b = keys.key_by_position(kept.repartition(7), "K", "file", "pos").select("v", "K")
    got_a = dict(a.collect())
    assert sorted(got_a.values()) == list(range(1, kept.count() + 1))
    assert got_a == dict(b.collect())
    ordered = [v for v, _ in sorted(got_a.items(), key=lambda kv: kv[1])]
    assert ordered == sorted(ordered, key=lambda v: (v // 1000, v % 1000))


def test_dimension_keys_dense_with_null_member(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 3), ("a", None)], "x string, y int")
    keyed = keys.key_distinct_rows(df, "K", ["x", "y"])
    assert sorted(r[0] for r in keyed.select("K").collect()) == [1, 2, 3, 4]
    assert keyed.columns == ["K", "x", "y"]
    again = keys.key_distinct_rows(df.repartition(3), "K", ["x", "y"])
    assert sorted(keyed.collect()) == sorted(again.collect())


def test_sequence_keys_close_gaps(spark):
    df = spark.createDataFrame([(i,) for i in (5, 9, 2, 40, 41)], "s long")
    got = dict(keys.key_by_sequence(df, "K", "s").collect())
    assert got == {2: 1, 5: 2, 9: 3, 40: 4, 41: 5}


def test_global_sequence_orders_a_hot_key_across_partitions(spark):
    from voltmart.operators.sequences import global_sequence, with_neighbour

    # Made-up rows: key 0 holds a third of them.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"), (F.col("id") * 7 % 3001).alias("t")
    )
    seq = global_sequence(df, ["k", "t"], "s", partitions=8)
    rows = seq.orderBy("s").collect()
    assert [r.s for r in rows] == list(range(1, 3001))
    assert [(r.k, r.t) for r in rows] == sorted((r.k, r.t) for r in rows)
    hot_parts = seq.filter(F.col("k") == 0).select(F.spark_partition_id()).distinct().count()
    assert hot_parts >= 2
    prev = {r.s: r._p_t for r in with_neighbour(seq, "s", "k", ["t"], -1, "_p_").collect()}
    for a, b in zip(rows, rows[1:]):
        assert prev[b.s] == (a.t if a.k == b.k else None)


def test_ordering_operators(spark):
    from voltmart.operators.ordering import category_order, sort_by_aggregate, sort_rows, top_k

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("d", None)], "k string, n int")
    assert [r.k for r in sort_rows(df, [F.col("n").desc_nulls_last(), F.col("k").asc()]).collect()] == ["a", "b", "c", "d"]
    assert [(r.k, r.Rank) for r in top_k(df, [F.col("n").desc(), F.col("k").asc()], 2).collect()] == [("a", 1), ("b", 2)]
    ranked = sort_by_aggregate(df.withColumn("h", F.coalesce("n", F.lit(9))), "h", [F.col("h").asc(), F.col("k").asc()])
    assert "h" not in ranked.columns and {r.k: r.Rank for r in ranked.collect()} == {"c": 1, "a": 2, "b": 3, "d": 4}
    levels = category_order(df, "k", ["c", "a"], "pos")
    assert {r.k: r.pos for r in levels.collect()} == {"a": 2, "b": None, "c": 1, "d": None}


def test_stored_rows_are_keyed_where_they_lie(spark, tmp_path):
    rows = [(f"f{f}", r) for f in (2, 0, 1) for r in range(0, 300, 3)]
    schema = "file string, pos long"

    def keyed(name, *parts):
        for part in parts:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        return keys.key_stored_rows(spark.read.parquet(str(tmp_path / name)), "K", ["file"], "pos", ["file"])

    expected = [(*row, n) for n, row in enumerate(sorted(rows), 1)]
    # A file cut in two, and two files written by one task.
    in_order = keyed("in_order", rows[150:], rows[:50], rows[50:150])
    assert sorted(map(tuple, in_order.collect())) == expected
    wide = "hashpartitioning(file"  # no shuffle of the rows themselves
    assert wide not in in_order._jdf.queryExecution().executedPlan().toString()
    shuffled = keyed("shuffled", rows[::2], rows[1::2])
    assert sorted(map(tuple, shuffled.collect())) == expected
