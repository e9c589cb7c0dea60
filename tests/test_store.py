"""The warehouse manifest: what readers see after replace, bucket and append
writes, and that unpublished runs stay invisible."""

from ledgerflow.store import Warehouse


def rows(df):
    return sorted(tuple(r) for r in df.select("k", "v").collect())


def test_bucket_writes_override_only_their_buckets(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k string, v int, bucket int"
    wh.publish({"t": (spark.createDataFrame([("a", 1, 0), ("b", 1, 1), ("c", 1, 2)], schema), "replace")})
    wh.publish({"t": (spark.createDataFrame([("b", 2, 1)], schema), "buckets", [1])})
    assert rows(wh.read("t", schema)) == [("a", 1), ("b", 2), ("c", 1)]
    wh.publish({"t": (spark.createDataFrame([("a", 3, 0), ("d", 3, 0)], schema), "buckets", [0, 2])})
    assert rows(wh.read("t", schema)) == [("a", 3), ("b", 2), ("d", 3)]
    wh.publish({"t": (spark.createDataFrame([("z", 9, 5)], schema), "replace")})
    assert rows(wh.read("t", schema)) == [("z", 9)]


def test_appends_accumulate_until_a_full_write(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k string, v int"
    wh.publish({"h": (spark.createDataFrame([("a", 1)], schema), "append")})
    wh.publish({"h": (spark.createDataFrame([("b", 2)], schema), "append")})
    assert rows(wh.read("h", schema)) == [("a", 1), ("b", 2)]
    wh.publish({"h": (spark.createDataFrame([("c", 3)], schema), "replace")})
    wh.publish({"h": (spark.createDataFrame([("d", 4)], schema), "append")})
    assert rows(wh.read("h", schema)) == [("c", 3), ("d", 4)]


def test_unpublished_run_is_invisible(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k string, v int"
    wh.publish({"h": (spark.createDataFrame([("a", 1)], schema), "append")})
    # A run whose data landed but whose manifest entry was never written.
    spark.createDataFrame([("x", 9)], schema).write.parquet(f"{scratch}/h/run=2")
    assert rows(wh.read("h", schema)) == [("a", 1)]
    assert wh.read("missing", schema).count() == 0


def test_run_after_an_interrupted_run_skips_its_leftovers(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k string, v int"
    wh.publish({"h": (spark.createDataFrame([("a", 1)], schema), "append")})
    # Leftover of a run that stopped before publishing (made up for the test).
    spark.createDataFrame([("x", 9)], schema).write.parquet(f"{scratch}/h/run=2")
    run = wh.publish({"h": (spark.createDataFrame([("b", 2)], schema), "append")})
    assert run == 3
    assert rows(wh.read("h", schema)) == [("a", 1), ("b", 2)]


def test_purged_rows_stay_hidden_and_their_value_can_be_used_again(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = "k string, v int, bucket int"
    wh.publish({"t": (spark.createDataFrame([("a", 1, 0), ("b", 2, 1), (None, None, 1)], schema), "replace")})
    wh.publish({"t": (spark.createDataFrame([("c", 2, 1), ("d", 3, 1)], schema), "append")})
    run = wh.purge({"t": ("v", [2, 7])})
    left = [("a", 1), ("d", 3), (None, None)]
    for store in (wh, Warehouse(spark, scratch)):
        assert sorted(map(tuple, store.read("t", schema).select("k", "v").collect()), key=str) == sorted(left, key=str)
    wh.publish({"t": (spark.createDataFrame([("e", 2, 1)], schema), "append")})
    assert rows(wh.read("t", schema).where("k is not null")) == [("a", 1), ("d", 3), ("e", 2)]
    wh.publish({"t": (wh.read("t", schema).where("bucket = 1"), "buckets", [1])})
    assert ("b", 2) not in rows(wh.read("t", schema).where("k is not null"))
    assert wh.last_run() == run + 2
    wh.purge({"new": ("v", [1])})
    assert wh.read("new", schema).count() == 0


def test_writing_buckets_shuffles_no_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows_of_one_bucket = spark.range(0, 100, 1, 4).selectExpr("id AS k", "id AS v", "0 AS bucket")
    wh.publish({"t": (rows_of_one_bucket, "replace")})
    stored = wh.read("t", "k bigint, v bigint, bucket int")
    assert len(stored.inputFiles()) == 4 and stored.count() == 100


def test_joins_with_an_unpublished_table_shuffle_nothing(spark, scratch, capsys):
    new = spark.range(100).selectExpr("id AS k")
    for how in ("inner", "left_anti"):
        new.join(Warehouse(spark, scratch).read("t", "k bigint, v int"), "k", how).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Exchange" not in plans
