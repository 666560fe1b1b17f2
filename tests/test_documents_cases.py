"""Typed predicates over schemaless documents, first-match edits and request validation."""
from opsframe.operators.edits import insert_if_absent, kv_latest


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([("a@x", 1)], "email string, row_id long")
    rows = spark.createDataFrame([("a@x", 5), ("b@x", 7), ("b@x", 6), ("A@x", 8), (None, 9)],
                                 "email string, row_id long")
    new = insert_if_absent(target, rows, ["email"], "row_id")
    assert sorted(tuple(r) for r in new.collect()) == [("A@x", 8), ("b@x", 6)]
    again = insert_if_absent(target.unionByName(new), rows, ["email"], "row_id")
    assert again.count() == 0


def test_kv_latest_takes_last_write(spark):
    writes = spark.createDataFrame([("k", "1", 1), ("k", "2", 3), ("j", "x", 2), ("k", "3", 2)],
                                   "key string, value string, seq long")
    assert {r.key: r.value for r in kv_latest(writes, "key", "value", "seq").collect()} == {"k": "2", "j": "x"}
