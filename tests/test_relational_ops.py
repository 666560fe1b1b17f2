"""Semantics of the small operators: pattern filters, first-match
lookups, consecutive ids across partitions, defaults and domain checks."""

from pyspark.sql import functions as F

from opsframe.operators.constraints import TableSpec, assign_ids, check_domains, check_unique, fill_defaults
from opsframe.operators.edits import update_where
from opsframe.operators.relational import count_related, filter_pattern, find_one, table_census
from opsframe.sources.tables import SCHEMAS


def _df(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, None, 30), (4, "a", 40)],
                                 "id long, k string, v int")


def test_patterns_and_first_match(spark):
    df = _df(spark)
    assert sorted(r.id for r in filter_pattern(df, "k", glob="a*").collect()) == [1, 4]
    assert [r.id for r in find_one(df, F.col("k") == "a", "id").collect()] == [1]
    assert find_one(df, F.col("k") == "zz", "id").count() == 0


def test_update_where_reads_old_row(spark):
    df = _df(spark)
    out = update_where(df, {"v": F.col("v") * 2, "k": F.lit("z")}, F.col("v") > 15)
    assert sorted((r.id, r.k, r.v) for r in out.collect()) == [(1, "a", 10), (2, "b", None), (3, "z", 60),
                                                              (4, "z", 80)]


def test_counts_keep_parents_without_children(spark):
    parent = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3")], "pid long, name string")
    child = spark.createDataFrame([(10, 1), (11, 1), (11, 1), (12, 2), (13, None)], "cid long, pid long")
    counts = {r.pid: r.n for r in count_related(parent, child, "pid", "pid", "cid", ["name"], "n").collect()}
    assert counts == {1: 2, 2: 1, 3: 0}


def test_census_keeps_repeats(spark):
    df = _df(spark)
    rows = {r.table_name: r.row_count for r in table_census({"T": df.unionAll(df), "U": df.limit(0)}).collect()}
    assert rows == {"T": 8, "U": 0}


def test_assign_ids_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("order_key")).repartition(13)
    ids = assign_ids(df, ["order_key"], "id", start=101).orderBy("order_key").collect()
    assert [r.id for r in ids] == list(range(101, 5101))


def test_defaults_fill_only_missing_columns(spark):
    df = spark.createDataFrame([("a@x", None)], "email string, status string")
    out = fill_defaults(df, {"status": "pending", "created_at": "now"}).first()
    assert out.status is None and out.created_at is not None


def test_domain_and_unique_checks(spark):
    spec = TableSpec(name="t", schema=SCHEMAS["classes"], key="class_id", not_null=("class_name",),
                     max_length={"class_name": 3}, allowed_values={"direction": ("Mathematics",)})
    df = spark.createDataFrame([(1, None, 1, "Mathematics"), (2, "LONG", 1, "math"), (2, "ok", 1, None)],
                               SCHEMAS["classes"])
    found = sorted(tuple(r) for r in check_domains(df, spec).collect())
    assert found == [(1, "class_name", "not_null"), (2, "class_name", "max_length"),
                     (2, "direction", "allowed_values")]
    assert [(r.key_value, r.rule) for r in check_unique(df, ["class_id"]).collect()] == [(2, "unique")]
