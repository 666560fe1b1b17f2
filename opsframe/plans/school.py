"""School registry jobs: load with constraints, reports, pseudonymised copies,
snapshots and restores over institutions, classes, children and parents.

Children and parents may hold exact repeated rows (equal in their first
column); reports count each repeated row once.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.operators.constraints import (ForeignKey, TableSpec, cast_to_spec,
                                            refused_batches, validate_table)
from opsframe.operators.masking import (constant, prefixed_id, pseudonymize,
                                        randomize_amount)
from opsframe.operators.ordered import null_safe_join
from opsframe.operators.relational import count_related, table_census
from opsframe.session import materialize, run_concurrently, run_folder, use_utc
from opsframe.sources.snapshots import snapshot_backup, snapshot_restore
from opsframe.sources.tables import SCHEMAS, read_table
from opsframe.sources.versions import latest_version, publish, read_version, schema_text, write_parts

SCHOOL_TABLES = ("institutions", "classes", "children", "parents")

# Declared constraints of the school schema (lengths in characters).
SPECS = {
    "institutions": TableSpec(
        name="institutions", key="institution_id",
        schema=SCHEMAS["institutions"],
        not_null=("institution_id", "institution_name", "institution_type", "address"),
        max_length={"institution_name": 100, "address": 255},
        allowed_values={"institution_type": ("School", "Kindergarten")}),
    "classes": TableSpec(
        name="classes", key="class_id",
        schema=SCHEMAS["classes"],
        not_null=("class_id", "class_name", "institution_id", "direction"),
        max_length={"class_name": 50},
        allowed_values={"direction": ("Mathematics", "Biology and Chemistry", "Language Studies")},
        foreign_keys=(ForeignKey("institution_id", "institutions", "institution_id"),)),
    "children": TableSpec(
        name="children", key="child_id",
        schema=SCHEMAS["children"],
        not_null=("child_id", "first_name", "last_name", "birth_date", "year_of_entry", "age",
                  "institution_id", "class_id"),
        max_length={"first_name": 50, "last_name": 50},
        foreign_keys=(ForeignKey("institution_id", "institutions", "institution_id"),
                      ForeignKey("class_id", "classes", "class_id"))),
    "parents": TableSpec(
        name="parents", key="parent_id",
        schema=T.StructType([f if f.name != "tuition_fee" else T.StructField("tuition_fee", T.DecimalType(10, 2))
                             for f in SCHEMAS["parents"].fields]),
        not_null=("parent_id", "first_name", "last_name", "child_id", "tuition_fee"),
        max_length={"first_name": 50, "last_name": 50},
        decimal={"tuition_fee": (10, 2)},
        foreign_keys=(ForeignKey("child_id", "children", "child_id"),)),
}


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: read_table(spark, root, name) for name in SCHOOL_TABLES}


def _children(spark, root) -> DataFrame:
    # Rows equal in child_id are exact copies, so the key alone deduplicates.
    return read_table(spark, root, "children").dropDuplicates(["child_id"])


# -- load ------------------------------------------------------------------------

def school_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the four raw tables, store the clean ones typed, report every violation.

    A table with any violation is refused whole. Foreign keys are checked
    against the parent tables as given. The report is written first and the
    decision for each table is read from it.
    """
    tables = _tables(spark, root)
    out = out or run_folder(spark, "school_load")
    report = None
    for name in SCHOOL_TABLES:
        part = validate_table(tables[name], SPECS[name], tables)
        report = part if report is None else report.unionByName(part)
    report.write.mode("errorifexists").parquet(f"{out}/_violations")
    stored = spark.read.parquet(f"{out}/_violations")
    refused = {r.table_name for r in stored.select("table_name").distinct().collect()}
    run_concurrently([
        (lambda n=name: cast_to_spec(tables[n], SPECS[n]).write.mode("errorifexists").parquet(f"{out}/{n}"))
        for name in SCHOOL_TABLES if name not in refused])
    return stored


def school_enrolment_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the yearly intake of each class, children with their parents, to the stored registry.

    An intake with any violation is refused whole, as is one whose ids are stored already, so sending it again adds nothing. The
    accepted intakes are published together for both tables: readers see all of their rows or none. Returns
    one row per intake with its numbers of rows and whether it was ``loaded``.
    """
    tables, intake = _tables(spark, root), ["class_id", "year_of_entry"]
    registry = f"{out or run_folder(spark, 'school_enrolment')}/registry"
    before = latest_version(spark, registry)
    children = tables["children"]
    of_child = children.select("child_id", *intake).distinct()
    parents = tables["parents"].join(of_child, "child_id")
    batches = {"children": children, "parents": parents}
    # The child that a parent names comes with the same intake.
    specs = {"children": SPECS["children"], "parents": replace(SPECS["parents"], foreign_keys=())}
    refused = [refused_batches(rows, specs[name], intake, tables, read_registry(spark, registry, name)) for name, rows in batches.items()]
    refused = refused[0].unionByName(refused[1]).distinct().withColumn("refused", F.lit(True))
    sizes = null_safe_join(children.groupBy(*intake).agg(F.count(F.lit(1)).alias("children")),
                           parents.groupBy(*intake).agg(F.count(F.lit(1)).alias("parents")), intake, "left")
    result = materialize(null_safe_join(sizes, refused, intake, "left")
                         .select(*intake, "children", F.coalesce("parents", F.lit(0)).alias("parents"), F.col("refused").isNull().alias("loaded")), "enrolment")
    accepted = result.where("loaded").select(*intake)
    new = [part for name, rows in batches.items()
           for part in write_parts(cast_to_spec(null_safe_join(rows, accepted, intake, "left_semi"), SPECS[name]).withColumn("section", F.lit(name)), registry)]
    if new:
        publish(spark, registry, before, [*before.parts, *new])
    return result


def read_registry(spark: SparkSession, registry: str, table: str) -> DataFrame:
    """The stored ``children`` or ``parents`` of a registry that enrolments were loaded into."""
    return read_version(spark, registry, schema_text(SPECS[table].schema), sections=[table]).drop("section")


SCHOOL_ENROLMENT_LOAD_SQL = """
WITH child AS (SELECT DISTINCT child_id, class_id, year_of_entry FROM children),
enrolled AS (SELECT parents.*, class_id, year_of_entry FROM parents JOIN child USING (child_id)),
broken AS (
  SELECT class_id, year_of_entry FROM children
  WHERE child_id IS NULL OR first_name IS NULL OR last_name IS NULL OR birth_date IS NULL OR age IS NULL OR institution_id IS NULL
     OR length(first_name) > 50 OR length(last_name) > 50
     OR institution_id NOT IN (SELECT institution_id FROM institutions) OR class_id NOT IN (SELECT class_id FROM classes)
  UNION ALL SELECT class_id, year_of_entry FROM children GROUP BY class_id, year_of_entry, child_id HAVING count(*) > 1
  UNION ALL SELECT class_id, year_of_entry FROM enrolled
  WHERE parent_id IS NULL OR first_name IS NULL OR last_name IS NULL OR tuition_fee IS NULL
     OR length(first_name) > 50 OR length(last_name) > 50 OR abs(tuition_fee) >= 100000000
  UNION ALL SELECT class_id, year_of_entry FROM enrolled GROUP BY class_id, year_of_entry, parent_id HAVING count(*) > 1)
SELECT class_id, year_of_entry, count(*) AS children,
       (SELECT count(*) FROM enrolled e WHERE e.class_id = c.class_id AND e.year_of_entry = c.year_of_entry) AS parents,
       (class_id, year_of_entry) NOT IN (SELECT (class_id, year_of_entry) FROM broken) AS loaded
FROM children c GROUP BY class_id, year_of_entry
"""


SCHOOL_LOAD_SQL = """
WITH findings AS (
  SELECT 'institutions' AS table_name, institution_id AS key_value, col AS column_name, 'not_null' AS rule
  FROM (SELECT institution_id, unnest([
      CASE WHEN institution_id IS NULL THEN 'institution_id' END,
      CASE WHEN institution_name IS NULL THEN 'institution_name' END,
      CASE WHEN institution_type IS NULL THEN 'institution_type' END,
      CASE WHEN address IS NULL THEN 'address' END]) AS col FROM institutions) WHERE col IS NOT NULL
  UNION ALL SELECT 'institutions', institution_id, 'institution_name', 'max_length' FROM institutions WHERE length(institution_name) > 100
  UNION ALL SELECT 'institutions', institution_id, 'address', 'max_length' FROM institutions WHERE length(address) > 255
  UNION ALL SELECT 'institutions', institution_id, 'institution_type', 'allowed_values' FROM institutions
    WHERE institution_type NOT IN ('School', 'Kindergarten')
  UNION ALL SELECT 'institutions', institution_id, 'institution_id', 'unique' FROM institutions
    WHERE institution_id IS NOT NULL GROUP BY institution_id HAVING count(*) > 1
  UNION ALL
  SELECT 'classes', class_id, col, 'not_null'
  FROM (SELECT class_id, unnest([
      CASE WHEN class_id IS NULL THEN 'class_id' END,
      CASE WHEN class_name IS NULL THEN 'class_name' END,
      CASE WHEN institution_id IS NULL THEN 'institution_id' END,
      CASE WHEN direction IS NULL THEN 'direction' END]) AS col FROM classes) WHERE col IS NOT NULL
  UNION ALL SELECT 'classes', class_id, 'class_name', 'max_length' FROM classes WHERE length(class_name) > 50
  UNION ALL SELECT 'classes', class_id, 'direction', 'allowed_values' FROM classes
    WHERE direction NOT IN ('Mathematics', 'Biology and Chemistry', 'Language Studies')
  UNION ALL SELECT 'classes', class_id, 'class_id', 'unique' FROM classes
    WHERE class_id IS NOT NULL GROUP BY class_id HAVING count(*) > 1
  UNION ALL SELECT 'classes', class_id, 'institution_id', 'foreign_key' FROM classes k
    WHERE institution_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institutions i WHERE i.institution_id = k.institution_id)
  UNION ALL
  SELECT 'children', child_id, col, 'not_null'
  FROM (SELECT child_id, unnest([
      CASE WHEN child_id IS NULL THEN 'child_id' END,
      CASE WHEN first_name IS NULL THEN 'first_name' END,
      CASE WHEN last_name IS NULL THEN 'last_name' END,
      CASE WHEN birth_date IS NULL THEN 'birth_date' END,
      CASE WHEN year_of_entry IS NULL THEN 'year_of_entry' END,
      CASE WHEN age IS NULL THEN 'age' END,
      CASE WHEN institution_id IS NULL THEN 'institution_id' END,
      CASE WHEN class_id IS NULL THEN 'class_id' END]) AS col FROM children) WHERE col IS NOT NULL
  UNION ALL SELECT 'children', child_id, 'first_name', 'max_length' FROM children WHERE length(first_name) > 50
  UNION ALL SELECT 'children', child_id, 'last_name', 'max_length' FROM children WHERE length(last_name) > 50
  UNION ALL SELECT 'children', child_id, 'child_id', 'unique' FROM children
    WHERE child_id IS NOT NULL GROUP BY child_id HAVING count(*) > 1
  UNION ALL SELECT 'children', child_id, 'institution_id', 'foreign_key' FROM children c
    WHERE institution_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM institutions i WHERE i.institution_id = c.institution_id)
  UNION ALL SELECT 'children', child_id, 'class_id', 'foreign_key' FROM children c
    WHERE class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM classes k WHERE k.class_id = c.class_id)
  UNION ALL
  SELECT 'parents', parent_id, col, 'not_null'
  FROM (SELECT parent_id, unnest([
      CASE WHEN parent_id IS NULL THEN 'parent_id' END,
      CASE WHEN first_name IS NULL THEN 'first_name' END,
      CASE WHEN last_name IS NULL THEN 'last_name' END,
      CASE WHEN child_id IS NULL THEN 'child_id' END,
      CASE WHEN tuition_fee IS NULL THEN 'tuition_fee' END]) AS col FROM parents) WHERE col IS NOT NULL
  UNION ALL SELECT 'parents', parent_id, 'first_name', 'max_length' FROM parents WHERE length(first_name) > 50
  UNION ALL SELECT 'parents', parent_id, 'last_name', 'max_length' FROM parents WHERE length(last_name) > 50
  UNION ALL SELECT 'parents', parent_id, 'tuition_fee', 'decimal_range' FROM parents WHERE abs(tuition_fee) >= 100000000
  UNION ALL SELECT 'parents', parent_id, 'parent_id', 'unique' FROM parents
    WHERE parent_id IS NOT NULL GROUP BY parent_id HAVING count(*) > 1
  UNION ALL SELECT 'parents', parent_id, 'child_id', 'foreign_key' FROM parents p
    WHERE child_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM children c WHERE c.child_id = p.child_id)
)
SELECT DISTINCT table_name, key_value, column_name, rule FROM findings
"""


# -- reports -----------------------------------------------------------------------

def school_children_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each child with its own institution (never the class's) and its class.

    The lookups are joined first and the repeated child rows dropped last, so
    when the lookups are broadcast the whole job has a single shuffle.
    """
    t = _tables(spark, root)
    inst = t["institutions"].select("institution_id", "institution_name", "institution_type")
    cls = t["classes"].select("class_id", "class_name", "direction")
    return (t["children"].select("child_id", "first_name", "last_name", "age", "institution_id", "class_id")
            .join(inst, "institution_id").join(cls, "class_id")
            .dropDuplicates(["child_id"])
            .select("child_id", "first_name", "last_name", "age", "institution_name",
                    "institution_type", "class_name", "direction"))


SCHOOL_CHILDREN_ROSTER_SQL = """
SELECT DISTINCT c.child_id, c.first_name, c.last_name, c.age, i.institution_name, i.institution_type,
       k.class_name, k.direction
FROM children c
JOIN institutions i ON c.institution_id = i.institution_id
JOIN classes k ON c.class_id = k.class_id
"""


def school_parent_fees(spark: SparkSession, root: str) -> DataFrame:
    """Each parent with the child's names and the fee on the parent row; a child
    with two parents appears twice."""
    t = _tables(spark, root)
    kids = _children(spark, root).select("child_id", F.col("first_name").alias("child_first_name"),
                                         F.col("last_name").alias("child_last_name"))
    return (t["parents"].dropDuplicates(["parent_id"])
            .join(kids, "child_id")
            .select("parent_id", F.col("first_name").alias("parent_first_name"),
                    F.col("last_name").alias("parent_last_name"), "child_first_name",
                    "child_last_name", "tuition_fee"))


SCHOOL_PARENT_FEES_SQL = """
SELECT DISTINCT p.parent_id, p.first_name AS parent_first_name, p.last_name AS parent_last_name,
       c.first_name AS child_first_name, c.last_name AS child_last_name, p.tuition_fee
FROM parents p JOIN children c ON p.child_id = c.child_id
"""


def school_institution_child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Children per institution, institutions without children included with 0."""
    t = _tables(spark, root)
    return count_related(t["institutions"], t["children"], "institution_id", "institution_id",
                         "child_id", ["institution_name", "address"], "children_count")


SCHOOL_INSTITUTION_CHILD_COUNTS_SQL = """
SELECT i.institution_id, i.institution_name, i.address, count(DISTINCT c.child_id) AS children_count
FROM institutions i LEFT JOIN children c ON c.institution_id = i.institution_id
GROUP BY i.institution_id, i.institution_name, i.address
"""


def class_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Children per class with the class's direction, empty classes included."""
    t = _tables(spark, root)
    return count_related(t["classes"], t["children"], "class_id", "class_id", "child_id",
                         ["class_name", "direction"], "children_count")


CLASS_SIZES_SQL = """
SELECT k.class_id, k.class_name, k.direction, count(DISTINCT c.child_id) AS children_count
FROM classes k LEFT JOIN children c ON c.class_id = k.class_id
GROUP BY k.class_id, k.class_name, k.direction
"""


def children_class_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Children whose class belongs to another institution than the child's own."""
    t = _tables(spark, root)
    cls = t["classes"].select("class_id", F.col("institution_id").alias("class_institution_id"))
    return (t["children"].select("child_id", "class_id", F.col("institution_id").alias("child_institution_id"))
            .join(cls, "class_id")
            .where(F.col("child_institution_id") != F.col("class_institution_id"))
            .dropDuplicates(["child_id"])
            .select("child_id", "class_id", "child_institution_id", "class_institution_id"))


CHILDREN_CLASS_MISMATCH_SQL = """
SELECT DISTINCT c.child_id, c.class_id, c.institution_id AS child_institution_id,
       k.institution_id AS class_institution_id
FROM children c JOIN classes k ON c.class_id = k.class_id
WHERE c.institution_id <> k.institution_id
"""


def school_table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each school table as stored, repeats and nulls included."""
    t = _tables(spark, root)
    return table_census({"Institutions": t["institutions"], "Classes": t["classes"],
                         "Children": t["children"], "Parents": t["parents"]})


SCHOOL_TABLE_CENSUS_SQL = """
SELECT 'Institutions' AS table_name, count(*) AS row_count FROM institutions
UNION ALL SELECT 'Classes', count(*) FROM classes
UNION ALL SELECT 'Children', count(*) FROM children
UNION ALL SELECT 'Parents', count(*) FROM parents
"""


# -- pseudonymisation ----------------------------------------------------------------

CHILD_RULES = {"first_name": constant("Child"), "last_name": prefixed_id("Anonymous")}
PARENT_RULES = {"first_name": prefixed_id("Parent"), "last_name": constant("Anonymous")}
INSTITUTION_RULES = {"institution_name": prefixed_id("Institution"), "address": prefixed_id("Address ")}


def mask_children(spark: SparkSession, root: str) -> DataFrame:
    """Children with names replaced: ``Child`` and ``Anonymous<child_id>``."""
    return pseudonymize(_children(spark, root), "child_id", CHILD_RULES)


MASK_CHILDREN_SQL = """
SELECT DISTINCT child_id, 'Child' AS first_name, 'Anonymous' || child_id AS last_name, birth_date,
       year_of_entry, age, institution_id, class_id
FROM children
"""


def mask_parents(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    """Parents as ``Parent<parent_id> Anonymous`` with a fresh fee in [4000, 6000]."""
    parents = read_table(spark, root, "parents").dropDuplicates(["parent_id"])
    masked = pseudonymize(parents, "parent_id", PARENT_RULES)
    return randomize_amount(masked, "tuition_fee", "parent_id", 4000, 6000, seed=seed)


def mask_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Institutions as ``Institution<id>`` at ``Address <id>``."""
    return pseudonymize(read_table(spark, root, "institutions"), "institution_id", INSTITUTION_RULES)


MASK_INSTITUTIONS_SQL = """
SELECT institution_id, 'Institution' || institution_id AS institution_name, institution_type,
       'Address ' || institution_id AS address
FROM institutions
"""


def school_anonymized_report(spark: SparkSession, root: str, out: str | None = None,
                             seed: int | None = None) -> DataFrame:
    """Mask copies of children, parents and institutions, store them, then report
    each (child, parent) pair with the child's institution and the masked fee.

    The masked copies are written and read back, so the report joins stored
    values and the original tables stay untouched.
    """
    use_utc(spark)
    out = out or run_folder(spark, "school_anonymized")
    run_concurrently([
        lambda: mask_children(spark, root).write.mode("errorifexists").parquet(f"{out}/children"),
        lambda: mask_parents(spark, root, seed=seed).write.mode("errorifexists").parquet(f"{out}/parents"),
        lambda: mask_institutions(spark, root).write.mode("errorifexists").parquet(f"{out}/institutions"),
    ])
    kids = spark.read.parquet(f"{out}/children")
    parents = spark.read.parquet(f"{out}/parents")
    inst = spark.read.parquet(f"{out}/institutions")
    return (kids.select("child_id", "institution_id", F.col("first_name").alias("child_name"),
                        F.col("last_name").alias("child_lastname"))
            .join(inst.select("institution_id", "institution_name"), "institution_id")
            .join(parents.select("child_id", F.col("first_name").alias("parent_name"), "tuition_fee"), "child_id")
            .select("child_name", "child_lastname", "institution_name", "parent_name", "tuition_fee"))


# -- snapshots --------------------------------------------------------------------------

def school_snapshot_backup(spark: SparkSession, root: str, at: datetime | None = None,
                           out: str | None = None) -> DataFrame:
    """Write a gzip-compressed copy of the four tables named ``backup_<time>``; manifest last."""
    t = _tables(spark, root)
    out = out or run_folder(spark, "school_snapshots")
    return snapshot_backup(t, out, at or datetime.now(timezone.utc)).select("snapshot_name", "table_name", "row_count")


def school_snapshot_restore(spark: SparkSession, root: str, at: datetime | None = None,
                            out: str | None = None) -> DataFrame:
    """Back up the tables, restore the snapshot under a new name beside it and
    verify each table against the manifest and the source rows."""
    t = _tables(spark, root)
    out = out or run_folder(spark, "school_snapshots")
    manifest = snapshot_backup(t, out, at or datetime.now(timezone.utc))
    name = manifest.select("snapshot_name").first()[0]
    return snapshot_restore(spark, f"{out}/{name}", f"{out}/{name}_restored")
