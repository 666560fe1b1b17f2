"""School jobs on a hand-built registry: four institutions, six classes, six
children and seven parents, plus the odd rows a real load meets. Names and
addresses are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from opsframe.sources.snapshots import snapshot_backup, snapshot_restore
from opsframe.plans import school


def _registry():
    inst = [(1, "Oakfield School", "School", "1 Elm Road"),
            (2, "Riverside School", "School", "2 Mill Lane"),
            (3, "Little Acorns", "Kindergarten", "3 Hill Street"),
            (4, "Northgate School", "School", "4 Park Avenue"),
            (5, "Empty Hall", "School", "5 Quiet Way"),            # no classes, no children
            (6, "Oakfield School", "School", "1 Elm Road")]        # same name and address as 1
    classes = [(1, "1-A", 1, "Mathematics"), (2, "2-B", 1, "Biology and Chemistry"),
               (3, "3-C", 2, "Language Studies"), (4, "Sunflowers", 3, "Language Studies"),
               (5, "5-A", 4, "Mathematics"), (6, "6-B", 4, "Mathematics")]
    d = dt.date(2015, 1, 1)
    children = [(1, "Ann", "Lee", d, 2022, 7, 1, 1), (2, "Bo", "Kim", d, 2019, 12, 1, 2),
                (3, "Cy", "Ng", d, 2020, 10, 2, 3), (4, "Di", "Oh", d, 2024, 4, 3, 4),
                (5, "Ed", "Po", d, 2015, 15, 4, 5), (6, "Fay", "Qi", d, 2017, 13, 4, 6),
                (6, "Fay", "Qi", d, 2017, 13, 4, 6),                   # exact repeat
                (7, "Gus", "Ru", d, 2018, 9, 1, 5)]                    # class 5 belongs to institution 4
    fee = Decimal
    parents = [(1, "Hal", "Lee", 1, fee("5000.00")), (2, "Ivy", "Lee", 1, fee("5000.00")),
               (3, "Jo", "Kim", 2, fee("4500.00")), (4, "Kai", "Ng", 3, fee("6000.00")),
               (5, "Lu", "Oh", 4, fee("3500.00")), (6, "Mo", "Po", 5, fee("7000.00")),
               (7, "Nia", "Qi", 6, fee("7000.00")),
               (8, "Oz", "Xu", 99, fee("100000000.00"))]               # orphan and an out-of-range fee
    return dict(institutions=inst, classes=classes, children=children, parents=parents)


@pytest.fixture
def registry(tables):
    return tables(**_registry())


def test_counts_include_empty_and_twin_institutions(spark, registry):
    rows = {r.institution_id: r.children_count
            for r in school.school_institution_child_counts(spark, registry).collect()}
    assert rows == {1: 3, 2: 1, 3: 1, 4: 2, 5: 0, 6: 0}


def test_class_sizes_count_repeated_child_once(spark, registry):
    rows = {r.class_id: r.children_count for r in school.class_sizes(spark, registry).collect()}
    assert rows == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 1}


def test_roster_uses_childs_own_institution(spark, registry):
    rows = {r.child_id: r.institution_name for r in school.school_children_roster(spark, registry).collect()}
    assert len(rows) == 7 and rows[7] == "Oakfield School"


def test_parent_fees_repeat_child_and_drop_orphans(spark, registry):
    rows = school.school_parent_fees(spark, registry).collect()
    assert len(rows) == 7
    assert sorted(r.parent_id for r in rows if r.child_first_name == "Ann") == [1, 2]


def test_mismatch_and_census(spark, registry):
    mism = school.children_class_mismatch(spark, registry).collect()
    assert [(r.child_id, r.child_institution_id, r.class_institution_id) for r in mism] == [(7, 1, 4)]
    census = {r.table_name: r.row_count for r in school.school_table_census(spark, registry).collect()}
    assert census == {"Institutions": 6, "Classes": 6, "Children": 8, "Parents": 8}


def test_load_reports_and_refuses(spark, registry, scratch):
    out = f"{scratch}/load"
    found = {(r.table_name, r.key_value, r.column_name, r.rule)
             for r in school.school_load(spark, registry, out=out).collect()}
    assert ("children", 6, "child_id", "unique") in found
    assert ("parents", 8, "child_id", "foreign_key") in found
    assert ("parents", 8, "tuition_fee", "decimal_range") in found
    assert not any(t in ("institutions", "classes") for t, *_ in found)
    stored = spark.read.parquet(f"{out}/institutions")
    assert stored.count() == 6
    with pytest.raises(Exception):
        spark.read.parquet(f"{out}/children").count()


def test_load_flags_length_enum_and_nulls(spark, tables):
    reg = _registry()
    reg["institutions"] = reg["institutions"] + [(7, "X" * 101, "Lyceum", None)]
    reg["classes"] = reg["classes"] + [(7, "C" * 51, 7, "mathematics")]
    root = tables(**reg)
    found = {(r.table_name, r.key_value, r.column_name, r.rule) for r in school.school_load(spark, root).collect()}
    assert {("institutions", 7, "institution_name", "max_length"),
            ("institutions", 7, "institution_type", "allowed_values"),
            ("institutions", 7, "address", "not_null"),
            ("classes", 7, "class_name", "max_length"),
            ("classes", 7, "direction", "allowed_values")} <= found


def test_anonymized_report(spark, registry, scratch):
    rows = school.school_anonymized_report(spark, registry, out=f"{scratch}/anon", seed=7).collect()
    assert len(rows) == 7
    ann = sorted(r.parent_name for r in rows if r.child_lastname == "Anonymous1")
    assert ann == ["Parent1", "Parent2"]
    assert all(r.child_name == "Child" and r.institution_name.startswith("Institution") for r in rows)
    assert all(Decimal("4000.00") <= r.tuition_fee <= Decimal("6000.00") for r in rows)
    # the original tables are untouched
    assert {r.first_name for r in spark.read.parquet(f"{registry}/children.parquet").collect()} >= {"Ann"}


def test_mask_parents_seeded_and_independent_of_old_fee(spark, registry):
    a = {r.parent_id: r.tuition_fee for r in school.mask_parents(spark, registry, seed=3).collect()}
    b = {r.parent_id: r.tuition_fee for r in school.mask_parents(spark, registry, seed=3).collect()}
    assert a == b and len(a) == 8
    assert all(Decimal("4000") <= v <= Decimal("6000") for v in a.values())
    names = {r.parent_id: (r.first_name, r.last_name) for r in school.mask_parents(spark, registry).collect()}
    assert names[8] == ("Parent8", "Anonymous")


def test_mask_institutions_unique_names(spark, registry):
    rows = school.mask_institutions(spark, registry).collect()
    assert len({r.institution_name for r in rows}) == len(rows)
    assert {r.address for r in rows if r.institution_id == 3} == {"Address 3"}


def test_snapshot_backup_and_restore(spark, registry, scratch):
    at = dt.datetime(2026, 6, 30, 23, 59, 58, tzinfo=dt.timezone.utc)
    manifest = school.school_snapshot_backup(spark, registry, at=at, out=f"{scratch}/snap").collect()
    assert {r.snapshot_name for r in manifest} == {"backup_2026-06-30_23-59-58"}
    assert {r.table_name: r.row_count for r in manifest}["children"] == 8
    check = school.school_snapshot_restore(spark, registry, at=at, out=f"{scratch}/snap2").collect()
    assert len(check) == 4 and all(r.matches and r.expected_rows == r.restored_rows for r in check)


def test_restore_notices_one_changed_or_repeated_row(spark, scratch):
    rows = [(1, "a", None, {"k": 1}), (1, "a", None, {"k": 1}), (2, None, "a", {}), (None, None, None, None)]

    def table(rows):
        return spark.createDataFrame(rows, "id long, x string, y string, z map<string,int>")

    changed = {"same": rows[::-1], "moved": [*rows[:2], (2, "a", None, {}), rows[3]], "fewer": rows[1:], "other copy": [rows[0], rows[2], rows[2], rows[3]]}
    snapshot_backup({name: table(rows) for name in changed}, scratch, at=dt.datetime(2026, 6, 1))
    for name, stored in changed.items():
        table(stored).write.mode("overwrite").parquet(f"{scratch}/backup_2026-06-01_00-00-00/{name}")
    checks = snapshot_restore(spark, f"{scratch}/backup_2026-06-01_00-00-00", f"{scratch}/restored").collect()
    assert {r.table_name: r.matches for r in checks} == {name: name == "same" for name in changed}


def test_enrolment_is_whole_or_nothing_and_loads_once(spark, registry, scratch):
    first = {(r.class_id, r.year_of_entry): r for r in school.school_enrolment_load(spark, registry, out=scratch).collect()}
    loaded = {key for key, r in first.items() if r.loaded}
    assert loaded and loaded != set(first)
    stored = {name: school.read_registry(spark, f"{scratch}/registry", name) for name in ("children", "parents")}
    rows = {name: table.count() for name, table in stored.items()}
    assert rows == {name: sum(first[key][name] for key in loaded) for name in rows}
    assert {(r.class_id, r.year_of_entry) for r in stored["children"].collect()} == loaded
    assert stored["parents"].join(stored["children"], "child_id", "left_anti").isEmpty()
    again = school.school_enrolment_load(spark, registry, out=scratch).collect()
    assert not any(r.loaded for r in again)
    assert {name: school.read_registry(spark, f"{scratch}/registry", name).count() for name in rows} == rows


def test_restore_without_manifest_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        snapshot_restore(spark, f"{scratch}/nothing-here", f"{scratch}/target")
