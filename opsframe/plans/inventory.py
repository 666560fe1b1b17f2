"""Inventory jobs over the resource observation log: current state, role groups,
effective tags, base-image selection, template drift and tag-key clashes.

Observations arrive out of order and may repeat; every job starts from the
latest observation of each resource.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions.maps import case_clashes, merge_tags
from opsframe.operators.inventory import current_state, drift_diff, drift_status, inventory_groups
from opsframe.operators.relational import filter_pattern
from opsframe.session import use_utc
from opsframe.sources.tables import read_table

_CURRENT_SQL = """(SELECT * FROM resources
   QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY observed_at DESC) = 1)"""


def current_resources(spark: SparkSession, root: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Latest observation of every resource, deleted ones included.

    With ``columns``, only those are carried through the latest-row aggregate,
    so the scan reads nothing else.
    """
    use_utc(spark)
    res = read_table(spark, root, "resources")
    if columns is not None:
        res = res.select("resource_id", "observed_at", *[c for c in columns if c not in ("resource_id", "observed_at")])
    return current_state(res, "resource_id", "observed_at")


def resource_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current kind, name and state of each resource with its count of distinct observations."""
    use_utc(spark)
    res = read_table(spark, root, "resources").select("resource_id", "kind", "name", "state", "observed_at")
    return current_state(res, "resource_id", "observed_at", "observations") \
        .select("resource_id", "kind", "name", "state", "observed_at", "observations")


RESOURCE_CURRENT_STATE_SQL = """
SELECT resource_id, arg_max(kind, observed_at) AS kind, arg_max(name, observed_at) AS name,
       arg_max(state, observed_at) AS state, max(observed_at) AS observed_at, count(DISTINCT observed_at) AS observations
FROM resources GROUP BY resource_id
"""


def resources_by_kind_state(spark: SparkSession, root: str) -> DataFrame:
    """Current resources counted per kind and state."""
    return (current_resources(spark, root, ("kind", "state")).groupBy("kind", "state")
            .agg(F.count(F.lit(1)).alias("resources")))


RESOURCES_BY_KIND_STATE_SQL = f"SELECT kind, state, count(*) AS resources FROM {_CURRENT_SQL} GROUP BY ALL"


def inventory_role_groups(spark: SparkSession, root: str) -> DataFrame:
    """Running instances with ``Ansible=true`` grouped as ``role_<Role>``."""
    instances = current_resources(spark, root, ("kind", "state", "tags")).where(F.col("kind") == "instance")
    filters = [F.col("state") == "running", F.try_element_at("tags", F.lit("Ansible")) == "true"]
    return inventory_groups(instances, "resource_id", "Role", "role_", filters)


INVENTORY_ROLE_GROUPS_SQL = f"""
SELECT 'role_' || tags['Role'] AS group_name, list_sort(list(resource_id)) AS hosts, count(*) AS host_count
FROM {_CURRENT_SQL} WHERE kind = 'instance' AND state = 'running' AND tags['Ansible'] = 'true' AND tags['Role'] IS NOT NULL
GROUP BY 1
"""


def merged_resource_tags(spark: SparkSession, root: str) -> DataFrame:
    """Effective tags: provider defaults overlaid by the resource's own tags."""
    return (current_resources(spark, root, ("tags", "default_tags"))
            .select("resource_id", merge_tags("default_tags", "tags").alias("tags")))


MERGED_RESOURCE_TAGS_SQL = f"""
SELECT resource_id, map_concat(default_tags, coalesce(tags, MAP {{}})) AS tags FROM {_CURRENT_SQL}
"""

# Image filter: the trusted owner account and the name pattern of the base image family.
IMAGE_OWNER = "100000000017"
IMAGE_NAME_GLOB = "osbase-noble-amd64-*"


def latest_base_image(spark: SparkSession, root: str, owner: str = IMAGE_OWNER,
                      name_glob: str = IMAGE_NAME_GLOB) -> DataFrame:
    """The newest matching image from the trusted owner (ties by greatest id), or no row."""
    images = current_resources(spark, root, ("kind", "owner", "state", "name", "created_at")).where(
        (F.col("kind") == "image") & (F.col("owner") == owner) & (F.col("state") != "deleted"))
    return (filter_pattern(images, "name", glob=name_glob)
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("resource_id").desc())
            .limit(1).select("resource_id", "name", "created_at"))


LATEST_BASE_IMAGE_SQL = f"""
SELECT resource_id, name, created_at FROM {_CURRENT_SQL}
WHERE kind = 'image' AND owner = '100000000017' AND state <> 'deleted' AND name LIKE 'osbase-noble-amd64-%'
ORDER BY created_at DESC NULLS LAST, resource_id DESC LIMIT 1
"""


def _drift(spark: SparkSession, root: str) -> DataFrame:
    managed = current_resources(spark, root, ("kind", "state", "tags", "props", "declared")) \
        .where(F.col("declared").isNotNull())
    return drift_diff(managed).withColumn("drift_status", drift_status(F.col("state"), F.col("drifted")))


def stack_drift_status(spark: SparkSession, root: str) -> DataFrame:
    """``IN_SYNC``, ``MODIFIED`` or ``DELETED`` for each template-managed resource."""
    return _drift(spark, root).select("resource_id", "kind", "drift_status",
                                      F.size("drifted").cast("int").alias("differing"))


_DRIFT_SQL = f"""(SELECT resource_id, kind, state, e.key AS property, e.value AS expected,
     CASE WHEN starts_with(e.key, 'tag:') THEN tags[substr(e.key, 5)] ELSE props[e.key] END AS actual
   FROM (SELECT *, unnest(map_entries(declared)) AS e FROM {_CURRENT_SQL} WHERE declared IS NOT NULL)) AS d"""

STACK_DRIFT_STATUS_SQL = f"""
SELECT r.resource_id, r.kind,
       CASE WHEN r.state = 'deleted' THEN 'DELETED' WHEN coalesce(n, 0) > 0 THEN 'MODIFIED' ELSE 'IN_SYNC' END AS drift_status,
       CAST(coalesce(n, 0) AS INT) AS differing
FROM {_CURRENT_SQL} r
LEFT JOIN (SELECT resource_id, count(*) AS n FROM {_DRIFT_SQL}
           WHERE actual IS NULL OR actual IS DISTINCT FROM expected GROUP BY resource_id) x USING (resource_id)
WHERE r.declared IS NOT NULL
"""


def stack_drift_properties(spark: SparkSession, root: str) -> DataFrame:
    """Each differing declared property of modified resources, expected against current."""
    modified = _drift(spark, root).where(F.col("drift_status") == "MODIFIED")
    entries = modified.select("resource_id", "drifted_actual",
                              F.explode("drifted").alias("property", "expected"))
    return entries.select("resource_id", "property", "expected",
                          F.try_element_at("drifted_actual", F.col("property")).alias("actual"))


STACK_DRIFT_PROPERTIES_SQL = f"""
SELECT resource_id, property, expected, actual FROM {_DRIFT_SQL}
WHERE state <> 'deleted' AND (actual IS NULL OR actual IS DISTINCT FROM expected)
"""


def resource_tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tag keys of a resource that differ only in letter case, grouped by their lower-case form."""
    clashes = current_resources(spark, root, ("tags",)).where(F.col("tags").isNotNull()) \
        .select("resource_id", F.explode(case_clashes("tags")).alias("c"))
    return clashes.select("resource_id", "c.key_lower", "c.keys")


RESOURCE_TAG_CONFLICTS_SQL = f"""
SELECT resource_id, lower(k) AS key_lower, list_sort(list(k)) AS keys
FROM (SELECT resource_id, unnest(map_keys(tags)) AS k FROM {_CURRENT_SQL} WHERE tags IS NOT NULL)
GROUP BY resource_id, lower(k) HAVING count(*) >= 2
"""


def instance_hours_daily(spark: SparkSession, root: str, until: str = "2026-07-01") -> DataFrame:
    """Hours that instances ran per account, instance type and UTC day; each observation holds until the resource's next one."""
    use_utc(spark)
    end = F.lit(until).cast("timestamp")
    seen = (read_table(spark, root, "resources").dropDuplicates(["resource_id", "observed_at"])
            .select("resource_id", "observed_at", "kind", "state", "owner", F.col("props")["instance_type"].alias("instance_type")))
    following = F.lead("observed_at").over(Window.partitionBy("resource_id").orderBy("observed_at"))
    ran = (seen.withColumn("_end", F.least(F.coalesce(following, end), end))
           .where((F.col("kind") == "instance") & (F.col("state") == "running") & (F.col("observed_at") < F.col("_end"))))
    last = F.to_date(F.timestamp_micros(F.unix_micros("_end") - 1))
    days = ran.withColumn("day", F.explode(F.sequence(F.to_date("observed_at"), last)))
    midnight, next_midnight = (F.unix_micros(F.date_add("day", n).cast("timestamp")) for n in (0, 1))
    micros = F.least(F.unix_micros("_end"), next_midnight) - F.greatest(F.unix_micros("observed_at"), midnight)
    return (days.groupBy("owner", "instance_type", "day", "resource_id").agg(F.sum(micros).alias("_micros"))
            .groupBy("owner", "instance_type", "day").agg(F.count(F.lit(1)).alias("instances"), (F.sum("_micros") / 3_600_000_000).alias("hours")))


INSTANCE_HOURS_DAILY_SQL = """
WITH seen AS (SELECT DISTINCT ON (resource_id, observed_at) * FROM resources),
ran AS (SELECT *, least(coalesce(lead(observed_at) OVER (PARTITION BY resource_id ORDER BY observed_at), TIMESTAMPTZ '2026-07-01 00:00:00+00'),
                        TIMESTAMPTZ '2026-07-01 00:00:00+00') AS until FROM seen),
days AS (SELECT DATE '2026-05-25' + CAST(i AS INT) AS day FROM range(40) t(i))
SELECT owner, props['instance_type'] AS instance_type, day, count(DISTINCT resource_id) AS instances,
       sum(epoch_us(least(until, CAST(day + 1 AS TIMESTAMPTZ))) - epoch_us(greatest(observed_at, CAST(day AS TIMESTAMPTZ)))) / 3600000000 AS hours
FROM ran JOIN days ON CAST(day AS TIMESTAMPTZ) < until AND CAST(day + 1 AS TIMESTAMPTZ) > observed_at
WHERE kind = 'instance' AND state = 'running' AND observed_at < until
GROUP BY owner, instance_type, day
"""


def resource_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of equal state in each resource's observations, with their begin, end and length."""
    use_utc(spark)
    seen = read_table(spark, root, "resources").select("resource_id", "observed_at", "state").distinct()
    order = Window.partitionBy("resource_id").orderBy("observed_at")
    numbered = seen.select("*", F.row_number().over(order).alias("_n"), F.lag("state").over(order).alias("_before"),
                           F.count(F.lit(1)).over(Window.partitionBy("resource_id")).alias("_all"))
    starts = numbered.where((F.col("_n") == 1) | ~F.col("state").eqNullSafe(F.col("_before")))
    return starts.select("resource_id", "state", F.col("observed_at").alias("valid_from"),
                         F.lead("observed_at").over(order).alias("valid_to"),
                         (F.coalesce(F.lead("_n").over(order), F.col("_all") + 1) - F.col("_n")).cast("bigint").alias("observations"))
