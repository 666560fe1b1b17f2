"""Declared schemas of the operational tables and a typed reader (``table_scan``).

Reading with a declared schema keeps type drift in the files from silently
changing the jobs, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MAP = T.MapType(T.StringType(), T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    "institutions": T.StructType([
        T.StructField("institution_id", T.LongType()),
        T.StructField("institution_name", T.StringType()),
        T.StructField("institution_type", T.StringType()),
        T.StructField("address", T.StringType()),
    ]),
    "classes": T.StructType([
        T.StructField("class_id", T.LongType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("institution_id", T.LongType()),
        T.StructField("direction", T.StringType()),
    ]),
    "children": T.StructType([
        T.StructField("child_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("year_of_entry", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("institution_id", T.LongType()),
        T.StructField("class_id", T.LongType()),
    ]),
    "parents": T.StructType([
        T.StructField("parent_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("child_id", T.LongType()),
        T.StructField("tuition_fee", T.DecimalType(12, 2)),
    ]),
    "form_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("priority", T.StringType()),
    ]),
    "gym_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "log_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("labels", _MAP),
        T.StructField("shipped_at", T.TimestampType()),
    ]),
    "metric_samples": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "probe_results": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("target", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("http_code", T.IntegerType()),
        T.StructField("duration_ms", T.IntegerType()),
    ]),
    "host_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("load1", T.DoubleType()),
        T.StructField("mem_total", T.LongType()),
        T.StructField("mem_used", T.LongType()),
        T.StructField("disk_pct", T.IntegerType()),
        T.StructField("processes", T.ArrayType(T.StructType([
            T.StructField("pid", T.IntegerType()),
            T.StructField("user", T.StringType()),
            T.StructField("command", T.StringType()),
            T.StructField("cpu", T.DoubleType()),
            T.StructField("mem", T.DoubleType()),
        ]))),
    ]),
    "net_flows": T.StructType([
        T.StructField("flow_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("packets", T.LongType()),
    ]),
    "resources": T.StructType([
        T.StructField("resource_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cidr", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("tags", _MAP),
        T.StructField("default_tags", _MAP),
        T.StructField("declared", _MAP),
        T.StructField("props", _MAP),
    ]),
    "conversations": T.StructType([
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table (``SELECT *``); with a schema, types are fixed, not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return table_scan(spark, table_path(root, name), SCHEMAS.get(name))
