"""Network jobs over flow records and the subnet inventory: firewall audit,
traffic rollups, longest-prefix subnet lookup, CIDR profiles and free-block plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.functions.net import block_size, cidr_address, cidr_prefix, network_of
from opsframe.operators.inventory import current_state
from opsframe.operators.network import Rule, cidr_profile, firewall_audit as audit_flows, route_lookup, subnet_allocate
from opsframe.session import use_utc
from opsframe.sources.tables import read_table

# Firewall rules, first match wins: SSH allowed from one admin address, SSH denied
# from another, HTTP open to everyone; anything else is denied.
FIREWALL_RULES = (
    Rule(1, "allow", port=22, source="192.168.1.133"),
    Rule(2, "deny", port=22, source="192.168.1.200"),
    Rule(3, "allow", port=80),
)


def _flows(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "net_flows")


def _ip_sql(x: str) -> str:
    """DuckDB expression: dotted IPv4 text (trimmed) to a BIGINT, else NULL."""
    t = f"trim({x})"
    parts = [f"CAST(split_part({t}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
            f"AND greatest({', '.join(parts)}) <= 255 "
            f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END)")


def firewall_audit(spark: SparkSession, root: str) -> DataFrame:
    """Action of the first matching rule for every flow; deny by default."""
    audited = audit_flows(_flows(spark, root), FIREWALL_RULES)
    return audited.select("flow_id", "rule_no", "action")


_AUDIT_SQL = f"""(SELECT *, CASE WHEN rule_no IN (1, 3) THEN 'allow' ELSE 'deny' END AS action FROM (
   SELECT *, CASE
     WHEN lower(trim(protocol)) IN ('tcp', 'udp') AND {_ip_sql('src_ip')} IS NOT NULL AND dst_port = 22 AND trim(src_ip) = '192.168.1.133' THEN 1
     WHEN lower(trim(protocol)) IN ('tcp', 'udp') AND {_ip_sql('src_ip')} IS NOT NULL AND dst_port = 22 AND trim(src_ip) = '192.168.1.200' THEN 2
     WHEN lower(trim(protocol)) IN ('tcp', 'udp') AND {_ip_sql('src_ip')} IS NOT NULL AND dst_port = 80 THEN 3 END AS rule_no
   FROM net_flows)) AS audited"""

FIREWALL_AUDIT_SQL = f"SELECT flow_id, CAST(rule_no AS INT) AS rule_no, action FROM {_AUDIT_SQL}"


def denied_flow_sources(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` source addresses with the most denied flows, with their bytes."""
    denied = audit_flows(_flows(spark, root), FIREWALL_RULES).where(F.col("action") == "deny")
    totals = denied.groupBy("src_ip").agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
    top = totals.orderBy(F.desc("flows"), F.col("src_ip").asc_nulls_last()).limit(k)
    # At most k rows remain, so numbering them in one partition is free.
    w = Window.orderBy(F.desc("flows"), F.col("src_ip").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "src_ip", "flows", "bytes")


DENIED_FLOW_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flows DESC, src_ip ASC NULLS LAST) AS INT) AS rank, src_ip, flows, bytes
FROM (SELECT src_ip, count(*) AS flows, sum(bytes) AS bytes FROM {_AUDIT_SQL} WHERE action = 'deny' GROUP BY src_ip)
ORDER BY flows DESC, src_ip ASC NULLS LAST LIMIT 10
"""


def flow_traffic_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Flows, bytes and packets per protocol (trimmed, lower case) and destination port."""
    return (_flows(spark, root)
            .groupBy(F.lower(F.trim("protocol")).alias("protocol"), "dst_port")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets")))


FLOW_TRAFFIC_BY_PORT_SQL = """
SELECT lower(trim(protocol)) AS protocol, dst_port, count(*) AS flows, sum(bytes) AS bytes, sum(packets) AS packets
FROM net_flows GROUP BY ALL
"""


def current_subnets(spark: SparkSession, root: str, kind: str = "subnet") -> DataFrame:
    """Latest observation of each resource of ``kind``, unless that observation says deleted."""
    res = (read_table(spark, root, "resources").where(F.col("kind") == kind)
           .select("resource_id", "observed_at", "state", "cidr", "props"))
    return current_state(res, "resource_id", "observed_at").where(F.col("state") != "deleted")


_CURRENT_SQL = """(SELECT * FROM resources QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY observed_at DESC) = 1)"""
_SUBNETS_SQL = f"""(SELECT resource_id, cidr, props,
     CAST(regexp_extract(cidr, '/([0-9]+)$', 1) AS INT) AS p,
     {_ip_sql("regexp_extract(cidr, '^([^/]+)/', 1)")} AS addr
   FROM {_CURRENT_SQL} WHERE kind = 'subnet' AND state <> 'deleted')"""


def flow_subnet_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Most specific current subnet containing each flow's destination address."""
    found = route_lookup(_flows(spark, root), "dst_ip", current_subnets(spark, root), "cidr", "resource_id", "flow_id")
    return found.select("flow_id", F.col("resource_id").alias("subnet_id"), F.col("cidr").alias("subnet_cidr"))


_LOOKUP_SQL = f"""(SELECT f.flow_id, f.bytes, f.packets, arg_min(s.resource_id, (-s.p, s.resource_id)) AS subnet_id,
     arg_min(s.cidr, (-s.p, s.resource_id)) AS subnet_cidr
   FROM (SELECT *, {_ip_sql('dst_ip')} AS ip FROM net_flows) f
   LEFT JOIN {_SUBNETS_SQL} s
     ON f.ip IS NOT NULL AND s.addr IS NOT NULL
    AND f.ip >= s.addr - s.addr % (1::BIGINT << (32 - s.p))
    AND f.ip < s.addr - s.addr % (1::BIGINT << (32 - s.p)) + (1::BIGINT << (32 - s.p))
   GROUP BY f.flow_id, f.bytes, f.packets) AS lookup"""

FLOW_SUBNET_LOOKUP_SQL = f"SELECT flow_id, subnet_id, subnet_cidr FROM {_LOOKUP_SQL}"


def flow_bytes_by_subnet(spark: SparkSession, root: str) -> DataFrame:
    """Flows, bytes and packets per destination subnet; flows outside every subnet share a null row."""
    found = route_lookup(_flows(spark, root), "dst_ip", current_subnets(spark, root), "cidr", "resource_id",
                         "flow_id", carry=["bytes", "packets"])
    return (found.groupBy(F.col("resource_id").alias("subnet_id"))
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets")))


FLOW_BYTES_BY_SUBNET_SQL = f"""
SELECT subnet_id, count(*) AS flows, sum(bytes) AS bytes, sum(packets) AS packets FROM {_LOOKUP_SQL} GROUP BY subnet_id
"""


def subnet_cidr_profile(spark: SparkSession, root: str) -> DataFrame:
    """Network, broadcast, host range, usable size (five reserved) and alignment of every subnet."""
    use_utc(spark)
    return (cidr_profile(current_subnets(spark, root).select("resource_id", "cidr"))
            .select("resource_id", "cidr", "prefix", "network", "broadcast", "first_host", "last_host",
                    "usable_hosts", "aligned"))


def _dotted_sql(x: str) -> str:
    return f"(({x}) >> 24)::VARCHAR || '.' || ((({x}) >> 16) & 255)::VARCHAR || '.' || ((({x}) >> 8) & 255)::VARCHAR || '.' || (({x}) & 255)::VARCHAR"


SUBNET_CIDR_PROFILE_SQL = f"""
SELECT resource_id, cidr, p AS prefix, {_dotted_sql('net')} AS network, {_dotted_sql('net + size - 1')} AS broadcast,
       {_dotted_sql('net + 4')} AS first_host, {_dotted_sql('net + size - 2')} AS last_host,
       greatest(size - 5, 0) AS usable_hosts, addr = net AS aligned
FROM (SELECT *, addr - addr % (1::BIGINT << (32 - p)) AS net, 1::BIGINT << (32 - p) AS size FROM {_SUBNETS_SQL})
"""


def subnet_plan(spark: SparkSession, root: str, blocks: int = 10, hosts: int = 11) -> DataFrame:
    """First free aligned blocks per VPC that fit ``hosts`` hosts plus network and broadcast.

    Used ranges run from each subnet's stated address for its size, unmasked,
    so a misaligned block occupies exactly what it says.
    """
    use_utc(spark)
    prefix = 32
    while (1 << (32 - prefix)) < hosts + 2:
        prefix -= 1
    vpcs = current_subnets(spark, root, "vpc")
    net = network_of(cidr_address("cidr"), cidr_prefix("cidr"))
    pools = vpcs.select(F.col("resource_id").alias("pool_id"), net.alias("start"),
                        (net + block_size(cidr_prefix("cidr")) - 1).alias("end")).where(F.col("start").isNotNull())
    subnets = current_subnets(spark, root)
    used = subnets.select(F.try_element_at("props", F.lit("vpc_id")).alias("pool_id"), cidr_address("cidr").alias("start"),
                          (cidr_address("cidr") + block_size(cidr_prefix("cidr")) - 1).alias("end")) \
        .where(F.col("start").isNotNull() & F.col("end").isNotNull())
    plan = subnet_allocate(pools, used, blocks, prefix)
    return plan.select(F.col("pool_id").alias("vpc_id"), "block_no", "cidr", "first_host", "last_host")


SUBNET_PLAN_SQL = f"""
WITH pools AS (
  SELECT resource_id AS vpc_id, addr - addr % (1::BIGINT << (32 - p)) AS net, 1::BIGINT << (32 - p) AS size
  FROM (SELECT resource_id, CAST(regexp_extract(cidr, '/([0-9]+)$', 1) AS INT) AS p,
               {_ip_sql("regexp_extract(cidr, '^([^/]+)/', 1)")} AS addr
        FROM {_CURRENT_SQL} WHERE kind = 'vpc' AND state <> 'deleted') WHERE addr IS NOT NULL),
used AS (SELECT props['vpc_id'] AS vpc_id, addr AS s, addr + (1::BIGINT << (32 - p)) - 1 AS e FROM {_SUBNETS_SQL} WHERE addr IS NOT NULL),
cand AS (SELECT vpc_id, net + 16 * i AS b FROM pools, range(0, size // 16) t(i)),
free AS (SELECT vpc_id, b, row_number() OVER (PARTITION BY vpc_id ORDER BY b) AS block_no FROM cand c
         WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.vpc_id = c.vpc_id AND u.s <= c.b + 15 AND u.e >= c.b))
SELECT vpc_id, CAST(block_no AS INT) AS block_no, {_dotted_sql('b')} || '/28' AS cidr, {_dotted_sql('b + 1')} AS first_host,
       {_dotted_sql('b + 14')} AS last_host
FROM free WHERE block_no <= 10
"""
