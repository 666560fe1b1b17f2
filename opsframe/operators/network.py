"""Network operators: ordered firewall rules, longest-prefix subnet lookup,
CIDR profiles and free-block planning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.net import (block_size, cidr_address, cidr_prefix, ipv4_to_long,
                                    long_to_ipv4, network_of)
from opsframe.operators.ordered import running
from opsframe.session import materialize


@dataclass(frozen=True)
class Rule:
    """One firewall rule. ``source`` is an address, a CIDR block, or None for anywhere;
    ``port`` None means any port; ``protocols`` are compared trimmed and lower-cased."""

    number: int
    action: str
    port: int | None = None
    source: str | None = None
    protocols: tuple[str, ...] = ("tcp", "udp")


def _source_matches(rule: Rule, src_text: Column, src_long: Column):
    # A source that is null, malformed or not IPv4 matches no rule, "anywhere" included.
    if rule.source is None:
        return src_long.isNotNull()
    if "/" in rule.source:
        address, prefix = rule.source.split("/")
        net = ipv4_to_long(F.lit(address))
        return network_of(src_long, F.lit(int(prefix))) == network_of(net, F.lit(int(prefix)))
    # Exact address: compared as text after trimming, and the text must be valid IPv4.
    return src_long.isNotNull() & (src_text == F.lit(rule.source))


def firewall_audit(flows: DataFrame, rules: Sequence[Rule], default: str = "deny",
                   src_col: str = "src_ip", port_col: str = "dst_port", protocol_col: str = "protocol") -> DataFrame:
    """Give each flow ``rule_no`` and ``action`` of the first rule it matches.

    The rule list is code-sized, so it compiles into one ``CASE WHEN`` chain
    evaluated inside the scan: no join and no shuffle, whatever the flow volume.
    Flows matching no rule get ``default`` and a null rule number.
    """
    # Parsed once per row, then shared by every rule.
    flows = flows.withColumns({"_src_text": F.trim(F.col(src_col)), "_src_long": ipv4_to_long(src_col),
                               "_proto": F.lower(F.trim(F.col(protocol_col)))})
    proto = F.col("_proto")
    number, action = None, None
    for rule in rules:
        cond = proto.isin(list(rule.protocols)) & _source_matches(rule, F.col("_src_text"), F.col("_src_long"))
        if rule.port is not None:
            cond = cond & F.col(port_col).isNotNull() & (F.col(port_col) == rule.port)
        cond = F.coalesce(cond, F.lit(False))
        number = (F.when(cond, F.lit(rule.number)) if number is None else number.when(cond, F.lit(rule.number)))
        action = (F.when(cond, F.lit(rule.action)) if action is None else action.when(cond, F.lit(rule.action)))
    return (flows.withColumns({"rule_no": number.cast("int"), "action": action.otherwise(F.lit(default))})
            .drop("_src_text", "_src_long", "_proto"))


def cidr_profile(df: DataFrame, cidr_col: str = "cidr", reserved_first: int = 4, reserved_last: int = 1) -> DataFrame:
    """Network, broadcast, host range and usable size of each block.

    The stated address is masked to its prefix; ``aligned`` says whether it
    was already the network address. Cloud subnets reserve the first four and
    the last address. A null or invalid block gets nulls.
    """
    addr, prefix = cidr_address(cidr_col), cidr_prefix(cidr_col)
    net = network_of(addr, prefix)
    size = block_size(prefix)
    bcast = net + size - 1
    usable = F.when(net.isNotNull(), F.greatest(size - F.lit(reserved_first + reserved_last), F.lit(0)))
    return df.withColumns({
        "prefix": prefix,
        "network": long_to_ipv4(net),
        "broadcast": long_to_ipv4(bcast),
        "first_host": long_to_ipv4(net + reserved_first),
        "last_host": long_to_ipv4(bcast - reserved_last),
        "usable_hosts": usable.cast("bigint"),
        "aligned": addr == net,
    })


def disjoint_ranges(blocks: DataFrame) -> DataFrame:
    """Flatten nested blocks ``_p, _net, _m`` into ranges ``_start, _m`` that each belong to their most specific block.

    A range reaches up to the next one's start; ``_m`` is null where no block is. The owner can change only where some block
    begins or ends, and the most specific block at such an address is found by equality: it is the
    one with the longest prefix whose network is the address masked to it.
    """
    edges = F.array("_net", F.col("_net") + block_size("_p"))
    prefixes = [r[0] for r in blocks.select("_p").distinct().collect()]  # at most 33
    probes = (blocks.select(F.explode(edges).alias("_start")).distinct()
              .withColumn("_p", F.explode(F.array(*[F.lit(p) for p in prefixes]).cast("array<int>")))
              .withColumn("_net", network_of("_start", "_p")))
    return probes.join(blocks, ["_p", "_net"], "left").groupBy("_start").agg(
        F.max_by("_m", F.when(F.col("_m").isNotNull(), F.col("_p"))).alias("_m"))


def route_lookup(df: DataFrame, ip_col: str, routes: DataFrame, cidr_col: str = "cidr",
                 id_col: str = "route_id", key_col: str = "flow_id", carry: Sequence[str] = ()) -> DataFrame:
    """Most specific block containing each address (longest prefix; ties by smallest id).

    The blocks become disjoint ranges (see :func:`disjoint_ranges`), so an address belongs to the last range that starts at or
    before it. One running maximum over ranges and distinct addresses, cut into /16 networks, finds it for any
    number of blocks and addresses.

    Returns one row per input row with ``key_col``, ``carry``, ``id_col`` and
    ``cidr_col`` (nulls when nothing contains the address).
    """
    blocks = (routes.select(F.col(id_col).alias("_rid"), F.col(cidr_col).alias("_rcidr"),
                            cidr_prefix(cidr_col).alias("_p"),
                            network_of(cidr_address(cidr_col), cidr_prefix(cidr_col)).alias("_net"))
              .where(F.col("_p").isNotNull() & F.col("_net").isNotNull()))
    best = materialize(blocks.groupBy("_p", "_net").agg(
        F.min_by(F.struct(F.col("_rid").alias("rid"), F.col("_rcidr").alias("cidr")), F.col("_rid")).alias("_m")), "address-blocks")
    addressed = df.select(key_col, *carry, ipv4_to_long(ip_col).alias("_ip"))
    ranges = disjoint_ranges(best).select(F.col("_start").alias("_at"), F.lit(False).alias("_asked"), F.struct("_start", "_m").alias("_range"))
    asked = addressed.select(F.col("_ip").alias("_at"), F.lit(True).alias("_asked")).where("_at is not null").distinct()
    both = materialize(asked.unionByName(ranges, allowMissingColumns=True), "addresses-and-ranges")
    found = (running(both, [], [F.col("_at"), F.col("_asked")], F.floor(F.col("_at") / 65536), {"_last": ("max", F.col("_range"))})
             .where("_asked").select(F.col("_at").alias("_ip"), F.col("_last._m").alias("_best")))
    return (addressed.join(found, "_ip", "left")
            .select(key_col, *carry, F.col("_best.rid").alias(id_col), F.col("_best.cidr").alias(cidr_col)))


def subnet_allocate(pools: DataFrame, used: DataFrame, n: int = 10, block_prefix: int = 28,
                    pool_col: str = "pool_id") -> DataFrame:
    """For each pool, the first ``n`` aligned free blocks of ``block_prefix``.

    ``pools``: ``(pool_id, start, end)``; ``used``: ``(pool_id, start, end)``,
    inclusive address ranges. Instead of listing every candidate block (a /8
    holds a million /28s), free gaps between used ranges are found with a
    running maximum, each gap yields its count of aligned blocks, and only the
    first ``n`` blocks are generated.
    """
    size = 1 << (32 - block_prefix)
    p = pools.select(F.col(pool_col).alias("_pool"), F.col("start").alias("_lo"), F.col("end").alias("_hi"))
    clipped = (used.select(F.col(pool_col).alias("_pool"), "start", "end").join(p, "_pool")
               .select("_pool", "_lo", "_hi", F.greatest("start", "_lo").alias("s"), F.least("end", "_hi").alias("e"))
               .where(F.col("s") <= F.col("e")))
    # A sentinel range just past each pool closes the last gap.
    sentinel = p.select("_pool", "_lo", "_hi", (F.col("_hi") + 1).alias("s"), (F.col("_hi") + 1).alias("e"))
    ranges = clipped.unionByName(sentinel)
    w = Window.partitionBy("_pool").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (ranges.withColumn("_prev_end", F.coalesce(F.max("e").over(w), F.col("_lo") - 1))
            .select("_pool", "s", "e", (F.col("_prev_end") + 1).alias("gs"), (F.col("s") - 1).alias("ge"))
            .where(F.col("gs") <= F.col("ge")))
    first = F.ceil(F.col("gs") / F.lit(size)).cast("long") * size
    blocks_in_gap = F.greatest(F.floor((F.col("ge") - first + 1) / F.lit(size)).cast("long"), F.lit(0))
    gaps = gaps.withColumn("_first", first).withColumn("_count", blocks_in_gap).where(F.col("_count") > 0)
    wc = Window.partitionBy("_pool").orderBy("gs").rowsBetween(Window.unboundedPreceding, -1)
    gaps = gaps.withColumn("_before", F.coalesce(F.sum("_count").over(wc), F.lit(0))).where(F.col("_before") < n)
    take = F.least(F.col("_count"), F.lit(n) - F.col("_before"))
    blocks = gaps.select("_pool", "_first", "_before", F.explode(F.sequence(F.lit(0).cast("long"), take - 1)).alias("_i"))
    net = F.col("_first") + F.col("_i") * size
    return blocks.select(F.col("_pool").alias(pool_col), (F.col("_before") + F.col("_i") + 1).cast("int").alias("block_no"),
                         F.concat(long_to_ipv4(net), F.lit(f"/{block_prefix}")).alias("cidr"),
                         long_to_ipv4(net + 1).alias("first_host"), long_to_ipv4(net + size - 2).alias("last_host"))
