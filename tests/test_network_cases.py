"""IPv4 arithmetic against Python's ipaddress, first-match firewall rules,
longest-prefix lookup and free-block planning."""

import ipaddress
import random

import pytest


from opsframe.functions.net import ipv4_to_long, long_to_ipv4
from opsframe.operators.network import Rule, cidr_profile, firewall_audit, route_lookup, subnet_allocate


def test_cidr_profile_matches_ipaddress(spark):
    cidrs = ["10.0.0.0/24", "10.0.0.32/26", "172.31.255.7/30", "192.168.1.0/28", "10.20.0.0/16", "8.8.8.8/32"]
    rows = cidr_profile(spark.createDataFrame([(c,) for c in cidrs], "cidr string")).collect()
    for r in rows:
        net = ipaddress.ip_network(r.cidr, strict=False)
        assert r.network == str(net.network_address) and r.broadcast == str(net.broadcast_address)
        assert r.prefix == net.prefixlen
        assert r.usable_hosts == max(net.num_addresses - 5, 0)
        assert r.first_host == str(net.network_address + 4)
        assert r.aligned == (str(net.network_address) == r.cidr.split("/")[0])
    assert {r.cidr: r.usable_hosts for r in rows}["10.0.0.0/24"] == 251


def test_ipv4_parsing_rejects_bad_text(spark):
    vals = [" 10.1.2.3 ", "10.0.300.4", "fe80::1", None, "1.2.3", "255.255.255.255"]
    df = spark.createDataFrame([(v,) for v in vals], "ip string")
    got = [r.n for r in df.select(ipv4_to_long("ip").alias("n")).collect()]
    assert got == [167838211, None, None, None, None, 4294967295]
    back = df.select(long_to_ipv4(ipv4_to_long("ip")).alias("t")).collect()[0].t
    assert back == "10.1.2.3"


def test_firewall_first_match_and_default(spark):
    rules = [Rule(1, "allow", port=22, source="192.168.1.133"), Rule(2, "deny", port=22, source="192.168.1.200"),
             Rule(3, "allow", port=80)]
    flows = [(1, "192.168.1.133", 22, "tcp"), (2, " 192.168.1.200 ", 22, "TCP"), (3, "9.9.9.9", 80, "udp"),
             (4, "9.9.9.9", 22, "tcp"), (5, "192.168.1.133", None, "icmp"), (6, None, 80, "tcp"),
             (7, "10.0.300.4", 80, "tcp"), (8, "192.168.1.133", 80, " Tcp ")]
    df = spark.createDataFrame(flows, "flow_id long, src_ip string, dst_port int, protocol string")
    got = {r.flow_id: (r.rule_no, r.action) for r in firewall_audit(df, rules).collect()}
    assert got == {1: (1, "allow"), 2: (2, "deny"), 3: (3, "allow"), 4: (None, "deny"), 5: (None, "deny"),
                   6: (None, "deny"), 7: (None, "deny"), 8: (3, "allow")}


def test_route_lookup_keeps_rows_with_repeated_or_null_keys(spark):
    df = spark.createDataFrame([(1, "10.0.0.1"), (1, "10.1.0.1"), (None, "10.0.0.1"), (None, None)], "flow_id long, ip string")
    routes = spark.createDataFrame([("a", "10.0.0.0/16"), ("b", "10.0.0.0/8")], "route_id string, cidr string")
    found = route_lookup(df, "ip", routes).select("flow_id", "route_id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, "a"), (1, "b"), (None, "a"), (None, None)], key=repr)


def test_route_lookup_matches_brute_force(spark):
    routes = [("r0", "0.0.0.0/0"), ("r1", "10.0.0.0/16"), ("r2", "10.0.1.0/24"), ("r3", "10.0.1.0/24"),
              ("r4", "10.0.0.32/26"), ("r5", "192.168.0.0/16"), ("r6", "10.0.1.128/25"), ("r7", "10.0.1.255/32"), ("r8", "255.255.0.0/16"), ("r9", None)]
    rnd = random.Random(3)
    addrs = [f"10.0.{rnd.randint(0, 2)}.{rnd.randint(0, 255)}" for _ in range(200)] + ["10.0.1.255", "255.255.255.255", "0.0.0.0", "10.0.1.23", "8.8.8.8", "bad"]
    df = spark.createDataFrame(list(enumerate(addrs)), "flow_id long, ip string")
    rt = spark.createDataFrame(routes, "route_id string, cidr string")
    got = {r.flow_id: r.route_id for r in route_lookup(df, "ip", rt).collect()}
    for fid, a in enumerate(addrs):
        try:
            ip = ipaddress.ip_address(a)
        except ValueError:
            assert got[fid] is None
            continue
        best = sorted((-ipaddress.ip_network(c, strict=False).prefixlen, rid) for rid, c in routes[:-1]
                      if ip in ipaddress.ip_network(c, strict=False))
        assert got[fid] == best[0][1]
    assert got[len(addrs) - 3] == "r2"


def test_subnet_allocate_reference_plan(spark):
    base = int(ipaddress.ip_address("10.0.0.0"))
    pools = spark.createDataFrame([("p", base, base + (1 << 24) - 1)], "pool_id string, start long, end long")

    def rng(a, b):
        return (int(ipaddress.ip_address(a)), int(ipaddress.ip_address(b)))
    used = spark.createDataFrame([("p", *rng("10.0.1.0", "10.0.1.255")), ("p", *rng("10.0.0.32", "10.0.0.95"))],
                                 "pool_id string, start long, end long")
    got = [r.cidr for r in subnet_allocate(pools, used, 10, 28).orderBy("block_no").collect()]
    assert got == [f"10.0.0.{x}/28" for x in (0, 16, 96, 112, 128, 144, 160, 176, 192, 208)]
    masked = spark.createDataFrame([("p", *rng("10.0.1.0", "10.0.1.255")), ("p", *rng("10.0.0.0", "10.0.0.63"))],
                                   "pool_id string, start long, end long")
    got = [r.cidr for r in subnet_allocate(pools, masked, 10, 28).orderBy("block_no").collect()]
    assert got == [f"10.0.0.{x}/28" for x in range(64, 224, 16)]


def test_subnet_allocate_small_pool_runs_out(spark):
    base = int(ipaddress.ip_address("10.1.0.0"))
    pools = spark.createDataFrame([("p", base, base + 63)], "pool_id string, start long, end long")
    used = spark.createDataFrame([("p", base + 16, base + 20)], "pool_id string, start long, end long")
    got = [(r.block_no, r.cidr, r.first_host, r.last_host) for r in subnet_allocate(pools, used).orderBy("block_no").collect()]
    assert got == [(1, "10.1.0.0/28", "10.1.0.1", "10.1.0.14"), (2, "10.1.0.32/28", "10.1.0.33", "10.1.0.46"),
                   (3, "10.1.0.48/28", "10.1.0.49", "10.1.0.62")]


def test_no_blocks_and_invalid_blocks(spark):
    flows = spark.createDataFrame([(1, "10.0.0.1")], "flow_id long, ip string")
    routes = spark.createDataFrame([("a", None), ("b", "10.0.0.0/99")], "route_id string, cidr string")
    assert [tuple(r) for r in route_lookup(flows, "ip", routes).collect()] == [(1, None, None)]
    assert {tuple(r)[2:] for r in cidr_profile(routes).collect()} == {(None,) * 7}
