"""Stateful sequences over ordered events: failure bans, container health,
outage incidents and counter rates.

Where the rule is a running count (health, incidents) it is written with the
bucketed running helpers, so it stays JVM-side and splits hot keys. The ban
rule is different: each ban depends on where the previous one ended, which no
window expresses. Bans are computed per *burst* -- failures of one key with no
gap longer than the find window or the ban -- because a burst cannot be
influenced by an earlier one; each burst's sorted times are scanned with an
``aggregate`` higher-order function, inside Spark. A burst too large for one
task is resolved by pointer doubling over "next ban" links instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.times import hour_bucket
from opsframe.session import materialize
from opsframe.operators.ordered import null_safe_join, previous_values, running, sequence_numbers

_MICROS = 1_000_000


# -- failure bans ---------------------------------------------------------------

def _burst_ids(failures: DataFrame, keys: Sequence[str], ts: str, gap_us: int) -> DataFrame:
    """Number each key's bursts: a new burst starts after a gap longer than ``gap_us``.

    One bucketed pass: within (key, hour) a window gives each row its previous
    time and the running count of gap starts; a per-(key, hour) table of first
    time, last time and gap starts decides whether each hour's first row opens a
    burst and how many bursts came before the hour.
    """
    order = [F.col("_us"), F.col("_tie")]
    b = failures.withColumn("_us", F.unix_micros(F.col(ts))).withColumn("_bucket", hour_bucket(ts))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    gap_start = (F.col("_us") - F.lag("_us").over(w) > F.lit(gap_us)).cast("bigint")
    local = (b.withColumn("_gs", F.coalesce(gap_start, F.lit(0).cast("bigint")))
             .withColumn("_local", F.sum("_gs").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    hours = local.groupBy(*keys, "_bucket").agg(F.min("_us").alias("_f"), F.max("_us").alias("_l"),
                                                 F.sum("_gs").alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last = F.lag("_l").over(wb)
    hours = hours.withColumn("_opens", (prev_last.isNull() | (F.col("_f") - prev_last > F.lit(gap_us))).cast("bigint"))
    hours = hours.withColumn("_before", F.coalesce(
        F.sum(F.col("_opens") + F.col("_n")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = null_safe_join(local, hours.select(*keys, "_bucket", "_opens", "_before"), [*keys, "_bucket"])
    return (joined.withColumn("_burst", F.col("_before") + F.col("_opens") + F.col("_local"))
            .drop("_us", "_bucket", "_gs", "_local", "_opens", "_before"))


def _ban_scan(times: Column, find_us: int, ban_us: int, max_retry: int) -> Column:
    """Ban start times from a sorted array of failure times, as one ``aggregate``.

    The accumulator holds the current ban end, the last ``max_retry - 1``
    counted failures and the bans found; it runs inside Spark's generated code.
    """
    k = max_retry - 1
    init = F.struct(F.lit(None).cast("bigint").alias("end"),
                    F.array().cast("array<bigint>").alias("cnt"),
                    F.array().cast("array<bigint>").alias("bans"))

    def step(acc, t):
        banned = acc["end"].isNotNull() & (t < acc["end"])
        full = F.size(acc["cnt"]) == k
        fires = full & (t - F.element_at(acc["cnt"], 1) <= F.lit(find_us))
        shifted = F.when(full, F.concat(F.slice(acc["cnt"], 2, max(k - 1, 0)), F.array(t))) \
            .otherwise(F.concat(acc["cnt"], F.array(t)))
        return (F.when(banned, acc)
                .when(fires, F.struct((t + F.lit(ban_us)).alias("end"), F.array().cast("array<bigint>").alias("cnt"),
                                      F.concat(acc["bans"], F.array(t)).alias("bans")))
                .otherwise(F.struct(acc["end"].alias("end"), shifted.alias("cnt"), acc["bans"].alias("bans"))))

    return F.aggregate(times, init, step)["bans"]


def _micros_hour(col: Column) -> Column:
    return F.floor(col / F.lit(3600 * _MICROS))


def ban_chain(failures: DataFrame, keys: Sequence[str], find_us: int, ban_us: int, max_retry: int = 3) -> DataFrame:
    """Exact ban starts by pointer doubling: no key's failures ever meet in one task.

    ``failures`` holds ``keys..., _t`` (failure time in microseconds) and ``_tie``.

    * A *candidate* is a failure closing a ``max_retry`` window: its time minus the
      time ``max_retry - 1`` failures earlier is within ``find``.
    * After a ban from candidate ``i`` ends at ``e_i``, counting restarts, so the
      next ban is the first candidate whose window starts at or after ``e_i``;
      that successor is found with a reverse running minimum (bucketed, so hot
      keys split).
    * The first candidate of a key starts its first ban; the accepted bans are its
      chain of successors, collected by doubling: the set found so far is
      extended by jumps of 1, 2, 4... successors (``log2`` of the chain length
      rounds of equi-joins on ``(key, index)``), each round written out to cut lineage.

    Returns ``keys..., _start_us``.
    """
    k = max_retry - 1
    idx = sequence_numbers(failures, keys, [F.col("_t"), F.col("_tie")], _micros_hour(F.col("_t")), "_idx")
    back = idx.select(*keys, (F.col("_idx") + k).alias("_idx"), F.col("_t").alias("_s"))
    cand = (null_safe_join(idx, back, [*keys, "_idx"])
            .where(F.col("_t") - F.col("_s") <= F.lit(find_us))
            .select(*keys, "_idx", "_t", "_s", (F.col("_t") + F.lit(ban_us)).alias("_e")))
    cand = materialize(cand, "ban_candidates")
    none = F.lit(None).cast("bigint")
    events = (cand.select(*keys, F.col("_s").alias("_time"), F.lit(1).alias("_kind"), F.col("_idx").alias("_cidx"),
                          none.alias("_qidx"))
              .unionByName(cand.select(*keys, F.col("_e").alias("_time"), F.lit(0).alias("_kind"), none.alias("_cidx"),
                                       F.col("_idx").alias("_qidx"))))
    # Descending time: the running minimum at a ban end is the first candidate window starting at or after it.
    order = [F.col("_time").desc(), F.col("_kind").desc(), F.col("_cidx").desc_nulls_last()]
    nxt = (running(events, keys, order, -_micros_hour(F.col("_time")), {"_next": ("min", F.col("_cidx"))})
           .where(F.col("_kind") == 0)
           .select(*keys, F.col("_qidx").alias("_idx"), "_next"))
    jumps = materialize(nxt.where(F.col("_next").isNotNull()), "ban_jumps")
    found = materialize(cand.groupBy(*keys).agg(F.min("_idx").alias("_idx")), "ban_chain")
    size = found.count()
    while True:
        reached = null_safe_join(found, jumps, [*keys, "_idx"]).select(*keys, F.col("_next").alias("_idx"))
        grown = materialize(found.unionByName(reached).distinct(), "ban_chain")
        grown_size = grown.count()
        if grown_size == size:
            break
        found, size = grown, grown_size
        twice = jumps.select(*keys, F.col("_idx").alias("_next"), F.col("_next").alias("_after"))
        jumps = materialize(null_safe_join(jumps, twice, [*keys, "_next"])
                            .select(*keys, "_idx", F.col("_after").alias("_next")), "ban_jumps")
    return null_safe_join(found, cand.select(*keys, "_idx", "_t"), [*keys, "_idx"]) \
        .select(*keys, F.col("_t").alias("_start_us"))


#: Bursts up to this many failures are scanned in one task; larger ones use :func:`ban_chain`.
MAX_BURST = 200_000


def failure_bans(failures: DataFrame, keys: Sequence[str], ts: str, max_retry: int = 3,
                 find_seconds: int = 600, ban_seconds: int = 600, max_burst: int = MAX_BURST) -> DataFrame:
    """Ban intervals per key: ``keys..., ban_start, ban_end, failures_in_window``.

    Every input row is one failure; equal timestamps each count. Failures are
    split into bursts (no gap longer than the find window or the ban). A burst
    of at most ``max_burst`` failures has its sorted times scanned by
    :func:`_ban_scan` in one task; larger bursts go through :func:`ban_chain`,
    which gives the same bans without gathering a burst anywhere.
    """
    if max_retry < 2:
        raise ValueError("max_retry must be at least 2")
    find_us, ban_us = find_seconds * _MICROS, ban_seconds * _MICROS
    gap_us = max(find_us, ban_us)
    tied = failures.select(*keys, ts).withColumn("_tie", F.monotonically_increasing_id())
    bursts = _burst_ids(tied, keys, ts, gap_us)
    sizes = bursts.groupBy(*keys, "_burst").agg(F.count(F.lit(1)).alias("_n"))
    bursts = materialize(null_safe_join(bursts, sizes, [*keys, "_burst"]), "ban_bursts")
    small = bursts.where(F.col("_n") <= max_burst)
    starts = (small.groupBy(*keys, "_burst")
              .agg(F.array_sort(F.collect_list(F.unix_micros(ts))).alias("_times"))
              .select(*keys, F.explode(_ban_scan(F.col("_times"), find_us, ban_us, max_retry)).alias("_start_us")))
    large = bursts.where(F.col("_n") > max_burst)
    if not large.isEmpty():
        chained = ban_chain(large.select(*keys, "_burst", F.unix_micros(ts).alias("_t"), "_tie"),
                            [*keys, "_burst"], find_us, ban_us, max_retry)
        starts = starts.unionByName(chained.drop("_burst"))
    return starts.select(*keys, F.timestamp_micros("_start_us").alias("ban_start"),
                         F.timestamp_micros(F.col("_start_us") + F.lit(ban_us)).alias("ban_end"),
                         F.lit(max_retry).cast("int").alias("failures_in_window"))


# -- container health --------------------------------------------------------------

def health_state(checks: DataFrame, key: str, ts: str, tie: str, ok: Column, retries: int = 3,
                 start_period_seconds: int = 30) -> DataFrame:
    """State after every check: ``starting``, ``healthy`` or ``unhealthy``.

    A success means healthy and resets the failure streak. Failures before the
    first success and inside the start period (from the key's first check) are
    not counted. Otherwise the streak grows; at ``retries`` the state is unhealthy.
    """
    order = [F.col(ts), F.col(tie)]
    bucket = hour_bucket(ts)
    first = checks.groupBy(key).agg(F.min(ts).alias("_t0"))
    c = null_safe_join(checks.withColumn("_ok", ok.cast("boolean")), first, [key])
    # Successes so far; failures after the same number of successes form one streak.
    c = running(c, [key], order, bucket, {"_succ": ("sum", F.col("_ok").cast("bigint"))})
    in_grace = (F.col("_succ") == 0) & (
        F.unix_micros(F.col(ts)) < F.unix_micros(F.col("_t0")) + F.lit(start_period_seconds * _MICROS))
    c = c.withColumn("_counted", (~F.col("_ok") & ~in_grace).cast("bigint"))
    c = running(c, [key, "_succ"], order, bucket, {"_streak": ("sum", F.col("_counted"))})
    state = (F.when(F.col("_ok"), F.lit("healthy"))
             .when(F.col("_streak") >= retries, F.lit("unhealthy"))
             .when(F.col("_succ") > 0, F.lit("healthy"))
             .otherwise(F.lit("starting")))
    return c.withColumn("state", state).drop("_ok", "_t0", "_succ", "_counted", "_streak")


# -- incidents ------------------------------------------------------------------------

def incidents(events: DataFrame, key: str, ts: str, tie: str, good: Column, bad_kind: Column) -> DataFrame:
    """Maximal runs of consecutive not-good events per key.

    Returns ``key, started_at, ended_at, probes, down_probes, recovered_at``
    where ``recovered_at`` is the time of the next good event (null if none).
    ``bad_kind`` marks the not-good events counted in ``down_probes``.
    """
    order = [F.col(ts), F.col(tie)]
    marked = running(events.withColumn("_good", good.cast("boolean")).withColumn("_down", bad_kind),
                     [key], order, hour_bucket(ts), {"_run": ("sum", F.col("_good").cast("bigint"))})
    runs = (marked.where(~F.col("_good"))
            .groupBy(key, "_run")
            .agg(F.min_by(F.col(ts), F.struct(*order)).alias("started_at"),
                 F.max_by(F.col(ts), F.struct(*order)).alias("ended_at"),
                 F.count(F.lit(1)).alias("probes"),
                 F.sum(F.col("_down").cast("bigint")).alias("down_probes")))
    recoveries = (marked.where(F.col("_good"))
                  .select(key, (F.col("_run") - 1).alias("_run"), F.col(ts).alias("recovered_at")))
    return (null_safe_join(runs, recoveries, [key, "_run"], "left")
            .select(key, "started_at", "ended_at", "probes", "down_probes", "recovered_at"))


# -- counters ----------------------------------------------------------------------------

def counter_increase(samples: DataFrame, series: Sequence[str], ts: str, value: str) -> DataFrame:
    """Per sample after a series' first: ``increase`` and ``seconds`` since the previous sample.

    A value below the previous one is a restart from zero, so the increase is
    the value itself.
    """
    prev = previous_values(samples, series, [ts], [ts, value], hour_bucket(ts))
    seconds = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))) / F.lit(float(_MICROS))
    increase = F.when(F.col(value) < F.col(f"prev_{value}"), F.col(value)) \
        .otherwise(F.col(value) - F.col(f"prev_{value}"))
    return (prev.where(F.col(f"prev_{ts}").isNotNull())
            .withColumn("increase", increase).withColumn("seconds", seconds)
            .drop(f"prev_{ts}", f"prev_{value}"))


def counter_rate(samples: DataFrame, series: Sequence[str], ts: str, value: str) -> DataFrame:
    """Per-second rate between consecutive samples of each counter series."""
    inc = counter_increase(samples, series, ts, value)
    return inc.withColumn("rate", F.try_divide(F.col("increase"), F.col("seconds"))).drop("increase", "seconds")
