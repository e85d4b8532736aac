"""Reset-aware rates of cumulative counters, and throughput scaling.

Counters (``latency_sum``, ``latency_count``) only grow until the process
restarts.  The increase between consecutive samples is ``v_next - v_prev``,
or ``v_next`` after a drop (the counter restarted from zero).  A rate over a
trailing range ``(t - range, t]`` sums the increases of consecutive pairs
inside the range and divides by the time between its first and last sample,
without extrapolation; fewer than two samples give null.

An instance's series is worked on in blocks of time, so a task holds one block, however long the
instance lives.  A block's first sample meets the last one before it through a table with one row
per block, and samples that a trailing range still needs are copied into the next block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.functions.ordering import latest_marker

COUNTERS = ("latency_sum", "latency_count")
_BLOCK_US = 6 * 3_600_000_000


def distinct_scrapes(scrapes: DataFrame) -> DataFrame:
    """One row per (instance, scraped_at); duplicates are exact copies, so ``distinct`` keeps one."""
    return scrapes.distinct()


def _increase(value: str, prev: Column) -> Column:
    v = F.col(value)
    return F.when(prev.isNull(), F.lit(0)).when(v >= prev, v - prev).otherwise(v)


def with_increases(scrapes: DataFrame) -> DataFrame:
    """Adds ``ts_us`` and per-sample reset-aware increases ``d_<counter>``.

    The first sample of an instance has increases of 0 and is not ``paired``.
    """
    sample = F.struct("ts_us", *COUNTERS)
    base = scrapes.select("job", "instance", "scraped_at", F.unix_micros("scraped_at").alias("ts_us"),
                          *COUNTERS).withColumn("block", F.floor(F.col("ts_us") / _BLOCK_US))
    earlier = Window.partitionBy("instance").orderBy("block")
    blocks = base.groupBy("instance", "block").agg(F.max(sample).alias("last")).select(
        "instance", "block", F.lag("last").over(earlier).alias("carried"))
    inside = F.lag(sample).over(Window.partitionBy("instance", "block").orderBy("ts_us"))
    joined = base.withColumn("inside", inside).join(blocks, ["instance", "block"]).withColumn(
        "prev", F.coalesce("inside", "carried"))
    return joined.select(
        "job", "instance", "scraped_at", "ts_us", *COUNTERS,
        *[_increase(c, F.col(f"prev.{c}")).alias(f"d_{c}") for c in COUNTERS],
        F.col("prev").isNotNull().alias("paired"))


def counter_rate(scrapes: DataFrame, range_s: int = 120) -> DataFrame:
    """``job, instance, ts, sum_rate, count_rate`` at every sample time."""
    reach = range_s * 1_000_000 - 1
    own = F.floor(F.col("ts_us") / _BLOCK_US)
    inc = with_increases(scrapes).withColumn("block", F.explode(
        F.sequence(own, F.floor((F.col("ts_us") + reach) / _BLOCK_US))))
    frame = Window.partitionBy("instance", "block").orderBy("ts_us").rangeBetween(-reach, 0)
    n = F.count(F.lit(1)).over(frame)
    span = (F.col("ts_us") - F.min("ts_us").over(frame)) / F.lit(1_000_000.0)
    rates = []
    for c, name in zip(COUNTERS, ("sum_rate", "count_rate")):
        d = F.col(f"d_{c}")
        inside = F.sum(d).over(frame) - F.first(d).over(frame)
        rates.append(F.when(n >= 2, inside / span).cast("double").alias(name))
    rated = inc.select("job", "instance", F.col("scraped_at").alias("ts"), *rates,
                       (F.col("block") == own).alias("own"))
    return rated.where("own").drop("own")


def counter_mean_latency(scrapes: DataFrame, range_s: int = 120) -> DataFrame:
    """Mean latency in ms over the trailing range: ``1000 * sum_rate / count_rate``."""
    rates = counter_rate(scrapes, range_s)
    ok = F.col("sum_rate").isNotNull() & F.col("count_rate").isNotNull() & (F.col("count_rate") != 0)
    return rates.select("job", "instance", "ts", F.when(
        ok, 1000.0 * F.col("sum_rate") / F.col("count_rate")).alias("latency_ms"))


def instance_increases(scrapes: DataFrame) -> DataFrame:
    """Whole-series reset-aware increases per instance: ``job, instance, sum_inc, count_inc``."""
    inc = with_increases(scrapes)
    return inc.groupBy("job", "instance").agg(
        F.sum("d_latency_sum").alias("sum_inc"), F.sum("d_latency_count").alias("count_inc"))


def service_bottlenecks(scrapes: DataFrame) -> DataFrame:
    """Jobs ranked by mean latency from their counters (1 = slowest, nulls last)."""
    per_job = instance_increases(scrapes).groupBy("job").agg(
        F.count(F.lit(1)).alias("instances"), F.sum("count_inc").cast("bigint").alias("requests"),
        F.sum("sum_inc").alias("_s"))
    mean = F.when(F.col("requests") != 0, 1000.0 * F.col("_s") / F.col("requests"))
    ranked = per_job.withColumn("mean_latency_ms", mean)
    pos = Window.orderBy(F.col("mean_latency_ms").desc_nulls_last())
    return ranked.select("job", "instances", "requests", "mean_latency_ms",
                         F.dense_rank().over(pos).cast("int").alias("position"))


def slowest_instances(scrapes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` instances with the highest whole-series mean latency."""
    inc = instance_increases(scrapes).where(F.col("count_inc") != 0).select(
        "job", "instance", (1000.0 * F.col("sum_inc") / F.col("count_inc")).alias("mean_latency_ms"))
    order = [F.col("mean_latency_ms").desc(), F.col("instance").asc()]
    top = inc.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "job", "instance", "mean_latency_ms")


def scaling_speedup(trials: DataFrame) -> DataFrame:
    """Throughput range per deployment and worker count, and speed-up over one worker."""
    per = trials.where(F.col("hashes_per_s").isNotNull()).groupBy("deployment", "workers").agg(
        F.count(F.lit(1)).alias("n"), F.min("hashes_per_s").alias("lo"),
        F.max("hashes_per_s").alias("hi"), F.avg("hashes_per_s").alias("mean"))
    one = F.max(F.when(F.col("workers") == 1, F.col("mean"))).over(Window.partitionBy("deployment"))
    return per.select("deployment", "workers", "n", "lo", "hi", "mean",
                      F.when(one != 0, F.col("mean") / one).alias("speedup"))


def with_deployment(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """``samples`` with the ``region`` and ``version`` deployed at their time; null before any.

    An as-of join: both tables are merged in time order per instance, and every sample takes the
    latest deployment at or before it.  Series are worked on in blocks of an hour.
    """
    # Deployments get even places and samples odd ones, so that one at the same time comes first.
    merged = samples.withColumn("place", 2 * F.unix_micros("scraped_at") + 1).unionByName(
        targets.select("instance", (2 * F.unix_micros("deployed_at")).alias("place")),
        allowMissingColumns=True)
    placed = latest_marker(merged, ["instance"], "place", F.col("place") % 2 == 0,
                           F.floor(F.col("place") / (2 * 3_600_000_000)), "deployed")
    live = targets.select("instance", (2 * F.unix_micros("deployed_at")).alias("deployed"),
                          "region", "version")
    return placed.where("place % 2 <> 0").join(live, ["instance", "deployed"], "left").select(
        *samples.columns, "region", "version")


def deployment_bottlenecks(scrapes: DataFrame, targets: DataFrame) -> DataFrame:
    """Services ranked by mean latency within each region, per deployed version (1 = slowest).

    An increase belongs to what was deployed at the later of its two scrapes.  Unknown regions
    and versions form groups of their own.
    """
    inc = with_increases(scrapes).where("paired")
    groups = with_deployment(inc, targets).groupBy("region", "job", "version").agg(
        F.countDistinct("instance").alias("instances"),
        F.sum("d_latency_count").cast("bigint").alias("requests"), F.sum("d_latency_sum").alias("busy"))
    slowest = Window.partitionBy("region").orderBy(F.col("mean_latency_ms").desc_nulls_last())
    return groups.select(
        "region", "job", "version", "instances", "requests",
        F.when(F.col("requests") != 0, 1000.0 * F.col("busy") / F.col("requests")).alias(
            "mean_latency_ms")).withColumn("position", F.dense_rank().over(slowest).cast("int"))
