"""Comparison of load-test runs by a rank-sum test on their latencies.

Latencies are counted per value first, so the test works on counts and never on pairs of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumen.sources.tables import written


def compare_with_previous_run(requests: DataFrame, limit: float = 3.0) -> DataFrame:
    """Per run, method and endpoint: is it slower than in the nearest earlier run that has it?

    ``slower_share`` is the share of latency pairs in which the later run is slower, equal ones
    counting half.  ``z`` says how many standard deviations that lies from one half, ties
    considered; it is null if all latencies are equal.  Beyond ``limit`` the verdict is ``slower``
    or ``faster``.  Requests without a latency only help to tell when a run began.
    """
    what = ["method", "endpoint"]
    keys = ["run_id", *what]
    # Stored, so that requests are read and counted once, and no task also holds what counting takes.
    stored = written(requests.groupBy(*keys, F.col("latency_ms").alias("v")).agg(
        F.count("*").alias("c"), F.min("started_at").alias("began")), "latency-counts")
    counted = F.when(F.col("v").isNotNull(), F.col("c"))
    runs = stored.groupBy(*keys).agg(F.min("began").alias("began"), F.sum(counted).alias("n")).withColumn(
        "began", F.min("began").over(Window.partitionBy("run_id"))).where("run_id is not null and n is not null")
    order = Window.partitionBy(*what).orderBy("began", "run_id")
    # Stored too, so that the numbers of comparisons stay.  They grow with the runs: never broadcast.
    pairs = written(runs.select(
        *keys, F.lag("run_id").over(order).alias("baseline_run_id"), "n", F.lag("n").over(order).alias("m")).where(
        "baseline_run_id is not null").withColumn("pair", F.monotonically_increasing_id()),
        "compared-runs").hint("merge")
    # Latencies of a run count in its own comparison (a) and, as baseline, in the next run's (b).  They
    # are moved and sorted with the number of the comparison, not with its texts.
    sides = pairs.select("pair", "n", "m", *what, F.posexplode(F.array("run_id", "baseline_run_id")).alias(
        "side", "run_id"))
    none = F.lit(0).cast("long")
    values = stored.where("v is not null").join(sides, keys).select(
        "pair", "n", "m", "v", F.when(F.col("side") == 0, F.col("c")).otherwise(none).alias("a"),
        F.when(F.col("side") == 1, F.col("c")).otherwise(none).alias("b"))
    upto = Window.partitionBy("pair").orderBy("v")
    equal = upto.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = values.select(
        "*", F.sum("a").over(upto).alias("a_upto"), F.sum("b").over(upto).alias("b_upto"),
        F.sum("a").over(equal).alias("a_equal"), F.sum("b").over(equal).alias("b_equal"))
    same = (F.col("a_equal") + F.col("b_equal")).cast("double")
    tests = ranked.groupBy("pair").agg(
        F.min(F.when(F.col("a_upto") * 2 >= F.col("n"), F.col("v"))).alias("median_ms"),
        F.min(F.when(F.col("b_upto") * 2 >= F.col("m"), F.col("v"))).alias("baseline_median_ms"),
        F.sum(F.col("a") * (F.col("b_upto") - F.col("b_equal") / 2)).alias("wins"),
        F.sum((F.col("a") + F.col("b")) * (same * same - 1)).alias("ties"),
        (F.min("v") < F.max("v")).alias("differ")).join(pairs, "pair")
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    spread = F.sqrt((n + m + 1 - F.col("ties") / ((n + m) * (n + m - 1))) / (12 * n * m))
    z = F.when(F.col("differ"), (F.col("slower_share") - 0.5) / spread)
    verdict = F.when(F.col("z") > limit, "slower").when(F.col("z") < -limit, "faster").otherwise("same")
    return tests.withColumn("slower_share", F.col("wins") / (n * m)).withColumn("z", z).select(
        *keys, "baseline_run_id", "n", "m", "median_ms", "baseline_median_ms", "slower_share", "z",
        verdict.alias("verdict"))
