"""Load-test statistics from per-request records.

Request records may be delivered twice; :func:`distinct_requests` keeps one
copy per ``request_id`` (a hash shuffle on near-unique rows, so it does not
skew).  A failure is status 0 (no response) or status >= 400.

Nearest-rank percentiles are exact and count distinct latencies per group
before ranking them (``functions.stats.nearest_rank``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.functions.latency import plus_millis
from lumen.functions.stats import LOADTEST_PERCENTILES, approx_percentiles, nearest_rank
from lumen.operators.history import history, tick


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``.

    Copies of a request are identical rows, so a whole-row ``distinct`` keeps one:
    it plans as a hash aggregate on grouping keys, which lets later filters reach
    the scan (a keyed ``dropDuplicates`` keeps other columns through ``first``,
    which sorts and blocks pushdown).
    """
    return requests.distinct()


def is_failure(status: Column | None = None) -> Column:
    """A failed request: status 0 (no response) or status 400 and above."""
    s = F.col("status") if status is None else status
    return (s == 0) | (s >= 400)


def completion() -> Column:
    """Completion time: ``started_at + latency_ms``, or ``started_at`` without a latency."""
    return F.coalesce(plus_millis(F.col("started_at"), F.col("latency_ms")), F.col("started_at"))


def answered_at() -> Column:
    """``started_at + latency_ms``; null for a request that got no response."""
    return plus_millis(F.col("started_at"), F.col("latency_ms"))


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def endpoint_stats(requests: DataFrame) -> DataFrame:
    """Per run: one row per (method, endpoint) and one ``Aggregated`` row (method null).

    Rows are expanded once into both levels, so every statistic, percentiles
    included, is computed by one grouping.
    """
    levels = F.array(
        F.struct(F.lit(0).alias("level"), F.col("method").alias("m"), F.col("endpoint").alias("e")),
        F.struct(F.lit(1).alias("level"), F.lit("").alias("m"), F.lit("Aggregated").alias("e")))
    rows = requests.select(
        "run_id", F.inline(levels), "latency_ms", "response_bytes", "started_at",
        answered_at().alias("done"), is_failure().alias("failed"))
    keys = ["run_id", "level", "m", "e"]
    main = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failures"),
        F.avg("latency_ms").alias("avg_ms"), F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"), F.avg("response_bytes").alias("avg_bytes"),
        _seconds_between(F.min("started_at"), F.max("done")).alias("_span"))
    pct = nearest_rank(rows, keys, "latency_ms", LOADTEST_PERCENTILES)
    out = main.join(pct, keys, "left")
    names = list(LOADTEST_PERCENTILES)
    return out.select(
        "run_id", F.when(F.col("level") == 1, F.lit(None).cast("string")).otherwise(
            F.col("m")).alias("method"), F.col("e").alias("endpoint"),
        "requests", "failures", F.col("p50").alias("median_ms"), "avg_ms", "min_ms", "max_ms",
        "avg_bytes",
        F.try_divide(F.col("requests").cast("double"), F.col("_span")).alias("rps"),
        F.try_divide(F.col("failures").cast("double"), F.col("_span")).alias("failures_per_s"),
        *names)


def endpoint_stats_approx(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per endpoint over all runs: exact counts and sketch percentiles p50, p90, p95, p99."""
    pct = approx_percentiles("latency_ms", [0.5, 0.9, 0.95, 0.99], accuracy)
    out = requests.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_failure()).alias("failures"),
        pct.alias("_p"))
    return out.select("endpoint", "requests", "failures",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])])


def failure_counts(requests: DataFrame) -> DataFrame:
    """Failed requests per run, method, endpoint and exact error text (null is a group)."""
    return requests.where(is_failure()).groupBy("run_id", "method", "endpoint", "error").agg(
        F.count(F.lit(1)).alias("occurrences"))


def exception_counts(requests: DataFrame) -> DataFrame:
    """Requests without a response per run and message, with the workers that saw them."""
    return requests.where(F.col("status") == 0).groupBy("run_id", F.col("error").alias("message")).agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_set("worker")).alias("nodes"))


def run_summary(requests: DataFrame) -> DataFrame:
    """Siege-style per-run summary; divisions by zero give null."""
    ok = (F.col("status") >= 200) & (F.col("status") <= 399)
    agg = requests.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(ok).alias("successful"),
        _seconds_between(F.min("started_at"), F.max(answered_at())).alias("elapsed_s"),
        (F.sum("response_bytes") / F.lit(1048576.0)).alias("data_mb"),
        (F.avg("latency_ms") / 1000.0).alias("response_s"),
        (F.sum("latency_ms") / 1000.0).alias("_busy_s"),
        (F.max("latency_ms") / 1000.0).alias("longest_s"),
        (F.min("latency_ms") / 1000.0).alias("shortest_s"))
    return agg.select(
        "run_id", "transactions", "successful",
        (F.col("transactions") - F.col("successful")).alias("failed"),
        F.try_divide(100.0 * F.col("successful"), F.col("transactions")).alias("availability"),
        "elapsed_s", "data_mb", "response_s",
        F.try_divide(F.col("transactions").cast("double"), F.col("elapsed_s")).alias("transaction_rate"),
        F.try_divide(F.col("data_mb"), F.col("elapsed_s")).alias("throughput_mbps"),
        F.try_divide(F.col("_busy_s"), F.col("elapsed_s")).alias("concurrency"),
        "longest_s", "shortest_s")


def slow_requests_by_worker(requests: DataFrame, threshold_ms: float = 400.0) -> DataFrame:
    """Per run and worker: answered requests, how many exceeded the threshold, and the first."""
    answered = requests.where(F.col("latency_ms").isNotNull())
    slow = F.col("latency_ms") > F.lit(float(threshold_ms))
    return answered.groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(slow).alias("slow"),
        F.min(F.when(slow, F.col("started_at"))).alias("first_slow")).select(
        "run_id", "worker", "requests", "slow",
        (F.col("slow") / F.col("requests")).alias("slow_share"), "first_slow")


def error_budget(requests: DataFrame, allowed_ratio: str = "0.01") -> DataFrame:
    """Per endpoint and UTC day of the start: failures against the allowed share of requests.

    ``allowed_ratio`` is decimal text, so that 3 failures in 300 requests stay within 0.01.
    """
    day = F.to_date(F.to_utc_timestamp("started_at", F.current_timezone()))
    allowed = F.lit(Decimal(allowed_ratio)) * F.col("requests")
    return requests.groupBy("endpoint", day.alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(is_failure()).alias("failures")).select(
        "endpoint", "day", "requests", "failures",
        (F.col("failures") / F.col("requests")).alias("failure_ratio"),
        allowed.cast("double").alias("allowed_failures"),
        F.try_divide(F.col("failures").cast("double"), allowed.cast("double")).alias("budget_used"),
        (F.col("failures") > allowed).alias("exceeded"))


# ---------------------------------------------------------------- history

_HISTORY_POINTS = {"p50": "0.50", "p95": "0.95", "p99": "0.99"}


def _completions(requests: DataFrame, *columns: str) -> DataFrame:
    """What a history needs of every request, with a run's requests of one second in one place.

    Requests that have an id count once.  Copies complete in the same second, so they meet there.
    """
    ids = [c for c in requests.columns if c == "request_id"]
    done = F.unix_micros(completion())
    rows = requests.select("run_id", *ids, *columns, done.alias("done_us"), tick(done).alias("tick_s"), "latency_ms",
                           "response_bytes", is_failure().alias("failed")).repartition("run_id", "tick_s")
    return distinct_requests(rows) if ids else rows


def stats_history(requests: DataFrame, window_s: int = 10) -> DataFrame:
    """Per run and whole UTC second: cumulative totals beside trailing-window rates.

    A request belongs to the first tick whose end (tick + 1 s) is at or after its completion.
    """
    return history(_completions(requests), ["run_id"], _HISTORY_POINTS, window_s).select(
        "run_id", F.timestamp_seconds("tick_s").alias("tick"), "total_requests", "total_failures",
        "total_median", "total_avg", "total_min", "total_max", "rps", "failures_per_s",
        *_HISTORY_POINTS)


def endpoint_history(requests: DataFrame, window_s: int = 10) -> DataFrame:
    """Like :func:`stats_history` per method and endpoint, with all percentiles and mean sizes.

    ``Aggregated`` rows, of null method, cover the whole run.
    """
    levels = F.inline(F.array(
        F.struct(F.lit(0).alias("level"), "method", "endpoint"),
        F.struct(F.lit(1).alias("level"), F.lit("").alias("method"), F.lit("Aggregated").alias("endpoint"))))
    rows = _completions(requests, "method", "endpoint").select(levels.alias("level", "m", "e"), "run_id", "done_us", "tick_s",
                                         "latency_ms", "response_bytes", "failed")
    return history(rows, ["run_id", "level", "m", "e"], LOADTEST_PERCENTILES, window_s).withColumns({
        "tick": F.timestamp_seconds("tick_s"), "method": F.when(F.col("level") == 0, F.col("m")),
        "endpoint": F.col("e")}).drop("level", "m", "e", "tick_s")
