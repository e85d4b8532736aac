"""Request statistics per window that late requests correct.

The stream keeps every window's statistics in its state, closed or not, so a late request changes
its own window and nothing is counted again.  Each batch appends the new versions of the windows
that it touched to a table.  Counts only grow, so the version with the most requests is the newest,
and a batch that is written twice after a restart does no harm.

A window closes once a request arrives that was received ``lateness_s`` after the window's end.
From then on :func:`published` shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumen.operators.loadtest import completion, is_failure
from lumen.streaming.jobs import read_stream

COLUMNS = ("endpoint", "window_start", "window_end", "first_requests", "late_requests", "requests",
           "failures", "avg_ms", "max_ms", "p95_ms", "corrected_at")


def corrected_stats(requests: DataFrame, lateness_s: int = 600, window_s: int = 60) -> DataFrame:
    """Statistics per endpoint and window over all requests, with the late ones told apart.

    Serves streams and stored tables.  Copies of a request count once, however late they come.
    ``closes_at`` is when requests become late, and ``last_received`` the latest arrival.
    """
    window = F.window("completed", f"{window_s} seconds")
    rows = requests.select("request_id", "endpoint", "status", "latency_ms", "received_at",
                           completion().alias("completed")).dropDuplicates(["request_id"])
    closes_at = F.col("w.end") + F.make_dt_interval(secs=F.lit(lateness_s))
    timed = rows.withColumn("w", window).withColumn("late", F.col("received_at") >= closes_at)
    return timed.groupBy("endpoint", "w").agg(
        F.count_if(~F.col("late")).alias("first_requests"), F.count_if("late").alias("late_requests"),
        F.count("*").alias("requests"), F.count_if(is_failure()).alias("failures"),
        F.avg("latency_ms").alias("avg_ms"), F.max("latency_ms").alias("max_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").alias("p95_ms"),
        F.max(F.when(F.col("late"), F.col("received_at"))).alias("corrected_at"),
        F.max("received_at").alias("last_received")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        closes_at.alias("closes_at"), "*").drop("w")


def start_corrected_stats(requests: DataFrame, table: str, checkpoint: str, lateness_s: int = 600,
                          window_s: int = 60, available_now: bool = True) -> StreamingQuery:
    """Append a new version of every window that arriving requests touch to ``table``."""
    def append(changed: DataFrame, _batch_id: int) -> None:
        changed.write.mode("append").parquet(table)

    writer = corrected_stats(requests, lateness_s, window_s).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def newest(versions: DataFrame) -> DataFrame:
    """The newest version of every window, open ones included."""
    values = [c for c in versions.columns if c not in ("endpoint", "window_start")]
    best = F.max_by(F.struct(*values), "requests").alias("best")
    return versions.groupBy("endpoint", "window_start").agg(best).select(
        "endpoint", "window_start", "best.*")


def published(versions: DataFrame) -> DataFrame:
    """Closed windows as they stand now, corrections included."""
    now = versions.agg(F.max("last_received").alias("now"))  # one row
    return newest(versions).join(F.broadcast(now), F.col("closes_at") <= F.col("now")).select(*COLUMNS)


def corrected_stats_job(spark: SparkSession, source: str, work_dir: str, lateness_s: int = 600,
                        window_s: int = 60, max_files: int | None = None) -> DataFrame:
    """Count what is new under ``source`` and return all windows, those still open included.

    Run again with the same ``work_dir``, it reads only files that came since.
    """
    query = start_corrected_stats(read_stream(spark, source, max_files), f"{work_dir}/versions",
                                  f"{work_dir}/checkpoint", lateness_s, window_s)
    query.awaitTermination()
    return newest(spark.read.parquet(f"{work_dir}/versions")).select(*COLUMNS)
