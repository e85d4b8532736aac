"""Service and host measurement jobs: counter rates, scaling trials, benchmark logs.

Jobs take ``(spark, base_dir)``.  ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.operators import benchlogs, counters
from lumen.sources.tables import read_table

# ---------------------------------------------------------------- SQL

_INCREASES = """
WITH s AS (SELECT DISTINCT ON (instance, scraped_at) * FROM counter_scrapes),
d AS (SELECT job, instance, scraped_at, epoch_us(scraped_at) AS us,
        CASE WHEN lag(latency_sum) OVER w IS NULL THEN 0
             WHEN latency_sum >= lag(latency_sum) OVER w THEN latency_sum - lag(latency_sum) OVER w
             ELSE latency_sum END AS ds,
        CASE WHEN lag(latency_count) OVER w IS NULL THEN 0
             WHEN latency_count >= lag(latency_count) OVER w THEN latency_count - lag(latency_count) OVER w
             ELSE latency_count END AS dc
      FROM s WINDOW w AS (PARTITION BY instance ORDER BY scraped_at))
"""

COUNTER_RATE_SQL = _INCREASES + """
SELECT job, instance, scraped_at AS ts,
  CASE WHEN count(*) OVER f >= 2 THEN (sum(ds) OVER f - first_value(ds) OVER f) / ((us - min(us) OVER f) / 1e6) END AS sum_rate,
  CASE WHEN count(*) OVER f >= 2 THEN (sum(dc) OVER f - first_value(dc) OVER f) / ((us - min(us) OVER f) / 1e6) END AS count_rate
FROM d WINDOW f AS (PARTITION BY instance ORDER BY us RANGE BETWEEN 119999999 PRECEDING AND CURRENT ROW)
"""

COUNTER_MEAN_LATENCY_SQL = f"""
SELECT job, instance, ts,
       CASE WHEN count_rate <> 0 THEN 1000 * sum_rate / count_rate END AS latency_ms
FROM ({COUNTER_RATE_SQL})
"""

_PER_INSTANCE = _INCREASES + """
, i AS (SELECT job, instance, sum(ds) AS si, sum(dc) AS ci FROM d GROUP BY job, instance)
"""

SERVICE_BOTTLENECKS_SQL = _PER_INSTANCE + """
, j AS (SELECT job, count(*)::BIGINT AS instances, sum(ci)::BIGINT AS requests,
               CASE WHEN sum(ci) <> 0 THEN 1000 * sum(si) / sum(ci) END AS mean_latency_ms
        FROM i GROUP BY job)
SELECT job, instances, requests, mean_latency_ms,
       dense_rank() OVER (ORDER BY mean_latency_ms DESC NULLS LAST)::INTEGER AS position
FROM j
"""

DEPLOYMENT_BOTTLENECKS_SQL = _INCREASES + """
, p AS (SELECT *, row_number() OVER (PARTITION BY instance ORDER BY scraped_at) AS no FROM d),
t AS (SELECT DISTINCT ON (instance, deployed_at) * FROM scrape_targets),
g AS (SELECT region, job, version, count(DISTINCT p.instance)::BIGINT AS instances,
             sum(dc)::BIGINT AS requests,
             CASE WHEN sum(dc) <> 0 THEN 1000 * sum(ds) / sum(dc) END AS mean_latency_ms
      FROM p ASOF LEFT JOIN t ON p.instance = t.instance AND p.scraped_at >= t.deployed_at
      WHERE no > 1 GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY mean_latency_ms DESC NULLS LAST)::INTEGER AS position
FROM g
"""

SLOWEST_INSTANCES_SQL = _PER_INSTANCE + """
SELECT row_number() OVER (ORDER BY 1000 * si / ci DESC, instance)::INTEGER AS position,
       job, instance, 1000 * si / ci AS mean_latency_ms
FROM i WHERE ci <> 0 ORDER BY position LIMIT 20
"""

SCALING_SPEEDUP_SQL = """
WITH g AS (SELECT deployment, workers, count(*)::BIGINT AS n, min(hashes_per_s) AS lo,
                  max(hashes_per_s) AS hi, avg(hashes_per_s) AS mean
           FROM scaling_trials WHERE hashes_per_s IS NOT NULL GROUP BY ALL)
SELECT g.*, CASE WHEN b.mean <> 0 THEN g.mean / b.mean END AS speedup
FROM g LEFT JOIN g b ON b.deployment = g.deployment AND b.workers = 1
"""

_HOST_BANNER = benchlogs.HOST_BANNER
_LINK_BANNER = benchlogs.LINK_BANNER

HOST_BENCHMARKS_SQL = f"""
WITH t AS (
  SELECT *, sum(CASE WHEN regexp_matches(line, '{_HOST_BANNER}') THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no)::INTEGER AS section,
         regexp_matches(line, '{_HOST_BANNER}') AS is_b
  FROM bench_log_lines),
b AS (SELECT file_name, section, regexp_extract(line, '{_HOST_BANNER}', 1) AS instance_type,
             coalesce(nullif(regexp_extract(line, '{_HOST_BANNER}', 2), ''),
                      nullif(regexp_extract(line, '{_HOST_BANNER}', 3), '')) AS address
      FROM t WHERE is_b),
m AS (
  SELECT file_name, section, line_no, 'cpu' AS test, 'events_per_s' AS metric,
         try_cast(regexp_extract(line, '{benchlogs.CPU_EVENTS}', 1) AS DOUBLE) AS value, 'events/s' AS unit
  FROM t WHERE section > 0 AND NOT is_b AND regexp_matches(line, '{benchlogs.CPU_EVENTS}')
  UNION ALL
  SELECT file_name, section, line_no, 'cpu', 'latency_avg_ms',
         try_cast(regexp_extract(line, '{benchlogs.CPU_LATENCY_AVG}', 1) AS DOUBLE), 'ms'
  FROM t WHERE section > 0 AND NOT is_b AND NOT regexp_matches(line, '{benchlogs.CPU_EVENTS}')
    AND regexp_matches(line, '{benchlogs.CPU_LATENCY_AVG}')
  UNION ALL
  SELECT file_name, section, line_no, 'memory', 'mib_per_s',
         try_cast(regexp_extract(line, '{benchlogs.MEMORY_RATE}', 1) AS DOUBLE), 'MiB/s'
  FROM t WHERE section > 0 AND NOT is_b AND NOT regexp_matches(line, '{benchlogs.CPU_EVENTS}')
    AND NOT regexp_matches(line, '{benchlogs.CPU_LATENCY_AVG}')
    AND regexp_matches(line, '{benchlogs.MEMORY_RATE}')),
f AS (SELECT file_name, section, test, metric, arg_min(value, line_no) AS value,
             arg_min(unit, line_no) AS unit FROM m GROUP BY ALL)
SELECT f.file_name, f.section, b.instance_type, b.address, f.test, f.metric, f.value, f.unit
FROM f JOIN b USING (file_name, section)
"""

_LINKS = f"""
WITH t AS (
  SELECT *, sum(CASE WHEN regexp_matches(line, '{_LINK_BANNER}') THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no)::INTEGER AS section,
         regexp_matches(line, '{_LINK_BANNER}') AS is_b
  FROM bench_log_lines),
b AS (SELECT file_name, section,
             regexp_extract(line, '{_LINK_BANNER}', 1) AS client_region,
             regexp_extract(line, '{_LINK_BANNER}', 2) AS client_type,
             regexp_extract(line, '{_LINK_BANNER}', 4) AS server_region,
             regexp_extract(line, '{_LINK_BANNER}', 5) AS server_type
      FROM t WHERE is_b),
x AS (SELECT file_name, section,
        arg_min(regexp_extract(line, '{benchlogs.PING_TARGET}', 1), line_no)
          FILTER (WHERE regexp_matches(line, '{benchlogs.PING_TARGET}')) AS target,
        max(try_cast(regexp_extract(line, '{benchlogs.PING_COUNTS}', 1) AS INT))
          FILTER (WHERE regexp_matches(line, '{benchlogs.PING_COUNTS}')) AS sent,
        max(try_cast(regexp_extract(line, '{benchlogs.PING_COUNTS}', 2) AS INT))
          FILTER (WHERE regexp_matches(line, '{benchlogs.PING_COUNTS}')) AS received,
        list(try_cast(regexp_extract(line, '{benchlogs.PING_REPLY}', 1) AS DOUBLE))
          FILTER (WHERE regexp_matches(line, '{benchlogs.PING_REPLY}')) AS replies,
        arg_min(try_cast(regexp_extract(line, '{benchlogs.BANDWIDTH}', 1) AS DOUBLE) *
                CASE regexp_extract(line, '{benchlogs.BANDWIDTH}', 2) WHEN 'G' THEN 1000 WHEN 'M' THEN 1 ELSE 0.001 END,
                line_no) FILTER (WHERE regexp_matches(line, '{benchlogs.BANDWIDTH}')) AS mbps
      FROM t WHERE section > 0 AND NOT is_b GROUP BY ALL),
links AS (
  SELECT b.*, x.target, x.sent, x.received,
         CASE WHEN x.sent <> 0 THEN 100.0 * (x.sent - x.received) / x.sent END AS loss_pct,
         list_min(x.replies) AS rtt_min, list_avg(x.replies) AS rtt_avg,
         list_max(x.replies) AS rtt_max,
         sqrt(list_aggregate(x.replies, 'var_pop')) AS rtt_mdev, x.mbps,
         coalesce(len(x.replies), 0) AS n_replies
  FROM b LEFT JOIN x USING (file_name, section))
"""

LINK_RTT_SQL = _LINKS + """
SELECT file_name, section, client_region, client_type, server_region, server_type, target,
       sent, received, loss_pct, rtt_min, rtt_avg, rtt_max, rtt_mdev FROM links
"""

LINK_BANDWIDTH_SQL = _LINKS + """
SELECT file_name, section, client_region, server_region, target, mbps, rtt_avg AS rtt_avg_ms FROM links
"""

_HOST_SECTIONS = f"""
SELECT file_name, section, regexp_extract(line, '{_HOST_BANNER}', 1) AS instance_type FROM (
  SELECT *, sum(CASE WHEN regexp_matches(line, '{_HOST_BANNER}') THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name ORDER BY line_no)::INTEGER AS section
  FROM bench_log_lines) WHERE regexp_matches(line, '{_HOST_BANNER}')
"""

BENCHMARK_RANKING_SQL = f"""
WITH m AS ({HOST_BENCHMARKS_SQL}),
h AS (SELECT instance_type, count(*)::BIGINT AS hosts FROM ({_HOST_SECTIONS}) GROUP BY instance_type),
g AS (SELECT h.instance_type, h.hosts,
             avg(value) FILTER (WHERE metric = 'events_per_s') AS cpu_events_per_s,
             avg(value) FILTER (WHERE metric = 'mib_per_s') AS mem_mib_per_s
      FROM h LEFT JOIN m USING (instance_type) GROUP BY h.instance_type, h.hosts)
SELECT *, dense_rank() OVER (ORDER BY cpu_events_per_s DESC NULLS LAST)::INTEGER AS cpu_position,
          dense_rank() OVER (ORDER BY mem_mib_per_s DESC NULLS LAST)::INTEGER AS mem_position
FROM g
"""

REGION_BANDWIDTH_MATRIX_SQL = _LINKS + """
SELECT client_region,
       avg(mbps) FILTER (WHERE server_region = 'Harbor') AS to_harbor_mbps,
       avg(mbps) FILTER (WHERE server_region = 'Summit') AS to_summit_mbps,
       avg(mbps) FILTER (WHERE server_region = 'Valley') AS to_valley_mbps,
       avg(mbps) FILTER (WHERE server_region = 'Delta') AS to_delta_mbps,
       count(*) FILTER (WHERE mbps IS NULL)::BIGINT AS failed_links,
       avg(rtt_avg) FILTER (WHERE n_replies > 0) AS mean_rtt_ms
FROM links GROUP BY client_region
"""


# ---------------------------------------------------------------- jobs

def scrapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter scrapes, one copy per (instance, scrape time)."""
    return counters.distinct_scrapes(read_table(spark, base_dir, "counter_scrapes"))


def counter_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset-aware per-second rates of both counters over a trailing two-minute range."""
    return counters.counter_rate(scrapes(spark, base_dir))


def counter_mean_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean latency per instance over a trailing two-minute range, from the two rates."""
    return counters.counter_mean_latency(scrapes(spark, base_dir))


def service_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services ranked by mean latency from their whole-series counter increases."""
    return counters.service_bottlenecks(scrapes(spark, base_dir))


def deployment_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services ranked by mean latency per region and the version deployed at the time."""
    targets = read_table(spark, base_dir, "scrape_targets").distinct()
    return counters.deployment_bottlenecks(scrapes(spark, base_dir), targets)


def slowest_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 instances with the highest whole-series mean latency."""
    return counters.slowest_instances(scrapes(spark, base_dir))


def scaling_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throughput range and speed-up over one worker, per deployment and worker count."""
    return counters.scaling_speedup(read_table(spark, base_dir, "scaling_trials"))


def _bench_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bench_log_lines").select("file_name", "line_no", "line")


def host_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """CPU and memory results per benchmarked host section, one row per metric."""
    return benchlogs.host_metrics(_bench_lines(spark, base_dir))


def link_rtt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ping round-trip statistics and packet loss per measured link."""
    return benchlogs.link_stats(_bench_lines(spark, base_dir)).select(
        "file_name", "section", "client_region", "client_type", "server_region", "server_type",
        "target", "sent", "received", "loss_pct", "rtt_min", "rtt_avg", "rtt_max", "rtt_mdev")


def link_bandwidth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bandwidth per link in Mbit/s beside its mean round-trip time."""
    return benchlogs.link_stats(_bench_lines(spark, base_dir)).select(
        "file_name", "section", "client_region", "server_region", "target", "mbps",
        F.col("rtt_avg").alias("rtt_avg_ms"))


def benchmark_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance types compared on mean CPU and memory results, with dense-rank positions."""
    lines = _bench_lines(spark, base_dir)
    return benchlogs.benchmark_ranking(benchlogs.host_metrics(lines), benchlogs.host_sections(lines))


def region_bandwidth_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean bandwidth from each client region to each server region, with failures and RTT."""
    return benchlogs.region_matrix(benchlogs.link_stats(_bench_lines(spark, base_dir)))
