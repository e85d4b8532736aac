"""Host and network benchmark logs turned into metric tables.

A log file is a sequence of sections, each opened by a banner line.  A line's
section is the number of banners up to it, counted block by block so that a
large file is spread over many tasks; only banner and metric lines take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.functions.ordering import running_count

# Host banners: "=== Benchmarking TYPE (USER@ADDR) ===" or "=== Benchmarking TYPE at ADDR ===".
HOST_BANNER = r"^=== Benchmarking (\S+) (?:\([^@()]*@([^()]+)\)|at (\S+)) ===$"
# Link banners: "=== [client] REGION-TYPE (ADDR) --> [server] REGION-TYPE (ADDR) ===".
LINK_BANNER = (r"^=== \[client\] ([^-\s]+)-(\S+) \(([^)]*)\) --> "
               r"\[server\] ([^-\s]+)-(\S+) \(([^)]*)\) ===$")
CPU_EVENTS = r"events per second:\s*([0-9.]+)"
CPU_LATENCY_AVG = r"^\s*avg:\s*([0-9.]+)"
MEMORY_RATE = r"\(([0-9.]+) MiB/sec\)"
PING_TARGET = r"^PING (\S+)"
PING_REPLY = r"time=([0-9.]+) ms"
PING_COUNTS = r"^(\d+) packets transmitted, (\d+) received"
BANDWIDTH = r"([0-9.]+) ([KMG])bits/sec\s*$"

# Bandwidth unit prefix -> factor to Mbit/s.
MBIT_FACTOR = {"K": 0.001, "M": 1.0, "G": 1000.0}


LINE_BLOCK = 100_000  # lines per block when assigning lines to sections


def _sections(lines: DataFrame, banner: str, keep: list[str]) -> DataFrame:
    """Banner and kept lines tagged with ``section`` (1-based banner count in the file).

    Only banner and metric lines take part; lines before the first banner are left out.
    """
    line = F.col("line")
    is_banner = line.rlike(banner)
    relevant = lines.where(is_banner | F.col("_keep")).withColumn("_is_b", is_banner)
    block = F.floor(F.col("line_no") / LINE_BLOCK)
    counted = running_count(relevant, ["file_name"], "line_no", F.col("_is_b"), block, "section")
    return counted.where("section > 0").select(
        "file_name", "line_no", "line", F.col("section").cast("int"), "_is_b", *keep)


def _host_of_banner() -> list[Column]:
    """Instance type and address named by a host banner in ``line``."""
    address = [F.nullif(F.regexp_extract("line", HOST_BANNER, i), F.lit("")) for i in (2, 3)]
    return [F.regexp_extract("line", HOST_BANNER, 1).alias("instance_type"),
            F.coalesce(*address).alias("address")]


def _host_tagged(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    marked = lines.withColumn("_keep", line.rlike(CPU_EVENTS) | line.rlike(CPU_LATENCY_AVG)
                              | line.rlike(MEMORY_RATE))
    return _sections(marked, HOST_BANNER, [])


def host_sections(lines: DataFrame) -> DataFrame:
    """Every host section: ``file_name, section, instance_type, address``."""
    return _host_tagged(lines).where("_is_b").select("file_name", "section", *_host_of_banner())


def host_metrics(lines: DataFrame) -> DataFrame:
    """CPU and memory results per host section, one row per metric.

    Columns: file_name, section, instance_type, address, test, metric, value, unit.
    A section reports each metric once; its first occurrence counts.  The memory test
    prints an average latency of its own, so only one between the CPU result and the
    memory result is the CPU's.
    """
    line = F.col("line")

    def first(pattern: str):
        found = F.struct("line_no", F.regexp_extract(line, pattern, 1).try_cast("double").alias("value"))
        return F.min(F.when(~F.col("_is_b") & line.rlike(pattern), found))

    banner = F.min(F.when(F.col("_is_b"), line))
    sections = _host_tagged(lines).groupBy("file_name", "section").agg(
        banner.alias("line"), first(CPU_EVENTS).alias("events"),
        first(CPU_LATENCY_AVG).alias("latency"), first(MEMORY_RATE).alias("memory"))
    of_cpu = (F.col("latency.line_no") > F.col("events.line_no")) & (
        F.col("memory").isNull() | (F.col("latency.line_no") < F.col("memory.line_no")))

    def metric(found, test: str, name: str, unit: str):
        return F.when(found.isNotNull(), F.struct(
            F.lit(test).alias("test"), F.lit(name).alias("metric"),
            found["value"].alias("value"), F.lit(unit).alias("unit")))

    metrics = F.array_compact(F.array(
        metric(F.col("events"), "cpu", "events_per_s", "events/s"),
        metric(F.when(of_cpu, F.col("latency")), "cpu", "latency_avg_ms", "ms"),
        metric(F.col("memory"), "memory", "mib_per_s", "MiB/s")))
    return sections.select("file_name", "section", *_host_of_banner(), F.inline(metrics))


def link_stats(lines: DataFrame) -> DataFrame:
    """Ping and bandwidth statistics per link section (failed links keep null values)."""
    line = F.col("line")
    marked = lines.withColumn("_keep", line.rlike(PING_TARGET) | line.rlike(PING_REPLY)
                              | line.rlike(PING_COUNTS) | line.rlike(BANDWIDTH))
    tagged = _sections(marked, LINK_BANNER, [])
    banners = tagged.where("_is_b").select(
        "file_name", "section",
        *[F.regexp_extract("line", LINK_BANNER, i).alias(n) for i, n in enumerate(
            ["client_region", "client_type", "client_addr", "server_region", "server_type",
             "server_addr"], start=1)])
    body = tagged.where(~F.col("_is_b"))
    reply = F.when(line.rlike(PING_REPLY), F.regexp_extract(line, PING_REPLY, 1).try_cast("double"))
    bw = F.when(line.rlike(BANDWIDTH), F.regexp_extract(line, BANDWIDTH, 1).try_cast("double")
                * F.when(F.regexp_extract(line, BANDWIDTH, 2) == "G", 1000.0)
                .when(F.regexp_extract(line, BANDWIDTH, 2) == "M", 1.0).otherwise(0.001))
    stats = body.groupBy("file_name", "section").agg(
        F.min_by(F.when(line.rlike(PING_TARGET), F.regexp_extract(line, PING_TARGET, 1)),
                 F.when(line.rlike(PING_TARGET), F.col("line_no"))).alias("target"),
        F.max(F.when(line.rlike(PING_COUNTS), F.regexp_extract(line, PING_COUNTS, 1).cast("int"))).alias("sent"),
        F.max(F.when(line.rlike(PING_COUNTS), F.regexp_extract(line, PING_COUNTS, 2).cast("int"))).alias("received"),
        F.count(reply).alias("replies"), F.min(reply).alias("rtt_min"), F.avg(reply).alias("rtt_avg"),
        F.max(reply).alias("rtt_max"), F.stddev_pop(reply).alias("rtt_mdev"),
        F.min_by(bw, F.when(bw.isNotNull(), F.col("line_no"))).alias("mbps"))
    return banners.join(stats, ["file_name", "section"], "left").select(
        "file_name", "section", "client_region", "client_type", "server_region", "server_type",
        "target", "sent", "received",
        F.try_divide(100.0 * (F.col("sent") - F.col("received")), F.col("sent")).alias("loss_pct"),
        "replies", "rtt_min", "rtt_avg", "rtt_max", "rtt_mdev", "mbps")


def benchmark_ranking(metrics: DataFrame, sections: DataFrame | None = None) -> DataFrame:
    """Mean CPU and memory results per instance type, dense-ranked highest first.

    ``hosts`` counts the type's host sections from ``sections`` when given (so a
    section without readable metrics still counts), else from the metric rows.
    """
    means = metrics.groupBy("instance_type").agg(
        F.avg(F.when(F.col("metric") == "events_per_s", F.col("value"))).alias("cpu_events_per_s"),
        F.avg(F.when(F.col("metric") == "mib_per_s", F.col("value"))).alias("mem_mib_per_s"))
    src = sections if sections is not None else metrics.select(
        "instance_type", "file_name", "section").distinct()
    hosts = src.groupBy("instance_type").agg(
        F.countDistinct("file_name", "section").alias("hosts"))
    per_type = hosts.join(means, "instance_type", "left")
    cpu = Window.orderBy(F.col("cpu_events_per_s").desc_nulls_last())
    mem = Window.orderBy(F.col("mem_mib_per_s").desc_nulls_last())
    return per_type.select("instance_type", "hosts", "cpu_events_per_s", "mem_mib_per_s",
                           F.dense_rank().over(cpu).cast("int").alias("cpu_position"),
                           F.dense_rank().over(mem).cast("int").alias("mem_position"))


def region_matrix(links: DataFrame, regions=("Harbor", "Summit", "Valley", "Delta")) -> DataFrame:
    """Per client region: mean Mbit/s to each listed server region, failures, mean RTT."""
    ok = links.where(F.col("mbps").isNotNull())
    wide = ok.groupBy("client_region").pivot("server_region", list(regions)).agg(F.avg("mbps"))
    for r in regions:
        wide = wide.withColumnRenamed(r, f"to_{r.lower()}_mbps")
    side = links.groupBy("client_region").agg(
        F.count_if(F.col("mbps").isNull()).alias("failed_links"),
        F.avg(F.when(F.col("replies") > 0, F.col("rtt_avg"))).alias("mean_rtt_ms"))
    return side.join(wide, "client_region", "left").select(
        "client_region", *[f"to_{r.lower()}_mbps" for r in regions], "failed_links", "mean_rtt_ms")
