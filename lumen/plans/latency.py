"""Latency jobs over client logs (``request_log``) and request records (``http_requests``).

Jobs take ``(spark, base_dir)``.  ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the tables; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.latency import DEFAULT_CUTOFF, LATENCY_LINE
from lumen.operators import latency as ops
from lumen.operators.loadtest import distinct_requests
from lumen.session import output_dir
from lumen.sources.files import read_lines, run_of_file, write_lines
from lumen.sources.tables import read_table

LATENCY_LOG_PARSE_SQL = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_no)::BIGINT AS seq,
       ts, latency_ms FROM (
  SELECT run_id, line_no,
         strptime(replace(regexp_extract(line, '{LATENCY_LINE}', 1), ',', '.'), '%Y-%m-%d %H:%M:%S.%g') AS ts,
         regexp_extract(line, '{LATENCY_LINE}', 2)::DOUBLE AS latency_ms
  FROM request_log WHERE regexp_matches(line, '{LATENCY_LINE}'))
"""

_PHASED = f"""
SELECT *, CASE WHEN ts::TIME <= TIME '16:08:52.262' THEN 'cold' ELSE 'warm' END AS phase
FROM ({LATENCY_LOG_PARSE_SQL})
"""

LATENCY_PROFILE_SQL = f"""
SELECT run_id, (seq - 1) // 50 AS chunk, strftime(arg_min(ts, seq), '%H:%M:%S') AS label,
       count(*)::BIGINT AS n, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM ({LATENCY_LOG_PARSE_SQL}) GROUP BY run_id, chunk
"""

PHASE_LABELS_SQL = _PHASED

PHASE_SUMMARY_SQL = f"""
SELECT run_id, phase, count(*)::BIGINT AS n, quantile_cont(latency_ms, 0.05) AS p5_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       avg(latency_ms) AS mean_ms
FROM ({_PHASED}) GROUP BY run_id, phase
"""

PHASE_HISTOGRAM_SQL = f"""
WITH s AS ({_PHASED}),
g AS (SELECT run_id, phase,
             CASE WHEN min(latency_ms) = max(latency_ms) THEN min(latency_ms) - 0.5 ELSE min(latency_ms) END AS lo,
             CASE WHEN min(latency_ms) = max(latency_ms) THEN max(latency_ms) + 0.5 ELSE max(latency_ms) END AS hi
      FROM s GROUP BY run_id, phase),
w AS (SELECT *, (hi - lo) / 30 AS w FROM g),
b0 AS (SELECT s.run_id, s.phase, s.latency_ms AS x, w.lo, w.hi, w.w,
              least(floor((s.latency_ms - w.lo) * (30.0 / (w.hi - w.lo))), 29)::INT AS b
       FROM s JOIN w USING (run_id, phase)),
b1 AS (SELECT *, CASE WHEN x < b * w + lo THEN b - 1 ELSE b END AS c FROM b0),
b2 AS (SELECT run_id, phase,
              CASE WHEN c <> 29 AND x >= (CASE WHEN c + 1 >= 30 THEN hi ELSE (c + 1) * w + lo END)
                   THEN c + 1 ELSE c END AS bin FROM b1),
cnt AS (SELECT run_id, phase, bin, count(*) AS n FROM b2 GROUP BY ALL),
grid AS (SELECT w.*, gs.bin FROM w, (SELECT range::INT AS bin FROM range(30)) gs)
SELECT grid.run_id, grid.phase, grid.bin::INT AS bin, grid.bin * grid.w + grid.lo AS bin_lo,
       CASE WHEN grid.bin + 1 >= 30 THEN grid.hi ELSE (grid.bin + 1) * grid.w + grid.lo END AS bin_hi,
       coalesce(cnt.n, 0)::BIGINT AS n
FROM grid LEFT JOIN cnt USING (run_id, phase, bin)
"""

LATENCY_REPORT_FROM_LOG_SQL = f"""
WITH s AS ({_PHASED}),
chunks AS (SELECT run_id, quantile_cont(latency_ms, 0.95) AS p95
           FROM s GROUP BY run_id, (seq - 1) // 50)
SELECT run_id, count(*)::BIGINT AS n_samples,
       count(*) FILTER (WHERE phase = 'cold')::BIGINT AS n_cold,
       count(*) FILTER (WHERE phase = 'warm')::BIGINT AS n_warm,
       (SELECT max(p95) FROM chunks c WHERE c.run_id = s.run_id) AS worst_chunk_p95,
       quantile_cont(latency_ms, 0.5) FILTER (WHERE phase = 'cold') AS cold_p50,
       quantile_cont(latency_ms, 0.5) FILTER (WHERE phase = 'warm') AS warm_p50,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM s GROUP BY run_id
"""

_ANSWERED = """
SELECT DISTINCT ON (request_id) * FROM http_requests
"""

REQUEST_LATENCY_PROFILE_SQL = f"""
WITH r AS (SELECT * FROM ({_ANSWERED}) WHERE latency_ms IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY run_id, endpoint ORDER BY started_at, request_id) AS pos FROM r)
SELECT run_id, endpoint, (pos - 1) // 50 AS chunk, arg_min(started_at, pos) AS first_start,
       count(*)::BIGINT AS n, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM p GROUP BY run_id, endpoint, chunk
"""


def latency_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed latency lines of the client log table, without numbers: one scan, no shuffle."""
    return ops.parse_latency_lines(read_table(spark, base_dir, "request_log"))


def latency_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered latency samples parsed from the client log table."""
    lines = read_table(spark, base_dir, "request_log").select("run_id", "line_no", "line")
    return ops.parse_latency_log(lines)


def latency_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the client logs into numbered samples and write them as a Parquet table."""
    path = output_dir(spark, "latency_samples")
    latency_samples(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def latency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, p50/p95/max over consecutive chunks of 50 samples, labelled by first time of day."""
    return ops.latency_profile(latency_samples(spark, base_dir))


def phase_labels(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every sample labelled cold or warm by its time of day against ``cutoff``."""
    return ops.label_phases(latency_samples(spark, base_dir), cutoff)


def phase_summary(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per run and phase: count, p5/p50/p95 (linear interpolation) and mean latency."""
    return ops.phase_summary(latency_lines(spark, base_dir), cutoff)


def phase_summary_by_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, latencies of its first seven seconds against the rest."""
    return ops.phase_summary_by_datetime(latency_lines(spark, base_dir))


def phase_summary_approx(spark: SparkSession, base_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Phase summary over all runs together, with sketch percentiles."""
    return ops.phase_summary_approx(latency_lines(spark, base_dir), cutoff)


def phase_histogram(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Thirty equal-width latency bins per run and phase over that group's own range."""
    return ops.phase_histogram(latency_lines(spark, base_dir), cutoff)


def latency_report_from_log(spark: SparkSession, base_dir: str,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per-run cold/warm report; the log is parsed once into a written samples table."""
    path = output_dir(spark, "latency_report_samples")
    latency_lines(spark, base_dir).write.mode("errorifexists").parquet(path)
    samples = ops.label_phases(ops.number_samples(spark.read.parquet(path)), cutoff)
    worst = ops.latency_profile(samples).groupBy("run_id").agg(
        F.max("p95_ms").alias("worst_chunk_p95"))
    cold, warm = F.col("phase") == "cold", F.col("phase") == "warm"
    per_run = samples.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(cold).alias("n_cold"), F.count_if(warm).alias("n_warm"),
        F.percentile(F.when(cold, F.col("latency_ms")), F.lit(0.5)).alias("cold_p50"),
        F.percentile(F.when(warm, F.col("latency_ms")), F.lit(0.5)).alias("warm_p50"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_run.join(worst, "run_id", "left").select(
        "run_id", "n_samples", "n_cold", "n_warm", "worst_chunk_p95", "cold_p50", "warm_p50",
        "first_ts", "last_ts")


def analyse_log_files(spark: SparkSession, path: str, cutoff: str = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """The whole latency analysis of a folder of client log files.

    Each run is one file, or one ``run_id=...`` folder.  The files are parsed once, into stored
    samples that feed three written tables: ``profile`` over chunks of 50 samples in file order,
    ``summary`` of cold against warm requests, and ``histogram`` of both in 30 bins.
    """
    root = output_dir(spark, "latency_analysis")
    lines = read_lines(spark, path)
    named = lines.select(run_of_file(F.col("file_name")).alias("run_id"), "line_no",
                         F.col("value").alias("line"))
    ops.parse_latency_lines(named).write.parquet(f"{root}/samples")
    samples = spark.read.parquet(f"{root}/samples")
    labelled = ops.label_phases(ops.number_samples(samples), cutoff)
    tables = {"profile": ops.latency_profile(labelled, counted={"n_cold": F.col("phase") == "cold"}),
              "summary": ops.phase_summary(samples, cutoff),
              "histogram": ops.phase_histogram(samples, cutoff)}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


def cold_start_cutoff(spark: SparkSession, base_dir: str, slow_ms: float = 400.0,
                      warm_streak: int = 20) -> DataFrame:
    """Per run, where the cold start ends: the sample before the first lasting warm streak."""
    return ops.cold_start_cutoff(latency_samples(spark, base_dir), slow_ms, warm_streak)


def request_latency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and endpoint, p50/p95/max over chunks of 50 answered requests in start order."""
    reqs = distinct_requests(read_table(spark, base_dir, "http_requests"))
    return ops.request_chunks(reqs).select(
        "run_id", "endpoint", "chunk", "first_start", "n", "p50_ms", "p95_ms", "max_ms")


def request_log_render(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render request records as client log text; one folder of text parts per run.

    Within a run's folder, part files in name order hold the lines in order.
    Returns the rendered lines as ``run_id, line_no, line``.
    """
    reqs = distinct_requests(read_table(spark, base_dir, "http_requests"))
    table = output_dir(spark, "request_log_lines")
    ops.render_request_log(reqs).write.mode("errorifexists").parquet(table)
    lines = spark.read.parquet(table)
    text_path = output_dir(spark, "request_log_text")
    ordered = lines.repartitionByRange("run_id", "line_no").sortWithinPartitions(
        "run_id", "line_no")
    write_lines(ordered.withColumnRenamed("line", "value"), "value", text_path,
                partition_by="run_id")
    return lines
