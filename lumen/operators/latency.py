"""Latency samples from client logs: parsing, chunk profiles, cold/warm phases, bins.

Samples are numbered in file order among matching lines (not time order) with
the two-level scheme of ``functions.ordering``, so one long run never has to
sit in a single task.  Chunk statistics group on ``(run, chunk)``, which keeps
groups at 50 rows.  Phase statistics use Spark's exact ``percentile`` (linear
interpolation at p*(n-1)), whose state grows with distinct latencies only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.functions import latency as lat
from lumen.functions.ordering import latest_marker, ordered_position
from lumen.functions.stats import approx_percentiles, linear_percentiles

LINE_BLOCK = 1_000_000  # lines per numbering block


def parse_latency_log(lines: DataFrame, run: str = "run_id", line_no: str = "line_no",
                      line: str = "line") -> DataFrame:
    """``run_id, seq, ts, latency_ms`` for every well-formed latency line.

    ``seq`` is the 1-based position among the run's samples in line order.
    """
    return number_samples(parse_latency_lines(lines, run, line_no, line))


def number_samples(samples: DataFrame) -> DataFrame:
    """Parsed lines with ``seq``, their position in the run, in place of ``line_no``.

    Numbering reads its input twice, so give it stored rows where parsing is costly.
    """
    numbered = ordered_position(samples, ["run_id"], ["line_no"],
                                block=F.floor(F.col("line_no") / LINE_BLOCK), name="seq")
    return numbered.select("run_id", "seq", "ts", "latency_ms")


def parse_latency_lines(lines: DataFrame, run: str = "run_id", line_no: str = "line_no",
                        line: str = "line") -> DataFrame:
    """Row-local form of the parser (no numbering): ``run_id, line_no, ts, latency_ms``.

    Suitable for streams, where each line is parsed on arrival.
    """
    text = F.col(line)
    out = lines.where(lat.is_latency_line(text)).select(
        F.col(run).alias("run_id"), F.col(line_no).alias("line_no"),
        lat.stamp_of(text).alias("ts"), lat.latency_of(text).alias("latency_ms"))
    return out.where(F.col("ts").isNotNull())


def chunk_profile(samples: DataFrame, by: Sequence[str], position: str, size: int = 50,
                  label: F.Column | None = None, label_name: str = "label",
                  value: str = "latency_ms", counted: dict[str, F.Column] | None = None) -> DataFrame:
    """p50, p95 and max over consecutive chunks of ``size`` rows in ``position`` order.

    ``chunk`` 0 holds positions 1..size; a short last chunk is kept.  ``label``
    is taken from the chunk's first row by position.  ``counted`` names further
    columns, each the number of rows that meet a condition.
    """
    counted = counted or {}
    by = list(by)
    chunked = samples.withColumn("chunk", F.floor((F.col(position) - 1) / size).cast("bigint"))
    pct = linear_percentiles(value, [0.5, 0.95])
    aggs = [F.count(F.lit(1)).alias("n"), *(F.count_if(c).alias(k) for k, c in counted.items()), pct.alias("_p"), F.max(value).alias("max_ms")]
    if label is not None:
        aggs.append(F.min_by(label, F.col(position)).alias(label_name))
    out = chunked.groupBy(*by, "chunk").agg(*aggs)
    cols = [*by, "chunk"] + ([label_name] if label is not None else []) + [
        "n", *counted, F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), "max_ms"]
    return out.select(*cols)


def latency_profile(samples: DataFrame, size: int = 50,
                    counted: dict[str, F.Column] | None = None) -> DataFrame:
    """Per run and chunk of ``size`` samples in file order, labelled by first time of day."""
    return chunk_profile(samples, ["run_id"], "seq", size,
                         label=F.date_format("ts", "HH:mm:ss"), counted=counted)


def label_phases(samples: DataFrame, cutoff: str = lat.DEFAULT_CUTOFF) -> DataFrame:
    """Adds ``phase``: cold at or before the time-of-day ``cutoff``, warm after it."""
    return samples.withColumn("phase", lat.phase_of(F.col("ts"), cutoff))


def phase_summary(samples: DataFrame, cutoff: str = lat.DEFAULT_CUTOFF,
                  by: Sequence[str] = ("run_id",)) -> DataFrame:
    """n, p5, p50, p95 (linear) and mean per group and phase; empty phases give no row."""
    pct = linear_percentiles("latency_ms", [0.05, 0.5, 0.95])
    out = label_phases(samples, cutoff).groupBy(*by, "phase").agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p"), F.avg("latency_ms").alias("mean_ms"))
    return out.select(*by, "phase", "n", F.col("_p")[0].alias("p5_ms"),
                      F.col("_p")[1].alias("p50_ms"), F.col("_p")[2].alias("p95_ms"), "mean_ms")


def phase_summary_by_datetime(samples: DataFrame, cutoffs: DataFrame | None = None,
                              cold_s: int = 7) -> DataFrame:
    """Cold and warm latencies per run, split at a full timestamp.

    ``cutoffs`` gives ``run_id, cutoff``; a run without one is cut ``cold_s`` seconds after
    its earliest sample.  Unlike a time of day, this also splits runs that cross midnight.
    """
    cut = samples.groupBy("run_id").agg(
        (F.min("ts") + F.expr(f"INTERVAL {cold_s} SECONDS")).alias("cutoff"))
    if cutoffs is not None:
        given = cutoffs.select("run_id", F.col("cutoff").cast("timestamp_ntz").alias("_given"))
        cut = cut.join(given, "run_id", "left").select(
            "run_id", F.coalesce("_given", "cutoff").alias("cutoff"))
    phase = F.when(F.col("ts") <= F.col("cutoff"), "cold").otherwise("warm")
    out = samples.join(cut, "run_id").groupBy("run_id", phase.alias("phase"), "cutoff").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        linear_percentiles("latency_ms", [0.05, 0.5, 0.95]).alias("_p"),
        F.avg("latency_ms").alias("mean_ms"))
    return out.select("run_id", "phase", "cutoff", "n", "first_ts", "last_ts",
                      F.col("_p")[0].alias("p5_ms"), F.col("_p")[1].alias("p50_ms"),
                      F.col("_p")[2].alias("p95_ms"), "mean_ms")


def phase_summary_approx(samples: DataFrame, cutoff: str = lat.DEFAULT_CUTOFF,
                         accuracy: int = 10000) -> DataFrame:
    """Phase summary over all rows with sketch percentiles (rank error about n/accuracy)."""
    pct = approx_percentiles("latency_ms", [0.05, 0.5, 0.95], accuracy)
    out = label_phases(samples, cutoff).groupBy("phase").agg(
        F.count(F.lit(1)).alias("n"), F.avg("latency_ms").alias("mean_ms"), pct.alias("_p"))
    return out.select("phase", "n", "mean_ms", F.col("_p")[0].alias("p5_ms"),
                      F.col("_p")[1].alias("p50_ms"), F.col("_p")[2].alias("p95_ms"))


def equal_width_histogram(df: DataFrame, by: Sequence[str], value: str,
                          bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins per group over the group's own [min, max].

    Bins are half-open except the last, which also holds the maximum; a constant
    group widens its range by 0.5 on each side.  Placement follows the usual
    histogram rule: a first guess ``floor((x - lo) * bins / (hi - lo))`` is
    corrected against the exact edges ``lo + b * w``.  Every bin appears,
    empty ones with n = 0.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(
        *by,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(b):
        return F.when(b >= bins, F.col("_hi")).otherwise(b * F.col("_w") + F.col("_lo"))

    x = F.col(value)
    guess = F.floor((x - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))))
    b0 = F.least(guess, F.lit(bins - 1))
    b1 = F.when(x < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((b1 != bins - 1) & (x >= edge(b1 + 1)), b1 + 1).otherwise(b1)
    # Group stats are one row per group: Spark broadcasts them when small.
    placed = df.where(x.isNotNull()).join(stats, by).select(*by, b2.cast("int").alias("bin"))
    counts = placed.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*by, "_lo", "_hi", "_w",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, by + ["bin"], "left").select(
        *by, "bin", edge(F.col("bin")).alias("bin_lo"), edge(F.col("bin") + 1).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def phase_histogram(samples: DataFrame, cutoff: str = lat.DEFAULT_CUTOFF,
                    bins: int = 30) -> DataFrame:
    """Equal-width latency bins per run and non-empty phase."""
    return equal_width_histogram(label_phases(samples, cutoff), ["run_id", "phase"],
                                 "latency_ms", bins)


def _minute(ts: F.Column) -> F.Column:
    """Numbering block of a timestamp: its epoch minute, so a block holds one minute of traffic."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def request_chunks(requests: DataFrame, size: int = 50) -> DataFrame:
    """Chunks of ``size`` answered requests per run and endpoint, in start order."""
    answered = requests.where(F.col("latency_ms").isNotNull())
    numbered = ordered_position(
        answered, ["run_id", "endpoint"], ["started_at", "request_id"],
        block=_minute(F.col("started_at")), name="_pos")
    return chunk_profile(numbered, ["run_id", "endpoint"], "_pos", size,
                         label=F.col("started_at"), label_name="first_start")


def render_request_log(requests: DataFrame) -> DataFrame:
    """Client log lines ``run_id, line_no, line`` for answered requests.

    Per run, requests are ordered by completion (``started_at + latency_ms``),
    ties by ``request_id``; each writes a latency, a status and a text line
    stamped with its completion time in UTC, milliseconds truncated.
    """
    answered = requests.where(F.col("latency_ms").isNotNull()).select(
        "run_id", "request_id", "status", "latency_ms",
        lat.plus_millis(F.col("started_at"), F.col("latency_ms")).alias("done"))
    numbered = ordered_position(answered, ["run_id"], ["done", "request_id"],
                                block=_minute(F.col("done")), name="_pos")
    stamp = F.concat(F.lit("["), lat.utc_text(F.col("done"), "yyyy-MM-dd HH:mm:ss,SSS"),
                     F.lit("] "))
    texts = F.array(
        F.concat(stamp, F.format_string("Response time: %.2f ms", F.col("latency_ms"))),
        F.concat(stamp, F.lit("Response status code: "), F.col("status").cast("string")),
        F.concat(stamp, F.lit("Response text: -")))
    return numbered.select(
        "run_id", "_pos", F.posexplode(texts).alias("_k", "line")).select(
        "run_id", ((F.col("_pos") - 1) * 3 + F.col("_k") + 1).alias("line_no"), "line")


def cold_start_cutoff(samples: DataFrame, slow_ms: float = 400.0, warm_streak: int = 20) -> DataFrame:
    """Estimate where each run's cold start ends, in file order.

    The warm phase starts with the first streak of ``warm_streak`` consecutive
    samples at or below ``slow_ms``; the cold start ends at the sample just
    before that streak.  Returns ``run_id, cold_end_seq, cold_end_ts,
    cold_end_time`` (time of day, usable as a phase cutoff) and ``n_cold``;
    a run whose first samples are already warm has ``cold_end_seq`` 0 and null
    times; a run that never settles has no row.  Streak lengths come from the
    latest slow sample at or before each sample, found block by block.
    """
    slow = F.col("latency_ms") > F.lit(float(slow_ms))
    marked = latest_marker(samples, ["run_id"], "seq", slow,
                           F.floor(F.col("seq") / LINE_BLOCK), name="_last_slow")
    streak = F.col("seq") - F.coalesce(F.col("_last_slow"), F.lit(0))
    settled = marked.where(streak >= warm_streak).groupBy("run_id").agg(
        (F.min("seq") - warm_streak).alias("cold_end_seq"))
    ends = settled.join(samples.select("run_id", F.col("seq").alias("cold_end_seq"), "ts"),
                        ["run_id", "cold_end_seq"], "left")
    return ends.select(
        "run_id", F.col("cold_end_seq").cast("bigint"), F.col("ts").alias("cold_end_ts"),
        F.date_format("ts", "HH:mm:ss.SSS").alias("cold_end_time"),
        F.col("cold_end_seq").cast("bigint").alias("n_cold"))
