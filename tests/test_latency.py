import datetime as dt

import numpy as np
import pytest

from lumen.operators import latency as ops
from lumen.plans import latency as plans
from tests.oracle import assert_same, duck


def _log(spark, latencies, times, run="r"):
    # made-up client log lines for the test
    rows = []
    for i, (v, t) in enumerate(zip(latencies, times)):
        rows.append((run, 2 * i + 1, f"[2024-01-03 {t}] host/INFO/root: Response time: {v} ms"))
        rows.append((run, 2 * i + 2, f"[2024-01-03 {t}] host/INFO/root: Response status code: 200"))
    return spark.createDataFrame(rows, "run_id string, line_no long, line string")


def test_parse_skips_malformed_and_numbers_in_file_order(spark):
    rows = [("r", 1, "[2024-01-03 10:00:02,000] x: Response time: 280 ms"),
            ("r", 2, "[2024-01-03 10:00:03,500] x: Response time: 281.50 ms"),
            ("r", 3, "KeyboardInterrupt"),
            ("r", 4, "[2024-01-03 10:00:01,250] x: Response time: 12.25 ms")]
    df = spark.createDataFrame(rows, "run_id string, line_no long, line string")
    got = [(r.seq, r.latency_ms, r.ts) for r in ops.parse_latency_log(df).orderBy("seq").collect()]
    assert got == [(1, 281.5, dt.datetime(2024, 1, 3, 10, 0, 3, 500000)),
                   (2, 12.25, dt.datetime(2024, 1, 3, 10, 0, 1, 250000))]


def test_chunks_phases_and_bins(spark):
    vals = [1000.0, 3000.0, 5800.0, 280.0, 270.0, 300.0, 290.0]
    times = ["16:08:50,000", "16:08:51,000", "16:08:52,262", "16:08:53,000",
             "16:08:54,000", "16:08:55,000", "16:08:56,000"]
    samples = ops.parse_latency_log(_log(spark, vals, times))
    prof = ops.latency_profile(samples, size=3).orderBy("chunk").collect()
    assert [(r.p50_ms, r.p95_ms, r.max_ms) for r in prof] == [
        (3000, pytest.approx(5520), 5800), (280, pytest.approx(298), 300), (290, 290, 290)]
    summ = {r.phase: r for r in ops.phase_summary(samples).collect()}
    assert (summ["cold"].p5_ms, summ["cold"].p50_ms, summ["cold"].p95_ms) == pytest.approx((1200, 3000, 5520))
    assert summ["cold"].mean_ms == pytest.approx(3266.666667)
    assert (summ["warm"].p5_ms, summ["warm"].p50_ms, summ["warm"].p95_ms, summ["warm"].mean_ms) == \
        pytest.approx((271.5, 285, 298.5, 285))
    hist = ops.phase_histogram(samples).collect()
    occupied = {p: sorted(r.bin for r in hist if r.phase == p and r.n) for p in ("cold", "warm")}
    assert occupied == {"cold": [0, 12, 29], "warm": [0, 10, 20, 29]}
    assert len(hist) == 60


def test_histogram_matches_numpy_on_grid(spark):
    grid = [round(i * 0.01, 2) for i in range(301)]
    df = spark.createDataFrame([("g", v) for v in grid], "k string, x double")
    got = sorted((r.bin, r.n) for r in ops.equal_width_histogram(df, ["k"], "x").collect())
    want, _ = np.histogram(grid, bins=30)
    assert [n for _, n in got] == list(want)
    const = spark.createDataFrame([("g", 5.0), ("g", 5.0)], "k string, x double")
    rows = ops.equal_width_histogram(const, ["k"], "x").collect()
    assert {r.bin: r.n for r in rows if r.n} == {15: 2}
    assert min(r.bin_lo for r in rows) == 4.5 and max(r.bin_hi for r in rows) == 5.5


@pytest.mark.parametrize("name", ["latency_log_parse", "latency_profile", "phase_labels",
                                  "phase_summary", "phase_histogram", "latency_report_from_log",
                                  "request_latency_profile"])
def test_latency_jobs_match_sql(spark, sf_dir, name):
    assert_same(getattr(plans, name)(spark, sf_dir), duck(sf_dir), getattr(plans, name.upper() + "_SQL"))


def test_phase_summary_approx_ranks_within_one_percent(spark, sf_dir):
    exact = {r.phase: r for r in plans.phase_summary(spark, sf_dir).groupBy("phase").count().collect()}
    samples = plans.phase_labels(spark, sf_dir).select("phase", "latency_ms").toPandas()
    for r in plans.phase_summary_approx(spark, sf_dir).collect():
        vals = np.sort(samples.loc[samples.phase == r.phase, "latency_ms"].to_numpy())
        n = len(vals)
        assert r.n == n and r.mean_ms == pytest.approx(vals.mean())
        for p, est in ((0.05, r.p5_ms), (0.5, r.p50_ms), (0.95, r.p95_ms)):
            lo, hi = np.searchsorted(vals, est, "left"), np.searchsorted(vals, est, "right") - 1
            target = p * (n - 1)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi
    assert exact


def test_rendered_log_parses_back(spark, sf_dir):
    lines = plans.request_log_render(spark, sf_dir)
    samples = ops.parse_latency_log(lines)
    con = duck(sf_dir)
    n = con.sql("SELECT count(DISTINCT request_id) FROM http_requests WHERE latency_ms IS NOT NULL").fetchall()[0][0]
    assert samples.count() == n
    assert lines.count() == 3 * n


def test_cold_start_cutoff_brute_force(spark, sf_dir):
    got = {r.run_id: r for r in plans.cold_start_cutoff(spark, sf_dir, warm_streak=20).collect()}
    samples = plans.latency_samples(spark, sf_dir).toPandas()
    for run, g in samples.groupby("run_id"):
        lat = g.sort_values("seq")["latency_ms"].to_numpy()
        streak, end = 0, None
        for i, v in enumerate(lat, start=1):
            streak = streak + 1 if v <= 400 else 0
            if streak == 20:
                end = i - 20
                break
        if end is None:
            assert run not in got
        else:
            assert got[run].cold_end_seq == end and got[run].n_cold == end


def test_cold_start_cutoff_small(spark, monkeypatch):
    monkeypatch.setattr(ops, "LINE_BLOCK", 4)  # streaks cross numbering blocks
    vals = [900, 800, 300, 950, 280, 270, 260, 290, 300, 285, 5000, 280]
    df = spark.createDataFrame([("r", i + 1, dt.datetime(2024, 1, 3, 10, 0, i), float(v))
                                for i, v in enumerate(vals)],
                               "run_id string, seq long, ts timestamp_ntz, latency_ms double")
    row = ops.cold_start_cutoff(df, warm_streak=5).first()
    assert (row.cold_end_seq, row.cold_end_time) == (4, "10:00:03.000")


def test_datetime_cutoff_across_midnight(spark):
    # made-up samples: r1 crosses midnight and is cut after seven seconds, r2 has a given cutoff
    rows = [("r1", "2024-10-01 23:59:56", 900.0), ("r1", "2024-10-02 00:00:03", 700.0),
            ("r1", "2024-10-02 00:00:04", 250.0), ("r2", "2024-10-01 10:00:00", 800.0),
            ("r2", "2024-10-01 10:00:01", 260.0)]
    samples = spark.createDataFrame(rows, "run_id string, ts string, latency_ms double").selectExpr(
        "run_id", "cast(ts as timestamp_ntz) as ts", "latency_ms")
    cutoffs = spark.sql("select 'r2' as run_id, timestamp_ntz'2024-10-01 10:00:00' as cutoff")
    got = {(r.run_id, r.phase): (r.n, r.p50_ms)
           for r in ops.phase_summary_by_datetime(samples, cutoffs).collect()}
    assert got == {("r1", "cold"): (2, 800.0), ("r1", "warm"): (1, 250.0),
                   ("r2", "cold"): (1, 800.0), ("r2", "warm"): (1, 260.0)}


def test_phase_summary_scans_the_log_once(spark, sf_dir):
    plan = plans.phase_summary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("folders", [True, False])
def test_log_files_give_the_same_tables_as_the_log(spark, tmp_path, folders):
    times = [f"16:08:{40 + i // 10},{i % 10}00" for i in range(130)]
    logs = {run: _log(spark, [250.0 + (i * k) % 97 for i in range(130)], times, run)
            for k, run in ((7, "run 1"), (11, "02"))}
    for run, log in logs.items():
        folder = tmp_path / (f"run_id={run}" if folders else "")
        folder.mkdir(exist_ok=True)
        lines = ["KeyboardInterrupt", *(r.line for r in log.orderBy("line_no").collect())]
        (folder / (("part-0" if folders else run) + ".txt")).write_text("\n".join(lines))
    written = plans.analyse_log_files(spark, str(tmp_path))
    samples = ops.parse_latency_log(logs["run 1"].unionByName(logs["02"]))
    for name, table in (("profile", ops.latency_profile(samples)), ("summary", ops.phase_summary(samples)),
                        ("histogram", ops.phase_histogram(samples))):
        assert sorted(map(tuple, written[name].select(table.columns).collect())) == sorted(map(tuple, table.collect()))
    cold = {(r.run_id, r.chunk): r.n_cold for r in written["profile"].collect()}
    assert cold["02", 0] == 50 and cold["02", 2] == 23 and sum(cold.values()) == 2 * 123
