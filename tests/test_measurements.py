import random

import pytest

from lumen.operators import benchlogs, counters
from lumen.plans import measurements as plans
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["counter_rate", "counter_mean_latency", "service_bottlenecks",
                                  "slowest_instances", "deployment_bottlenecks", "scaling_speedup", "host_benchmarks",
                                  "link_rtt", "link_bandwidth", "benchmark_ranking",
                                  "region_bandwidth_matrix"])
def test_measurement_jobs_match_sql(spark, sf_dir, name):
    assert_same(getattr(plans, name)(spark, sf_dir), duck(sf_dir), getattr(plans, name.upper() + "_SQL"))


def test_counter_rate_small_case(spark):
    rows = [("svc", "a:1", f"2024-10-01 00:0{m}:00", s, c) for m, s, c in
            [(0, 0.0, 0), (1, 6.0, 10), (2, 18.0, 20), (3, 2.0, 5), (4, 2.0, 5)]]
    df = spark.createDataFrame(rows, "job string, instance string, t string, latency_sum double, latency_count long")
    df = df.selectExpr("job", "instance", "cast(t as timestamp) as scraped_at", "latency_sum", "latency_count")
    got = [r.latency_ms for r in counters.counter_mean_latency(df).orderBy("ts").collect()]
    assert got[0] is None and got[4] is None
    assert got[1:4] == pytest.approx([600.0, 1200.0, 400.0])


def test_increases_belong_to_what_was_deployed_at_the_later_scrape(spark):
    scrapes = spark.sql("""
        select * from values ('svc', 'a:1', 0, 1.0, 10), ('svc', 'a:1', 10, 2.0, 20),
          ('svc', 'a:1', 7200, 5.0, 40), ('svc', 'a:1', 7210, 1.0, 5), ('svc', 'b:1', 0, 1.0, 1),
          ('web', 'c:1', 0, 1.0, 1), ('web', 'c:1', 5, 1.0, 1)
        as t(job, instance, s, latency_sum, latency_count)""").selectExpr(
        "job", "instance", "timestamp_seconds(s) as scraped_at", "latency_sum", "latency_count")
    targets = spark.sql("""
        select * from values ('a:1', 'north', 'v1', 10), ('a:1', null, 'v2', 7205),
          ('b:1', 'north', 'v1', 0), ('c:1', 'north', 'v1', 6), ('d:1', 'north', 'v9', 0)
        as t(instance, region, version, s)""").selectExpr(
        "instance", "region", "version", "timestamp_seconds(s) as deployed_at")
    got = {tuple(r) for r in counters.deployment_bottlenecks(scrapes, targets).collect()}
    assert got == {("north", "svc", "v1", 1, 30, 4000.0 / 30, 1),
                   (None, "svc", "v2", 1, 5, 200.0, 1), (None, "web", None, 1, 0, None, 2)}


def test_link_log_parsing(spark):
    # made-up benchmark log lines with documentation addresses
    text = [
        "=== [client] Harbor-std.medium (198.51.100.1) --> [server] Summit-cpu.large (10.0.0.2) ===",
        "PING 192.0.2.9 (192.0.2.9) 56(84) bytes of data.",
        *[f"64 bytes from 192.0.2.9: icmp_seq={i} ttl=64 time={t} ms"
          for i, t in enumerate([3.0, 5.0, 4.0, 9.0, 4.0], 1)],
        "5 packets transmitted, 5 received, 0% packet loss, time 4020ms",
        "[  1] 0.0000-10.0200 sec  8.75 GBytes  7.50 Gbits/sec",
        "=== [client] Delta-gen.large (198.51.100.3) --> [server] Harbor-mem.xlarge (10.0.0.4) ===",
        "PING 10.0.0.4 (10.0.0.4) 56(84) bytes of data.",
        "5 packets transmitted, 0 received, 100% packet loss, time 4123ms",
        "=== [client] Delta-gen.large (198.51.100.3) --> [server] Valley-mem.xlarge (10.0.0.5) ===",
        "[  1] 0.0000-10.5 sec  75.0 MBytes  60.0 Mbits/sec",
    ]
    df = spark.createDataFrame([("f.log", i + 1, t) for i, t in enumerate(text)],
                               "file_name string, line_no long, line string")
    rows = {r.section: r for r in benchlogs.link_stats(df).collect()}
    assert rows[1].target == "192.0.2.9" and rows[1].rtt_avg == pytest.approx(5.0)
    assert rows[1].rtt_mdev == pytest.approx(4.4 ** 0.5) and rows[1].mbps == pytest.approx(7500)
    assert rows[2].loss_pct == 100.0 and rows[2].rtt_avg is None and rows[2].mbps is None
    assert rows[3].mbps == pytest.approx(60.0)


def test_host_ranking_positions(spark):
    # made-up readings
    text = []
    for i, (t, v) in enumerate([("oak", 90.5), ("elm", 1210.0), ("fir", 4300.25)]):
        text += [f"=== Benchmarking {t} at 203.0.113.{i} ===", f"    events per second:   {v}",
                 "10240.00 MiB transferred (5000.00 MiB/sec)"]
    df = spark.createDataFrame([("h.log", i + 1, t) for i, t in enumerate(text)],
                               "file_name string, line_no long, line string")
    ranks = {r.instance_type: r.cpu_position for r in
             benchlogs.benchmark_ranking(benchlogs.host_metrics(df)).collect()}
    assert ranks == {"oak": 3, "elm": 2, "fir": 1}


def test_sections_across_blocks(spark, monkeypatch):
    # tiny blocks force banners and their metric lines into different blocks
    monkeypatch.setattr(benchlogs, "LINE_BLOCK", 3)
    text = []
    for i in range(5):
        text += [f"=== Benchmarking t{i % 2} at 203.0.113.{i} ===", "noise", "noise",
                 f"    events per second:   {100 + i}", "noise"]
    df = spark.createDataFrame([("h.log", i + 1, t) for i, t in enumerate(text)],
                               "file_name string, line_no long, line string")
    got = sorted((r.section, r.address, r.value) for r in benchlogs.host_metrics(df).collect())
    assert got == [(i + 1, f"203.0.113.{i}", 100.0 + i) for i in range(5)]


def test_failed_cpu_test_has_no_latency(spark):
    # made-up log: in the second section only the memory test ran, with a latency of its own
    text = ["=== Benchmarking oak at 203.0.113.1 ===", "    events per second:   75.5",
            "         avg:        1.25", "512.00 MiB transferred (256.00 MiB/sec)",
            "         avg:        0.01", "=== Benchmarking elm at 203.0.113.2 ===",
            "512.00 MiB transferred (128.00 MiB/sec)", "         avg:        0.02"]
    df = spark.createDataFrame([("h.log", i + 1, t) for i, t in enumerate(text)],
                               "file_name string, line_no long, line string")
    got = sorted((r.section, r.metric, r.value) for r in benchlogs.host_metrics(df).collect())
    assert got == [(1, "events_per_s", 75.5), (1, "latency_avg_ms", 1.25), (1, "mib_per_s", 256.0),
                   (2, "mib_per_s", 128.0)]


def test_counter_series_across_blocks(spark):
    """A series over days, with gaps and restarts, equals a plain walk over its samples."""
    rng = random.Random(3)
    at, total, rows = 1_727_740_800, 0, []
    for _ in range(1500):
        at += rng.choice([15, 15, 15, 60, 119, 120, 9000 if rng.random() < 0.02 else 15])
        total = rng.randrange(5) if rng.random() < 0.02 else total + rng.randrange(9)
        rows.append((at, total))
    scrapes = spark.createDataFrame(rows, "at long, latency_count long").selectExpr(
        "'j' AS job", "'i' AS instance", "timestamp_seconds(at) AS scraped_at",
        "cast(latency_count AS double) AS latency_sum", "latency_count")
    for range_s in (120, 30_000):  # the second reaches over more than one block
        want = {}
        for k, (now, _) in enumerate(rows):
            seen = [row for row in rows[:k + 1] if row[0] > now - range_s]
            grown = sum(y - x if y >= x else y for (_, x), (_, y) in zip(seen, seen[1:]))
            want[now] = grown / (now - seen[0][0]) if len(seen) > 1 else None
        got = counters.counter_rate(scrapes, range_s).selectExpr("unix_seconds(ts)", "count_rate").collect()
        assert len(got) == len(want)
        assert all(rate == (want[t] if want[t] is None else pytest.approx(want[t])) for t, rate in got)
