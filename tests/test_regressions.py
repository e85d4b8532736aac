from datetime import datetime, timedelta

from lumen.operators.regressions import compare_with_previous_run


def test_baseline_is_the_nearest_run_with_latencies(spark):
    start = datetime(2024, 10, 1)
    # Run, latency and starting day of runs made up for the test; run "b" got no response.
    runs = [("a", 10.0, 0), ("b", None, 1), ("c", 20.0, 2), ("d", 20.0, 3)]
    rows = [(100 * day + i, run, "GET", "/x", start + timedelta(days=day), ms)
            for run, ms, day in runs for i in range(20)]
    got = compare_with_previous_run(spark.createDataFrame(
        rows, "request_id long, run_id string, method string, endpoint string, started_at timestamp, "
              "latency_ms double")).collect()
    assert sorted((r.run_id, r.baseline_run_id, r.slower_share, r.z is None, r.verdict) for r in got) == [
        ("c", "a", 1.0, False, "slower"), ("d", "c", 0.5, True, "same")]


COLUMNS = "request_id long, run_id string, method string, endpoint string, started_at timestamp, latency_ms double"


def test_requests_without_run_method_or_endpoint_are_not_compared(spark):
    start = datetime(2024, 10, 1)
    # Requests made up for the test; equal latencies in both runs, and keys that are missing.
    keys = [("a", "GET", "/x"), ("b", "GET", "/x"), (None, "GET", "/x"), ("a", None, "/x"), ("b", None, "/x"),
            ("a", "GET", None), ("b", "GET", None)]
    rows = [(100 * day + i, *key, start + timedelta(days=day), float(i // 2 + day))
            for day, key in enumerate(keys) for i in range(6)]
    got = compare_with_previous_run(spark.createDataFrame(rows, COLUMNS)).collect()
    # Latencies 1 1 2 2 3 3 against 0 0 1 1 2 2: 24 of 36 pairs are slower, 8 are equal.
    assert [(r.run_id, r.baseline_run_id, r.n, r.m, r.median_ms, r.baseline_median_ms) for r in got] == [
        ("b", "a", 6, 6, 2.0, 1.0)]
    assert abs(got[0].slower_share - 28 / 36) < 1e-12


def test_latencies_move_twice_and_without_broadcasts(spark):
    requests = spark.createDataFrame([(1, "a", "GET", "/x", datetime(2024, 10, 1), 1.0)], COLUMNS)
    plan = compare_with_previous_run(requests)._jdf.queryExecution().executedPlan().toString()
    # Two shuffles of latencies, to find their comparisons and to sort them there, and two of comparisons.
    assert plan.count("Exchange hashpartitioning") == 4 and "BroadcastExchange" not in plan
