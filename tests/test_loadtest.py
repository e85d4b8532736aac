import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from lumen.operators import loadtest as ops


@pytest.fixture(scope="module")
def history_rows():
    base = dt.datetime(2024, 10, 1, 12, 0, 0)
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        start = base + dt.timedelta(microseconds=int(rng.integers(0, 40_000_000)))
        latency = None if i % 37 == 0 else float(round(rng.choice([rng.uniform(1, 3000), 280, 0.0]), 2))
        status = 0 if latency is None else 500 if i % 11 == 0 else 200
        rows.append(("run-a" if i % 3 else "01", "GET" if i % 5 else "PUT", '/a "b", c ' if i % 2 else "/\n x",
                     start, latency, status, None if i % 13 == 0 else i))
    # Completed exactly on a whole second, an edge of the rule.
    return [*rows, ("run-a", "GET", "/edge", base + dt.timedelta(seconds=5), 1000.0, 200, 7)]


REQUESTS = ("run_id string, method string, endpoint string, started_at timestamp, latency_ms double, "
            "status int, response_bytes long")



def test_error_budget_is_decided_exactly(spark):
    day = dt.datetime(2024, 10, 1, 23, 59)
    rows = [(f"/{n}", day, 500 if i < n else 200) for n in (3, 4) for i in range(300)]
    df = spark.createDataFrame(rows, "endpoint string, started_at timestamp, status int")
    got = {r.endpoint: (r.budget_used, r.exceeded) for r in ops.error_budget(df).collect()}
    assert got == {"/3": (1.0, False), "/4": (pytest.approx(4 / 3), True)}
    assert {r.budget_used for r in ops.error_budget(df, "0").collect()} == {None}
