import datetime as dt
import math
from lumen.operators.loadtest import endpoint_history


def rows_moved(df):
    """Rows written to shuffles while ``df`` is computed."""
    df.collect()
    total, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        plan = todo.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(plan.plan())
        children = plan.children()
        todo += [children.apply(i) for i in range(children.size())]
    return total


def test_history_moves_requests_but_not_idle_seconds(spark):
    # Requests made up for the test, two minutes apart.
    start = dt.datetime(2024, 10, 1)
    requests = spark.createDataFrame(
        [("a", "GET", "/q", start + dt.timedelta(minutes=2 * i), 5.0, 200, 1) for i in range(100)],
        "run_id string, method string, endpoint string, started_at timestamp, latency_ms double, status int, "
        "response_bytes long")
    found = endpoint_history(requests)
    assert 0 < rows_moved(found) <= 5 * 100
    assert found.count() == 2 * (99 * 120 + 1)
