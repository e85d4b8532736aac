from datetime import datetime, timedelta

import pytest
from lumen.streaming import corrections

COLS = list(corrections.COLUMNS)


def test_windows_are_published_when_they_close_and_corrected_later(spark, tmp_path):
    noon = datetime(2024, 10, 1, 12)
    schema = ("request_id long, endpoint string, status int, latency_ms double, started_at timestamp, "
              "received_at timestamp")
    # Request, status, latency, minutes from noon to its start and to its arrival; made up for the test.
    batches = [[(1, 200, 100.0, 0, 1), (1, 200, 100.0, 0, 1), (2, 0, None, 0, 2)],  # open
               [(3, 200, 50.0, 11, 11)],  # received as the first window closes
               [(4, 500, 300.0, 0, 11)]]  # late
    land, seen = str(tmp_path / "land"), []
    for batch in batches:
        rows = [(i, "/a", status, ms, noon + timedelta(minutes=start), noon + timedelta(minutes=came))
                for i, status, ms, start, came in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
        corrections.corrected_stats_job(spark, land, str(tmp_path / "work"))
        closed = corrections.published(spark.read.parquet(str(tmp_path / "work" / "versions")))
        seen.append([tuple(r)[3:] for r in closed.collect()])
    assert seen == [[], [(2, 0, 2, 1, 100.0, 100.0, 100.0, None)],
                    [(2, 1, 3, 2, 200.0, 300.0, 300.0, noon + timedelta(minutes=11))]]
