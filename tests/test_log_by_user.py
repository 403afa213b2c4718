"""A log stored by user, and sales revised while it arrives."""

import datetime

from batchcraft.operators.aggregate import resolve_attribute
from batchcraft.sources.tables import USER_LOG
from batchcraft.streaming import log_stream


def test_revisions_survive_a_restart_between_files(spark, tmp_path):
    # Made-up purchases: (arrival day in June, user, day of sale in May).
    files = [[(1, 1, 30), (1, 1, 30), (1, 2, 31)], [(2, 2, 30), (2, 1, 30)], [(3, 3, 31)], [(4, 1, 31), (4, 2, 30)]]
    source, target = tmp_path / "in", f"file://{tmp_path}/out"
    for rows in files:
        log = [(user, 1, 1, 1, 1, 5, sold, 2, 1, 1, "x", datetime.datetime(2026, 6, arrived, 12)) for arrived, user, sold in rows]
        spark.createDataFrame(log, USER_LOG).coalesce(1).write.mode("append").parquet(f"file://{source}")
        got = log_stream.daily_sales_revisions(spark, f"file://{source}", target)
    assert {(r.day, r.arrived.day, r.added, r.purchases, r.buyers) for r in got.collect()} == {
        (30, 1, 2, 2, 1), (31, 1, 1, 1, 1), (30, 2, 2, 4, 2), (31, 3, 1, 2, 2), (31, 4, 1, 3, 3), (30, 4, 1, 5, 2)}
