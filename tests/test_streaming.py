"""Streams over several batches: late rows, restarts from a checkpoint, idempotent sinks."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from skein.streaming import merge


def utc(h: int, m: int) -> datetime:
    return datetime(2024, 1, 1, h, m, tzinfo=timezone.utc)


def add_file(spark, folder: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_job_history_is_the_same_for_any_batching(spark, sf001):
    one = sorted(map(tuple, merge.job_status_merge(spark, sf001, batches=1).select("job_id", "status", "n_records").collect()))
    three = sorted(map(tuple, merge.job_status_merge(spark, sf001, batches=3).select("job_id", "status", "n_records").collect()))
    assert one == three


def test_job_history_rules(spark, scratch_dir):
    t = utc(0, 0)
    rows = [("j", "RUNNING", utc(0, 9)), ("j", "finish ", utc(0, 5)), ("j", "finish ", utc(0, 5)), ("k", "RUNNING", t)]
    df = spark.createDataFrame(
        [(j, s, e, t, 1, "u", True, "pre") for j, s, e in rows],
        "job_id string, job_status string, event_time timestamp, start_time timestamp, take_time long, user_name string, success boolean, data_type string",
    )
    history = merge.JobHistory(spark, os.path.join(scratch_dir, "history"), parts=2)
    for batch in (df.where("job_status = 'RUNNING'"), df, df):
        history.merge(batch)
    got = {r.job_id: (r.status, r.n_records) for r in history.current().collect()}
    assert got == {"j": ("FINISH", 2), "k": ("RUNNING", 1)}
