"""Jobs over odd inputs: other storage layouts, arrival orders, value types and constant groups."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.operators.aggregates import take_time_moments
from skein.operators.relational import job_stratified_sample
from skein.operators.text import word_count_job
from skein.operators.windows import chunked_positions, range_chunks
from skein.sources.topics import parse_app_events


def test_positions_match_a_window_when_ranges_are_sampled(spark):
    """Two readers with different columns, few distinct values and many rows."""
    rows = spark.range(0, 1_500_000, 1, 8).select((F.col("id") % 2).alias("k"), (F.xxhash64("id") % 5).alias("v"), "id", F.repeat(F.lit("x"), 20).alias("wide"))
    got = chunked_positions(range_chunks(rows, "k", ["v", "id"]), "k", "_chunk", ["v", "id"])
    want = rows.select("id", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")).alias("want"))
    joined = got.join(want, "id")
    assert joined.count() == 1_500_000
    assert joined.where("_pos != want").count() == 0


def test_app_event_fields_must_be_strings(spark):
    good = {"event_id": 1, "user": "u", "type": "view", "ts": "2024-03-01T00:00:00Z"}
    values = [good, good | {"user": 5}, good | {"type": True}, good | {"user": {"a": 1}}]
    rows = [("app-events", 0, i, None, json.dumps(v).encode()) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert [r.good for r in parse_app_events(records).orderBy("offset").collect()] == [True, False, False, False]


def test_word_count_keeps_unicode_line_separators(spark, scratch_dir):
    rows = [("f", 1, "a\u0085b a\u0085b   x ")]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(f"{scratch_dir}/text_lines.parquet")
    assert {r[0]: r[1] for r in word_count_job(spark, scratch_dir).collect()} == {"a\u0085b": 2, " ": 1, "x ": 1}


def test_moments_of_a_constant_run_time(spark, sf001, scratch_dir):
    jobs = spark.read.parquet(f"{sf001}/job_events.parquet").withColumn("take_time", F.lit(7).cast("long"))
    jobs.write.parquet(f"{scratch_dir}/job_events.parquet")
    rows = take_time_moments(spark, scratch_dir).collect()
    assert rows and all(r["corr"] is None and r["stddev_samp"] in (0.0, None) for r in rows)


def test_sample_does_not_depend_on_the_layout(spark, sf01, scratch_dir):
    spark.read.parquet(f"{sf01}/job_events.parquet").repartition(13).write.parquet(f"{scratch_dir}/job_events.parquet")
    first, again = (Counter(map(tuple, job_stratified_sample(spark, f).collect())) for f in (sf01, scratch_dir))
    assert first == again and first
