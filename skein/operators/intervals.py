"""Joins and load figures over run intervals, by sweeping along their sorted times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.config import load
from skein.operators.relational import job_intervals, join_broadcast
from skein.operators.windows import HOUR_MICROS, at_offset, chunked_positions, range_chunks, time_chunks
from skein.records import MICROS_PER_DAY

# Pairs that a sweep hands over at once.
PAIRS_AT_ONCE = 500_000


def _swept(first: pd.DataFrame, starts: pd.DataFrame, begins: np.ndarray) -> Iterator[pd.DataFrame]:
    """Pairs of each row of ``first`` with the rows of ``starts`` from place ``begins`` on that start before its end.

    ``starts`` is sorted by ``s``, so a row's partners stand side by side and every
    step of the sweep finds a pair.
    """
    found = np.maximum(np.searchsorted(starts["s"].to_numpy(), first["e"].to_numpy(), "left") - begins, 0)
    pieces = np.cumsum(found) // PAIRS_AT_ONCE
    for piece in np.unique(pieces[found > 0]):
        rows = np.flatnonzero((pieces == piece) & (found > 0))
        count = found[rows]
        left = np.repeat(rows, count)
        right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begins[rows], count)
        a, b = first.iloc[left].reset_index(drop=True), starts.iloc[right].reset_index(drop=True)
        swap = (a["item"] > b["item"]).to_numpy()
        items = [np.where(swap, b["item"], a["item"]), np.where(swap, a["item"], b["item"])]
        yield pd.DataFrame({"key": a["key"], "item_a": items[0], "item_b": items[1], "lo": b["s"], "hi": np.minimum(a["e"], b["e"])})


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs within sorted chunks: first a chunk's own intervals, then those carried into it."""
    current, own = None, []
    for frame in frames:
        for (chunk, key, carried), part in frame.groupby(["chunk", "key", "carried"], sort=False):
            if current != (chunk, key):
                if own:
                    rows = pd.concat(own, ignore_index=True)
                    yield from _swept(rows, rows, np.arange(1, len(rows) + 1))
                current, own = (chunk, key), []
            if not carried:
                own.append(part)
                continue
            if len(own) > 1:
                own = [pd.concat(own, ignore_index=True)]
            yield from _swept(part, own[0], np.zeros(len(part), np.int64))
    if own:
        rows = pd.concat(own, ignore_index=True)
        yield from _swept(rows, rows, np.arange(1, len(rows) + 1))


def overlapping_pairs(intervals: DataFrame, key: str, item: str, start: str, end: str) -> DataFrame:
    """Pairs of intervals ``[start, end)`` with the same ``key`` that overlap.

    The intervals are sorted by key and start and cut into chunks of about equal size,
    so one busy key spans many. An interval still open where a later chunk begins is
    carried into it; it overlaps at least that chunk's first interval, so copies never
    outnumber pairs. Within a chunk a sweep pairs each interval with those that start
    before it ends. A task holds one chunk's own intervals, and reads carried ones as a
    stream.

    ``start`` and ``end`` are whole numbers, and items are unique. Empty intervals
    overlap nothing, and null keys match nothing. Returns ``key``, ``<item>_a``,
    ``<item>_b`` (the smaller item first), ``overlap_start`` and ``overlap_end``.
    """
    rows = intervals.select(F.col(key).alias("key"), F.col(item).alias("item"), F.col(start).alias("s"), F.col(end).alias("e"))
    own = range_chunks(rows.where("e > s and key is not null"), "key", ["s", "item"]).withColumnRenamed("_chunk", "chunk")
    chunks = own.groupBy("key", "chunk").agg(F.min("s").alias("begins"))
    # Chunks of a key in order: an interval is carried into all after its own that begin before it ends.
    later = Window.partitionBy("key").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    ahead = chunks.withColumn("ahead", F.collect_list(F.struct("begins", "chunk")).over(later)).drop("begins")
    # Most intervals end before the next chunk begins, and are left out before the others' chunks are looked up.
    open_still = own.join(ahead, ["key", "chunk"]).where(F.get("ahead", F.lit(0))["begins"] < F.col("e"))
    carried = open_still.select("key", "item", "s", "e", F.explode(F.filter("ahead", lambda c: c["begins"] < F.col("e"))["chunk"]).alias("chunk"))
    both = own.withColumn("carried", F.lit(False)).unionByName(carried.withColumn("carried", F.lit(True)))
    in_order = both.repartition("chunk").sortWithinPartitions("chunk", "key", "carried", "s", "item")
    kinds = dict(rows.dtypes)
    pairs = in_order.mapInPandas(_sweep, f"key {kinds['key']}, item_a {kinds['item']}, item_b {kinds['item']}, lo long, hi long")
    return pairs.toDF(key, f"{item}_a", f"{item}_b", "overlap_start", "overlap_end")


def concurrent_job_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of jobs on the same engine whose run intervals overlap."""
    pairs = overlapping_pairs(job_intervals(load(spark, folder, "job_events")), "engine_info", "job_id", "s", "e")
    seconds = (F.col("overlap_end") - F.col("overlap_start")) / F.lit(1e6)
    return pairs.select("engine_info", F.col("job_id_a").alias("job_a"), F.col("job_id_b").alias("job_b"), seconds.alias("overlap_seconds"))


def engine_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per engine and day: most jobs at once and when, and how long it was busy or had more jobs than actors.

    Every start adds a job to the running number and every end takes one away. The
    number is summed up in slices of time, so a busy engine's day is spread over tasks.
    """
    runs = job_intervals(load(spark, folder, "job_events")).where("e > s")
    day = F.lit(MICROS_PER_DAY)
    first, last = F.floor(F.col("s") / day), F.floor((F.col("e") - 1) / day)
    pieces = runs.select("engine_info", "s", "e", first.alias("started"), F.explode(F.sequence(first, last)).alias("day"))
    change = lambda at, by: F.struct(at.alias("t"), F.lit(by).cast("long").alias("by"))
    changes = F.array(change(F.greatest("s", F.col("day") * day), 1), change(F.least("e", (F.col("day") + 1) * day), -1))
    points = pieces.select("engine_info", "day", (F.col("started") == F.col("day")).alias("starts"), F.explode(changes).alias("c"))
    points = points.groupBy("engine_info", "day", F.col("c.t").alias("t")).agg(F.sum("c.by").alias("by"), F.max("starts").alias("starts"))
    # A null engine is one engine.
    points = points.withColumn("cell", F.concat_ws("|", F.col("day").cast("string"), "engine_info"))
    summed = chunked_positions(time_chunks(points, "cell", "t", HOUR_MICROS), "cell", "_chunk", ["t"], sums=("by",))
    steps = at_offset(summed, "cell", ["t"], 1, "next_")
    actors = load(spark, folder, "engines").groupBy("engine_info").agg(F.max("actors").alias("actors"))
    steps = join_broadcast(steps, actors, "engine_info", "left")
    lasted = F.coalesce(F.col("next_t") - F.col("t"), F.lit(0)) / F.lit(1e6)
    over = F.when(F.col("actors").isNotNull(), F.when(F.col("_run_by") > F.col("actors"), lasted).otherwise(0.0))
    daily = steps.groupBy("engine_info", "day").agg(
        F.max(F.struct(F.col("_run_by").alias("jobs"), (-F.col("t")).alias("before"))).alias("peak"),
        F.sum(F.when(F.col("_run_by") > 0, lasted).otherwise(0.0)).alias("busy_seconds"),
        F.sum(over).alias("over_seconds"),
        F.max("starts").alias("starts"),
    )
    return daily.where("starts").select(
        "engine_info",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.jobs").alias("peak_jobs"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        "busy_seconds",
        "over_seconds",
    )


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

CONCURRENT_JOB_PAIRS_DUCKDB = """
WITH f AS (
  SELECT DISTINCT * FROM job_events
  WHERE upper(trim(job_status)) IN ('FINISH', 'ERROR') AND take_time IS NOT NULL
), one AS (
  SELECT * FROM (
    SELECT job_id, start_time, take_time,
           row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, take_time DESC, start_time DESC) AS rn
    FROM f) WHERE rn = 1
), iv AS (
  SELECT regexp_extract(job_id, '^(.*)_', 1) AS engine_info, job_id,
         epoch_us(start_time) AS s, epoch_us(start_time) + take_time * 1000000 AS e
  FROM one
)
SELECT a.engine_info, a.job_id AS job_a, b.job_id AS job_b,
       (least(a.e, b.e) - greatest(a.s, b.s)) / 1e6 AS overlap_seconds
FROM iv a JOIN iv b ON a.engine_info = b.engine_info AND a.job_id < b.job_id
 AND greatest(a.s, b.s) < least(a.e, b.e)
"""

ENGINE_PEAK_LOAD_DUCKDB = """
WITH f AS (
  SELECT * FROM job_events WHERE upper(trim(job_status)) IN ('FINISH', 'ERROR') AND take_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, take_time DESC, start_time DESC) = 1
), r AS (
  SELECT regexp_extract(job_id, '^(.*)_', 1) AS engine_info, epoch_us(start_time) AS s, epoch_us(start_time) + take_time * 1000000 AS e
  FROM f WHERE take_time > 0
), p AS (
  SELECT engine_info, d, s // 86400000000 = d AS starts, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e
  FROM (SELECT *, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS d FROM r)
), c AS (
  SELECT engine_info, d, t, sum(x) AS x FROM (
    SELECT engine_info, d, s AS t, 1 AS x FROM p UNION ALL SELECT engine_info, d, e, -1 FROM p) GROUP BY ALL
), n AS (
  SELECT *, sum(x) OVER w AS jobs, coalesce(lead(t) OVER w - t, 0) / 1e6 AS lasted
  FROM c WINDOW w AS (PARTITION BY engine_info, d ORDER BY t)
), a AS (SELECT engine_info, max(actors) AS actors FROM engines GROUP BY 1)
SELECT engine_info, CAST(make_timestamp(d * 86400000000) AS DATE) AS day, CAST(max(jobs) AS BIGINT) AS peak_jobs,
       make_timestamp(CAST(arg_min(t, (-jobs, t)) AS BIGINT)) AT TIME ZONE 'UTC' AS peak_at,
       sum(lasted) FILTER (WHERE jobs > 0) AS busy_seconds,
       CASE WHEN max(actors) IS NOT NULL THEN coalesce(sum(lasted) FILTER (WHERE jobs > actors), 0) END AS over_seconds
FROM n LEFT JOIN a USING (engine_info)
WHERE (engine_info, d) IN (SELECT engine_info, d FROM p WHERE starts) GROUP BY 1, d
"""
