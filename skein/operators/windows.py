"""Ranks, neighbours, running and moving aggregates, sorted listings and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.config import cut_lineage, load
from skein.operators.relational import dedupe_by_key
from skein.records import MICROS_PER_SECOND, distinct_rows, engine_of, final_records, finished_records, seconds_between, status, utc_date


# ---------------------------------------------------------------------------
# Positions within a key, computed in ordered chunks
# ---------------------------------------------------------------------------


def chunked_positions(df: DataFrame, key: str, chunk: str, order: list, sums: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_n``, ``_pos`` and running sums ``_run_<c>`` of each row within its ``key``.

    ``_pos`` is the row's 1-based position when the rows of a key are ordered by
    ``order``; ``chunk`` must not decrease along that order (a time bucket, or
    the leading sort value). A window over a whole key would put a key that
    holds a third of the rows in one task; here each window partition is one
    (key, chunk), and each chunk adds the counts and sums of the chunks before
    it, taken from a table with one row per (key, chunk). ``_n`` is the number
    of rows of the key and ``_chunk_no`` the chunk's rank within the key. A null
    key is one key.
    """
    local_w = Window.partitionBy(key, chunk).orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_lpos", F.row_number().over(local_w))
    for c in sums:
        local = local.withColumn(f"_lrun_{c}", F.sum(c).over(upto))
    totals = local.groupBy(key, chunk).agg(
        F.count(F.lit(1)).alias("_cn"), *[F.sum(c).alias(f"_ct_{c}") for c in sums]
    )
    by_chunk = Window.partitionBy(key).orderBy(chunk)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    offsets = totals.select(
        F.col(key).alias("_k"),
        F.col(chunk).alias("_c"),
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_off"),
        F.sum("_cn").over(whole).alias("_n"),
        F.row_number().over(by_chunk).alias("_chunk_no"),
        *[F.coalesce(F.sum(f"_ct_{c}").over(before), F.lit(0)).alias(f"_soff_{c}") for c in sums],
    )
    joined = local.join(offsets, F.col(key).eqNullSafe(F.col("_k")) & (F.col(chunk) == F.col("_c")))
    out = joined.withColumn("_pos", F.col("_lpos") + F.col("_off"))
    for c in sums:
        out = out.withColumn(f"_run_{c}", F.col(f"_lrun_{c}") + F.col(f"_soff_{c}"))
    drop = ["_k", "_c", "_lpos", *[f"_lrun_{c}" for c in sums], *[f"_soff_{c}" for c in sums]]
    return out.drop(*drop)


def range_chunks(df: DataFrame, key: str, order: list) -> DataFrame:
    """Add ``_chunk``: the range partition of each row when sorted by ``key`` and ``order``.

    Spark samples the sort keys and cuts them into ranges of about equal size,
    so one key with very many rows spans many chunks; chunk numbers grow along
    the order, as :func:`chunked_positions` needs. The rows are stored with their
    numbers: planned again for another reader, the ranges could be cut elsewhere.
    """
    return cut_lineage(df.repartitionByRange(key, *order).withColumn("_chunk", F.spark_partition_id()))


def at_offset(df: DataFrame, key: str, columns: list[str], shift: int, prefix: str) -> DataFrame:
    """Add the ``columns`` of the row ``shift`` positions away within the same key.

    ``df`` carries ``_pos`` from :func:`chunked_positions`. Positions are unique
    within a key, so this is an equi-join with no repeated keys; rows without a
    neighbour get nulls.
    """
    other = df.select(F.col(key).alias("_ok"), (F.col("_pos") - shift).alias("_op"), *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    joined = df.join(other, F.col(key).eqNullSafe(F.col("_ok")) & (F.col("_pos") == F.col("_op")), "left")
    return joined.drop("_ok", "_op")


def ntile_of(pos, n, buckets: int):
    """Spark's ntile bucket for 1-based row ``pos`` of ``n`` rows: the first ``n % buckets`` buckets hold one row more."""
    size = F.floor(n / F.lit(buckets))
    extra = F.pmod(n, F.lit(buckets))
    big = extra * (size + 1)
    return F.when(pos <= big, F.ceil(pos / (size + 1))).otherwise(extra + F.ceil((pos - big) / F.greatest(size, F.lit(1)))).cast("int")


HOUR_MICROS = 3_600 * MICROS_PER_SECOND
# Rows aimed at per chunk of a key's time axis.
CHUNK_ROWS = 1_000_000
# Most slices one time bucket is cut into.
MAX_SLICES = 1 << 20


def time_chunks(df: DataFrame, key: str, t: str, width: int, target_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk``: time slices of each key that hold about ``target_rows`` rows.

    ``t`` is an integer time (epoch microseconds). Rows are first counted per key
    and bucket of ``width``; a bucket with more rows is cut into proportionally
    narrower slices, so a busy key gets many chunks and a quiet one few.
    ``_chunk`` grows with ``t``, as :func:`chunked_positions` needs. The counts
    have one row per key and bucket; adaptive execution measures them after
    they are computed and broadcasts them only if they are small, otherwise the
    join is a shuffle join whose skewed partitions Spark splits.
    """
    bucket = F.floor(F.col(t) / F.lit(width))
    counts = df.groupBy(F.col(key).alias("_k"), bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_rows"))
    slices = counts.select("_k", "_b", F.least(F.ceil(F.col("_rows") / F.lit(target_rows)), F.lit(MAX_SLICES)).alias("_slices"))
    joined = df.withColumn("_b0", bucket).join(slices, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_b0") == F.col("_b")))
    offset = F.col(t) - F.col("_b") * F.lit(width)
    piece = F.floor(offset * F.col("_slices") / F.lit(width))
    return joined.withColumn("_chunk", F.col("_b") * F.lit(MAX_SLICES) + piece).drop("_k", "_b", "_b0", "_slices")


def _finished_with_take(spark: SparkSession, folder: str) -> DataFrame:
    jobs = finished_records(load(spark, folder, "job_events"))
    return jobs.where(F.col("take_time").isNotNull())


def user_job_duration_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's finished jobs ranked by run time, longest first.

    Ranks use the run time alone, so tied jobs share a rank; the quartile needs
    a full order, so ties there are broken by job id and event time.

    The ranks come from a histogram of (user, run time) counts: a run time's
    rank is one more than the jobs with longer run times, and its dense rank is
    its place among the user's distinct run times, so no window ever holds a
    user's rows. Rows get their quartile from their run time's group; only a
    group that straddles a quartile boundary (at most three per user) is ordered
    by job id and event time to place its rows, in range partitions so that
    even one very large group is spread over many tasks.
    """
    jobs = _finished_with_take(spark, folder).select("user_name", "job_id", "take_time", "event_time")
    hist = jobs.groupBy("user_name", "take_time").agg(F.count(F.lit(1)).alias("c"))
    longer = Window.partitionBy("user_name").orderBy(F.col("take_time").desc())
    ranks = hist.select(
        F.col("user_name").alias("_u"),
        F.col("take_time").alias("_t"),
        "c",
        (F.coalesce(F.sum("c").over(longer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).alias("rnk"),
        F.row_number().over(longer).alias("dense"),
        F.sum("c").over(Window.partitionBy("user_name")).alias("n"),
    )
    ranks = ranks.withColumn("q_first", ntile_of(F.col("rnk"), F.col("n"), 4)).withColumn(
        "q_last", ntile_of(F.col("rnk") + F.col("c") - 1, F.col("n"), 4)
    )
    joined = jobs.join(ranks, F.col("user_name").eqNullSafe(F.col("_u")) & (F.col("take_time") == F.col("_t")))
    whole = joined.where(F.col("q_first") == F.col("q_last")).withColumn("quartile", F.col("q_first"))
    split = joined.where(F.col("q_first") != F.col("q_last")).withColumn("_grp", F.struct("user_name", "take_time"))
    ordered = chunked_positions(range_chunks(split, "_grp", ["job_id", "event_time"]), "_grp", "_chunk", ["job_id", "event_time"])
    split = ordered.withColumn("quartile", ntile_of(F.col("rnk") + F.col("_pos") - 1, F.col("n"), 4))
    placed = whole.unionByName(split.select(*whole.columns))
    pct = F.when(F.col("n") > 1, (F.col("rnk") - 1) / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return placed.select(
        "user_name",
        "job_id",
        "take_time",
        F.col("rnk").cast("int").alias("rnk"),
        F.col("dense").cast("int").alias("dense"),
        pct.cast("double").alias("pct"),
        F.col("quartile").cast("int").alias("quartile"),
    )


def user_job_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Time between a user's consecutive requests, with the neighbouring request ids.

    Positions are counted per range partition of the requests sorted by user,
    time and id (Spark cuts a busy user into many ranges), and the previous and
    next request are found by joining on the position, so no task holds all of
    one user.
    """
    requests = dedupe_by_key(distinct_rows(load(spark, folder, "instructions"), ["request_id"]), ["request_id"], ["sent_at", "instruction"])
    timed = requests.select("user_name", "request_id", "sent_at")
    order = ["sent_at", "request_id"]
    pos = chunked_positions(range_chunks(timed, "user_name", order), "user_name", "_chunk", order)
    with_prev = at_offset(pos, "user_name", ["request_id", "sent_at"], -1, "prev_")
    both = at_offset(with_prev, "user_name", ["request_id"], 1, "next_")
    return both.select(
        "user_name",
        "request_id",
        "sent_at",
        "prev_request_id",
        "next_request_id",
        seconds_between(F.col("prev_sent_at"), F.col("sent_at")).alias("gap_seconds"),
    )


def user_running_job_count(spark: SparkSession, folder: str, moving: int = 5) -> DataFrame:
    """Running and moving totals of each user's run time by row position.

    The running count and sum are prefix sums over range partitions of a
    user's jobs in order; the moving average over this row and the
    ``moving - 1`` before it is the difference of two running sums, the other
    one read by joining on the position ``moving`` rows back.
    """
    jobs = _finished_with_take(spark, folder)
    order = ["start_time", "job_id", "event_time"]
    pos = chunked_positions(range_chunks(jobs, "user_name", order), "user_name", "_chunk", order, sums=("take_time",))
    back = at_offset(pos, "user_name", ["_run_take_time"], -moving, "back")
    window_sum = F.col("_run_take_time") - F.coalesce(F.col("back_run_take_time"), F.lit(0))
    window_rows = F.least(F.col("_pos"), F.lit(moving))
    return back.select(
        "user_name",
        "job_id",
        "event_time",
        F.col("_pos").cast("bigint").alias("running_jobs"),
        F.col("_run_take_time").alias("running_take"),
        (window_sum / window_rows).cast("double").alias("moving_avg_take"),
    )


def count_in_trailing_range(df: DataFrame, key: str, t: str, width: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """For each row, the rows of the same ``key`` whose ``t`` lies in ``[t - width, t]``.

    ``t`` is an integer (epoch microseconds here). The count is the difference
    of two prefix counts: rows up to ``t`` (equal times included) minus rows
    before ``t - width``. Rows are first counted per (key, t); each distinct time
    also adds a lookup point at ``t - width`` with weight 0, ordered before data
    at the same time. One prefix sum over data and lookup points, computed in
    time slices (:func:`time_chunks`, :func:`chunked_positions`), gives both
    counts; they meet again by exact joins on (key, t). No window or join
    partition holds a whole key, however busy it is.
    """
    hist = df.groupBy(F.col(key).alias("_key"), F.col(t).alias("_t")).agg(F.count(F.lit(1)).alias("_w"))
    data = hist.select("_key", "_t", F.lit(1).alias("_kind"), "_w", F.col("_t").alias("_for"))
    lookups = hist.select("_key", (F.col("_t") - F.lit(width)).alias("_t"), F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_w"), F.col("_t").alias("_for"))
    points = data.unionByName(lookups)
    sliced = time_chunks(points, "_key", "_t", width, chunk_rows)
    summed = chunked_positions(sliced, "_key", "_chunk", ["_t", "_kind"], sums=("_w",))
    upto = summed.where("_kind = 1").select("_key", F.col("_for").alias("_at"), F.col("_run__w").alias("_upto"))
    before = summed.where("_kind = 0").select(F.col("_key").alias("_bk"), F.col("_for").alias("_bat"), F.col("_run__w").alias("_before"))
    counts = upto.join(before, F.col("_key").eqNullSafe(F.col("_bk")) & (F.col("_at") == F.col("_bat")))
    counts = counts.select("_key", "_at", (F.col("_upto") - F.col("_before")).alias("in_range"))
    out = df.join(counts, F.col(key).eqNullSafe(F.col("_key")) & (F.col(t) == F.col("_at")))
    return out.drop("_key", "_at")


def engine_jobs_last_hour(spark: SparkSession, folder: str) -> DataFrame:
    """For each job, how many jobs its engine started in the hour up to its start."""
    pairs = load(spark, folder, "job_events").select("job_id", "start_time").distinct()
    timed = pairs.select("job_id", "start_time", engine_of().alias("engine"), F.unix_micros("start_time").alias("t"))
    counted = count_in_trailing_range(timed, "engine", "t", HOUR_MICROS)
    return counted.select("job_id", "start_time", F.col("in_range").alias("jobs_last_hour"))


def job_listing_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Final job records, longest run first, unknown run times last."""
    finals = final_records(load(spark, folder, "job_events"))
    return finals.select("job_id", "take_time", "event_time").orderBy(
        F.col("take_time").desc_nulls_last(), F.col("job_id").asc(), F.col("event_time").asc()
    )


def _slowest_per_job(spark: SparkSession, folder: str) -> DataFrame:
    finished = finished_records(load(spark, folder, "job_events"), cluster_by=["job_id"]).where(F.col("take_time").isNotNull())
    return finished.groupBy("job_id").agg(F.max("take_time").alias("take_time"))


def slowest_jobs_top(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` slowest finished jobs overall, ties broken by job id.

    ``orderBy().limit()`` keeps the top ``k`` of each partition before the
    final merge, so only ``k`` rows per partition move.
    """
    top = _slowest_per_job(spark, folder).orderBy(F.col("take_time").desc(), "job_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("take_time").desc(), "job_id"))
    return top.select("job_id", "take_time", rank.alias("rank_no"))


def slowest_jobs_per_engine(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` slowest finished jobs on each engine.

    A ``row_number() <= k`` filter lets Spark cut each partition to its top
    ``k`` per engine before the shuffle.
    """
    per_job = _slowest_per_job(spark, folder).withColumn("engine_info", engine_of())
    w = Window.partitionBy("engine_info").orderBy(F.col("take_time").desc(), "job_id")
    ranked = per_job.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select("engine_info", "rank_no", "job_id", "take_time")


def table_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and files added per warehouse table and day, with the month's running total."""
    files = load(spark, folder, "warehouse_files")
    daily = files.groupBy(F.lower("table_name").alias("table_name"), utc_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("row_count").alias("rows_known"),
    )
    w = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("table_name", "day", "files", "bytes", F.sum("bytes").over(w).alias("cum_bytes"), "rows_known")


def error_class(data: str = "data"):
    """The error class of a stack trace: its first line up to the first ``": "``."""
    first_line = F.regexp_replace(F.substring_index(F.col(data), "\n", 1), r"\r\z", "")
    return F.substring_index(first_line, ": ", 1)


def error_class_daily(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent error classes of failed jobs per UTC day."""
    errors = load(spark, folder, "job_events").where(status() == "ERROR").distinct()
    counts = errors.groupBy(utc_date("event_time").alias("day"), error_class().alias("error_class")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    w = Window.partitionBy("day").orderBy(F.col("errors").desc(), "error_class")
    ranked = counts.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
    return ranked.select("day", "error_class", "errors", "rank_no")


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

FINISHED_WITH_TAKE_DUCKDB = (
    "(SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) = 'FINISH' AND take_time IS NOT NULL)"
)

USER_JOB_DURATION_RANK_DUCKDB = f"""
SELECT user_name, job_id, take_time,
       CAST(rank() OVER (PARTITION BY user_name ORDER BY take_time DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY user_name ORDER BY take_time DESC) AS INTEGER) AS dense,
       percent_rank() OVER (PARTITION BY user_name ORDER BY take_time DESC) AS pct,
       CAST(ntile(4) OVER (PARTITION BY user_name ORDER BY take_time DESC, job_id, event_time) AS INTEGER) AS quartile
FROM {FINISHED_WITH_TAKE_DUCKDB}
"""

USER_JOB_GAPS_DUCKDB = """
WITH one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY request_id
      ORDER BY sent_at, instruction, engine_id NULLS FIRST, user_name NULLS FIRST, command_mode NULLS FIRST,
               variables NULLS FIRST, token NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM instructions)) WHERE rn = 1
)
SELECT user_name, request_id, sent_at,
       lag(request_id) OVER w AS prev_request_id, lead(request_id) OVER w AS next_request_id,
       (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w)) / 1e6 AS gap_seconds
FROM one WINDOW w AS (PARTITION BY user_name ORDER BY sent_at, request_id)
"""

USER_RUNNING_JOB_COUNT_DUCKDB = f"""
SELECT user_name, job_id, event_time,
       count(*) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_jobs,
       sum(take_time) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_take,
       avg(take_time) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg_take
FROM {FINISHED_WITH_TAKE_DUCKDB} WINDOW w AS (PARTITION BY user_name ORDER BY start_time, job_id, event_time)
"""

ENGINE_JOBS_LAST_HOUR_DUCKDB = """
SELECT job_id, start_time,
       count(*) OVER (PARTITION BY regexp_extract(job_id, '^(.*)_', 1) ORDER BY epoch_us(start_time)
                      RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS jobs_last_hour
FROM (SELECT DISTINCT job_id, start_time FROM job_events)
"""

JOB_LISTING_SORTED_DUCKDB = """
SELECT job_id, take_time, event_time
FROM (SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) IN ('FINISH', 'ERROR'))
ORDER BY take_time DESC NULLS LAST, job_id, event_time
"""

SLOWEST_PER_JOB_DUCKDB = """
(SELECT job_id, max(take_time) AS take_time FROM job_events
 WHERE upper(trim(job_status)) = 'FINISH' AND take_time IS NOT NULL GROUP BY job_id)
"""

SLOWEST_JOBS_TOP_DUCKDB = f"""
SELECT job_id, take_time, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT job_id, take_time, row_number() OVER (ORDER BY take_time DESC, job_id) AS rank_no FROM {SLOWEST_PER_JOB_DUCKDB})
WHERE rank_no <= 100
"""

SLOWEST_JOBS_PER_ENGINE_DUCKDB = f"""
SELECT engine_info, CAST(rank_no AS INTEGER) AS rank_no, job_id, take_time FROM (
  SELECT regexp_extract(job_id, '^(.*)_', 1) AS engine_info, job_id, take_time,
         row_number() OVER (PARTITION BY regexp_extract(job_id, '^(.*)_', 1) ORDER BY take_time DESC, job_id) AS rank_no
  FROM {SLOWEST_PER_JOB_DUCKDB})
WHERE rank_no <= 3
"""

TABLE_GROWTH_DAILY_DUCKDB = """
SELECT table_name, day, files, bytes,
       sum(bytes) OVER (PARTITION BY table_name ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_bytes,
       rows_known
FROM (
  SELECT lower(table_name) AS table_name, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS files, sum(bytes) AS bytes, sum(row_count) AS rows_known
  FROM warehouse_files GROUP BY 1, 2)
"""

ERROR_CLASS_DAILY_DUCKDB = r"""
WITH e AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         split_part(regexp_replace(split_part(data, chr(10), 1), '\r$', ''), ': ', 1) AS error_class
  FROM (SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) = 'ERROR')
), c AS (SELECT day, error_class, count(*) AS errors FROM e GROUP BY 1, 2)
SELECT day, error_class, errors, CAST(rank_no AS INTEGER) AS rank_no FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY errors DESC, error_class) AS rank_no FROM c)
WHERE rank_no <= 3
"""
