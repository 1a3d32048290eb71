"""Projections, filters, missing values, de-duplication, sampling, joins and set operations.

The jobs here read the server's request log (``instructions``), its job replies
(``job_events``) and its engine registry (``engines``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skein.config import load
from skein.functions.json_values import is_object, json_field, json_value, texts_are_strings
from skein.records import distinct_rows, engine_of, final_records, status, utc_date, utc_instant

# Largest registry or dimension table shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


# ---------------------------------------------------------------------------
# Operators
# ---------------------------------------------------------------------------


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the row that is smallest by ``order``, then by its other columns.

    Done as a ``min`` over a struct, which Spark aggregates per partition before
    the shuffle, so a key holding a large share of the rows does not land in one
    task as a whole. Ties on ``order`` are broken by the remaining columns, so
    the choice is the same on every run.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the row that is greatest by ``order``, then by its other columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def join_broadcast(
    fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Join a dimension table without shuffling the fact table.

    The dimension is shipped to every task only after its rows and their bytes,
    written as JSON, are checked against ``max_rows`` and ``max_bytes``; a larger one is
    joined by a shuffle on the keys.
    """
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = dim.limit(max_rows + 1).select(width.alias("width")).agg(F.count(F.lit(1)), F.sum("width")).first()
    small = rows <= max_rows and (size or 0) <= max_bytes
    return fact.join(F.broadcast(dim) if small else dim, on, how)


JOIN_STRATEGIES = ("merge", "shuffle_hash", "broadcast")


def equi_join(a: DataFrame, b: DataFrame, keys: list[str], how: str = "inner", strategy: str | None = None, null_safe: bool = False) -> DataFrame:
    """Join on equal ``keys``, optionally choosing the strategy and matching nulls.

    ``strategy`` is a join hint on ``b`` (sort-merge, shuffled hash or
    broadcast); without one Spark chooses from table sizes at run time. With
    ``null_safe`` a null key matches a null key (``<=>``); the keys stay hash
    keys either way, so the join is not a nested loop. The result keeps one copy
    of each key column, taken from ``a``.
    """
    if strategy is not None and strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}")
    right = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    if strategy:
        right = right.hint(strategy)
    match = [(a[k].eqNullSafe(right[f"_r_{k}"]) if null_safe else a[k] == right[f"_r_{k}"]) for k in keys]
    cond = match[0]
    for m in match[1:]:
        cond = cond & m
    joined = a.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def not_in(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` for which ``key NOT IN (other.other_key)`` is true under SQL rules.

    A null key in ``df`` never passes, and one null in ``other`` makes the
    predicate unknown for every row. Written as an anti join on the distinct
    keys plus a scalar null count, so neither side is broadcast whole.
    """
    keys = other.select(F.col(other_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    nulls = other.where(F.col(other_key).isNull()).select(F.count(F.lit(1))).scalar()
    kept = df.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti")
    return kept.where(nulls == 0)


def key_prefixes(text: Column, sep: str = "_") -> Column:
    """Every prefix of ``text`` that ends just before an occurrence of ``sep``."""
    parts = F.split(text, sep, -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), sep))
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>")).alias("prefixes")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def job_id_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Job replies as a typed view: host, port and sequence parsed out of the job id."""
    jobs = load(spark, folder, "job_events")
    return jobs.select(
        "job_id",
        F.substring_index("job_id", ":", 1).alias("host"),
        F.regexp_extract("job_id", r":([0-9]+)_[^_]*$", 1).try_cast("int").alias("port"),
        F.regexp_extract("job_id", r"_([0-9]+)$", 1).try_cast("bigint").alias("seq"),
        status().alias("status"),
        (F.col("take_time") / F.lit(60.0)).alias("take_minutes"),
        utc_date("start_time").alias("started"),
    )


def instruction_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that write data, sent in the first half of March, with a known engine."""
    requests = load(spark, folder, "instructions")
    mode = F.lower(F.trim("command_mode"))
    keep = (
        mode.isin("sql", "code")
        & F.col("sent_at").between(utc_instant("2024-03-01 00:00:00"), utc_instant("2024-03-15 23:59:59.999999"))
        & (F.col("instruction").like("%saveAsTextFile%") | F.col("instruction").rlike(r"(?i)insert\s+overwrite"))
        & F.col("engine_id").isNotNull()
    )
    return requests.where(keep).select("request_id", "command_mode", "engine_id")


def job_null_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Job replies with missing values dropped, filled or replaced by placeholders."""
    jobs = load(spark, folder, "job_events").select(
        "job_id", "request_id", "user_name", F.trim("hdfs_path").alias("hdfs_path"), "take_time", "job_status"
    )
    jobs = jobs.na.drop(subset=["request_id"])
    jobs = jobs.na.replace("", None, subset=["hdfs_path"])
    jobs = jobs.na.fill({"user_name": "unknown", "hdfs_path": "none", "take_time": 0})
    return jobs.na.replace({"finish": "FINISH", "error": "ERROR"}, subset=["job_status"])


def request_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Resent requests removed: one row per request id, the one sent first."""
    requests = load(spark, folder, "instructions")
    return dedupe_by_key(requests, ["request_id"], ["sent_at"])


# Fraction of job replies kept per status when sampling them for review.
SAMPLE_FRACTIONS = {"RUNNING": 0.01, "FINISH": 0.05, "ERROR": 0.5}


def job_stratified_sample(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """A reproducible sample of job replies, stratified by normalized status.

    Each row's draw is a hash of the row, the seed and the row's number among equal
    rows, so the sample doesn't depend on how the table is stored or split.
    """
    jobs = load(spark, folder, "job_events")
    rows = jobs.select("job_id", "job_status", status().alias("stratum"), F.xxhash64(*jobs.columns).alias("row"))
    rows = rows.where(F.col("stratum").isin(*SAMPLE_FRACTIONS))
    copies = rows.groupBy(*rows.columns).count().withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    draw = F.pmod(F.xxhash64("row", "copy", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    fraction = F.coalesce(*(F.when(F.col("stratum") == s, F.lit(f)) for s, f in SAMPLE_FRACTIONS.items()))
    return copies.where(draw < fraction).select("job_id", "job_status", "stratum")


VARIABLE = StructType([StructField("name", StringType()), StructField("value", StringType())])


def variable_list(text: Column) -> Column:
    """A JSON list of variables as ``array<struct<name, value>>``; null unless all are objects with string fields."""
    items = F.try_variant_get(json_value(text), "$", "array<variant>")
    fits = F.forall(items, lambda v: is_object(v) & texts_are_strings(v, VARIABLE))
    variables = F.transform(items, lambda v: F.struct(*(json_field(v, f"$.{name}", "string").alias(name) for name in VARIABLE.names)))
    return F.when(fits, variables)


def variables_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bound variable of each request, with its position in the list."""
    requests = load(spark, folder, "instructions")
    return requests.select("request_id", F.posexplode_outer(variable_list(F.col("variables"))).alias("pos", "var")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), F.col("var.name").alias("name"), F.col("var.value").alias("value")
    )


def request_job_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Requests joined to the jobs they started, by request id."""
    requests = distinct_rows(load(spark, folder, "instructions"), ["request_id"]).select("request_id", "sent_at", "user_name")
    jobs = distinct_rows(load(spark, folder, "job_events"), ["request_id"]).select("request_id", "job_id", "job_status", "event_time")
    return requests.join(jobs, "request_id").select(
        "request_id", "sent_at", "user_name", "job_id", "job_status", "event_time"
    )


def request_job_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and job replies side by side, unmatched rows of either side included."""
    r = load(spark, folder, "instructions").select(F.col("request_id").alias("req_request_id")).distinct()
    j = load(spark, folder, "job_events").select("job_id", F.col("request_id").alias("job_request_id")).distinct()
    return r.join(j, r.req_request_id == j.job_request_id, "full_outer").select(
        "req_request_id", "job_id", "job_request_id"
    )


def _job_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    jobs = load(spark, folder, "job_events")
    return jobs.select("request_id").where(F.col("request_id").isNotNull()).distinct()


def requests_with_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that started at least one job (a semi join)."""
    requests = load(spark, folder, "instructions")
    return requests.join(_job_request_ids(spark, folder), "request_id", "left_semi").select(
        "request_id", "sent_at", "user_name"
    )


def requests_without_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that started no job (an anti join; a null job key matches nothing)."""
    requests = load(spark, folder, "instructions")
    return requests.join(_job_request_ids(spark, folder), "request_id", "left_anti").select(
        "request_id", "sent_at", "engine_id", "user_name"
    )


def job_engine_broadcast_join(spark: SparkSession, folder: str) -> DataFrame:
    """Job replies enriched with registry details; the registry goes to every task."""
    jobs = load(spark, folder, "job_events").select("job_id", "job_status", engine_of().alias("engine_info"))
    engines = load(spark, folder, "engines").select("engine_info", "engine_id", "tag", "actors")
    return join_broadcast(jobs, engines, "engine_info", "left").select(
        "job_id", "job_status", "engine_id", "tag", "actors"
    )


def engine_status_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered engine against both final statuses, with zero-filled job counts.

    The grid is the registry times the two statuses. A job belongs to every
    engine whose ``engine_info`` followed by ``_`` begins its id, so each id is
    matched through the prefixes that end before one of its ``_``.
    """
    engines = load(spark, folder, "engines").select("engine_id", "engine_info")
    grid = engines.select("engine_id", "engine_info", F.explode(F.array(F.lit("FINISH"), F.lit("ERROR"))).alias("status"))
    rows = load(spark, folder, "job_events").distinct().select("job_id", status().alias("status"))
    rows = rows.where(F.col("status").isin("FINISH", "ERROR"))
    counts = (
        rows.select(F.explode(key_prefixes(F.col("job_id"))).alias("engine_info"), "status")
        .groupBy("engine_info", "status")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    return grid.join(counts, ["engine_info", "status"], "left").select(
        "engine_id", "engine_info", "status", F.coalesce("jobs", F.lit(0)).alias("jobs")
    )


def job_intervals(job_events: DataFrame) -> DataFrame:
    """One run interval per job from its final records, in epoch microseconds.

    A job's interval is ``[start, start + take_time)`` from its final record
    with the latest event time, then the greatest run time. Columns:
    engine_info, job_id, s, e.
    """
    finals = final_records(job_events, cluster_by=["job_id"]).where(F.col("take_time").isNotNull())
    per_job = latest_by_key(finals.select("job_id", "event_time", "take_time", "start_time"), ["job_id"], ["event_time", "take_time"])
    start = F.unix_micros("start_time")
    return per_job.select(
        engine_of().alias("engine_info"), "job_id", start.alias("s"), (start + F.col("take_time") * F.lit(1_000_000)).alias("e")
    )



def users_in_both(spark: SparkSession, folder: str) -> DataFrame:
    """User names that appear on both requests and job replies (set intersection)."""
    a = load(spark, folder, "instructions").select("user_name")
    b = load(spark, folder, "job_events").select("user_name")
    return a.intersect(b)


def users_without_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """User names on requests that appear on no job reply (set difference)."""
    a = load(spark, folder, "instructions").select("user_name")
    b = load(spark, folder, "job_events").select("user_name")
    return a.subtract(b)


def users_without_jobs_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """User names on requests with ``user_name NOT IN`` the job replies' user names."""
    a = load(spark, folder, "instructions").select("user_name")
    b = load(spark, folder, "job_events").select("user_name")
    return not_in(a, "user_name", b, "user_name").distinct()


def file_path_union(spark: SparkSession, folder: str) -> DataFrame:
    """File paths jobs wrote to, appended to the input files read, duplicates kept."""
    written = load(spark, folder, "job_events").select(F.lit("job").alias("source"), F.trim("hdfs_path").alias("path"))
    written = written.where(F.col("path").isNotNull() & (F.col("path") != ""))
    read = load(spark, folder, "text_lines").select("path").distinct().select(F.lit("input").alias("source"), "path")
    return written.union(read)


def file_path_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The same union with repeats removed."""
    return file_path_union(spark, folder).distinct()


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

JOB_ID_PROJECTION_DUCKDB = r"""
SELECT job_id, split_part(job_id, ':', 1) AS host,
       TRY_CAST(NULLIF(regexp_extract(job_id, ':([0-9]+)_[^_]*$', 1), '') AS INTEGER) AS port,
       TRY_CAST(NULLIF(regexp_extract(job_id, '_([0-9]+)$', 1), '') AS BIGINT) AS seq,
       upper(trim(job_status)) AS status, CAST(take_time AS DOUBLE) / 60.0 AS take_minutes,
       CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS started
FROM job_events
"""

INSTRUCTION_FILTER_DUCKDB = r"""
SELECT request_id, command_mode, engine_id FROM instructions
WHERE lower(trim(command_mode)) IN ('sql', 'code')
  AND sent_at BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-15 23:59:59.999999+00'
  AND (instruction LIKE '%saveAsTextFile%' OR regexp_matches(instruction, 'insert\s+overwrite', 'i'))
  AND engine_id IS NOT NULL
"""

JOB_NULL_CLEANUP_DUCKDB = """
SELECT job_id, request_id, coalesce(user_name, 'unknown') AS user_name,
       coalesce(NULLIF(trim(hdfs_path), ''), 'none') AS hdfs_path, coalesce(take_time, 0) AS take_time,
       CASE job_status WHEN 'finish' THEN 'FINISH' WHEN 'error' THEN 'ERROR' ELSE job_status END AS job_status
FROM job_events WHERE request_id IS NOT NULL
"""

REQUEST_JOB_INNER_JOIN_DUCKDB = """
SELECT r.request_id, r.sent_at, r.user_name, j.job_id, j.job_status, j.event_time
FROM (SELECT DISTINCT * FROM instructions) r JOIN (SELECT DISTINCT * FROM job_events) j ON r.request_id = j.request_id
"""

REQUEST_JOB_FULL_JOIN_DUCKDB = """
SELECT r.request_id AS req_request_id, j.job_id, j.request_id AS job_request_id
FROM (SELECT DISTINCT request_id FROM instructions) r
FULL OUTER JOIN (SELECT DISTINCT job_id, request_id FROM job_events) j ON r.request_id = j.request_id
"""

REQUESTS_WITH_JOBS_DUCKDB = """
SELECT request_id, sent_at, user_name FROM instructions i
WHERE EXISTS (SELECT 1 FROM job_events j WHERE j.request_id = i.request_id)
"""

REQUESTS_WITHOUT_JOBS_DUCKDB = """
SELECT request_id, sent_at, engine_id, user_name FROM instructions i
WHERE NOT EXISTS (SELECT 1 FROM job_events j WHERE j.request_id = i.request_id)
"""

JOB_ENGINE_JOIN_DUCKDB = """
SELECT j.job_id, j.job_status, e.engine_id, e.tag, e.actors
FROM job_events j LEFT JOIN engines e ON e.engine_info = regexp_extract(j.job_id, '^(.*)_', 1)
"""

ENGINE_STATUS_GRID_DUCKDB = """
WITH s(status) AS (VALUES ('FINISH'), ('ERROR')),
j AS (SELECT DISTINCT * FROM job_events)
SELECT e.engine_id, e.engine_info, s.status,
       (SELECT count(*) FROM j WHERE starts_with(j.job_id, e.engine_info || '_')
                                 AND upper(trim(j.job_status)) = s.status) AS jobs
FROM engines e CROSS JOIN s
"""

USERS_IN_BOTH_DUCKDB = "SELECT user_name FROM instructions INTERSECT SELECT user_name FROM job_events"

USERS_WITHOUT_JOBS_DUCKDB = "SELECT user_name FROM instructions EXCEPT SELECT user_name FROM job_events"

USERS_WITHOUT_JOBS_NOT_IN_DUCKDB = """
SELECT DISTINCT user_name FROM instructions
WHERE user_name IS NOT NULL AND user_name NOT IN (SELECT user_name FROM job_events)
"""

FILE_PATH_UNION_DUCKDB = """
SELECT 'job' AS source, trim(hdfs_path) AS path FROM job_events
WHERE hdfs_path IS NOT NULL AND trim(hdfs_path) <> ''
UNION ALL
SELECT 'input' AS source, path FROM (SELECT DISTINCT path FROM text_lines)
"""

INSTRUCTIONS_SINCE_DUCKDB = """
SELECT * FROM instructions WHERE sent_at >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
"""
