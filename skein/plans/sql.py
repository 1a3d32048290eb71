"""SQL over the server's tables: plain queries, bound parameters, multi-step chains
and subqueries.

Tables are registered as temporary views under their own names. Spark resolves
a view when a query is analyzed, which happens as soon as ``spark.sql`` returns,
so a DataFrame built here keeps reading the tables it was built on.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from datetime import datetime, timezone
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from skein.config import load, run_dir, unique_table_name

# UTC calendar date of an instant column, as SQL; independent of the session zone.
UTC_DAY = "date_from_unix_date(CAST(floor(unix_micros({c}) / 86400000000) AS INT))"
# Engine of a job id: the text before its last underscore.
ENGINE_OF = "regexp_extract({c}, '^(.*)_', 1)"
# A job status as compared: trimmed and upper-cased.
STATUS = "upper(trim({c}))"


def register_tables(spark: SparkSession, folder: str, names: tuple[str, ...]) -> None:
    """Register each table of ``folder`` as a temporary view of the same name."""
    for name in names:
        load(spark, folder, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, text: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``text`` over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def sql_params(spark: SparkSession, text: str, variables: dict) -> DataFrame:
    """Run ``text`` with named parameters bound as values, never spliced into the text.

    ``:name`` markers take values; ``IDENTIFIER(:name)`` takes a table name.
    Quotes, semicolons or ``${...}`` inside a value stay part of the value.
    """
    return spark.sql(text, args=variables)


class StepFailed(RuntimeError):
    """A step of a SQL chain failed; the message names the step."""


def step_order(steps: list[tuple[str, str]]) -> dict[str, list[str]]:
    """The steps in an order in which each follows those it reads, with the names of those.

    A step reads another if it has the other's name as a word.
    """
    words = {name: set(re.findall(r"\w+", text.lower())) for name, text in steps}
    reads = {name: [other for other in words if other != name and other.lower() in found] for name, found in words.items()}
    return {name: reads[name] for name in TopologicalSorter(reads).static_order()}


def sql_pipeline(spark: SparkSession, steps: list[tuple[str, str]], root: str | None = None) -> DataFrame:
    """Run named SQL steps, each a view that others can read; returns the step listed last.

    Steps run after those they read, however they are listed. Each result is stored
    under ``root`` (by default a new folder) and read from there by later steps. A step
    that fails, in its text or while it runs, stops the chain with an error that names
    it. The next run with the same ``root`` reads what is stored and resumes at the
    first step that is missing, or whose text or inputs among the steps have changed.
    Changed source tables go unnoticed, so new data need a new ``root``.
    """
    root = (root or run_dir(spark, "sql-steps")).rstrip("/")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    texts, prints = dict(steps), {}
    for name, reads in step_order(steps).items():
        prints[name] = hashlib.sha256("\n".join([texts[name], *(prints[r] for r in reads)]).encode()).hexdigest()[:16]
        stored = f"{root}/{name}-{prints[name]}"
        try:
            if not fs.exists(hadoop.Path(stored)):
                attempt = f"{root}/attempts/{uuid.uuid4().hex}"
                spark.sql(texts[name]).write.parquet(attempt)
                fs.rename(hadoop.Path(attempt), hadoop.Path(stored))
            spark.read.parquet(stored).createOrReplaceTempView(name)
        except Exception as exc:
            raise StepFailed(f"step {name!r} failed: {exc}") from exc
    return spark.table(steps[-1][0])


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

ENGINE_DAY_REPORT = f"""
WITH requests AS (
  SELECT engine_id, {UTC_DAY.format(c="sent_at")} AS day, count(*) AS requests
  FROM (SELECT DISTINCT * FROM instructions)
  WHERE engine_id IS NOT NULL
  GROUP BY 1, 2
), finished AS (
  SELECT e.engine_id, {UTC_DAY.format(c="j.start_time")} AS day, count(*) AS finished
  FROM (SELECT DISTINCT * FROM job_events) j
  JOIN engines e ON e.engine_info = {ENGINE_OF.format(c="j.job_id")}
  WHERE {STATUS.format(c="j.job_status")} = 'FINISH'
  GROUP BY 1, 2
)
SELECT coalesce(r.engine_id, f.engine_id) AS engine_id,
       coalesce(r.day, f.day) AS day,
       coalesce(r.requests, 0) AS requests,
       coalesce(f.finished, 0) AS finished
FROM requests r FULL OUTER JOIN finished f ON r.engine_id = f.engine_id AND r.day = f.day
"""


def sql_engine_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests sent and jobs finished per engine and UTC day, as a SQL report with CTEs."""
    register_tables(spark, folder, ("instructions", "job_events", "engines"))
    return spark.sql(ENGINE_DAY_REPORT)


BOUND_SEARCH = """
SELECT request_id, sent_at, user_name
FROM IDENTIFIER(:requests_table)
WHERE sent_at >= :sent_from AND sent_at < :sent_to AND contains(variables, :needle)
"""


def sql_bound_params(
    spark: SparkSession,
    folder: str,
    needle: str = "O'Brien's",
    sent_from: datetime = datetime(2024, 3, 5, tzinfo=timezone.utc),
    sent_to: datetime = datetime(2024, 3, 20, tzinfo=timezone.utc),
) -> DataFrame:
    """Requests in a time range whose variables contain ``needle``; every value is a bound parameter."""
    view = unique_table_name("requests")
    load(spark, folder, "instructions").createOrReplaceTempView(view)
    return sql_params(
        spark, BOUND_SEARCH, {"requests_table": view, "sent_from": sent_from, "sent_to": sent_to, "needle": needle}
    )


STEP_CHAIN = [
    (
        "finals",
        f"SELECT DISTINCT * FROM job_events WHERE {STATUS.format(c='job_status')} IN ('FINISH', 'ERROR')",
    ),
    (
        "per_user",
        f"""SELECT user_name, count(*) AS jobs,
                  count_if({STATUS.format(c='job_status')} = 'ERROR') AS errors,
                  avg(take_time) AS avg_take
           FROM finals GROUP BY user_name""",
    ),
    ("result", "SELECT user_name, jobs, errors, avg_take FROM per_user WHERE jobs >= 10"),
]


def sql_step_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Busy users' final job counts, built as a chain of named SQL steps."""
    register_tables(spark, folder, ("job_events",))
    return sql_pipeline(spark, STEP_CHAIN)


# IN and NOT IN are written as EXISTS plus a scalar count of null keys. This gives
# SQL's three-valued answers (Spark's IN over a subquery in a select list answers
# false where SQL says unknown) and is planned as hash joins, not as a broadcast
# of the subquery side.
SUBQUERY_CHECKS = """
WITH r AS (SELECT DISTINCT request_id FROM instructions),
j AS (
  SELECT request_id, max(take_time) AS max_take
  FROM job_events WHERE request_id IS NOT NULL GROUP BY request_id
),
flags AS (
  SELECT r.request_id,
         EXISTS (SELECT 1 FROM j WHERE j.request_id = r.request_id) AS has_job,
         (SELECT max(j.max_take) FROM j WHERE j.request_id = r.request_id)
           > (SELECT avg(take_time) FROM job_events) AS above_avg
  FROM r
),
nulls AS (SELECT count(*) AS n FROM job_events WHERE request_id IS NULL)
SELECT request_id,
       has_job,
       CASE WHEN has_job THEN true WHEN (SELECT n FROM nulls) > 0 THEN NULL ELSE false END AS in_jobs,
       NOT (CASE WHEN has_job THEN true WHEN (SELECT n FROM nulls) > 0 THEN NULL ELSE false END) AS not_in_jobs,
       above_avg
FROM flags
"""


def sql_subquery_checks(spark: SparkSession, folder: str) -> DataFrame:
    """EXISTS, IN, NOT IN and scalar subqueries over requests and jobs, under SQL null rules."""
    register_tables(spark, folder, ("instructions", "job_events"))
    return spark.sql(SUBQUERY_CHECKS)


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

ENGINE_DAY_REPORT_DUCKDB = """
WITH requests AS (
  SELECT engine_id, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests
  FROM (SELECT DISTINCT * FROM instructions) WHERE engine_id IS NOT NULL GROUP BY 1, 2
), finished AS (
  SELECT e.engine_id, CAST(j.start_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS finished
  FROM (SELECT DISTINCT * FROM job_events) j JOIN engines e ON e.engine_info = regexp_extract(j.job_id, '^(.*)_', 1)
  WHERE upper(trim(j.job_status)) = 'FINISH' GROUP BY 1, 2
)
SELECT coalesce(r.engine_id, f.engine_id) AS engine_id, coalesce(r.day, f.day) AS day,
       coalesce(r.requests, 0) AS requests, coalesce(f.finished, 0) AS finished
FROM requests r FULL OUTER JOIN finished f ON r.engine_id = f.engine_id AND r.day = f.day
"""

BOUND_SEARCH_DUCKDB = """
SELECT request_id, sent_at, user_name FROM instructions
WHERE sent_at >= TIMESTAMPTZ '2024-03-05 00:00:00+00' AND sent_at < TIMESTAMPTZ '2024-03-20 00:00:00+00'
  AND contains(variables, 'O''Brien''s')
"""

STEP_CHAIN_DUCKDB = """
WITH finals AS (SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) IN ('FINISH', 'ERROR'))
SELECT user_name, count(*) AS jobs, count_if(upper(trim(job_status)) = 'ERROR') AS errors, avg(take_time) AS avg_take
FROM finals GROUP BY user_name HAVING count(*) >= 10
"""

SUBQUERY_CHECKS_DUCKDB = """
SELECT r.request_id,
       EXISTS (SELECT 1 FROM job_events j WHERE j.request_id = r.request_id) AS has_job,
       r.request_id IN (SELECT request_id FROM job_events) AS in_jobs,
       r.request_id NOT IN (SELECT request_id FROM job_events) AS not_in_jobs,
       (SELECT max(take_time) FROM job_events j WHERE j.request_id = r.request_id)
         > (SELECT avg(take_time) FROM job_events) AS above_avg
FROM (SELECT DISTINCT request_id FROM instructions) r
"""
