"""Reports that find trouble: replies that don't fit their requests, and overloaded hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load
from skein.records import FINAL_STATUSES, MICROS_PER_SECOND, distinct_rows, status
from skein.sources.topics import one_per_offset, parse_job_metrics


def reply_faults(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Jobs whose replies are missing, out of order or contradictory, or fit no request.

    Replies are reduced to one row per job and request id before they meet the
    requests. A null request id matches no request, and its jobs stay apart.
    """
    at = lambda condition: F.when(condition, F.col("event_time"))
    kind = status()
    jobs = distinct_rows(replies, ["job_id"]).groupBy("job_id", "request_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.min("event_time").alias("first_reply"),
        F.max("event_time").alias("last_reply"),
        F.min(at(kind.isin(*FINAL_STATUSES))).alias("first_final"),
        F.max(at(kind == "RUNNING")).alias("last_running"),
        F.count_if(kind == "FINISH").alias("finished"),
        F.count_if(kind == "ERROR").alias("failed"),
        F.count_if(kind == "RUNNING").alias("running"),
    )
    sent = requests.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(F.min("sent_at").alias("sent_at"), F.lit(True).alias("known"))
    found = {
        "early reply": F.col("first_reply") < F.col("sent_at"),
        "final before running": F.col("first_final") < F.col("last_running"),
        "no final": F.col("finished") + F.col("failed") == 0,
        "no running": F.col("running") == 0,
        "two outcomes": (F.col("finished") > 0) & (F.col("failed") > 0),
        "unknown request": F.col("known").isNull(),
    }
    faults = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in found.items())))
    audited = jobs.join(sent, "request_id", "left").withColumn("faults", faults)
    return audited.where(F.size("faults") > 0).select("request_id", "job_id", "replies", "first_reply", "last_reply", "faults")


def request_reply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Faults in the replies to each request."""
    return reply_faults(load(spark, folder, "instructions"), load(spark, folder, "job_events"))


def hour_of(time: str) -> Column:
    """The start of the UTC hour of an instant."""
    hour = F.lit(3600 * MICROS_PER_SECOND)
    return F.timestamp_micros((F.floor(F.unix_micros(time) / hour) * hour).cast("long"))


def host_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's metrics by the hour, beside the jobs it started then and how many of them failed."""
    records = parse_job_metrics(one_per_offset(load(spark, folder, "topic_records")))
    value = lambda metric: F.when(F.col("metric") == metric, F.col("value"))
    metrics = records.groupBy(F.col("engine").alias("host"), hour_of("event_time").alias("hour")).agg(
        F.avg(value("heap_used")).alias("avg_heap"), F.max(value("gc_ms")).alias("max_gc_ms"), F.max(value("active_jobs")).alias("max_active_jobs")
    )
    # Repeated rows change neither the earliest start nor whether a job failed.
    finals = load(spark, folder, "job_events").where(status().isin(*FINAL_STATUSES))
    started = finals.groupBy("job_id").agg(F.min("start_time").alias("start_time"), F.max(status() == "ERROR").alias("failed"))
    jobs = started.groupBy(F.substring_index("job_id", ":", 1).alias("host"), hour_of("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if("failed").alias("failed")
    )
    both = metrics.join(jobs, ["host", "hour"], "full")
    return both.fillna(0, ["jobs", "failed"]).select("host", "hour", "avg_heap", "max_gc_ms", "max_active_jobs", "jobs", "failed")


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

REPLY_FAULTS_DUCKDB = """
WITH r AS (SELECT DISTINCT * REPLACE (upper(trim(job_status)) AS job_status), job_status AS written FROM job_events),
g AS (
  SELECT request_id, job_id, count(*) AS replies, min(event_time) AS first_reply, max(event_time) AS last_reply,
         list(DISTINCT job_status) AS states,
         min(event_time) FILTER (WHERE job_status IN ('FINISH', 'ERROR')) < max(event_time) FILTER (WHERE job_status = 'RUNNING') AS swapped
  FROM r GROUP BY request_id, job_id
), s AS (SELECT request_id, min(sent_at) AS sent_at FROM instructions GROUP BY 1), f AS (
  SELECT g.*, list_filter([
    CASE WHEN first_reply < sent_at THEN 'early reply' END,
    CASE WHEN swapped THEN 'final before running' END,
    CASE WHEN NOT list_has_any(states, ['FINISH', 'ERROR']) THEN 'no final' END,
    CASE WHEN NOT list_contains(states, 'RUNNING') THEN 'no running' END,
    CASE WHEN list_has_all(states, ['FINISH', 'ERROR']) THEN 'two outcomes' END,
    CASE WHEN s.request_id IS NULL THEN 'unknown request' END], lambda x: x IS NOT NULL) AS faults
  FROM g LEFT JOIN s ON s.request_id = g.request_id
)
SELECT request_id, job_id, replies, first_reply, last_reply, faults FROM f WHERE len(faults) > 0
"""
