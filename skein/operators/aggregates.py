"""Grouped statistics over job replies, topic events, store documents and index documents.

Every aggregate here is computed partially in each partition before the shuffle
(count, sum, min, max, moments, sketches), so a key holding a large share of the
rows sends one partial value per partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load
from skein.records import engine_of, final_records, finished_records, status, utc_date
from skein.sources.topics import good_app_events, unique_app_events

# Percentiles reported for job run times.
PERCENTILES = (0.5, 0.9, 0.99)
# Accuracy of the approximate percentile sketch: rank error below 1 / accuracy.
SKETCH_ACCURACY = 10_000


def user_job_stats(spark: SparkSession, folder: str, min_jobs: int = 5) -> DataFrame:
    """Per-user statistics of final job records, for users with at least ``min_jobs``."""
    finals = final_records(load(spark, folder, "job_events"))
    stats = finals.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("take_time").alias("total_take"),
        F.avg("take_time").alias("avg_take"),
        F.min("take_time").alias("min_take"),
        F.max("take_time").alias("max_take"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    return stats.where(F.col("jobs") >= min_jobs)


def engine_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users, jobs and distinct run-time sum per engine."""
    jobs = load(spark, folder, "job_events").select(engine_of().alias("engine_info"), "user_name", "job_id", "take_time")
    return jobs.groupBy("engine_info").agg(
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("job_id").alias("jobs"),
        F.sum_distinct("take_time").alias("distinct_take_sum"),
    )


def event_users_approx(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct users per event type and UTC day (HyperLogLog++ sketch)."""
    events = good_app_events(load(spark, folder, "topic_records"))
    return events.groupBy("event_type", utc_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_name", rsd).alias("users_approx")
    )


def _finished_take_times(spark: SparkSession, folder: str) -> DataFrame:
    finished = finished_records(load(spark, folder, "job_events")).where(F.col("take_time").isNotNull())
    return finished.select(engine_of().alias("engine_info"), "take_time")


def take_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact run-time percentiles per engine, interpolated between closest ranks.

    Spark's exact percentile keeps a count per distinct value, so its state
    grows with the number of distinct run times, not with the rows.
    """
    p = F.percentile("take_time", F.array(*[F.lit(x) for x in PERCENTILES]))
    out = _finished_take_times(spark, folder).groupBy("engine_info").agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
    return out.select("engine_info", "n", *[F.col("p")[i].alias(f"p{round(x * 100)}") for i, x in enumerate(PERCENTILES)])


def take_time_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate run-time percentiles per engine; each is an actual run time of the group."""
    p = F.percentile_approx("take_time", list(PERCENTILES), accuracy)
    out = _finished_take_times(spark, folder).groupBy("engine_info").agg(p.alias("p"))
    return out.select("engine_info", *[F.col("p")[i].alias(f"p{round(x * 100)}") for i, x in enumerate(PERCENTILES)])


def take_time_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Spread, shape and correlation of run time (and output length) by mode."""
    finals = final_records(load(spark, folder, "job_events")).where(F.col("take_time").isNotNull())
    xy = finals.select("mode", F.col("take_time").cast("double").alias("x"), F.length("data").cast("double").alias("y"))
    # Null where either side doesn't vary; the built-in correlation would divide by zero.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return xy.groupBy("mode").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("stddev_samp"),
        F.var_pop("x").alias("var_pop"),
        F.skewness("x").alias("skewness"),
        F.kurtosis("x").alias("kurtosis"),
        correlation.alias("corr"),
        F.covar_samp("x", "y").alias("covar_samp"),
    )


def group_job_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each job group's distinct job ids and statuses gathered into sorted arrays."""
    jobs = load(spark, folder, "job_events")
    return jobs.groupBy("group_id").agg(
        F.sort_array(F.collect_set("job_id")).alias("job_ids"),
        F.sort_array(F.collect_set("job_status")).alias("statuses"),
        F.count(F.lit(1)).alias("n_records"),
    )


def _final_dims(spark: SparkSession, folder: str) -> DataFrame:
    finals = final_records(load(spark, folder, "job_events"))
    return finals.select(
        engine_of().alias("engine_info"),
        utc_date("start_time").alias("day"),
        status().alias("status"),
        "mode",
        "success",
        "take_time",
        "user_name",
        "data_type",
    )


def job_rollup_engine_day(spark: SparkSession, folder: str) -> DataFrame:
    """Final job counts with subtotals along engine, day and status.

    ``level`` counts the rolled-up dimensions, which tells a subtotal row from a
    real null value.
    """
    dims = _final_dims(spark, folder)
    level = (F.grouping("engine_info") + F.grouping("day") + F.grouping("status")).cast("int")
    return dims.rollup("engine_info", "day", "status").agg(level.alias("level"), F.count(F.lit(1)).alias("jobs"))


def job_cube_mode_status(spark: SparkSession, folder: str) -> DataFrame:
    """Final job counts for every combination of mode, status and success flag."""
    dims = _final_dims(spark, folder)
    return dims.cube("mode", "status", "success").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("jobs"),
        F.sum("take_time").alias("total_take"),
    )


def job_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Final job counts by user, by data type, and overall."""
    dims = _final_dims(spark, folder)
    sets = [[F.col("user_name")], [F.col("data_type")], []]
    return dims.groupingSets(sets, "user_name", "data_type").agg(
        F.grouping_id().cast("int").alias("gid"), F.count(F.lit(1)).alias("jobs")
    )


def status_pivot_by_engine(spark: SparkSession, folder: str) -> DataFrame:
    """Final job statuses per engine as columns ``finish`` and ``error``."""
    dims = _final_dims(spark, folder)
    wide = dims.groupBy("engine_info").pivot("status", ["FINISH", "ERROR"]).count()
    return wide.select(
        "engine_info",
        F.coalesce("FINISH", F.lit(0)).alias("finish"),
        F.coalesce("ERROR", F.lit(0)).alias("error"),
    )


def status_unpivot(wide: DataFrame) -> DataFrame:
    """The pivoted counts back as rows ``(engine_info, status, jobs)``, zeros included."""
    return wide.unpivot("engine_info", ["finish", "error"], "status", "jobs").select(
        "engine_info", F.upper("status").alias("status"), "jobs"
    )


def hot_user_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's share of the day's app events.

    Days are summed from the counts per user and joined back, so no task sees a
    whole day's users.
    """
    events = unique_app_events(load(spark, folder, "topic_records")).where(F.col("user_name").isNotNull())
    per_user = events.groupBy(utc_date("event_time").alias("day"), "user_name").agg(F.count(F.lit(1)).alias("events"))
    per_day = per_user.groupBy("day").agg(F.sum("events").alias("all_events"))
    return per_user.join(per_day, "day").select("day", "user_name", "events", (F.col("events") / F.col("all_events")).alias("share"))


def doc_order_value_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Order value per customer city from nested store documents, net of refunds."""
    docs = load(spark, folder, "doc_store")
    orders = docs.select("_id", F.col("profile.city").alias("city"), F.explode("orders").alias("o"))
    total = F.col("o.total")
    per_city = orders.groupBy("city").agg(
        F.count_distinct("_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(total > 0, total)).alias("gross"),
        F.coalesce(F.sum(F.when(total < 0, total)), F.lit(0.0)).alias("refunds"),
    )
    return per_city.withColumn("net", F.col("gross") + F.col("refunds"))


def index_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts over the bodies of live search-index documents, by index.

    Terms are counted per document first, so the second aggregation sees one
    row per document and term.
    """
    from skein.sources.stores import index_docs_live_bodies

    bodies = index_docs_live_bodies(spark, folder)
    terms = bodies.select("_index", "_id", F.explode(F.split(F.lower("body"), r"\s+")).alias("term"))
    terms = terms.where(F.col("term") != "")
    per_doc = terms.groupBy("_index", "_id", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("_index", "term").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("occurrences"))


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

FINAL_ROWS_DUCKDB = "(SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) IN ('FINISH', 'ERROR'))"
ENGINE_DUCKDB = "regexp_extract(job_id, '^(.*)_', 1)"

USER_JOB_STATS_DUCKDB = f"""
SELECT user_name, count(*) AS jobs, sum(take_time) AS total_take, avg(take_time) AS avg_take,
       min(take_time) AS min_take, max(take_time) AS max_take,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM {FINAL_ROWS_DUCKDB} GROUP BY user_name HAVING count(*) >= 5
"""

ENGINE_DISTINCT_USERS_DUCKDB = f"""
SELECT {ENGINE_DUCKDB} AS engine_info, count(DISTINCT user_name) AS users, count(DISTINCT job_id) AS jobs,
       sum(DISTINCT take_time) AS distinct_take_sum
FROM job_events GROUP BY 1
"""

TAKE_TIME_PERCENTILES_DUCKDB = f"""
SELECT {ENGINE_DUCKDB} AS engine_info, count(*) AS n,
       quantile_cont(take_time, 0.5) AS p50, quantile_cont(take_time, 0.9) AS p90, quantile_cont(take_time, 0.99) AS p99
FROM (SELECT DISTINCT * FROM job_events WHERE upper(trim(job_status)) = 'FINISH' AND take_time IS NOT NULL)
GROUP BY 1
"""

TAKE_TIME_MOMENTS_DUCKDB = f"""
WITH f AS (
  SELECT mode, CAST(take_time AS DOUBLE) AS x, CAST(length(data) AS DOUBLE) AS y
  FROM {FINAL_ROWS_DUCKDB} WHERE take_time IS NOT NULL
), m AS (SELECT mode, avg(x) AS mx FROM f GROUP BY mode),
c AS (
  SELECT f.mode, count(*) AS n, sum(power(x - mx, 2)) AS m2, sum(power(x - mx, 3)) AS m3, sum(power(x - mx, 4)) AS m4,
         stddev_samp(x) AS sd, var_pop(x) AS vp, corr(x, y) AS r, covar_samp(x, y) AS cv
  FROM f JOIN m USING (mode) GROUP BY f.mode
)
SELECT mode, n, sd AS stddev_samp, vp AS var_pop,
       CASE WHEN m2 = 0 THEN NULL ELSE sqrt(n) * m3 / sqrt(m2 * m2 * m2) END AS skewness,
       CASE WHEN m2 = 0 THEN NULL ELSE n * m4 / (m2 * m2) - 3 END AS kurtosis,
       CASE WHEN isnan(r) THEN NULL ELSE r END AS corr, cv AS covar_samp
FROM c
"""

GROUP_JOB_LISTS_DUCKDB = """
SELECT group_id, list_sort(list_distinct(list(job_id))) AS job_ids,
       list_sort(list_distinct(list(job_status))) AS statuses, count(*) AS n_records
FROM job_events GROUP BY group_id
"""

FINAL_DIMS_DUCKDB = f"""
(SELECT {ENGINE_DUCKDB} AS engine_info, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS day,
        upper(trim(job_status)) AS status, mode, success, take_time, user_name, data_type
 FROM {FINAL_ROWS_DUCKDB})
"""

JOB_ROLLUP_DUCKDB = f"""
SELECT engine_info, day, status,
       CAST(grouping(engine_info) + grouping(day) + grouping(status) AS INTEGER) AS level, count(*) AS jobs
FROM {FINAL_DIMS_DUCKDB} GROUP BY ROLLUP (engine_info, day, status)
"""

JOB_CUBE_DUCKDB = f"""
SELECT mode, status, success, CAST(grouping(mode, status, success) AS INTEGER) AS gid,
       count(*) AS jobs, sum(take_time) AS total_take
FROM {FINAL_DIMS_DUCKDB} GROUP BY CUBE (mode, status, success)
"""

JOB_GROUPING_SETS_DUCKDB = f"""
SELECT user_name, data_type, CAST(grouping(user_name, data_type) AS INTEGER) AS gid, count(*) AS jobs
FROM {FINAL_DIMS_DUCKDB} GROUP BY GROUPING SETS ((user_name), (data_type), ())
"""

STATUS_PIVOT_DUCKDB = f"""
SELECT engine_info, count_if(status = 'FINISH') AS finish, count_if(status = 'ERROR') AS error
FROM {FINAL_DIMS_DUCKDB} GROUP BY engine_info
"""

DOC_ORDER_VALUE_DUCKDB = """
WITH o AS (SELECT _id, profile.city AS city, unnest(orders) AS o FROM doc_store)
SELECT city, count(DISTINCT _id) AS customers, count(*) AS orders,
       sum(o.total) FILTER (WHERE o.total > 0) AS gross,
       coalesce(sum(o.total) FILTER (WHERE o.total < 0), 0.0) AS refunds,
       sum(o.total) FILTER (WHERE o.total > 0) + coalesce(sum(o.total) FILTER (WHERE o.total < 0), 0.0) AS net
FROM o GROUP BY city
"""
