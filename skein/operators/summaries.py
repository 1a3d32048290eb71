"""Daily summaries that answer questions about any range of days without the rows behind them.

A summary is a sketch: a few kilobytes that stand for all values of a day and can be
merged or intersected with those of other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load, run_dir
from skein.records import engine_of, finished_records, utc_date
from skein.sources.topics import good_app_events

# Quantile sketches: about 0.3 % error in rank. Below this many values a sketch holds them all.
QUANTILE_SIZE = 2000
# Sets of users: 2^14 hashes, about 0.8 % error.
USER_SET_SIZE = 14
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _stored(summaries: DataFrame, root: str) -> DataFrame:
    summaries.write.parquet(root)
    return summaries.sparkSession.read.parquet(root)


def run_time_summaries(job_events: DataFrame) -> DataFrame:
    """One summary of the finished jobs' run times per engine and UTC day: ``engine_info, day, n, run_times``."""
    jobs = finished_records(job_events.where(F.col("take_time").isNotNull()))
    days = jobs.select(engine_of().alias("engine_info"), utc_date("start_time").alias("day"), "take_time")
    return days.groupBy("engine_info", "day").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("take_time", QUANTILE_SIZE).alias("run_times"))


def run_time_percentiles(summaries: DataFrame, *by: str) -> DataFrame:
    """Merged summaries per ``by``: the exact number of jobs and approximate percentiles of their run times.

    Each percentile is the run time of some job.
    """
    merged = summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("run_times").alias("run_times"))
    return merged.select(*by, "n", *(F.kll_sketch_get_quantile_bigint("run_times", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()))


def run_time_trend(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Run-time percentiles per engine over the ``days`` days that end with each day on which it finished jobs."""
    daily = _stored(run_time_summaries(load(spark, folder, "job_events")), f"{run_dir(spark, 'run-times')}/daily")
    ends = daily.select(F.col("engine_info").alias("of"), F.col("day").alias("last_day"))
    spread = daily.withColumn("counts_for", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    weeks = spread.join(ends, F.col("engine_info").eqNullSafe(F.col("of")) & (F.col("counts_for") == F.col("last_day")))
    return run_time_percentiles(weeks.drop("day").withColumnRenamed("last_day", "day"), "engine_info", "day")


def active_user_summaries(events: DataFrame) -> DataFrame:
    """One set of active users per UTC day, as ``day, users``."""
    return events.groupBy(utc_date("event_time").alias("day")).agg(F.theta_sketch_agg("user_name", USER_SET_SIZE).alias("users"))


def user_return_days(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """About how many of a day's users were active on each of the ``days`` days after it."""
    events = good_app_events(load(spark, folder, "topic_records"))
    daily = _stored(active_user_summaries(events), f"{run_dir(spark, 'active-users')}/daily")
    later = daily.select(F.col("day").alias("later_day"), F.col("users").alias("later_users"))
    ahead = daily.withColumn("ahead", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))))
    pairs = ahead.join(later, F.col("ahead") == F.col("later_day"))
    return pairs.select(
        "day",
        "later_day",
        F.theta_sketch_estimate("users").cast("long").alias("users_approx"),
        F.theta_sketch_estimate(F.theta_intersection("users", "later_users")).cast("long").alias("returned_approx"),
    )
