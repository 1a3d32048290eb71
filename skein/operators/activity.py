"""How an app's users behave: daily active users from the raw log, and what brought buyers to the app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.config import load, run_dir, unique_table_name
from skein.functions.json_values import json_field, json_value
from skein.sources.topics import unique_app_events
from skein.sources.warehouse import create_partitioned_table, dynamic_partition_insert

# ---------------------------------------------------------------------------
# Daily active users
# ---------------------------------------------------------------------------

APP_LOG = "ods.app_log"


def is_calendar_date(text: str | Column) -> Column:
    """Whether ``text`` is a date that exists, written yyyy-MM-dd; false for null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & c.try_cast("date").isNotNull(), F.lit(False))


def load_app_log(rows: DataFrame, table: str, quarantine: str) -> None:
    """Write log rows to ``table``, partitioned by ``dt``, and those without a date or user to ``quarantine``.

    Only the dates among ``rows`` are replaced, so loading them again changes nothing.
    """
    good = is_calendar_date("dt") & F.col("user_id").isNotNull()
    dynamic_partition_insert(rows.where(good), table, "dt", overwrite=True)
    rows.where(~good).write.mode("append").parquet(quarantine)


def active_user_counts(log: DataFrame) -> DataFrame:
    """Active, new, returning and weekly active users per date of a log of ``dt, user_id``.

    Each user is first reduced to the dates on which they were active. For the weekly
    figure a date adds the user, and takes them away when the week is over or when
    their next date takes over; a running sum over the dates then counts everybody
    once, without repeating a user for each day of the week.
    """
    days = log.select("user_id", F.col("dt").cast("date").alias("day")).distinct()
    of_user = Window.partitionBy("user_id").orderBy("day")
    days = days.select("day", F.lag("day").over(of_user).alias("before"), F.lead("day").over(of_user).alias("after"))
    number = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    comes = F.struct(
        "day", F.lit(1).cast("long").alias("active"), number(F.col("before").isNull()).alias("new"),
        number(F.col("before") < F.date_sub("day", 7)).alias("returning"), F.lit(1).alias("change"),
    )
    nothing = F.lit(0).cast("long")
    leaves = F.struct(
        F.least("after", F.date_add("day", 7)).alias("day"), nothing.alias("active"), nothing.alias("new"), nothing.alias("returning"), F.lit(-1).alias("change"),
    )
    per_day = days.select(F.inline(F.array(comes, leaves))).groupBy("day").agg(*(F.sum(c).alias(c) for c in ("active", "new", "returning", "change")))
    # One row per date is left here, so a single ordered pass is cheap at any size.
    weekly = per_day.withColumn("weekly", F.sum("change").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    return weekly.where("active > 0").select(
        F.date_format("day", "yyyy-MM-dd").alias("dt"), F.col("active").alias("active_users"), F.col("new").alias("new_users"),
        F.col("returning").alias("returning_users"), F.col("weekly").alias("weekly_users"),
    )


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily user figures of the app log, loaded into a table partitioned by date first."""
    rows = load(spark, folder, "warehouse_rows").where(F.lower("table_name") == APP_LOG).drop("table_name")
    name, path = unique_table_name("app_log"), run_dir(spark, "app-log")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    create_partitioned_table(spark, name, schema, "dt", f"{path}/table")
    load_app_log(rows, name, f"{path}/quarantine")
    return active_user_counts(spark.table(name))


# ---------------------------------------------------------------------------
# Purchases and the referrers behind them
# ---------------------------------------------------------------------------

# Length of the time slices into which a user's events are split.
SLICE_SECONDS = 3600


def last_referrers(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each purchase with its user's latest event that has a referrer, at any time up to the purchase.

    ``events`` has ``event_id, user_name, event_type, event_time, amount, ref``. A user's
    events are searched slice by slice. What a slice starts with comes from one row
    for each earlier slice, so a user who sends much of the traffic is still spread over many tasks.
    """
    source = F.when(F.col("ref").isNotNull(), F.struct("event_time", "event_id", "ref"))
    bought = F.col("event_type") == "purchase"
    slice_of = F.floor(F.unix_micros("event_time") / F.lit(slice_seconds * 1_000_000))
    needed = events.where(bought | F.col("ref").isNotNull()).withColumn("slice", slice_of).withColumn("source", source)

    earlier = Window.partitionBy("user_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = needed.groupBy("user_name", "slice").agg(F.max("source").alias("source"))
    carried = slices.select("user_name", "slice", F.max("source").over(earlier).alias("carried")).where("carried is not null")

    # A range takes in all events of the purchase's own time.
    so_far = Window.partitionBy("user_name", "slice").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    purchases = needed.withColumn("own", F.max("source").over(so_far)).where(bought)
    found = purchases.join(carried, ["user_name", "slice"], "left").withColumn("source", F.coalesce("own", "carried"))
    return found.select(
        "event_id", "user_name", "event_time", "amount", F.col("source.ref").alias("ref"),
        F.col("source.event_id").alias("ref_event_id"), F.col("source.event_time").alias("ref_time"),
    )


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the referrer that last brought its user to the app."""
    ref = F.nullif(json_field(json_value(F.col("raw")), "$.props.ref", "string"), F.lit(""))
    return last_referrers(unique_app_events(load(spark, folder, "topic_records"), ref=ref))


# ---------------------------------------------------------------------------
# The same answers in DuckDB SQL over tables registered under their names.
# ---------------------------------------------------------------------------

DAILY_ACTIVE_USERS_DUCKDB = r"""
WITH active AS (
  SELECT DISTINCT user_id, try_cast(dt AS DATE) AS d FROM warehouse_rows
  WHERE lower(table_name) = 'ods.app_log' AND user_id IS NOT NULL
    AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(dt AS DATE) IS NOT NULL
), seen AS (
  SELECT x.d, user_id, bool_or(a.d = x.d) AS today, max(a.d) FILTER (WHERE a.d < x.d) AS before
  FROM (SELECT DISTINCT d FROM active) x JOIN active a ON a.d <= x.d GROUP BY x.d, user_id
)
SELECT strftime(d, '%Y-%m-%d') AS dt, count(*) FILTER (WHERE today) AS active_users,
       count(*) FILTER (WHERE today AND before IS NULL) AS new_users,
       count(*) FILTER (WHERE today AND before < d - 7) AS returning_users,
       count(*) FILTER (WHERE today OR before > d - 7) AS weekly_users
FROM seen GROUP BY d
"""
