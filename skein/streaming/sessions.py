"""Sessions of activity: runs of a user's events without a long gap.

Events of one user in one time slice no longer than the gap always belong together, so
they are reduced to one partial session first. Those are small, add up in any order and
spread even the busiest user over many tasks. A user's partial sessions are then
stitched together where they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.config import load
from skein.sources.keyed_table import KeyedTable
from skein.sources.topics import unique_app_events
from skein.streaming.streams import to_keyed_table, unique_events_by_arrival

GAP_MINUTES = 30
SLICE = ["user_name", "slice"]


def partial_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per user and slice of ``gap_minutes``: first and last event, counts and revenue."""
    purchase = F.col("event_type") == "purchase"
    slice_of = F.floor(F.unix_micros("event_time") / F.lit(gap_minutes * 60_000_000))
    return events.where(F.col("user_name").isNotNull()).groupBy("user_name", slice_of.alias("slice")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("amount"))), F.lit(0.0)).alias("revenue"),
    )


def stitched(partial: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions from partial ones: a gap of ``gap_minutes`` or more starts a new session.

    A window holds one row per slice in which the user was active, however many events
    the user sent.
    """
    in_order = Window.partitionBy("user_name").orderBy("slice")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    starts = partial.withColumn("starts", F.coalesce(gap >= gap_minutes * 60_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_name", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(c).alias(c) for c in ("events", "purchases", "revenue")),
    ).drop("session")


def user_sessions_from(records: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the stream that keeps partial sessions of a topic's events in the table under ``root``.

    Events may arrive in any order. A slice's events only grow in number, so of its
    versions the one with most events is the newest. ``stored_sessions`` reads the result.
    """
    return to_keyed_table(partial_sessions(unique_events_by_arrival(records)), root, SLICE, ["events"], checkpoint, "update")


def stored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions of all events that :func:`user_sessions_from` has seen so far."""
    return stitched(KeyedTable(spark, root, SLICE).current())


def user_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's app events cut into sessions, with their length, purchases and revenue."""
    return stitched(partial_sessions(unique_app_events(load(spark, folder, "topic_records"))))
