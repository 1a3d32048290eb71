"""Message topic records (the Kafka source's shape) turned into typed rows.

A topic record has ``key`` and ``value`` as bytes plus ``topic``, ``partition``,
``offset``, ``timestamp`` and ``timestamp_type``. The same functions work on a
batch read of stored records and on ``spark.readStream.format("kafka")``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.json_values import json_field, json_value

APP_EVENTS = "app-events"
JOB_METRICS = "job-metrics"

# Fields of an app-event value, as sent by the producers.
APP_EVENT_SCHEMA = "event_id BIGINT, user STRING, type STRING, ts STRING, amount DOUBLE, props MAP<STRING,STRING>"
# Fields of a job-metrics value.
JOB_METRIC_SCHEMA = "event_id BIGINT, engine STRING, metric STRING, value DOUBLE, ts STRING"

# An ISO-8601 instant: date, time and a UTC offset or Z.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def value_text(value: str | Column = "value") -> Column:
    """The value bytes as text; invalid UTF-8 becomes replacement characters, null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def instant(text: Column) -> Column:
    """An ISO-8601 instant parsed to TIMESTAMP; anything else gives null."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def is_text(value: Column, *fields: str) -> Column:
    """Whether each of ``fields`` is a JSON string in the object ``value`` spells, not a number, boolean or object."""
    parsed = json_value(value)
    return reduce(Column.__and__, [json_field(parsed, f"$.{field}", "string").isNotNull() for field in fields])


def one_per_offset(records: DataFrame) -> DataFrame:
    """Records delivered twice at the same topic, partition and offset counted once."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def parse_app_events(records: DataFrame) -> DataFrame:
    """App-event records with their parsed fields and a ``good`` flag.

    A record is good when its value is valid UTF-8 JSON of an object whose
    ``event_id`` is an integer, ``user`` and ``type`` are strings and ``ts`` is
    an ISO-8601 instant. Columns: topic, partition, offset, timestamp, raw (the
    value as text), event_id, user_name, event_type, amount, props,
    event_time, good.
    """
    raw = F.col("value").cast("string")
    parsed = records.where(F.col("topic") == APP_EVENTS).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        value_text().alias("raw"),
        F.when(F.is_valid_utf8(raw), F.from_json(raw, APP_EVENT_SCHEMA)).alias("v"),
    )
    event_time = instant(F.col("v.ts"))
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "raw",
        F.col("v.event_id").alias("event_id"),
        F.col("v.user").alias("user_name"),
        F.col("v.type").alias("event_type"),
        F.col("v.amount").alias("amount"),
        F.col("v.props").alias("props"),
        F.col("v.ts").alias("ts_text"),
        event_time.alias("event_time"),
        (
            F.col("v").isNotNull()
            & F.col("v.event_id").isNotNull()
            & F.col("v.user").isNotNull()
            & F.col("v.type").isNotNull()
            & is_text(F.col("raw"), "user", "type")
            & event_time.isNotNull()
        ).alias("good"),
    )


def good_app_events(records: DataFrame) -> DataFrame:
    """Good app events as delivered, so a record delivered twice is there twice.

    For results that repeated rows don't change; others start from ``one_per_offset``.
    """
    return parse_app_events(records).where("good").drop("good")


def unique_app_events(records: DataFrame, **more: Column) -> DataFrame:
    """Good app events, one per ``event_id``; ``more`` adds columns computed from the parsed record.

    Producer retries repeat an event at a later offset; the record with the
    smallest partition and offset stands for the event. Done as a ``min`` over a
    struct, aggregated per partition before the shuffle; records delivered twice
    don't change it.
    """
    events = good_app_events(records)
    first = F.min(F.struct("partition", "offset", "user_name", "event_type", "amount", "event_time", "timestamp", *(c.alias(name) for name, c in more.items())))
    return events.groupBy("event_id").agg(first.alias("e")).select(
        "event_id",
        F.col("e.user_name").alias("user_name"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.amount").alias("amount"),
        F.col("e.event_time").alias("event_time"),
        F.col("e.partition").alias("partition"),
        F.col("e.offset").alias("offset"),
        F.col("e.timestamp").alias("timestamp"),
        *(F.col(f"e.{name}").alias(name) for name in more),
    )


def parse_job_metrics(records: DataFrame) -> DataFrame:
    """Job-metrics records with valid fields: offset, partition, engine, metric, value, event_time."""
    raw = F.col("value").cast("string")
    parsed = records.where(F.col("topic") == JOB_METRICS).select(
        "topic", "partition", "offset", raw.alias("raw"), F.when(F.is_valid_utf8(raw), F.from_json(raw, JOB_METRIC_SCHEMA)).alias("v")
    )
    event_time = instant(F.col("v.ts"))
    ok = F.col("v.engine").isNotNull() & F.col("v.metric").isNotNull() & F.col("v.value").isNotNull() & event_time.isNotNull() & is_text(F.col("raw"), "engine", "metric")
    return parsed.where(ok).select(
        "topic",
        "partition",
        "offset",
        F.col("v.engine").alias("engine"),
        F.col("v.metric").alias("metric"),
        F.col("v.value").alias("value"),
        event_time.alias("event_time"),
    )
