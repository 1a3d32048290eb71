"""Column expressions shared by the jobs over the server's own tables.

Times in these tables are instants (``TIMESTAMP``). Calendar fields are taken in
UTC from the epoch value, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Final job statuses; RUNNING is the only other one.
FINAL_STATUSES = ("FINISH", "ERROR")


def col(c: str | Column) -> Column:
    """A column given by name or as a column."""
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2024-03-01 00:00:00``."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.lit(moment)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour (0-23) of an instant, independent of the session time zone."""
    micros_of_day = F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(3_600 * MICROS_PER_SECOND)).cast("int")


def utc_day_text(ts: str | Column) -> Column:
    """UTC date as ``yyyy-MM-dd`` text; a null instant gives null."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as DOUBLE, negative when ``end`` is earlier."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_SECOND))


def status(c: str | Column = "job_status") -> Column:
    """A job status trimmed and upper-cased, as statuses are compared."""
    return F.upper(F.trim(col(c)))


def engine_of(job_id: str | Column = "job_id") -> Column:
    """The engine (``host:port``) of a job id, the text before its last ``_``."""
    return F.regexp_extract(col(job_id), r"^(.*)_", 1)


def distinct_rows(df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """``df`` without repeated rows.

    With ``cluster_by``, rows are first hashed on those columns: equal rows land
    in the same partition, so the de-duplication needs no shuffle of its own and
    a later grouping or join on the same columns reuses the partitioning. This
    trades the per-partition pre-de-duplication for one shuffle fewer, which
    pays when repeats are rare.
    """
    return (df.repartition(*cluster_by) if cluster_by else df).distinct()


def final_records(job_events: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Distinct job reply rows whose status is final (FINISH or ERROR).

    Filtering first keeps the duplicate removal to the final rows only; the
    predicate depends on the row alone, so both orders give the same rows.
    """
    return distinct_rows(job_events.where(status().isin(*FINAL_STATUSES)), cluster_by)


def finished_records(job_events: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Distinct job reply rows whose status is FINISH."""
    return distinct_rows(job_events.where(status() == "FINISH"), cluster_by)
