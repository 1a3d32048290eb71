"""Results of streams that are stored whole, and the job history that replies are merged into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load, run_dir
from skein.records import FINAL_STATUSES, status
from skein.sources.keyed_table import KeyedTable


class VersionedTable:
    """A table stored as numbered versions under ``root``.

    Each write of a version goes to a fresh attempt folder; only after it is
    complete is a marker ``_COMMITTED_<attempt>`` added next to it. Readers take
    the committed attempt of the newest version, so an attempt cut short by a
    failure is never read, and nothing written earlier is removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _committed(self) -> dict[int, str]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return {}
        found = {}
        for version_dir in fs.listStatus(root):
            name = version_dir.getPath().getName()
            if not name.startswith("v="):
                continue
            for entry in fs.listStatus(version_dir.getPath()):
                marker = entry.getPath().getName()
                if marker.startswith("_COMMITTED_"):
                    found[int(name[2:])] = f"{self.root}/{name}/{marker.removeprefix('_COMMITTED_')}"
        return found

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._committed()[version])

    def current(self) -> DataFrame | None:
        found = self._committed()
        return self.spark.read.parquet(found[max(found)]) if found else None

    def write(self, df: DataFrame, version: int) -> None:
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        target = f"{self.root}/v={version}/{attempt}"
        df.write.mode("errorifexists").parquet(target)
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={version}/_COMMITTED_{attempt}"), False).close()


def add_batch(table: VersionedTable, deltas: DataFrame, batch_id: int, keys: list[str], value: str) -> None:
    """Add one batch of ``value`` deltas per key into ``table`` as version ``batch_id``.

    A replayed batch id is added to the version before it again, and a committed
    batch id is skipped, so no delta counts twice.
    """
    done = table.versions()
    if batch_id in done:
        return
    earlier = [v for v in done if v < batch_id]
    rows = deltas.select(*keys, value)
    if earlier:
        rows = table.read(earlier[-1]).select(*keys, value).unionByName(rows)
    table.write(rows.groupBy(*keys).agg(F.sum(value).alias(value)), batch_id)


# ---------------------------------------------------------------------------
# Job history
# ---------------------------------------------------------------------------

JOB_COLUMNS = ["job_id", "status", "start_time", "take_time", "user_name", "success", "data_type", "event_time"]
# A final record beats RUNNING; among records of one rank the latest wins.
RECORD_ORDER = ["rank", "event_time", "status", "start_time", "take_time", "user_name", "success", "data_type"]


def record_prints(replies: DataFrame) -> DataFrame:
    """``job_id`` and a 128-bit print of each reply, equal for exact repeats only."""
    # Hashes skip nulls, so where they stand is hashed too.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in replies.columns))
    halves = (F.xxhash64(F.lit(seed), nulls, *replies.columns).alias(f"print_{seed}") for seed in (0, 1))
    return replies.select("job_id", *halves)


def _current_records(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("job_id").agg(F.max(F.struct(*RECORD_ORDER)).alias("best"), F.max("n_records").alias("n_records"))
    return best.select("job_id", "best.*", "n_records")


class JobHistory:
    """The current state of every job, stored under ``root`` and kept by merging job replies.

    Two keyed tables are split alike by ``job_id``: ``prints`` knows the distinct replies
    of each job, so that repeats count once, and ``jobs`` holds one row per job.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 8):
        self.jobs = KeyedTable(spark, f"{root}/jobs", ["job_id"], parts)
        self.prints = KeyedTable(spark, f"{root}/prints", ["job_id"], parts)

    def merge(self, replies: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of replies; order, repeats and batches handed over again don't matter."""
        touched = self.prints.merge(record_prints(replies), lambda rows: rows.distinct())
        counted = self.prints.read(touched).groupBy("job_id").agg(F.count("*").alias("n_records"))
        final = F.when(status().isin(*FINAL_STATUSES), 1).otherwise(0)
        records = replies.select("job_id", final.alias("rank"), status().alias("status"), *(c for c in RECORD_ORDER if c not in ("rank", "status")))
        # Counts come as records that lose against any other.
        rows = records.unionByName(counted.withColumn("rank", F.lit(-1)), allowMissingColumns=True)
        self.jobs.merge(rows.fillna({"n_records": 0}), _current_records, batch_id)

    def current(self) -> DataFrame:
        """One row per job: the values of its current record, and how many distinct replies it had."""
        return self.jobs.current().select(*JOB_COLUMNS, "n_records")


def job_status_merge(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Job replies merged into a job history table holding each job's current state.

    The replies come in ``batches`` slices by a hash of the row; the table is the same
    for any number of slices and any order.
    """
    replies = load(spark, folder, "job_events")
    history = JobHistory(spark, run_dir(spark, "job-history"))
    for i in range(batches):
        history.merge(replies.where(F.pmod(F.xxhash64(*replies.columns), F.lit(batches)) == i), i)
    return history.current()
