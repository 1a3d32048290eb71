"""Intermediate tables written once to the shared folder and read back.

A written table cuts the lineage: a lost executor costs a re-read, not a
recomputation, and a sampled or random step keeps one outcome. Reading it back
also gives Spark the table's true size, so it can choose a broadcast by itself
where a side is small enough and a shuffle where it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import run_dir
from skein.operators.relational import join_broadcast


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder under the session's checkpoint folder for one run of an operator."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = run_dir(spark, label)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the stored rows.

        Later steps read the table, so Spark frees what the write shuffled as soon as it ends.
        """
        path = f"{self.path}/{name}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete table ``name`` that this run stored, once nothing reads it any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ascii_lower(text: str | Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; null becomes empty.

    Texts of ASCII characters only, told by equal byte and character counts, take
    the fast built-in path.
    """
    c = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(F.translate(c, upper, upper.lower()))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def row_identity(docs: DataFrame, largest: bool = False) -> Column:
    """What tells documents apart where ids repeat: the id and a hash of the text.

    Identities are ordered by id, so that a null id comes last, or first where the
    ``largest`` is looked for.
    """
    known = F.col("doc_id").isNotNull()
    return F.struct((known if largest else ~known).alias("rank"), F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("text"))


def one_row_each(docs: DataFrame, name: str, dropped: DataFrame, work: Workspace) -> DataFrame:
    """``docs`` without the identities in ``dropped``, and with one row of every other.

    Column ``name`` of both holds the identities; it is removed. Rows move between tasks
    only where identities repeat, or all of them once if the identities to look for are
    too many to send to every task.
    """
    left = join_broadcast(docs, work.store("dropped", dropped.select(name)), name, "left_anti")
    repeated = work.store("repeated", left.groupBy(name).count().where("count > 1").select(name))
    once, copies = (join_broadcast(left, repeated, name, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(copies.dropDuplicates([name])).drop(name)
