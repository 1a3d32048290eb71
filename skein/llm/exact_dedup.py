"""Exact deduplication: group by a 128-bit content hash, then compare bytes inside groups.

Only the hashes of all texts are shuffled. Texts themselves move only for groups
of two or more, and equal texts are combined before the shuffle, so one text that
makes up a third of the table costs each task a single row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.config import load
from skein.llm.workspace import Workspace, ascii_lower, free_name, one_row_each, row_identity
from skein.operators.relational import join_broadcast


def md5_key(text: Column) -> Column:
    """128-bit content hash as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_key,
) -> DataFrame:
    """Each row's group of equal texts: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. The row with the smallest id stays, or the largest with
    ``keep="largest"``. Rows that share an id stand for one document and get the
    same decision. A null id never wins over another id; in a group of null ids
    only, every row stays. An empty table gives an empty result. Other columns are
    ignored, whatever their names.

    ``content_hash`` only decides which texts are compared with each other: texts
    that collide under it are told apart by their bytes.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    work = Workspace(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(text_col).alias("body")).withColumn("key", content_hash(F.col("body")))
    rows = work.store("rows", texts.select("id", "key", F.sha2("body", 256).alias("sha")))
    shared = work.store("shared", rows.groupBy("key").count().where("count > 1").select("key"))
    compared = (
        join_broadcast(texts, shared, "key", "left_semi")
        .groupBy("key", "body")
        .agg(pick("id").alias("keep_id"), F.count("*").alias("size"))
        .select("key", F.sha2("body", 256).alias("sha"), "keep_id", "size")
    )
    groups = work.store("groups", compared)
    return rows.join(groups, ["key", "sha"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def document_exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact groups of the ``documents`` table; of equal texts the largest doc_id stays."""
    return exact_groups(load(spark, folder, "documents"), keep="largest")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id.

    Columns and their order stay. Rows that share a doc_id but not the text are decided
    apart, and of repeats of one row one stays. See ``exact_groups`` for null and empty
    texts; a null doc_id stays only if all of its group are null.
    """
    name = free_name(docs, "identity")
    rows = docs.withColumn(name, row_identity(docs, largest=True))
    groups = exact_groups(rows, id_col=name, keep="largest")
    return one_row_each(rows, name, groups.where(~F.col("kept")), Workspace(docs.sparkSession, "exact-dedup"))
