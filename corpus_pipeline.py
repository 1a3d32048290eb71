"""Prepare a table of documents for language-model training, stage by stage.

Toxic documents go, then exact copies, then near copies; secrets are masked, and what
is left is packed into sequences. Each stage's result is written to the shared
folder and read back, so a lost executor never costs more than the stage it was in.

All stages count a null text as empty, keep columns besides their own whatever their
names (packing returns pieces instead), and give an empty result for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.config import load
from skein.llm.exact_dedup import without_exact_copies
from skein.llm.packing import pack_corpus
from skein.llm.secret_scan import redact_secrets
from skein.llm.simhash import without_near_copies
from skein.llm.toxicity import without_toxic
from skein.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learnt from the table ``labels`` doesn't call toxic."""
    return without_toxic(docs, load(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, so one empty text and one row of any repeats."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicate texts; texts without words form one group."""
    return without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked; null and empty texts stay so."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of folder ``sf_dir``; returns the packed pieces."""
    work = Workspace(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = work.store(f"{number}-{name.replace(' ', '-')}", stage(spark, docs, sf_dir))
    return docs
