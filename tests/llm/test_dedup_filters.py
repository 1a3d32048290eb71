"""The filters of both dedup operators where ids repeat: no text without a copy may go.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from skein.llm.exact_dedup import without_exact_copies
from skein.llm.simhash import without_near_copies

RNG = random.Random(7)
LONG, OTHER = (" ".join(f"w{RNG.randrange(10**6)}" for _ in range(3000)) for _ in range(2))
NEAR = LONG.replace(" w", " W", 1) + " end"
ROWS = [
    (5, "a b c d"), (9, "A b c d"), (5, "other words stand here"), (7, "seven"), (7, "seven"), (7, "seven"),
    (None, "no id"), (None, "no id"), (None, "a b c d"), (3, None), (4, ""), (11, LONG), (12, NEAR), (11, OTHER), (11, OTHER),
]


def kept(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_every_distinct_text_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("identity", F.lit(1))
    left = without_exact_copies(docs)
    want = [(9, "A b c d"), (5, "other words stand here"), (7, "seven"), (None, "no id"), (4, ""), (11, LONG), (12, NEAR), (11, OTHER)]
    assert left.columns == docs.columns and kept(left) == sorted(want, key=str)


def test_one_row_of_every_near_duplicate_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("identity", F.lit(1))
    left = without_near_copies(docs)
    want = [(5, "a b c d"), (5, "other words stand here"), (7, "seven"), (None, "no id"), (3, None), (11, LONG), (11, OTHER)]
    assert left.columns == docs.columns and kept(left) == sorted(want, key=str)


def test_texts_stay_in_their_tasks(spark):
    """Dropping a few copies moves no text between tasks, whatever size Spark broadcasts by itself."""
    rows = [(i, f"text {i % 900}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        left = without_exact_copies(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 900 and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
