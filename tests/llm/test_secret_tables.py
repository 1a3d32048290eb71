"""Secret scans of tables of any size and with any columns. All keys here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skein.llm.secret_scan import redact_secrets, secret_spans, spelled

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


@pytest.mark.parametrize("rows", [1, 50])
def test_random_keys_are_found_without_other_long_words(spark, rows):
    rng = random.Random(rows)
    texts = [(i, "the key is " + "".join(rng.choices(LETTERS, k=40)) + " here") for i in range(rows)]
    found = secret_spans(spark.createDataFrame(texts, "doc_id long, text string")).select(spelled("secret_spans")).collect()
    assert sum(r[0] == "random:11:51" for r in found) >= 0.8 * rows


def test_plain_names_in_a_small_table_are_left_alone(spark):
    names = ["internationalization", "application_configuration_path", "getElementsByClassNameOrId", "docs/reference/changelog2024", "user-agent-string-2"]
    found = secret_spans(spark.createDataFrame([(n,) for n in names], "text string")).select(spelled("secret_spans")).collect()
    assert {r[0] for r in found} == {""}


def test_redaction_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([("password=abcdefghijkl x", 1), (None, 2), ("", 3)], "text string, known_spans int")
    docs = docs.withColumns({"secret_spans": F.lit("s"), "row": F.lit("r"), "masked": F.lit(None).cast("int")})
    left = redact_secrets(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[1]) == [("[SECRET] x", 1, "s", "r", None), (None, 2, "s", "r", None), ("", 3, "s", "r", None)]
