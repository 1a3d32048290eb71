"""The text pipeline: line endings, the JVM single-space token rule, the text sink."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skein.operators import text

# Stored lines of a file with mixed line endings, as a reader splitting at LF keeps them.
LINES = ["a b a", "a  b\r", " a\ra  ", "", "   ", "a\tb", "A a,"]


def jvm_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty tokens dropped."""
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if parts else ([""] if line == "" else [])


def file_lines(stored: str) -> list[str]:
    if stored.endswith("\r"):
        stored = stored[:-1]
    return stored.split("\r")


@pytest.fixture()
def lines(spark):
    rows = [("f", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_split_lines_cuts_at_cr(lines):
    got = [(r.line_no, r.part, r.line) for r in text.split_lines(lines, keep=("line_no",)).collect()]
    want = [(i + 1, p + 1, piece) for i, s in enumerate(LINES) for p, piece in enumerate(file_lines(s))]
    assert sorted(got) == sorted(want)
    assert all("\r" not in g[2] and "\n" not in g[2] for g in got)


def test_tokens_follow_the_jvm_rule(lines):
    pieces = text.split_lines(lines, keep=("line_no",))
    got = sorted((r.line_no, r.part, r.pos, r.token) for r in text.tokenize(pieces, keep=("line_no", "part")).collect())
    want = sorted(
        (i + 1, p + 1, k + 1, tok)
        for i, s in enumerate(LINES)
        for p, piece in enumerate(file_lines(s))
        for k, tok in enumerate(jvm_split(piece))
    )
    assert got == want


def test_token_edge_cases(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a",), ("a  ",), ("a  b",), ("x\t ",)], "line string")
    got = {r.line: r.t for r in df.select("line", text.space_tokens("line").alias("t")).collect()}
    assert got == {"": [""], "   ": [], " a": ["", "a"], "a  ": ["a"], "a  b": ["a", "", "b"], "x\t ": ["x\t"]}


def test_word_count_sums_to_tokens_and_splits_add_up(lines):
    counts = {r.word: r["count"] for r in text.word_count(lines.select(F.explode(text.file_lines("line")).alias("line"))).collect()}
    tokens = [t for s in LINES for piece in file_lines(s) for t in jvm_split(piece)]
    assert sum(counts.values()) == len(tokens)
    assert counts[""] == tokens.count("") and counts["A"] == 1 and counts["a,"] == 1


def test_text_sink_writes_pairs_and_refuses_an_existing_path(spark, scratch_dir):
    df = spark.createDataFrame([("a,b", 2), ("(x)", 1), ("", 3)], "word string, count long")
    out = os.path.join(scratch_dir, "counts")
    text.text_sink(df, out, files=1)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert sorted(fh.read().splitlines()) == sorted(["(a,b,2)", "((x),1)", "(,3)"])
    assert sorted(map(tuple, text.read_text_sink(spark, out).collect())) == sorted([("a,b", 2), ("(x)", 1), ("", 3)])
    with pytest.raises(Exception):
        text.text_sink(df, out)


def test_text_scan_ends_lines_at_lf_cr_and_crlf(spark, scratch_dir):
    path = os.path.join(scratch_dir, "mixed.txt")
    with open(path, "wb") as fh:
        fh.write(b"a b\nc\r\nd\re\n")
    assert [r.line for r in text.text_scan(spark, path).collect()] == ["a b", "c", "d", "e"]


def test_rebalance_keeps_rows_and_paths_together(spark, sf001):
    out = text.text_lines_rebalance(spark, sf001, n=16)
    assert out.rdd.getNumPartitions() == 16
    src = text.load(spark, sf001, "text_lines")
    assert out.count() == src.count()
    per_path = out.withColumn("p", F.spark_partition_id()).groupBy("path").agg(F.count_distinct("p").alias("n"))
    assert per_path.where("n > 1").count() == 0


def test_token_rule_on_random_lines(spark):
    import random

    rng = random.Random(17)
    alphabet = [" ", " ", "a", "B", "\t", "\r", "é", ",", "漢"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    pieces = df.select("i", F.posexplode(text.file_lines("line")).alias("p", "piece"))
    got = {(r.i, r.p): r.t for r in pieces.select("i", "p", text.space_tokens("piece").alias("t")).collect()}
    want = {(i, p): jvm_split(piece) for i, s in enumerate(lines) for p, piece in enumerate(file_lines(s))}
    assert got == want
