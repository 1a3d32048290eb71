"""User-defined functions against plain Python and Spark's built-in answers."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from skein.functions import udfs


def test_mask_text():
    assert udfs.mask_text(None) is None
    assert udfs.mask_text("") == ""
    assert udfs.mask_text("abcd") == "****"
    assert udfs.mask_text("abcdef") == "**cdef"
    # Code points, not UTF-16 units: the emoji counts as one character.
    assert udfs.mask_text("ä😀bcde") == "**bcde"


def test_mask_token_is_callable_from_sql(spark):
    udfs.register_functions(spark)
    df = spark.createDataFrame([(1, "secret-token-1234"), (2, None), (3, ""), (4, "ab")], "id int, token string")
    got = dict(spark.sql("SELECT id, mask_token(token) AS m FROM {t}", t=df).collect())
    assert got == {1: "*************1234", 2: None, 3: "", 4: "**"}


def test_split_statements():
    text = "select 'a;b' from t; -- c;d\nselect \"x;y\" // e;f\n; ;insert into t values (1)"
    assert udfs.split_statements(text) == ["select 'a;b' from t", "-- c;d\nselect \"x;y\" // e;f", "insert into t values (1)"]
    assert udfs.split_statements("show tables") == ["show tables"]
    assert udfs.split_statements("  ;  ") == []
    assert udfs.split_statements(None) == []


def test_statements_table_function(spark, sf001):
    out = udfs.instruction_statements(spark, sf001)
    requests = udfs.load(spark, sf001, "instructions").distinct().collect()
    want = sorted(
        (r.request_id, i + 1, s, s.split()[0].upper()) for r in requests for i, s in enumerate(udfs.split_statements(r.instruction))
    )
    assert sorted(map(tuple, out.collect())) == want


def test_grouped_median_equals_builtin(spark):
    rows = [("a", v) for v in (5, 1, 3, 3)] + [("b", 7)] + [(None, v) for v in (2, 4, 6)] + [("c", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.median for r in udfs.grouped_median(df, "k", "v").collect()}
    builtin = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert got == builtin == {"a": 3.0, "b": 7.0, None: 4.0}


def test_file_line_stats_match_brute_force(spark, sf001):
    got = {r.path: tuple(r)[1:] for r in udfs.file_line_stats_grouped(spark, sf001, chunk_lines=7).collect()}
    rows = udfs.load(spark, sf001, "text_lines").collect()
    want = {}
    for path in {r.path for r in rows}:
        mine = [r for r in rows if r.path == path]
        nos = [r.line_no for r in mine]
        want[path] = (
            len(mine),
            sum(1 for r in mine if r.line.strip(" \t\r") == ""),
            sum(1 for r in mine if r.line.endswith("\r")),
            max(len(r.line) for r in mine),
            max(nos),
            max(nos) - min(nos) + 1 - len(set(nos)),
        )
    assert got == want


def test_median_rows_match_statistics(spark, sf001):
    got = {r.user_name: r.median_take for r in udfs.user_median_take_udf(spark, sf001).collect()}
    rows = udfs.finished_records(udfs.load(spark, sf001, "job_events")).where("take_time IS NOT NULL").collect()
    for user in {r.user_name for r in rows}:
        assert got[user] == statistics.median([r.take_time for r in rows if r.user_name == user])
