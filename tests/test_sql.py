"""SQL helpers: bound parameters, step chains, subqueries under SQL null rules."""

from __future__ import annotations

import pytest

from skein.plans import sql
from skein.plans.workload import statement_shape


def test_parameters_are_values_not_text(spark):
    df = spark.createDataFrame([(1, "O'Brien's"), (2, "${dt}; DROP"), (3, "x")], "id int, v string")
    df.createOrReplaceTempView("param_rows")
    for needle, want in [("O'Brien's", [1]), ("${dt}; DROP", [2])]:
        out = sql.sql_params(spark, "SELECT id FROM IDENTIFIER(:t) WHERE v = :needle", {"t": "param_rows", "needle": needle})
        assert [r.id for r in out.collect()] == want


def test_pipeline_orders_steps_and_names_a_failing_one(spark):
    spark.createDataFrame([(1,), (2,), (3,)], "x int").createOrReplaceTempView("chain_src")
    steps = [("c_step", "SELECT s + 1 AS t FROM b_step"), ("b_step", "SELECT sum(x) AS s FROM a_step"), ("a_step", "SELECT x FROM chain_src WHERE x > 1")]
    assert list(sql.step_order(steps)) == ["a_step", "b_step", "c_step"]
    assert sql.sql_pipeline(spark, [*steps, ("last", "SELECT t FROM c_step")]).first().t == 6
    with pytest.raises(sql.StepFailed, match="'broken'"):
        sql.sql_pipeline(spark, [("ok", "SELECT 1 AS y"), ("broken", "SELECT nope FROM ok")])
    with pytest.raises(ValueError, match="cycle"):
        sql.step_order([("p_step", "SELECT * FROM q_step"), ("q_step", "SELECT * FROM p_step")])


def test_pipeline_resumes_at_the_step_that_failed_while_running(spark, scratch_dir):
    """The first step counts its runs; the second fails on a row, which no analysis can tell."""
    runs = spark.sparkContext.accumulator(0)

    def counted(x: int) -> int:
        runs.add(1)
        return x

    spark.udf.register("counted_run", counted, "long")
    first = ("kept", "SELECT counted_run(id) AS id FROM range(3)")
    with pytest.raises(sql.StepFailed, match="'halves'"):
        sql.sql_pipeline(spark, [first, ("halves", "SELECT assert_true(id < 2), id FROM kept")], scratch_dir)
    assert runs.value == 3
    assert sql.sql_pipeline(spark, [first, ("halves", "SELECT id / 2 AS half FROM kept")], scratch_dir).count() == 3
    assert runs.value == 3
    sql.sql_pipeline(spark, [("kept", first[1] + " WHERE id > 0"), ("halves", "SELECT id / 2 AS half FROM kept")], scratch_dir)
    assert runs.value == 5


def test_subquery_rules_follow_three_valued_logic(spark):
    """With a null in the subquery, a key without a match is unknown for IN and NOT IN.

    Spark's own IN over a subquery in a select list answers false there, so the
    query spells the rule out.
    """
    spark.createDataFrame([(1,), (2,), (3,)], "request_id long").createOrReplaceTempView("instructions")
    cases = [
        ([(1, 5), (None, 1)], {1: (True, True, False), 2: (False, None, None), 3: (False, None, None)}),
        ([(1, 5)], {1: (True, True, False), 2: (False, False, True), 3: (False, False, True)}),
        ([], {1: (False, False, True), 2: (False, False, True), 3: (False, False, True)}),
    ]
    for job_rows, want in cases:
        spark.createDataFrame(job_rows, "request_id long, take_time long").createOrReplaceTempView("job_events")
        got = {r.request_id: (r.has_job, r.in_jobs, r.not_in_jobs) for r in spark.sql(sql.SUBQUERY_CHECKS).collect()}
        assert got == want


def test_statement_shapes(spark):
    cases = {
        "SELECT  a1 FROM t WHERE x = 12;\n": "select a1 from t where x = ?",
        "select a1 from t -- it's 5\nwhere x=7 ; ": "select a1 from t where x=?",
        "where s = 'two\nlines -- 3' and n=4": "where s = ? and n=?",
        "it''s '' 'a''b' 9": "it?s ? ?? ?",
        "dt_2024 2024é 1.5 7,8 x9": "dt_2024 2024é ?.? ?,? x9",
        " ;; ": "",
    }
    shapes = spark.createDataFrame([(t,) for t in cases], "t string").select("t", statement_shape("t").alias("shape"))
    assert dict(map(tuple, shapes.collect())) == cases
